"""Session-level settings the jobs rely on.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``. The library reads that setting; on
a cluster every executor must see the same path, so choosing one is the
deployment's job, and only a single-machine ``local`` session falls back to a
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


# Temporary shared folders of local sessions that name none, one per application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster a missing setting is an error, since a per-machine default
    would break as soon as tasks run on more than one host. A single-machine
    ``local`` session without the setting gets one temporary folder for the
    lifetime of its application.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
            )
        if sc.applicationId not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[sc.applicationId] = tempfile.mkdtemp(prefix="spendtrail-")
        value = _LOCAL_FOLDERS[sc.applicationId]
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/spendtrail/{name}-{uuid.uuid4().hex}"
