"""Tables that micro-batches append to, all of a micro-batch's rows or none.

A micro-batch writes each of its tables into a fresh ``attempt`` folder and then records
itself in a small progress table. Readers take recorded attempts only. So a stop between any
two writes leaves nothing half-done: the batch runs again as a new attempt, and a batch that
was recorded before the stop is skipped. Nothing is ever deleted or revised.

    <out_dir>/<table>/batch=<n>/attempt=<name>/...
    <out_dir>/progress/...                          (batch, attempt, start_seq, end_seq)
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROGRESS = "progress"


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each recorded micro-batch."""
    schema = "batch long, attempt string, start_seq long, end_seq long"
    path = f"{out_dir}/{PROGRESS}"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def committed(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` that recorded micro-batches wrote, with their ``batch`` and ``attempt``."""
    whole = f"{schema}, batch long, attempt string"
    path = f"{out_dir}/{table}"
    if not _exists(spark, path):
        return spark.createDataFrame([], whole)
    keys = progress(spark, out_dir).select("batch", "attempt")
    rows = spark.read.schema(whole).parquet(path)
    return rows.join(F.broadcast(keys) if keys.count() <= 100_000 else keys, ["batch", "attempt"], "left_semi")


@dataclass(frozen=True)
class Attempt:
    """One try at a micro-batch. ``start`` is the last line number of the batches before it."""

    spark: SparkSession
    out_dir: str
    batch: int
    name: str
    start: int

    @staticmethod
    def begin(spark: SparkSession, out_dir: str, batch: int) -> Attempt | None:
        """A new attempt, or None if the micro-batch is recorded already."""
        done = progress(spark, out_dir).agg(
            F.max(F.when(F.col("batch") == batch, F.lit(True))).alias("recorded"),
            F.max(F.when(F.col("batch") < batch, F.col("end_seq"))).alias("start"),
        ).first()
        return None if done["recorded"] else Attempt(spark, out_dir, batch, f"a{uuid.uuid4().hex}", done["start"] or 0)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the micro-batch's rows of one table and return them as read back."""
        path = f"{self.out_dir}/{table}/batch={self.batch}/attempt={self.name}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def record(self, end: int | None = None) -> None:
        """Make everything that this attempt wrote count; ``end`` is its last line number."""
        row = (self.batch, self.name, self.start, self.start if end is None else end)
        record = self.spark.createDataFrame([row], "batch long, attempt string, start_seq long, end_seq long")
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.out_dir}/{PROGRESS}/{self.batch}-{self.name}")
