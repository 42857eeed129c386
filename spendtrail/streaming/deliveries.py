"""Streams of deliveries: running spend and repeats, with what each has to remember.

Each builder takes a streaming DataFrame of deliveries with the ``purchase_events``
columns. :func:`run_available` appends its rows, one per delivery unless said otherwise,
to a sink; they are never revised. Seen orders and totals lie beside the query's checkpoint,
so a stopped query restarts without recounting or losing rows. Other running metrics are
in :mod:`spendtrail.streaming.carried`.

Within a micro-batch rows are folded in ``seq`` order; across micro-batches,
arrival order wins, so the results equal the batch operators when batches
arrive in ``seq`` order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendtrail.operators.running import DEFAULT_TTL
from spendtrail.operators.scan import ScanSettings
from spendtrail.streaming import carried, remembered
from spendtrail.streaming.commits import Attempt
from spendtrail.streaming.runs import Folded, StreamRun, run_available

__all__ = ["StreamRun", "run_available"]

MILLISECOND = timedelta(milliseconds=1)


def stream_cumulative_spend_words(deliveries: DataFrame, settings: ScanSettings | None = None) -> Folded:
    """Running deduplicated spend, seen ids kept as 64-id words, with state size after each row."""
    metric = carried.spend_with_seen_ids()
    return Folded(deliveries, lambda attempt, batch: (carried.fold_batch(attempt, batch, metric, settings), None))


def word_state_size(rows: DataFrame) -> DataFrame:
    """Per user, the remembered ids and non-empty words after their last row.

    ``rows`` is the output of :func:`stream_cumulative_spend_words` (a sink read
    back, or any batch of it); each user's last row by ``seq`` carries the sizes.
    """
    return rows.groupBy("user_id").agg(
        F.max_by("seen_ids", "seq").alias("ids"), F.max_by("seen_words", "seq").alias("words")
    )


def stream_cumulative_spend_ttl(
    deliveries: DataFrame,
    ttl: timedelta = DEFAULT_TTL,
    idle: timedelta | None = timedelta(days=30),
    settings: ScanSettings | None = None,
) -> Folded:
    """Deduplicated running spend whose state lapses ``ttl`` of order time after the last accepted order.

    Users without an accepted order for ``idle`` of wall-clock time are reclaimed; a
    reclaimed user behaves as if cleared.
    """
    expiry = remembered.Expiry(ttl // timedelta(microseconds=1), int(idle / MILLISECOND) if idle else None)
    return Folded(deliveries, lambda attempt, batch: remembered.expiring_spend(attempt, batch, expiry, settings))


def stream_cumulative_spend_ttl_processing_time(
    deliveries: DataFrame, ttl: timedelta = DEFAULT_TTL, settings: ScanSettings | None = None
) -> Folded:
    """Deduplicated running spend forgotten ``ttl`` of wall-clock time after the last write.

    A micro-batch has one wall-clock time, that of its start, so nothing is forgotten within it.
    The total and the seen ids are forgotten together.
    """
    metric = carried.OncePerOrder(carried.SPEND_ONCE, lifetime=int(ttl / MILLISECOND))

    def fold(attempt: Attempt, batch: DataFrame) -> tuple[DataFrame, None]:
        return carried.fold_batch(attempt, batch, metric, settings).withColumn("reset", F.lit(False)), None

    return Folded(deliveries, fold)


def stream_spend_replay_check(deliveries: DataFrame) -> Folded:
    """Every repeat delivery of a (user, order) with the first delivery it repeats."""
    return Folded(deliveries, lambda attempt, batch: (remembered.repeats(attempt, batch), None))


STREAM_SPEND_REPLAY_CHECK_SQL = """
SELECT user_id, order_id, seq, first_seq, first_amount, amount, amount = first_amount AS same_amount FROM (
  SELECT user_id, order_id, seq, amount,
         MIN(seq) OVER (PARTITION BY user_id, order_id) AS first_seq,
         arg_min(amount, seq) OVER (PARTITION BY user_id, order_id) AS first_amount
  FROM purchase_events)
WHERE seq <> first_seq
"""


# -- sources and sinks ----------------------------------------------------------------


def delivery_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Parquet delivery files landing in a folder, read oldest first, a few files per micro-batch.

    Without ``files_per_batch`` a micro-batch takes everything that has landed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
