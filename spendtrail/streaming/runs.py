"""Running a stream over everything that has landed, and streams computed a micro-batch at a time.

A :class:`Folded` stream computes each micro-batch as one table. What it has to remember lies
in tables beside the checkpoint (:mod:`spendtrail.streaming.commits`), not in per-key state,
so the work is spread by Spark's own shuffles, however many keys there are and however many
rows one key has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendtrail.streaming.commits import Attempt, progress


@dataclass(frozen=True)
class StreamRun:
    sink_dir: str
    checkpoint_dir: str


@dataclass(frozen=True)
class Folded:
    """A stream of deliveries with the fold that turns a micro-batch into rows to append.

    fold: writes what is to be remembered through the attempt, and returns the rows and the
        last place in them, which the next micro-batch finds as ``Attempt.start``.
    """

    deliveries: DataFrame
    fold: Callable[[Attempt, DataFrame], tuple[DataFrame, int | None]]
    columns: tuple[str, ...] = ("*",)

    def select(self, *columns: str) -> Folded:
        return replace(self, columns=columns)


def run_folded(rows: Folded, run: StreamRun, partition_by: list[str] | None = None, timeout_s: float | None = None) -> None:
    """Fold all that has landed, appending each micro-batch's rows to the sink once and as a whole.

    Rows are written under a name that readers skip and appear by a rename, in
    ``<sink_dir>/batch=<n>``, after the micro-batch is recorded. A stop before the rename is
    made good when the micro-batch comes again.
    """
    state_dir = f"{run.checkpoint_dir}/remembered"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = Attempt.begin(spark, state_dir, batch_id)
        if attempt:
            out, end = rows.fold(attempt, batch)
            writer = out.select(*rows.columns).write.mode("errorifexists")
            writer = writer.partitionBy(*partition_by) if partition_by else writer
            writer.parquet(_hidden(run, batch_id, attempt.name))
            attempt.record(end)
        _publish(spark, state_dir, run, batch_id)

    run_batches(rows.deliveries, fold, run.checkpoint_dir, timeout_s)


def _hidden(run: StreamRun, batch: int, attempt: str) -> str:
    return f"{run.sink_dir}/_attempts/{batch}-{attempt}"


def _publish(spark: SparkSession, state_dir: str, run: StreamRun, batch: int) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    name = progress(spark, state_dir).where(F.col("batch") == batch).first()["attempt"]
    written, shown = path(_hidden(run, batch, name)), path(f"{run.sink_dir}/batch={batch}")
    files = shown.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(shown) and not files.rename(written, shown):
        raise OSError(f"could not move {written} to {shown}")


def run_available(
    rows: DataFrame | Folded,
    run: StreamRun,
    partition_by: list[str] | None = None,
    timeout_s: float | None = None,
) -> None:
    """Process everything that has landed, appending to a Parquet sink, then stop.

    Progress, offsets and what is remembered go to ``run.checkpoint_dir``; running again
    with the same folders continues where the last run stopped. There is no time
    limit unless ``timeout_s`` sets one; a run stopped by it raises and can be resumed.
    """
    if isinstance(rows, Folded):
        return run_folded(rows, run, partition_by, timeout_s)
    writer = rows.writeStream.format("parquet").option("path", run.sink_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run_to_end(writer, run.checkpoint_dir, timeout_s)


def run_batches(
    rows: DataFrame, fold: Callable[[DataFrame, int], None], checkpoint_dir: str, timeout_s: float | None = None
) -> None:
    """Hand each micro-batch of what has landed, and its number, to ``fold``; then stop.

    Progress goes to ``checkpoint_dir``; running again with the same folder continues where
    the last run stopped. A run stopped by ``timeout_s`` raises and can be resumed.
    """
    _run_to_end(rows.writeStream.foreachBatch(fold), checkpoint_dir, timeout_s)


def _run_to_end(writer: DataStreamWriter, checkpoint_dir: str, timeout_s: float | None) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"stream did not finish within {timeout_s} s")
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        if query.isActive:
            query.stop()
