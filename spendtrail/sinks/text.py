"""Writing results as UTF-8 text lines, grouped into folders.

Spark's file commit protocol publishes a task's files only when the job
commits, so readers never see partial files, and a retried task rewrites its
own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.render import money_text, tuple_text, utc_hour_folder

HOUR = "hour"


def write_lines_by_hour(rows: DataFrame, out_dir: str, line: Column, ts: Column) -> None:
    """Write ``line`` under one folder per UTC hour of ``ts`` (``hour=yyyy-MM-dd--HH``).

    Rows are rebalanced by hour before writing: each task holds few hours, so it
    writes few files, while an hour holding a large share of the rows is split
    over several tasks instead of one.
    """
    staged = rows.select(line.alias("value"), utc_hour_folder(ts).alias(HOUR))
    staged.hint("rebalance", HOUR).write.mode("errorifexists").partitionBy(HOUR).text(out_dir)


def write_rows_stream(deliveries: DataFrame, out_dir: str, checkpoint_dir: str):
    """Streaming form of :func:`write_rows`: append ``(user_id,amount)`` lines into hourly folders.

    The file sink commits each micro-batch through its own log, so readers of
    ``out_dir`` see whole batches only, and a restart neither loses nor repeats lines.
    Returns the started query.
    """
    staged = deliveries.select(
        tuple_text(F.col("user_id"), money_text(F.col("amount"))).alias("value"),
        utc_hour_folder(F.col("ingest_ts")).alias(HOUR),
    )
    return (
        staged.writeStream.format("text")
        .partitionBy(HOUR)
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_lines_by_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written lines back, with the hour taken from each file's folder."""
    return (
        spark.read.schema(f"value string, {HOUR} string")
        .text(out_dir)
        .select(F.col(HOUR), F.col("value").alias("line"))
    )


def write_rows(events: DataFrame, out_dir: str) -> None:
    """Render deliveries as ``(user_id,amount)`` and write them into hourly folders by arrival time."""
    write_lines_by_hour(
        events,
        out_dir,
        tuple_text(F.col("user_id"), money_text(F.col("amount"))),
        F.col("ingest_ts"),
    )


def print_rows(rows: DataFrame, limit: int = 20) -> None:
    """Print a bounded preview of a result; the rest stays on the executors."""
    rows.show(limit, truncate=False)


def print_stream(rows: DataFrame, checkpoint_dir: str, limit: int = 20):
    """Print each micro-batch of a streaming result (at most ``limit`` rows per batch)."""
    return (
        rows.writeStream.format("console")
        .option("numRows", limit)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start()
    )


def write_tagged(rows: DataFrame, out_dir: str, tag: str = "branch", fmt: str = "parquet") -> None:
    """Write rows into one folder, partitioned by their tag column.

    A tag has few values, so rows are rebalanced rather than hash-partitioned by
    it: large tags are split over several tasks and files.
    """
    rows.hint("rebalance", tag).write.mode("errorifexists").partitionBy(tag).format(fmt).save(out_dir)


WRITE_ROWS_SQL = """
SELECT strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS hour,
       '(' || CAST(user_id AS VARCHAR) || ',' || CAST(amount AS VARCHAR) || ')' AS line
FROM purchase_events
"""
