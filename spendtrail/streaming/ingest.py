"""Landing raw purchase lines as a stream: numbering continues across micro-batches and restarts.

Files of raw lines (``source_file``, ``line_no``, ``line``) land in a folder in
``source_file`` order and are read a few files per micro-batch. Each micro-batch
drops header lines, numbers the rest from where the previous batch stopped,
parses them and appends typed rows and quarantined lines to a staging table.

A micro-batch's lines count once it is recorded, and only once, however often it is
replayed (see :mod:`spendtrail.streaming.commits`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.parsing import WHITE_SPACE, landed_amount, landed_user, utc_midnight
from spendtrail.operators.scan import ScanSettings
from spendtrail.sources.lines import drop_header_lines, number_lines, number_within_files, raw_text
from spendtrail.sources.purchases import USER_ORDERS_SQL, failure_reason, order_failure_reason, with_fields
from spendtrail.streaming.carried import Metric, advance
from spendtrail.streaming.commits import Attempt, committed
from spendtrail.streaming.runs import run_batches

LINES = "lines"


@dataclass(frozen=True)
class LineKind:
    """What a line is parsed into: typed columns by name and type, and why a line fails."""

    columns: dict[str, tuple[Column, str]]
    reason: Callable[[], Column]

    @property
    def schema(self) -> str:
        """The columns of staged lines."""
        typed = ", ".join(f"{name} {kind}" for name, (_, kind) in self.columns.items())
        return (
            f"seq long, source_file string, line_no long, line string, {typed}, reason string, status string"
        )


def order_lines() -> LineKind:
    """User and amount, as running spend needs them."""
    columns = {"user_id": (F.col("_user_id"), "long"), "amount": (F.col("_amount"), "decimal(18,2)")}
    return LineKind(columns, order_failure_reason)


def landed_orders() -> LineKind:
    """User and amount of lines from any exporter: white space around both, two decimals at most."""
    user, amount = landed_user(F.col("line")), landed_amount(F.col("line"))
    columns = {"user_id": (user, "long"), "amount": (amount, "decimal(38,2)")}
    reason = (
        F.when(F.trim("line", F.lit(WHITE_SPACE)) == "", F.lit("blank"))
        .when(F.col("_nfields") < 4, F.lit("too_few_fields"))
        .when(user.isNull(), F.lit("bad_user"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    return LineKind(columns, lambda: reason)


def purchase_lines() -> LineKind:
    """All purchase columns; amounts may have two decimals at most."""
    columns = {
        "user_id": (F.col("_user_id"), "long"),
        "user_text": (F.col("_user_text"), "string"),
        "order_ts": (utc_midnight(F.col("_date")), "timestamp"),
        "products": (F.col("_products"), "int"),
        "amount": (F.col("_amount_cents"), "decimal(18,2)"),
    }
    return LineKind(columns, lambda: failure_reason(strict_amount=True))


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    out_dir: str,
    kind: LineKind | None = None,
    metric: Metric | None = None,
    settings: ScanSettings | None = None,
) -> None:
    """Number, parse and append one micro-batch of raw lines (idempotent per batch id).

    With a ``metric``, its running rows over the valid lines are appended as well. Lines, running
    rows and the users' values count together, or the micro-batch is run again.
    """
    attempt = Attempt.begin(batch.sparkSession, out_dir, batch_id)
    if attempt is None:
        return
    kind = kind or order_lines()
    numbered = number_lines(drop_header_lines(batch)).withColumn("seq", F.col("seq") + F.lit(attempt.start))
    parsed = with_fields(numbered).withColumn("reason", kind.reason())
    lines = attempt.write(
        LINES,
        parsed.select(
            "seq",
            "source_file",
            "line_no",
            "line",
            *[column.cast(type_).alias(name) for name, (column, type_) in kind.columns.items()],
            "reason",
            F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
        ),
    )
    if metric:
        advance(attempt, lines.where(F.col("status") == "valid"), metric, settings)
    attempt.record(attempt.start + lines.count())


def committed_lines(spark: SparkSession, out_dir: str, kind: LineKind | None = None) -> DataFrame:
    """All numbered lines of recorded attempts, with ``status`` valid or quarantine."""
    return committed(spark, out_dir, LINES, (kind or order_lines()).schema)


def start_line_ingest(
    lines_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    timeout_s: float | None = None,
    kind: LineKind | None = None,
) -> None:
    """Ingest everything that has landed, then stop; rerunning continues from the checkpoint.

    There is no time limit unless ``timeout_s`` sets one.
    """
    run_batches(lines_stream, lambda df, batch_id: ingest_batch(df, batch_id, out_dir, kind), checkpoint_dir, timeout_s)


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 2) -> DataFrame:
    """Raw-line files landing in a folder, oldest first, ``files_per_batch`` (or all) per micro-batch."""
    reader = spark.readStream.schema("source_file string, line_no long, line string")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_text_ingest(
    spark: SparkSession,
    root: str,
    out_dir: str,
    checkpoint_dir: str,
    kind: LineKind | None = None,
    metric: Metric | None = None,
    files_per_batch: int | None = None,
    settings: ScanSettings | None = None,
) -> None:
    """Ingest the text files that have landed under ``root``, then stop; rerunning takes the new ones.

    Files are taken oldest first, ``files_per_batch`` (or all) in a micro-batch. Every file is read
    whole in the micro-batch that first sees it, so its lines get their numbers within the file
    there (see :func:`spendtrail.sources.lines.read_text_lines`).
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def fold(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(number_within_files(batch, root), batch_id, out_dir, kind, metric, settings)

    run_batches(raw_text(reader, root), fold, checkpoint_dir)


STREAM_PURCHASE_LINES_INGEST_SQL = "SELECT seq, user_id, amount FROM (" + USER_ORDERS_SQL + ")"
