"""Queries and packaged jobs over raw purchase lines (``purchase_lines``).

Every function takes ``(spark, data_dir)``. The raw table holds one row per
landing-file line: ``source_file``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrail import tables
from spendtrail.plans import jobs
from spendtrail.session import fresh_dir
from spendtrail.sources import lines as L
from spendtrail.sources import purchases as P
from spendtrail.streaming.ingest import line_stream


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.purchase_lines(spark, data_dir)


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.numbered_purchase_lines(_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines not starting with the header prefix ``user``."""
    return L.drop_header_lines(_lines(spark, data_dir)).select("source_file", "line_no", "line")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining lines numbered 1, 2, ... in file-path then line order."""
    return _numbered(spark, data_dir)


def user_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, user as written, amount) for lines with a decimal amount."""
    return P.user_amounts(_numbered(spark, data_dir))


def user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, user as written, products) for lines with an integer item count."""
    return P.user_products(_numbered(spark, data_dir))


def user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, numeric user, order id = seq, amount)."""
    return P.user_orders(_numbered(spark, data_dir))


def quarantine_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines that do not parse into user, date, item count and amount, with the reason."""
    return P.quarantine_purchase_lines(_numbered(spark, data_dir))


def user_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric users written in several textual forms."""
    return P.user_key_variants(L.drop_header_lines(_lines(spark, data_dir)))


def cumulative_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packaged job: raw lines to running spend per user, written and read back."""
    out = fresh_dir(spark, "cumulative_spend_job")
    return jobs.cumulative_spend_job(_lines(spark, data_dir), out).result


def cumulative_spend_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packaged job with seen ids as 64-id words and a per-user state-size report."""
    out = fresh_dir(spark, "cumulative_spend_bitmap_job")
    return jobs.cumulative_spend_bitmap_job(_lines(spark, data_dir), out).result


def purchase_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-branch report from one scan of raw lines, written to one folder and read back."""
    out = fresh_dir(spark, "purchase_report_job")
    return jobs.purchase_report_job(_lines(spark, data_dir), out).result


def purchase_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines landed by a stream as a typed, numbered purchase table (bad lines quarantined)."""
    out = fresh_dir(spark, "purchase_lines_ingest")
    # A table may be a single file, which a stream reads only when a pattern names it.
    pattern = tables.table_path(data_dir, tables.PURCHASE_LINES).replace(".parquet", ".parque[t]")
    stream = line_stream(spark, pattern, None)
    return jobs.purchase_lines_ingest(stream, out).result
