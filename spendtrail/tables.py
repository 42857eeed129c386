"""Loading the purchase and profile tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a data folder holds, one Parquet file (or folder) each.
PURCHASE_LINES = "purchase_lines"
PURCHASE_EVENTS = "purchase_events"
SPEND_SNAPSHOT = "spend_snapshot"
PRIOR_DELIVERIES = "prior_deliveries"
PROFILE_LINES = "profile_lines"
USER_PROFILES = "user_profiles"
FEED_WORKERS = "feed_workers"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, PURCHASE_EVENTS)


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, PURCHASE_LINES)


def spend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SPEND_SNAPSHOT)


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, PROFILE_LINES)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, USER_PROFILES)


def feed_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, FEED_WORKERS)
