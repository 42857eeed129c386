"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.session import fresh_dir

MOST_SENT = 1_000_000  # values that are sent to every task; some tens of megabytes
TEXT_BATCH_BYTES = 4 << 20  # whole texts that a Python worker is given at once


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and nothing upstream is computed again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_from_texts(df: DataFrame, name: str) -> DataFrame:
    """Write a table that Python workers make from whole texts.

    Spark's batches hold a fixed number of rows, and with long texts many megabytes, which the
    executor and the worker both hold more than once. Here their size is bounded in bytes.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = conf.get(key)
    conf.set(key, str(TEXT_BATCH_BYTES))
    try:
        return staged(df, name)
    finally:
        conf.set(key, usual)


def staged_for_texts(df: DataFrame, name: str, values: Column | None = None) -> DataFrame:
    """Write a table that is to be joined to whole texts, and broadcast it if it is small.

    The texts then stay where they are. Otherwise a table that outgrows the session's limit for
    automatic broadcasts makes the join shuffle every text, those without a match too. ``values``
    is how many values a row holds, if more than one.
    """
    table = staged(df, name)
    size = table.agg(F.sum(F.lit(1) if values is None else values)).first()[0] or 0
    return F.broadcast(table) if size <= MOST_SENT else table
