"""Rendering result rows as text lines such as ``(1,20.00)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column) -> Column:
    """An amount with exactly two decimals and a leading ``-`` when negative."""
    return amount.cast("decimal(38,2)").cast("string")


def tuple_text(*values: Column) -> Column:
    """``(`` values joined by ``,`` ``)`` with no spaces; values must be non-null."""
    return F.concat(F.lit("("), F.concat_ws(",", *[v.cast("string") for v in values]), F.lit(")"))


def utc_hour_folder(ts: Column) -> Column:
    """``yyyy-MM-dd--HH`` of the instant's UTC hour, independent of the session time zone."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    hour = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))
