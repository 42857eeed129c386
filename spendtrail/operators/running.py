"""Per-user running metrics over deliveries taken in increasing ``seq``.

Every operator emits one row per input row (or per kept row for filters), as a
stream job would after each record; ``groupBy().sum()`` would give only each
user's last row. The running scans use :mod:`spendtrail.operators.scan`, which
keeps a hot user from landing in a single task; expiry uses
:mod:`spendtrail.operators.expiry`, which folds a hot user's rows in segments.

Input columns: ``user_id``, ``seq`` (unique delivery number), ``order_id``,
``order_ts``, ``products`` (nullable), ``amount`` (decimal(18,2)).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.expiry import fold_segments, fold_users
from spendtrail.operators.scan import (
    SEGMENT,
    ScanSettings,
    Segmented,
    first_delivery,
    hot_key_table,
    previous,
    running,
    running_max,
    running_min,
    running_sum,
    segment_hot_keys,
)

MONEY = "decimal(38,2)"
DEFAULT_THRESHOLD = Decimal("20.00")
DEFAULT_TTL = timedelta(days=2)


def utc(text: str) -> datetime:
    """An aware UTC datetime from ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]``."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _segments(events: DataFrame, settings: ScanSettings | None) -> Segmented:
    return segment_hot_keys(events, ["user_id"], "seq", settings)


def running_products(events: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """Each user's running item count after every delivery; null items count as 0."""
    seg = _segments(events.select("user_id", "seq", "products"), settings)
    value = F.coalesce(F.col("products").cast("bigint"), F.lit(0).cast("bigint"))
    out = running(seg, ["seq"], [running_sum("total_products", value)])
    return out.select("user_id", "seq", F.col("total_products").cast("bigint"))


RUNNING_PRODUCTS_SQL = """
SELECT user_id, seq,
       CAST(SUM(COALESCE(products, 0)) OVER (PARTITION BY user_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_products
FROM purchase_events
"""


def running_max_min(events: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """Largest and smallest amount so far per user, largest first; the first row sets both."""
    seg = _segments(events.select("user_id", "seq", "amount"), settings)
    out = running(
        seg,
        ["seq"],
        [running_max("max_amount", F.col("amount")), running_min("min_amount", F.col("amount"))],
    )
    return out.select("user_id", "seq", "max_amount", "min_amount")


RUNNING_MAX_MIN_SQL = """
SELECT user_id, seq,
       MAX(amount) OVER w AS max_amount,
       MIN(amount) OVER w AS min_amount
FROM purchase_events
WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def cumulative_spend(
    events: DataFrame, settings: ScanSettings | None = None, keys: tuple[str, ...] = ("user_id",)
) -> DataFrame:
    """Running spend per key counting each (key, order_id) once, at its smallest seq.

    The key is the user by default; ``("user_id", "feed")`` keeps a total per
    channel. A repeat still yields a row, with the unchanged total. The
    first-delivery flag and the running window share one partitioning of the rows.
    """
    keys = tuple(keys)
    seg = segment_hot_keys(events.select(*keys, "seq", "order_id", "amount"), keys, "seq", settings)
    nothing = F.lit(Decimal("0.00"))
    if seg.split:
        # An order's deliveries may lie in several segments. One aggregate finds the first
        # ones, which enter the scan as rows of their own just before the deliveries.
        by_seq = lambda c: F.min_by(c, "seq").alias(c)
        firsts = seg.df.groupBy(*keys, "order_id").agg(by_seq("amount"), by_seq(SEGMENT), F.min("seq").alias("seq"))
        columns = [*seg.part, "seq"]
        added = firsts.select(*columns, F.coalesce("amount", nothing).alias("_added"), F.lit(False).alias("_delivery"))
        rows = seg.df.select(*columns, nothing.alias("_added"), F.lit(True).alias("_delivery"))
        seg = replace(seg, df=added.unionByName(rows))
        out = running(seg, ["seq", "_delivery"], [running_sum("total_spend", F.col("_added"))]).where("_delivery")
    else:
        flagged = first_delivery(seg.df, (*keys, "order_id"), "seq", "accepted", part=seg.part)
        value = F.when(F.col("accepted"), F.col("amount")).otherwise(nothing)
        out = running(replace(seg, df=flagged), ["seq"], [running_sum("total_spend", value)])
    return out.select(*keys, "seq", F.col("total_spend").cast(MONEY))


def cumulative_spend_by_feed(events: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """Running deduplicated spend per (user, feed): each channel's total and redeliveries kept apart."""
    return cumulative_spend(events, settings, keys=("user_id", "feed"))


CUMULATIVE_SPEND_BY_FEED_SQL = """
SELECT user_id, feed, seq,
       CAST(SUM(CASE WHEN n = 1 THEN amount ELSE 0 END) OVER (PARTITION BY user_id, feed ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS total_spend
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, feed, order_id ORDER BY seq) AS n
      FROM purchase_events)
"""


CUMULATIVE_SPEND_SQL = """
SELECT user_id, seq,
       CAST(SUM(CASE WHEN n = 1 THEN amount ELSE 0 END) OVER (PARTITION BY user_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS total_spend
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, order_id ORDER BY seq) AS n
      FROM purchase_events)
"""


def cumulative_spend_in_range(
    events: DataFrame,
    start: datetime | None = utc("2024-02-01"),
    end_exclusive: datetime | None = utc("2024-03-01"),
    settings: ScanSettings | None = None,
) -> DataFrame:
    """Deduplicated running spend over orders placed in [start, end); the filter comes first.

    Rows outside the window are ignored entirely, so an order's first delivery is
    its first delivery inside the window. The time filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_ts") >= F.lit(start))
    if end_exclusive is not None:
        cond = cond & (F.col("order_ts") < F.lit(end_exclusive))
    return cumulative_spend(events.where(cond), settings)


CUMULATIVE_SPEND_IN_RANGE_SQL = """
SELECT user_id, seq,
       CAST(SUM(CASE WHEN n = 1 THEN amount ELSE 0 END) OVER (PARTITION BY user_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS total_spend
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, order_id ORDER BY seq) AS n
      FROM purchase_events
      WHERE order_ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
        AND order_ts < TIMESTAMPTZ '2024-03-01 00:00:00+00')
"""


def spend_change(events: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """Rows with ``previous_amount``: the same user's amount on the row just before."""
    seg = _segments(events.select("user_id", "seq", "amount"), settings)
    out = running(seg, ["seq"], [previous("previous_amount", F.col("amount"))])
    return out.drop("_segment")


def spend_exceeded(
    events: DataFrame,
    threshold: Decimal = DEFAULT_THRESHOLD,
    basis: str = "change",
    settings: ScanSettings | None = None,
) -> DataFrame:
    """Keep deliveries that exceed a spend threshold (strictly).

    basis ``change``: |amount - previous amount| > threshold; a user's first row never passes.
    basis ``amount``: amount > threshold; needs no key.
    basis ``cumulative``: the running spend over every row (no dedup) > threshold;
    the result also carries ``running``.
    """
    limit = F.lit(Decimal(threshold))
    if basis == "amount":
        return events.where(F.col("amount") > limit).select("user_id", "seq", "amount")
    if basis == "change":
        rows = spend_change(events, settings)
        jump = F.abs(F.col("amount") - F.col("previous_amount")) > limit
        return rows.where(F.col("previous_amount").isNotNull() & jump).select("user_id", "seq", "amount")
    if basis == "cumulative":
        seg = _segments(events.select("user_id", "seq", "amount"), settings)
        out = running(seg, ["seq"], [running_sum("running", F.col("amount"))])
        out = out.select("user_id", "seq", "amount", F.col("running").cast(MONEY))
        return out.where(F.col("running") > limit)
    raise ValueError(f"basis must be change, amount or cumulative, not {basis!r}")


SPEND_EXCEEDED_CHANGE_SQL = """
SELECT user_id, seq, amount FROM (
  SELECT user_id, seq, amount,
         LAG(amount) OVER (PARTITION BY user_id ORDER BY seq) AS prev
  FROM purchase_events)
WHERE prev IS NOT NULL AND ABS(amount - prev) > 20.00
"""

SPEND_EXCEEDED_AMOUNT_SQL = """
SELECT user_id, seq, amount FROM purchase_events WHERE amount > 20.00
"""

SPEND_EXCEEDED_CUMULATIVE_SQL = """
SELECT user_id, seq, amount, running FROM (
  SELECT user_id, seq, amount,
         CAST(SUM(amount) OVER (PARTITION BY user_id ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running
  FROM purchase_events)
WHERE running > 20.00
"""


# -- expiry -------------------------------------------------------------------------


def _fold_expiring(events: DataFrame, ttl: timedelta, settings: ScanSettings | None) -> DataFrame:
    """Fold the deliveries of every user in order, those of hot users in segments."""
    ttl_micros = int(ttl / timedelta(microseconds=1))
    rows = events.select(
        "user_id",
        "seq",
        "order_id",
        F.unix_micros("order_ts").alias("ts_us"),
        (F.col("amount") * F.lit(100)).cast("bigint").alias("cents"),
    )
    hot = hot_key_table(rows, ["user_id"], settings)
    if hot is None:
        return fold_users(rows, ttl_micros)
    hot_users = hot.select("user_id")
    cold = fold_users(rows.join(hot_users, "user_id", "left_anti"), ttl_micros)
    split = fold_segments(rows.join(hot_users, "user_id", "left_semi"), ttl_micros, settings)
    return cold.unionByName(split.select(*cold.columns))


def cumulative_spend_ttl(
    events: DataFrame, ttl: timedelta = DEFAULT_TTL, settings: ScanSettings | None = None
) -> DataFrame:
    """Deduplicated running spend whose state is forgotten ``ttl`` after the last accepted order.

    The clock is ``order_ts``. Before each row, state whose last write lies at
    least ``ttl`` back is cleared (``reset``); a repeat neither adds nor extends
    the state's life. Money is carried as integer cents.

    Each user's rows are folded in order by one pass of Arrow batches, without
    gathering a user's rows in memory. Users above the hot-key threshold are cut
    into segments that are folded in parallel (:mod:`spendtrail.operators.expiry`).
    """
    return _fold_expiring(events, ttl, settings).select(
        "user_id",
        "seq",
        cents_to_money(F.col("total_cents")).alias("total_spend"),
        "reset",
    )


def expiry_restarts_by_user(
    events: DataFrame, ttl: timedelta = DEFAULT_TTL, settings: ScanSettings | None = None
) -> DataFrame:
    """Per user: how often expiring state restarted the total, and the spend those restarts dropped.

    ``dropped_spend`` sums the total held just before each restart: all that was ever
    added, less what the user's last row still holds. Users whose state never expired
    appear with zeros.
    """
    held = F.max_by("total_cents", "seq")
    return _fold_expiring(events, ttl, settings).groupBy("user_id").agg(
        F.sum(F.col("reset").cast("int")).cast("bigint").alias("restarts"),
        cents_to_money(F.sum("added_cents") - held).alias("dropped_spend"),
    )


def cents_to_money(cents: Column) -> Column:
    """Exact integer cents back to decimal(38,2)."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)
