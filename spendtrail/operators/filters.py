"""Range filters and spend-level selections over deliveries.

Bounds are inclusive and either may be omitted (None = unbounded). Filters on
plain columns are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.running import MONEY, utc


def between(column: Column, low, high) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (column >= F.lit(low))
    if high is not None:
        cond = cond & (column <= F.lit(high))
    return cond


def filter_time_range(
    events: DataFrame,
    start: datetime | None = utc("2024-02-01"),
    end: datetime | None = utc("2024-02-29 23:59:59.999999"),
) -> DataFrame:
    """Deliveries whose order time (not arrival time) lies in [start, end]."""
    return events.where(between(F.col("order_ts"), start, end)).select(
        "seq", "user_id", "order_id", "order_ts", "amount"
    )


FILTER_TIME_RANGE_SQL = """
SELECT seq, user_id, order_id, order_ts, amount FROM purchase_events
WHERE order_ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND order_ts <= TIMESTAMPTZ '2024-02-29 23:59:59.999999+00'
"""


def filter_amount_range(
    events: DataFrame, low: Decimal | None = Decimal("20.00"), high: Decimal | None = Decimal("100.00")
) -> DataFrame:
    """Deliveries whose amount lies in [low, high], compared as exact decimals."""
    return events.where(between(F.col("amount"), low, high)).select("seq", "user_id", "order_id", "amount")


FILTER_AMOUNT_RANGE_SQL = """
SELECT seq, user_id, order_id, amount FROM purchase_events
WHERE amount >= 20.00 AND amount <= 100.00
"""


def first_deliveries(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (user_id, order_id) with ``seq`` and ``columns`` of its smallest-seq row.

    A single map-side combined aggregate (``min`` of seq, ``min_by`` for the
    rest); repeated deliveries of one order collapse before the shuffle.
    """
    return events.groupBy("user_id", "order_id").agg(
        F.min("seq").alias("seq"), *[F.min_by(c, "seq").alias(c) for c in columns]
    )


def _level(value: Column, low, high) -> Column:
    return F.when(value <= F.lit(low), F.lit("low")).when(value >= F.lit(high), F.lit("high"))


def spend_level_users(
    events: DataFrame, low: Decimal = Decimal("50.00"), high: Decimal = Decimal("1000.00")
) -> DataFrame:
    """Users whose deduplicated spend is at most ``low`` or at least ``high``; the middle is left out."""
    firsts = first_deliveries(events, ["amount"])
    users = firsts.groupBy("user_id").agg(
        F.sum("amount").cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("orders")
    )
    return users.withColumn("level", _level(F.col("spend"), low, high)).where(F.col("level").isNotNull())


SPEND_LEVEL_USERS_SQL = """
WITH firsts AS (
  SELECT user_id, order_id, arg_min(amount, seq) AS amount FROM purchase_events GROUP BY user_id, order_id),
users AS (
  SELECT user_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend, COUNT(*) AS orders FROM firsts GROUP BY user_id)
SELECT user_id, spend, orders,
       CASE WHEN spend <= 50.00 THEN 'low' WHEN spend >= 1000.00 THEN 'high' END AS level
FROM users WHERE spend <= 50.00 OR spend >= 1000.00
"""


def spend_level_transactions(
    events: DataFrame, low: Decimal = Decimal("5.00"), high: Decimal = Decimal("200.00")
) -> DataFrame:
    """First deliveries whose amount is at most ``low`` (refunds included) or at least ``high``."""
    firsts = first_deliveries(events, ["amount"])
    out = firsts.withColumn("level", _level(F.col("amount"), low, high)).where(F.col("level").isNotNull())
    return out.select("seq", "user_id", "order_id", "amount", "level")


SPEND_LEVEL_TRANSACTIONS_SQL = """
SELECT seq, user_id, order_id, amount,
       CASE WHEN amount <= 5.00 THEN 'low' ELSE 'high' END AS level
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, order_id ORDER BY seq) AS n FROM purchase_events)
WHERE n = 1 AND (amount <= 5.00 OR amount >= 200.00)
"""


def basket_size_users(events: DataFrame, few: int = 1, many: int = 20) -> DataFrame:
    """Per user and kind (``few`` / ``many``): purchases counted once per order, largest basket."""
    kinds = F.array(
        F.when(F.col("products") <= few, F.lit("few")), F.when(F.col("products") >= many, F.lit("many"))
    )
    tagged = events.where(F.col("products").isNotNull()).select(
        "user_id", "order_id", "products", F.explode(kinds).alias("kind")
    )
    tagged = tagged.where(F.col("kind").isNotNull())
    per_order = tagged.groupBy("user_id", "kind", "order_id").agg(F.max("products").alias("_largest"))
    return per_order.groupBy("user_id", "kind").agg(
        F.count(F.lit(1)).alias("purchases"), F.max("_largest").cast("int").alias("largest")
    )


BASKET_SIZE_USERS_SQL = """
WITH tagged AS (
  SELECT user_id, order_id, products, 'few' AS kind FROM purchase_events WHERE products <= 1
  UNION ALL
  SELECT user_id, order_id, products, 'many' AS kind FROM purchase_events WHERE products >= 20)
SELECT user_id, kind, COUNT(DISTINCT order_id) AS purchases, CAST(MAX(products) AS INTEGER) AS largest
FROM tagged GROUP BY user_id, kind
"""


def late_deliveries(events: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Deliveries that landed at least ``lateness`` after their order was placed."""
    delay_us = F.unix_micros("ingest_ts") - F.unix_micros("order_ts")
    limit = int(lateness / timedelta(microseconds=1))
    return events.where(delay_us >= F.lit(limit)).select(
        "seq",
        "user_id",
        "feed",
        "order_ts",
        "ingest_ts",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


LATE_DELIVERIES_SQL = """
SELECT seq, user_id, feed, order_ts, ingest_ts,
       (epoch_us(ingest_ts) - epoch_us(order_ts)) // 1000000 AS delay_seconds
FROM purchase_events
WHERE epoch_us(ingest_ts) - epoch_us(order_ts) >= 3600000000
"""
