"""Per-user and per-order reports over deliveries.

Aggregates run in two levels where an order's copies matter: first per
(user_id, order_id), then per user, so both levels combine map-side and neither
a hot user nor a much-repeated order lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.parsing import utc_date
from spendtrail.operators.filters import first_deliveries
from spendtrail.operators.running import DEFAULT_THRESHOLD, MONEY
from spendtrail.operators.scan import (
    ScanSettings,
    previous,
    running,
    running_sum,
    segment_hot_keys,
)

TWO_DAYS_SECONDS = 2 * 24 * 3600


def final_user_totals(events: DataFrame) -> DataFrame:
    """Each user's end state: the last row of the running metrics, without running them."""
    orders = events.groupBy("user_id", "order_id").agg(
        F.min_by("amount", "seq").alias("_first_amount"),
        F.sum(F.coalesce(F.col("products").cast("bigint"), F.lit(0).cast("bigint"))).alias("_products"),
        F.max("amount").alias("_max"),
        F.min("amount").alias("_min"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("seq").alias("_last"),
    )
    return orders.groupBy("user_id").agg(
        F.sum("_first_amount").cast(MONEY).alias("total_spend"),
        F.sum("_products").cast("bigint").alias("total_products"),
        F.max("_max").alias("max_amount"),
        F.min("_min").alias("min_amount"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_rows").cast("bigint").alias("deliveries"),
        F.max("_last").alias("last_seq"),
    )


FINAL_USER_TOTALS_SQL = """
WITH orders AS (
  SELECT user_id, order_id, arg_min(amount, seq) AS first_amount,
         SUM(COALESCE(products, 0)) AS products, MAX(amount) AS mx, MIN(amount) AS mn,
         COUNT(*) AS n, MAX(seq) AS last_seq
  FROM purchase_events GROUP BY user_id, order_id)
SELECT user_id, CAST(SUM(first_amount) AS DECIMAL(38,2)) AS total_spend,
       CAST(SUM(products) AS BIGINT) AS total_products, MAX(mx) AS max_amount, MIN(mn) AS min_amount,
       COUNT(*) AS orders, CAST(SUM(n) AS BIGINT) AS deliveries, MAX(last_seq) AS last_seq
FROM orders GROUP BY user_id
"""


def redelivery_report(events: DataFrame) -> DataFrame:
    """Orders delivered more than once per user: how often, how late, and whether amounts disagree."""
    per_amount = events.groupBy("user_id", "order_id", "amount").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("seq").alias("_first_seq"),
        F.min_by(F.unix_micros("ingest_ts"), "seq").alias("_first_us"),
        F.max("seq").alias("_last_seq"),
        F.max_by(F.unix_micros("ingest_ts"), "seq").alias("_last_us"),
    )
    orders = per_amount.groupBy("user_id", "order_id").agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.min("_first_seq").alias("first_seq"),
        F.min_by("amount", "_first_seq").alias("first_amount"),
        F.min_by("_first_us", "_first_seq").alias("_first_us"),
        F.max_by("_last_us", "_last_seq").alias("_last_us"),
        F.count(F.lit(1)).alias("amounts"),
    )
    gap_us = F.col("_last_us") - F.col("_first_us")
    return orders.where(F.col("deliveries") >= 2).select(
        "user_id",
        "order_id",
        "deliveries",
        "first_seq",
        "first_amount",
        "amounts",
        (F.col("amounts") > 1).alias("conflicting"),
        F.when(gap_us >= 0, F.floor(gap_us / F.lit(1_000_000)))
        .otherwise(F.ceil(gap_us / F.lit(1_000_000)))
        .cast("bigint")
        .alias("last_gap_seconds"),
    )


REDELIVERY_REPORT_SQL = """
SELECT user_id, order_id, COUNT(*) AS deliveries, MIN(seq) AS first_seq,
       arg_min(amount, seq) AS first_amount, COUNT(DISTINCT amount) AS amounts,
       COUNT(DISTINCT amount) > 1 AS conflicting,
       CAST(TRUNC((epoch_us(arg_max(ingest_ts, seq)) - epoch_us(arg_min(ingest_ts, seq))) / 1000000) AS BIGINT)
         AS last_gap_seconds
FROM purchase_events GROUP BY user_id, order_id HAVING COUNT(*) >= 2
"""


def order_id_collisions(events: DataFrame) -> DataFrame:
    """Order ids used by two or more users (the dedup counts them once per user)."""
    pairs = events.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    out = pairs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_n").cast("bigint").alias("rows")
    )
    return out.where(F.col("users") >= 2)


ORDER_ID_COLLISIONS_SQL = """
SELECT order_id, COUNT(DISTINCT user_id) AS users, COUNT(*) AS rows
FROM purchase_events GROUP BY order_id HAVING COUNT(DISTINCT user_id) >= 2
"""


def daily_dedup_spend(events: DataFrame) -> DataFrame:
    """Daily revenue by UTC day of order, counting each order at its first delivery only."""
    firsts = first_deliveries(events, ["order_ts", "amount", "products"])
    day = firsts.select(
        "user_id",
        utc_date(F.col("order_ts")).alias("day"),
        "amount",
        F.coalesce(F.col("products").cast("bigint"), F.lit(0).cast("bigint")).alias("items"),
    )
    per_buyer = day.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_spend"), F.sum("items").alias("_items")
    )
    return per_buyer.groupBy("day").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_spend").cast(MONEY).alias("spend"),
        F.sum("_items").cast("bigint").alias("items"),
    )


DAILY_DEDUP_SPEND_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, order_id ORDER BY seq) AS n
                 FROM purchase_events) WHERE n = 1)
SELECT CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS buyers,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS spend, CAST(SUM(COALESCE(products, 0)) AS BIGINT) AS items
FROM firsts GROUP BY 1
"""


def monthly_user_spend(events: DataFrame) -> DataFrame:
    """Per user and UTC month of order: first deliveries, their spend, and the user's total so far.

    Orders count once, at their first delivery. Rows are aggregated to one row
    per (user, month) before the running total, so the window covers a user's
    months, never their deliveries.
    """
    firsts = first_deliveries(events, ["order_ts", "amount"])
    monthly = firsts.groupBy("user_id", F.trunc(utc_date(F.col("order_ts")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY).alias("spend")
    )
    upto = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("total_spend", F.sum("spend").over(upto).cast(MONEY))


MONTHLY_USER_SPEND_SQL = """
WITH firsts AS (
  SELECT user_id, arg_min(order_ts, seq) AS order_ts, arg_min(amount, seq) AS amount
  FROM purchase_events GROUP BY user_id, order_id),
monthly AS (
  SELECT user_id, CAST(date_trunc('month', CAST(order_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend
  FROM firsts GROUP BY 1, 2)
SELECT user_id, month, orders, spend,
       CAST(SUM(spend) OVER (PARTITION BY user_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS total_spend
FROM monthly
"""


def spend_gaps(
    events: DataFrame, min_gap_seconds: int = TWO_DAYS_SECONDS, settings: ScanSettings | None = None
) -> DataFrame:
    """Rows whose order time is at least ``min_gap_seconds`` after the user's previous row's."""
    rows = events.select("user_id", "seq", F.unix_micros("order_ts").alias("_ts"))
    seg = segment_hot_keys(rows, ["user_id"], "seq", settings)
    out = running(
        seg, ["seq"], [previous("previous_seq", F.col("seq")), previous("_prev_ts", F.col("_ts"))]
    )
    gap_us = F.col("_ts") - F.col("_prev_ts")
    return out.where(F.col("previous_seq").isNotNull() & (gap_us >= F.lit(min_gap_seconds * 1_000_000))).select(
        "user_id", "seq", "previous_seq", F.floor(gap_us / F.lit(1_000_000)).cast("bigint").alias("gap_seconds")
    )


SPEND_GAPS_SQL = """
SELECT user_id, seq, previous_seq, (epoch_us(order_ts) - prev_us) // 1000000 AS gap_seconds FROM (
  SELECT user_id, seq, order_ts,
         LAG(seq) OVER (PARTITION BY user_id ORDER BY seq) AS previous_seq,
         LAG(epoch_us(order_ts)) OVER (PARTITION BY user_id ORDER BY seq) AS prev_us
  FROM purchase_events)
WHERE previous_seq IS NOT NULL AND epoch_us(order_ts) - prev_us >= 172800000000
"""


def volatile_users(
    events: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD, settings: ScanSettings | None = None
) -> DataFrame:
    """Users ranked by how often consecutive amounts differ by more than ``threshold``."""
    rows = events.select("user_id", "seq", "amount")
    seg = segment_hot_keys(rows, ["user_id"], "seq", settings)
    out = running(seg, ["seq"], [previous("_prev", F.col("amount"))])
    jump = (F.col("_prev").isNotNull() & (F.abs(F.col("amount") - F.col("_prev")) > F.lit(threshold))).cast("int")
    users = out.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(jump).cast("bigint").alias("jumps")
    )
    rate = F.when(F.col("deliveries") > 1, F.col("jumps") / (F.col("deliveries") - 1))
    return users.select("user_id", "deliveries", "jumps", rate.cast("double").alias("jump_rate"))


VOLATILE_USERS_SQL = """
SELECT user_id, COUNT(*) AS deliveries,
       CAST(SUM(CASE WHEN prev IS NOT NULL AND ABS(amount - prev) > 20.00 THEN 1 ELSE 0 END) AS BIGINT) AS jumps,
       CASE WHEN COUNT(*) > 1 THEN
         SUM(CASE WHEN prev IS NOT NULL AND ABS(amount - prev) > 20.00 THEN 1 ELSE 0 END) / (COUNT(*) - 1)
       END AS jump_rate
FROM (SELECT user_id, amount, LAG(amount) OVER (PARTITION BY user_id ORDER BY seq) AS prev FROM purchase_events)
GROUP BY user_id
"""


def purchase_report(
    events: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD, settings: ScanSettings | None = None
) -> DataFrame:
    """Both report branches from one read and one window pass, tagged by ``branch``.

    ``amount``: rows whose amount moved more than ``threshold`` from the user's
    previous row, value = the amount with two decimals. ``products``: every row,
    value = the user's running item count.
    """
    rows = events.select("user_id", "seq", "amount", "products")
    seg = segment_hot_keys(rows, ["user_id"], "seq", settings)
    item = F.coalesce(F.col("products").cast("bigint"), F.lit(0).cast("bigint"))
    out = running(seg, ["seq"], [previous("_prev", F.col("amount")), running_sum("_items", item)])
    moved = F.col("_prev").isNotNull() & (F.abs(F.col("amount") - F.col("_prev")) > F.lit(threshold))
    branches = F.array(
        F.struct(F.lit("amount").alias("branch"), F.when(moved, F.col("amount").cast("string")).alias("value")),
        F.struct(F.lit("products").alias("branch"), F.col("_items").cast("string").alias("value")),
    )
    tagged = out.select("user_id", "seq", F.inline(branches))
    return tagged.where(F.col("value").isNotNull()).select("branch", "user_id", "seq", "value")


PURCHASE_REPORT_SQL = """
WITH w AS (
  SELECT user_id, seq, amount,
         LAG(amount) OVER (PARTITION BY user_id ORDER BY seq) AS prev,
         SUM(COALESCE(products, 0)) OVER (PARTITION BY user_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS items
  FROM purchase_events)
SELECT 'amount' AS branch, user_id, seq, CAST(amount AS VARCHAR) AS value FROM w
WHERE prev IS NOT NULL AND ABS(amount - prev) > 20.00
UNION ALL
SELECT 'products', user_id, seq, CAST(CAST(items AS BIGINT) AS VARCHAR) FROM w
"""


def cohort_retention(events: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy in that and later months, and for how much.

    An order counts once, at its first delivery, in the UTC month it was placed. Returns
    ``cohort, month, months_since, cohort_users, buyers, retention, spend``.
    """
    orders = (
        events.groupBy("user_id", "order_id")
        .agg(F.min_by(F.struct("order_ts", "amount"), "seq").alias("o"))
        .select("user_id", F.trunc(utc_date(F.col("o.order_ts")), "month").alias("month"), F.col("o.amount").alias("amount"))
    )
    by_month = orders.groupBy("user_id", "month").agg(F.sum("amount").alias("amount"))
    first = by_month.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    months = F.months_between("month", "cohort").cast("int")
    return (
        by_month.join(first, "user_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("amount").cast("decimal(38,2)").alias("spend"))
        .join(sizes, "cohort")
        .select(
            "cohort", "month", months.alias("months_since"), "cohort_users", "buyers",
            (F.col("buyers") / F.col("cohort_users")).alias("retention"), "spend",
        )
    )


COHORT_RETENTION_SQL = """
WITH o AS (SELECT user_id, order_id, arg_min(order_ts, seq) AS ts, arg_min(amount, seq) AS amount
           FROM purchase_events GROUP BY ALL),
m AS (SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS month, amount FROM o),
c AS (SELECT user_id, MIN(month) AS cohort FROM m GROUP BY user_id),
n AS (SELECT cohort, COUNT(*) AS cohort_users FROM c GROUP BY cohort)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_users,
       COUNT(DISTINCT user_id) AS buyers, COUNT(DISTINCT user_id) / cohort_users AS retention,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS spend
FROM m JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY cohort, month, cohort_users
"""
