"""Who the customers are: value scores, activity by day, and orders expected next month.

Orders count once, at their first delivery. Per-user results come from grouped aggregates; only
tables with a row per day, or per range of a value, are ever ordered as a whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.parsing import utc_date
from spendtrail.operators.running import MONEY, utc
from spendtrail.session import fresh_dir

SCORES = 5


def score_cuts(users: DataFrame, column: str, scores: int = SCORES) -> list:
    """The smallest value of each score from 2 up; None for a score that nobody has.

    A value's score is 1 + floor(scores * b / n) for n users of whom b have a lower value. Users
    are counted per value, the values are range-partitioned, and each range starts from the
    count of those before it, so no task orders all users.
    """
    spark, path = users.sparkSession, fresh_dir(users.sparkSession, "value-counts")
    counts = users.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    earlier = lambda window, order: F.coalesce(
        F.sum("n").over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"))
    # One row a partition.
    before = F.broadcast(parts.select("part", earlier(Window.partitionBy(), "part").alias("before"), F.sum("n").over(Window.partitionBy()).alias("all")))
    below = earlier(Window.partitionBy("part"), "value") + F.col("before")
    ranked = counts.join(before, "part").select("value", "all", below.alias("below"))
    reached = lambda k: F.min(F.when(F.col("below") * scores >= F.col("all") * k, F.col("value")))
    return list(ranked.agg(*[reached(k).alias(f"score{k}") for k in range(1, scores)]).first())


def customer_values(purchases: DataFrame) -> DataFrame:
    """Each user's latest day, purchases and spend, with a score from 1 to 5 for each.

    ``purchases`` has ``user_id, day, amount``, a row per purchase. Equal values score alike.
    """
    path = fresh_dir(purchases.sparkSession, "customers")
    purchases.groupBy("user_id").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast(MONEY).alias("spend")
    ).write.parquet(path)
    users = purchases.sparkSession.read.parquet(path)

    def score(column: str) -> Column:
        total = F.lit(1)
        for cut in score_cuts(users, column):
            if cut is not None:
                total = total + (F.col(column) >= F.lit(cut)).cast("int")
        return total

    return users.select(
        "*", score("last_day").alias("recency"), score("purchases").alias("frequency"), score("spend").alias("monetary")
    )


CUSTOMER_VALUES_SQL = """
WITH f AS (SELECT string_split(line, ',') AS p FROM purchase_lines WHERE NOT starts_with(line, 'user')),
v AS (
  SELECT TRY_CAST(trim(p[1]) AS BIGINT) AS user_id, CAST(try_strptime(p[2], '%Y%m%d') AS DATE) AS day,
         CASE WHEN regexp_matches(trim(p[4]), '^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})$')
              THEN TRY_CAST(trim(p[4]) AS DECIMAL(38,2)) END AS amount
  FROM f WHERE len(p) >= 4 AND regexp_matches(trim(p[1]), '^[+-]?[0-9]+$') AND regexp_matches(p[2], '^[0-9]{8}$')),
u AS (
  SELECT user_id, MAX(day) AS last_day, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend
  FROM v WHERE user_id IS NOT NULL AND day IS NOT NULL AND amount IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_day) - 1) // COUNT(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary
FROM u
"""


def first_deliveries(events: DataFrame, *columns: str) -> DataFrame:
    """One row per (user, order), with the columns of its first delivery."""
    first = F.min_by(F.struct(*columns), "seq").alias("o")
    return events.groupBy("user_id", "order_id").agg(first).select("user_id", "order_id", "o.*")


def active_customers(events: DataFrame) -> DataFrame:
    """Distinct buyers of each day, of the 7 and the 30 days up to it, and how many are new or returned.

    A returned buyer had no order for 30 days or more. Each order day of a user keeps the user active
    until the period ends or the next order day begins, so a user enters and leaves the count of
    active users once per order day, and nobody is counted twice.
    """
    days = first_deliveries(events, "order_ts").select("user_id", utc_date(F.col("order_ts")).alias("day")).distinct()
    own = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("last", F.lag("day").over(own)).withColumn("next", F.lead("day").over(own))
    change = lambda day, **values: F.struct(
        day.alias("day"), *[F.lit(values.get(c, 0)).cast("int").alias(c) for c in ("buyers", "week", "month", "new", "returned")]
    )
    leaves = lambda length: F.least(F.date_add("day", length), F.coalesce("next", F.date_add("day", length)))
    moves = days.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("day"),
                    F.lit(1).alias("buyers"),
                    F.lit(1).alias("week"),
                    F.lit(1).alias("month"),
                    F.col("last").isNull().cast("int").alias("new"),
                    F.coalesce(F.date_diff("day", "last") >= 30, F.lit(False)).cast("int").alias("returned"),
                ),
                change(leaves(7), week=-1),
                change(leaves(30), month=-1),
            )
        )
    )
    by_day = moves.groupBy("day").agg(*[F.sum(c).alias(c) for c in moves.columns[1:]])
    so_far = Window.orderBy("day")  # a row for each calendar day at most
    active = by_day.select(
        "day",
        "buyers",
        F.sum("week").over(so_far).alias("buyers_7d"),
        F.sum("month").over(so_far).alias("buyers_30d"),
        F.col("new").alias("new_buyers"),
        F.col("returned").alias("returned_buyers"),
    )
    return active.where("buyers > 0")


ACTIVE_CUSTOMERS_SQL = """
WITH o AS (SELECT user_id, CAST(arg_min(order_ts, seq) AS DATE) AS day FROM purchase_events GROUP BY user_id, order_id),
d AS (SELECT DISTINCT user_id, day FROM o),
l AS (SELECT *, LAG(day) OVER (PARTITION BY user_id ORDER BY day) AS last FROM d),
n AS (SELECT DISTINCT day FROM d)
SELECT n.day, COUNT(DISTINCT l.user_id) FILTER (l.day = n.day) AS buyers,
       COUNT(DISTINCT l.user_id) FILTER (l.day > n.day - 7) AS buyers_7d, COUNT(DISTINCT l.user_id) AS buyers_30d,
       COUNT(*) FILTER (l.day = n.day AND last IS NULL) AS new_buyers,
       COUNT(*) FILTER (l.day = n.day AND n.day - last >= 30) AS returned_buyers
FROM n JOIN l ON l.day <= n.day AND l.day > n.day - 30 GROUP BY n.day
"""


def revenue_settling(events: DataFrame) -> DataFrame:
    """How much of each order day's revenue was known so many days after it."""
    orders = first_deliveries(events, "order_ts", "ingest_ts", "amount")
    day = utc_date(F.col("order_ts"))
    landed = orders.groupBy(day.alias("order_day"), F.date_diff(utc_date(F.col("ingest_ts")), day).alias("days_after")).agg(
        F.count(F.lit(1)).alias("new_orders"), F.sum("amount").cast(MONEY).alias("new_spend")
    )
    whole = Window.partitionBy("order_day")
    so_far = whole.orderBy("days_after")
    known = F.sum("new_orders").over(so_far)
    return landed.select(
        "*",
        known.alias("known_orders"),
        F.sum("new_spend").over(so_far).cast(MONEY).alias("known_spend"),
        (known / F.sum("new_orders").over(whole)).alias("known_share"),
    )


REVENUE_SETTLING_SQL = """
WITH o AS (
  SELECT CAST(arg_min(order_ts, seq) AS DATE) AS order_day, CAST(arg_min(ingest_ts, seq) AS DATE) AS landed,
         arg_min(amount, seq) AS amount
  FROM purchase_events GROUP BY user_id, order_id),
g AS (SELECT order_day, landed - order_day AS days_after, COUNT(*) AS n, SUM(amount) AS s FROM o GROUP BY ALL)
SELECT order_day, days_after, n, CAST(s AS DECIMAL(38,2)),
       CAST(SUM(n) OVER w AS BIGINT), CAST(SUM(s) OVER w AS DECIMAL(38,2)),
       SUM(n) OVER w / SUM(n) OVER (PARTITION BY order_day)
FROM g WINDOW w AS (PARTITION BY order_day ORDER BY days_after)
"""


def repeat_purchase_forecast(
    events: DataFrame,
    before: datetime = utc("2024-01-01"),
    last: datetime = utc("2024-02-01"),
    now: datetime = utc("2024-03-01"),
    until: datetime = utc("2024-04-01"),
) -> DataFrame:
    """Expect each customer's orders from ``now`` to ``until``, beside those they then placed.

    Every customer is taken to order at a steady rate of their own, and the rates to follow a gamma
    distribution. How alike the customers' counts of the last two months are tells how far the rates
    spread; a customer's forecast lies between their own average and everybody's accordingly. Only
    deliveries that had landed by ``now`` take part. Returns ``user_id, february_orders`` (orders from
    ``last`` to ``now``), ``actual_orders`` and ``predicted_orders``.
    """
    within = lambda start, end: F.count(F.when((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end)), 1))
    known = first_deliveries(events.where(F.col("ingest_ts") < F.lit(now)), "order_ts").where(F.col("order_ts") < F.lit(now))
    path = fresh_dir(events.sparkSession, "order-counts")
    known.groupBy("user_id").agg(within(before, last).alias("earlier"), within(last, now).alias("february_orders")).write.parquet(path)
    users = events.sparkSession.read.parquet(path)
    mean, shared = users.agg(
        F.avg((F.col("earlier") + F.col("february_orders")) / 2), F.covar_pop("earlier", "february_orders")
    ).first()
    # Customers who all order alike show no covariance: everybody then gets the mean.
    months = mean / shared if shared and shared > 0 else None
    own = F.col("earlier") + F.col("february_orders")
    predicted = (own + F.lit(mean * months)) / F.lit(2 + months) if months is not None else F.lit(mean or 0.0)
    actual = first_deliveries(events, "order_ts").groupBy("user_id").agg(within(now, until).alias("actual_orders"))
    return users.join(actual, "user_id", "left").select(
        "user_id", "february_orders", F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"), predicted.cast("double").alias("predicted_orders")
    )
