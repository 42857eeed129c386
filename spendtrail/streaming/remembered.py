"""Repeats and expiring spend over a stream, each micro-batch computed as one table.

Both remember orders, by a row for each (user, order) beside the checkpoint
(:mod:`spendtrail.streaming.commits`). These rows meet the next deliveries in one shuffle. As in :mod:`spendtrail.streaming.carried`, a micro-batch writes what it adds
and every sixteenth writes all that is still needed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.operators.expiry import NO_DELIVERY, OPENING_SEQ, STATE_SCHEMA, fold_onward, fold_segments
from spendtrail.operators.running import cents_to_money
from spendtrail.operators.scan import ScanSettings, hot_key_table, written
from spendtrail.streaming.carried import earlier_rows, merges, of_batch
from spendtrail.streaming.commits import Attempt

ORDER = ["user_id", "order_id"]
FIRSTS = "first_deliveries"
FIRST_SCHEMA = "user_id long, order_id long, first struct<seq: long, amount: decimal(18,2)>"
ORDERS = "orders"
ORDER_PLACES = "user_id long, order_id long, place long"
USERS = "users"
USER_STATES = "user_id long, state struct<clear: long, write: long, spent: long>, active long"


def repeats(attempt: Attempt, batch: DataFrame) -> DataFrame:
    """The micro-batch's repeats of a (user, order), with the first delivery that each repeats."""
    rows = batch.select(*ORDER, "seq", "amount", F.struct("seq", "amount").alias("first"))
    earlier = earlier_rows(attempt, FIRSTS, FIRST_SCHEMA)
    if earlier is not None:
        earlier = earlier.drop("batch")
        rows = rows.unionByName(of_batch(earlier, rows, ORDER), allowMissingColumns=True)
    so_far = Window.partitionBy(*ORDER).orderBy(F.col("seq").asc_nulls_first())
    found = rows.withColumn("first", F.first("first").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.withColumn("again", F.row_number().over(so_far) > 1).where("seq is not null")
    found = attempt.write("deliveries", found)

    firsts = found.where("not again").select(*ORDER, "first")
    attempt.write(FIRSTS, firsts.unionByName(earlier) if earlier is not None and merges(attempt) else firsts)
    return found.where("again").select(
        *ORDER,
        "seq",
        F.col("first.seq").alias("first_seq"),
        F.col("first.amount").alias("first_amount"),
        "amount",
        (F.col("amount") == F.col("first.amount")).alias("same_amount"),
    )


@dataclass(frozen=True)
class Expiry:
    """When a user's total and seen orders are forgotten.

    ttl: time from the last accepted order, in microseconds of order time.
    idle: wall-clock milliseconds without an accepted order after which a user is reclaimed.
    """

    ttl: int
    idle: int | None


def _latest(users: DataFrame, now: int, expiry: Expiry) -> DataFrame:
    """Each user's latest state, without users to reclaim."""
    latest = users.groupBy("user_id").agg(F.max_by("state", "batch").alias("state"), F.max("active").alias("active"))
    return latest if expiry.idle is None else latest.where(F.lit(now) - F.col("active") < expiry.idle)


def expiring_spend(
    attempt: Attempt, batch: DataFrame, expiry: Expiry, settings: ScanSettings | None = None
) -> tuple[DataFrame, int]:
    """The micro-batch's running spend, each user going on from what is remembered, and the last place.

    A delivery's place is its ``seq``, moved up if earlier micro-batches went beyond it. An order is
    seen if its previous delivery is not placed before the user's last clear, so orders that a clear
    has made void need no mark (see :mod:`spendtrail.operators.expiry`).
    """
    now = int(time.time() * 1000)
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    moved = max(0, attempt.start + 1 - (low or 0))
    clock = F.unix_micros("order_ts")
    cents = F.coalesce((F.col("amount") * 100).cast("bigint"), F.lit(0).cast("bigint"))
    rows = batch.select(*ORDER, (F.col("seq") + moved).alias("seq"), clock.alias("ts_us"), cents.alias("cents"))

    orders, known = earlier_rows(attempt, ORDERS, ORDER_PLACES), None
    if orders is not None:
        orders = orders.drop("batch")
        known = of_batch(orders, rows, ORDER).withColumnRenamed("place", "seq")
    users = earlier_rows(attempt, USERS, USER_STATES)
    openings = None if users is None else _latest(of_batch(users, rows, ["user_id"]), now, expiry).select("user_id", "state.*")
    folded = attempt.write("folded", _folded(rows, known, openings, expiry.ttl, settings))

    state = F.struct(F.col("clear"), F.col("last_write").alias("write"), F.col("total_cents").alias("spent"))
    active = F.max(F.when(F.col("accepted"), F.lit(now).cast("bigint"))).alias("active")
    new_users = folded.groupBy("user_id").agg(F.max_by(state, "seq").alias("state"), active)
    places = rows.select(*ORDER, F.col("seq").alias("place"))
    if users is not None and merges(attempt):
        new_users = new_users.withColumn("batch", F.lit(attempt.batch).cast("bigint"))
        new_users = attempt.write(USERS, _latest(users.unionByName(new_users), now, expiry))
        live = places.unionByName(orders).join(new_users.select("user_id", "state.clear"), "user_id").where("place >= clear")
        places = live.groupBy(*ORDER).agg(F.max("place").alias("place"))
    else:
        attempt.write(USERS, new_users)
    attempt.write(ORDERS, places)
    money = cents_to_money(F.col("total_cents")).alias("total_spend")
    return folded.select("user_id", (F.col("seq") - moved).alias("seq"), money, "reset"), (high or 0) + moved


def _placed(rows: DataFrame) -> DataFrame:
    """New rows with ``_earlier``, the place of the same order's previous delivery."""
    earlier = F.lag("seq").over(Window.partitionBy(*ORDER).orderBy("seq"))
    placed = rows.withColumn("_earlier", F.coalesce("clear", earlier, F.lit(NO_DELIVERY)))
    return placed.where("cents is not null").drop("order_id", "clear")


def _folded(
    rows: DataFrame, known: DataFrame | None, openings: DataFrame | None, ttl: int, settings: ScanSettings | None
) -> DataFrame:
    """Fold each user's rows in order, those of users with very many in segments.

    ``known`` has the places of orders in earlier micro-batches. It meets the rows and the users'
    states in one shuffle by user, in which the rows are then folded.
    """
    hot, split = hot_key_table(rows, ["user_id"], settings), None
    rows = rows.withColumn("clear", F.lit(None).cast("bigint"))
    known = rows if known is None else rows.unionByName(known, allowMissingColumns=True)
    if hot is not None:
        hot = hot.select("user_id")
        many = written(_placed(known.join(hot, "user_id", "left_semi")), "placed-orders")
        split = fold_segments(many, ttl, settings, openings)
        known = known.join(hot, "user_id", "left_anti")
    if openings is not None:
        opening = F.lit(OPENING_SEQ).cast("bigint").alias("seq")
        state = ["clear", F.col("write").alias("ts_us"), F.col("spent").alias("cents")]
        known = known.unionByName(openings.select("user_id", opening, *state), allowMissingColumns=True)
    ordered = _placed(known.repartition("user_id")).sortWithinPartitions("user_id", "seq", "_earlier")
    whole = ordered.mapInPandas(fold_onward(ttl), STATE_SCHEMA)
    return whole if split is None else whole.unionByName(split)
