"""Running metrics per user over a stream, each micro-batch computed as one table.

A micro-batch's rows go through the same segmented scan as whole tables do
(:mod:`spendtrail.operators.scan`), so a user with most of the rows is spread over several
tasks. What a user brings from earlier micro-batches enters as an opening row before the
user's first. The values after the batch are written beside its results and count together
with them (:mod:`spendtrail.streaming.commits`).

A micro-batch writes the values of its own users; every ``MERGE_EVERY``-th writes those of all
users, so at most that many tables are read to find a user's latest.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.bits import word_of
from spendtrail.operators.ledger import OPENING_SEQ, continue_orders
from spendtrail.operators.running import DEFAULT_THRESHOLD, MONEY
from spendtrail.operators.scan import (
    Agg,
    ScanSettings,
    previous,
    running,
    running_max,
    running_min,
    running_sum,
    segment_hot_keys,
)
from spendtrail.streaming.commits import Attempt, committed, progress
from spendtrail.streaming.runs import run_batches

RUNNING = "running"
VALUES = "values"
WORDS = "seen_words"
USER_TOTALS = f"user_id long, total_spend {MONEY}, old_ids long, old_words long, active long, since long"
WORD_BITS = "user_id long, word long, bits long"
MERGE_EVERY = 16
SMALL_BATCH = 1_000_000  # rows; what is remembered is first cut to the keys of a micro-batch up to this size


@dataclass(frozen=True)
class Metric:
    """A running metric.

    deliveries: the stream's rows as a micro-batch needs them.
    rows: a micro-batch to (user_id, seq, values, emits); only rows that emit are in the result.
    last: how each value after a batch follows from the opening row and the batch's rows.
    aggs: the running columns.
    result: the scanned rows to the metric's output, of the schema ``output``.
    """

    rows: Callable[[DataFrame], DataFrame]
    last: dict[str, Column]
    aggs: list[Agg]
    result: Callable[[DataFrame], DataFrame]
    output: str


@dataclass(frozen=True)
class OncePerOrder:
    """Running spend that counts a redelivered order once; its columns are the schema ``output``.

    lifetime: wall-clock milliseconds without a new order after which a user's total and orders are forgotten.
    """

    output: str
    lifetime: int | None = None


def _simple(**values: Column) -> Callable[[DataFrame], DataFrame]:
    named = [value.alias(name) for name, value in values.items()]
    return lambda batch: batch.select("user_id", "seq", *named, F.lit(True).alias("emits"))


def item_count() -> Metric:
    """Each user's running item count after every delivery; null items count as 0."""
    return Metric(
        rows=_simple(items=F.coalesce(F.col("products").cast("bigint"), F.lit(0).cast("bigint"))),
        last={"items": F.sum("items")},
        aggs=[running_sum("total_products", F.col("items"))],
        result=lambda out: out.select("user_id", "seq", "total_products"),
        output="user_id long, seq long, total_products long",
    )


def extremes() -> Metric:
    """Each user's largest and smallest amount so far."""
    return Metric(
        rows=_simple(high=F.col("amount"), low=F.col("amount")),
        last={"high": F.max("high"), "low": F.min("low")},
        aggs=[running_max("max_amount", F.col("high")), running_min("min_amount", F.col("low"))],
        result=lambda out: out.select("user_id", "seq", "max_amount", "min_amount"),
        output="user_id long, seq long, max_amount decimal(18,2), min_amount decimal(18,2)",
    )


def _moved(threshold: Decimal) -> Column:
    return F.abs(F.col("amount") - F.col("_before")) > F.lit(threshold)


def spend_changes(threshold: Decimal = DEFAULT_THRESHOLD) -> Metric:
    """Deliveries whose amount moved more than ``threshold`` from the user's previous one."""
    return Metric(
        rows=_simple(amount=F.col("amount")),
        last={"amount": F.max_by("amount", "seq")},
        aggs=[previous("_before", F.col("amount"))],
        result=lambda out: out.where(_moved(threshold)).select("user_id", "seq", "amount"),
        output="user_id long, seq long, amount decimal(18,2)",
    )


def purchase_report(threshold: Decimal = DEFAULT_THRESHOLD) -> Metric:
    """Large spend changes and running item counts in one tagged result: branch, user_id, seq, value."""
    change = F.when(_moved(threshold), F.col("amount").cast("string"))
    branches = F.array(
        F.struct(F.lit("amount").alias("branch"), change.alias("value")),
        F.struct(F.lit("products").alias("branch"), F.col("total_products").cast("string").alias("value")),
    )
    items = F.coalesce(F.col("products").cast("bigint"), F.lit(0).cast("bigint"))
    return Metric(
        rows=_simple(amount=F.col("amount"), items=items),
        last={"amount": F.max_by("amount", "seq"), "items": F.sum("items")},
        aggs=[previous("_before", F.col("amount")), running_sum("total_products", F.col("items"))],
        result=lambda out: out.select("user_id", "seq", F.inline(branches))
        .where(F.col("value").isNotNull())
        .select("branch", "user_id", "seq", "value"),
        output="branch string, user_id long, seq long, value string",
    )


def spend() -> Metric:
    """Each user's running spend, every row counted."""
    return Metric(
        rows=_simple(spent=F.col("amount").cast(MONEY)),
        last={"spent": F.sum("spent").cast(MONEY)},
        aggs=[running_sum("total_spend", F.col("spent"))],
        result=lambda out: out.select("user_id", "seq", F.col("total_spend").cast(MONEY).alias("total_spend")),
        output=f"user_id long, seq long, total_spend {MONEY}",
    )


SPEND_ONCE = f"user_id long, seq long, total_spend {MONEY}"


def spend_once_per_order() -> OncePerOrder:
    """Each user's running spend, a redelivered order counted once."""
    return OncePerOrder(SPEND_ONCE)


def spend_with_seen_ids() -> OncePerOrder:
    """As :func:`spend_once_per_order`, with the user's seen ids and their non-empty 64-id words so far."""
    return OncePerOrder(f"{SPEND_ONCE}, seen_ids long, seen_words long")


def _latest_users(users: DataFrame, now: int, lifetime: int | None) -> DataFrame:
    """Each user's latest totals, without users to forget."""
    totals = [F.max_by(name, "batch").alias(name) for name in ("total_spend", "old_ids", "old_words")]
    latest = users.groupBy("user_id").agg(*totals, F.max("active").alias("active"), F.max("since").alias("since"))
    return latest if lifetime is None else latest.where(F.lit(now) - F.col("active") < lifetime)


def _live_words(words: DataFrame, users: DataFrame, lifetime: int | None) -> DataFrame:
    """Words that were written since their user was last forgotten."""
    if lifetime is None:
        return words
    users = users.select(F.col("user_id").alias("_user"), "since")
    return words.join(users, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("batch") >= F.col("since"))).drop("_user", "since")


def _fold_once(
    attempt: Attempt, batch: DataFrame, metric: OncePerOrder, settings: ScanSettings | None, table: str = "deliveries"
) -> DataFrame:
    """The micro-batch goes on from the words and totals of earlier ones as deliveries do from a ledger.

    Its rows are written to ``table``, with what the users' new values need beside the metric's columns.
    """
    now, number = int(time.time() * 1000), F.lit(attempt.batch).cast("bigint")
    rows = batch.select("user_id", "seq", "order_id", F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount"))
    users, words = earlier_rows(attempt, VALUES, USER_TOTALS), earlier_rows(attempt, WORDS, WORD_BITS)
    totals = known = None
    if users is not None:
        small = rows.count() <= SMALL_BATCH
        totals = _latest_users(cut_to(users, rows, ["user_id"]) if small else users, now, metric.lifetime)
        known = cut_to(words, rows.withColumn("word", word_of(F.col("order_id"))), ["user_id", "word"]) if small else words
        known = _live_words(known, totals, metric.lifetime).drop("batch")
    folded = continue_orders(rows, totals, known, settings).withColumn("known", F.col("_opened").isNotNull())
    output = [name.split()[0] for name in metric.output.split(", ")]
    folded = attempt.write(table, folded.select(*output, "accepted", "known", "word", "added"))
    sizes = {old: new for old, new in (("old_ids", "seen_ids"), ("old_words", "seen_words")) if new in output}

    new_users = folded.groupBy("user_id").agg(
        F.max_by("total_spend", "seq").alias("total_spend"),
        *[F.max_by(new, "seq").alias(old) for old, new in sizes.items()],
        F.max(F.when(F.col("accepted"), F.lit(now).cast("bigint"))).alias("active"),
        F.max(F.when(~F.col("known"), number)).alias("since"),
    )
    new_words = folded.where("added is not null").select("user_id", "word", F.col("added").alias("bits"))
    if users is not None and merges(attempt):
        new_users = _latest_users(users.unionByName(new_users.withColumn("batch", number), allowMissingColumns=True), now, metric.lifetime)
        new_users = attempt.write(VALUES, new_users)
        both = _live_words(words.unionByName(new_words.withColumn("batch", number)), new_users, metric.lifetime)
        new_words = both.groupBy("user_id", "word").agg(F.bit_or("bits").alias("bits"))
    else:
        attempt.write(VALUES, new_users)
    attempt.write(WORDS, new_words)
    return folded.select(*output)


def _latest(values: DataFrame, names: list[str]) -> DataFrame:
    return values.groupBy("user_id").agg(*[F.max_by(name, "batch").alias(name) for name in names])


def merges(attempt: Attempt) -> bool:
    """Whether this micro-batch writes what is remembered of all keys, not only of its own."""
    return (attempt.batch + 1) % MERGE_EVERY == 0


def earlier_rows(attempt: Attempt, table: str, schema: str) -> DataFrame | None:
    """A table's rows in the micro-batches since the last that wrote those of all keys, with their ``batch``."""
    since = max(attempt.batch // MERGE_EVERY * MERGE_EVERY - 1, 0)
    done = progress(attempt.spark, attempt.out_dir).where(F.col("batch").between(since, attempt.batch - 1))
    root = f"{attempt.out_dir}/{table}"
    paths = [f"{root}/batch={row['batch']}/attempt={row['attempt']}" for row in done.collect()]  # MERGE_EVERY at most
    if not paths:
        return None
    return attempt.spark.read.schema(f"{schema}, batch long").option("basePath", root).parquet(*paths).drop("attempt")


def of_batch(earlier: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The remembered rows, cut to the keys of a small micro-batch, so that only those are shuffled."""
    return earlier if batch.count() > SMALL_BATCH else cut_to(earlier, batch, keys)


def cut_to(earlier: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The remembered rows whose keys a small micro-batch has."""
    wanted = batch.select(*[F.col(key).alias(f"_{key}") for key in keys]).distinct()
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return earlier.join(F.broadcast(wanted), same, "left_semi")


def advance(attempt: Attempt, batch: DataFrame, metric: Metric, settings: ScanSettings | None = None) -> None:
    """Write the metric's rows for a micro-batch and its users' new values; :meth:`Attempt.record` makes them count.

    ``batch`` is read several times, so it must be a written table.
    """
    attempt.write(RUNNING, _advanced(attempt, batch, metric, settings))


def _advanced(attempt: Attempt, batch: DataFrame, metric: Metric, settings: ScanSettings | None) -> DataFrame:
    """Write the users' new values and return the metric's rows."""
    rows, names = metric.rows(batch), list(metric.last)
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("user_id", *names))
    earlier, known = earlier_rows(attempt, VALUES, schema), rows
    if earlier is not None:
        opening = _latest(of_batch(earlier, rows, ["user_id"]), names).select(
            "user_id", F.lit(OPENING_SEQ).cast("bigint").alias("seq"), *names, F.lit(False).alias("emits")
        )
        known = rows.unionByName(opening, allowMissingColumns=True)
    values = known.groupBy("user_id").agg(*[value.alias(name) for name, value in metric.last.items()])
    if earlier is not None and merges(attempt):
        values = _latest(earlier.unionByName(values.withColumn("batch", F.lit(attempt.batch).cast("bigint"))), names)
    attempt.write(VALUES, values)

    seg = segment_hot_keys(known, ["user_id"], "seq", settings, counted=rows)
    return metric.result(running(seg, ["seq", "emits"], metric.aggs).where("emits"))


def fold_batch(
    attempt: Attempt, batch: DataFrame, metric: Metric | OncePerOrder, settings: ScanSettings | None = None
) -> DataFrame:
    """The metric's rows for a micro-batch as it comes; what the next ones need is written."""
    if isinstance(metric, OncePerOrder):
        return _fold_once(attempt, batch, metric, settings)
    return _advanced(attempt, attempt.write("deliveries", batch), metric, settings)


def run_metric(
    deliveries: DataFrame,
    out_dir: str,
    metric: Metric | OncePerOrder,
    settings: ScanSettings | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Take all deliveries that have landed, then stop, and return the metric's rows so far.

    ``out_dir`` holds the results, the users' values and the stream's checkpoint: running again
    with the same folder continues where the last run stopped.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        attempt = Attempt.begin(batch.sparkSession, out_dir, batch_id)
        if attempt:
            if isinstance(metric, OncePerOrder):
                _fold_once(attempt, batch, metric, settings, RUNNING)
            else:
                attempt.write(RUNNING, fold_batch(attempt, batch, metric, settings))
            attempt.record()

    run_batches(deliveries, fold, f"{out_dir}/checkpoint", timeout_s)
    return results(deliveries.sparkSession, out_dir, metric)


def results(spark: SparkSession, out_dir: str, metric: Metric | OncePerOrder) -> DataFrame:
    """The metric's rows of all recorded micro-batches."""
    return committed(spark, out_dir, RUNNING, metric.output).drop("batch", "attempt")
