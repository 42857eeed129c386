"""The per-user ledger of counted order ids, kept as exact 64-id words.

A prior snapshot (``spend_snapshot``: ``user_id``, ``total_spend``,
``seen_order_ids`` array, ``last_write_ts``) says what was counted before the
log. New deliveries continue from it: an order counts when its id is neither in
the snapshot's list nor on an earlier row of the same user.

Seen ids are stored as rows of (user_id, word, bits) (see
:mod:`spendtrail.functions.bits`), never as one array per user, so a user with
millions of ids is spread over many bounded rows and membership is an equi-join
on (user_id, word) plus a bit test.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.bits import bit_of, has_bit, id_from, mask_of, shift_right, word_of
from spendtrail.operators.filters import first_deliveries
from spendtrail.operators.running import MONEY
from spendtrail.operators.scan import (
    SEGMENT,
    ScanSettings,
    Segmented,
    hot_key_table,
    running,
    running_sum,
    segment_hot_keys,
    written,
)

# Opening-balance rows sort before every delivery of their user.
OPENING_SEQ = -(1 << 63)
NO_WORD = 1 << 60  # of opening rows; no order id lies in it


def snapshot_pairs(snapshot: DataFrame) -> DataFrame:
    """(user_id, order_id) for every id listed in the snapshot."""
    return snapshot.select("user_id", F.explode("seen_order_ids").alias("order_id"))


def id_words(pairs: DataFrame) -> DataFrame:
    """(user_id, word, bits) from (user_id, order_id) pairs; duplicates fold into the same bit."""
    return pairs.groupBy("user_id", word_of(F.col("order_id")).alias("word")).agg(
        F.bit_or(mask_of(F.col("order_id"))).alias("bits")
    )


def seen_order_ledger(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each user's counted ids as 64-id words: the log's orders merged with the snapshot's."""
    pairs = events.select("user_id", "order_id").unionByName(snapshot_pairs(snapshot))
    return id_words(pairs)


SEEN_ORDER_LEDGER_SQL = """
WITH pairs AS (
  SELECT user_id, order_id FROM purchase_events
  UNION
  SELECT user_id, UNNEST(seen_order_ids) AS order_id FROM spend_snapshot)
SELECT user_id, order_id >> 6 AS word,
       bit_or(CASE WHEN (order_id & 63) = 63 THEN CAST(-9223372036854775808 AS BIGINT)
                   ELSE CAST(1 AS BIGINT) << CAST(order_id & 63 AS INTEGER) END) AS bits
FROM pairs GROUP BY user_id, order_id >> 6
"""


def expand_words(words: DataFrame) -> DataFrame:
    """(user_id, order_id) back from (user_id, word, bits): the exact inverse of :func:`id_words`."""
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_bit")
    expanded = words.select("user_id", "word", "bits", bit)
    present = shift_right(F.col("bits"), F.col("_bit")).bitwiseAND(F.lit(1).cast("bigint")) == 1
    return expanded.where(present).select(
        "user_id", id_from(F.col("word"), F.col("_bit")).alias("order_id")
    )


def snapshot_words(snapshot: DataFrame) -> DataFrame:
    """The snapshot's seen-id lists as 64-id words."""
    return id_words(snapshot_pairs(snapshot))


def snapshot_totals(snapshot: DataFrame) -> DataFrame:
    """The snapshot's per-user totals: user_id, total_spend, last_write_ts."""
    return snapshot.select("user_id", "total_spend", "last_write_ts")


def mark_seen(events: DataFrame, words: DataFrame, name: str = "seen_before") -> DataFrame:
    """Flag deliveries whose order id the user's ledger words already hold (an equi-join plus a bit test)."""
    keyed = events.withColumn("_word", word_of(F.col("order_id")))
    joined = keyed.join(words.withColumnRenamed("word", "_word"), ["user_id", "_word"], "left")
    bit = F.col("order_id").bitwiseAND(F.lit(63)).cast("int")
    return joined.withColumn(name, has_bit(F.col("bits"), bit)).drop("_word", "bits")


def mark_seen_in_snapshot(events: DataFrame, snapshot: DataFrame, name: str = "seen_before") -> DataFrame:
    """Flag deliveries whose order id the user's snapshot already lists."""
    return mark_seen(events, snapshot_words(snapshot), name)


def snapshot_resends(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """New deliveries re-sending an order the same user's snapshot had already counted."""
    marked = mark_seen_in_snapshot(events.select("seq", "user_id", "order_id", "amount", "feed"), snapshot)
    return marked.where(F.col("seen_before")).select("seq", "user_id", "order_id", "amount", "feed")


SNAPSHOT_RESENDS_SQL = """
SELECT e.seq, e.user_id, e.order_id, e.amount, e.feed FROM purchase_events e
WHERE EXISTS (SELECT 1 FROM spend_snapshot s WHERE s.user_id = e.user_id AND list_contains(s.seen_order_ids, e.order_id))
"""


def _known_words(words: DataFrame) -> DataFrame:
    return words.where("user_id is not null and word is not null")


def _match_words(rows: DataFrame) -> DataFrame:
    """Deliveries among ``rows`` with ``bits``, the ledger's ids in their order's ``word`` (null if none).

    Ledger words are rows without a ``seq``, with the smallest order id of the word, from which
    ``word`` follows here as it does for deliveries. One sort by (user, word, order) tells the rest:
    ``first_of_order`` and ``first_of_word`` mark the smallest ``seq`` of an order and of all orders in
    the word; ``added`` has the bits of all deliveries in the word, on one of them.
    """
    opening = F.col("seq") == OPENING_SEQ
    rows = rows.withColumn("word", F.when(opening, F.lit(NO_WORD).cast("bigint")).otherwise(word_of(F.col("order_id"))))
    word = Window.partitionBy("user_id", "word").orderBy(F.col("order_id").asc_nulls_first(), F.col("seq").asc_nulls_first())
    whole = word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mask = F.when(F.col("seq").isNotNull(), F.coalesce(mask_of(F.col("order_id")), F.lit(1).cast("bigint")))
    again = F.lag("seq").over(word).isNotNull() & F.lag("order_id").over(word).eqNullSafe(F.col("order_id"))
    matched = rows.withColumns(
        {
            "bits": F.bit_or("bits").over(whole),
            "first_of_order": ~again,
            "first_of_word": F.col("seq") == F.min("seq").over(whole),
            "added": F.when(F.lead("seq").over(word).isNull(), F.bit_or(mask).over(whole)),
        }
    )
    return matched.where("seq is not null")


def _spend_once(seg: Segmented) -> DataFrame:
    """Running totals over matched deliveries and opening rows; the latter are left out."""
    opening = F.col("seq") == OPENING_SEQ
    seen = has_bit(F.col("bits"), F.coalesce(bit_of(F.col("order_id")), F.lit(0)))
    rows = seg.df.withColumn("seen_before", seen).withColumn("accepted", ~opening & F.col("first_of_order") & ~seen)
    rows = rows.withColumn("_repeat", ~F.col("accepted"))
    new_word = F.col("accepted") & F.col("first_of_word") & F.col("bits").isNull()
    # Opening totals are wide decimals; apart from them, the amounts stay narrow and are quick to add.
    spent = F.when(~opening, F.when(F.col("accepted"), F.col("amount")).otherwise(0))
    sums = {
        "_spent": spent,
        "_opened": F.col("opened"),
        "seen_ids": F.coalesce("old_ids", F.col("accepted").cast("bigint")),
        "seen_words": F.coalesce("old_words", new_word.cast("bigint")),
    }
    out = running(replace(seg, df=rows), ["seq", "_repeat"], [running_sum(name, value) for name, value in sums.items()])
    total = F.coalesce(F.col("_opened") + F.col("_spent"), F.col("_opened"), F.col("_spent")).cast(MONEY)
    return out.where(~opening).withColumn("total_spend", total)


def continue_orders(
    deliveries: DataFrame, totals: DataFrame | None, words: DataFrame | None, settings: ScanSettings | None = None
) -> DataFrame:
    """Deliveries with their user's running spend, a redelivered order counted once, going on from a ledger.

    ``totals`` has user_id and total_spend, and may have the user's ``old_ids`` and ``old_words``;
    ``words`` has user_id, word and bits. Appended are ``total_spend``, ``seen_before`` (the ledger has
    the order), ``accepted`` (the row added its amount), ``seen_ids`` and ``seen_words`` (their number
    after the row), and ``word`` and ``added``: the bits of a word's deliveries, on one of them.

    Ledger and deliveries meet in one shuffle by user, which serves both the search for repeats and
    the running total. Only users with very many rows are searched by (user, word) and then summed
    in segments.
    """
    none = F.lit(None)
    rows = deliveries.withColumns({"bits": none.cast("bigint"), "opened": none.cast(MONEY), "old_ids": none.cast("bigint"), "old_words": none.cast("bigint")})
    if words is not None:
        words = words.select("user_id", id_from(F.col("word"), F.lit(0)).alias("order_id"), "bits")
    openings = None
    if totals is not None:
        sizes = [c for c in ("old_ids", "old_words") if c in totals.columns]
        openings = totals.select("user_id", F.lit(OPENING_SEQ).cast("bigint").alias("seq"), F.col("total_spend").cast(MONEY).alias("opened"), *sizes)

    def joined(*tables: DataFrame | None) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [t for t in tables if t is not None])

    def of(users: DataFrame, kind: str) -> list[DataFrame | None]:
        return [t if t is None else t.join(users, "user_id", kind) for t in (rows, words, openings)]

    def whole(*tables: DataFrame | None) -> DataFrame:
        return _spend_once(Segmented(_match_words(joined(*tables).repartition("user_id")), ("user_id",), False))

    hot = hot_key_table(deliveries, ["user_id"], settings)
    if hot is None:
        return whole(rows, words, openings)
    hot = hot.select("user_id")
    many, their_words, their_openings = of(hot, "left_semi")
    matched = written(_match_words(joined(many, their_words)), "matched-orders")
    seg = segment_hot_keys(joined(matched, their_openings), ["user_id"], "seq", settings, counted=matched)
    split = _spend_once(seg).drop(SEGMENT)
    return whole(*of(hot, "left_anti")).unionByName(split)


def continue_spend(events: DataFrame, snapshot: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """Running deduplicated spend continuing from a snapshot in its published (array) form."""
    return continue_ledger(events, snapshot_totals(snapshot), snapshot_words(snapshot), settings)


def continue_ledger(
    events: DataFrame, totals: DataFrame, words: DataFrame, settings: ScanSettings | None = None
) -> DataFrame:
    """Running deduplicated spend continuing from a ledger (per-user totals and seen-id words).

    Returns every delivery with ``total_spend`` after it, ``seen_before`` (id in
    the snapshot's list) and ``accepted`` (the row added its amount).
    """
    arrival = F.col("ingest_ts") if "ingest_ts" in events.columns else F.lit(None).cast("timestamp")
    rows = events.select("user_id", "seq", "order_id", "amount", arrival.alias("ingest_ts"))
    out = continue_orders(rows, totals.select("user_id", "total_spend"), _known_words(words), settings)
    return out.select(*rows.columns, "total_spend", "seen_before", "accepted")


def cumulative_spend_ledger(events: DataFrame, snapshot: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """(user_id, seq, total_spend, seen_before) for every delivery, continuing the snapshot."""
    return continue_spend(events, snapshot, settings).select("user_id", "seq", "total_spend", "seen_before")


CUMULATIVE_SPEND_LEDGER_SQL = """
WITH marked AS (
  SELECT e.*, EXISTS (SELECT 1 FROM spend_snapshot s
                      WHERE s.user_id = e.user_id AND list_contains(s.seen_order_ids, e.order_id)) AS seen_before,
         ROW_NUMBER() OVER (PARTITION BY e.user_id, e.order_id ORDER BY e.seq) AS n
  FROM purchase_events e)
SELECT m.user_id, m.seq,
       CAST(COALESCE(s.total_spend, 0) + SUM(CASE WHEN m.n = 1 AND NOT m.seen_before THEN m.amount ELSE 0 END)
            OVER (PARTITION BY m.user_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS total_spend,
       m.seen_before
FROM marked m LEFT JOIN spend_snapshot s ON s.user_id = m.user_id
"""


def incremental_spend_rows(events: DataFrame, snapshot: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """(user_id, seq, total_spend, accepted) for every delivery, continuing the snapshot."""
    return continue_spend(events, snapshot, settings).select("user_id", "seq", "total_spend", "accepted")


INCREMENTAL_SPEND_LOAD_SQL = """
WITH marked AS (
  SELECT e.*, EXISTS (SELECT 1 FROM spend_snapshot s
                      WHERE s.user_id = e.user_id AND list_contains(s.seen_order_ids, e.order_id)) AS seen_before,
         ROW_NUMBER() OVER (PARTITION BY e.user_id, e.order_id ORDER BY e.seq) AS n
  FROM purchase_events e)
SELECT m.user_id, m.seq,
       CAST(COALESCE(s.total_spend, 0) + SUM(CASE WHEN m.n = 1 AND NOT m.seen_before THEN m.amount ELSE 0 END)
            OVER (PARTITION BY m.user_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS total_spend,
       (m.n = 1 AND NOT m.seen_before) AS accepted
FROM marked m LEFT JOIN spend_snapshot s ON s.user_id = m.user_id
"""


def merged_ledger(events: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`merge_ledger` starting from a snapshot in its published (array) form."""
    return merge_ledger(events, snapshot_totals(snapshot), snapshot_words(snapshot))


def accepted_deliveries(events: DataFrame, words: DataFrame) -> DataFrame:
    """First deliveries whose id the ledger does not hold: the rows a merge accepts.

    Columns: user_id, order_id, seq, amount, ingest_ts.
    """
    firsts = first_deliveries(events, ["amount", "ingest_ts"])
    return mark_seen(firsts, words).where(~F.col("seen_before")).drop("seen_before")


def fold_accepted(totals: DataFrame, words: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold accepted deliveries into a ledger: returns (per-user totals, seen-id words).

    Totals: user_id, total_spend, seen_count, last_write_ts, new_orders. Each
    accepted delivery adds its amount; the last one (by seq) sets last_write_ts to
    its ingest_ts. Users without accepted rows keep their values.
    """
    new = accepted.groupBy("user_id").agg(
        F.sum("amount").alias("_new_spend"),
        F.count(F.lit(1)).alias("_new_orders"),
        F.max_by("ingest_ts", "seq").alias("_new_last"),
    )
    old_counts = words.groupBy("user_id").agg(F.sum(F.bit_count("bits")).cast("bigint").alias("_old_seen"))
    old = totals.select(
        "user_id", F.col("total_spend").alias("_old_spend"), F.col("last_write_ts").alias("_old_last")
    ).join(old_counts, "user_id", "left")
    merged = old.join(new, "user_id", "full_outer").select(
        "user_id",
        (F.coalesce(F.col("_old_spend").cast(MONEY), F.lit(0).cast(MONEY)) + F.coalesce(F.col("_new_spend"), F.lit(0)))
        .cast(MONEY)
        .alias("total_spend"),
        (F.coalesce(F.col("_old_seen"), F.lit(0)) + F.coalesce(F.col("_new_orders"), F.lit(0)))
        .cast("bigint")
        .alias("seen_count"),
        F.coalesce(F.col("_new_last"), F.col("_old_last")).alias("last_write_ts"),
        F.coalesce(F.col("_new_orders"), F.lit(0)).cast("bigint").alias("new_orders"),
    )
    all_words = id_words(accepted.select("user_id", "order_id")).unionByName(words.select("user_id", "word", "bits"))
    merged_words = all_words.groupBy("user_id", "word").agg(F.bit_or("bits").alias("bits"))
    return merged, merged_words


def merge_ledger(events: DataFrame, totals: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold new deliveries into a ledger: returns (per-user totals, seen-id words).

    An accepted delivery is the first of its (user_id, order_id) whose id the
    ledger does not hold. Merging the same deliveries into the result again
    accepts nothing, so the ledger is unchanged apart from ``new_orders``
    dropping to 0.
    """
    return fold_accepted(totals, words, accepted_deliveries(events, words))


def spend_snapshot_merge(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One current ledger row per user after folding in the new deliveries."""
    return merged_ledger(events, snapshot)[0]


SPEND_SNAPSHOT_MERGE_SQL = """
WITH firsts AS (
  SELECT user_id, order_id, MIN(seq) AS seq, arg_min(amount, seq) AS amount, arg_min(ingest_ts, seq) AS ingest_ts
  FROM purchase_events GROUP BY user_id, order_id),
acc AS (
  SELECT f.* FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM spend_snapshot s
                    WHERE s.user_id = f.user_id AND list_contains(s.seen_order_ids, f.order_id))),
new AS (
  SELECT user_id, SUM(amount) AS spend, COUNT(*) AS n, arg_max(ingest_ts, seq) AS last_ts FROM acc GROUP BY user_id),
old AS (
  SELECT user_id, total_spend, last_write_ts, len(list_distinct(seen_order_ids)) AS seen FROM spend_snapshot)
SELECT COALESCE(o.user_id, n.user_id) AS user_id,
       CAST(COALESCE(o.total_spend, 0) + COALESCE(n.spend, 0) AS DECIMAL(38,2)) AS total_spend,
       CAST(COALESCE(o.seen, 0) + COALESCE(n.n, 0) AS BIGINT) AS seen_count,
       COALESCE(n.last_ts, o.last_write_ts) AS last_write_ts,
       CAST(COALESCE(n.n, 0) AS BIGINT) AS new_orders
FROM old o FULL OUTER JOIN new n ON o.user_id = n.user_id
"""


def seen_id_state_size(events: DataFrame) -> DataFrame:
    """Per user: distinct order ids, non-empty 64-id words, and ids per word (64 = fully clustered)."""
    words = id_words(events.select("user_id", "order_id"))
    per_user = words.groupBy("user_id").agg(
        F.sum(F.bit_count("bits")).cast("bigint").alias("ids"), F.count(F.lit(1)).alias("words")
    )
    return per_user.withColumn("clustered", (F.col("ids") / F.col("words")).cast("double"))


SEEN_ID_STATE_SIZE_SQL = """
SELECT user_id, COUNT(DISTINCT order_id) AS ids, COUNT(DISTINCT order_id >> 6) AS words,
       COUNT(DISTINCT order_id) / COUNT(DISTINCT order_id >> 6) AS clustered
FROM purchase_events GROUP BY user_id
"""


def ledger_drift(snapshot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Users whose snapshot total differs from what the deliveries of its listed orders add up to.

    Each listed order counts once, with the amount of its first delivery (smallest
    ``seq``) under the same user. Returns ``user_id, total_spend, recomputed_spend, drift,
    missing_orders``, the last being listed orders without any delivery.
    """
    listed = snapshot_pairs(snapshot).where("order_id is not null").distinct()
    first = deliveries.groupBy("user_id", "order_id").agg(F.min_by("amount", "seq").alias("amount"))
    totals = (
        listed.join(first, ["user_id", "order_id"], "left")
        .groupBy("user_id")
        .agg(
            F.sum("amount").cast(MONEY).alias("recomputed_spend"),
            F.sum(F.col("amount").isNull().cast("bigint")).alias("missing_orders"),
        )
    )
    zero = F.lit(0).cast("bigint")
    out = snapshot.select("user_id", "total_spend").join(totals, "user_id", "left").select(
        "user_id",
        "total_spend",
        F.coalesce("recomputed_spend", F.lit(0).cast(MONEY)).alias("recomputed_spend"),
        F.coalesce("missing_orders", zero).alias("missing_orders"),
    )
    out = out.withColumn("drift", (F.col("total_spend").cast(MONEY) - F.col("recomputed_spend")).cast(MONEY))
    return out.where("drift <> 0").select("user_id", "total_spend", "recomputed_spend", "drift", "missing_orders")


LEDGER_DRIFT_SQL = """
WITH listed AS (SELECT DISTINCT user_id, o AS order_id
                FROM (SELECT user_id, UNNEST(seen_order_ids) AS o FROM spend_snapshot) WHERE o IS NOT NULL),
first AS (SELECT user_id, order_id, arg_min(amount, seq) AS amount FROM prior_deliveries GROUP BY ALL),
t AS (SELECT l.user_id, SUM(f.amount) AS spend, COUNT(*) FILTER (WHERE f.user_id IS NULL) AS missing
      FROM listed l LEFT JOIN first f USING (user_id, order_id) GROUP BY l.user_id)
SELECT s.user_id, s.total_spend, CAST(COALESCE(t.spend, 0) AS DECIMAL(38,2)) AS recomputed_spend,
       CAST(s.total_spend - COALESCE(t.spend, 0) AS DECIMAL(38,2)) AS drift, COALESCE(t.missing, 0) AS missing_orders
FROM spend_snapshot s LEFT JOIN t USING (user_id) WHERE s.total_spend <> COALESCE(t.spend, 0)
"""
