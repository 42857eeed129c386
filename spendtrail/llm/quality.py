"""Quality rules: repetition inside a text and lines that a host repeats across documents.

Sites put the same notices, menus and calls on many pages. Lines are normalised and
hashed, the distinct documents of a host that hold each line are counted, and lines in
too many of them are removed. A document that loses most of its words that way was made
of such lines and is rejected. Exact copies count as one document, so a much-copied
article doesn't turn its own lines into boilerplate.

Everything is built from column functions. Counts per (host, line) are combined before
they are shuffled, so one host may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.columns import WHITE_SPACE, row_key, spaced_words
from spendtrail.llm.staging import staged

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words; a window found twice in a text marks its words as repeated
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

MIN_DOCUMENTS = 10  # a line in fewer documents of a host is never boilerplate
MAX_HOST_PERCENT = 2.0  # nor one in no more than this share of the host's documents
MAX_REMOVED_PERCENT = 80.0  # a document losing more of its words is rejected


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeat_words() -> Column:
    """Words inside windows that occur twice or more, from ``windows``, their hashes in order.

    Hashes are sorted with their places in the low bits; equal neighbours are repeats. The
    repeats' places, in order, then tell how many words they cover together.
    """
    bits = F.ceil(F.log2(F.size("windows") + F.lit(1.0))).cast("int")
    place = lambda packed: packed.bitwiseAND(F.col("mask")).cast("int")
    hash_at = lambda i: F.get(F.col("windows"), place(F.get(F.col("packed"), i)))
    packed = F.sort_array(
        F.transform("windows", lambda h, i: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i.cast("long")))
    )
    repeats = F.sort_array(
        F.transform(
            F.filter(
                "packed",
                lambda x, i: F.coalesce(hash_at(i) == hash_at(i - 1), F.lit(False))
                | F.coalesce(hash_at(i) == hash_at(i + 1), F.lit(False)),
            ),
            place,
        )
    )
    covered = F.aggregate(
        F.transform("repeats", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeats", i + 1) - x, F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return bits, packed, repeats, covered


def text_measures(docs: DataFrame) -> DataFrame:
    """Append to ``docs`` the measures of each whole ``text`` and ``base_failed``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``,
    lines with a word that equal an earlier one; ``n_repeat_words``. A null text has
    zeros and fails, as does any text of fewer than ten words.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: _without(x, WHITE_SPACE) > 0)
    bits, packed, repeats, covered = _repeat_words()
    word = lambda i, k: F.get(F.col("_words"), i + k)
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    measured = (
        docs.withColumn("_words", F.transform(spaced_words(text), lambda w: F.xxhash64(w)))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": zero(_without(text, WHITE_SPACE)),
                "n_symbols": zero(F.length(text) - _without(text, SYMBOLS)),
                "n_dup_lines": zero(F.size("_lines") - F.size(F.array_distinct("_lines"))),
                "windows": F.when(
                    F.size("_words") >= WINDOW,
                    F.transform(
                        F.slice("_words", 1, F.size("_words") - (WINDOW - 1)),
                        lambda w, i: F.xxhash64(w, *(word(i, k) for k in range(1, WINDOW))),
                    ),
                ),
            }
        )
    )
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    measured = (
        measured.withColumn("bits", F.when(repeated, bits))
        .withColumn("mask", F.when(F.col("bits").isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1))
        .withColumn("packed", F.when(F.col("bits").isNotNull(), packed))
        .withColumn("repeats", F.when(F.col("bits").isNotNull(), repeats))
        .withColumn("n_repeat_words", zero(F.when(F.col("bits").isNotNull(), covered)))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).drop(
        "_words", "_lines", "windows", "bits", "mask", "packed", "repeats"
    )


def apply_quality_rules(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    max_host_percent: float = MAX_HOST_PERCENT,
    max_removed_percent: float = MAX_REMOVED_PERCENT,
) -> DataFrame:
    """Measure ``docs`` (``doc_id``, ``text``, ``source``: the host) and decide which to keep.

    Returns ``doc_id``, ``text`` without the lines above the limits, the columns of
    ``text_measures`` (of the whole text), ``removed_words`` (words in the removed lines) and
    ``kept``, one row per input row; an empty table gives no rows. A
    null host counts as one host of its own. Rows of equal host and text are copies and
    count once. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("source").alias("host"))
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " "))
    lines = F.filter(
        F.transform(
            F.split("text", "\n"),
            lambda line, at: F.struct(
                F.xxhash64(plain(line)).alias("line"), F.size(spaced_words(line)).alias("words"), at.alias("at")
            ),
        ),
        lambda line: line["words"] > 0,
    )
    measured = staged(
        text_measures(
            docs.select(
                "*", F.monotonically_increasing_id().alias("row"), row_key("text").alias("copy"), lines.alias("lines")
            )
        ),
        "measured",
    )
    hosts = measured.groupBy("host").agg(F.count_distinct("copy").alias("documents"))
    held = measured.select("row", "host", "copy", F.explode("lines").alias("l")).select("row", "host", "copy", "l.*")
    frequent = (
        held.groupBy("host", "line", "copy").agg(F.lit(1).alias("one"))
        .groupBy("host", "line").agg(F.sum("one").alias("n"))
        .where(F.col("n") >= min_documents)
    )
    frequent = (
        frequent.join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
        .where(100 * F.col("n") > max_host_percent * F.col("documents"))
        .select("of", F.col("line").alias("frequent"))
    )
    removed = (
        held.join(frequent, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("frequent")))
        .groupBy("row")
        .agg(F.sum("words").cast("long").alias("removed_words"), F.collect_list("at").alias("removed"))
    )
    depleted = 100 * F.col("removed_words") > max_removed_percent * F.col("n_words")
    left = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), "removed")
    cleaned = F.array_join(F.transform(left, lambda at: F.get("split", at)), "\n")
    return (
        measured.drop("lines", "copy", "host")
        .join(removed, "row", "left")
        .withColumn("split", F.when(F.col("removed").isNotNull(), F.split("text", "\n")))
        .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(cleaned))
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .drop("row", "removed", "split")
    )
