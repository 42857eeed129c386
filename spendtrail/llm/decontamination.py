"""Finding benchmark passages in a training corpus with a positional inverted index.

The index is a table of postings: term, text and position of every corpus token whose
term occurs in the test items. A test item is searched by its windows of consecutive
words. For each window the postings of its rarest term, shifted by that term's place in
the window, give the places where the window could start. Those are intersected with the
shifted postings of its next rarest term, and what is left is compared word by word. Terms
found everywhere are therefore never a starting point unless a window holds nothing else.

Everything is built from column functions, joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.columns import ascii_lower, row_key, words_between
from spendtrail.llm.staging import staged

WINDOW_WORDS = 13
CONTAMINATED_SHARE = 20  # contaminated when at least one word in so many is hit
TEXT_GROUPS = 1 << 20
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def search_words(text: Column) -> Column:
    """Lower-cased words: runs of a-z, 0-9 and any character outside ASCII."""
    return words_between(ascii_lower(text), _SEPARATORS)


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``items(item_id, text)`` as ``window, words, items``.

    An item of fewer words than a window is one window; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), search_words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return (
        words.where(F.size("w") > 0)
        .select("item", "w", F.explode(starts).alias("at"))
        .groupBy(F.slice("w", F.col("at"), window).alias("words"))
        .agg(F.collect_set("item").alias("items"))
        .select(F.monotonically_increasing_id().alias("window"), "words", "items")
    )


def build_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings ``term, text_key, position`` of ``docs(text_key, text)`` for the given ``terms(term)``."""
    tokens = docs.select("text_key", F.posexplode(search_words(F.col("text"))).alias("position", "term"))
    return staged(tokens.join(terms, "term", "left_semi").select("term", "text_key", "position"), "postings")


def _starts(postings: DataFrame, places: DataFrame) -> DataFrame:
    """Where windows could begin, judging by one of their terms: ``places(window, term, offset)``."""
    return postings.join(places, "term").select("window", "text_key", (F.col("position") - F.col("offset")).alias("start"))


def phrase_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Exact occurrences ``text_key, window, start, length`` of ``windows`` in ``docs(text_key, text)``."""
    terms = windows.select("window", F.posexplode("words").alias("offset", "term"))
    vocabulary = staged(terms.select("term").distinct(), "terms")
    postings = build_postings(docs, vocabulary)
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # A window with a term that the corpus lacks can't occur.
    ranked = staged(
        terms.join(frequency, "term", "left")
        .groupBy("window")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", "term", "offset"))).alias("by_rarity"),
            F.count("n").alias("present"),
        )
        .where(F.col("present") == F.size("by_rarity"))
        .select("window", F.col("by_rarity")[0].alias("first"), F.get("by_rarity", F.lit(1)).alias("second")),
        "rarest-terms",
    )
    first = _starts(postings, ranked.select("window", "first.term", "first.offset")).where("start >= 0")
    second = _starts(postings, ranked.where("second is not null").select("window", "second.term", "second.offset"))
    lone = ranked.where("second is null").select("window")
    starts = first.join(second, ["window", "text_key", "start"], "left_semi").unionByName(
        first.join(lone, "window", "left_semi")
    )
    starts = staged(starts.distinct(), "possible-starts")
    # Texts are read again to settle the starts. Only those in a group with a start are shuffled; the
    # list of groups has a fixed size limit.
    group = F.pmod("text_key", F.lit(TEXT_GROUPS)).cast("int").alias("group")
    groups = F.broadcast(starts.select(group).distinct())
    texts = docs.select("*", group).join(groups, "group", "left_semi").drop("group").dropDuplicates(["text_key"])
    wanted = windows.select("window", "words")
    found = starts.join(wanted, "window").groupBy("text_key").agg(
        F.collect_list(F.struct("start", "window", "words")).alias("wanted")
    )
    return (
        texts.join(found, "text_key")
        .select("text_key", search_words(F.col("text")).alias("own"), "wanted")
        .select("text_key", F.filter(
            F.col("wanted"), lambda x: F.slice(F.col("own"), x["start"] + 1, F.size(x["words"])) == x["words"]
        ).alias("hits"))
        .select("text_key", F.explode("hits").alias("h"))
        .select("text_key", "h.window", "h.start", F.size("h.words").alias("length"))
    )


def proximity_matches(docs: DataFrame, items: DataFrame, within: int = 10) -> DataFrame:
    """Texts that hold an item's two rarest terms at most ``within`` words apart: ``text_key, item_id``.

    A loose search for reworded items; ``docs`` has ``text_key`` and ``text``. Positions are
    joined by blocks of ``within`` words, so only neighbours meet.
    """
    terms = items.select("item_id", F.explode(F.array_distinct(search_words(F.col("text")))).alias("term"))
    postings = build_postings(docs, staged(terms.select("term").distinct(), "terms"))
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        terms.join(frequency, "term")
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "term"))).alias("r"))
        .where(F.size("r") > 1)
        .select("item_id", F.col("r")[0]["term"].alias("a"), F.col("r")[1]["term"].alias("b"))
    )
    block = F.floor(F.col("position") / within)
    left = postings.join(rarest, F.col("term") == F.col("a")).select(
        "item_id", "text_key", F.col("position").alias("p"), F.explode(F.array(block - 1, block, block + 1)).alias("block")
    )
    right = postings.join(rarest, F.col("term") == F.col("b")).select("item_id", "text_key", "position", block.alias("block"))
    near = left.join(right, ["item_id", "text_key", "block"]).where(F.abs(F.col("p") - F.col("position")) <= within)
    return near.select("text_key", "item_id").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Append to ``docs`` how much of each ``text`` repeats the test ``items(item_id, text)``.

    Appends ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``items``,
    the sorted ids with an occurring window; ``contaminated``, true if at least one word in
    twenty is hit. A null text has no words and is clean. Rows with equal texts get equal
    results. Columns of these names are replaced; without items every row is clean.
    """
    keyed = docs.withColumn("text_key", row_key("text"))
    windows = staged(item_windows(items, window), "windows")
    matches = phrase_matches(keyed.select("text_key", "text").where("text is not null"), windows)
    # Occurrences of a text in order; each adds what reaches past those before it.
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "length"))),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, x: F.struct(
            (done["hit"] + F.greatest(x["start"] + x["length"] - F.greatest(done["end"], x["start"]), F.lit(0))).alias("hit"),
            F.greatest(done["end"], x["start"] + x["length"]).alias("end"),
        ),
    )
    hits = (
        matches.join(windows.select("window", "items"), "window")
        .groupBy("text_key")
        .agg(
            covered["hit"].cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    kept = [c for c in keyed.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    return (
        keyed.select(*kept, F.size(search_words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, "text_key", "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words")))
        .drop("text_key")
    )
