"""Removing runs of lines that repeat earlier text, through a suffix array over lines.

The corpus is a sequence of line ids, one per line. Prefix doubling ranks every position
by the lines that follow it: ranks of 2**k lines come from pairs of ranks of 2**(k - 1)
lines. A position whose lines occur nowhere else has its final place and drops out, so
later rounds carry only repeated text. Ranking is a grouped count and a sort of distinct
pairs, both of which Spark splits, whatever share of the rows one line has.

Two positions share a prefix of ``m`` lines exactly when their ranks of the largest power
of two in ``m`` agree both at the prefix's start and at its end. That gives the groups of
neighbours in the suffix array whose longest common prefix reaches the least length worth
removing. In each group the earliest run stays and the later ones are deleted. Looking from
both ends of the shortest such runs covers the maximal repeated runs to their last line.

Everything is built from column functions, joins, grouped counts and windows over single
texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendtrail.llm.columns import row_key, spaced_words
from spendtrail.llm.staging import staged, staged_for_texts

MIN_RUN_WORDS = 50


def _ranked(positions: DataFrame, by: list[str]) -> DataFrame:
    """Rank positions by columns, equal ones alike; positions that are alone drop out."""
    tied = positions.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Ids rise with the partitions of a sorted table and within them: ranks with gaps.
    ranks = staged(tied.orderBy(*by).select(*by, F.monotonically_increasing_id().alias("rank")), "ranks")
    return positions.join(ranks, by).drop(*by)


def _shortest_runs(positions: DataFrame, min_words: int) -> DataFrame:
    """Per position, the fewest lines from it, and up to it, that hold ``min_words`` words.

    Only lines in unbroken stretches of repeated lines are given, so sums stay inside them.
    """
    text = Window.partitionBy("text_key")
    stretch = positions.withColumn("stretch", F.col("line") - F.row_number().over(text.orderBy("line")))
    own = Window.partitionBy("text_key", "stretch")
    summed = stretch.withColumn("end", F.sum("words").over(own.orderBy("line"))).withColumn("begin", F.col("end") - F.col("words"))
    ahead = own.orderBy("begin").rangeBetween(0, min_words - 1)
    behind = own.orderBy("end").rangeBetween(1 - min_words, 0)
    summed = (
        summed.withColumns({"last": F.max("line").over(ahead), "reached": F.max("end").over(ahead)})
        .withColumns({"first": F.min("line").over(behind), "from": F.min("begin").over(behind)})
    )
    forward = summed.where(F.col("reached") - F.col("begin") >= min_words).select("doc_id", "text_key", F.col("line").alias("start"), F.col("last").alias("stop"))
    backward = summed.where(F.col("end") - F.col("from") >= min_words).select("doc_id", "text_key", F.col("first").alias("start"), F.col("line").alias("stop"))
    return forward.unionByName(backward).distinct().withColumn("length", F.col("stop") - F.col("start") + 1)


def repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Runs of lines of at least ``min_words`` words that occurred earlier.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``. Returns ``text_key, start, stop``, first
    and last line from 0; runs may overlap. Earlier means a smaller ``doc_id``, or the same
    text further up.
    """
    lines = docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = staged(
        lines.select(
            "doc_id", "text_key", "line", F.size(spaced_words(F.col("content"))).alias("words"),
            F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"),
        ),
        "lines",
    )
    # Rows that repeat a text are dropped here, when most lines are gone; until then they only look repeated.
    level = staged(_ranked(lines, ["h1", "h2"]).dropDuplicates(["text_key", "line"]), "suffixes")
    runs = staged(_shortest_runs(level, min_words), "runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    found, size = None, 1
    while size <= longest:
        at = level.select("text_key", F.col("line").alias("start"), F.col("rank").alias("head"))
        tail = level.select("text_key", F.col("line").alias("tail_line"), F.col("rank").alias("tail"))
        sized = (
            runs.where((F.col("length") >= size) & (F.col("length") < 2 * size))
            .withColumn("tail_line", F.col("stop") - (size - 1))
            .join(at, ["text_key", "start"])
            .join(tail, ["text_key", "tail_line"])
        )
        sized = staged(sized, "sized-runs")
        place = F.struct("doc_id", "text_key", "start")
        prefix = ["length", "head", "tail"]
        earliest = sized.groupBy(*prefix).agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
        later = sized.join(staged(earliest, "earliest-runs"), prefix).where(place != F.col("kept")).select("text_key", "start", "stop")
        found = later if found is None else found.unionByName(later)
        size *= 2
        if size <= longest:
            follow = level.select("text_key", (F.col("line") - size // 2).alias("line"), F.col("rank").alias("next"))
            pairs = level.withColumnRenamed("rank", "here").join(follow, ["text_key", "line"])
            level = staged(_ranked(pairs, ["here", "next"]), "suffixes")
    return found if found is not None else runs.select("text_key", "start", "stop").limit(0)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Delete from each ``text`` the runs of lines that repeat earlier text.

    ``docs`` needs ``doc_id`` and ``text``; all its columns are returned, with the cleaned
    text, and ``n_lines`` and ``removed_lines`` are appended (replaced if present). A run is
    removed when it has at least ``min_words`` words and occurred before, in a document of a
    smaller id or further up in the same one; its first occurrence stays. Shorter repeats stay.

    A null text stays null, with no lines. A text that is a later copy as a whole becomes
    empty. Rows equal in ``doc_id`` and ``text`` are one text and stay alike. An empty table
    stays empty.
    """
    keyed = docs.withColumn("text_key", row_key("doc_id", "text"))
    once = keyed.where("text is not null").select("doc_id", "text_key", "text")
    runs = repeated_runs(once, min_words).distinct()
    # Merge overlapping runs: a new one begins where a start lies beyond all earlier stops.
    order = Window.partitionBy("text_key").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        runs.withColumn("new", F.when(F.col("start") <= before + 1, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(order))
        .groupBy("text_key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    )
    merged = staged_for_texts(merged, "removed-runs", F.size("runs") + 1)
    lines = F.split("text", "\n")
    inside = lambda i: F.exists("runs", lambda r: (r["start"] <= i) & (i <= r["stop"]))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"] + 1)
    return (
        keyed.join(merged, "text_key", "left")
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("removed_lines", F.coalesce(removed, F.lit(0)))
        .withColumn(
            "text",
            F.when(F.col("runs").isNull(), F.col("text")).otherwise(
                F.array_join(F.filter(lines, lambda x, i: ~inside(i)), "\n")
            ),
        )
        .drop("text_key", "runs")
    )
