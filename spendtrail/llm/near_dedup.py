"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document's set is its distinct five-word shingles (``SHINGLE_WORDS``). One pass
over the texts leaves a few hundred bytes per document:

* a fingerprint of the whole set, so documents with equal sets form one class and
  only the class's smallest id takes part further on;
* band keys over MinHash values: two sets that share a band key are candidates;
* an odd sketch: MinHash samples, the least shingle hash in each of ``SAMPLES`` bins,
  flip one bit each of a parity bitmap. The number of differing bits of two sketches
  tells a high similarity precisely, so nearly all candidates below the threshold are
  dropped within the join that finds them, before any set is fetched.

Links are confirmed on the full sets. Candidates are taken in two steps, so a
group of thousands of near copies never yields all its pairs: first each document
against its most similar band centre (the band's smallest id), then only pairs
whose ends are still in different components. Pairs within a component cannot
change the result.

With 48 bands of 6 samples, two sets at the similarity threshold 0.75 share no
band with probability 8e-5, and at 0.8 with 5e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.components import components
from spendtrail.llm.staging import staged, staged_from_texts
from spendtrail.llm.wordhash import NON_SPACE, SMALL_BLOCK_BYTES, Words, mix, word_blocks

SHINGLE_WORDS = 5
BANDS, ROWS = 48, 6
SAMPLES = 4096  # a power of two
SKETCH_WORDS = 64  # 64-bit words of the parity bitmap

_RANDOM = np.random.default_rng(2024)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)
_ORDER = [np.uint64(int(x) | 1) for x in _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64)]


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block and, per text, where its shingles begin (distinct not yet taken)."""
    h, bounds = words.hash, words.bounds
    count = np.diff(bounds)
    padded = np.concatenate([h, np.zeros(SHINGLE_WORDS, np.uint64)])
    full = np.zeros(len(h), np.uint64)
    for k, factor in enumerate(_ORDER):
        full += padded[k : k + len(h)] * factor
    full = mix(full)
    place = np.arange(len(h)) - np.repeat(bounds[:-1], count)
    keep = place + SHINGLE_WORDS <= np.repeat(count, count)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    for k in short:  # fewer words than a shingle: the whole sequence is the only one
        own = h[bounds[k] : bounds[k + 1]]
        value = np.full(1, len(own), np.uint64)
        for x in own:
            value = mix(value * np.uint64(31) + x)
        full[bounds[k]], keep[bounds[k]] = value[0], True
    kept = np.maximum(count - SHINGLE_WORDS + 1, (count > 0).astype(count.dtype))
    return full[keep], np.concatenate([[0], np.cumsum(kept)])


def _signature(own: np.ndarray) -> np.ndarray:
    """MinHash values of one set of shingle hashes."""
    low = (own >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 1024):
        np.minimum(least, (low[k : k + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """Band keys of many signatures (one per row)."""
    values = mix(signatures.astype(np.uint64) * _PLACES[0] + _PLACES[1])
    return mix((values.reshape(-1, BANDS, ROWS) * _PLACES[0][:ROWS]).sum(axis=2, dtype=np.uint64))


def _odd_sketch(own: np.ndarray) -> np.ndarray:
    """Parity bitmap of one set's samples; ``own`` is sorted, so a bin's least hash comes first."""
    bins = own >> np.uint64(64 - SAMPLES.bit_length() + 1)
    least = own[np.concatenate([[True], bins[1:] != bins[:-1]])]
    bits = (mix(least) >> np.uint64(8)).astype(np.int64) % (64 * SKETCH_WORDS)
    parity = (np.bincount(bits, minlength=64 * SKETCH_WORDS) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.uint64)


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    flat = pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), flat)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for words in word_blocks(batch.column(1), NON_SPACE, SMALL_BLOCK_BYTES):
            hashes, bounds = shingles(words)
            n = len(words)
            size = np.zeros(n, np.int64)
            prints = np.zeros((n, 2), np.uint64)
            signatures = np.full((n, BANDS * ROWS), 0xFFFFFFFF, np.uint32)
            sketches = np.zeros((n, SKETCH_WORDS), np.uint64)
            for k in range(n):
                own = np.unique(hashes[bounds[k] : bounds[k + 1]])
                if len(own):
                    size[k] = len(own)
                    prints[k] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
                    signatures[k], sketches[k] = _signature(own), _odd_sketch(own)
            keys = _band_keys(signatures)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(words.first, n), pa.array(size), _lists(prints), _lists(keys), _lists(sketches)],
                names=["doc_id", "n_shingles", "prints", "bands", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for words in word_blocks(batch.column(1), NON_SPACE, SMALL_BLOCK_BYTES):
            hashes, bounds = shingles(words)
            own = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
            flat = pa.array(np.concatenate(own).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(words.first, len(words)), pa.ListArray.from_arrays(pa.array(ends), flat)],
                names=["doc_id", "shingles"],
            )


def _distance(a: str, b: str) -> Column:
    """Bits that differ between two sketches."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )


def _most_distance(size_a: str, size_b: str, percent: int) -> Column:
    """Differing bits that two linked sets of these sizes hardly ever exceed.

    At the least similarity, the number of differing samples and of the bits they flip have
    known means; the limit lies five standard deviations above. Sets much smaller than the
    number of bins are sampled nearly whole, so their number hardly varies.
    """
    same = percent / 100
    union = (F.col(size_a) + F.col(size_b)) / (1 + same)
    load = union / SAMPLES
    samples = (1 - same) * SAMPLES * (1 - F.exp(-load)) * (2 - F.exp(-load))
    bits = 64 * SKETCH_WORDS
    spread = 2 * samples * F.least(load, F.lit(1.0)) + 2 * samples * samples / bits
    return bits / 2 * (1 - F.exp(-2 * samples / bits)) + 5 * F.sqrt(spread) + 2


def _estimated(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose sketches allow the similarity threshold, with their distance."""
    left = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sa"), F.col("n_shingles").alias("na"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sb"), F.col("n_shingles").alias("nb"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .withColumn("distance", _distance("sa", "sb"))
        .where(F.col("distance") <= _most_distance("na", "nb", percent))
        .select("a", "b", "distance")
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = staged_from_texts(
        docs.join(wanted, "doc_id", "left_semi")
        .mapInArrow(_sets, f"doc_id {kind}, shingles array<bigint>")
        .dropDuplicates(["doc_id"]),
        "shingle-sets",
    )
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
        .select("a", "b")
    )


def near_duplicate_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Give every document the smallest id it is linked to, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents
    are linked when their shingle sets' intersection is at least ``percent`` of their
    union. Returns ``doc_id, n_shingles, component_id, kept``; one row per input row.

    A null or blank text has an empty set and is its own component. A text of fewer
    than five words has one shingle, the whole sequence. Rows that repeat a
    ``doc_id`` are treated as that document's further texts: each is returned, with
    the document's smallest component. Null ids are kept and linked with nothing. An
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    summary = staged_from_texts(
        docs.mapInArrow(
            _summaries,
            f"doc_id {kind}, n_shingles bigint, prints array<bigint>, "
            "bands array<bigint>, sketch array<bigint>",
        ),
        "minhash",
    )
    filled = summary.where("n_shingles > 0 and doc_id is not null")
    equal_set = ["n_shingles", "prints"]
    # Grouped sides are written before they are joined back, so that Spark can split a hot key's rows.
    classes = filled.groupBy(*equal_set).agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    classes = staged(classes.where("n > 1").drop("n"), "equal-sets")
    member = staged(
        filled.select("doc_id", *equal_set)
        .join(classes, equal_set, "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")),
        "classes",
    )

    # Written once: finding them takes three sorts, whose memory would add to that of every join below.
    heads = filled.join(
        member.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    heads = staged(heads.select("doc_id", "n_shingles", "bands", "sketch"), "class-heads")
    sketches = heads.select("doc_id", "n_shingles", "sketch")
    buckets = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = (
        buckets.groupBy("band")
        .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
        .where("a < last")
        .select("band", "a")
    )
    shared = staged(buckets.join(staged(shared, "bands"), "band"), "buckets")  # band, doc_id, a: the band's smallest id

    star = _estimated(shared.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct(), sketches, percent)
    star = staged(star, "candidates")
    best = star.groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("a")).select("a", "b")
    linked = staged(_confirmed(best, docs, percent), "confirmed")
    found = components(linked)

    # Bands that still span several components hold the only pairs that can join more.
    located = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = (
        located.groupBy("band")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most")
        .select("band")
    )
    spanning = staged(located.join(staged(split, "open-bands"), "band", "left_semi"), "open-members")
    # Any band that two documents of different components share is open, so these keys tell all of them.
    own = spanning.groupBy("doc_id").agg(F.collect_set("band").alias("bands"))
    open_ = staged(spanning.join(own.join(sketches, "doc_id"), "doc_id"), "open-buckets")
    side = lambda s: open_.select(
        "band", F.col("doc_id").alias(s), F.col("component").alias("c" + s),
        F.col("sketch").alias("s" + s), F.col("n_shingles").alias("n" + s), F.col("bands").alias("b" + s),
    )
    left, right = side("a"), side("b")
    near = (
        (left["band"] == right["band"])
        & (F.col("ca") < F.col("cb"))
        & (F.array_min(F.array_intersect("ba", "bb")) == left["band"])  # each pair in one band only
        & (_distance("sa", "sb") <= _most_distance("na", "nb", percent))
    )
    rest = left.join(right, near).select("a", "b")
    rest = rest.join(best, ["a", "b"], "left_anti").join(
        best.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"
    )
    rest = staged(rest, "candidates")
    more = _confirmed(rest, docs, percent)

    copies = member.where("doc_id <> class_id").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))
    final = components(linked.unionByName(more).unionByName(copies))
    final = final.select(F.col("node").alias("doc_id"), "component")
    return (
        summary.select("doc_id", "n_shingles")
        .join(final, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
