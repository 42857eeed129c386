"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte,
the text has a shared cut, and the tokens between two neighbouring shared cuts form a group.
The cuts are found by divide and conquer: a common end near the middle of an interval is
located by bisection, both sides are searched in turn, and an interval without one is a group.

Two tokens whose bytes overlap are linked. How often a link occurs in the whole corpus tells
how well one vocabulary's token translates the other's, as when embeddings are carried over
to a new tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.llm.packing import ByteBpe
from spendtrail.llm.staging import staged

# A link with at least this share of all links is frequent; there can be no more than its inverse.
FREQUENT_SHARE = 1 / (1 << 18)

BATCH_TEXTS = 250
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays of token ends agree, as the tokens of ``a`` and of ``b`` before each cut.

    All intervals of one depth are searched at once, each from its middle outwards.
    """
    cuts = [np.zeros(0, np.int64)]
    low, high = np.array([0]), np.array([len(a)])  # the ends of ``a`` still to search, by interval
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        open_, step = np.flatnonzero(low < high), 0
        while len(open_):
            i = middle[open_] + (-(step // 2) if step % 2 == 0 else step // 2 + 1)
            inside = (i >= low[open_]) & (i < high[open_])
            end = a[np.where(inside, i, 0)]
            shared = inside & (b[np.minimum(np.searchsorted(b, end), len(b) - 1)] == end)
            cut[open_[shared]] = i[shared]
            step += 1
            open_ = open_[~shared & (step <= (high - low)[open_] + 1)]
        found = cut >= 0
        cuts.append(cut[found])
        low, high = np.append(low[found], cut[found] + 1), np.append(cut[found], high[found])
    i = np.sort(np.concatenate(cuts))
    return i + 1, np.searchsorted(b, a[i]) + 1


def group_order(a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each token when every group's first tokens come before its second ones."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    return (
        np.arange(a_sizes.sum()) + np.repeat(b_cuts - b_sizes, a_sizes),
        np.arange(b_sizes.sum()) + np.repeat(a_cuts, b_sizes),
    )


def _piece_bytes(piece: str) -> bytes:
    byte = BYTE_PIECE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def align_tokens(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str) -> DataFrame:
    """Align the tokens that two tokenizers give each text of ``docs`` (``doc_id``, ``text``).

    The first is a byte-level BPE tokenizer's JSON file and reads a space and the text; the second
    is a sentence-piece model, which puts the space there itself. Special tokens quoted in a text
    are plain text to both. Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b`` and of
    groups ``n_groups``, the ``groups`` as ids in order (``a1,a2|b1;a3|b2,b3``), and ``links``: for
    each pair of overlapping tokens, the first's id times 2^32 plus the second's.

    A null or empty text, or one that the second tokenizer does not keep byte by byte, has no
    tokens. Every row gives one row, repeated ones too; other columns are ignored. Both files are
    read on the Spark driver.
    """
    with open(byte_tokenizer_file, encoding="utf-8") as file:
        byte_tokenizer = file.read()
    with open(piece_model_file, "rb") as file:
        piece_model = file.read()
    files = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        byte_tokens = ByteBpe(files.value[0], special_tokens=False)
        pieces = SentencePieceProcessor(model_proto=files.value[1])
        piece_bytes = [_piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
        piece_lengths = np.array([len(x) for x in piece_bytes])
        # Every id as text with what follows it: another id of its side, the other side, the next group.
        written = [f"{i}{mark}" for i in range(max(len(byte_tokens.lengths), len(piece_bytes))) for mark in ",|;"]

        def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
            b = pieces.encode(text or "", num_threads=1)
            if not text or b"".join([piece_bytes[i] for i in b]) != f" {text}".encode():
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            return byte_tokens.encode(f" {text}").astype(np.int64), np.array(b, np.int64)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                a_texts, b_texts = zip(*[tokens(text) for text in part.column(1).to_pylist()])
                yield _aligned(part.column(0), a_texts, b_texts, byte_tokens.lengths, piece_lengths, written)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        align, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"
    )


def _aligned(doc_id, a_texts, b_texts, a_lengths, b_lengths, written) -> pa.RecordBatch:
    """Align a batch of texts as one: both tokenizers end a token where a text ends."""
    a, b = np.concatenate(a_texts), np.concatenate(b_texts)
    n_a, n_b = np.array([len(x) for x in a_texts]), np.array([len(x) for x in b_texts])
    a_ends, b_ends = a_lengths[a].cumsum(), b_lengths[b].cumsum()
    a_cuts, b_cuts = shared_cuts(a_ends, b_ends)

    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[a_cuts - 1], mark_b[b_cuts - 1] = 1, 2
    a_place, b_place = group_order(a_cuts, b_cuts)
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[a_place], codes[b_place] = a * 3 + mark_a, b * 3 + mark_b
    last = np.append(0, np.cumsum(n_a + n_b)).tolist()
    groups = ["".join([written[c] for c in codes[i:j].tolist()])[:-1] for i, j in zip(last, last[1:])]

    # Between two neighbouring ends of either tokenizer, exactly one pair overlaps.
    ends = np.sort(np.append(a_ends, b_ends), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
    text_ends = np.append(0, a_ends)[np.append(0, n_a.cumsum())]
    return pa.RecordBatch.from_arrays(
        [
            doc_id,
            pa.array(n_a),
            pa.array(n_b),
            pa.array(np.diff(np.searchsorted(a_cuts, np.append(0, n_a.cumsum()), side="right"))),
            pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(np.searchsorted(ends, text_ends, side="right").astype(np.int32), links),
        ],
        names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often each link of ``aligned`` occurs; ``best`` is 1 if no link of its second token does more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    # As many rows a token at most as the first vocabulary has tokens.
    token = Window.partitionBy(F.col("link").bitwiseAND((1 << 32) - 1))
    return counts.select("link", "n", (F.col("n") == F.max("n").over(token)).cast("bigint").alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace the ``links`` of each row by ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the row's links that are the most frequent ones of their second token in all
    of ``aligned``, ties included; ``count_sum`` adds up how often each of its links occurs there.

    Counts of frequent links are broadcast: there are 2^18 at most, however large the corpus. The
    other links are joined by shuffle, and none of those is frequent enough to burden one task.
    """
    aligned = staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    counts = staged(link_counts(aligned), "link-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("n") >= total * FREQUENT_SHARE))
    links = aligned.select("_row", F.explode("links").alias("link"))
    sums = [F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")]
    often = links.join(frequent, "link").groupBy("_row").agg(*sums)
    rarely = links.join(frequent.select("link"), "link", "left_anti").join(counts.hint("merge"), "link").groupBy("_row").agg(*sums)
    weights = often.unionByName(rarely).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    rows = aligned.withColumn("n_links", F.size("links").cast("bigint")).drop("links")  # the join moves no links
    return rows.join(weights, "_row", "left").select(
        *[c for c in rows.columns if c != "_row"],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")],
    )
