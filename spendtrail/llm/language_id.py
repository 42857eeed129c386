"""Language identification by a bidirectional recurrent network over bytes.

The network (``gru.ByteGru``) reads each word's bytes both ways and gives every
position the probabilities of the languages. A document's probability of a language
is the mean over all its positions, so whole texts count, and a passage in another
language weighs no more than its length. A word's labels
depend on the word alone; each task therefore labels a batch's distinct words once
and reuses them wherever they occur.

The network is trained on words of labelled documents. Of each language, about
``LANGUAGE_DOCS`` documents, chosen by a hash of their ids, are read for that, and about
``LANGUAGE_WORDS`` of their commonest words reach the Spark driver. So a language is learned
however rare it is, and training costs the same for any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.llm.gru import ByteGru
from spendtrail.llm.staging import staged
from spendtrail.llm.wordhash import LETTERS, SMALL_BLOCK_BYTES, word_blocks, word_values

LANGUAGE_DOCS = 6000
LANGUAGE_WORDS = 20_000
LONGEST_WORD = 24  # bytes read at a time; longer runs of letters are cut
UNDETERMINED = "und"


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct words as zero-padded bytes, with their language."""
    for batch in batches:
        for words in word_blocks(batch.column(1), LETTERS, SMALL_BLOCK_BYTES, LONGEST_WORD):
            langs = np.array(batch.column(0).slice(words.first, len(words)).to_pylist(), object)
            owner = words.owner()
            for lang in set(langs):
                own = np.flatnonzero(langs[owner] == lang)
                _, at, n = np.unique(words.hash[own], return_index=True, return_counts=True)
                letters = words.letters(own[at], LONGEST_WORD)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array([r.tobytes() for r in letters], pa.binary()), pa.array(n)],
                    names=["lang", "word", "n"],
                )


def _triples(letters: np.ndarray) -> np.ndarray:
    """For every position of zero-padded words, its byte and both neighbours as one number, case aside."""
    lower = np.where((letters >= 65) & (letters <= 90), letters | 0x20, letters).astype(np.int32)
    wide = np.pad(lower, ((0, 0), (1, 1)))
    return wide[:, :-2] << 16 | wide[:, 1:-1] << 8 | wide[:, 2:]


class LanguageModel:
    """A trained network with the names of its languages and the byte triples of its training words."""

    def __init__(self, langs: list[str], net: ByteGru, letters: np.ndarray):
        self.langs, self.net = langs, net
        self.seen = np.zeros(1 << 24, bool)
        self.seen[_triples(letters)[letters > 0]] = True

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Likeliest language of each text, its mean probability over all positions (0 without any),
        and the share of positions whose byte triple occurs in the training words."""
        n = len(texts)
        total, familiar, size = np.zeros((n, len(self.langs))), np.zeros(n), np.ones(n)

        def values(letters: np.ndarray) -> np.ndarray:
            own = letters > 0
            familiar = (self.seen[_triples(letters)] & own).sum(axis=1)
            return np.column_stack([self.net.word_shares(letters), familiar, own.sum(axis=1)]).astype(np.float32)

        for first, bounds, rows in word_values(texts, LETTERS, LONGEST_WORD, values):
            sums = np.zeros((len(rows) + 1, rows.shape[1]))
            np.cumsum(rows, axis=0, dtype=np.float64, out=sums[1:])
            own = sums[bounds[1:]] - sums[bounds[:-1]]
            texts_ = slice(first, first + len(own))
            total[texts_], familiar[texts_], size[texts_] = own[:, :-2], own[:, -2], np.maximum(own[:, -1], 1)
        best = total.argmax(axis=1)
        return np.array(self.langs, object)[best], total[np.arange(n), best] / size, familiar / size


def _in_share(column: str, share: Column) -> Column:
    """True for about this share of the column's values, always the same ones."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 40)) < share * (1 << 40)


def train(docs: DataFrame, steps: int = 700) -> LanguageModel:
    """Fit the network on the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows without a text or a language are ignored. Words are weighted so that every
    language has the same say.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg((LANGUAGE_DOCS / F.count(F.lit(1))).alias("share"))
    found = staged(
        labelled.join(F.broadcast(sizes), "lang")
        .where(_in_share("doc_id", F.col("share")))
        .select("lang", "text")
        .mapInArrow(_word_counts, "lang string, word binary, n bigint")
        .groupBy("word", "lang")
        .agg(F.sum("n").alias("n")),
        "language-words",
    )
    # How many words of a language are as common as each other tells where its commonest end.
    levels = found.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("words"))
    above = F.sum("words").over(Window.partitionBy("lang").orderBy(F.desc("n"))) - F.col("words")
    levels = levels.select("lang", "n", ((LANGUAGE_WORDS - above) / F.col("words")).alias("share")).where("share > 0")
    words = (
        found.join(F.broadcast(levels), ["lang", "n"])
        .where(_in_share("word", F.col("share")))
        .select("word", "lang", "n")
        .orderBy(F.desc("n"), "word", "lang")
        .toPandas()
    )
    langs = sorted(words["lang"].unique())
    if not langs:
        return LanguageModel([UNDETERMINED], ByteGru(1), np.zeros((0, LONGEST_WORD), np.uint8))
    index, kinds = words["word"].factorize()
    counts = np.zeros((len(kinds), len(langs)), np.float32)
    np.add.at(counts, (index, np.searchsorted(langs, words["lang"])), words["n"])
    counts /= counts.sum(axis=0)
    weight = counts.sum(axis=1)
    letters = np.frombuffer(b"".join(kinds), np.uint8).reshape(-1, LONGEST_WORD)
    net = ByteGru(len(langs))
    net.fit(letters, counts / weight[:, None], np.sqrt(weight), steps)
    return LanguageModel(langs, net, letters)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``familiarity`` to ``docs``, judging by the whole ``text`` only.

    The prediction is always a learned language. ``familiarity`` tells whether the text is in any of
    them: the share of its letters that training words surround with the same neighbours. A null text,
    or one without a letter, gets ``und`` and zeros. Columns already named so are replaced. An
    empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, familiarity double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, familiar = shared.value.predict(texts)
        unread = scores == 0
        latin = pc.match_substring_regex(texts, "[A-Za-z]").fill_null(True).to_numpy(zero_copy_only=False)
        for k in np.flatnonzero(~unread & ~latin):  # other scripts, or only signs
            unread[k] = not any(map(str.isalpha, texts[k].as_py()))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.where(unread, UNDETERMINED, langs), pa.string()),
                pa.array(np.where(unread, 0.0, np.clip(scores, 0, 1))),
                pa.array(np.where(unread, 0.0, familiar)),
            ],
            names=["lang_pred", "score", "familiarity"],
        )

    out: Column = predict(F.col("text").cast("string"))
    return (
        docs.withColumn("_language", out)
        .withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score", "familiarity")})
        .drop("_language")
    )
