"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, edges marked. Their embeddings are
averaged and go through a linear softmax; embeddings and softmax are trained
together in numpy. A misspelt or inflected insult that was never seen shares most
n-grams with known ones, and so their vectors.

One insult makes a long text toxic, so a document isn't averaged as a whole: its
evidence is its worst words, and a logistic curve fitted on labelled documents turns
that into a probability.

Training reads at most ``SAMPLE_DOCS`` documents of either label, chosen by a hash of
their ids. Counts of at most ``SAMPLE_WORDS`` words reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.wordhash import NON_SPACE, word_blocks, word_values

SAMPLE_DOCS = 8000
SAMPLE_WORDS = 150_000
LONGEST_WORD = 24  # bytes; longer words are cut into pieces
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 8
WORST_WORDS = 3

_BYTES = np.random.default_rng(17).integers(1, 1 << 62, (max(GRAMS), 256), dtype=np.int64)
_EDGE = 1  # marks a word's beginning and end; no text byte that matters


def gram_buckets(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word's n-grams, and which of the places are real."""
    n, width = letters.shape
    marked = np.zeros((n, width + 2), np.uint8)
    marked[:, 0] = _EDGE
    marked[:, 1:-1] = letters
    size = (letters > 0).sum(axis=1)
    marked[np.arange(n), size + 1] = _EDGE
    buckets, real = [], []
    for gram in GRAMS:
        places = width + 3 - gram
        hashes = np.full((n, places), gram, np.int64)
        for k in range(gram):
            hashes += _BYTES[k][marked[:, k : k + places]]
        hashes ^= hashes >> 29
        hashes *= 0x1B873593CC9E2D51
        buckets.append((hashes >> 40) & (BUCKETS - 1))
        real.append(np.arange(places) < np.maximum(size + 3 - gram, 1)[:, None])
    return np.concatenate(buckets, axis=1).astype(np.int32), np.concatenate(real, axis=1)


class SubwordSoftmax:
    """Word toxicity: averaged n-gram embeddings and a two-class softmax."""

    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)
        self.embed = (rng.normal(size=(BUCKETS, DIMENSIONS)) * 0.1).astype(np.float32)
        self.out = (rng.normal(size=(DIMENSIONS, 2)) * 0.3).astype(np.float32)
        self.curve = np.array([1.0, 0.0, 0.0, 0.0])

    def fit(self, letters: np.ndarray, toxic: np.ndarray, clean: np.ndarray, epochs: int = 4, batch: int = 2048, rate: float = 0.3) -> None:
        """Fit to how many toxic and clean documents hold each word (Adagrad)."""
        rng = np.random.default_rng(1)
        counts = np.stack([clean, toxic], axis=1).astype(np.float32)
        counts *= np.float32(1) / np.sqrt(counts.sum(axis=1, keepdims=True))  # common words teach less per text
        seen, seen_out = np.full(BUCKETS, 1e-4, np.float32), np.full(self.out.shape, 1e-4, np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(letters))
            for at in range(0, len(order), batch):
                pick = order[at : at + batch]
                buckets, real = gram_buckets(letters[pick])
                share = np.float32(1) / real.sum(axis=1)
                rows, _ = np.nonzero(real)
                flat = buckets[real]
                begin = np.searchsorted(rows, np.arange(len(pick)))
                mean = np.add.reduceat(self.embed[flat], begin, axis=0) * share[:, None]
                logits = mean @ self.out
                p = np.exp(logits - logits.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                d = p * counts[pick].sum(axis=1, keepdims=True) - counts[pick]
                d_mean = (d @ self.out.T) * share[:, None]
                d_out = mean.T @ d
                seen_out += d_out * d_out
                self.out -= 0.1 * d_out / np.sqrt(seen_out)
                order_flat = np.argsort(flat, kind="stable")
                touched, first = np.unique(flat[order_flat], return_index=True)
                g = np.add.reduceat(d_mean[rows[order_flat]], first, axis=0)
                seen[touched] += (g * g).mean(axis=1)
                self.embed[touched] -= rate * g / np.sqrt(seen[touched])[:, None]

    def word_logits(self, letters: np.ndarray, chunk: int = 16384) -> np.ndarray:
        """Log-odds of the toxic class for each word."""
        each = self.embed @ (self.out[:, 1] - self.out[:, 0])  # the mean of vectors, seen through the softmax
        out = np.zeros((len(letters), 1), np.float32)
        for at in range(0, len(letters), chunk):
            buckets, real = gram_buckets(letters[at : at + chunk])
            out[at : at + chunk, 0] = (each[buckets] * real).sum(axis=1) / real.sum(axis=1)
        return out

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the log-odds of its worst word, the mean of its worst few, its length, one."""
        out = np.zeros((len(texts), 4))
        out[:, 3] = 1
        for first, bounds, rows in word_values(texts, NON_SPACE, LONGEST_WORD, self.word_logits):
            values = rows[:, 0]
            for k in range(len(bounds) - 1):
                own = values[bounds[k] : bounds[k + 1]]
                if len(own):
                    worst = np.partition(own, max(len(own) - WORST_WORDS, 0))[-WORST_WORDS:]
                    out[first + k, :3] = worst.max(), worst.mean(), np.log(len(own))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.curve, -30, 30)))


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column(1), NON_SPACE, longest=LONGEST_WORD):
            owner = words.owner()
            pairs = np.stack([owner.astype(np.uint64), words.hash], axis=1)
            _, at = np.unique(pairs.view("V16").ravel(), return_index=True)
            toxic = np.asarray(batch.column(0).slice(words.first, len(words)))[owner[at]]
            _, pick, back = np.unique(words.hash[at], return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row.tobytes() for row in words.letters(at[pick], LONGEST_WORD)], pa.binary()),
                    pa.array(np.bincount(back, weights=toxic == 1, minlength=len(pick)).astype(np.int64)),
                    pa.array(np.bincount(back, weights=toxic != 1, minlength=len(pick)).astype(np.int64)),
                ],
                names=["word", "toxic", "clean"],
            )


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weighted logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (weight * p * (1 - p))[:, None] * x
        w -= np.linalg.solve(x.T @ curve + ridge * np.eye(len(w)), x.T @ (weight * (p - y)) + ridge * w)
    return w


def train(docs: DataFrame, labels: DataFrame) -> SubwordSoftmax:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` marks ``toxic`` 0 or 1.

    Labels that are null or have no document are ignored. Without both kinds of label
    every score is the share of toxic labels, or 0 if there is none.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.dropDuplicates(["doc_id"]).join(
        docs.where("text is not null").select("doc_id").distinct(), "doc_id", "left_semi"
    )
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    model = SubwordSoftmax()
    if len(totals) < 2:
        share = 1.0 if totals.get(1) else 0.0
        model.curve = np.array([0.0, 0.0, 0.0, 30.0 if share else -30.0])
        return model
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*by_hash).limit(SAMPLE_DOCS).unionByName(
        known.where("toxic = 0").orderBy(*by_hash).limit(SAMPLE_DOCS)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    # The curve is fitted on texts the embeddings haven't seen, or it would trust them too much.
    aside = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0
    words = (
        sample.where(~aside).select("toxic", "text").mapInArrow(_word_lists, "word binary, toxic bigint, clean bigint")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .orderBy(F.desc(F.col("toxic") + F.col("clean")), F.xxhash64("word"))
        .limit(SAMPLE_WORDS)
        .toPandas()
    )
    if words.empty:
        model.curve = np.array([0.0, 0.0, 0.0, np.log(totals[1] / totals[0])])
        return model
    letters = np.frombuffer(b"".join(words["word"]), np.uint8).reshape(-1, LONGEST_WORD)
    picked = {k: min(v, SAMPLE_DOCS) for k, v in totals.items()}
    model.fit(letters, words["toxic"].to_numpy() / picked[1] * picked[0], words["clean"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            x = shared.value.features(pa.array(frame["text"], pa.string(), from_pandas=True))
            yield pd.DataFrame({"toxic": frame["toxic"], **{f"x{k}": x[:, k] for k in range(4)}})

    seen = sample.where(aside).select("toxic", "text").mapInPandas(measured, "toxic int, x0 double, x1 double, x2 double, x3 double").toPandas()
    y = seen["toxic"].to_numpy()
    weight = np.where(y == 1, totals[1] / picked[1], totals[0] / picked[0])
    model.curve = _logistic(seen[["x0", "x1", "x2", "x3"]].to_numpy(), y, weight / weight.mean())
    return model


def score_toxicity(docs: DataFrame, model: SubwordSoftmax) -> DataFrame:
    """Append ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``docs``, judging by ``text``.

    Null and blank texts are scored as texts without words. Columns already named
    ``score`` or ``predicted`` are replaced. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(pa.array(text, pa.string(), from_pandas=True)))

    return docs.withColumn("score", score(F.col("text").cast("string"))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
