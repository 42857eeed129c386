"""Scoring texts with a class-based bigram language model.

Words belong to classes. A text's probability is the product, over its words and an end
mark, of the class transition from the previous word's class and of the word within
its class. As a previous word, a word that isn't common stands for its ending's class, so that
no text has to be joined with its words to tell what precedes them. Classes come from exchange clustering: each word moves to the class that
raises the likelihood of the corpus's word pairs most, until few words move.

Counts cover the whole training corpus, and any word's count and class may be needed in any
text. The ``COMMON_WORDS`` most frequent words are known to every task; that table has a
fixed size. The rarer words of each text are joined with the full table of words by their
hash; none of them is frequent enough to skew that join.

Every word has a class of its own choice. Exchange clustering, in one task, gives
classes to up to ``OWN_NODES`` frequent words and to ``ENDING_NODES`` groups of words with the
same ending. From these, the other common words take the class that suits their neighbours
best, and from the common words all rarer ones do. Only unseen words go by their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.staging import staged
from spendtrail.llm.wordhash import NON_SPACE, Words, mix, word_blocks

COMMON_WORDS = 1 << 16
OWN_NODES = 1024
ENDING_NODES = 256
OWN_NODE_COUNT = 5  # rarer words don't start the clustering
CLASSES = 48
ENDING_WEIGHT = 0.5  # what a word's ending counts for when its neighbours choose its class
WHOLE_CLASS = -1  # in place of an ending: the row stands for all common words of a class
ROWS_AT_ONCE = 1 << 18
PRIOR_STEPS = 50  # weight of the overall class shares against a class's own followers
DISCOUNT = 0.6  # taken from every seen word's count and given to unseen words
END_HASH = np.uint64(0x0E4D0F7E87000001)  # stands for the end mark among word hashes


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, the words' endings, and each text's bounds."""
    count = np.diff(words.bounds)
    bounds = np.concatenate([[0], np.cumsum(count + 1)])
    place = np.arange(len(words.hash)) + np.repeat(np.arange(len(count)), count)
    hashes = np.full(bounds[-1], END_HASH, np.uint64)
    hashes[place] = words.hash
    last = np.zeros(len(words.hash), np.uint64)
    for back in (1, 2, 3):
        inside = words.end - back >= words.start
        letters = words.data[np.maximum(words.end - back, 0)] | 0x20  # case isn't part of an ending
        last = last * np.uint64(257) + np.where(inside, letters, 0).astype(np.uint64)
    endings = np.zeros(bounds[-1], np.int64)
    endings[place] = (mix(last) >> np.uint64(40)).astype(np.int64) % ENDING_NODES
    return hashes, endings, bounds


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_tokens(words)[:2] for words in word_blocks(batch.column(0), NON_SPACE)]
        if found:
            hashes = np.concatenate([f[0] for f in found])
            own, at, n = np.unique(hashes, return_index=True, return_counts=True)
            endings = np.concatenate([f[1] for f in found])[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.view(np.int64)), pa.array(endings, pa.int16()), pa.array(n)],
                names=["word", "ending", "n"],
            )


@dataclass
class Common:
    """The most frequent words, sorted by hash, with their counts and their nodes or classes."""

    hashes: np.ndarray
    counts: np.ndarray
    groups: np.ndarray  # node or class, or -1 to go by the word's ending

    def look_up(self, hashes: np.ndarray, otherwise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if the word isn't common) of every word, and its group or the one in ``otherwise``."""
        if not len(self.hashes):
            return np.full(len(hashes), -1), otherwise
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        group = np.where(known, self.groups[at], -1)
        return np.where(known, self.counts[at], -1), np.where(group < 0, otherwise, group)

    def before(self, groups: np.ndarray, by_ending: np.ndarray) -> np.ndarray:
        """The group before every token; a text follows an end mark."""
        return np.concatenate([self.look_up(np.array([END_HASH]), by_ending[:1])[1], groups[:-1]])


def _count_pairs(texts: DataFrame, common: Common, by_ending: np.ndarray, size: int) -> DataFrame:
    """How often group follows group, as ``cell`` (first * size + second) and ``n``."""
    shared = texts.sparkSession.sparkContext.broadcast((common, by_ending))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, by_ending = shared.value
        table = np.zeros(size * size, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column(0), NON_SPACE):
                hashes, endings, _ = _tokens(words)
                group = common.look_up(hashes, by_ending[endings])[1]
                np.add.at(table, common.before(group, by_ending) * size + group, 1)
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells])], names=["cell", "n"])

    return texts.mapInArrow(count, "cell bigint, n bigint")


def _neighbour_rows(word: np.ndarray, ending: np.ndarray, near: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(word), pa.array(ending, pa.int16()), pa.array(near, pa.int16()), pa.array(n, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "ending", "near", "n"])


NEIGHBOURS = "word bigint, ending smallint, near smallint, n int"


def _around_common(texts: DataFrame, common: Common, by_ending: np.ndarray, chosen: np.ndarray) -> DataFrame:
    """How often the common words that ``chosen`` marks have each class before and after them.

    ``near`` is the class before the word, or ``CLASSES`` more than the class after it. A task
    holds one table of fixed size, however often the words occur.
    """
    shared = texts.sparkSession.sparkContext.broadcast((common, by_ending, chosen))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, by_ending, chosen = shared.value
        picked = Common(common.hashes[chosen], common.counts[chosen], np.arange(chosen.sum()))
        table = np.zeros(len(picked.hashes) * 2 * CLASSES, np.int32)
        ending = np.zeros(len(picked.hashes), np.int16)
        for batch in batches:
            for words in word_blocks(batch.column(0), NON_SPACE):
                hashes, endings, _ = _tokens(words)
                group = common.look_up(hashes, by_ending[endings])[1]
                row = picked.look_up(hashes, np.full(len(hashes), -1))[1]
                at = np.flatnonzero(row >= 0)  # never the last token, an end mark
                row = row[at]
                ending[row] = endings[at]
                np.add.at(table, row * (2 * CLASSES) + common.before(group, by_ending)[at], 1)
                np.add.at(table, row * (2 * CLASSES) + CLASSES + group[at + 1], 1)
        cells = np.flatnonzero(table)
        for some in np.array_split(cells, len(cells) // ROWS_AT_ONCE + 1):
            row, near = np.divmod(some, 2 * CLASSES)
            yield _neighbour_rows(picked.hashes[row].view(np.int64), ending[row], near, table[some])

    return texts.mapInArrow(count, NEIGHBOURS)


def _before_words(texts: DataFrame, common: Common, by_ending: np.ndarray) -> DataFrame:
    """How often every word that isn't common has each class before it.

    The common words are added up by class: such a row has the class as its ``word`` and the
    ``ending`` ``WHOLE_CLASS``. No other word holds more than one in ``COMMON_WORDS`` of all
    tokens, so its rows fit one task.
    """
    shared = texts.sparkSession.sparkContext.broadcast((common, by_ending))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, by_ending = shared.value
        table = np.zeros(CLASSES * CLASSES, np.int32)
        for batch in batches:
            for words in word_blocks(batch.column(0), NON_SPACE):
                hashes, endings, _ = _tokens(words)
                seen, group = common.look_up(hashes, by_ending[endings])
                before = common.before(group, by_ending)
                table += np.bincount((group * CLASSES + before)[seen >= 0], minlength=len(table)).astype(np.int32)
                rare = np.flatnonzero(seen < 0)
                yield _neighbour_rows(hashes[rare].view(np.int64), endings[rare], before[rare], np.ones(len(rare)))
        cells = np.flatnonzero(table)
        yield _neighbour_rows(cells // CLASSES, np.full(len(cells), WHOLE_CLASS), cells % CLASSES, table[cells])

    return texts.mapInArrow(count, NEIGHBOURS)


def _by_word(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[np.ndarray]]:
    """Add up rows sorted by word: words, their endings, and ``width`` counts for each."""
    last = None  # the next batch may go on with the last word
    for batch in batches:
        if not batch.num_rows:
            continue
        word, ending, near, n = (np.asarray(column) for column in batch.columns)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
        counts = np.bincount(row * width + near, n, len(first) * width).reshape(-1, width)
        found = [word[first], ending[first], counts]
        if last is not None and last[0][0] == word[0]:
            counts[0] += last[2][0]
        elif last is not None:
            found = [np.concatenate(both) for both in zip(last, found)]
        last = [x[-1:] for x in found]
        yield [x[:-1] for x in found]
    if last is not None:
        yield last


def _choose_classes(neighbours: DataFrame, fit: np.ndarray, ending_classes: np.ndarray) -> DataFrame:
    """Give every word the class that fits its neighbours best; ``fit`` has a row per value of ``near``.

    Returns a row per word (``word``, ``ending``, ``n``, ``class``), and rows without a word
    that tell how often (``n``) a word of ``class`` was found with each value of ``near``.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["word", "ending", "n", "class", "near"]
        table = np.zeros((CLASSES, len(fit)))
        for word, ending, counts in _by_word(batches, len(fit)):
            whole = ending == WHOLE_CLASS
            score = counts @ fit
            score[np.arange(len(word)), ending_classes[np.where(whole, 0, ending)]] += ENDING_WEIGHT
            of = np.where(whole, word, score.argmax(axis=1))
            table += np.eye(CLASSES)[of].T @ counts
            columns = [x[~whole] for x in (word, ending, counts.sum(axis=1).astype(np.int64), of.astype(np.int16))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(columns[0]), pa.int16())], names=names)
        of, near = np.nonzero(table)
        none = [pa.nulls(len(of), kind) for kind in (pa.int64(), pa.int16())]
        sums = [pa.array(table[of, near].astype(np.int64)), pa.array(of, pa.int16()), pa.array(near, pa.int16())]
        yield pa.RecordBatch.from_arrays([*none, *sums], names=names)

    return (
        neighbours.repartition("word").sortWithinPartitions("word")
        .mapInArrow(choose, "word bigint, ending smallint, n bigint, class smallint, near smallint")
    )


def _transitions(joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(class | previous class), and each class's share of all tokens."""
    overall = (joint.sum(axis=0) + 0.5) / (joint.sum() + 0.5 * CLASSES)
    return np.log10((joint + PRIOR_STEPS * overall) / (joint.sum(axis=1, keepdims=True) + PRIOR_STEPS)), overall


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign nodes to classes by exchange, given how often node follows node."""
    f = lambda x: x * np.log(np.maximum(x, 1))
    size = (pairs.sum(axis=0) + pairs.sum(axis=1)) / 2
    order = np.argsort(-size, kind="stable")
    of = np.empty(len(pairs), int)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    total = member.T @ size
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in order:
            if not size[w]:
                continue
            self_pairs, old = pairs[w, w], of[w]
            to = np.bincount(of, weights=pairs[w], minlength=classes)
            by = np.bincount(of, weights=pairs[:, w], minlength=classes)
            to[old] -= self_pairs
            by[old] -= self_pairs
            joint[old] -= to
            joint[:, old] -= by
            joint[old, old] -= self_pairs
            total[old] -= size[w]
            rows = f(joint + to) - f(joint)
            columns = (f(joint.T + by) - f(joint.T))
            corner = joint[every, every]
            gain = (
                rows.sum(axis=1) - rows[every, every] + columns.sum(axis=1) - columns[every, every]
                + f(corner + to + by + self_pairs) - f(corner)
                - 2 * (f(total + size[w]) - f(total))
            )
            new = int(gain.argmax())
            moved += new != old
            of[w] = new
            joint[new] += to
            joint[:, new] += by
            joint[new, new] += self_pairs
            total[new] += size[w]
        if moved <= len(pairs) // 200:
            break
    return of


def _cluster(cells: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node's class, and how often class follows class, from pair counts of ``size`` nodes.

    One task does the exchange: its matrix has the same size for every corpus, and neither that nor
    the counts have to pass through the Spark driver.
    """

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size)
        for batch in batches:
            pairs[np.asarray(batch.column(0))] = np.asarray(batch.column(1))
        pairs = pairs.reshape(size, size)
        of = exchange_classes(pairs, CLASSES)
        member = np.eye(CLASSES)[of]
        row = [pa.array([of.tolist()]), pa.array([(member.T @ pairs @ member).ravel().tolist()])]
        yield pa.RecordBatch.from_arrays(row, names=["of", "joint"])

    counts = cells.groupBy("cell").agg(F.sum("n").alias("n")).repartition(1)
    found = counts.mapInArrow(cluster, "of array<bigint>, joint array<double>").first()
    if found is None:  # without any text, Spark skips the task
        return np.arange(size) % CLASSES, np.zeros((CLASSES, CLASSES))
    return np.array(found["of"]), np.array(found["joint"]).reshape(CLASSES, CLASSES)


@dataclass
class ClassModel:
    """A trained model: what every task needs, and the table of all rarer words."""

    common: Common
    rare_words: DataFrame  # word, n, class
    tokens: int
    vocabulary: int
    step: np.ndarray  # log10 P(class | previous class)
    size: np.ndarray  # log10 of each class's tokens
    ending_class: np.ndarray  # by ending: the class that a previous word stands for if it isn't common
    unseen_class: np.ndarray  # by ending
    unseen: np.ndarray  # log10 P(unseen word with this ending | its class)


def train(docs: DataFrame) -> ClassModel:
    """Count words and word pairs over every text of ``docs`` and give every word a class.

    A null text is empty, which is one end mark. Without any row, every word is unseen.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = staged(
        texts.mapInArrow(_word_counts, "word bigint, ending smallint, n bigint")
        .groupBy("word", "ending")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end_first = F.col("word") != int(np.array(END_HASH).view(np.int64))
    top = staged(counts.orderBy(end_first, F.desc("n"), "word").limit(COMMON_WORDS), "common-words").toPandas()
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    own = (np.arange(len(top)) < OWN_NODES) & (n >= OWN_NODE_COUNT)
    own[:1] = True  # the end mark, however few texts there are
    order = np.argsort(hashes)
    hashes, n, nodes = hashes[order], n[order], np.where(own, np.arange(len(top)), -1)[order]
    endings = top["ending"].to_numpy(np.int64)[order]

    size = OWN_NODES + ENDING_NODES
    ending_nodes = OWN_NODES + np.arange(ENDING_NODES)
    of_node, joint = _cluster(_count_pairs(texts, Common(hashes, n, nodes), ending_nodes, size), size)
    step, share = _transitions(joint)
    ending_classes = of_node[OWN_NODES:]

    enter, leave = step - np.log10(share), step.T
    classes = np.where(nodes < 0, ending_classes[endings], of_node[nodes])
    around = _around_common(texts, Common(hashes, n, classes), ending_classes, nodes < 0)
    others = _choose_classes(around, np.vstack([enter, leave]), ending_classes)
    others = others.where("word is not null").select("word", "class").toPandas()
    classes = classes.copy()
    classes[np.searchsorted(hashes, others["word"].to_numpy(np.int64).view(np.uint64))] = others["class"]

    common = Common(hashes, n, classes)
    chosen = staged(_choose_classes(_before_words(texts, common, ending_classes), enter, ending_classes), "word-classes")
    rare = chosen.where("word is not null")
    follows = chosen.where("word is null").groupBy("near", "class").agg(F.sum("n").alias("n")).toPandas()
    joint = np.zeros((CLASSES, CLASSES))
    joint[follows["near"], follows["class"]] = follows["n"]
    step, _ = _transitions(joint)
    tokens = np.maximum(joint.sum(axis=0), 1)

    # Unseen words are like the rare words with their ending: they share their class's discounts.
    kinds = np.zeros((ENDING_NODES, CLASSES))
    found = rare.groupBy("ending", "class").agg(F.count(F.lit(1)).alias("v")).toPandas()
    kinds[found["ending"], found["class"]] = found["v"]
    np.add.at(kinds, (endings, classes), 1)
    unseen_class = kinds.argmax(axis=1)
    weight = kinds.sum(axis=1) + 0.5
    weight /= np.bincount(unseen_class, weights=weight, minlength=CLASSES)[unseen_class]
    left = np.maximum(DISCOUNT * kinds.sum(axis=0), 1e-9) / tokens
    return ClassModel(
        common, rare.select("word", "n", "class"), int(totals[0]), int(totals[1]),
        step, np.log10(tokens), ending_classes, unseen_class, np.log10(left[unseen_class] * weight),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``), keeping only ``doc_id``.

    Appends ``n_tokens`` (words and the end mark), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by add-one word frequencies) and ``score`` (log10
    probability by the class model). A null text is empty: only its end mark is scored.
    One row per input row, repeated rows included; an empty table gives no rows.
    """
    parts = {k: getattr(model, k) for k in ("common", "tokens", "vocabulary", "step", "size", "ending_class")}
    shared = docs.sparkSession.sparkContext.broadcast(parts)
    entry = "word: bigint, ending: smallint, before: smallint"

    def known_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        least = np.log10(m["tokens"] + m["vocabulary"] + 1)
        for batch in batches:
            for words in word_blocks(batch.column(2), NON_SPACE):
                hashes, endings, bounds = _tokens(words)
                count, of = m["common"].look_up(hashes, m["ending_class"][endings])
                known, before = count > 0, m["common"].before(of, m["ending_class"])
                base = np.where(known, np.log10(np.maximum(count, 0) + 1.0), 0.0) - least
                inside = np.log10(np.maximum(count - DISCOUNT, 0.1)) - m["size"][of]
                score = np.where(known, m["step"][before, of] + inside, 0.0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (known.astype(np.int64), base, score)]
                rare = np.flatnonzero(~known)
                ends = np.searchsorted(rare, bounds).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends),
                    pa.StructArray.from_arrays(
                        [
                            pa.array(hashes[rare].view(np.int64)),
                            pa.array(endings[rare], pa.int16()),
                            pa.array(before[rare], pa.int16()),
                        ],
                        names=["word", "ending", "before"],
                    ),
                )
                rows = [batch.column(k).slice(words.first, len(words)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(np.diff(bounds)), *map(pa.array, sums), lists],
                    names=["row", "doc_id", "n_tokens", "known", "base", "part", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    first = staged(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(
            known_part,
            f"row bigint, doc_id {kind}, n_tokens bigint, known bigint, base double, part double, "
            f"rare array<struct<{entry}>>",
        ),
        "scored-part",
    )
    table = lambda values: F.expr(f"array({', '.join(f'{float(x)!r}D' for x in values.ravel())})")
    pick = lambda values, at: F.element_at(table(values), (at + 1).cast("int"))
    unseen = F.col("n").isNull()
    rare = (
        first.select("row", F.explode("rare").alias("r")).select("row", "r.*")
        .join(model.rare_words, "word", "left")
        .withColumn("class", F.when(unseen, pick(model.unseen_class, F.col("ending"))).otherwise(F.col("class")).cast("int"))
        .withColumn("inside", F.when(unseen, pick(model.unseen, F.col("ending"))).otherwise(
            F.log10(F.col("n") - DISCOUNT) - pick(model.size, F.col("class"))))
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("more_base"),
            F.sum(F.col("inside") + pick(model.step, F.col("before") * CLASSES + F.col("class"))).alias("more_score"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return first.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("known", "more_known").alias("n_known"),
        plus("base", "more_base").alias("base_score"),
        plus("part", "more_score").alias("score"),
    )
