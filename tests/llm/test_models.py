"""Language, toxicity and likelihood models, the network's gradients, and packing."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from spendtrail.llm import class_lm, language_id, toxicity
from spendtrail.llm.gru import ByteGru
from spendtrail.llm.packing import OpenSequences, pack_documents
from spendtrail.llm.queries import default_vocabulary
from spendtrail.llm.splits import id_remainder
from spendtrail.llm.wordhash import LETTERS, VALUED_WORDS, word_values

SCHEMA = "doc_id long, text string, lang string, score string"


def texts(syllables: str, count: int, seed: int) -> list[str]:
    """Made-up prose from one language's syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(40)) for _ in range(count)]


def test_network_gradients_match_differences():
    net = ByteGru(3, 4)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x = np.array([[5, 6, 7, 8], [9, 5, 6, 0], [7, 0, 0, 0]], np.uint8)
    target = np.array([[1, 0, 0], [0, 0.5, 0.5], [0, 0, 1.0]])
    grads = net.gradients(x, target)[1]
    for name, at in (("ef", (6, 3)), ("eb", (5, 9)), ("uf", (1, 7)), ("ub", (3, 10)), ("vf", (2, 1)), ("vb", (0, 2)), ("o", (1,))):
        net.p[name][at] += 1e-4
        above = net.gradients(x, target)[0]
        net.p[name][at] -= 2e-4
        below = net.gradients(x, target)[0]
        net.p[name][at] += 1e-4
        assert math.isclose(grads[name][at], (above - below) / 2e-4, rel_tol=1e-4, abs_tol=1e-8)


def test_language_of_held_out_and_odd_texts(spark):
    rows = [(n, t, "aa", None) for n, t in enumerate(texts("the ing er an re", 80, 1))]
    rows += [(100 + n, t, "bb", None) for n, t in enumerate(texts("ção ém lle oux ção", 80, 2))]
    odd = [(900, None, "aa", None), (901, "123 ... —", "aa", None), (902, "", None, None), (903, "the " * 60_000, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = language_id.train(docs.where(~held_out & (F.col("doc_id") < 900)), steps=60)
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[d].lang_pred == lang for d, _, lang, _ in rows)
    assert [found[d].lang_pred for d in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    untrained = language_id.train(docs.limit(0))
    assert language_id.identify(docs.limit(0), untrained).count() == 0


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    letters = "abcdefghijklmnopqrst"
    word = lambda n: "".join(letters[n // 20**k % 20] for k in range(4))
    rows = [(n, " ".join(word(1000 * n + k) for k in range(1000)) + " ", "aa", None) for n in range(70)]
    rows = [(n, text * 2, lang, None) for n, text, lang, _ in rows]  # 70,000 made-up words, each twice
    rows += [(100 + n, t, "bb", None) for n, t in enumerate(["žů řč", "ěš ťď"])]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA), steps=60)
    assert model.langs == ["aa", "bb"]
    new = spark.createDataFrame([(1, "řč žů ěš", None, None), (2, rows[5][1], None, None)], SCHEMA)
    assert {r.doc_id: r.lang_pred for r in language_id.identify(new, model).collect()} == {1: "bb", 2: "aa"}


def test_toxicity_catches_unseen_spellings(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for n, text in enumerate(texts("the ing er an re on at", 400, 5)):
        toxic = n % 4 == 0
        insult = rng.choice(["blorgface", "grunkhead"]) + rng.choice(["", "s", "er", "ish"])  # made-up insults
        rows.append((n, f"{text} {insult} {text[:50]}" if toxic else text, None, None))
        labels.append((n, int(toxic)))
    new = [(900, rows[1][1] + " blorgfacey", None, None), (901, rows[2][1], None, None), (902, None, None, None), (903, "", None, None)]
    marks = spark.createDataFrame([*labels, (5000, 1), (5001, None)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(rows, SCHEMA), marks)
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(new, SCHEMA), model).collect()}
    assert [found[d].predicted for d in (900, 901, 902, 903)] == [1, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_likelihoods_count_exactly_and_beat_word_frequencies(spark):
    rows = [(n, t, None, None) for n, t in enumerate(texts("a b c", 300, 7) + texts("x y z", 300, 8))]
    rows += [(900, None, None, None), (901, "never Seen", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    train = docs.where("doc_id % 3 <> 0 and doc_id < 900")
    model = class_lm.train(train)
    counts = Counter(w for d, t, *_ in rows if d % 3 and d < 900 for w in [*t.lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (total, kinds)
    found = {r.doc_id: r for r in class_lm.score_texts(docs, model).collect()}
    assert len(found) == len(rows)
    for d, text, *_ in rows:
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        assert math.isclose(found[d].base_score, base, rel_tol=1e-9)
        assert (found[d].n_tokens, found[d].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
    held_out = [r for d, r in found.items() if d % 3 == 0 and d < 900]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_rare_words_take_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "COMMON_WORDS", 8)
    # Made-up words: equal endings, so that only the neighbours tell the two kinds apart.
    lines = [f"up x{n}ing down" if n % 2 else f"left x{n}ing right" for n in range(400)]
    lines += ["up ma down", "left pa right"] * 200
    docs = spark.createDataFrame([(n, t, None, None) for n, t in enumerate(lines * 2)], SCHEMA)
    model = class_lm.train(docs)
    assert model.rare_words.count() == model.vocabulary - 8
    mixed = [(0, "up x1ing down", None, None), (1, "up x2ing down", None, None), (2, "up x1ing x3ing down", None, None)]
    found = {r.doc_id: r.score for r in class_lm.score_texts(spark.createDataFrame(mixed, SCHEMA), model).collect()}
    assert found[0] > found[1] + 1 and found[0] > found[2]


def test_likelihoods_of_empty_tables_and_very_long_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(1, None, None, None), (2, "", None, None), (2, "", None, None), (3, "one two " * 300_000, None, None)], SCHEMA)
    untrained = class_lm.train(empty)
    assert (untrained.tokens, untrained.vocabulary) == (0, 0)
    assert class_lm.score_texts(empty, untrained).count() == 0
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in class_lm.score_texts(odd, untrained).collect()} == {
        (1, 1, 0), (2, 1, 0), (3, 600_001, 0)
    }
    found = class_lm.score_texts(odd, class_lm.train(odd)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in found) == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 600_001, 600_001)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_exchange_finds_the_classes_of_alternating_words():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:] = pairs[3:, :3] = 10
    classes = class_lm.exchange_classes(pairs, 2)
    assert len(set(classes[:3])) == len(set(classes[3:])) == 1 and classes[0] != classes[3]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    rows = [(n, t * (1 + 9 * (n % 7 == 0)), None, None) for n, t in enumerate(texts("the ção er \n é  ! 12", 60, 9))]
    rows += [(90, None, None, None), (91, "", None, None), (92, " <|endoftext|>    x", None, None)]
    rows += [(93, "a <|endoftext|> b<|endoftext|><|endoftext", None, None)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), default_vocabulary()).toPandas()
    assert pieces["length"].between(1, 1024).all()
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert list(own["start"]) == [0, *own["length"].cumsum()[:-1]] and (own["length"].iloc[1:] == 1024).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 1024
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 1024) + 1


def test_open_sequences_are_bounded_and_close_the_fullest():
    sequences = OpenSequences(0, capacity=10, limit=2)
    assert [sequences.place(n) for n in (7, 6, 9)] == [(0, 0), (1, 0), (2, 0)]  # closes 2, with one token left
    assert sequences.place(3) == (0, 7) and sequences.place(1) == (1, 6)


def test_words_of_large_batches_are_valued_in_bounded_parts():
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(letters[n // 26**k % 26] for k in range(4)) for n in range(3 * VALUED_WORDS)]
    texts = pa.array([" ".join(words[k::10]) for k in range(10)] + [None, ""])
    seen = []

    def first_letter(rows: np.ndarray) -> np.ndarray:
        seen.append(len(rows))
        return rows[:, :1].astype(np.float32)

    found = [chr(int(v)) for _, _, rows in word_values(texts, LETTERS, 8, first_letter) for v in rows[:, 0]]
    assert found == [word[0] for k in range(10) for word in words[k::10]]
    assert sum(seen) == len(words) and max(seen) <= VALUED_WORDS
