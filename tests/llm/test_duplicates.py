"""Near duplicates, repeated lines, benchmark passages and quality rules against brute force."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from spendtrail.llm.components import components
from spendtrail.llm.decontamination import find_contamination, proximity_matches
from spendtrail.llm.line_dedup import remove_repeated_lines
from spendtrail.llm.near_dedup import near_duplicate_components
from spendtrail.llm.quality import apply_quality_rules

SCHEMA = "doc_id long, text string, source string, component string, words int, n_words string"


def corpus(seed: int = 4) -> list[tuple]:
    """Made-up texts: copies with some words changed, blank and null texts, short ones, a repeated row."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5)))
    texts: list[str | None] = [None, "", " \t\n", "One two", "one  TWO", "a b c d e", "É é x"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    rows = [(n, t, "host", "x", 1, "y") for n, t in enumerate(texts)]
    return [*rows, rows[0]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_brute_force(spark):
    rows = corpus()
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    smallest = {d: d for d in sets}
    links = [
        (a, b) for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        d: (len(s), smallest[d], smallest[d] == d) for d, s in sets.items()
    }


def test_components_of_a_long_chain(spark):
    links = [(n + 1, n) for n in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(n, 0) for n in range(1, 41)} | {(101, 100)}


@pytest.mark.parametrize("min_words", [1, 6])
def test_repeated_lines_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    line = lambda: " ".join(rng.choice("abc") for _ in range(rng.randint(0, 4)))
    rows = [(n, "\n".join(line() for _ in range(rng.randint(1, 12))), "s", "x", 1, "y") for n in range(25)]
    rows += [(50, rows[3][1] + "\n" + rows[4][1], "s", "x", 1, "y"), (51, None, "s", "x", 1, "y"), rows[5]]
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(set(rows)):
        lines = text.split("\n") if text is not None else []
        gone = set()
        for a, b in itertools.combinations(range(len(lines) + 1), 2):
            run = tuple(lines[a:b])
            if sum(len(x.split()) for x in run) >= min_words:
                gone |= set(range(a, b)) if run in seen else set()
                seen.add(run)
        expected[doc_id] = "\n".join(x for k, x in enumerate(lines) if k not in gone) if text is not None else None
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.text for r in found} == expected
    assert found[0].component == "x"


def test_contamination_matches_brute_force(spark):
    rng = random.Random(2)
    pool = ["the", "of", "and", "Zé", "x9", "rare", "word", "more"]
    items = [("b", " ".join(rng.choice(pool) for _ in range(20))), ("a", "just-THREE words"), ("n", None), ("e", "..."), ("c", None)]
    texts = [None, "", "...", "clean text only", "so just three, WORDS here", items[0][1], items[0][1][:-30]]
    texts += [f"{' '.join(rng.choice(pool) for _ in range(60))} {items[0][1].upper()} just three words {items[0][1]}"]
    rows = [(n, t, "s", "x", 1, "y") for n, t in enumerate(texts)]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for doc_id, text, *_ in rows:
        own, hit, ids = cut(text), set(), set()
        for item, passage in items:
            w = cut(passage)
            for k in range(max(1, len(w) - 12) if w else 0):
                window = w[k : k + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(item)
        expected[doc_id] = (len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own))
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id string, text string")
    found = find_contamination(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected
    assert find_contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_proximity_finds_reworded_items(spark):
    docs = spark.createDataFrame([(1, "alpha went far to omega"), (2, "alpha" + " far" * 40 + " omega")], "text_key long, text string")
    items = spark.createDataFrame([("i", "omega alpha")], "item_id string, text string")
    assert [tuple(r) for r in proximity_matches(docs, items).collect()] == [(1, "i")]


def test_quality_rules(spark):
    notice = "Please accept all of our cookies to go on reading 2024"
    letters = "abcdefghijklmnopqrstuvwxyz"
    article = lambda n: " ".join(letters[n % 26] + letters[k % 26] + letters[k // 26] * 2 for k in range(60))
    rows = [(n, f"{notice}\n{article(n)}", "a", "x", 1, "y") for n in range(12)]
    rows += [(20, f"{notice.upper()}\nshort tail", "a", "x", 1, "y"), (21, notice, "b", "x", 1, "y")]
    rows += [(30 + n, article(99), "a", "x", 1, "y") for n in range(12)]  # exact copies aren't boilerplate
    rows += [(50, None, None, "x", 1, "y"), (51, "a b\na b\n\n#1 $", "b", "x", 1, "y"), (52, "u v w x y z " * 3, "b", "x", 1, "y")]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k for k, r in found.items() if not r.kept} == {20, 50, 51, 52}
    assert (found[20].base_failed, found[20].removed_words) == (False, 11)
    assert found[20].text == "short tail" and all(found[n].text == article(n) for n in range(12))
    assert all(found[d].text == text for d, text, *_ in rows if d > 20)
    odd = found[51]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (6, 7, 2, 1, 0)
    assert (found[52].n_words, found[52].n_repeat_words, found[50].n_words) == (18, 18, 0)


@pytest.mark.parametrize("operator", [near_duplicate_components, remove_repeated_lines, apply_quality_rules])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_stay_in_place_when_few_have_repeated_lines(spark):
    line = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(n, f"own {n}\n{line if n < 3 else n}") for n in range(20)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = remove_repeated_lines(docs)
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan, plan
        assert {r.doc_id for r in cleaned.collect() if r.removed_lines} == {1, 2}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
