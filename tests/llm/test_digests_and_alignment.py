"""Exact duplicates, dataset proofs and token alignment against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from spendtrail.llm import token_alignment
from spendtrail.llm.digest_index import DigestIndex, deduplicate
from spendtrail.llm.merkle import dataset_proofs, fold_proof, row_digest
from spendtrail.llm.packing import ByteBpe, pack_documents
from spendtrail.llm.queries import default_piece_model, default_vocabulary
from spendtrail.session import fresh_dir

SCHEMA = "doc_id long, text string, digest string, salt string, row string, links string"


def table(spark, texts):
    return spark.createDataFrame([(n, t, "x", None, "y", "z") for n, t in texts], SCHEMA)


def decisions(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_new_documents_are_deduplicated_against_the_index(spark):
    path = fresh_dir(spark, "index")
    index = DigestIndex.create(spark, path, buckets=4)
    first = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (None, "a"), (6, "long " * 50_000), (7, "a")]
    expected = {(1, 7, 4, False), (2, 7, 4, False), (None, 7, 4, False), (7, 7, 4, True)}
    expected |= {(3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True)}
    assert decisions(deduplicate(table(spark, first), index)) == expected
    # The same documents again, as after a failure, get the same decisions and add nothing.
    again = DigestIndex.open(spark, path)
    assert decisions(deduplicate(table(spark, first), again)) == expected
    later = deduplicate(table(spark, [(20, "a"), (21, "b"), (22, "b")]), again)
    assert decisions(later) == {(20, 7, 1, False), (21, 22, 2, False), (22, 22, 2, True)}
    assert again.digests().count() == 5
    assert deduplicate(table(spark, []), again).count() == 0


def test_one_of_repeated_rows_stays(spark):
    index = DigestIndex.create(spark, fresh_dir(spark, "index"), buckets=2)
    rows = deduplicate(table(spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b")]), index).collect()
    assert Counter((r.doc_id, r.kept) for r in rows) == {(1, True): 1, (1, False): 1, (None, True): 1, (None, False): 1}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_proofs_lead_to_the_root(spark):
    # Parts of every size around the blocks' own, one null, one with a repeated key.
    sizes = {None: 1, "é": 2, "a": 9, "b": 10, "c": 28, "d": 85, "": 4}
    rows = [(part, key // 2 if part == "d" else key, f"t{key}") for part, n in sizes.items() for key in range(n)]
    leaves = spark.createDataFrame(rows, "part string, key long, text string").withColumn("leaf", row_digest(F.col("text")))
    parts = defaultdict(list)
    for part, key, text in rows:
        parts[part].append((key, digest(f"{len(text)}:{text}")))
    subroots = {part: root_of([leaf for _, leaf in sorted(nodes)]) for part, nodes in parts.items()}
    root = root_of([subroots[part] for part in sorted(parts, key=lambda p: (p is not None, (p or "").encode()))])
    found = dataset_proofs(leaves, block_levels=2).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    assert {(r.part, r.subroot) for r in found} == set(subroots.items())
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert dataset_proofs(leaves.limit(0)).count() == 0


def test_shared_cuts():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.integers(1, 40, rng.integers(0, 30)), 40)) for _ in range(2))
        both = sorted(set(a) & set(b))
        i, j = token_alignment.shared_cuts(a, b)
        assert a[i - 1].tolist() == b[j - 1].tolist() == both
    assert [len(x) for x in token_alignment.shared_cuts(np.zeros(0, np.int64), np.zeros(0, np.int64))] == [0, 0]


def test_alignment_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", 0.01)  # so that some links are rare
    texts = ["Hello  wörld", None, "", " a\n\tb ", "<s> <|endoftext|>", "▁x", "日本語🙂", "Hello world " * 3000, "Hello world"]
    docs = table(spark, enumerate(texts))
    aligned = token_alignment.align_tokens(docs, default_vocabulary(), default_piece_model())
    rows = {r.doc_id: r for r in aligned.collect()}
    assert [n for n, r in rows.items() if not r.n_a] == [1, 2, 5] and all(not rows[n].groups for n in (1, 2, 5))
    links = {n: list(r.links) for n, r in rows.items()}
    count = Counter(x for own in links.values() for x in own)
    best = defaultdict(int)
    for link, n in count.items():
        best[link & 0xFFFFFFFF] = max(best[link & 0xFFFFFFFF], n)
    for r in rows.values():
        groups = [[side.split(",") for side in g.split("|")] for g in r.groups.split(";") if g]
        assert (len(groups), sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups)) == (r.n_groups, r.n_a, r.n_b)
        assert len(r.links) == r.n_a + r.n_b - r.n_groups
    for r in token_alignment.weigh_links(aligned).collect():
        own = links[r.doc_id]
        assert r.count_sum == sum(count[x] for x in own)
        assert r.n_best == sum(count[x] == best[x & 0xFFFFFFFF] for x in own)
    assert token_alignment.weigh_links(aligned.limit(0)).count() == 0


def test_a_million_spaces_are_encoded_as_the_tokenizer_does(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_000_000 + "b"
    expected = Tokenizer.from_file(default_vocabulary()).encode(text, add_special_tokens=False).ids
    with open(default_vocabulary(), encoding="utf-8") as file:
        assert ByteBpe(file.read()).encode(text).tolist() == expected
    assert pack_documents(table(spark, [(1, text)]), default_vocabulary()).agg(F.sum("length")).first()[0] == len(expected) + 1
