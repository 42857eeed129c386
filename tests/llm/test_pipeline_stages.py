"""The stages that filter documents before packing, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, syllables: str, words: int = 60) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(3)
    one, two = "the ing er an re th on", "cion ado que los es mente"
    rows = [(n, prose(rng, (one, two)[n % 2]), ("aa", "bb")[n % 2], "s", 1) for n in range(120)]
    odd = {
        900: "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια",
        901: "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan",
        902: "123 !!",
        903: None,
        904: prose(rng, one) + " " + prose(rng, two),  # a clean text that mixes both
        905: prose(rng, one).upper(),
    }
    docs = spark.createDataFrame(rows + [(n, t, None, None, None) for n, t in odd.items()], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(120), 904, 905]
