"""Memory that whole texts take in Python workers does not follow the size of Spark's batches."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from spendtrail.llm import near_dedup
from spendtrail.llm.staging import TEXT_BATCH_BYTES, staged_from_texts


def test_shingles_of_a_large_batch_are_taken_in_bounded_memory():
    texts = [" ".join(f"w{n * k % 9973}" for k in range(1, 1001)) for n in range(1, 1201)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    for step in (near_dedup._summaries, near_dedup._sets):
        tracemalloc.start()
        rows = sum(out.num_rows for out in step(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == len(texts)
        assert peak < 35e6, (step.__name__, peak)


def test_workers_get_long_texts_in_batches_of_bounded_size(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    docs = spark.range(0, 300, 1, 1).selectExpr("id", "repeat('word ', 20000) as text")  # 30 MB
    found = staged_from_texts(docs.mapInArrow(sizes, "n long, size long"), "batch-sizes").toPandas()
    assert found["n"].sum() == 300
    assert found["size"].max() <= TEXT_BATCH_BYTES + 200_000  # a row more, at most
    assert spark.conf.get(key) == before
