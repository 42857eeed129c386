"""Text reading across file splits, global numbering, parsing edge cases, id words and time ids."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendtrail import tables
from spendtrail.operators import ledger as L
from spendtrail.operators import time_ids as T
from spendtrail.sources import lines as SL
from spendtrail.sources import purchases as SP
from tests.compare import assert_matches_sql, assert_same, rows_of

EDGE_IDS = [-(1 << 63), -65, -64, -1, 0, 1, 63, 64, 65, 1 << 32, (1 << 63) - 1]


def test_read_text_lines_across_splits(spark, scratch_dir):
    # Made-up landing files; the small split size forces each file across many tasks.
    root = os.path.join(scratch_dir, "landing")
    expected = []
    for f, count in (("a/one.csv", 5000), ("b/two.csv", 3), ("b/empty_lines.csv", 4)):
        path = os.path.join(root, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        lines = [f"{i},20240101,1,{i}.50 " if i % 7 else "" for i in range(count)]
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
        expected += [(f, i + 1, text) for i, text in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions() > 3
        got = SL.read_text_lines(spark, root)
        assert_same(rows_of(got), rows_of(spark.createDataFrame(expected, "f string, n long, l string")))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_number_lines_independent_of_blocks(spark, odd_dir, block):
    kept = SL.drop_header_lines(tables.purchase_lines(spark, odd_dir))
    numbered = SL.number_lines(kept, block_lines=block).select("seq", "source_file", "line_no", "line")
    assert_matches_sql(numbered, odd_dir, SL.NUMBER_LINES_SQL)


def test_parsing_edge_cases(spark):
    # Made-up raw lines covering each quarantine reason and the accepted variants.
    rows = [
        (1, "f", 1, ""),
        (2, "f", 2, "7,20240101,1"),
        (3, "f", 3, "x7,20240101,1,2.00"),
        (4, "f", 4, "7,20240230,1,2.00"),
        (5, "f", 5, "7,20240101,one,2.00"),
        (6, "f", 6, "7,20240101,1,N/A"),
        (7, "f", 7, " 007 ,20240101, 3 , -4.5 ,extra"),
        (8, "f", 8, "7,20240101,1,2.005"),
        (9, "f", 9, "User,order_datetime,order_products,order_amount"),
    ]
    numbered = spark.createDataFrame(rows, "seq long, source_file string, line_no long, line string")
    reasons = {r.seq: r.reason for r in SP.quarantine_purchase_lines(numbered).collect()}
    assert reasons == {
        1: "blank",
        2: "too_few_fields",
        3: "bad_user",
        4: "bad_date",
        5: "bad_products",
        6: "bad_amount",
        9: "bad_user",
    }
    strict = {r.seq: r.reason for r in SP.quarantine_purchase_lines(numbered, strict_amount=True).collect()}
    assert strict[8] == "bad_amount"
    orders = {r.seq: (r.user_id, r.amount) for r in SP.user_orders(numbered).collect()}
    assert orders[7] == (7, Decimal("-4.50"))
    amounts = {r.seq: r.user for r in SP.user_amounts(numbered).collect()}
    assert amounts[7] == " 007 "
    assert SL.drop_header_lines(numbered).count() == len(rows)


def test_id_words_round_trip_edge_ids(spark):
    pairs = spark.createDataFrame([(1, i) for i in EDGE_IDS] + [(2, 5), (2, 5)], "user_id long, order_id long")
    back = L.expand_words(L.id_words(pairs))
    assert_same(rows_of(back), rows_of(pairs.distinct()))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1), min_size=1, max_size=40))
def test_id_words_round_trip_property(spark, ids):
    pairs = spark.createDataFrame([(1, i) for i in ids], "user_id long, order_id long")
    back = L.expand_words(L.id_words(pairs))
    assert sorted(r.order_id for r in back.collect()) == sorted(set(ids))


def test_time_ids_spill_into_next_millisecond(spark):
    # 4,097 deliveries in one millisecond: the last one takes sequence 0 of the next.
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = spark.range(1, 4098).select(F.col("id").alias("seq"), F.lit(at).alias("ingest_ts"))
    ids = {r.seq: r.time_id for r in T.assign_time_ids(rows, datacenter=1, machine=2).collect()}
    assert ids[1] == 939107745766973440
    assert ids[4096] == 939107745766977535
    assert ids[4097] == 939107745771167744
    ordered = [ids[s] for s in sorted(ids)]
    assert ordered == sorted(set(ordered))


def test_time_ids_small_blocks_match_sql(spark, odd_dir):
    rows = tables.purchase_events(spark, odd_dir).select("seq", T.arrival_ms().alias("ms"))
    slotted = T.time_slots(rows, [], seq_block=3, ms_block_bits=8)
    ids = slotted.select("seq", T._id_from_slot(F.lit(1), F.lit(2)).alias("time_id"))
    assert_matches_sql(ids, odd_dir, T.ASSIGN_TIME_IDS_SQL)


def test_time_ids_reject_bad_input(spark):
    with pytest.raises(ValueError):
        T.check_worker(32, 0)
    early = spark.createDataFrame([(1, datetime(2010, 1, 1, tzinfo=timezone.utc))], "seq long, ingest_ts timestamp")
    with pytest.raises(Exception):
        T.assign_time_ids(early).collect()
