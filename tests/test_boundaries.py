"""Exact limits of the filters, text files from disk, and ledger versions, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from spendtrail.operators import filters, running, time_ids
from spendtrail.operators.profiles import count_by_city, sort_city_counts
from spendtrail.operators.scan import SEGMENT, ScanSettings, segment_hot_keys
from spendtrail.plans import jobs
from spendtrail.sources.lines import read_text_lines
from spendtrail.streaming import ingest

UTC = dt.timezone.utc


def _events(spark, amounts, products=1):
    start = dt.datetime(2024, 2, 1, tzinfo=UTC)
    rows = [
        (n, 7, 100 + n, start + dt.timedelta(hours=n), start + dt.timedelta(hours=n), products, Decimal(a), "web")
        for n, a in enumerate(amounts)
    ]
    return spark.createDataFrame(
        rows,
        "seq long, user_id long, order_id long, order_ts timestamp, ingest_ts timestamp, products int, "
        "amount decimal(18,2), feed string",
    )


def _seqs(df):
    return sorted(r["seq"] for r in df.collect())


def test_spend_exceeds_only_above_the_threshold(spark):
    events = _events(spark, ["20.00", "20.01", "40.01", "60.02"])
    assert _seqs(running.spend_exceeded(events, basis="amount")) == [1, 2, 3]
    assert _seqs(running.spend_exceeded(events)) == [3]  # changes: 0.01, 20.00, 20.01
    assert _seqs(running.spend_exceeded(_events(spark, ["20.00", "0.01"]), basis="cumulative")) == [1]


def test_ranges_include_their_ends(spark):
    events = _events(spark, ["19.99", "20.00", "100.00", "100.01"])
    assert _seqs(filters.filter_amount_range(events)) == [1, 2]
    first, last = dt.datetime(2024, 2, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, 2, tzinfo=UTC)
    assert _seqs(filters.filter_time_range(events, first, last)) == [1, 2]


def test_cities_count_and_rank(spark):
    rows = [("b",), ("a",), ("b",), ("c",), ("c",)]
    profiles = spark.createDataFrame(rows, "city string")
    assert {tuple(r)[:2] for r in count_by_city(profiles).collect()} == {("a", 1), ("b", 2), ("c", 2)}
    ranked = sorted(sort_city_counts(profiles).collect(), key=lambda r: r["position"])
    assert [r["city"] for r in ranked] == ["b", "c", "a"]


def test_time_ids_rise_past_a_full_millisecond_of_2050(spark):
    at = dt.datetime(2050, 1, 1, tzinfo=UTC)
    rows = [(n, at) for n in range(4097)] + [(4097, at + dt.timedelta(milliseconds=1))]
    ids = time_ids.assign_time_ids(spark.createDataFrame(rows, "seq long, ingest_ts timestamp"))
    values = [r["time_id"] for r in sorted(ids.collect(), key=lambda r: r["seq"])]
    assert all(a < b for a, b in zip(values, values[1:]))


def test_rows_sorting_before_the_counted_ones_join_the_first_segment(spark):
    events = _events(spark, ["1.00"] * 100)
    early = events.limit(1).selectExpr("-9223372036854775808L as seq", "user_id")
    rows = events.select("seq", "user_id").unionByName(early)
    settings = ScanSettings(hot_key_rows=50, segment_rows=20, max_broadcast_segments=10)
    split = segment_hot_keys(rows, ["user_id"], "seq", settings, counted=events.select("seq", "user_id"))
    sizes = [r["count"] for r in split.df.groupBy(SEGMENT).count().collect()]
    assert len(sizes) == 5 and max(sizes) <= 21


def test_a_burst_is_cut_into_segments_of_bounded_size(spark):
    # One early row, then 1,000 rows close together; a second key is half as large.
    rows = spark.range(1500).selectExpr(
        "if(id < 1000, 1L, 2L) as user_id", "if(id = 0, 0L, 1000000000000L + id) as seq"
    )
    settings = ScanSettings(hot_key_rows=100, segment_rows=50, max_broadcast_segments=100)
    sizes = segment_hot_keys(rows, ["user_id"], "seq", settings).df.groupBy("user_id", SEGMENT).count().collect()
    assert max(r["count"] for r in sizes) <= 100 and len(sizes) >= 25


def test_text_files_keep_names_and_carriage_returns(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing folder")
    os.makedirs(root)
    for name, text in (("a %20+b.csv", "1,20240101,2,3.00\r\n2,20240101,1,4.00\n"), ("c.csv", "user,x\n\n")):
        with open(os.path.join(root, name), "w", newline="") as file:
            file.write(text)
    rows = {tuple(r) for r in read_text_lines(spark, root).collect()}
    assert rows == {
        ("a %20+b.csv", 1, "1,20240101,2,3.00\r"), ("a %20+b.csv", 2, "2,20240101,1,4.00"),
        ("c.csv", 1, "user,x"), ("c.csv", 2, ""),
    }


def test_text_stream_continues_numbering_after_a_restart(spark, scratch_dir):
    root, out, checkpoint = (os.path.join(scratch_dir, x) for x in ("in files", "out", "checkpoint"))
    os.makedirs(root)
    for day, users in enumerate(((1, 2), (3,))):
        with open(os.path.join(root, f"day {day}.csv"), "w") as file:
            file.write("user,date,products,amount\n" + "".join(f"{u},20240101,1,{u}.50\n" for u in users))
        ingest.start_text_ingest(spark, root, out, checkpoint)
    rows = ingest.committed_lines(spark, out).select("seq", "source_file", "user_id", "amount").collect()
    assert sorted(map(tuple, rows)) == [
        (1, "day 0.csv", 1, Decimal("1.50")), (2, "day 0.csv", 2, Decimal("2.50")), (3, "day 1.csv", 3, Decimal("3.50")),
    ]


def test_readers_skip_a_half_written_ledger(spark, scratch_dir):
    totals = spark.createDataFrame([(1, Decimal("5.00"))], "user_id long, total_spend decimal(38,2)")
    words = spark.createDataFrame([(1, 0, 2)], "user_id long, word long, bits long")
    old, new = os.path.join(scratch_dir, "v1"), os.path.join(scratch_dir, "v2")
    with pytest.raises(FileNotFoundError):
        jobs.read_ledger(spark, [old])
    jobs.publish_ledger(totals, words, old)
    totals.selectExpr("user_id", "total_spend * 2 as total_spend").write.parquet(f"{new}/totals")  # then it stopped
    assert jobs.read_ledger(spark, [old, new])[0].first()["total_spend"] == Decimal("5.00")
