"""Properties over generated deliveries: replays, splitting and partitioning change nothing."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendtrail.operators import ledger as L
from spendtrail.operators import running as R
from spendtrail.operators.scan import ScanSettings

SCHEMA = "seq long, user_id long, order_id long, order_ts timestamp, products int, amount decimal(18,2)"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)

deliveries = st.lists(
    st.tuples(
        st.integers(1, 3),  # user
        st.sampled_from([-1, 0, 1, 2, 63, 64, (1 << 63) - 1]),  # order id
        st.integers(0, 96),  # hours after the start
        st.integers(-2000, 5000),  # cents
        st.one_of(st.none(), st.integers(0, 50)),  # items
    ),
    min_size=1,
    max_size=30,
)


def frame(spark, rows):
    data = [
        (i + 1, u, o, START + timedelta(hours=h), p, Decimal(c) / 100) for i, (u, o, h, c, p) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


def by_seq(df, col):
    return {r.seq: r[col] for r in df.collect()}


@settings(max_examples=8, deadline=None)
@given(deliveries)
def test_removing_repeats_keeps_totals(spark, rows):
    events = frame(spark, rows)
    full = by_seq(R.cumulative_spend(events), "total_spend")
    firsts = events.groupBy("user_id", "order_id").agg(F.min("seq").alias("seq"))
    kept = events.join(firsts, ["user_id", "order_id", "seq"])
    reduced = by_seq(R.cumulative_spend(kept), "total_spend")
    assert all(full[s] == t for s, t in reduced.items())


@settings(max_examples=8, deadline=None)
@given(deliveries, st.integers(1, 4))
def test_splitting_and_partitioning_change_nothing(spark, rows, parts):
    events = frame(spark, rows).repartition(parts)
    split = ScanSettings(hot_key_rows=2, segment_rows=2)
    assert by_seq(R.cumulative_spend(events), "total_spend") == by_seq(R.cumulative_spend(events, split), "total_spend")
    assert by_seq(R.running_max_min(events), "max_amount") == by_seq(R.running_max_min(events, split), "max_amount")


@settings(max_examples=6, deadline=None)
@given(deliveries)
def test_words_ledger_equals_id_set(spark, rows):
    events = frame(spark, rows)
    snapshot = spark.createDataFrame(
        [(1, Decimal("5.00"), [0, 64], START, START)],
        "user_id long, total_spend decimal(18,2), seen_order_ids array<long>, last_write_ts timestamp, "
        "snapshot_ts timestamp",
    )
    got = by_seq(L.cumulative_spend_ledger(events, snapshot), "total_spend")
    totals, seen = {1: Decimal("5.00")}, {1: {0, 64}}
    expected = {}
    for seq, user, order, _, _, amount in sorted(frame_rows(rows)):
        seen.setdefault(user, set())
        totals.setdefault(user, Decimal("0.00"))
        if order not in seen[user]:
            seen[user].add(order)
            totals[user] += amount
        expected[seq] = totals[user]
    assert got == expected


def frame_rows(rows):
    return [(i + 1, u, o, h, p, Decimal(c) / 100) for i, (u, o, h, c, p) in enumerate(rows)]
