"""Running per-user metrics against expected-result SQL, with and without hot-key splitting."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendtrail import tables
from spendtrail.operators import running as R
from spendtrail.operators.expiry import started_segments
from spendtrail.operators.scan import ScanSettings
from tests.compare import assert_matches_sql

# Tiny thresholds force the two-level scan: the largest users are split into many segments.
SPLIT = ScanSettings(hot_key_rows=50, segment_rows=20, max_broadcast_segments=1000)
SPLIT_NO_BROADCAST = ScanSettings(hot_key_rows=50, segment_rows=20, max_broadcast_segments=0)

CASES = [
    ("running_products", lambda ev, s: R.running_products(ev, s), R.RUNNING_PRODUCTS_SQL),
    ("running_max_min", lambda ev, s: R.running_max_min(ev, s), R.RUNNING_MAX_MIN_SQL),
    ("cumulative_spend", lambda ev, s: R.cumulative_spend(ev, s), R.CUMULATIVE_SPEND_SQL),
    ("cumulative_spend_by_feed", lambda ev, s: R.cumulative_spend_by_feed(ev, s), R.CUMULATIVE_SPEND_BY_FEED_SQL),
    (
        "cumulative_spend_in_range",
        lambda ev, s: R.cumulative_spend_in_range(ev, settings=s),
        R.CUMULATIVE_SPEND_IN_RANGE_SQL,
    ),
    ("spend_exceeded_change", lambda ev, s: R.spend_exceeded(ev, settings=s), R.SPEND_EXCEEDED_CHANGE_SQL),
    (
        "spend_exceeded_amount",
        lambda ev, s: R.spend_exceeded(ev, basis="amount", settings=s),
        R.SPEND_EXCEEDED_AMOUNT_SQL,
    ),
    (
        "spend_exceeded_cumulative",
        lambda ev, s: R.spend_exceeded(ev, basis="cumulative", settings=s),
        R.SPEND_EXCEEDED_CUMULATIVE_SQL,
    ),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("settings", [None, SPLIT, SPLIT_NO_BROADCAST], ids=["plain", "split", "split-shuffle"])
def test_running_matches_sql(spark, tiny_dir, name, build, sql, settings):
    events = tables.purchase_events(spark, tiny_dir)
    assert_matches_sql(build(events, settings), tiny_dir, sql)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_running_on_odd_rows(spark, odd_dir, name, build, sql):
    events = tables.purchase_events(spark, odd_dir)
    assert_matches_sql(build(events, SPLIT), odd_dir, sql)


def _events(spark, rows):
    schema = "seq long, user_id long, order_id long, order_ts timestamp, products int, amount decimal(18,2)"
    return spark.createDataFrame(rows, schema)


def test_replayed_orders_count_once(spark):
    # Made-up deliveries: a repeat with another amount, an id shared by two users.
    ts = R.utc("2024-01-01")
    rows = [
        (1, 1, 1, ts, 1, Decimal("10.00")),
        (2, 1, 2, ts, 1, Decimal("5.00")),
        (3, 2, 1, ts, 1, Decimal("7.00")),
        (4, 1, 1, ts, 1, Decimal("99.00")),
        (5, 1, 3, ts, None, Decimal("1.00")),
        (6, 1, 2, ts, 2, Decimal("50.00")),
        (7, 2, 9, ts, 3, Decimal("-1.00")),
    ]
    got = {r.seq: r.total_spend for r in R.cumulative_spend(_events(spark, rows), SPLIT).collect()}
    assert got == {
        1: Decimal("10.00"),
        2: Decimal("15.00"),
        3: Decimal("7.00"),
        4: Decimal("15.00"),
        5: Decimal("16.00"),
        6: Decimal("16.00"),
        7: Decimal("6.00"),
    }
    items = {r.seq: r.total_products for r in R.running_products(_events(spark, rows)).collect()}
    assert items[5] == 3 and items[6] == 5


def test_ttl_expiry_boundaries(spark):
    # Made-up deliveries: an exact two-day gap clears, a repeat does not extend the life,
    # and an order placed before the last write never clears.
    d = R.utc
    rows = [
        (1, 1, 1, d("2024-01-01"), 1, Decimal("10.00")),
        (2, 1, 2, d("2024-01-02"), 1, Decimal("5.00")),
        (3, 1, 2, d("2024-01-03 12:00:00"), 1, Decimal("5.00")),
        (4, 1, 3, d("2024-01-04"), 1, Decimal("1.00")),
        (5, 1, 1, d("2024-01-03"), 1, Decimal("2.00")),
        (6, 1, 4, d("2024-01-01"), 1, Decimal("3.00")),
        (7, 1, 3, d("2024-01-09"), 1, Decimal("4.00")),
    ]
    got = {r.seq: (r.total_spend, r.reset) for r in R.cumulative_spend_ttl(_events(spark, rows)).collect()}
    assert got == {
        1: (Decimal("10.00"), False),
        2: (Decimal("15.00"), False),
        3: (Decimal("15.00"), False),
        4: (Decimal("1.00"), True),
        5: (Decimal("3.00"), False),
        6: (Decimal("6.00"), False),
        7: (Decimal("4.00"), True),
    }


def brute_force_ttl(rows, ttl_us):
    """Per user in seq order: clear on a gap of at least ttl since the last accepted order."""
    out = {}
    state = {}
    for seq, user, order, ts_us, amount in sorted(rows, key=lambda r: r[0]):
        seen, total, last = state.get(user, (set(), Decimal("0.00"), None))
        reset = False
        if last is not None and ts_us - last >= ttl_us:
            seen, total, last, reset = set(), Decimal("0.00"), None, True
        if order not in seen:
            seen = seen | {order}
            total += amount
            last = ts_us
        state[user] = (seen, total, last)
        out[seq] = (user, total, reset)
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_ttl_matches_brute_force(spark, tiny_dir, odd_dir, which):
    d = tiny_dir if which == "tiny" else odd_dir
    events = tables.purchase_events(spark, d)
    raw = events.select("seq", "user_id", "order_id", F.unix_micros("order_ts"), "amount").collect()
    expected = brute_force_ttl([tuple(r) for r in raw], 2 * 24 * 3600 * 1_000_000)
    got = {r.seq: (r.user_id, r.total_spend, r.reset) for r in R.cumulative_spend_ttl(events).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "name,build,sql", [c for c in CASES if c[0] in ("cumulative_spend", "spend_exceeded_change", "running_max_min")]
)
def test_hot_users_split_on_real_rows(spark, small_dir, name, build, sql):
    # The heaviest users hold thousands of rows here; a 500-row threshold splits them.
    settings = ScanSettings(hot_key_rows=500, segment_rows=200)
    assert_matches_sql(build(tables.purchase_events(spark, small_dir), settings), small_dir, sql)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_ttl_split_hot_users_matches_brute_force(spark, tiny_dir, odd_dir, which):
    d = tiny_dir if which == "tiny" else odd_dir
    events = tables.purchase_events(spark, d)
    raw = events.select("seq", "user_id", "order_id", F.unix_micros("order_ts"), "amount").collect()
    expected = brute_force_ttl([tuple(r) for r in raw], 2 * 24 * 3600 * 1_000_000)
    got = R.cumulative_spend_ttl(events, settings=SPLIT)
    assert {r.seq: (r.user_id, r.total_spend, r.reset) for r in got.collect()} == expected


def test_ttl_segments_on_real_hot_users(spark, small_dir):
    # At a 500-row threshold the heaviest users are cut into many segments, none much larger than asked.
    events = tables.purchase_events(spark, small_dir)
    raw = events.select("seq", "user_id", "order_id", F.unix_micros("order_ts"), "amount").collect()
    expected = brute_force_ttl([tuple(r) for r in raw], 2 * 24 * 3600 * 1_000_000)
    settings = ScanSettings(hot_key_rows=500, segment_rows=200)
    got = R.cumulative_spend_ttl(events, settings=settings)
    assert {r.seq: (r.user_id, r.total_spend, r.reset) for r in got.collect()} == expected
    cols = events.select(
        "user_id", "seq", "order_id", F.unix_micros("order_ts").alias("ts_us"),
        (F.col("amount") * 100).cast("bigint").alias("cents"),
    )
    sizes = started_segments(cols.where("user_id = 1"), 2 * 24 * 3600 * 1_000_000, settings).groupBy("_segment").count()
    sizes = [r["count"] for r in sizes.collect()]
    assert len(sizes) > 10 and max(sizes) <= 400


def test_ttl_of_made_up_heavy_users(spark):
    # Made-up deliveries: user 0 never pauses, user 1 often does; both repeat orders and deliver some late.
    draw = random.Random(5)
    rows = []
    for user, longest_pause in ((0, 20), (1, 80)):
        hours = 0
        for _ in range(600):
            hours += draw.randint(0, longest_pause)
            late = draw.choice([0, 0, 0, draw.randint(0, 60)])
            day = R.utc("2024-01-01") + timedelta(hours=max(hours - late, 0))
            rows.append((len(rows) + 1, user, draw.randint(1, 150), day, 1, Decimal(draw.randint(1, 900)) / 100))
    expected = brute_force_ttl(
        [(seq, u, o, int(ts.timestamp() * 1_000_000), a) for seq, u, o, ts, _, a in rows], 2 * 24 * 3600 * 1_000_000
    )
    got = R.cumulative_spend_ttl(_events(spark, rows), settings=ScanSettings(hot_key_rows=100, segment_rows=40))
    assert {r.seq: (r.user_id, r.total_spend, r.reset) for r in got.collect()} == expected


def test_ttl_split_with_chained_clears(spark):
    # Made-up deliveries for one heavy user: late orders hide gaps from the cut rules,
    # repeats straddle clears, and clears chain inside one piece.
    d = R.utc
    plan = [
        (1, "2024-01-10"), (2, "2024-01-10"), (1, "2024-01-11"), (3, "2024-01-05"),
        (4, "2024-01-12"), (1, "2024-01-12 12:00:00"), (5, "2024-01-13"), (2, "2024-01-15"),
        (6, "2024-01-14"), (2, "2024-01-17"), (7, "2024-01-16"), (1, "2024-01-19"),
        (8, "2024-01-18"), (3, "2024-01-20"), (9, "2024-01-21"), (9, "2024-01-23"),
    ]
    rows = [(i + 1, 7, oid, d(day), 1, Decimal(i + 1)) for i, (oid, day) in enumerate(plan * 3)]
    rows = [(seq, u, o + (seq - 1) // len(plan) * 100, ts, p, a) for seq, u, o, ts, p, a in rows]
    events = _events(spark, rows)
    expected = brute_force_ttl(
        [(seq, u, o, int(ts.timestamp() * 1_000_000), a) for seq, u, o, ts, _, a in rows], 2 * 24 * 3600 * 1_000_000
    )
    got = R.cumulative_spend_ttl(events, settings=ScanSettings(hot_key_rows=4, segment_rows=3))
    assert {r.seq: (r.user_id, r.total_spend, r.reset) for r in got.collect()} == expected


def test_expiry_restarts_match_brute_force(spark, odd_dir):
    events = tables.purchase_events(spark, odd_dir)
    raw = events.select("seq", "user_id", "order_id", F.unix_micros("order_ts"), "amount").collect()
    folded = brute_force_ttl([tuple(r) for r in raw], 2 * 24 * 3600 * 1_000_000)
    expected, held = {}, {}
    for seq in sorted(folded):
        user, total, reset = folded[seq]
        restarts, dropped = expected.get(user, (0, Decimal("0.00")))
        if reset:
            restarts, dropped = restarts + 1, dropped + held[user]
        expected[user] = (restarts, dropped)
        held[user] = total
    got = {r.user_id: (r.restarts, r.dropped_spend) for r in R.expiry_restarts_by_user(events, settings=SPLIT).collect()}
    assert got == expected
