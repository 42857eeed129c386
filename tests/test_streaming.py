"""Streams equal the batch operators across micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import glob
import os
import random
import shutil
import time
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendtrail.operators import running as R
from spendtrail.operators import reports as RP
from spendtrail.operators.scan import ScanSettings
from spendtrail.plans import jobs
from spendtrail.streaming import carried as C
from spendtrail.streaming import deliveries as D
from spendtrail.streaming import ingest as I
from spendtrail.streaming.commits import Attempt
from spendtrail.sources import lines as SL
from spendtrail.sources import purchases as SP
from tests.compare import assert_same, rows_of

SCHEMA = (
    "seq long, user_id long, order_id long, order_ts timestamp, ingest_ts timestamp, "
    "products int, amount decimal(18,2), feed string"
)
EDGE_IDS = [-1, 0, 63, 64, 1 << 32, (1 << 63) - 1]


def made_up_deliveries(n: int = 600, seed: int = 7):
    """Deliveries invented for the test: a hot user, repeats with other amounts, gaps, edge ids."""
    rnd = random.Random(seed)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows, sent = [], []
    for seq in range(1, n + 1):
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 12)
        if sent and rnd.random() < 0.15:
            user, order = rnd.choice(sent)
        else:
            order = rnd.choice(EDGE_IDS) if rnd.random() < 0.05 else rnd.randint(1, 10_000)
            sent.append((user, order))
        placed = start + timedelta(hours=rnd.randint(0, 24 * 40))
        amount = Decimal(rnd.choice(["20.00", "0.00", "-5.25", "99999.99"])) if rnd.random() < 0.1 else (
            Decimal(rnd.randint(-500, 20_000)) / 100
        )
        products = None if rnd.random() < 0.05 else rnd.randint(1, 300)
        rows.append((seq, user, order, placed, start + timedelta(seconds=seq), products, amount, "web"))
    return rows


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.createDataFrame(made_up_deliveries(), SCHEMA)


def land_batches(events, root: str, batches: int = 4) -> list[str]:
    files = []
    for b in range(batches):
        out = os.path.join(root, "stage", f"b{b}")
        part = events.where((F.col("seq") > b * 150) & (F.col("seq") <= (b + 1) * 150))
        part.coalesce(1).write.parquet(out)
        (path,) = glob.glob(os.path.join(out, "part-*.parquet"))
        files.append(path)
    return files


def run_twice(spark, events, build, root: str, partition_by=None):
    files = land_batches(events, root)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    run = D.StreamRun(os.path.join(root, "sink"), os.path.join(root, "checkpoint"))
    base = time.time() - 100
    for i, part in enumerate(files):
        target = os.path.join(landing, f"d{i}.parquet")
        shutil.move(part, target)
        os.utime(target, (base + i, base + i))
        if i in (1, 3):
            D.run_available(build(D.delivery_stream(spark, landing, events.schema)), run, partition_by)
    return spark.read.parquet(run.sink_dir)


CASES = [
    (
        "cumulative_spend_words",
        lambda s: D.stream_cumulative_spend_words(s).select("user_id", "seq", "total_spend"),
        lambda ev: R.cumulative_spend(ev),
        None,
    ),
    (
        "cumulative_spend_ttl",
        lambda s: D.stream_cumulative_spend_ttl(s).select("user_id", "seq", "total_spend", "reset"),
        lambda ev: R.cumulative_spend_ttl(ev),
        None,
    ),
]


@pytest.mark.parametrize("name,stream,batch,partition_by", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch(spark, deliveries, scratch_dir, name, stream, batch, partition_by):
    got = run_twice(spark, deliveries, stream, scratch_dir, partition_by)
    expected = batch(deliveries)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


METRICS = {
    "item count": (C.item_count, R.running_products),
    "extremes": (C.extremes, R.running_max_min),
    "spend changes": (C.spend_changes, R.spend_exceeded),
    "report": (C.purchase_report, RP.purchase_report),
    "spend once per order": (C.spend_once_per_order, R.cumulative_spend),
}
SPLIT_USERS = ScanSettings(hot_key_rows=20, segment_rows=10)


@pytest.mark.parametrize("name", METRICS)
def test_metric_over_micro_batches_equals_batch(spark, deliveries, scratch_dir, monkeypatch, name):
    # Values of all users are merged in every second micro-batch, and the hot user's rows are split.
    monkeypatch.setattr(C, "MERGE_EVERY", 2)
    metric, batch = METRICS[name]
    landing = os.path.join(scratch_dir, "landing")
    for start in range(0, 600, 120):
        deliveries.where(F.col("seq").between(start + 1, start + 120)).write.mode("append").parquet(landing)
        stream = D.delivery_stream(spark, landing, deliveries.schema, None)
        got = C.run_metric(stream, os.path.join(scratch_dir, "out"), metric(), SPLIT_USERS)
    expected = batch(deliveries)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_one_users_micro_batch_spans_several_tasks(spark, scratch_dir):
    rows = [(n, 1, n, None, None, 1, Decimal(1), "web") for n in range(1, 2001)]
    attempt = Attempt.begin(spark, scratch_dir, 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        batch = attempt.write("deliveries", spark.createDataFrame(rows, SCHEMA))
        C.advance(attempt, batch, C.item_count(), ScanSettings(hot_key_rows=100, segment_rows=100))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    attempt.record()
    out = C.results(spark, scratch_dir, C.item_count())
    by_file = spark.read.parquet(f"{scratch_dir}/{C.RUNNING}").groupBy(F.input_file_name()).count().collect()
    assert len(by_file) > 3 and max(r["count"] for r in by_file) < 1200
    assert out.where("total_products = seq").count() == 2000


def land_text(root: str, name: str, text: str, age: int) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)
    os.utime(path, (time.time() - age,) * 2)


@pytest.mark.parametrize("stopped_at", range(4))
def test_landing_spend_goes_on_after_a_stop_between_any_two_writes(spark, scratch_dir, monkeypatch, stopped_at):
    # Made-up purchase files: headers anywhere, carriage returns, bad lines, odd paths.
    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    land_text(root, "a 1/x%201.csv", "user,order_datetime,order_products,order_amount\n007,20240101,1,2.50\nbad\n7,20240101,1,1\n", 50)
    jobs.landing_spend_job(spark, root, out)
    land_text(root, "a 1/x%202.csv", "7,x,,3.25\r\nuser9,1,1,1\r\n\r\n 8 ,20240102,1, -1.5 ,new\r\n8,20240102,1,1.555\r\n", 40)
    land_text(root, "a 1/y+3.csv", "8,20240103,1,4.00\n7,20240103,1,0.25", 30)

    writes, write, record = [], Attempt.write, Attempt.record

    def count_down(*_):
        writes.append(1)
        if len(writes) == stopped_at + 1:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Attempt, "write", lambda self, *a: (count_down(), write(self, *a))[1])
    monkeypatch.setattr(Attempt, "record", lambda self, *a: (count_down(), record(self, *a))[1])
    with pytest.raises(Exception):
        jobs.landing_spend_job(spark, root, out, files_per_batch=1)
    monkeypatch.undo()

    got = jobs.landing_spend_job(spark, root, out).result
    money = lambda *texts: [Decimal(t) for t in texts]
    assert sorted((r.seq, r.user_id) for r in got.collect()) == [(1, 7), (3, 7), (4, 7), (6, 8), (8, 8), (9, 7)]
    assert [r.total_spend for r in got.orderBy("seq").collect()] == money("2.50", "3.50", "6.75", "-1.50", "2.50", "7.00")
    bad = jobs.quarantined_landing_lines(spark, out).orderBy("seq").collect()
    assert [(r.seq, r.source_file, r.reason) for r in bad] == [
        (2, "a 1/x%201.csv", "too_few_fields"),
        (5, "a 1/x%202.csv", "blank"),
        (7, "a 1/x%202.csv", "bad_amount"),
    ]


def test_landing_spend_before_any_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    os.makedirs(root)
    assert jobs.landing_spend_job(spark, root, os.path.join(scratch_dir, "out")).result.count() == 0


def test_word_state_size(spark, deliveries, scratch_dir):
    got = run_twice(spark, deliveries, D.stream_cumulative_spend_words, scratch_dir)
    last = D.word_state_size(got)
    pairs = deliveries.select("user_id", "order_id").distinct()
    expected = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ids"), F.count_distinct(F.shiftright("order_id", 6)).alias("words")
    )
    assert_same(rows_of(last), rows_of(expected))


def test_replay_check(spark, deliveries, scratch_dir):
    got = run_twice(spark, deliveries, D.stream_spend_replay_check, scratch_dir)
    firsts = deliveries.groupBy("user_id", "order_id").agg(
        F.min("seq").alias("first_seq"), F.min_by("amount", "seq").alias("first_amount")
    )
    expected = (
        deliveries.join(firsts, ["user_id", "order_id"])
        .where(F.col("seq") != F.col("first_seq"))
        .select(
            "user_id",
            "order_id",
            "seq",
            "first_seq",
            "first_amount",
            "amount",
            (F.col("amount") == F.col("first_amount")).alias("same_amount"),
        )
    )
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_line_ingest_numbers_across_batches_and_restart(spark, scratch_dir):
    # Made-up landing files of raw lines, with headers anywhere and bad lines.
    files = {
        "in/a.csv": ["user,order_datetime,order_products,order_amount", "1,20240101,1,2.00", "", "2,x,1,3.00"],
        "in/b.csv": ["user9,20240101,1,1.00", "3,20240102,2,4.50", "User,a,b,c", "4,20240102,2,N/A"],
        "in/c.csv": ["5,20240103,1,1.25", "user,order_datetime,order_products,order_amount", "6,20240103,1,7"],
    }
    lines = spark.createDataFrame(
        [(f, i + 1, t) for f, ts in files.items() for i, t in enumerate(ts)],
        "source_file string, line_no long, line string",
    )
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    base = time.time() - 100
    for i, name in enumerate(sorted(files)):
        stage = os.path.join(scratch_dir, "stage", str(i))
        lines.where(F.col("source_file") == name).coalesce(1).write.parquet(stage)
        (path,) = glob.glob(os.path.join(stage, "part-*.parquet"))
        target = os.path.join(landing, f"{i}.parquet")
        shutil.move(path, target)
        os.utime(target, (base + i, base + i))
        I.start_line_ingest(I.line_stream(spark, landing, files_per_batch=1), out, checkpoint)
    got = I.committed_lines(spark, out)
    expected = SL.numbered_purchase_lines(lines)
    assert_same(rows_of(got.select("seq", "source_file", "line_no", "line")), rows_of(expected))
    assert got.where((F.col("status") == "quarantine") & F.col("reason").isNull()).count() == 0
    valid = got.where(F.col("status") == "valid").select("seq", "user_id", "amount")
    assert_same(rows_of(valid), rows_of(SP.user_orders(expected).select("seq", "user_id", "amount")))


def test_write_rows_stream_round_trip(spark, deliveries, scratch_dir):
    from spendtrail.sinks import text

    files = land_batches(deliveries, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, checkpoint = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "checkpoint")
    base = time.time() - 100
    for i, part in enumerate(files):
        target = os.path.join(landing, f"d{i}.parquet")
        shutil.move(part, target)
        os.utime(target, (base + i, base + i))
        if i in (1, 3):
            query = text.write_rows_stream(D.delivery_stream(spark, landing, deliveries.schema), out, checkpoint)
            assert query.awaitTermination(300)
    got = text.read_lines_by_hour(spark, out)
    staged = os.path.join(scratch_dir, "batch_lines")
    text.write_rows(deliveries, staged)
    assert_same(rows_of(got), rows_of(text.read_lines_by_hour(spark, staged)))


def test_line_ingest_replays_and_dead_attempts(spark, scratch_dir):
    # Made-up raw lines for two micro-batches.
    lines = spark.createDataFrame(
        [("in/a.csv", 1, "1,20240101,1,2.00"), ("in/a.csv", 2, "bad"), ("in/b.csv", 1, "2,20240101,1,3.00")],
        "source_file string, line_no long, line string",
    )
    out = os.path.join(scratch_dir, "out")
    first = lines.where(F.col("source_file") == "in/a.csv")
    second = lines.where(F.col("source_file") == "in/b.csv")
    I.ingest_batch(first, 0, out)
    I.ingest_batch(first, 0, out)  # a replay after a restart writes nothing new
    # An attempt that died before recording its progress leaves files nobody reads.
    first.withColumn("seq", F.lit(99).cast("long")).write.parquet(f"{out}/lines/batch=0/attempt=adead")
    I.ingest_batch(second, 1, out)
    got = sorted((r.seq, r.source_file, r.line_no, r.status) for r in I.committed_lines(spark, out).collect())
    assert got == [(1, "in/a.csv", 1, "valid"), (2, "in/a.csv", 2, "quarantine"), (3, "in/b.csv", 1, "valid")]


def test_wall_clock_expiry_forgets_between_batches(spark, deliveries, scratch_dir):
    # With a 1 ms lifetime every micro-batch (one landed file) starts from empty state.
    build = lambda s: D.stream_cumulative_spend_ttl_processing_time(s, ttl=timedelta(milliseconds=1))
    got = {r.seq: r.total_spend for r in run_twice(spark, deliveries, build, scratch_dir).collect()}
    expected, state = {}, {}
    for seq, user, order, *_rest in sorted(made_up_deliveries()):
        amount = _rest[-2]
        key = (user, (seq - 1) // 150)
        seen, total = state.get(key, (set(), Decimal("0.00")))
        if order not in seen:
            seen = seen | {order}
            total += amount
        state[key] = (seen, total)
        expected[seq] = total
    assert got == expected


def run_parts(spark, deliveries, build, root: str):
    """Five landings with a restart before each; the sink read back."""
    landing = os.path.join(root, "landing")
    run = D.StreamRun(os.path.join(root, "sink"), os.path.join(root, "checkpoint"))
    for start in range(0, 600, 120):
        deliveries.where(F.col("seq").between(start + 1, start + 120)).write.mode("append").parquet(landing)
        D.run_available(build(D.delivery_stream(spark, landing, deliveries.schema, None)), run)
    return spark.read.parquet(run.sink_dir)


def test_repeats_are_found_in_merged_tables_of_first_deliveries(spark, deliveries, scratch_dir, monkeypatch):
    monkeypatch.setattr(C, "MERGE_EVERY", 2)
    got = run_parts(spark, deliveries, D.stream_spend_replay_check, scratch_dir)
    pairs = deliveries.select("user_id", "order_id").distinct().count()
    assert got.count() == 600 - pairs and got.where("first_seq >= seq").count() == 0
    # No state for each order, which a Python call would have to read and write one by one.
    assert not os.path.exists(os.path.join(scratch_dir, "checkpoint", "state"))


def test_expiring_spend_of_split_users_goes_on(spark, deliveries, scratch_dir, monkeypatch):
    monkeypatch.setattr(C, "MERGE_EVERY", 2)
    got = run_parts(spark, deliveries, lambda s: D.stream_cumulative_spend_ttl(s, settings=SPLIT_USERS), scratch_dir)
    expected = R.cumulative_spend_ttl(deliveries)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_wall_clock_expiry_of_split_users_remembers_until_it_is_due(spark, deliveries, scratch_dir, monkeypatch):
    monkeypatch.setattr(C, "MERGE_EVERY", 2)
    build = lambda s: D.stream_cumulative_spend_ttl_processing_time(s, settings=SPLIT_USERS)
    got = run_parts(spark, deliveries, build, scratch_dir)
    expected = R.cumulative_spend(deliveries)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_seen_words_of_split_users_go_on(spark, deliveries, scratch_dir, monkeypatch):
    monkeypatch.setattr(C, "MERGE_EVERY", 2)
    got = run_parts(spark, deliveries, lambda s: D.stream_cumulative_spend_words(s, SPLIT_USERS), scratch_dir)
    expected = R.cumulative_spend(deliveries)
    assert_same(rows_of(got.select(*expected.columns)), rows_of(expected))
    sizes = deliveries.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("ids"), F.count_distinct(F.shiftright("order_id", 6)).alias("words")
    )
    assert_same(rows_of(D.word_state_size(got)), rows_of(sizes))


def test_seen_orders_are_kept_as_words_not_as_state_for_each_order(spark, deliveries, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    deliveries.write.parquet(landing)
    C.run_metric(D.delivery_stream(spark, landing, deliveries.schema, None), out, C.spend_once_per_order())
    words = deliveries.select("user_id", F.shiftright("order_id", 6)).distinct().count()
    assert spark.read.parquet(f"{out}/{C.WORDS}").count() == words
    assert not os.path.exists(f"{out}/checkpoint/state")
