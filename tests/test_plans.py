"""Physical plans: shuffles stay minimal, scans are pruned, batch metrics stay on the JVM."""

from __future__ import annotations

import os
import re

import pytest

from spendtrail import tables
from spendtrail.operators import filters as FL
from spendtrail.operators import ledger as L
from spendtrail.operators import reports as RP
from spendtrail.operators import running as R
from spendtrail.operators.scan import ScanSettings
from spendtrail.session import CHECKPOINT_DIR_KEY, fresh_dir, shared_dir
from spendtrail.streaming import carried as C
from spendtrail.streaming import deliveries as D
from spendtrail.streaming.commits import Attempt


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


@pytest.fixture()
def plain_planner(spark):
    """Plans as planned up front, without runtime re-planning or size-based broadcasts."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


ONE_SHUFFLE = {
    "running_products": R.running_products,
    "running_max_min": R.running_max_min,
    "cumulative_spend": R.cumulative_spend,
    "spend_exceeded_change": lambda ev: R.spend_exceeded(ev),
    "spend_gaps": RP.spend_gaps,
    "purchase_report": RP.purchase_report,
}


@pytest.mark.parametrize("name", sorted(ONE_SHUFFLE))
def test_running_metrics_shuffle_rows_once(plain_planner, tiny_dir, name):
    plan = physical(ONE_SHUFFLE[name](tables.purchase_events(plain_planner, tiny_dir)))
    assert exchanges(plan) == 1, plan
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_dedup_flag_shares_the_window_partitioning(plain_planner, tiny_dir):
    plan = physical(R.cumulative_spend(tables.purchase_events(plain_planner, tiny_dir)))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_hot_users_add_few_shuffles(plain_planner, tiny_dir):
    events = tables.purchase_events(plain_planner, tiny_dir)
    split = ScanSettings(hot_key_rows=50, segment_rows=20)
    # Two of the shuffles carry one row per segment or ordinary user, so at most three carry deliveries.
    for metric, most in ((R.running_products, 3), (R.cumulative_spend, 5)):
        plan = "\n".join(x for x in physical(metric(events, split)).splitlines() if "ReusedExchange" not in x)
        assert exchanges(plan) <= most, plan


def test_scans_read_only_needed_columns(plain_planner, tiny_dir):
    plan = physical(R.running_products(tables.purchase_events(plain_planner, tiny_dir)))
    (schema,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["products", "seq", "user_id"]


def test_filters_reach_the_scan(plain_planner, tiny_dir):
    plan = physical(FL.filter_time_range(tables.purchase_events(plain_planner, tiny_dir)))
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(order_ts", plan), plan
    plan = physical(FL.filter_amount_range(tables.purchase_events(plain_planner, tiny_dir)))
    assert re.search(r"PushedFilters: \[[^\n]*LessThanOrEqual\(amount", plan), plan


def test_first_deliveries_combine_map_side(plain_planner, tiny_dir):
    plan = physical(FL.spend_level_users(tables.purchase_events(plain_planner, tiny_dir)))
    assert "partial_min" in plan and "SortAggregate" not in plan


def test_shared_folder_comes_from_the_session(spark):
    named = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    folder = shared_dir(spark)
    if named:
        assert folder == named.rstrip("/")
    assert shared_dir(spark) == folder
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(folder) and not os.path.exists(a)


def shuffles_of_a_micro_batch(spark, data_dir, scratch_dir, monkeypatch, fold) -> tuple[int, str]:
    """How many shuffles a first micro-batch takes over all tables that it writes, and their plans."""
    plans, write = [], Attempt.write
    monkeypatch.setattr(Attempt, "write", lambda self, table, rows: (plans.append(physical(rows)), write(self, table, rows))[1])
    rows = fold(Attempt.begin(spark, scratch_dir, 0), tables.purchase_events(spark, data_dir))
    plan = "\n".join([*plans, physical(rows)])
    return exchanges(plan), plan


@pytest.mark.parametrize("metric", [C.spend_with_seen_ids, C.spend_once_per_order])
def test_streamed_orders_are_matched_and_summed_in_one_shuffle(plain_planner, tiny_dir, scratch_dir, monkeypatch, metric):
    fold = lambda attempt, batch: C.fold_batch(attempt, batch, metric())
    n, plan = shuffles_of_a_micro_batch(plain_planner, tiny_dir, scratch_dir, monkeypatch, fold)
    assert n == 2, plan  # the other one carries a row per user


def test_wall_clock_expiry_needs_no_fold_row_by_row(plain_planner, tiny_dir, scratch_dir, monkeypatch):
    stream = D.stream_cumulative_spend_ttl_processing_time(tables.purchase_events(plain_planner, tiny_dir))
    fold = lambda attempt, batch: stream.fold(attempt, batch)[0]
    n, plan = shuffles_of_a_micro_batch(plain_planner, tiny_dir, scratch_dir, monkeypatch, fold)
    assert n == 2 and "MapInPandas" not in plan, plan


def test_streamed_expiry_places_and_folds_rows_in_one_shuffle(plain_planner, tiny_dir, scratch_dir, monkeypatch):
    stream = D.stream_cumulative_spend_ttl(tables.purchase_events(plain_planner, tiny_dir))
    fold = lambda attempt, batch: stream.fold(attempt, batch)[0]
    n, plan = shuffles_of_a_micro_batch(plain_planner, tiny_dir, scratch_dir, monkeypatch, fold)
    assert n == 2, plan


def test_ledger_and_deliveries_meet_in_one_shuffle(plain_planner, tiny_dir):
    events, snapshot = (tables.load(plain_planner, tiny_dir, t) for t in ("purchase_events", "spend_snapshot"))
    plan = physical(L.cumulative_spend_ledger(events, snapshot))
    assert exchanges(plan) == 2, plan  # the other one gathers the snapshot's words


def test_split_users_continue_the_ledger_without_joining_deliveries(plain_planner, tiny_dir):
    events, snapshot = (tables.load(plain_planner, tiny_dir, t) for t in ("purchase_events", "spend_snapshot"))
    plan = physical(L.incremental_spend_rows(events, snapshot, ScanSettings(hot_key_rows=50, segment_rows=20)))
    assert "SortMergeJoin" not in plan, plan


def test_ledger_words_are_not_shuffled_beside_their_orders(spark, tiny_dir):
    events, snapshot = (tables.load(spark, tiny_dir, t) for t in ("purchase_events", "spend_snapshot"))
    node = L.incremental_spend_rows(events, snapshot)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().apply(0)
    columns = re.findall(r"(\w+)#", node.output().mkString(" "))
    assert "order_id" in columns and "word" not in columns


def test_streamed_spend_writes_its_rows_once_and_only_what_it_needs(spark, tiny_dir, scratch_dir, monkeypatch):
    found, write = {}, Attempt.write
    monkeypatch.setattr(Attempt, "write", lambda self, table, rows: (found.update({table: rows.columns}), write(self, table, rows))[1])
    events = tables.purchase_events(spark, tiny_dir)
    events.write.parquet(f"{scratch_dir}/landing")
    rows = C.run_metric(D.delivery_stream(spark, f"{scratch_dir}/landing", events.schema), f"{scratch_dir}/out", C.spend_once_per_order())
    assert sorted(found) == [C.RUNNING, C.WORDS, C.VALUES]
    assert "seen_ids" not in found[C.RUNNING] and "old_ids" not in found[C.VALUES]
    assert rows.columns == ["user_id", "seq", "total_spend"] and rows.count() == events.count()
