"""Event, ledger, profile and id operators against expected-result SQL over the test tables."""

from __future__ import annotations

import pytest

from spendtrail import tables
from spendtrail.operators import filters as FL
from spendtrail.operators import ledger as L
from spendtrail.operators import profiles as P
from spendtrail.operators import reports as RP
from spendtrail.operators import time_ids as T
from spendtrail.operators.scan import ScanSettings
from tests.compare import assert_matches_sql

SPLIT = ScanSettings(hot_key_rows=50, segment_rows=20, max_broadcast_segments=1000)


def ev(spark, d):
    return tables.purchase_events(spark, d)


def snap(spark, d):
    return tables.spend_snapshot(spark, d)


def prof(spark, d):
    return tables.user_profiles(spark, d)


CASES = {
    "filter_time_range": (lambda s, d: FL.filter_time_range(ev(s, d)), FL.FILTER_TIME_RANGE_SQL),
    "filter_amount_range": (lambda s, d: FL.filter_amount_range(ev(s, d)), FL.FILTER_AMOUNT_RANGE_SQL),
    "spend_level_users": (lambda s, d: FL.spend_level_users(ev(s, d)), FL.SPEND_LEVEL_USERS_SQL),
    "spend_level_transactions": (
        lambda s, d: FL.spend_level_transactions(ev(s, d)),
        FL.SPEND_LEVEL_TRANSACTIONS_SQL,
    ),
    "basket_size_users": (lambda s, d: FL.basket_size_users(ev(s, d)), FL.BASKET_SIZE_USERS_SQL),
    "late_deliveries": (lambda s, d: FL.late_deliveries(ev(s, d)), FL.LATE_DELIVERIES_SQL),
    "final_user_totals": (lambda s, d: RP.final_user_totals(ev(s, d)), RP.FINAL_USER_TOTALS_SQL),
    "redelivery_report": (lambda s, d: RP.redelivery_report(ev(s, d)), RP.REDELIVERY_REPORT_SQL),
    "order_id_collisions": (lambda s, d: RP.order_id_collisions(ev(s, d)), RP.ORDER_ID_COLLISIONS_SQL),
    "daily_dedup_spend": (lambda s, d: RP.daily_dedup_spend(ev(s, d)), RP.DAILY_DEDUP_SPEND_SQL),
    "monthly_user_spend": (lambda s, d: RP.monthly_user_spend(ev(s, d)), RP.MONTHLY_USER_SPEND_SQL),
    "spend_gaps": (lambda s, d: RP.spend_gaps(ev(s, d), settings=SPLIT), RP.SPEND_GAPS_SQL),
    "volatile_users": (lambda s, d: RP.volatile_users(ev(s, d), settings=SPLIT), RP.VOLATILE_USERS_SQL),
    "purchase_report": (lambda s, d: RP.purchase_report(ev(s, d), settings=SPLIT), RP.PURCHASE_REPORT_SQL),
    "seen_order_ledger": (lambda s, d: L.seen_order_ledger(ev(s, d), snap(s, d)), L.SEEN_ORDER_LEDGER_SQL),
    "snapshot_resends": (lambda s, d: L.snapshot_resends(ev(s, d), snap(s, d)), L.SNAPSHOT_RESENDS_SQL),
    "cumulative_spend_ledger": (
        lambda s, d: L.cumulative_spend_ledger(ev(s, d), snap(s, d), SPLIT),
        L.CUMULATIVE_SPEND_LEDGER_SQL,
    ),
    "incremental_spend_rows": (
        lambda s, d: L.incremental_spend_rows(ev(s, d), snap(s, d)),
        L.INCREMENTAL_SPEND_LOAD_SQL,
    ),
    "spend_snapshot_merge": (
        lambda s, d: L.spend_snapshot_merge(ev(s, d), snap(s, d)),
        L.SPEND_SNAPSHOT_MERGE_SQL,
    ),
    "seen_id_state_size": (lambda s, d: L.seen_id_state_size(ev(s, d)), L.SEEN_ID_STATE_SIZE_SQL),
    "count_by_city": (lambda s, d: P.count_by_city(prof(s, d)), P.COUNT_BY_CITY_SQL),
    "city_counts_normalized": (lambda s, d: P.city_counts_normalized(prof(s, d)), P.CITY_COUNTS_NORMALIZED_SQL),
    "sort_city_counts": (lambda s, d: P.sort_city_counts(prof(s, d)), P.SORT_CITY_COUNTS_SQL),
    "model_preference": (lambda s, d: P.model_preference(prof(s, d)), P.MODEL_PREFERENCE_SQL),
    "make_preference": (lambda s, d: P.make_preference(prof(s, d)), P.MAKE_PREFERENCE_SQL),
    "label_rate_by_attribute": (
        lambda s, d: P.label_rate_by_attribute(prof(s, d)),
        P.LABEL_RATE_BY_ATTRIBUTE_SQL,
    ),
    "label_audiences": (lambda s, d: P.label_audiences(prof(s, d)), P.LABEL_AUDIENCES_SQL),
    "duplicate_profiles": (lambda s, d: P.duplicate_profiles(prof(s, d)), P.DUPLICATE_PROFILES_SQL),
    "distinct_profiles": (lambda s, d: P.distinct_profiles(prof(s, d)), P.DISTINCT_PROFILES_SQL),
    "city_province_conflicts": (
        lambda s, d: P.city_province_conflicts(prof(s, d)),
        P.CITY_PROVINCE_CONFLICTS_SQL,
    ),
    "assign_time_ids": (lambda s, d: T.assign_time_ids(ev(s, d)), T.ASSIGN_TIME_IDS_SQL),
    "stamp_by_feed": (
        lambda s, d: T.stamp_by_feed(ev(s, d), tables.feed_workers(s, d)),
        T.STAMP_BY_FEED_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_tiny(spark, tiny_dir, name):
    build, sql = CASES[name]
    assert_matches_sql(build(spark, tiny_dir), tiny_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd_dir, name):
    build, sql = CASES[name]
    assert_matches_sql(build(spark, odd_dir), odd_dir, sql)


def test_audiences_of_made_up_profiles(spark):
    """Phone maker b lifts the rate; its women lift it further; the other values add nothing to that."""
    people = [("1", "f", "b")] * 6 + [("0", "m", "b")] * 2 + [("1", "m", "b")] * 2 + [("0", "f", "a")] * 10 + [(None, "f", "b")]
    rows = spark.createDataFrame(people, "label string, gender string, make string")
    got = {(r.gender, r.make): (r.members, r.positives, r.rate, r.lift) for r in P.label_audiences(rows, ["gender", "make"]).collect()}
    assert got == {
        ("m", None): (4, 2, 0.5, 1.25),
        (None, "b"): (10, 8, 0.8, 2.0),
        ("f", "b"): (6, 6, 1.0, 2.5),
    }
    assert P.label_audiences(rows.limit(0), ["gender", "make"]).count() == 0
