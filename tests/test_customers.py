"""Customer scores, activity, forecasts, file audits and clean profiles, with values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendtrail import tables
from spendtrail.operators import customers as C
from spendtrail.operators import profiles as P
from spendtrail.plans import jobs
from tests.compare import assert_matches_sql


def test_scores_share_ties(spark, scratch_dir):
    # Made-up purchases: users 1 to 4 buy once for 10, user 5 twice for 3.
    lines = [f" {u} ,2024010{u},1,10.00" for u in range(1, 5)] + ["005,20240105,1,3,x", "5,20240101,1,3", "user,a,b,c", "6,20240230,1,1"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.user_id: r for r in jobs.customer_value_job(rows, f"{scratch_dir}/out").result.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert [got[u].recency for u in range(1, 6)] == [1, 2, 3, 4, 5]
    assert [got[u].frequency for u in range(1, 6)] == [1, 1, 1, 1, 5]
    assert [got[u].monetary for u in range(1, 6)] == [2, 2, 2, 2, 1]
    assert got[5].last_day == date(2024, 1, 5) and got[5].spend == Decimal("6.00")


@pytest.mark.parametrize("name", ["active_customers", "revenue_settling"])
def test_daily_reports_match_sql(spark, odd_dir, name):
    sql = {"active_customers": C.ACTIVE_CUSTOMERS_SQL, "revenue_settling": C.REVENUE_SETTLING_SQL}[name]
    assert_matches_sql(getattr(C, name)(tables.purchase_events(spark, odd_dir)), odd_dir, sql)


def test_forecast_uses_only_what_was_known_and_beats_last_month(spark, small_dir):
    events = tables.purchase_events(spark, small_dir)
    now = datetime(2024, 3, 1, tzinfo=timezone.utc)
    forecast = C.repeat_purchase_forecast(events)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_orders")))
    own, last = forecast.agg(error("predicted_orders"), error("february_orders")).first()
    assert own < last
    known = C.repeat_purchase_forecast(events.where(F.col("ingest_ts") < F.lit(now)))
    columns = ["user_id", "february_orders", F.round("predicted_orders", 9)]
    assert sorted(forecast.select(*columns).collect()) == sorted(known.select(*columns).collect())
    assert C.repeat_purchase_forecast(events.where(F.col("ingest_ts") < F.lit(now - timedelta(days=9999)))).count() == 0


def test_audit_counts_repeats_across_files(spark, scratch_dir):
    # Made-up files: b.csv repeats a line of a.csv with a carriage return, and c.csv has a header only.
    files = {"a.csv": ["7,20240101,1,2.50", "7,20240101,1,2.50", "bad"], "b.csv": ["7,20240101,1,2.50\r", "8,20240102,1,1\r", "\r"], "c.csv": ["user,x"]}
    rows = [(f, n + 1, x) for f, lines in files.items() for n, x in enumerate(lines)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = [tuple(r)[:6] for r in jobs.landing_file_audit_job(lines, f"{scratch_dir}/out").result.orderBy("source_file").collect()]
    money = Decimal
    assert got == [
        ("a.csv", 2, 1, 1, money("5.00"), money("2.50")),
        ("b.csv", 2, 1, 1, money("3.50"), money("2.50")),
        ("c.csv", 0, 0, 0, money("0.00"), money("0.00")),
    ]


def test_clean_profiles_fold_cities_and_take_the_usual_province(spark):
    # Made-up profiles; the second spelling of Málaga is decomposed.
    rows = [
        ("p1", "1", "1", " 3", "North", "Málaga", "m", None),
        ("p1", "1", "1", "3", "South", "MÁLAGA ", "m", ""),
        ("p1", "0", "1", "4", None, "Málaga", None, None),
        ("p2", None, " ", None, "East", None, None, None),
        ("p3", "1", "1", "1", "South", "málaga", "m", "x"),
    ]
    got = {r.pid: tuple(r)[1:] for r in P.clean_profiles(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in P.PROFILE_COLUMNS))).collect()}
    assert got == {
        "p1": ("1", "1", "3", "South", "Málaga", "m", None, 3, 2),
        "p2": (None, None, None, "East", None, None, None, 1, 0),
        "p3": ("1", "1", "1", "South", "Málaga", "m", "x", 1, 0),
    }
