"""Packaged jobs: written outputs, quarantines, ledger upserts and their idempotence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spendtrail import tables
from spendtrail.operators import ledger as L
from spendtrail.operators import time_ids as T
from spendtrail.operators.scan import ScanSettings
from spendtrail.plans import jobs
from spendtrail.sinks import text
from spendtrail.sources import profiles as SP
from spendtrail.sources import purchases as P
from spendtrail.streaming import ingest
from tests.compare import assert_matches_sql, assert_same, rows_of


def out(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, name)


def test_cumulative_spend_job(spark, tiny_dir, scratch_dir):
    result = jobs.cumulative_spend_job(tables.purchase_lines(spark, tiny_dir), out(scratch_dir, "job"))
    assert_matches_sql(result.result, tiny_dir, P.CUMULATIVE_SPEND_JOB_SQL)
    staged = spark.read.parquet(f"{result.out_dir}/staged")
    quarantined = staged.where(F.col("status") == "quarantine")
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {
        "blank",
        "too_few_fields",
        "bad_user",
        "bad_amount",
    }
    # Every non-header line is staged exactly once.
    lines = tables.purchase_lines(spark, tiny_dir)
    assert staged.count() == lines.where(~F.col("line").startswith("user")).count()


def test_bitmap_job_reports_state_size(spark, tiny_dir, scratch_dir):
    result = jobs.cumulative_spend_bitmap_job(tables.purchase_lines(spark, tiny_dir), out(scratch_dir, "bitmap"))
    assert_matches_sql(result.result, tiny_dir, P.CUMULATIVE_SPEND_JOB_SQL)
    size = spark.read.parquet(f"{result.out_dir}/state_size")
    expected = P._PARSED_LINES + """
    SELECT uid AS user_id, COUNT(*) AS ids, COUNT(DISTINCT seq >> 6) AS words
    FROM parsed WHERE nf >= 4 AND uid IS NOT NULL AND amt IS NOT NULL GROUP BY uid
    """
    assert_matches_sql(size.select("user_id", "ids", "words"), tiny_dir, expected)


def test_purchase_report_job_layout(spark, tiny_dir, scratch_dir):
    result = jobs.purchase_report_job(
        tables.purchase_lines(spark, tiny_dir), out(scratch_dir, "report"), show_amount_rows=0
    )
    assert_matches_sql(result.result, tiny_dir, P.PURCHASE_REPORT_JOB_SQL)
    branches = sorted(os.listdir(f"{result.out_dir}/report"))
    assert [b for b in branches if b.startswith("branch=")] == ["branch=amount", "branch=products"]
    hours = os.listdir(f"{result.out_dir}/report/branch=amount")
    assert all(h.startswith("hour=") and len(h) == len("hour=yyyy-MM-dd--HH") for h in hours if not h.startswith("."))
    quarantine = spark.read.parquet(f"{result.out_dir}/quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_purchase_lines_ingest(spark, odd_dir, scratch_dir):
    lines = tables.purchase_lines(spark, odd_dir)
    landing, path = os.path.join(scratch_dir, "landing"), out(scratch_dir, "ingest")
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    middle = files[(len(files) - 1) // 2]
    for part in (F.col("source_file") <= middle, F.col("source_file") > middle):
        # Each run is a new stream that goes on from where the last one stopped.
        lines.where(part).write.mode("append").parquet(landing)
        result = jobs.purchase_lines_ingest(ingest.line_stream(spark, landing, None), path)
    again = jobs.purchase_lines_ingest(ingest.line_stream(spark, landing, None), path)
    assert_matches_sql(again.result, odd_dir, P.PURCHASE_LINES_INGEST_SQL)
    bad = jobs.quarantined_purchase_lines(spark, result.out_dir)
    assert bad.where(F.col("reason").isNull()).count() == 0
    headers = lines.where(F.col("line").startswith("user")).count()
    assert again.result.count() + bad.count() + headers == lines.count()


def test_profile_jobs(spark, odd_dir, scratch_dir):
    lines = tables.profile_lines(spark, odd_dir)
    ingest = jobs.profile_ingest(lines, out(scratch_dir, "profiles"))
    assert_matches_sql(ingest.result, odd_dir, SP.READ_PROFILES_SQL)
    rejects = spark.read.parquet(f"{ingest.out_dir}/rejects")
    assert_matches_sql(rejects, odd_dir, SP.QUARANTINE_PROFILE_LINES_SQL)
    ranked = jobs.city_distribution_job(lines, out(scratch_dir, "cities"))
    assert_matches_sql(ranked.result, odd_dir, SP.CITY_DISTRIBUTION_SQL)


def test_incremental_load_and_rerun(spark, odd_dir, scratch_dir):
    events = tables.purchase_events(spark, odd_dir)
    snapshot = tables.spend_snapshot(spark, odd_dir)
    first = jobs.incremental_spend_load(events, snapshot, out(scratch_dir, "load1"))
    assert_matches_sql(first.result, odd_dir, L.INCREMENTAL_SPEND_LOAD_SQL)
    totals = spark.read.parquet(f"{first.out_dir}/ledger/totals")
    assert_matches_sql(totals, odd_dir, L.SPEND_SNAPSHOT_MERGE_SQL)
    words = spark.read.parquet(f"{first.out_dir}/ledger/words")
    # Loading the same deliveries into the new ledger accepts nothing and changes nothing.
    again = jobs.incremental_ledger_load(events, totals, words, out(scratch_dir, "load2"))
    assert again.result.where(F.col("accepted")).count() == 0
    totals2 = spark.read.parquet(f"{again.out_dir}/ledger/totals")
    keep = ["user_id", "total_spend", "seen_count", "last_write_ts"]
    assert_same(rows_of(totals2.select(*keep)), rows_of(totals.select(*keep)))
    assert totals2.where(F.col("new_orders") != 0).count() == 0
    words2 = spark.read.parquet(f"{again.out_dir}/ledger/words")
    assert_same(rows_of(words2), rows_of(words))


def test_snapshot_merge_twice_changes_nothing(spark, tiny_dir, scratch_dir):
    events = tables.purchase_events(spark, tiny_dir)
    snapshot = tables.spend_snapshot(spark, tiny_dir)
    merged = jobs.spend_snapshot_merge(events, snapshot, out(scratch_dir, "merge"))
    assert_matches_sql(merged.result, tiny_dir, L.SPEND_SNAPSHOT_MERGE_SQL)
    words = spark.read.parquet(f"{merged.out_dir}/words")
    path = out(scratch_dir, "merge2")
    jobs.write_ledger(events, merged.result, words, path)
    keep = ["user_id", "total_spend", "seen_count", "last_write_ts"]
    assert_same(rows_of(spark.read.parquet(f"{path}/totals").select(*keep)), rows_of(merged.result.select(*keep)))


def test_time_id_stamping_job(spark, tiny_dir, scratch_dir):
    result = jobs.time_id_stamping_job(
        tables.purchase_events(spark, tiny_dir), tables.feed_workers(spark, tiny_dir), out(scratch_dir, "ids")
    )
    assert_matches_sql(result.result, tiny_dir, T.STAMP_BY_FEED_SQL)


def test_stamping_rejects_bad_workers(spark, tiny_dir, scratch_dir):
    bad = spark.createDataFrame(
        [("web", 1, 32), ("app", 1, 3)], "feed string, datacenter_id int, machine_id int"
    ).withColumn("active_since", F.current_timestamp())
    with pytest.raises(ValueError):
        jobs.time_id_stamping_job(tables.purchase_events(spark, tiny_dir), bad, out(scratch_dir, "bad"))


def test_write_rows_round_trip(spark, odd_dir, scratch_dir):
    events = tables.purchase_events(spark, odd_dir)
    path = out(scratch_dir, "rows")
    text.write_rows(events, path)
    assert_matches_sql(text.read_lines_by_hour(spark, path), odd_dir, text.WRITE_ROWS_SQL)
    leftovers = [f for _, _, files in os.walk(path) for f in files if f.startswith("_temporary")]
    assert not leftovers


def test_line_jobs_split_hot_users(spark, small_dir, scratch_dir):
    # A 200-row threshold splits the heaviest users of the raw log into segments.
    split = ScanSettings(hot_key_rows=200, segment_rows=64)
    lines = tables.purchase_lines(spark, small_dir)
    job = jobs.cumulative_spend_job(lines, out(scratch_dir, "split-job"), settings=split)
    assert_matches_sql(job.result, small_dir, P.CUMULATIVE_SPEND_JOB_SQL)
    report = jobs.purchase_report_job(lines, out(scratch_dir, "split-report"), settings=split, show_amount_rows=0)
    assert_matches_sql(report.result, small_dir, P.PURCHASE_REPORT_JOB_SQL)


def test_print_rows_is_a_bounded_preview(spark, tiny_dir, capsys):
    text.print_rows(tables.purchase_events(spark, tiny_dir).select("user_id", "seq"), limit=3)
    shown = capsys.readouterr().out
    assert "only showing top 3 rows" in shown
    assert len([line for line in shown.splitlines() if line.startswith("|") and "user_id" not in line]) == 3


def test_print_stream_runs_to_the_console(spark, tiny_dir, scratch_dir):
    events = tables.purchase_events(spark, tiny_dir)
    landing = out(scratch_dir, "landing")
    events.coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema(events.schema).parquet(landing).select("user_id", "seq")
    query = text.print_stream(stream, out(scratch_dir, "console-checkpoint"), limit=2)
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress["numInputRows"] == events.count()
