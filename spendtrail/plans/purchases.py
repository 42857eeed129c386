"""Queries over the typed delivery table and the prior spend snapshot.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Queries that publish files write them to a
fresh folder under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrail import tables
from spendtrail.operators import customers, filters, ledger, reports, running, time_ids
from spendtrail.plans import jobs
from spendtrail.session import fresh_dir
from spendtrail.sinks import text


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.purchase_events(spark, data_dir)


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.spend_snapshot(spark, data_dir)


def running_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's running item count after every delivery."""
    return running.running_products(_events(spark, data_dir))


def running_max_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's largest and smallest amount so far, after every delivery."""
    return running.running_max_min(_events(spark, data_dir))


def cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's running spend, counting a redelivered order once."""
    return running.cumulative_spend(_events(spark, data_dir))


def cumulative_spend_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running deduplicated spend per user and feed."""
    return running.cumulative_spend_by_feed(_events(spark, data_dir))


def cumulative_spend_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running deduplicated spend over February 2024 orders only, filtered before accumulating."""
    return running.cumulative_spend_in_range(_events(spark, data_dir))


def cumulative_spend_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running deduplicated spend forgotten two days (of order time) after the last accepted order."""
    return running.cumulative_spend_ttl(_events(spark, data_dir))


def expiry_restarts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, restarts of the expiring running total and the spend they dropped."""
    return running.expiry_restarts_by_user(_events(spark, data_dir))


def spend_exceeded_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose amount moved more than 20 from the user's previous amount."""
    return running.spend_exceeded(_events(spark, data_dir), basis="change")


def spend_exceeded_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose amount exceeds 20."""
    return running.spend_exceeded(_events(spark, data_dir), basis="amount")


def spend_exceeded_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries after which the user's running spend (every row) exceeds 20."""
    return running.spend_exceeded(_events(spark, data_dir), basis="cumulative")


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of orders placed in February 2024."""
    return filters.filter_time_range(_events(spark, data_dir))


def filter_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with an amount from 20.00 to 100.00."""
    return filters.filter_amount_range(_events(spark, data_dir))


def spend_level_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose deduplicated spend is at most 50 (low) or at least 1000 (high)."""
    return filters.spend_level_users(_events(spark, data_dir))


def spend_level_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries of at most 5 (low) or at least 200 (high)."""
    return filters.spend_level_transactions(_events(spark, data_dir))


def basket_size_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with single-item or 20-plus-item purchases."""
    return filters.basket_size_users(_events(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that landed an hour or more after the order."""
    return filters.late_deliveries(_events(spark, data_dir))


def final_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's end state after the whole log."""
    return reports.final_user_totals(_events(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered more than once per user."""
    return reports.redelivery_report(_events(spark, data_dir))


def spend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pauses of two days or more between a user's consecutive deliveries."""
    return reports.spend_gaps(_events(spark, data_dir))


def volatile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with how often their consecutive amounts jump by more than 20."""
    return reports.volatile_users(_events(spark, data_dir))


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids used by more than one user."""
    return reports.order_id_collisions(_events(spark, data_dir))


def daily_dedup_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue by day of order, counting each order once."""
    return reports.daily_dedup_spend(_events(spark, data_dir))


def monthly_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month of order: orders, deduplicated spend and the running total."""
    return reports.monthly_user_spend(_events(spark, data_dir))


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both report branches from one read, written to one folder by branch, read back."""
    out = fresh_dir(spark, "purchase_report")
    text.write_tagged(reports.purchase_report(_events(spark, data_dir)), out, tag="branch")
    return spark.read.parquet(out).select("branch", "user_id", "seq", "value")


def seen_order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's counted order ids as 64-id words, merged with the snapshot's."""
    return ledger.seen_order_ledger(_events(spark, data_dir), _snapshot(spark, data_dir))


def cumulative_spend_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running deduplicated spend continuing the snapshot, checking its ledger first."""
    return ledger.cumulative_spend_ledger(_events(spark, data_dir), _snapshot(spark, data_dir))


def snapshot_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries re-sending an order the snapshot already counted for that user."""
    return ledger.snapshot_resends(_events(spark, data_dir), _snapshot(spark, data_dir))


def seen_id_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user dedup state as distinct ids and as 64-id words."""
    return ledger.seen_id_state_size(_events(spark, data_dir))


def incremental_spend_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend continuing the snapshot; writes the rows and the upserted ledger."""
    out = fresh_dir(spark, "incremental_spend_load")
    return jobs.incremental_spend_load(_events(spark, data_dir), _snapshot(spark, data_dir), out).result


def spend_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with new deliveries folded in: one current row per user."""
    out = fresh_dir(spark, "spend_snapshot_merge")
    return jobs.spend_snapshot_merge(_events(spark, data_dir), _snapshot(spark, data_dir), out).result


def assign_time_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique time-ordered ids for every delivery, datacenter 1, machine 2."""
    return time_ids.assign_time_ids(_events(spark, data_dir))


def time_id_stamping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered ids per feed from each feed's worker numbers, written and read back."""
    out = fresh_dir(spark, "time_id_stamping_job")
    workers = tables.feed_workers(spark, data_dir)
    return jobs.time_id_stamping_job(_events(spark, data_dir), workers, out).result


def write_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries rendered as ``(user_id,amount)`` into hourly folders, read back as (hour, line)."""
    out = fresh_dir(spark, "write_rows")
    text.write_rows(_events(spark, data_dir), out)
    return text.read_lines_by_hour(spark, out)


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose snapshot total disagrees with the deliveries it was built from."""
    return ledger.ledger_drift(_snapshot(spark, data_dir), tables.load(spark, data_dir, tables.PRIOR_DELIVERIES))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy in later months, and their spend."""
    return reports.cohort_retention(_events(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of each day, week and month, and how many are new or have returned."""
    return customers.active_customers(_events(spark, data_dir))


def revenue_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each day's revenue becomes complete as late orders arrive."""
    return customers.revenue_settling(_events(spark, data_dir))


def repeat_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected of each customer in March 2024, beside those they placed."""
    return customers.repeat_purchase_forecast(_events(spark, data_dir))
