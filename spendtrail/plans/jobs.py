"""Packaged jobs: from raw lines or typed tables to written outputs.

Each job takes input DataFrames and an output folder, writes its results with
Spark's commit protocol (a folder is complete once the job returns) and returns
the main result read back from what it wrote. Intermediate results that feed
several outputs are written once as a staging table rather than recomputed.

Output folders must not exist yet; jobs never delete anything.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.parsing import (
    DATE_FIELD,
    WHITE_SPACE,
    date_or_null,
    field,
    fields,
    is_header,
    landed_amount,
    landed_user,
)
from spendtrail.functions.render import money_text, utc_hour_folder
from spendtrail.operators import ledger as L
from spendtrail.operators import time_ids as T
from spendtrail.operators.customers import customer_values
from spendtrail.operators.profiles import clean_profiles, rank_cities
from spendtrail.operators.running import DEFAULT_THRESHOLD, MONEY
from spendtrail.operators.scan import (
    ScanSettings,
    last_before,
    running,
    running_sum,
    segment_hot_keys,
)
from spendtrail.sinks.text import print_rows
from spendtrail.sources.lines import drop_header_lines, numbered_purchase_lines
from spendtrail.sources.profiles import PROFILE_COLUMNS
from spendtrail.sources.purchases import order_failure_reason, with_fields
from spendtrail.streaming import carried, ingest

VALID = "valid"
QUARANTINE = "quarantine"
MAX_BROADCAST_WORKERS = 10_000
PUBLISHED = "published"  # the marker of a complete ledger version


@dataclass(frozen=True)
class JobResult:
    """Where a job wrote its outputs, and its main result read back."""

    out_dir: str
    result: DataFrame


def _read(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def stage_order_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Drop headers, number, parse and write every line once, tagged valid or quarantine.

    Returns the staging table read back; later steps read only the partition they need.
    """
    parsed = with_fields(numbered_purchase_lines(lines)).withColumn("reason", order_failure_reason())
    staged = parsed.select(
        "seq",
        "source_file",
        "line_no",
        "line",
        F.col("_user_id").alias("user_id"),
        F.col("_amount").alias("amount"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )
    path = f"{out_dir}/staged"
    staged.write.mode("errorifexists").partitionBy("status").parquet(path)
    return _read(lines, path)


def _line_running_spend(valid: DataFrame, settings: ScanSettings | None) -> DataFrame:
    """Running spend per numeric user over valid lines.

    The order id is the line number, so every valid line is its order's first
    delivery and the deduplicated total is the plain running sum.
    """
    seg = segment_hot_keys(valid.select("user_id", "seq", "amount"), ["user_id"], "seq", settings)
    out = running(seg, ["seq"], [running_sum("total_spend", F.col("amount"))])
    return out.select("user_id", "seq", F.col("total_spend").cast(MONEY))


def cumulative_spend_job(lines: DataFrame, out_dir: str, settings: ScanSettings | None = None) -> JobResult:
    """Raw purchase lines to each user's running spend after every valid line.

    Writes ``staged`` (all lines, with ``status`` valid/quarantine and a reason)
    and ``running`` (user_id, seq, total_spend).
    """
    staged = stage_order_lines(lines, out_dir)
    valid = staged.where(F.col("status") == VALID)
    rows = _line_running_spend(valid, settings)
    rows.write.mode("errorifexists").parquet(f"{out_dir}/running")
    return JobResult(out_dir, _read(lines, f"{out_dir}/running"))


def cumulative_spend_bitmap_job(lines: DataFrame, out_dir: str, settings: ScanSettings | None = None) -> JobResult:
    """The running-spend job with remembered ids kept as exact 64-id words.

    Besides ``staged`` and ``running`` it writes ``seen_words`` (user_id, word,
    bits) and ``state_size`` (user_id, ids, words): how many distinct ids each
    user's state remembers and how many non-empty words hold them.
    """
    staged = stage_order_lines(lines, out_dir)
    valid = staged.where(F.col("status") == VALID)
    words = L.id_words(valid.select("user_id", F.col("seq").alias("order_id")))
    words.write.mode("errorifexists").parquet(f"{out_dir}/seen_words")
    saved = _read(lines, f"{out_dir}/seen_words")
    size = saved.groupBy("user_id").agg(
        F.sum(F.bit_count("bits")).cast("bigint").alias("ids"), F.count(F.lit(1)).alias("words")
    )
    size.write.mode("errorifexists").parquet(f"{out_dir}/state_size")
    rows = _line_running_spend(valid, settings)
    rows.write.mode("errorifexists").parquet(f"{out_dir}/running")
    return JobResult(out_dir, _read(lines, f"{out_dir}/running"))


def stage_report_lines(numbered: DataFrame) -> DataFrame:
    """Numbered raw lines with what each report branch needs, keyed by the user's text.

    ``amount`` is set on lines valid for the amount branch (four or more fields
    and a decimal amount), ``items`` on lines valid for the item branch (an
    integer item count); the reasons say why a line is invalid for a branch.
    """
    f = with_fields(numbered)
    amount_reason = F.when(F.col("_nfields") < 4, F.lit("too_few_fields")).when(
        F.col("_amount").isNull(), F.lit("bad_amount")
    )
    items_reason = F.when(F.col("_nfields") < 3, F.lit("too_few_fields")).when(
        F.col("_products").isNull(), F.lit("bad_products")
    )
    return f.select(
        "seq",
        "source_file",
        "line_no",
        "line",
        F.col("_user_text").alias("user"),
        F.when(amount_reason.isNull(), F.col("_amount")).alias("amount"),
        F.when(items_reason.isNull(), F.col("_products").cast("bigint")).alias("items"),
        amount_reason.alias("amount_reason"),
        items_reason.alias("items_reason"),
    )


def line_report(staged: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD, settings: ScanSettings | None = None) -> DataFrame:
    """Both report branches from staged lines in one window pass per user text.

    ``amount``: a valid line whose amount moved more than ``threshold`` from the
    user's previous valid amount; value = the amount with two decimals.
    ``products``: every valid line; value = the user's running item count.
    Columns: branch, user, seq, value, rendered = ``(user,value)``.
    """
    rows = staged.select("user", "seq", "amount", "items")
    seg = segment_hot_keys(rows, ["user"], "seq", settings)
    out = running(seg, ["seq"], [last_before("_prev", F.col("amount")), running_sum("_total", F.col("items"))])
    moved = (
        F.col("amount").isNotNull()
        & F.col("_prev").isNotNull()
        & (F.abs(F.col("amount") - F.col("_prev")) > F.lit(threshold))
    )
    branches = F.array(
        F.struct(F.lit("amount").alias("branch"), F.when(moved, money_text(F.col("amount"))).alias("value")),
        F.struct(
            F.lit("products").alias("branch"),
            F.when(F.col("items").isNotNull(), F.col("_total").cast("string")).alias("value"),
        ),
    )
    tagged = out.select("user", "seq", F.inline(branches)).where(F.col("value").isNotNull())
    return tagged.select(
        "branch",
        "user",
        "seq",
        "value",
        F.concat(F.lit("("), F.col("user"), F.lit(","), F.col("value"), F.lit(")")).alias("rendered"),
    )


def purchase_report_job(
    lines: DataFrame,
    out_dir: str,
    threshold: Decimal = DEFAULT_THRESHOLD,
    settings: ScanSettings | None = None,
    show_amount_rows: int = 20,
) -> JobResult:
    """Raw lines to the two-branch report, written to one folder by branch and processing hour.

    The lines are read, numbered and parsed once into ``staged``; both branches
    and the quarantine read that table. Writes ``report/branch=.../hour=.../``
    and ``quarantine`` (lines invalid for a branch, with the branch and reason),
    and prints the first ``show_amount_rows`` rows of the amount branch as a
    console preview (0 to skip).
    """
    stage_report_lines(numbered_purchase_lines(lines)).write.mode("errorifexists").parquet(f"{out_dir}/staged")
    staged = _read(lines, f"{out_dir}/staged")
    report = line_report(staged, threshold, settings).withColumn("hour", utc_hour_folder(F.current_timestamp()))
    report = report.hint("rebalance", "branch", "hour")
    report.write.mode("errorifexists").partitionBy("branch", "hour").parquet(f"{out_dir}/report")
    bad = F.array(
        F.struct(F.lit("amount").alias("branch"), F.col("amount_reason").alias("reason")),
        F.struct(F.lit("products").alias("branch"), F.col("items_reason").alias("reason")),
    )
    quarantine = staged.select("seq", "source_file", "line_no", "line", F.inline(bad)).where(
        F.col("reason").isNotNull()
    )
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    written = _read(lines, f"{out_dir}/report").drop("hour")
    if show_amount_rows:
        print_rows(written.where(F.col("branch") == "amount").orderBy("seq"), show_amount_rows)
    return JobResult(out_dir, written.select("branch", "user", "seq", "value", "rendered"))


def purchase_lines_ingest(lines: DataFrame, out_dir: str) -> JobResult:
    """A stream of raw lines to a typed, numbered purchase table plus a quarantine with reasons.

    Valid lines have four or more fields, integer user and item count, an
    existing yyyyMMdd date and an amount with at most two decimals. ``lines`` is a
    stream (see :func:`spendtrail.streaming.ingest.line_stream`); the job takes all that has
    landed and stops. Run again with the same ``out_dir``, it takes only new files and
    numbers their lines from where it stopped, without gaps or repeats. ``out_dir`` holds
    the lines, each marked valid or quarantined, and the stream's checkpoint;
    :func:`quarantined_purchase_lines` reads the bad ones.
    """
    kind = ingest.purchase_lines()
    ingest.start_line_ingest(lines, out_dir, f"{out_dir}/checkpoint", kind=kind)
    return _typed_purchases(lines.sparkSession, out_dir, kind)


def _typed_purchases(spark: SparkSession, out_dir: str, kind: ingest.LineKind) -> JobResult:
    landed = ingest.committed_lines(spark, out_dir, kind).where(F.col("status") == VALID)
    return JobResult(out_dir, landed.select("seq", "source_file", "line_no", *kind.columns))


def purchase_text_ingest(spark: SparkSession, text_dir: str, out_dir: str) -> JobResult:
    """:func:`purchase_lines_ingest` from the text files below ``text_dir`` that are new since its last run."""
    kind = ingest.purchase_lines()
    ingest.start_text_ingest(spark, text_dir, out_dir, f"{out_dir}/checkpoint", kind)
    return _typed_purchases(spark, out_dir, kind)


def quarantined_purchase_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that :func:`purchase_lines_ingest` could not type, each with its reason."""
    landed = ingest.committed_lines(spark, out_dir, ingest.purchase_lines())
    return landed.where(F.col("status") == QUARANTINE).select("seq", "source_file", "line_no", "line", "reason")


def landing_spend_job(
    spark: SparkSession, text_dir: str, out_dir: str, files_per_batch: int | None = None, settings: ScanSettings | None = None
) -> JobResult:
    """Text files that land one by one, to each user's running spend after every purchase.

    Takes the files that are new below ``text_dir`` and stops. Line numbers and totals continue
    from the last run with the same ``out_dir``, and a run that was stopped anywhere is made up for
    by the next, without losing or repeating a line. ``out_dir`` holds the numbered lines (see
    :func:`quarantined_landing_lines`), the running rows, the users' totals and the checkpoint.
    """
    metric, checkpoint = carried.spend(), f"{out_dir}/checkpoint"
    ingest.start_text_ingest(
        spark, text_dir, out_dir, checkpoint, ingest.landed_orders(), metric, files_per_batch, settings
    )
    return JobResult(out_dir, carried.results(spark, out_dir, metric))


def quarantined_landing_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that :func:`landing_spend_job` could not count, each with its reason."""
    landed = ingest.committed_lines(spark, out_dir, ingest.landed_orders())
    return landed.where(F.col("status") == QUARANTINE).select("seq", "source_file", "line_no", "line", "reason")


def _purchases(lines: DataFrame) -> DataFrame:
    """``user_id, day, amount`` of landed lines, null where a line is no purchase."""
    user, day, amount = landed_user(F.col("line")), date_or_null(field(fields("line"), DATE_FIELD)), landed_amount(F.col("line"))
    valid = user.isNotNull() & day.isNotNull() & amount.isNotNull()
    return lines.select("*", *[F.when(valid, c).alias(n) for n, c in (("user_id", user), ("day", day), ("amount", amount))])


def customer_value_job(lines: DataFrame, out_dir: str) -> JobResult:
    """Purchase lines to every customer's recency, frequency and spend, with scores, in ``customers``."""
    purchases = _purchases(drop_header_lines(lines)).where("user_id is not null")
    customer_values(purchases).write.mode("errorifexists").parquet(f"{out_dir}/customers")
    return JobResult(out_dir, _read(lines, f"{out_dir}/customers"))


def landing_file_audit_job(lines: DataFrame, out_dir: str) -> JobResult:
    """Check landed purchase files before they are booked: rejected and repeated lines, spend and dates, in ``audit``.

    White space at a line's end is ignored. A purchase repeats if an earlier one, in any file, has the
    same text; each text's first purchase is found by an aggregate, and a file's other ones are its repeats.
    """
    text = F.rtrim(F.col("line"), F.lit(WHITE_SPACE))
    rows = _purchases(lines.select("source_file", "line_no", text.alias("line")))
    header = is_header(F.col("line"))
    bought = ~header & F.col("user_id").isNotNull()
    spend = lambda rows_: F.coalesce(F.sum(F.when(rows_, F.col("amount"))), F.lit(0)).cast(MONEY)
    files = rows.groupBy("source_file").agg(
        F.count_if(bought).alias("purchases"),
        F.count_if(~header & F.col("user_id").isNull()).alias("rejected"),
        spend(bought).alias("spend"),
        F.min(F.when(bought, F.col("day"))).alias("first_day"),
        F.max(F.when(bought, F.col("day"))).alias("last_day"),
    )
    place = F.struct("source_file", "line_no")
    firsts = rows.where(bought).groupBy("line", "amount").agg(F.min(place).alias("first"))
    new = firsts.groupBy("first.source_file").agg(F.count(F.lit(1)).alias("_new"), F.sum("amount").alias("_spend"))
    audit = files.join(new, "source_file", "left").select(
        "source_file",
        "purchases",
        "rejected",
        (F.col("purchases") - F.coalesce("_new", F.lit(0))).alias("repeated"),
        "spend",
        (F.col("spend") - F.coalesce("_spend", F.lit(0))).cast(MONEY).alias("repeated_spend"),
        "first_day",
        "last_day",
    )
    audit.write.mode("errorifexists").parquet(f"{out_dir}/audit")
    return JobResult(out_dir, _read(lines, f"{out_dir}/audit"))


def profile_cleaning_job(profiles: DataFrame, out_dir: str) -> JobResult:
    """The profile table to one clean record per profile id, in ``clean``."""
    clean_profiles(profiles).write.mode("errorifexists").parquet(f"{out_dir}/clean")
    return JobResult(out_dir, _read(profiles, f"{out_dir}/clean"))


def profile_ingest(lines: DataFrame, out_dir: str) -> JobResult:
    """Raw profile lines to the typed eight-column table; other lines go to ``rejects``.

    Each file's first line is skipped. Writes ``profiles`` and ``rejects``
    (source_file, line_no, line, fields) in one pass over a staging table.
    """
    parts = fields("line")
    body = lines.where(F.col("line_no") != 1).select(
        "source_file", "line_no", "line", parts.alias("_parts"), F.size(parts).cast("int").alias("fields")
    )
    staged = body.select(
        "source_file",
        "line_no",
        "line",
        "fields",
        *[F.when(F.col("fields") == 8, field(F.col("_parts"), i + 1)).alias(c) for i, c in enumerate(PROFILE_COLUMNS)],
        F.when(F.col("fields") == 8, F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("status"),
    )
    staged.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/staged")
    saved = _read(lines, f"{out_dir}/staged")
    saved.where(F.col("status") == VALID).select("source_file", "line_no", *PROFILE_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/profiles")
    saved.where(F.col("status") == QUARANTINE).select("source_file", "line_no", "line", "fields").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/rejects")
    return JobResult(out_dir, _read(lines, f"{out_dir}/profiles"))


def city_distribution_job(lines: DataFrame, out_dir: str, show_rows: int = 0) -> JobResult:
    """Raw profile lines to profiles per city, most first, ties by city in code-point order.

    Writes ``profiles``, ``rejects`` and ``city_counts`` (city, profiles, position).
    """
    ingest = profile_ingest(lines, out_dir)
    counts = ingest.result.groupBy("city").agg(F.count(F.lit(1)).alias("profiles"))
    ranked = rank_cities(counts)
    ranked.write.mode("errorifexists").parquet(f"{out_dir}/city_counts")
    result = _read(lines, f"{out_dir}/city_counts")
    if show_rows:
        print_rows(result.orderBy("position"), show_rows)
    return JobResult(out_dir, result)


def incremental_spend_load(
    events: DataFrame, snapshot: DataFrame, out_dir: str, settings: ScanSettings | None = None
) -> JobResult:
    """Continue every user's deduplicated running spend from the snapshot and upsert the ledger.

    Writes ``running`` (user_id, seq, total_spend, accepted) and the new ledger
    as ``ledger/totals`` (one row per user) and ``ledger/words`` (seen ids as
    64-id words). Users without new rows keep their snapshot values; loading the
    same deliveries into the new ledger again changes nothing.
    """
    totals, words = L.snapshot_totals(snapshot), L.snapshot_words(snapshot)
    return incremental_ledger_load(events, totals, words, out_dir, settings)


def incremental_ledger_load(
    events: DataFrame, totals: DataFrame, words: DataFrame, out_dir: str, settings: ScanSettings | None = None
) -> JobResult:
    """:func:`incremental_spend_load` from a ledger in (totals, words) form.

    The prior words are written once as ``ledger_before_words`` and read back, so
    the snapshot's id lists are exploded a single time. ``running`` keeps each
    row's order, amount, arrival and ``accepted`` flag, and the ledger upsert
    folds exactly the accepted rows from it rather than recomputing them.
    """
    words.write.mode("errorifexists").parquet(f"{out_dir}/ledger_before_words")
    prior_words = _read(events, f"{out_dir}/ledger_before_words")
    rows = L.continue_ledger(events, totals, prior_words, settings)
    rows.write.mode("errorifexists").parquet(f"{out_dir}/running")
    written = _read(events, f"{out_dir}/running")
    accepted = written.where(F.col("accepted")).select("user_id", "order_id", "seq", "amount", "ingest_ts")
    new_totals, new_words = L.fold_accepted(totals, prior_words, accepted)
    publish_ledger(new_totals, new_words, f"{out_dir}/ledger")
    return JobResult(out_dir, written.select("user_id", "seq", "total_spend", "accepted"))


def publish_ledger(totals: DataFrame, words: DataFrame, path: str) -> None:
    """Write a ledger version, then its marker: readers take totals and words together or not at all."""
    totals.write.mode("errorifexists").parquet(f"{path}/totals")
    words.write.mode("errorifexists").parquet(f"{path}/words")
    totals.sparkSession.range(1).coalesce(1).write.mode("errorifexists").parquet(f"{path}/{PUBLISHED}")


def read_ledger(spark: SparkSession, versions: list[str]) -> tuple[DataFrame, DataFrame]:
    """(totals, words) of the latest published version; ``versions`` are folders, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in reversed(versions):
        marker = hadoop(f"{path}/{PUBLISHED}/_SUCCESS")
        if marker.getFileSystem(conf).exists(marker):
            return spark.read.parquet(f"{path}/totals"), spark.read.parquet(f"{path}/words")
    raise FileNotFoundError("no version of the ledger is published")


def write_ledger(events: DataFrame, totals: DataFrame, words: DataFrame, path: str) -> None:
    """Merge deliveries into a ledger and write the new version (totals, words).

    The accepted deliveries are written once (``accepted``) and both outputs
    read them. A new version goes to a new folder and counts only once it is
    published as a whole (see :func:`publish_ledger`).
    """
    L.accepted_deliveries(events, words).write.mode("errorifexists").parquet(f"{path}/accepted")
    accepted = _read(events, f"{path}/accepted")
    new_totals, new_words = L.fold_accepted(totals, words, accepted)
    publish_ledger(new_totals, new_words, path)


def spend_snapshot_merge(events: DataFrame, snapshot: DataFrame, out_dir: str) -> JobResult:
    """Upsert the ledger with new deliveries; returns the merged per-user totals."""
    L.snapshot_words(snapshot).write.mode("errorifexists").parquet(f"{out_dir}/ledger_before_words")
    prior_words = _read(events, f"{out_dir}/ledger_before_words")
    write_ledger(events, L.snapshot_totals(snapshot), prior_words, out_dir)
    return JobResult(out_dir, _read(events, f"{out_dir}/totals"))


def time_id_stamping_job(events: DataFrame, workers: DataFrame, out_dir: str) -> JobResult:
    """Stamp deliveries with time-ordered ids per feed, after validating inputs.

    Worker numbers must be in 0-31 and arrival times inside the 41-bit range of
    the id epoch; both are checked before anything is written. Writes ``stamped``.
    """
    invalid = ~F.col("datacenter_id").between(0, T.MAX_WORKER) | ~F.col("machine_id").between(0, T.MAX_WORKER)
    staff = workers.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(invalid, F.lit(True)).cast("int")).alias("bad")
    ).first()
    if staff["bad"]:
        raise ValueError(f"{staff['bad']} feed worker rows have datacenter or machine outside 0-{T.MAX_WORKER}")
    bounds = events.agg(F.min(T.arrival_ms()).alias("lo"), F.max(T.arrival_ms()).alias("hi")).first()
    if bounds["lo"] is not None:
        if bounds["lo"] < T.ID_EPOCH_MS or bounds["hi"] - T.ID_EPOCH_MS >= (1 << T.TIME_BITS):
            raise ValueError("arrival times fall outside the 41-bit range of the id epoch")
    broadcastable = staff["rows"] <= MAX_BROADCAST_WORKERS
    stamped = T.stamp_by_feed(events, workers, broadcast_workers=broadcastable)
    stamped.write.mode("errorifexists").parquet(f"{out_dir}/stamped")
    return JobResult(out_dir, _read(events, f"{out_dir}/stamped"))


LANDING_FILE_AUDIT_SQL = """
WITH t AS (
  SELECT source_file, line_no, rtrim(line, E' \\t\\n\\r') AS line, string_split(rtrim(line, E' \\t\\n\\r'), ',') AS p FROM landing_lines),
v AS (
  SELECT source_file, line_no, line, starts_with(line, 'user') AS header,
         CASE WHEN regexp_matches(trim(p[1]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS u,
         CASE WHEN regexp_matches(p[2], '^[0-9]{8}$') THEN CAST(try_strptime(p[2], '%Y%m%d') AS DATE) END AS day,
         CASE WHEN regexp_matches(trim(p[4]), '^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})$')
              THEN TRY_CAST(trim(p[4]) AS DECIMAL(38,2)) END AS amount
  FROM t),
k AS (SELECT *, NOT header AND u IS NOT NULL AND day IS NOT NULL AND amount IS NOT NULL AS bought FROM v),
r AS (SELECT *, bought AND ROW_NUMBER() OVER (PARTITION BY line, bought ORDER BY source_file, line_no) > 1 AS again FROM k)
SELECT source_file, COUNT(*) FILTER (bought), COUNT(*) FILTER (NOT header AND NOT bought), COUNT(*) FILTER (again),
       CAST(COALESCE(SUM(amount) FILTER (bought), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(amount) FILTER (again), 0) AS DECIMAL(38,2)),
       MIN(day) FILTER (bought), MAX(day) FILTER (bought)
FROM r GROUP BY source_file
"""
