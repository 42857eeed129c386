"""Deduplicated running spend with expiry, spread over many tasks for users with very many rows.

Per user, in ``seq`` order, the state is (seen ids, total, last write). Before a
row, state whose last write lies ``ttl`` or more before the row's order time is
cleared; a row whose id is unseen adds its amount and becomes the last write.

Acceptance and expiry depend on each other, so rows have to be folded in order. A
user with very many rows is cut into segments that are folded at the same time:

* An id is seen exactly when its previous delivery is not older than the last clear.
  With the place of every row's previous delivery at hand, the state at the start of
  a segment is three numbers, whatever the number of ids: the place of the last clear,
  the last write and the total.
* Each segment is first folded as if a clear came right before it, and reports what it
  did to its state: cleared it, or only added to it. A scan over these reports, one row
  per segment, gives every segment a likelier start, and those whose start has changed
  are folded again.
* When no start changes, all are right: a user's first segment starts empty, and each
  later start follows from the segments before it.

A segment in which a clear comes out alike from both starts reports the same end as
before, so changes seldom travel far; a user whose state never expires takes three or four
passes, as segments without a clear hand on the state they got. Every pass makes at least
one more segment final, so the loop ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.operators.scan import SEGMENT, ScanSettings, previous, running, segment_hot_keys
from spendtrail.session import fresh_dir

FOLD_SCHEMA = "user_id long, seq long, total_cents long, reset boolean, added_cents long"


def fold_in_order(ttl_micros: int):
    """A mapInPandas function folding rows sorted by (user_id, seq), batch by batch.

    The state (ids seen since the last clear, total, last write) restarts with every
    user. ``added_cents`` is what the row itself added to the total.
    """

    def fold(batches):
        current = None
        seen: set[int] = set()
        total = 0
        last_write = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["user_id"].to_numpy()
            stamps = pdf["ts_us"].to_numpy()
            ids = pdf["order_id"].to_numpy()
            cents = pdf["cents"].to_numpy()
            totals = [0] * len(pdf)
            resets = [False] * len(pdf)
            added = [0] * len(pdf)
            for i in range(len(pdf)):
                if keys[i] != current:
                    current, total, last_write = keys[i], 0, None
                    seen = set()
                ts = int(stamps[i])
                if last_write is not None and ts - last_write >= ttl_micros:
                    seen = set()
                    total = 0
                    last_write = None
                    resets[i] = True
                key = int(ids[i])
                if key not in seen:
                    seen.add(key)
                    added[i] = int(cents[i])
                    total += added[i]
                    last_write = ts
                totals[i] = total
            yield pd.DataFrame(
                {
                    "user_id": pdf["user_id"].to_numpy(),
                    "seq": pdf["seq"].to_numpy(),
                    "total_cents": totals,
                    "reset": resets,
                    "added_cents": added,
                }
            )

    return fold


def fold_users(rows: DataFrame, ttl_micros: int) -> DataFrame:
    """Fold each user's rows in order: hash-partition by user, sort by (user, seq), one pass."""
    ordered = rows.repartition("user_id").sortWithinPartitions("user_id", "seq")
    return ordered.mapInPandas(fold_in_order(ttl_micros), FOLD_SCHEMA)


NO_DELIVERY = -(1 << 63)  # the place before all others
OPENING_SEQ = -(1 << 63)  # of a row that brings a user's earlier state
NO_WRITE = 1 << 62  # later than any order time, so nothing expires
REPORT_SCHEMA = "user_id long, _segment int, first long, clear long, write long, spent long"
STATE_SCHEMA = f"{FOLD_SCHEMA}, accepted boolean, clear long, last_write long"


def fold_onward(ttl_micros: int):
    """A mapInPandas function folding rows sorted by (user_id, seq) that go on from an earlier state.

    A row at ``OPENING_SEQ`` brings a user's state: the place of the last clear in ``_earlier``,
    the last write in ``ts_us`` and the total in ``cents``. It gives no row itself.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, clear, write, total = None, 0, NO_WRITE, 0
        for pdf in batches:
            rows = []
            for user, seq, earlier, ts, cents in zip(*[pdf[c].tolist() for c in ("user_id", "seq", "_earlier", "ts_us", "cents")]):
                if user != current:
                    current, clear, write, total = user, seq, NO_WRITE, 0
                if seq == OPENING_SEQ:
                    clear, write, total = earlier, ts, cents
                    continue
                reset = ts - write >= ttl_micros
                if reset:
                    clear, total = seq, 0
                new = earlier < clear
                if new:
                    total += cents
                    write = ts
                rows.append((user, seq, total, reset, cents if new else 0, new, clear, write))
            yield pd.DataFrame(rows, columns=STATE_COLUMNS)

    return fold


STATE_COLUMNS = ["user_id", "seq", "total_cents", "reset", "added_cents", "accepted", "clear", "last_write"]


def _fold_stretch(seq, earlier, ts, cents, state: tuple[int, int, int], ttl_micros: int):
    """Fold rows of one user in order, a block between two clears at a time.

    ``state`` is (place of the last clear, last write, total). Returns the running totals,
    the rows that clear, what each row added, which rows were accepted, the last clear and
    last write after each row, and the new state.
    """
    clear, write, total = state
    n = len(seq)
    totals, added = np.zeros(n, np.int64), np.zeros(n, np.int64)
    resets, accepted = np.zeros(n, bool), np.zeros(n, bool)
    clears, writes = np.zeros(n, np.int64), np.zeros(n, np.int64)
    at, ahead = 0, 64
    while at < n:
        rows = slice(at, at + ahead)
        new = earlier[rows] < clear
        latest = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        before = np.concatenate([[-1], latest[:-1]])
        written = np.where(before >= 0, ts[rows][before], write)
        expired = ts[rows] - written >= ttl_micros
        size = int(expired.argmax()) if expired.any() else len(new)
        if size:
            done = slice(at, at + size)
            accepted[done] = new[:size]
            added[done] = np.where(new[:size], cents[done], 0)
            totals[done] = total + np.cumsum(added[done])
            clears[done] = clear
            writes[done] = np.where(latest[:size] >= 0, ts[rows][latest[:size]], write)
            total = int(totals[at + size - 1])
            if latest[size - 1] >= 0:
                write = int(ts[at + latest[size - 1]])
        at += size
        if size < len(new):
            clear, write, total = int(seq[at]), NO_WRITE, 0
            resets[at] = True
            ahead = max(64, ahead // 2)
        else:
            ahead = min(2 * ahead, 1 << 16)
    return (totals, resets, added, accepted, clears, writes), (clear, write, total)


def _fold_segments(ttl_micros: int, report: bool):
    """A mapInPandas function folding rows sorted by (user_id, _segment, seq) from their segment's start.

    Gives a row per delivery, or with ``report`` a row per segment: its first place, its last
    clear and last write (null if none), and what it spent since that clear or its beginning.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, line = None, None, None
        for pdf in batches:
            columns = {c: pdf[c].to_numpy() for c in pdf.columns}
            user, segment = columns["user_id"], columns[SEGMENT]
            changes = np.flatnonzero((user[1:] != user[:-1]) | (segment[1:] != segment[:-1])) + 1
            lines, parts = [], []
            for a, b in zip([0, *changes], [*changes, len(pdf)]):
                if a == b:
                    continue
                if (user[a], segment[a]) != current:
                    if line:
                        lines.append(line)
                    current = user[a], segment[a]
                    state = tuple(int(columns[c][a]) for c in ("_clear", "_write", "_total"))
                    line = [*current, int(columns["seq"][a]), None, None, 0]
                rows = [columns[c][a:b] for c in ("seq", "_earlier", "ts_us", "cents")]
                folded, state = _fold_stretch(*rows, state, ttl_micros)
                _, resets, _, accepted, _, _ = folded
                if resets.any():
                    line[3] = state[0]
                if accepted.any():
                    line[4] = state[1]
                line[5] = state[2]
                parts.append(folded)
            if report:
                yield _reports(lines)
            elif parts:
                yield pd.DataFrame(dict(zip(STATE_COLUMNS, [user, columns["seq"], *map(np.concatenate, zip(*parts))])))
        if report and line:
            yield _reports([line])

    return fold


def _reports(lines: list[list]) -> pd.DataFrame:
    names = ["user_id", SEGMENT, "first", "clear", "write", "spent"]
    return pd.DataFrame(lines, columns=names).astype({c: "Int64" for c in names})


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _starts(reports: DataFrame, openings: DataFrame | None) -> DataFrame:
    """The state every segment starts with if all reports are right: ``_clear, _write, _total``.

    An earlier state counts as a segment before the first, which cleared and then spent the total.
    """
    if openings is not None:
        before_all = F.lit(-1).alias(SEGMENT)
        earlier = openings.select("user_id", before_all, F.col("clear").alias("first"), "clear", "write", "spent")
        reports = reports.unionByName(earlier.join(reports.select("user_id").distinct(), "user_id", "left_semi"))
    user = Window.partitionBy("user_id")
    before = user.orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    spent = reports.withColumn("_sum", F.coalesce(F.sum("spent").over(before), F.lit(0)))
    # What was spent before the last segment that cleared the state is forgotten.
    forgotten = F.last(F.when(F.col("clear").isNotNull(), F.col("_sum")), ignorenulls=True).over(before)
    return spent.select(
        "user_id",
        SEGMENT,
        F.coalesce(F.last("clear", ignorenulls=True).over(before), F.min("first").over(user)).alias("_clear"),
        F.coalesce(F.last("write", ignorenulls=True).over(before), F.lit(NO_WRITE)).alias("_write"),
        (F.col("_sum") - F.coalesce(forgotten, F.lit(0))).alias("_total"),
    ).where(F.col(SEGMENT) >= 0)


def _in_segments(rows: DataFrame) -> DataFrame:
    return rows.repartition("user_id", SEGMENT).sortWithinPartitions("user_id", SEGMENT, "seq")


def with_earlier(rows: DataFrame, settings: ScanSettings | None = None) -> DataFrame:
    """Rows with ``_earlier``, the place of the same order's previous delivery."""
    by_order = segment_hot_keys(rows, ["user_id", "order_id"], "seq", settings)
    rows = running(by_order, ["seq"], [previous("_earlier", F.col("seq"))]).drop(SEGMENT)
    return rows.withColumn("_earlier", F.coalesce("_earlier", F.lit(NO_DELIVERY))).drop("order_id")


def started_segments(
    rows: DataFrame, ttl_micros: int, settings: ScanSettings | None = None, openings: DataFrame | None = None
) -> DataFrame:
    """Rows of users with very many, with their ``_segment`` and the state it starts with.

    Users may go on from an earlier state, ``openings`` (user_id, clear, write, spent); their
    rows then have ``_earlier`` already.
    """
    rows = rows if "_earlier" in rows.columns else with_earlier(rows, settings)
    rows = _written(segment_hot_keys(rows, ["user_id"], "seq", settings).df, "segments")

    part = ["user_id", SEGMENT]
    starts = rows.groupBy(*part).agg(F.min("seq").alias("_clear")).withColumn("_write", F.lit(NO_WRITE))
    starts, reports = _written(starts, "segment-starts"), None
    changed = starts
    while True:
        again = _in_segments(rows.join(changed, part).withColumn("_total", F.lit(0)))
        told = again.mapInPandas(_fold_segments(ttl_micros, report=True), REPORT_SCHEMA)
        if reports is not None:
            told = told.unionByName(reports.join(changed, part, "left_anti"))
        reports = _written(told, "segment-reports")
        following = _written(_starts(reports, openings), "segment-starts")
        changed = _written(
            following.drop("_total").join(starts.select(*part, "_clear", "_write"), [*part, "_clear", "_write"], "left_anti"),
            "changed-starts",
        )
        starts = following
        if changed.isEmpty():
            return rows.join(starts, part)


def fold_segments(
    rows: DataFrame, ttl_micros: int, settings: ScanSettings | None = None, openings: DataFrame | None = None
) -> DataFrame:
    """Fold users with very many rows in segments, at the same time; rows as of :data:`STATE_SCHEMA`."""
    started = _in_segments(started_segments(rows, ttl_micros, settings, openings))
    return started.mapInPandas(_fold_segments(ttl_micros, report=False), STATE_SCHEMA)
