"""Skew-safe running aggregates over each key's rows in order.

A running total per user is a window ``PARTITION BY user ORDER BY seq ROWS
UNBOUNDED PRECEDING``. Spark runs each window partition in a single task, so a
user holding a third of all rows would put a third of the data into one task.

This module splits such hot keys. A cheap pre-aggregation counts rows per key
(map-side combined, one row per key); keys above ``hot_key_rows`` are cut at
quantiles of ``seq`` into segments of about ``segment_rows`` rows each, however
unevenly the values are spread. The running aggregate is then computed in two levels:

1. within each (key, segment) by an ordinary window, bounded by the segment size;
2. across the segments of a key from a small per-segment summary table, whose
   exclusive prefix is joined back by (key, segment).

Sums, maxima, minima, "previous row's value" and "latest non-null value before
this row" compose this way
exactly. Keys below the threshold keep one segment, and when no key is hot the
plan is a single window with no extra join. The hot-key table holds at most
``rows / hot_key_rows`` keys; it is broadcast only after its size is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.session import fresh_dir

SEGMENT = "_segment"
WHOLE = -1  # the segment of every row of an ordinary key
MOST_SEGMENTS = 1 << 14  # of one key; segments of a key with more rows than these hold grow instead


@dataclass(frozen=True)
class ScanSettings:
    """How running scans split hot keys.

    hot_key_rows: keys with more rows than this are split into segments.
    segment_rows: target rows per segment of a split key.
    max_broadcast_segments: most segments whose cuts and summaries are broadcast;
        beyond it they are joined by a shuffle instead.
    """

    hot_key_rows: int = 1 << 20
    segment_rows: int = 1 << 18
    max_broadcast_segments: int = 1_000_000


DEFAULT_SETTINGS = ScanSettings()


@dataclass(frozen=True)
class Segmented:
    """Rows with their segment column and the columns that partition the scan.

    ``small`` says that the segments of hot keys are few enough to broadcast a row for each.
    """

    df: DataFrame
    keys: tuple[str, ...]
    split: bool
    small: bool = False

    @property
    def part(self) -> list[str]:
        return [*self.keys, SEGMENT] if self.split else list(self.keys)


def hot_key_table(
    df: DataFrame, keys: list[str] | tuple[str, ...], settings: ScanSettings | None = None
) -> DataFrame | None:
    """Keys with more than ``hot_key_rows`` rows, with ``_pieces``, the segments to cut each into.

    Returns None when no key is hot. The table is written once and read back. It is
    broadcast-hinted only when its counted segments are within ``max_broadcast_segments``.
    """
    settings = settings or DEFAULT_SETTINGS
    pieces = F.ceil(F.col("_n") / F.lit(settings.segment_rows))
    hot = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(settings.hot_key_rows))
        .select(*keys, F.least(F.greatest(pieces, F.lit(2)), F.lit(MOST_SEGMENTS)).cast("int").alias("_pieces"))
    )
    hot = written(hot, "hot-keys")
    segments = hot.agg(F.sum("_pieces")).first()[0]
    if segments is None:
        return None
    return F.broadcast(hot) if segments <= settings.max_broadcast_segments else hot


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cuts(df: DataFrame, hot: DataFrame, keys: tuple[str, ...], order: str, most: int) -> DataFrame:
    """Per hot key, ``_cuts``: the last ``order`` value of every segment but the final one.

    Quantiles come from mergeable sketches, so a hot key's rows are never gathered. They
    are written once: every later step must see the same cuts.
    """
    shares = ", ".join(f"{i / most!r}D" for i in range(1, most))
    quantiles = F.expr(f"percentile_approx(`{order}`, array({shares}), {max(10_000, 8 * most)})")
    found = df.select(*keys, order).join(hot, list(keys)).groupBy(*keys, "_pieces").agg(quantiles.alias("_all"))
    own = F.transform(
        F.sequence(F.lit(1), F.col("_pieces") - 1),
        lambda i: F.element_at("_all", F.round(i * most / F.col("_pieces")).cast("int")),
    )
    return written(found.select(*keys, own.alias("_cuts")), "cuts")


def _cuts_below(value: Column, most: int) -> Column:
    """How many of the sorted ``_cuts`` lie below a value, by binary search."""
    steps = [1 << k for k in reversed(range(most.bit_length()))]
    further = lambda at, step: F.when(F.try_element_at("_cuts", at + step) < value, at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)


def segment_hot_keys(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    order: str,
    settings: ScanSettings | None = None,
    counted: DataFrame | None = None,
) -> Segmented:
    """Add ``_segment``: -1 for ordinary keys; 0, 1, ... along ``order`` for hot keys.

    ``order`` must be numeric and unique within a key; segments then hold about
    ``segment_rows`` rows and at most twice as many. Keys are counted over ``counted`` if
    given: a cheaper table with the same rows but for a few that sort before them, which
    join the first segment.
    """
    settings = settings or DEFAULT_SETTINGS
    keys = tuple(keys)
    counted = df if counted is None else counted
    hot = hot_key_table(counted, keys, settings)
    if hot is None:
        return Segmented(df.withColumn(SEGMENT, F.lit(WHOLE)), keys, False)
    most, segments = hot.agg(F.max("_pieces"), F.sum("_pieces")).first()
    small = segments <= settings.max_broadcast_segments
    cuts = _cuts(counted, hot, keys, order, most)
    segment = F.when(F.col("_cuts").isNull(), F.lit(WHOLE)).otherwise(_cuts_below(F.col(order), most))
    joined = df.join(F.broadcast(cuts) if small else cuts, list(keys), "left")
    return Segmented(joined.withColumn(SEGMENT, segment).drop("_cuts"), keys, True, small)


@dataclass(frozen=True)
class Agg:
    """One running aggregate: sum, max, min (up to this row); prev (previous row's value);
    last (latest non-null value before this row); max_before (largest value before this row)."""

    kind: str
    name: str
    value: Column | None = None


def running_sum(name: str, value: Column) -> Agg:
    return Agg("sum", name, value)


def running_max(name: str, value: Column) -> Agg:
    return Agg("max", name, value)


def running_min(name: str, value: Column) -> Agg:
    return Agg("min", name, value)


def previous(name: str, value: Column) -> Agg:
    return Agg("prev", name, value)


def max_before(name: str, value: Column) -> Agg:
    """The largest ``value`` on an earlier row of the key (null for the key's first row)."""
    return Agg("max_before", name, value)


def last_before(name: str, value: Column) -> Agg:
    """The latest non-null ``value`` on an earlier row of the key (null if none)."""
    return Agg("last", name, value)


def _local(agg: Agg, frame, ordered) -> Column:
    if agg.kind == "sum":
        return F.sum(agg.value).over(frame)
    if agg.kind == "max":
        return F.max(agg.value).over(frame)
    if agg.kind == "min":
        return F.min(agg.value).over(frame)
    if agg.kind == "prev":
        return F.lag(agg.value, 1).over(ordered)
    if agg.kind == "last":
        earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(agg.value, ignorenulls=True).over(earlier)
    if agg.kind == "max_before":
        return F.max(agg.value).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    raise ValueError(f"unknown running aggregate {agg.kind!r}")


def running(seg: Segmented, order: list[str], aggs: list[Agg]) -> DataFrame:
    """Append one column per aggregate, each over the key's rows up to this row."""
    part = seg.part
    ordered = Window.partitionBy(*part).orderBy(*order)
    frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if not seg.split:
        return seg.df.select("*", *[_local(a, frame, ordered).alias(a.name) for a in aggs])

    # Level 2: per-segment summaries and their exclusive prefix within the key.
    order_key = F.struct(*order)
    summary_cols = []
    for a in aggs:
        if a.kind == "sum":
            summary_cols.append(F.sum(a.value).alias(f"_s_{a.name}"))
        elif a.kind in ("max", "max_before"):
            summary_cols.append(F.max(a.value).alias(f"_s_{a.name}"))
        elif a.kind == "min":
            summary_cols.append(F.min(a.value).alias(f"_s_{a.name}"))
        elif a.kind == "last":
            present = F.when(a.value.isNotNull(), order_key)
            summary_cols.append(F.max_by(a.value, present).alias(f"_s_{a.name}"))
        else:
            summary_cols.append(F.max_by(a.value, order_key).alias(f"_s_{a.name}"))
    # Ordinary keys have no earlier segment. They are left out by an aggregate, which
    # isn't pushed below the rows' shuffles, so both uses of the rows share those.
    split = F.max(F.when(F.col(SEGMENT) != WHOLE, F.col(order[0]))).alias("_split")
    summary = seg.df.groupBy(*part).agg(*summary_cols, split).where(F.col("_split").isNotNull())
    by_segment = Window.partitionBy(*seg.keys).orderBy(SEGMENT)
    before = by_segment.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = []
    for a in aggs:
        s = F.col(f"_s_{a.name}")
        if a.kind == "sum":
            p = F.sum(s).over(before)
        elif a.kind in ("max", "max_before"):
            p = F.max(s).over(before)
        elif a.kind == "min":
            p = F.min(s).over(before)
        elif a.kind == "last":
            p = F.last(s, ignorenulls=True).over(before)
        else:
            p = F.lag(s, 1).over(by_segment)
        prefix_cols.append(p.alias(f"_p_{a.name}"))
    prefix = summary.select(*part, *prefix_cols)
    # Too large to broadcast, it is hashed on the full (key, segment) list, so the rows
    # are never re-shuffled by the key alone.
    prefix = F.broadcast(prefix) if seg.small else prefix.repartition(*part)

    # Level 1: the window within each segment, sharing the join's partitioning.
    joined = seg.df.join(prefix, part, "left")
    local = joined.select(
        "*",
        F.row_number().over(ordered).alias("_rn"),
        *[_local(a, frame, ordered).alias(f"_l_{a.name}") for a in aggs],
    )
    finals = []
    for a in aggs:
        p, loc = F.col(f"_p_{a.name}"), F.col(f"_l_{a.name}")
        if a.kind == "sum":
            # A null prefix means no earlier segment; a null local sum means only nulls so far.
            v = F.when(p.isNull(), loc).when(loc.isNull(), p).otherwise(p + loc)
        elif a.kind in ("max", "max_before"):
            v = F.greatest(p, loc)
        elif a.kind == "min":
            v = F.least(p, loc)
        elif a.kind == "last":
            v = F.coalesce(loc, p)
        else:
            v = F.when(F.col("_rn") == 1, p).otherwise(loc)
        finals.append(v.alias(a.name))
    helpers = ["_rn", *[f"_p_{a.name}" for a in aggs], *[f"_l_{a.name}" for a in aggs]]
    return local.select("*", *finals).drop(*helpers)


def first_delivery(
    df: DataFrame,
    group: list[str] | tuple[str, ...] = ("user_id", "order_id"),
    order: str = "seq",
    name: str = "accepted",
    part: list[str] | None = None,
) -> DataFrame:
    """Flag the row with the smallest ``order`` of each group (the first delivery).

    When ``part`` (the partitioning a later window needs) is a subset of the
    group, the rows are partitioned by ``part`` once and ranked within each
    group there: one shuffle serves both the flag and the later window.

    Otherwise (a hot key split into segments) the first rows come from a
    map-side combined ``min`` per group, so a group of copies holding many rows
    costs one partial aggregate, not one task, and the flag is joined back on
    the group plus ``order``, a key unique per row that cannot skew. Both sides
    are partitioned by ``part`` first so the later window needs no further
    shuffle of the rows.
    """
    group = list(group)
    if part and set(part) <= set(group):
        # The rows are partitioned by a subset of the group, so every group is
        # inside one partition: rank within it, no aggregate or join needed.
        ranked = Window.partitionBy(*group).orderBy(order)
        return df.repartition(*part).withColumn(name, F.row_number().over(ranked) == 1)
    extra = [c for c in (part or []) if c not in group and c != order]
    firsts = df.groupBy(*group).agg(
        F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in extra]
    ).withColumn(name, F.lit(True))
    rows = df
    if part:
        rows = rows.repartition(*part)
        firsts = firsts.repartition(*part)
    keys = [*(part or []), *[c for c in group if c not in (part or [])], order]
    keys = list(dict.fromkeys(keys))
    return rows.join(firsts, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
