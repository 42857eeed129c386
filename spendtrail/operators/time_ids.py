"""Unique, time-ordered 64-bit ids from the arrival millisecond.

Layout (high to low bits): 41 bits of milliseconds since the id epoch
1480166465631 (2016-11-26 13:21:05.631 UTC), 5 bits of datacenter, 5 bits of
machine, 12 bits of sequence within the millisecond.

Rows are numbered ``i = 0, 1, ...`` in (ms, seq) order and get
``slot = i + max(ms_k * 4096 - k for k <= i)``; the id's millisecond is
``slot // 4096`` and its sequence ``slot % 4096``. A millisecond with more than
4,096 rows thus spills into the following milliseconds, and ids stay unique and
increasing. Ids depend only on the data, so a retried task yields the same ids.

The global numbering is computed without a single-task window over the rows:

* rows are counted per (ms, block of ``seq``), so a burst sharing one
  millisecond is split into bounded pieces;
* the piece table is scanned in time blocks of ``2**ms_block_bits``
  milliseconds and the block summaries get a prefix over a table of one row
  per block;
* inside one millisecond the values ``ms * 4096 - i`` decrease, so the running
  maximum only needs each piece's first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_EPOCH_MS = 1480166465631
TIME_BITS = 41
DATACENTER_SHIFT = 17
MACHINE_SHIFT = 12
TIMESTAMP_SHIFT = 22
SEQUENCE_SLOTS = 4096
MAX_WORKER = 31

SEQ_BLOCK = 1 << 16
MS_BLOCK_BITS = 20


def check_worker(datacenter: int, machine: int) -> None:
    for name, value in (("datacenter", datacenter), ("machine", machine)):
        if not 0 <= value <= MAX_WORKER:
            raise ValueError(f"{name} must be in 0-{MAX_WORKER}, got {value}")


def time_slots(rows: DataFrame, keys: list[str], seq_block: int = SEQ_BLOCK, ms_block_bits: int = MS_BLOCK_BITS) -> DataFrame:
    """Add ``slot`` to rows with ``ms`` and ``seq``, numbering separately within ``keys``.

    Pieces are (ms, seq block) groups with their row counts, ordered by (ms,
    block). One window per time block gives each piece its start within the
    block and the running maximum of ``ms * 4096 - start``; later pieces of a
    millisecond have smaller values, so pieces can stand in for milliseconds.
    Block summaries then get a prefix over a table of one row per block, and
    each row adds its rank inside its piece.
    """
    k = list(keys)
    blocked = rows.withColumn("_sb", F.floor(F.col("seq") / F.lit(seq_block)).cast("bigint"))
    pieces = blocked.groupBy(*k, "ms", "_sb").agg(F.count(F.lit(1)).alias("_c"))
    pieces = pieces.withColumn("_tb", F.shiftright(F.col("ms"), ms_block_bits))

    in_block = Window.partitionBy(*k, "_tb").orderBy("ms", "_sb")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_start = F.coalesce(F.sum("_c").over(before), F.lit(0))
    pieces = pieces.withColumn("_lstart", local_start)
    pieces = pieces.withColumn("_lval", F.col("ms") * F.lit(SEQUENCE_SLOTS) - F.col("_lstart"))
    pieces = pieces.withColumn("_lmax", F.max("_lval").over(upto))

    # One row per time block: a small table, so an ordered window over it is cheap.
    blocks = pieces.groupBy(*k, "_tb").agg(F.sum("_c").alias("_bcount"), F.max("_lval").alias("_bmax"))
    across = Window.partitionBy(*k).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_boff", F.coalesce(F.sum("_bcount").over(across), F.lit(0)))
    blocks = blocks.withColumn("_bprev_max", F.max(F.col("_bmax") - F.col("_boff")).over(across))

    offsets = pieces.join(blocks.select(*k, "_tb", "_boff", "_bprev_max"), [*k, "_tb"]).select(
        *k,
        "ms",
        "_sb",
        (F.col("_boff") + F.col("_lstart")).alias("_start"),
        F.greatest(F.col("_bprev_max"), F.col("_lmax") - F.col("_boff")).alias("_runmax"),
    )
    within = Window.partitionBy(*k, "ms", "_sb").orderBy("seq")
    out = blocked.join(offsets, [*k, "ms", "_sb"]).withColumn(
        "_i", F.col("_start") + F.row_number().over(within) - F.lit(1)
    )
    return out.withColumn("slot", F.col("_i") + F.col("_runmax")).drop("_sb", "_start", "_runmax", "_i")


def _id_from_slot(datacenter, machine) -> F.Column:
    # Whole numbers only: a division would round slots of later decades.
    slot = F.col("slot").cast("bigint")
    id_ms = F.shiftright(slot, SEQUENCE_SLOTS.bit_length() - 1)
    sequence = slot.bitwiseAND(F.lit(SEQUENCE_SLOTS - 1).cast("bigint"))
    elapsed = id_ms - F.lit(ID_EPOCH_MS)
    ident = (
        F.shiftleft(elapsed, TIMESTAMP_SHIFT)
        .bitwiseOR(F.shiftleft(datacenter.cast("bigint"), DATACENTER_SHIFT))
        .bitwiseOR(F.shiftleft(machine.cast("bigint"), MACHINE_SHIFT))
        .bitwiseOR(sequence)
    )
    too_early = F.col("ms") < F.lit(ID_EPOCH_MS)
    too_late = elapsed >= F.lit(1 << TIME_BITS)
    return (
        F.when(too_early, F.raise_error(F.lit("arrival time precedes the id epoch")))
        .when(too_late, F.raise_error(F.lit("arrival time exceeds the 41-bit id range")))
        .otherwise(ident)
    )


def arrival_ms(ts: str = "ingest_ts") -> F.Column:
    """Whole epoch milliseconds, truncated."""
    return F.unix_millis(F.col(ts))


def assign_time_ids(events: DataFrame, datacenter: int = 1, machine: int = 2, ts: str = "ingest_ts") -> DataFrame:
    """(seq, time_id) for every delivery, one numbering for all rows."""
    check_worker(datacenter, machine)
    rows = events.select("seq", arrival_ms(ts).alias("ms"))
    slotted = time_slots(rows, [])
    return slotted.select("seq", _id_from_slot(F.lit(datacenter), F.lit(machine)).alias("time_id"))


ASSIGN_TIME_IDS_SQL = """
WITH r AS (SELECT seq, epoch_us(ingest_ts) // 1000 AS ms FROM purchase_events),
n AS (SELECT seq, ms, ROW_NUMBER() OVER (ORDER BY ms, seq) - 1 AS i FROM r),
s AS (SELECT seq, i + MAX(ms * 4096 - i) OVER (ORDER BY ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS slot FROM n)
SELECT seq, (((slot // 4096) - 1480166465631) << 22) | (1 << 17) | (2 << 12) | (slot % 4096) AS time_id FROM s
"""


def stamp_by_feed(
    events: DataFrame, workers: DataFrame, ts: str = "ingest_ts", broadcast_workers: bool = False
) -> DataFrame:
    """(seq, feed, time_id): each feed numbered separately with its own worker numbers.

    ``workers`` has one row per feed; pass ``broadcast_workers`` once its size
    has been checked. A feed without a worker row gets a null id.
    """
    rows = events.select("seq", "feed", arrival_ms(ts).alias("ms"))
    slotted = time_slots(rows, ["feed"])
    staff = workers.select("feed", "datacenter_id", "machine_id")
    staffed = slotted.join(F.broadcast(staff) if broadcast_workers else staff, "feed", "left")
    ident = F.when(
        F.col("datacenter_id").isNotNull(), _id_from_slot(F.col("datacenter_id"), F.col("machine_id"))
    )
    return staffed.select("seq", "feed", ident.alias("time_id"))


STAMP_BY_FEED_SQL = """
WITH r AS (SELECT seq, feed, epoch_us(ingest_ts) // 1000 AS ms FROM purchase_events),
n AS (SELECT seq, feed, ms, ROW_NUMBER() OVER (PARTITION BY feed ORDER BY ms, seq) - 1 AS i FROM r),
s AS (SELECT seq, feed, i + MAX(ms * 4096 - i) OVER (PARTITION BY feed ORDER BY ms, seq
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS slot FROM n)
SELECT s.seq, s.feed,
       CASE WHEN w.feed IS NULL THEN NULL ELSE
         (((slot // 4096) - 1480166465631) << 22) | (CAST(w.datacenter_id AS BIGINT) << 17)
         | (CAST(w.machine_id AS BIGINT) << 12) | (slot % 4096) END AS time_id
FROM s LEFT JOIN feed_workers w ON s.feed = w.feed
"""
