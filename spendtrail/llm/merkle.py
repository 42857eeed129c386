"""Merkle proofs for every row of a dataset, built part by part.

A part's leaves (a source's documents, say) are hashed in order: every ``FANOUT`` consecutive
nodes become one parent, level by level, until one node remains. The parts' last nodes are
hashed likewise into the dataset's root.

Leaves are cut into aligned blocks of ``FANOUT ** block_levels``. A task hashes one block to its
root. The levels above come from a butterfly exchange over the blocks: in each round, the blocks
at the same place in neighbouring groups swap their groups' roots and all hash the parent. After
as many rounds as the tree has levels, every block holds the siblings on its way to the top, and
no second pass hands proofs down. A round shuffles one small row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.llm.staging import staged

FANOUT = 3
BLOCK_LEVELS = 7

# One level of a proof: the siblings' digests before and after the node, each joined.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values, each as ``length:value`` with its length in bytes; null is ``-``."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf has under the siblings of its proof."""
    return F.aggregate(
        proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256)
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf's level up."""
    siblings = F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def dataset_proofs(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every row of ``leaves`` (``part``, ``key``, ``leaf``) against the dataset's root.

    ``leaf`` is the row's digest in lower-case hexadecimal. A part's leaves are ordered by ``key``,
    null first, and rows with one key by their digests; parts are ordered by name, null first.
    Returns all columns of ``leaves`` and ``subroot`` (the part's root), ``root`` and ``proof``, the
    siblings level by level from the leaf to the dataset's root. A lone leaf is its part's root.
    An empty table gives no rows.
    """
    own = [c for c in leaves.columns if c not in ("part", "key", "leaf")]
    # A null part gets a name of its own, so that it joins like the others.
    named = leaves.select(
        F.concat(F.when(F.col("part").isNull(), F.lit("")).otherwise(F.lit("=")), F.coalesce("part", F.lit(""))).alias("_tree"),
        F.struct("part", "key", *own).alias("_row"),
        "key",
        "leaf",
    )
    size = FANOUT**block_levels
    rows = _number(named, "_tree", ["key", "leaf"], size)
    tops = _block_tops(rows, size)
    parts = staged(tops.where("block = 0").select("tree", "top"), "part-roots")
    all_parts = parts.select(
        F.lit("").alias("_tree"), F.struct(F.col("tree").alias("part")).alias("_row"), "tree", F.col("top").alias("leaf")
    )
    part_rows = _number(all_parts, "_tree", ["tree"], size)
    dataset = _block_tops(part_rows, size).withColumn("root", F.col("top"))
    over_parts = _prove(part_rows, dataset, size).select(F.col("row.part").alias("tree"), "root", F.col("proof").alias("_over"))
    tops = tops.join(over_parts, "tree").withColumn("above", F.concat("above", "_over"))
    proofs = _prove(rows, tops, size).select("row.*", "leaf", F.col("top").alias("subroot"), "root", "proof")
    return proofs.select(*leaves.columns, "subroot", "root", "proof")


def _number(leaves: DataFrame, tree: str, order: list[str], size: int) -> DataFrame:
    """Give each leaf its ``place`` in its tree, from 0, its block of ``size`` and the tree's number of ``leaves``.

    The rows are range-partitioned and sorted, so a large tree lies across many tasks. A place is
    the row's number in its task's share of the tree, after the shares before it.
    """
    ordered = leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = staged(
        ordered.select(
            F.col(tree).alias("tree"),
            F.col("_row").alias("row"),
            "leaf",
            F.spark_partition_id().alias("share"),
            F.monotonically_increasing_id().alias("_id"),
        ),
        "ordered-leaves",
    )
    shares = rows.groupBy("tree", "share").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select(
        "tree",
        "share",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("leaves"),
    )
    place = F.col("_id") + F.col("_shift")
    return rows.join(staged(offsets, "shares"), ["tree", "share"]).select(
        "tree", F.floor(place / size).alias("block"), place.alias("place"), "leaves", "leaf", "row"
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(block: pa.Table, size: int) -> list[list[str]]:
    """A sorted block's nodes, level by level. A tree's only block ends at its last node, others at full height."""
    levels = [block["leaf"].to_pylist()]
    alone = block["leaves"][0].as_py() <= size
    while len(levels[-1]) > 1 or (not alone and FANOUT ** (len(levels) - 1) < size):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _block_tops(rows: DataFrame, size: int) -> DataFrame:
    """``tree, block, top, above``: each block's proof above itself and the tree's root."""

    def root(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "tree": block["tree"][:1],
                "block": block["block"][:1],
                "leaves": block["leaves"][:1],
                "top": pa.array(_levels(block.sort_by("place"), size)[-1]),
            }
        )

    leaves = rows.select("tree", "block", "place", "leaves", "leaf").groupBy("tree", "block")
    blocks = staged(leaves.applyInArrow(root, "tree string, block bigint, leaves bigint, top string"), "block-roots")
    count = F.ceil(F.col("leaves") / size)
    state = blocks.select("tree", "block", count.alias("blocks"), "top", F.array().cast(PROOF).alias("above"))
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        state = staged(_exchange(state, width), "exchange")
        width *= FANOUT
    return state.select("tree", "block", "top", "above")


def _exchange(state: DataFrame, width: int) -> DataFrame:
    """One round: blocks of neighbouring groups of ``width`` blocks swap roots and hash the parent.

    Partners have the same place in their groups. A tree's last group may be smaller; its blocks
    then also serve the places that it lacks. A tree with one group is finished and stays.
    """
    group, place = F.floor(F.col("block") / width), F.col("block") % width
    size = F.least(F.lit(width), F.col("blocks") - group * width)
    sent = state.select(
        "*", group.alias("_group"), place.alias("_home"), F.explode(F.sequence(place, F.lit(width - 1), size)).alias("_place")
    )
    swapped = sent.groupBy("tree", F.floor(F.col("_group") / FANOUT).alias("_parent"), "_place", "blocks").agg(
        F.array_sort(F.collect_list(F.struct("_group", "top"))).alias("_nodes"),
        F.collect_list(F.when(F.col("_home") == F.col("_place"), F.struct("block", "_group", "above"))).alias("_members"),
    )
    member = swapped.select("tree", "blocks", "_nodes", F.explode("_members").alias("_member"))

    def joined(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda node: node["top"]), "")

    mine = F.col("_member._group")
    level = F.struct(
        joined(F.filter("_nodes", lambda node: node["_group"] < mine)).alias("before"),
        joined(F.filter("_nodes", lambda node: node["_group"] > mine)).alias("after"),
    )
    grows = F.col("blocks") > width
    return member.select(
        "tree",
        "_member.block",
        "blocks",
        F.when(grows, F.sha2(joined(F.col("_nodes")).cast("binary"), 256)).otherwise(F.col("_nodes")[0]["top"]).alias("top"),
        F.when(grows, F.concat("_member.above", F.array(level))).otherwise(F.col("_member.above")).alias("above"),
    )


def _prove(rows: DataFrame, tops: DataFrame, size: int) -> DataFrame:
    """Every leaf's ``row, leaf, top, root, proof``: its siblings in its block, then those above the block."""
    kind = rows.schema["row"].dataType.simpleString()

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = _levels(block, size)
        proofs = [above["above"][0].as_py()]
        for nodes in reversed(levels[:-1]):
            proofs = [[_siblings(nodes, i), *proofs[i // FANOUT]] for i in range(len(nodes))]
        own = {name: pa.array(above[name].to_pylist() * len(block)) for name in ("top", "root")}
        proof = pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return pa.table({"row": block["row"], "leaf": block["leaf"], **own, "proof": proof})

    return (
        rows.groupBy("tree", "block")
        .cogroup(tops.groupBy("tree", "block"))
        .applyInArrow(prove, f"row {kind}, leaf string, top string, root string, proof {PROOF}")
    )


def _siblings(nodes: list[str], i: int) -> dict[str, str]:
    first = i - i % FANOUT
    return {"before": "".join(nodes[first:i]), "after": "".join(nodes[i + 1 : first + FANOUT])}
