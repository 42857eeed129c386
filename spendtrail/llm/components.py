"""Connected components of a link table, by alternating star contractions.

Each step replaces every node's links by links to the smallest node it sees, so
chains shorten quickly and a component ends as one star around its smallest
member. Steps are grouped minimums and joins on the node. The minimums are combined
before the shuffle and written before they are joined back: Spark cannot split a join
whose other side it has just grouped by the same key, so a node with very many links
would stay in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least-neighbours")
    return both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges = staged(edges, "links")
    least = staged(edges.groupBy("b").agg(F.min("a").alias("m")), "least-neighbours")
    moved = edges.join(least, "b").select(F.col("m"), F.col("a"))
    return (
        moved.select(F.col("m").alias("a"), F.col("a").alias("b"))
        .unionByName(least.select(F.col("m").alias("a"), "b"))
        .where("a <> b")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is not its component's smallest.

    ``component`` is the smallest node reachable. Links may point either way and
    repeat; a node linked to itself only, or a null end, yields no row.
    """
    edges = staged(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where("a <> b")
        .distinct(),
        "links",
    )
    state = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "links")
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        state = tuple(row)
