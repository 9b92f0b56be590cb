"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Each node of ``pairs`` (node, other) with the smallest of its others and itself."""
    return pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b), the component being its smallest node.

    Alternates two steps until the edges stay the same: link each node's larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    smallest neighbour is found by an aggregate and joined back, so that a node with
    very many edges is not gathered in one task. Each round is written to the
    checkpoint folder. Self-loops and nulls are ignored, but keep no node.
    """
    down = (
        edges.filter("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            both.join(_towards_smallest(both), "node")
            .filter("other > node")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
            .distinct()
        )
        joined = large.join(_towards_smallest(large), "node")
        down = (
            joined.select(F.col("other").alias("node"), F.col("root").alias("other"))
            .unionByName(joined.select("node", F.col("root").alias("other")))
            .filter("node <> other")
            .distinct()
            .checkpoint()
        )
        now = down.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = down.select(F.col("other").alias("node")).distinct()
    return down.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
