"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.stored import stored


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges with ``m``, the smaller of u and its least neighbour v.

    Both sides are shuffled by u, whatever their size: a broadcast would pass every round's nodes through the driver.
    """
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return edges.join(least.hint("merge"), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component is the least node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, on the least node
    known (the two "star" steps), which turns each component into one star after a number of
    rounds that grows with the logarithm of its size.  A round is two aggregations and two joins;
    a node with very many neighbours is only ever aggregated, never gathered.  Self-loops and
    repeated edges change nothing; rows with a null end are ignored.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and u > v").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        small = _with_least_neighbour(large)
        edges = stored(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).where("u > v").distinct(), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
