"""Connected components of a graph by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Map each vertex of ``edges`` (a, b) to the smallest vertex that it can reach.

    Returns (id, component) for every vertex except the smallest of each
    component, which maps to itself and has no row.  Self-loops, repeated edges
    and nulls are ignored.

    Every round points vertices at the least neighbour they know, first their
    larger neighbours, then their smaller ones, so trees of pointers flatten in
    a number of rounds that grows with the logarithm of the longest path.
    Minima are combined before the shuffle and joined back, so that a vertex
    with very many neighbours is spread over tasks.
    """
    tree = stored(_directed(edges.select("a", "b")))
    seen = _state(tree)
    while seen[0]:
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tree = _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        tree = stored(tree)
        least = tree.groupBy("a").agg(F.min("b").alias("least"))
        down = tree.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        tree = stored(_directed(down.select("e.a", "e.b")))
        now = _state(tree)
        if now == seen:
            break
        seen = now
    return tree.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger vertex to its smaller one."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
