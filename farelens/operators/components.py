"""Connected components of an edge table.

Edges are rewired towards the smallest node of their neighbourhood, first
from every node to its larger neighbours and then among its smaller ones.
The distance to the smallest node of a component shrinks geometrically, so the
number of rounds follows the logarithm of the longest chain; there is no round
limit.  Each round is a grouped minimum (combined map-side) and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import cut_lineage


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the smallest one it has."""
    both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.filter("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``: each node that has an edge, with the
    smallest node it can reach.  Edges with a NULL end or equal ends are ignored.
    """
    a, b = F.col(left), F.col(right)
    state = cut_lineage(edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    before = mark(state)
    while before[0]:
        state = cut_lineage(_hang_smaller(_hang_larger(state)))
        now = mark(state)
        if now == before:
            break
        before = now
    roots = state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
