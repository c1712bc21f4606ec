"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.llm.storage import stored


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours ``v`` of every node ``u`` at the least node next to ``u``, or ``u``.

    ``edges`` has rows ``u, v``. With ``larger_only`` just the neighbours above
    ``u`` are moved, else all of them and ``u`` itself.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    if larger_only:
        least = least.select("u", F.least("u", "m").alias("m"))
        moved = edges.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
    return moved.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (rows ``u, v``, in any direction).

    A component is named by its least node. Large-star and small-star steps
    take turns until every edge points from a node straight to the least one;
    the number of rounds grows with the logarithm of the graph. Edges from a
    node to itself and null ends are ignored.
    """
    current, before = stored(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
        before = state
        both = current.union(current.select("v", "u"))
        current = stored(_to_least(_to_least(both, larger_only=True), larger_only=False), "edges")
