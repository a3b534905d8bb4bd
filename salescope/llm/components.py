"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first())


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node reachable from each node, as ``node, component``.

    Alternates two star steps until nothing changes: every edge is pointed at
    the smallest neighbour of its smaller end, then all smaller neighbours of a
    node are tied to the smallest of them. Each step is one aggregate and one
    join, the number of rounds grows with the logarithm of the longest chain,
    and each round is written to the shared folder. A hub with many neighbours
    costs one row per map task in the aggregate, and adaptive execution splits
    it in the join.

    Nodes are numbers. Edges with a null end and loops are ignored; nodes
    without an edge to another node do not appear. No edges give no rows.
    """
    edges = edges.select(
        F.greatest(left, right).alias("big"), F.least(left, right).alias("small")
    ).filter("big > small")
    edges = stored(edges.distinct(), "edges")
    seen = _fingerprint(edges)
    while seen[0]:
        nearest = (
            edges.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("lowest"))
            .unionByName(edges.groupBy(F.col("small").alias("node")).agg(F.min("small").alias("lowest")))
            .groupBy("node").agg(F.min("lowest").alias("lowest"))
        )
        outward = stored(
            edges.join(nearest, F.col("small") == F.col("node"))
            .select("big", F.col("lowest").alias("small")).distinct(),
            "edges",
        )
        lowest = outward.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("lowest"))
        inward = (
            outward.join(lowest, F.col("big") == F.col("node"))
            .filter("small > lowest").select(F.col("small").alias("big"), F.col("lowest").alias("small"))
            .unionByName(lowest.select(F.col("node").alias("big"), F.col("lowest").alias("small")))
        )
        edges = stored(inward.distinct(), "edges")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return (
        edges.select(F.col("big").alias("node"), F.col("small").alias("component"))
        .unionByName(edges.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct())
    )
