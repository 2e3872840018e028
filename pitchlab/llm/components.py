"""Connected components of a large graph with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.session import stage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``edges`` (columns ``u`` and ``v``, in either direction).

    Two steps alternate until nothing changes: every node passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones (large-star
    and small-star). The number of edges never grows, a busy node's edges are
    combined before they are shuffled, and the number of rounds grows with the
    logarithm of the longest chain. Each round is written down, so a lost
    executor repeats one round at most.
    """
    now = stage(edges.filter("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least_neighbour(both), "u").filter("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = large.join(_least_neighbour(large), "u").select(
            F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
                             F.struct(F.col("u"), F.col("least").alias("v")))))
        now = stage(small.filter("u != v").distinct(), "links")
