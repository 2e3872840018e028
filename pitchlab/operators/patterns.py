"""Sequences of players that a team's possessions run through again and again."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.session import stage

_CHAINS_PER_TASK = 50_000
_PATTERNS_IN_MEMORY = 300_000


def _dealt(chains: DataFrame) -> DataFrame:
    """Chains over so many tasks that each has a bounded number of them. Their
    files are small, so a few tasks would read them all, but each chain makes
    many rows."""
    tasks = max(chains.sparkSession.sparkContext.defaultParallelism, math.ceil(chains.count() / _CHAINS_PER_TASK))
    return chains.repartition(tasks, "team_id", "players", "rest")


def chain_patterns(chains: DataFrame, least: int = 5, one_in: int = 2000) -> DataFrame:
    """``players`` and ``support`` of every frequent pattern of each ``team_id``.

    A pattern is an ordered list of two or more different players. A ``chain``
    supports it if it holds them in that order, whoever comes between. Patterns
    are kept with a support of at least ``least`` and of one in ``one_in`` of the
    team's chains.

    Patterns grow by one player per step. A chain that supports a pattern keeps
    only what follows the pattern's earliest end, which decides all longer ones.
    No pattern has more support than its beginning, so a step extends only the
    frequent ones, and the search ends when none is left.
    """
    equal = stage(chains.groupBy("team_id", "chain").agg(F.count(F.lit(1)).alias("times")), "equal_chains")
    needed = equal.groupBy("team_id").agg(
        F.greatest(F.lit(least), F.ceil(F.sum("times") / one_in)).alias("needed"))
    following = stage(equal.where(F.size("chain") > 0).join(needed, "team_id").select(
        "team_id", "needed", "times", F.array().cast("array<bigint>").alias("players"),
        F.col("chain").alias("rest")), "chains")
    found = []
    while True:
        longer = _dealt(following).withColumn(
            "next", F.explode(F.array_except("rest", "players"))).select(
            "team_id", "needed", "times", F.concat("players", F.array("next")).alias("players"),
            F.expr("slice(rest, array_position(rest, next) + 1, size(rest))").alias("rest"))
        frequent = stage(longer.groupBy("team_id", "players").agg(
            F.sum("times").alias("support"), F.first("needed").alias("needed")).where(
            "support >= needed").drop("needed"), "chain_patterns")
        found.append(frequent)
        n = frequent.count()
        if not n:
            break
        # Patterns take many times their file size in memory, so every task holds them only if they are few.
        kept = frequent.drop("support").hint("broadcast" if n <= _PATTERNS_IN_MEMORY else "merge")
        following = stage(longer.where(F.size("rest") > 0).join(kept, ["team_id", "players"], "left_semi"), "chains")
    # The first step found single players.
    patterns = found[1] if len(found) > 1 else found[0]
    for more in found[2:]:
        patterns = patterns.unionByName(more)
    return patterns
