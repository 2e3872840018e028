"""The best side that a group of players can field."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = ("GK", "LB", "CB", "CB", "RB", "CDM", "CM", "CM", "LW", "ST", "RW")

_SIDE = "nationality string, filled int, rating_sum bigint, line_up array<bigint>"


def _best_side(group: pd.DataFrame) -> tuple[int, int, list]:
    """Places filled, sum of ratings, and the player at each place.

    Players are taken one after the other; for every set of places, the best way
    to fill exactly these with the players so far is kept.
    """
    people = [(player, int(rows["rating"].iloc[0]), set(rows["code"]))
              for player, rows in group.dropna(subset=["code"]).groupby("player_id")]
    place_worth = len(PLACES) * max((abs(rating) for _, rating, _ in people), default=0) + 1
    sets = np.arange(1 << len(PLACES))
    best = np.where(sets == 0, 0, np.iinfo(np.int64).min // 2)
    taken = np.full((len(people), len(sets)), -1, np.int8)
    for i, (_, rating, codes) in enumerate(people):
        before = best.copy()
        for place, code in enumerate(PLACES):
            if code in codes:
                having = sets[sets >> place & 1 == 1]
                worth = before[having ^ (1 << place)] + place_worth + rating
                better = having[worth > best[having]]
                best[better] = before[better ^ (1 << place)] + place_worth + rating
                taken[i, better] = place
    left = int(best.argmax())
    line_up: list = [None] * len(PLACES)
    total = 0
    for i in range(len(people) - 1, -1, -1):
        place = int(taken[i, left])
        if place >= 0:
            line_up[place] = int(people[i][0])
            total += people[i][1]
            left ^= 1 << place
    return sum(p is not None for p in line_up), total, line_up


def national_sides(players: DataFrame) -> DataFrame:
    """Each nationality's strongest eleven (``filled``, ``rating_sum``, ``line_up``).

    A player may stand at any place whose code is in their ``player_positions``;
    filling a place counts more than any rating. Several rows of a player count as
    one, with the highest ``overall`` and all codes. A side has eleven places, so
    the eleven best for each code are enough to choose from, and a task sees at
    most that many of a nationality, however many players it has.
    """
    codes = F.transform(F.split("player_positions", ","), lambda code: F.trim(code))
    people = players.groupBy("nationality", "player_id").agg(
        F.coalesce(F.max("overall"), F.lit(0)).alias("rating"), F.flatten(F.collect_set(codes)).alias("codes"))
    known = F.array(*[F.lit(code) for code in dict.fromkeys(PLACES)])
    best_first = Window.partitionBy("nationality", "code").orderBy(F.desc("rating"), "player_id")
    choice = people.select("nationality", "player_id", "rating", F.explode_outer(
        F.array_intersect("codes", known)).alias("code")).withColumn(
        "place", F.row_number().over(best_first)).where(F.col("place") <= len(PLACES)).drop("place")

    def pick(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        filled, total, line_up = _best_side(group)
        return pd.DataFrame({"nationality": [key[0]], "filled": [filled], "rating_sum": [total],
                             "line_up": [line_up]})

    return choice.groupBy("nationality").applyInPandas(pick, _SIDE)
