"""How much each player's presence shifts the balance of expected goals."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.functions.ranking import ranked
from pitchlab.session import stage


def match_sides(events: DataFrame) -> DataFrame:
    """Per match of exactly two teams: the players ``home`` (smaller team id) and
    ``away``, and the ``balance`` of their expected goals. Copies of an event
    count once."""
    finite = F.abs("shot_xg") < float("inf")
    shots = F.array_sort(F.collect_set(F.when(finite, F.struct("event_id", "shot_xg"))))
    teams = events.groupBy("match_id", "team_id").agg(
        F.collect_set("player_id").alias("players"),
        F.aggregate(shots, F.lit(0.0), lambda total, shot: total + shot["shot_xg"]).alias("xg"))
    sides = teams.groupBy("match_id").agg(
        F.array_sort(F.collect_list(F.struct("team_id", "players", "xg"))).alias("sides")).where(F.size("sides") == 2)
    first, second = F.col("sides")[0], F.col("sides")[1]
    return sides.select("match_id", first["players"].alias("home"), second["players"].alias("away"),
                        (first["xg"] - second["xg"]).alias("balance"))


def player_impacts(events: DataFrame, prior: float = 10.0) -> DataFrame:
    """``player_id``, ``matches`` and ``impact`` of everyone on a side.

    The impacts are those whose sums over both sides come nearest to the balance
    of expected goals in all matches, with ``prior`` times their squares added.
    Spark fits this ridge regression over the matches; only the coefficients (one
    number per player) pass through the driver. Someone who has events for both
    teams of a match doesn't weigh in it.
    """
    spark = events.sparkSession
    matches = stage(match_sides(events), "match_sides")
    counts = matches.select(F.explode(F.array_union("home", "away")).alias("player_id")).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"))
    players = stage(ranked(counts, [], [F.asc("player_id")], rank_col="place"), "impact_players")
    n = players.count()
    # Each match is seen from both sides, as the fit skips features that never vary.
    seen = F.inline(F.array(*[F.struct(F.lit(sign).alias("sign"), (sign * F.col("balance")).alias("label"))
                              for sign in (1.0, -1.0)]))
    spread = matches.select(seen).agg(F.count(F.lit(1)).alias("n"), F.stddev("label").alias("label")).first()
    if not spread["label"] or not n:
        return players.select("player_id", "matches", F.lit(0.0).alias("impact"))

    own = F.transform(F.array_except("home", "away"), lambda p: F.struct(p.alias("player_id"), F.lit(1.0).alias("side")))
    other = F.transform(F.array_except("away", "home"), lambda p: F.struct(p.alias("player_id"), F.lit(-1.0).alias("side")))
    present = matches.select("match_id", "balance", F.inline(F.concat(own, other))).join(
        players.select("player_id", (F.col("place") - 1).cast("int").alias("at")), "player_id").groupBy(
        "match_id", "balance").agg(F.collect_list(F.struct("at", "side")).alias("present"))
    vector = F.udf(lambda present, sign: Vectors.sparse(n, {p["at"]: sign * p["side"] for p in present}), VectorUDT())
    rows = stage(present.select("present", seen).select(vector("present", "sign").alias("features"), "label"),
                 "impact_rows")
    # The fit divides its penalty by the spread of the labels and by half the rows.
    fit = LinearRegression(solver="l-bfgs", fitIntercept=False, standardization=False, maxIter=1000, tol=1e-15,
                           regParam=prior * spread["label"] / (spread["n"] / 2)).fit(rows)
    impacts = literal_rows(spark, [(i, float(x)) for i, x in enumerate(fit.coefficients.toArray(), 1)],
                           "place INT, impact DOUBLE")
    return players.join(impacts, "place").select("player_id", "matches", "impact")
