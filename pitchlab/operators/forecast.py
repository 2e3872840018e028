"""Forecasts of tennis matches from what was known before they were played."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.operators.models import fit
from pitchlab.session import stage

# What is compared between two players, each from their own data or record.
COMPARED = ("rank", "points", "age", "height", "seed", "experience", "form", "surface_form")


def training_cutoff(matches: DataFrame, share: float = 0.7) -> int | None:
    """The first ``tourney_date`` by which ``share`` of the matches were played."""
    days = matches.groupBy("tourney_date").count().orderBy("tourney_date").collect()
    total, seen = sum(d["count"] for d in days), 0
    for day in days:
        seen += day["count"]
        if seen >= share * total:
            return day.tourney_date
    return None


def _records(matches: DataFrame, by: list[str]) -> DataFrame:
    """Wins and matches of each player before each day on which they play.

    Results are added up per player and day first, so a window holds one row
    per day of a player's career.
    """
    sides = F.array(*[F.struct(F.col(f"{side}_id").alias("player"), F.lit(int(side == "winner")).alias("won"))
                      for side in ("winner", "loser")])
    days = matches.select("tourney_date", *by, F.inline(sides)).groupBy("player", *by, "tourney_date").agg(
        F.sum("won").alias("won"), F.count(F.lit(1)).alias("played"))
    before = Window.partitionBy("player", *by).orderBy("tourney_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("player", *by, "tourney_date", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("won", "played")])


def _log_odds(won: Column, played: Column) -> Column:
    return F.log((won + 2.0) / (played - won + 2.0))


def match_features(matches: DataFrame) -> DataFrame:
    """One row per match: ``player_1`` (the smaller id) and ``player_2``, ``player_1_won``,
    and by how much they differ in each of ``COMPARED``.

    Records count only matches with an earlier ``tourney_date``; score, minutes
    and serve statistics are never read. What is missing counts as an ordinary
    value, so no match drops out.
    """
    matches = matches.select(
        "match_id", "tourney_date", F.coalesce("surface", F.lit("")).alias("surface"), "winner_id", "loser_id",
        *[f"{side}_{c}" for side in ("winner", "loser") for c in ("rank", "rank_points", "age", "ht", "seed")])
    first_won = F.col("winner_id") <= F.col("loser_id")

    def of(player: int, name: str) -> Column:
        won = first_won if player == 1 else ~first_won
        return F.when(won, F.col(f"winner_{name}")).otherwise(F.col(f"loser_{name}"))

    own = {"rank": ("rank", lambda c: -F.log(F.coalesce(c, F.lit(1000)) + 10.0)),
           "points": ("rank_points", lambda c: F.log(F.coalesce(c, F.lit(0)) + 10.0)),
           "age": ("age", lambda c: -F.abs(F.coalesce(c, F.lit(26.0)) - 26.0)),
           "height": ("ht", lambda c: F.coalesce(c, F.lit(185)) / 10.0),
           "seed": ("seed", lambda c: 1.0 / F.coalesce(c, F.lit(64)))}
    rows = matches.select(
        "match_id", "tourney_date", "surface", of(1, "id").alias("player_1"), of(2, "id").alias("player_2"),
        first_won.alias("player_1_won"),
        *[(value(of(1, c)) - value(of(2, c))).alias(name) for name, (c, value) in own.items()])
    total, on_surface = stage(_records(matches, []), "records"), stage(_records(matches, ["surface"]), "records")
    for k in (1, 2):
        rows = rows.join(total.select(
            F.col("player").alias(f"player_{k}"), "tourney_date", F.log1p("played").alias(f"experience_{k}"),
            _log_odds(F.col("won"), F.col("played")).alias(f"form_{k}")), [f"player_{k}", "tourney_date"])
        rows = rows.join(on_surface.select(
            F.col("player").alias(f"player_{k}"), "surface", "tourney_date",
            _log_odds(F.col("won"), F.col("played")).alias(f"surface_form_{k}")),
            [f"player_{k}", "surface", "tourney_date"])
    return rows.select("match_id", "tourney_date", "player_1", "player_2", "player_1_won", *own, *[
        (F.col(f"{c}_1") - F.col(f"{c}_2")).alias(c) for c in COMPARED if c not in own])


def forecast(matches: DataFrame, share: float = 0.7) -> DataFrame:
    """``match_id``, ``player_1``, ``player_2``, ``player_1_won`` and ``probability`` (that
    ``player_1`` wins) of all matches after the first ``share`` of them, from a model
    of those.

    ``matches`` has one row per match. The model has no intercept and sees only
    differences, so it doesn't matter who stands first.
    """
    rows = stage(match_features(matches).withColumn("label", F.col("player_1_won").cast("int")), "match_features")
    columns = ["match_id", "player_1", "player_2", "player_1_won"]
    cutoff = training_cutoff(rows, share)
    if cutoff is None:
        return rows.select(*columns, F.lit(0.5).alias("probability"))
    model = fit(LogisticRegression(fitIntercept=False, regParam=0.001, maxIter=50),
                rows.where(F.col("tourney_date") <= cutoff), COMPARED)
    chance = vector_to_array("probability")[1]
    return model.transform(rows.where(F.col("tourney_date") > cutoff)).select(
        *columns, F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9)).alias("probability"))
