"""Strengths of players from who beat whom."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.functions.ranking import ranked
from pitchlab.session import stage


def strength_ratings(matches: DataFrame, prior: float = 1.0) -> DataFrame:
    """``player_id``, ``name``, ``wins``, ``losses`` and ``strength`` of every player.

    ``matches`` has ``winner_id``, ``winner_name``, ``loser_id`` and ``loser_name``, one
    row per match. A player of strength s beats one of strength t with chance
    s / (s + t); ``prior`` is the precision of a normal prior on the logarithms,
    which keeps unbeaten players finite and gives one solution.

    That is a logistic regression with a coefficient per player, so Spark fits
    it over all pairs of opponents, and only the coefficients (one number per
    player) pass through the driver.
    """
    sides = F.array(*[F.struct(F.col(f"{side}_id").alias("player_id"), F.col(f"{side}_name").alias("name"),
                               F.lit(side == "winner").alias("won")) for side in ("winner", "loser")])
    matches = matches.where("winner_id != loser_id")
    records = matches.select(F.inline(sides)).groupBy("player_id").agg(
        F.min("name").alias("name"), F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"))
    players = stage(ranked(records, [], [F.asc("player_id")], rank_col="place"), "rated_players")
    n = players.count()
    if not n:
        return players.select("player_id", "name", "wins", "losses", F.lit(1.0).alias("strength"))

    place = players.select("player_id", (F.col("place") - 1).cast("int").alias("place"))
    first = F.least("winner_id", "loser_id")
    pairs = matches.groupBy(first.alias("a"), F.greatest("winner_id", "loser_id").alias("b"),
                            (F.col("winner_id") == first).cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    for side in ("a", "b"):
        pairs = pairs.join(place.select(F.col("player_id").alias(side), F.col("place").alias(f"at_{side}")), side)
    against = F.udf(lambda a, b, sign: Vectors.sparse(n, {a: sign, b: -sign}), VectorUDT())
    # Each pair is seen from both sides, as the fit skips features that never vary.
    seen = pairs.withColumn("sign", F.explode(F.array(F.lit(1.0), F.lit(-1.0))))
    rows = stage(seen.select(
        against("at_a", "at_b", "sign").alias("features"), (F.col("weight") / 2).alias("weight"),
        F.when(F.col("sign") > 0, F.col("label")).otherwise(1 - F.col("label")).alias("label")), "opponents")
    total = rows.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, maxIter=1000,
                               tol=1e-15, regParam=prior / total).fit(rows)
    fitted = literal_rows(matches.sparkSession, [
        (i, float(x)) for i, x in enumerate(model.coefficients.toArray(), 1)], "place INT, log_strength DOUBLE")
    return players.join(fitted, "place").select(
        "player_id", "name", "wins", "losses", F.exp("log_strength").alias("strength"))
