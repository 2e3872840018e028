"""The chance of a pass to arrive, from where and how it was played."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.ranking import ranked
from pitchlab.session import stage

FOLDS = 5
EDGE = 1e-6
HEIGHTS = ("Ground Pass", "Low Pass", "High Pass")


def _inputs() -> dict[str, Column]:
    """What the estimate may know of a pass; unknown places count as the centre spot."""
    def at(name: str, centre: float) -> Column:
        return F.when(F.abs(name) < float("inf"), F.col(name)).otherwise(centre)

    x, y, end_x, end_y = at("x", 60.0), at("y", 40.0), at("end_x", 60.0), at("end_y", 40.0)
    length = F.hypot(end_x - x, end_y - y)
    return {
        "length": length / 10, "length_root": F.sqrt(length), "length_square": length * length / 1000,
        "forward": (end_x - x) / 10, "start_x": x / 10, "end_at": end_x / 10,
        "start_wide": F.abs(y - 40) / 10, "end_wide": F.abs(end_y - 40) / 10,
        "goal_near": F.hypot(120 - end_x, 40 - end_y) / 10,
        "pressed": F.coalesce(F.col("under_pressure"), F.lit(False)).cast("double"),
        "minute_of_play": F.coalesce(F.col("minute"), F.lit(45)) / 45,
    } | {f"height_{i}": F.col("pass_height").eqNullSafe(F.lit(h)).cast("double") for i, h in enumerate(HEIGHTS)}


def pass_chances(events: DataFrame) -> DataFrame:
    """``event_id``, ``player_id``, ``arrived`` and ``chance`` of every pass.

    Copies of an event count once. The matches are dealt to folds, and each fold
    is estimated by a logistic regression over the others, so no pass is judged
    by a model that saw its match. With a single match, every chance is 0.5.
    """
    inputs = _inputs()
    passes = events.where(F.col("event_type") == "Pass").dropDuplicates(["event_id"]).select(
        "event_id", "match_id", "player_id", F.col("recipient_id").isNotNull().alias("arrived"),
        *[value.alias(name) for name, value in inputs.items()])
    passes = stage(passes, "passes_to_judge")
    # Numbered matches fill the folds evenly: with two matches or more, none is alone.
    matches = stage(ranked(passes.select("match_id").distinct(), [], [F.asc("match_id")], rank_col="no"),
                    "judged_matches")
    folds = min(FOLDS, matches.count())
    if folds < 2:
        return passes.select("event_id", "player_id", "arrived", F.lit(0.5).alias("chance"))
    rows = stage(VectorAssembler(inputCols=list(inputs), outputCol="features").transform(passes.join(
        matches.select("match_id", (F.col("no") % folds).alias("fold")), "match_id")).select(
        "event_id", "player_id", "arrived", "fold", "features", F.col("arrived").cast("double").alias("label")),
        "pass_features")
    judged = None
    for fold in range(folds):
        fit = LogisticRegression(regParam=1e-4, maxIter=100).fit(rows.where(F.col("fold") != fold))
        part = fit.transform(rows.where(F.col("fold") == fold)).select(
            "event_id", "player_id", "arrived", vector_to_array("probability").alias("both"))
        judged = part if judged is None else judged.unionByName(part)
    # A model that saw one outcome only knows no other label, or is certain.
    chance = F.when(F.size("both") > 1, F.col("both")[1]).otherwise(0.0)
    return judged.select("event_id", "player_id", "arrived",
                         F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), chance)).alias("chance"))


def passers(judged: DataFrame) -> DataFrame:
    """Per player: ``passes``, ``arrivals``, the ``expected`` ones and how many ``more`` arrived."""
    arrived = F.col("arrived").cast("bigint")
    return judged.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("passes"), F.sum(arrived).alias("arrivals"), F.sum("chance").alias("expected")
    ).withColumn("more", F.col("arrivals") - F.col("expected"))


def log_loss(judged: DataFrame) -> DataFrame:
    """Mean log loss of the chances (``log_loss``) over all ``passes``."""
    chance = F.when(F.col("arrived"), F.col("chance")).otherwise(1 - F.col("chance"))
    return judged.agg(F.count(F.lit(1)).alias("passes"), F.avg(-F.log(chance)).alias("log_loss"))
