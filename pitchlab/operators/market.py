"""Market values of players from what they are and can do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.operators import models
from pitchlab.session import stage

FOLDS = 5


def fold(key: str, folds: int = FOLDS) -> Column:
    """A repeatable fold of all rows that share ``key``."""
    return F.pmod(F.xxhash64(key, F.lit(41)), F.lit(folds)).cast("int")


def cross_fitted_values(players: DataFrame, inputs: list[str], seed: int = 1) -> DataFrame:
    """``player_id``, ``value_eur``, ``estimate`` and ``gap`` for every row of ``players``.

    The players are dealt to folds, and each fold is estimated by a forest that
    learned from the priced rows (``value_eur`` above 0) of the others, so nobody's
    own price reaches their estimate. Missing ``inputs`` count as 0. Where no
    other fold has a price, the estimate is 0.
    """
    rows = stage(players.select("player_id", "value_eur", fold("player_id").alias("fold"), *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs]), "priced_players")
    priced = rows.where(F.col("value_eur") > 0)
    prices = {r.fold: r["count"] for r in priced.groupBy("fold").count().collect()}
    fits = {k: None for k in range(FOLDS)}
    for k in fits:
        if sum(prices.values()) > prices.get(k, 0):
            fits[k] = models.fit(models.regressor("forest", seed, "value_eur"), priced.where(F.col("fold") != k),
                                 inputs, "value_eur")
    estimated = None
    for k, model in fits.items():
        own = rows.where(F.col("fold") == k)
        part = own.withColumn("prediction", F.lit(0.0)) if model is None else model.transform(own)
        part = part.select("player_id", "value_eur", F.col("prediction").alias("estimate"))
        estimated = part if estimated is None else estimated.unionByName(part)
    return estimated.withColumn("gap", F.col("estimate") - F.col("value_eur"))
