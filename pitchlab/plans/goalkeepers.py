"""Goalkeeper clustering jobs: keeper points, a k sweep with silhouettes,
and the five-cluster fit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.operators import features as fx
from pitchlab.operators import metrics, models
from pitchlab.session import run_dir, stage
from pitchlab.sources import tables

K = 5
SEED = 1
SWEEP = range(2, 11)
POINT = fx.KEEPER_POINT


def goalkeeper_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Complete keeper rows with keeper score and overall-potential mean."""
    return fx.goalkeeper_scores(tables.players(spark, folder))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return stage(goalkeeper_scores(spark, folder).select("player_id", *POINT), "keeper_points", spark)


def cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every keeper row with its cluster among five k-means clusters."""
    points = _points(spark, folder)
    model = models.kmeans(points, POINT, k=K, seed=SEED)
    return models.kmeans_assign(model, points, POINT).select("player_id", *POINT, "cluster")


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Centres of the five-cluster fit."""
    points = _points(spark, folder)
    return models.kmeans_centers(spark, models.kmeans(points, POINT, k=K, seed=SEED), POINT)


def sweep(points: DataFrame, ks=SWEEP, seed: int = SEED, parallel: int = 8):
    """Fit k-means for each k and measure the silhouette of its assignment.

    Returns ``(k, silhouette, model)`` per k. The fits are independent Spark
    jobs, submitted from several threads so the cluster runs them at once
    instead of idling between the many small jobs each fit makes.
    """
    def one(k: int):
        model = models.kmeans(points, POINT, k=k, seed=seed)
        assigned = models.kmeans_assign(model, points, POINT)
        return k, metrics.silhouette(assigned, POINT, "cluster"), model

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(one, ks))


_SWEEP_SCHEMA = "k INT, silhouette DOUBLE"


def cluster_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the k-means clustering for each k from 2 to 10."""
    return literal_rows(spark, [(k, v) for k, v, _ in sweep(_points(spark, folder))],
                        _SWEEP_SCHEMA)


def goalkeeper_clustering(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sweep k from 2 to 10, then fit five clusters; report each cluster's
    size and centre. The sweep and every row's assignment are written under
    ``out``."""
    out = out or run_dir(spark, "goalkeeper_clustering")
    points = _points(spark, folder)
    swept = sweep(points)
    literal_rows(spark, [(k, v) for k, v, _ in swept], _SWEEP_SCHEMA).write.mode(
        "overwrite").parquet(f"{out}/sweep")
    # The sweep's own k = 5 fit is the final model (same points, k and seed).
    model = next(m for k, _, m in swept if k == K)
    assigned_path = f"{out}/assignments"
    models.kmeans_assign(model, points, POINT).write.mode("overwrite").parquet(assigned_path)
    sizes = metrics.cluster_sizes(spark.read.parquet(assigned_path)).withColumnRenamed(
        "rows", "players")
    centers = models.kmeans_centers(spark, model, POINT)
    return centers.join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("players", F.lit(0)).alias("players"), *POINT)


# Reference SQL (DuckDB, view ``players``): complete keeper rows and scores.
GOALKEEPER_SCORES_SQL = """
SELECT player_id, short_name, club, nationality,
       (gk_diving + gk_handling + gk_kicking + gk_positioning + gk_reflexes) / 5.0 AS gk_score,
       (overall + potential) / 2.0 AS overall_potential
FROM players
WHERE short_name IS NOT NULL AND age IS NOT NULL AND nationality IS NOT NULL
  AND overall IS NOT NULL AND potential IS NOT NULL AND club IS NOT NULL
  AND value_eur IS NOT NULL AND wage_eur IS NOT NULL AND international_reputation IS NOT NULL
  AND gk_diving IS NOT NULL AND gk_handling IS NOT NULL AND gk_kicking IS NOT NULL
  AND gk_positioning IS NOT NULL AND gk_reflexes IS NOT NULL
"""
