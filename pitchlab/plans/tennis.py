"""Tennis match outcome jobs: per-player rows, a seeded split, three
classifiers and their hold-out metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import features as fx
from pitchlab.operators import metrics, models
from pitchlab.session import run_dir, stage
from pitchlab.sources import tables
from pitchlab.sources.files import write_predictions_csv

SPLIT_SEED = 12345
MODEL_SEED = 12345
CLASSIFIERS = ("logistic", "tree", "forest")


def tennis_player_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A winner row and a loser row per match, with 15 shared features."""
    return fx.tennis_player_rows(tables.tennis_matches(spark, folder))


def tennis_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each player row's side of the seeded 70/30 split by match."""
    rows = fx.hash_split(tennis_player_rows(spark, folder), "match_id", SPLIT_SEED)
    return rows.select("match_id", "label", "in_training")


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    # Categories are coded over the whole table before the split.
    rows = fx.hash_split(tennis_player_rows(spark, folder), "match_id", SPLIT_SEED)
    return stage(rows, "tennis_rows", spark)


def _fit_and_score(rows: DataFrame, kind: str) -> DataFrame:
    model = models.fit(models.classifier(kind, MODEL_SEED), rows.where(F.col("in_training")),
                       fx.TENNIS_FEATURES)
    return models.score(model, rows.where(~F.col("in_training")), ["match_id", "label"])


def classify_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out predictions of a logistic regression of the match outcome."""
    return _fit_and_score(_prepared(spark, folder), "logistic")


def classify_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out predictions of a depth-5 decision tree."""
    return _fit_and_score(_prepared(spark, folder), "tree")


def classify_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out predictions of a 10-tree random forest."""
    return _fit_and_score(_prepared(spark, folder), "forest")


def tennis_outcome_classification(spark: SparkSession, folder: str,
                                  out: str | None = None) -> DataFrame:
    """Fit the three classifiers on one prepared split and report hold-out
    metrics per model. The logistic model's predictions are written as a
    header CSV table of label and prediction under
    ``out/logistic_predictions`` (one part per task, each with the header)."""
    out = out or run_dir(spark, "tennis_outcome")
    rows = _prepared(spark, folder)
    fitted = models.fit_all({kind: models.classifier(kind, MODEL_SEED) for kind in CLASSIFIERS},
                            rows.where(F.col("in_training")), fx.TENNIS_FEATURES)
    test = rows.where(~F.col("in_training"))
    scored = None
    for kind in CLASSIFIERS:
        part = models.score(fitted[kind], test, ["match_id", "label"]).withColumn("model", F.lit(kind))
        scored = part if scored is None else scored.unionByName(part)
    scored = stage(scored, "tennis_scored", spark)
    write_predictions_csv(scored.where(F.col("model") == "logistic"), f"{out}/logistic_predictions")
    return metrics.classification_summary(scored, by=["model"])


# Reference SQL (DuckDB, view ``tennis_matches``): winner and loser rows with
# frequency-coded surface (over matches) and entry (over all rows).
TENNIS_PLAYER_ROWS_SQL = """
WITH sides AS (
  SELECT match_id,
         COALESCE(CAST(w_ace AS DOUBLE), 0.0) AS "ace",
         COALESCE(CAST(w_df AS DOUBLE), 0.0) AS "df",
         COALESCE(CAST(w_svpt AS DOUBLE), 0.0) AS "svpt",
         COALESCE(CAST(w_1stIn AS DOUBLE), 0.0) AS "1stIn",
         COALESCE(CAST(w_1stWon AS DOUBLE), 0.0) AS "1stWon",
         COALESCE(CAST(w_2ndWon AS DOUBLE), 0.0) AS "2ndWon",
         COALESCE(CAST(w_SvGms AS DOUBLE), 0.0) AS "SvGms",
         COALESCE(CAST(w_bpSaved AS DOUBLE), 0.0) AS "bpSaved",
         COALESCE(CAST(w_bpFaced AS DOUBLE), 0.0) AS "bpFaced",
         COALESCE(CAST(winner_seed AS DOUBLE), 0.0) AS "seed",
         COALESCE(CAST(winner_age AS DOUBLE), 0.0) AS "age",
         COALESCE(CAST(winner_rank AS DOUBLE), 0.0) AS "rank",
         COALESCE(CAST(winner_rank_points AS DOUBLE), 0.0) AS "rank_points",
         COALESCE(surface, 'null') AS surface, COALESCE(winner_entry, 'null') AS entry, 1 AS label
  FROM tennis_matches
  UNION ALL
  SELECT match_id,
         COALESCE(CAST(l_ace AS DOUBLE), 0.0) AS "ace",
         COALESCE(CAST(l_df AS DOUBLE), 0.0) AS "df",
         COALESCE(CAST(l_svpt AS DOUBLE), 0.0) AS "svpt",
         COALESCE(CAST(l_1stIn AS DOUBLE), 0.0) AS "1stIn",
         COALESCE(CAST(l_1stWon AS DOUBLE), 0.0) AS "1stWon",
         COALESCE(CAST(l_2ndWon AS DOUBLE), 0.0) AS "2ndWon",
         COALESCE(CAST(l_SvGms AS DOUBLE), 0.0) AS "SvGms",
         COALESCE(CAST(l_bpSaved AS DOUBLE), 0.0) AS "bpSaved",
         COALESCE(CAST(l_bpFaced AS DOUBLE), 0.0) AS "bpFaced",
         COALESCE(CAST(loser_seed AS DOUBLE), 0.0) AS "seed",
         COALESCE(CAST(loser_age AS DOUBLE), 0.0) AS "age",
         COALESCE(CAST(loser_rank AS DOUBLE), 0.0) AS "rank",
         COALESCE(CAST(loser_rank_points AS DOUBLE), 0.0) AS "rank_points",
         COALESCE(surface, 'null') AS surface, COALESCE(loser_entry, 'null') AS entry, 0 AS label
  FROM tennis_matches),
surface_codes AS (
  SELECT value, row_number() OVER (ORDER BY n DESC, value) - 1 AS code
  FROM (SELECT COALESCE(surface, 'null') AS value, count(*) AS n FROM tennis_matches GROUP BY 1)),
entry_codes AS (
  SELECT value, row_number() OVER (ORDER BY n DESC, value) - 1 AS code
  FROM (SELECT entry AS value, count(*) AS n FROM sides GROUP BY 1))
SELECT match_id, "ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced", "seed", "age", "rank", "rank_points",
       CAST(s.code AS DOUBLE) AS surfaceIndex, CAST(e.code AS DOUBLE) AS entryIndex,
       CAST(label AS INTEGER) AS label
FROM sides JOIN surface_codes s ON sides.surface = s.value
JOIN entry_codes e ON sides.entry = e.value
"""
