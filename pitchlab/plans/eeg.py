"""EEG anomaly jobs: feature rows, isolation forest fit, scores, the
contamination threshold, flags and a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import episodes
from pitchlab.operators import features as fx
from pitchlab.operators import isolation_forest as iforest
from pitchlab.operators.drift import channel_drift
from pitchlab.operators.repair import repair_recordings
from pitchlab.session import run_dir, stage
from pitchlab.sources import tables

TRAIN_SEED = 5043
TRAIN_SHARE = 0.7
PARAMS = iforest.ForestParams(num_trees=100, max_samples=256, contamination=0.1, seed=1)


def sensor_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete readings as ``(reading_id, features)``, 25 channels in order."""
    return fx.sensor_features(tables.eeg_readings(spark, folder))


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    # Not staged: re-reading the pruned Parquet columns is cheaper than
    # writing a copy of every reading.
    return fx.hash_split(sensor_feature_rows(spark, folder), "reading_id", TRAIN_SEED, TRAIN_SHARE)


def _fit(rows: DataFrame) -> iforest.IsolationForestModel:
    return iforest.fit(rows.where(F.col("in_training")), PARAMS, key="reading_id")


def _scored_with_threshold(rows: DataFrame, model: iforest.IsolationForestModel):
    # The threshold search reads the scores several times, so the scores
    # (not the features) are written once.
    scored = stage(model.score(iforest.spread(rows)).select("reading_id", "in_training", "outlier_score"),
                   "eeg_scores")
    threshold, n = iforest.fix_threshold(scored.where(F.col("in_training")), PARAMS.contamination)
    model.threshold = threshold
    return scored, n


def anomaly_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted forest's node table (100 trees of 256 sampled readings)."""
    return _fit(_rows(spark, folder)).nodes


def anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier score of every complete reading under the fitted forest."""
    rows = _rows(spark, folder)
    return _fit(rows).score(iforest.spread(rows)).select("reading_id", "outlier_score")


def anomaly_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold flagging the top 10% of training readings, and how many it flags."""
    rows = _rows(spark, folder)
    scored, n = _scored_with_threshold(rows, model := _fit(rows))
    flagged = scored.where(F.col("in_training") & (F.col("outlier_score") >= model.threshold))
    return flagged.agg(F.count(F.lit(1)).alias("flagged")).select(
        F.lit(n).cast("bigint").alias("training_rows"),
        F.lit(model.threshold).cast("double").alias("threshold"), "flagged")


def anomaly_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose score reaches the threshold, labelled 1.0."""
    rows = _rows(spark, folder)
    scored, _ = _scored_with_threshold(rows, model := _fit(rows))
    return iforest.flag(scored, model.threshold).where(F.col("predicted_label") == 1.0).select(
        "reading_id", "outlier_score", "predicted_label")


def anomaly_model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the fitted forest with parameters and threshold, load it back and
    score every reading with both the fitted and the loaded forest."""
    path = path or run_dir(spark, "eeg_model")
    rows = _rows(spark, folder)
    model = _fit(rows)
    _scored_with_threshold(rows, model)
    iforest.save(model, path)
    loaded = iforest.load(spark, path)
    both = loaded.score(model.score(iforest.spread(rows), out="score_before"), out="score_after")
    return both.select("reading_id", "score_before", "score_after",
                       F.lit(loaded.threshold).cast("double").alias("threshold"))


def build_and_save(spark: SparkSession, folder: str, path: str):
    """Fit, fix the threshold, save the model to ``path``; return the scored
    rows (staged) and the model."""
    rows = _rows(spark, folder)
    model = _fit(rows)
    scored, _ = _scored_with_threshold(rows, model)
    iforest.save(model, path)
    return scored, model


def eeg_recording_anomaly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording: complete readings, flagged readings and the flagged
    share, under the forest and threshold of the model build; recordings
    with many artefacts stand out."""
    rows = fx.hash_split(
        fx.sensor_features(tables.eeg_readings(spark, folder), keep=("reading_id", "source_file")),
        "reading_id", TRAIN_SEED, TRAIN_SHARE)
    model = _fit(rows)
    # Every reading is scored once; the threshold and the rates read the
    # same written scores.
    scored = stage(model.score(iforest.spread(rows)).select("source_file", "in_training", "outlier_score"),
                   "eeg_recording_scores")
    threshold, _ = iforest.fix_threshold(scored.where(F.col("in_training")), PARAMS.contamination)
    flagged = (F.col("outlier_score") >= F.lit(threshold)).cast("bigint")
    return (scored.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(flagged).alias("flagged"))
            .withColumn("flagged_share", F.col("flagged") / F.col("readings")))


def eeg_artefact_episodes(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Runs of neighbouring flagged readings in every recording, with start,
    end and peak score, so that an annotator knows what to cut. The model saved
    at ``model_path`` judges them, or else one that is built and saved first."""
    if model_path is None:
        model_path = run_dir(spark, "eeg_model")
        build_and_save(spark, folder, model_path)
    model = iforest.load(spark, model_path)
    rows = fx.sensor_features(tables.eeg_readings(spark, folder), keep=("reading_id", "source_file", "time"))
    return episodes.flagged_episodes(model.score(iforest.spread(rows)).drop("features"), model.threshold)


def eeg_anomaly_model_build(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train the forest, fix the 10% contamination threshold, save the model
    and score every complete reading."""
    path = path or run_dir(spark, "eeg_model")
    scored, model = build_and_save(spark, folder, path)
    return iforest.flag(scored, model.threshold).select(
        "reading_id", "in_training", "outlier_score", "predicted_label")


def eeg_channel_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each channel of each recording lies from all other recordings,
    which shows badly fitted electrodes."""
    return channel_drift(tables.eeg_readings(spark, folder), tables.EEG_CHANNELS)


def eeg_recording_repair(spark: SparkSession, folder: str) -> DataFrame:
    """All readings with sensor errors and missing values filled from their
    neighbours in time, so that none has to be thrown away."""
    return repair_recordings(tables.eeg_readings(spark, folder), tables.EEG_CHANNELS)


# Reference SQL (DuckDB, view ``eeg_readings``): complete readings as arrays.
SENSOR_FEATURE_ROWS_SQL = """
SELECT reading_id,
       [af3_theta, af3_alpha, af3_beta_low, af3_beta_high, af3_gamma,
        t7_theta, t7_alpha, t7_beta_low, t7_beta_high, t7_gamma,
        pz_theta, pz_alpha, pz_beta_low, pz_beta_high, pz_gamma,
        t8_theta, t8_alpha, t8_beta_low, t8_beta_high, t8_gamma,
        af4_theta, af4_alpha, af4_beta_low, af4_beta_high, af4_gamma] AS features
FROM eeg_readings
WHERE af3_theta IS NOT NULL AND NOT isnan(af3_theta)
  AND af3_alpha IS NOT NULL AND NOT isnan(af3_alpha)
  AND af3_beta_low IS NOT NULL AND NOT isnan(af3_beta_low)
  AND af3_beta_high IS NOT NULL AND NOT isnan(af3_beta_high)
  AND af3_gamma IS NOT NULL AND NOT isnan(af3_gamma)
  AND t7_theta IS NOT NULL AND NOT isnan(t7_theta)
  AND t7_alpha IS NOT NULL AND NOT isnan(t7_alpha)
  AND t7_beta_low IS NOT NULL AND NOT isnan(t7_beta_low)
  AND t7_beta_high IS NOT NULL AND NOT isnan(t7_beta_high)
  AND t7_gamma IS NOT NULL AND NOT isnan(t7_gamma)
  AND pz_theta IS NOT NULL AND NOT isnan(pz_theta)
  AND pz_alpha IS NOT NULL AND NOT isnan(pz_alpha)
  AND pz_beta_low IS NOT NULL AND NOT isnan(pz_beta_low)
  AND pz_beta_high IS NOT NULL AND NOT isnan(pz_beta_high)
  AND pz_gamma IS NOT NULL AND NOT isnan(pz_gamma)
  AND t8_theta IS NOT NULL AND NOT isnan(t8_theta)
  AND t8_alpha IS NOT NULL AND NOT isnan(t8_alpha)
  AND t8_beta_low IS NOT NULL AND NOT isnan(t8_beta_low)
  AND t8_beta_high IS NOT NULL AND NOT isnan(t8_beta_high)
  AND t8_gamma IS NOT NULL AND NOT isnan(t8_gamma)
  AND af4_theta IS NOT NULL AND NOT isnan(af4_theta)
  AND af4_alpha IS NOT NULL AND NOT isnan(af4_alpha)
  AND af4_beta_low IS NOT NULL AND NOT isnan(af4_beta_low)
  AND af4_beta_high IS NOT NULL AND NOT isnan(af4_beta_high)
  AND af4_gamma IS NOT NULL AND NOT isnan(af4_gamma)
"""
