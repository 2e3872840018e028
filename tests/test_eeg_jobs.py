"""EEG anomaly jobs on the sensor table: laws of the build, rates, round trip."""

import math

from pyspark.sql import functions as F

from pitchlab.plans import eeg
from pitchlab.sources import tables
from pitchlab.sources.tables import EEG_CHANNELS


def test_model_build_laws(spark, mid_dir, scratch):
    built = eeg.eeg_anomaly_model_build(spark, mid_dir, f"{scratch}/model").cache()
    stats = built.agg(F.min("outlier_score").alias("lo"), F.max("outlier_score").alias("hi")).first()
    assert 0 < stats.lo and stats.hi < 1
    train = built.where("in_training")
    n = train.count()
    flagged = train.where("predicted_label = 1.0").count()
    assert flagged >= 0.1 * n
    assert flagged <= n - math.ceil(0.9 * n) + 1 + train.groupBy("outlier_score").count().agg(
        F.max("count")).first()[0]
    # Artefact bursts: any channel above ten times that channel's median.
    readings = tables.eeg_readings(spark, mid_dir)
    medians = readings.agg(*[F.percentile(c, 0.5).alias(c) for c in EEG_CHANNELS]).first()
    burst = None
    for c in EEG_CHANNELS:
        cond = F.col(c) > 10 * medians[c]
        burst = cond if burst is None else burst | cond
    marked = readings.select("reading_id", burst.alias("burst")).dropDuplicates(["reading_id"])
    means = {r.burst: r.m for r in built.join(marked, "reading_id").groupBy("burst")
             .agg(F.avg("outlier_score").alias("m")).collect()}
    assert means[True] > means[False]
    again = eeg.anomaly_threshold(spark, mid_dir).first()
    assert again.training_rows == n and again.flagged == flagged


def test_recording_rates_agree_with_build(spark, mid_dir, scratch):
    rates = eeg.eeg_recording_anomaly_rates(spark, mid_dir).collect()
    built = eeg.eeg_anomaly_model_build(spark, mid_dir, f"{scratch}/model")
    assert sum(r.flagged for r in rates) == built.where("predicted_label = 1.0").count()
    assert sum(r.readings for r in rates) == built.count()
    assert all(0 <= r.flagged_share <= 1 for r in rates)


def test_roundtrip_scores_identical(spark, odd_dir):
    rows = eeg.anomaly_model_roundtrip(spark, odd_dir)
    assert rows.where(F.col("score_before") != F.col("score_after")).count() == 0
    assert rows.count() == eeg.sensor_feature_rows(spark, odd_dir).count()
