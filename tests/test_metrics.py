"""Metrics: worked cases, Spark's evaluators as a cross-check, silhouette."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from pitchlab.operators import metrics


@pytest.fixture
def confusion(spark):
    # 3 TP, 1 FP, 2 FN, 4 TN.
    data = [(1.0, 1)] * 3 + [(1.0, 0)] + [(0.0, 1)] * 2 + [(0.0, 0)] * 4
    return spark.createDataFrame(data, "prediction DOUBLE, label INT")


def test_threshold_curve_example(confusion):
    got = {r.threshold: r for r in metrics.threshold_curve(confusion).collect()}
    assert got[1.0].precision == 0.75 and got[1.0].recall == 0.6
    assert math.isclose(got[1.0].f1, 2 / 3)
    assert got[0.0].precision == 0.5 and got[0.0].recall == 1.0
    assert math.isclose(got[0.0].f1, 2 / 3)


def test_areas_example(confusion):
    assert math.isclose(metrics.area_under_pr(confusion).first().area, 0.7)
    assert math.isclose(metrics.area_under_roc(confusion).first().area, 0.7)


def test_areas_equal_spark_evaluators(spark):
    data = spark.range(400).select(
        (F.col("id") % 3 != 0).cast("int").alias("label"),
        ((F.col("id") % 5) / 4.0).alias("prediction"))
    vec = data.withColumn("raw", F.col("prediction"))
    for metric, ours in (("areaUnderROC", metrics.area_under_roc), ("areaUnderPR", metrics.area_under_pr)):
        spark_value = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                                    metricName=metric).evaluate(
            vec.withColumn("label", F.col("label").cast("double")))
        assert math.isclose(ours(data).first().area, spark_value, rel_tol=1e-9)


def test_f1_is_zero_without_true_positives(spark):
    df = spark.createDataFrame([(1.0, 0), (0.0, 1)], "prediction DOUBLE, label INT")
    assert metrics.threshold_curve(df).where("threshold = 1.0").first().f1 == 0.0


def test_correctness_counts(confusion):
    got = {r.correct: r.rows for r in metrics.prediction_correctness(confusion).collect()}
    assert got == {1: 7, 0: 3}


def test_summary_by_model(spark, confusion):
    both = confusion.withColumn("model", F.lit("a")).unionByName(
        confusion.withColumn("model", F.lit("b")))
    got = {r.model: r for r in metrics.classification_summary(both, by=["model"]).collect()}
    assert got["a"].test_rows == 10 and got["a"].correct == 7 and got["b"].precision == 0.75
    one = metrics.classification_summary(confusion).first()
    assert math.isclose(one.area_under_roc, 0.7)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(2.0, 1), (2.0, 2), (5.0, 3), (4.0, 6)], "prediction DOUBLE, label BIGINT")
    got = metrics.regression_metrics(df).first()
    assert math.isclose(got.rmse, 1.5) and math.isclose(got.mae, 1.25)
    assert math.isclose(got.r2, 0.357143, abs_tol=1e-6)
    cast = df.withColumn("label", F.col("label").cast("double"))
    for name in ("rmse", "mae", "r2"):
        assert math.isclose(got[name], RegressionEvaluator(metricName=name).evaluate(cast), rel_tol=1e-9)


def test_describe_matches_definitions(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (None,)], "label BIGINT")
    got = metrics.describe(df, ["label"]).first()
    assert (got.column_name, got["count"], got["min"], got["max"]) == ("label", 3, 1, 4)
    assert math.isclose(got.mean, 7 / 3) and math.isclose(got.stddev, math.sqrt(7 / 3))
    one = metrics.describe(df.where("label = 1"), ["label"]).first()
    assert one.stddev is None


def test_silhouette_examples(spark):
    pts = [(60.0, 60.0, 0), (62.0, 60.0, 0), (80.0, 80.0, 1), (82.0, 80.0, 1)]
    df = spark.createDataFrame(pts, "a DOUBLE, b DOUBLE, c INT")
    assert math.isclose(metrics.silhouette(df, ["a", "b"], "c"), 0.995, abs_tol=1e-6)
    more = spark.createDataFrame(pts + [(70.0, 40.0, 2)], "a DOUBLE, b DOUBLE, c INT")
    assert math.isclose(metrics.silhouette(more, ["a", "b"], "c"), 0.794676, abs_tol=1e-6)
    assert metrics.silhouette(df.where("c = 0"), ["a", "b"], "c") is None


def test_silhouette_matches_brute_force(spark):
    import random
    rng = random.Random(5)
    pts = [(rng.uniform(0, 10), rng.uniform(0, 10), rng.randrange(3)) for _ in range(60)]
    pts.append((5.0, 5.0, 3))  # a one-point cluster scores 0
    df = spark.createDataFrame(pts, "a DOUBLE, b DOUBLE, c INT")

    def d(p, q):
        return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2

    total = 0.0
    for i, p in enumerate(pts):
        own = [q for j, q in enumerate(pts) if q[2] == p[2] and j != i]
        if not own:
            continue
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for q in pts if q[2] == c) / sum(1 for q in pts if q[2] == c)
                for c in {q[2] for q in pts} - {p[2]})
        total += 0.0 if a == b == 0 else (b - a) / max(a, b)
    assert math.isclose(metrics.silhouette(df, ["a", "b"], "c"), total / len(pts), rel_tol=1e-9)
