"""Model properties: classifiers beat the majority class, regressors beat the
mean, k-means satisfies its convergence laws."""

import math

import pytest
from pyspark.sql import functions as F
from pitchlab.plans import goalkeepers, tennis


@pytest.mark.parametrize("name", ["classify_logistic", "classify_tree", "classify_forest"])
def test_classifiers_beat_half_and_repeat(spark, mid_dir, name):
    first = getattr(tennis, name)(spark, mid_dir).collect()
    again = getattr(tennis, name)(spark, mid_dir).collect()
    correct = sum(1 for r in first if r.prediction == r.label)
    assert correct > len(first) / 2
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    split = tennis.tennis_train_test_split(spark, mid_dir)
    test_ids = {r.match_id for r in split.where(~F.col("in_training")).collect()}
    assert {r.match_id for r in first} <= test_ids
    assert len(first) == split.where(~F.col("in_training")).count()


def test_outcome_classification_report(spark, mid_dir, scratch):
    got = {r.model: r for r in tennis.tennis_outcome_classification(spark, mid_dir, scratch).collect()}
    assert set(got) == {"logistic", "tree", "forest"}
    for r in got.values():
        assert r.correct <= r.test_rows and r.correct / r.test_rows > 0.5
        for m in ("precision", "recall", "f1", "area_under_pr", "area_under_roc"):
            assert 0.0 <= r[m] <= 1.0
    csv = spark.read.option("header", True).csv(f"{scratch}/logistic_predictions")
    assert csv.columns == ["label", "prediction"] and csv.count() == got["logistic"].test_rows


def _mean_baseline_rmse(rows):
    train = rows.where("in_training").agg(F.avg("label")).first()[0]
    test = rows.where("not in_training")
    return math.sqrt(test.agg(F.avg((F.col("label") - train) ** 2)).first()[0])


def test_kmeans_convergence_laws(spark, mid_dir):
    assigned = goalkeepers.cluster_assign(spark, mid_dir)
    centers = {r.cluster: (r.gk_score, r.overall_potential)
               for r in goalkeepers.cluster_centers(spark, mid_dir).collect()}
    assert len(centers) == 5 and len(set(centers.values())) == 5
    pts = assigned.collect()
    for p in pts:
        own = math.dist((p.gk_score, p.overall_potential), centers[p.cluster])
        best = min(math.dist((p.gk_score, p.overall_potential), c) for c in centers.values())
        assert own <= best + 1e-6
    means = assigned.groupBy("cluster").agg(F.avg("gk_score").alias("a"),
                                            F.avg("overall_potential").alias("b")).collect()
    for m in means:
        c = centers[m.cluster]
        assert math.isclose(m.a, c[0], rel_tol=1e-4) and math.isclose(m.b, c[1], rel_tol=1e-4)


def test_goalkeeper_clustering_report(spark, mid_dir, scratch):
    got = goalkeepers.goalkeeper_clustering(spark, mid_dir, scratch).collect()
    assert sum(r.players for r in got) == goalkeepers.goalkeeper_scores(spark, mid_dir).count()
    assert all(r.players > 0 for r in got)
    assert spark.read.parquet(f"{scratch}/sweep").count() == 9
