"""Possessions of matches and anomalous episodes of recordings."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows
from pitchlab.operators import episodes
from pitchlab.plans import eeg, possessions


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_possessions_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = possessions.match_possessions(spark, folder)
    assert rows(got.collect()) == rows(duck(folder).sql(possessions.MATCH_POSSESSIONS_SQL).fetchall())


def test_possessions_need_one_shuffle(spark, mid_dir):
    plan = possessions.match_possessions(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_more_matches_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(episodes, "_EVENTS_PER_TASK", 500)
    events = spark.range(10_000).selectExpr(
        "id AS event_id", "id % 200 AS match_id", "CAST(id AS INT) AS event_index", "1 AS period",
        "CAST(id AS INT) AS possession_team_id", "'Pass' AS event_type", "0.5D AS shot_xg")
    per_task = episodes.possessions(events).groupBy(F.spark_partition_id()).agg(F.sum("events").alias("n"))
    assert per_task.agg(F.sum("n")).first()[0] == 10_000
    assert per_task.agg(F.max("n")).first()[0] <= 1_500


def test_episodes_match_brute_force(spark):
    # Invented scores: two recordings with ties in time and a repeated reading.
    scores = [(i, f"rec {i % 5 // 4}", float(i // 2), (i * 7919 % 101) / 100) for i in range(300)]
    scores.append(scores[17])
    got = episodes.flagged_episodes(spark.createDataFrame(
        scores, "reading_id long, source_file string, time double, outlier_score double"), 0.4)
    expected = []
    for name, own in groupby(sorted(set(scores), key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        runs = [list(run) for high, run in groupby(own, key=lambda r: r[3] >= 0.4) if high]
        expected += [(name, n, run[0][2], run[-1][2], len(run), max(r[3] for r in run))
                     for n, run in enumerate(runs, 1)]
    assert rows(got.collect()) == rows(expected)


def test_episodes_hold_all_flagged_readings(spark, odd_dir):
    found = eeg.eeg_artefact_episodes(spark, odd_dir)
    flagged = eeg.eeg_anomaly_model_build(spark, odd_dir).where("predicted_label = 1.0")
    assert found.agg(F.sum("readings")).first()[0] == flagged.select("reading_id").distinct().count()
    assert found.where("start_time > end_time").isEmpty()
