"""Runs of neighbouring rows: possessions of a match, episodes of a recording."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.ranking import ranked

_EVENTS_PER_TASK = 150_000


def _in_possession(events: DataFrame) -> DataFrame:
    """Every event once, with the number of its possession in match order.

    A match has a few thousand events, so one shuffle by match serves the
    copies, the order and what callers sum up per possession. More events make
    more tasks, not larger ones, because a task sorts its matches in memory.
    """
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, math.ceil(events.count() / _EVENTS_PER_TASK))
    in_order = Window.partitionBy("match_id").orderBy("event_index", "event_id")
    held = F.struct("period", "possession_team_id")
    changed = (~held.eqNullSafe(F.lag(held).over(in_order))).cast("bigint")
    return (events.repartition(tasks, "match_id").dropDuplicates(["match_id", "event_id"])
            .withColumn("changed", changed)
            .withColumn("possession_no", F.sum("changed").over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def possessions(events: DataFrame) -> DataFrame:
    """One row per possession: the longest run of a match's events with one
    period and one team in possession, numbered in match order. Copies of an
    event count once."""
    return _in_possession(events).groupBy(
        "match_id", "possession_no", F.col("possession_team_id").alias("team_id"), "period").agg(
        F.min("event_index").alias("first_index"), F.max("event_index").alias("last_index"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "Pass").alias("passes"),
        F.count_if(F.col("event_type") == "Shot").alias("shots"),
        F.coalesce(F.sum("shot_xg"), F.lit(0.0)).alias("xg"))


def possession_chains(events: DataFrame) -> DataFrame:
    """The ``chain`` of every possession: the players of the ``team_id`` that has
    the ball, in match order, once per event of theirs (empty if none is known)."""
    own = F.col("player_id").isNotNull() & (F.col("team_id") == F.col("possession_team_id"))
    touch = F.when(own, F.struct("event_index", "event_id", "player_id"))
    return _in_possession(events).groupBy(
        "match_id", "possession_no", F.col("possession_team_id").alias("team_id")).agg(
        F.sort_array(F.collect_list(touch))["player_id"].alias("chain"))


def flagged_episodes(scored: DataFrame, threshold: float) -> DataFrame:
    """One row per episode: the longest run of a recording's readings whose
    score reaches ``threshold``, numbered by time.

    ``scored`` has ``reading_id``, ``source_file``, ``time`` and
    ``outlier_score``; copies of a reading count once. Flagged readings with
    equally many calm ones before them form an episode, so a long recording
    can be counted in slices by many tasks.
    """
    readings = scored.dropDuplicates(["reading_id"]).withColumn(
        "calm", (F.col("outlier_score") < threshold).cast("bigint"))
    placed = ranked(readings, ["source_file"], [F.col("time"), F.col("reading_id")], sums=["calm"])
    found = placed.filter("calm = 0").groupBy("source_file", "running_calm").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("readings"), F.max("outlier_score").alias("peak_score"))
    return ranked(found, ["source_file"], [F.col("running_calm")], rank_col="episode_no").select(
        "source_file", "episode_no", "start_time", "end_time", "readings", "peak_score")
