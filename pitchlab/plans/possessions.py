"""Possessions of every match, from the match events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators import episodes
from pitchlab.sources import tables


def match_possessions(spark: SparkSession, folder: str) -> DataFrame:
    """Length, passes, shots and expected goals of every possession."""
    return episodes.possessions(tables.match_events(spark, folder).select(
        "event_id", "match_id", "event_index", "period", "possession_team_id", "event_type",
        "shot_xg"))


# Reference SQL (DuckDB, view ``match_events``).
MATCH_POSSESSIONS_SQL = """
WITH events AS (
    SELECT DISTINCT event_id, match_id, event_index, period, possession_team_id, event_type, shot_xg
    FROM match_events),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY event_index, event_id)
              - row_number() OVER (PARTITION BY match_id, period, possession_team_id
                                   ORDER BY event_index, event_id) AS run,
           row_number() OVER (PARTITION BY match_id ORDER BY event_index, event_id) AS place
    FROM events),
runs AS (
    SELECT match_id, possession_team_id AS team_id, period, min(place) AS place,
           min(event_index) AS first_index, max(event_index) AS last_index, count(*) AS events,
           count(*) FILTER (event_type = 'Pass') AS passes,
           count(*) FILTER (event_type = 'Shot') AS shots, coalesce(sum(shot_xg), 0) AS xg
    FROM placed GROUP BY match_id, possession_team_id, period, run)
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY place) AS possession_no,
       team_id, period, first_index, last_index, events, passes, shots, xg
FROM runs
"""
