"""Typed readers for the six sports tables.

Each table is read with a declared schema, so types are fixed once at the scan
and later operators work on named, typed columns. Parquet column pruning and
filter pushdown still apply: a query that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Detailed player ratings, in the order the value model uses them.
PLAYER_RATINGS = [
    "attacking_crossing", "attacking_finishing", "attacking_heading_accuracy",
    "attacking_short_passing", "attacking_volleys",
    "skill_dribbling", "skill_curve", "skill_fk_accuracy", "skill_long_passing",
    "skill_ball_control",
    "movement_acceleration", "movement_sprint_speed", "movement_agility",
    "movement_reactions", "movement_balance",
    "power_shot_power", "power_jumping", "power_stamina", "power_strength",
    "power_long_shots",
    "mentality_aggression", "mentality_interceptions", "mentality_positioning",
    "mentality_vision", "mentality_penalties", "mentality_composure",
    "defending_marking", "defending_standing_tackle", "defending_sliding_tackle",
    "goalkeeping_diving", "goalkeeping_handling", "goalkeeping_kicking",
    "goalkeeping_positioning", "goalkeeping_reflexes",
]

PLAYERS_SCHEMA = ", ".join([
    "player_id BIGINT", "short_name STRING", "long_name STRING", "age INT", "dob DATE",
    "height_cm INT", "weight_kg INT", "nationality STRING", "club STRING", "overall INT",
    "potential INT", "value_eur BIGINT", "wage_eur BIGINT", "player_positions STRING",
    "preferred_foot STRING", "international_reputation INT", "weak_foot INT",
    "skill_moves INT", "work_rate STRING", "body_type STRING", "release_clause_eur BIGINT",
    "team_position STRING", "team_jersey_number INT", "joined DATE",
    "contract_valid_until INT", "nation_position STRING", "player_traits STRING",
    "pace INT", "shooting INT", "passing INT", "dribbling INT", "defending INT", "physic INT",
    "gk_diving INT", "gk_handling INT", "gk_kicking INT", "gk_reflexes INT", "gk_speed INT",
    "gk_positioning INT",
] + [f"{c} INT" for c in PLAYER_RATINGS])

_SERVE_STATS = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]

TENNIS_MATCHES_SCHEMA = ", ".join([
    "match_id BIGINT", "tourney_id STRING", "tourney_name STRING", "surface STRING",
    "draw_size INT", "tourney_level STRING", "tourney_date INT", "match_num INT",
    "winner_id BIGINT", "winner_seed INT", "winner_entry STRING", "winner_name STRING",
    "winner_hand STRING", "winner_ht INT", "winner_ioc STRING", "winner_age DOUBLE",
    "loser_id BIGINT", "loser_seed INT", "loser_entry STRING", "loser_name STRING",
    "loser_hand STRING", "loser_ht INT", "loser_ioc STRING", "loser_age DOUBLE",
    "score STRING", "best_of INT", "round STRING", "minutes INT",
] + [f"w_{s} INT" for s in _SERVE_STATS] + [f"l_{s} INT" for s in _SERVE_STATS] + [
    "winner_rank INT", "winner_rank_points INT", "loser_rank INT", "loser_rank_points INT",
])

MATCH_EVENTS_SCHEMA = ", ".join([
    "event_id BIGINT", "match_id BIGINT", "event_index INT", "period INT", "minute INT",
    "second INT", "event_ts TIMESTAMP", "event_type STRING", "possession_team_id INT",
    "play_pattern STRING", "team_id INT", "team_name STRING", "player_id BIGINT",
    "player_name STRING", "position_name STRING", "x DOUBLE", "y DOUBLE",
    "recipient_id BIGINT", "recipient_name STRING", "end_x DOUBLE", "end_y DOUBLE",
    "pass_length DOUBLE", "pass_outcome STRING", "pass_height STRING", "shot_xg DOUBLE",
    "shot_outcome STRING", "under_pressure BOOLEAN", "duration DOUBLE",
])

EVENT_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

# EEG electrodes and frequency bands; channels are named <electrode>_<band>
# with the band varying fastest.
EEG_ELECTRODES = ["af3", "t7", "pz", "t8", "af4"]
EEG_BANDS = ["theta", "alpha", "beta_low", "beta_high", "gamma"]
EEG_CHANNELS = [f"{e}_{b}" for e in EEG_ELECTRODES for b in EEG_BANDS]

EEG_READINGS_SCHEMA = ", ".join(
    ["reading_id BIGINT", "source_file STRING", "time DOUBLE"]
    + [f"{c} DOUBLE" for c in EEG_CHANNELS])

EEG_MESSAGES_SCHEMA = ("msg_id BIGINT, producer STRING, publish_ts TIMESTAMP, "
                       "event_ts TIMESTAMP, payload BINARY")

SCHEMAS = {
    "players": PLAYERS_SCHEMA,
    "tennis_matches": TENNIS_MATCHES_SCHEMA,
    "match_events": MATCH_EVENTS_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "eeg_readings": EEG_READINGS_SCHEMA,
    "eeg_messages": EEG_MESSAGES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the sports tables from ``folder`` with its declared types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "players")


def tennis_matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tennis_matches")


def match_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_events")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_lines")


def eeg_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eeg_readings")


def eeg_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eeg_messages")
