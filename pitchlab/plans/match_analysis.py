"""What an analyst learns from all matches: where danger comes from, and the
passing sequences that teams rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators import threat as th
from pitchlab.operators.episodes import possession_chains
from pitchlab.operators.impact import player_impacts
from pitchlab.operators.pass_chance import log_loss, pass_chances, passers
from pitchlab.operators.patterns import chain_patterns
from pitchlab.session import run_dir, stage
from pitchlab.sources import tables


def pitch_threat(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How much each player's passes raise the chance of a goal. The threat of
    all 96 cells of the pitch is written to ``out/threat``."""
    out = out or run_dir(spark, "pitch_threat")
    moves = stage(th.cell_moves(tables.match_events(spark, folder)), "cell_moves")
    th.cell_threat(moves).write.mode("overwrite").parquet(f"{out}/threat")
    return th.passing_gain(moves, spark.read.parquet(f"{out}/threat"))


def pass_chain_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The player sequences that each team's possessions repeat."""
    return chain_patterns(possession_chains(tables.match_events(spark, folder).select(
        "event_id", "match_id", "event_index", "period", "possession_team_id", "team_id", "player_id")))


def player_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much each player's presence shifts the balance of expected goals,
    allowing for team-mates and opponents."""
    return player_impacts(tables.match_events(spark, folder))


def pass_difficulty(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every pass's chance to arrive. Who completes more passes than expected is
    written to ``out/passers``, the log loss of the chances to ``out/log_loss``."""
    out = out or run_dir(spark, "pass_difficulty")
    judged = stage(pass_chances(tables.match_events(spark, folder)), "pass_chances")
    passers(judged).write.mode("overwrite").parquet(f"{out}/passers")
    log_loss(judged).write.mode("overwrite").parquet(f"{out}/log_loss")
    return judged
