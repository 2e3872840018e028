"""Raw event exports: comma-separated lines addressed by field position.

Each export file holds a header line and then one event per line. The reader
splits lines with a quote-aware pattern inside the JVM (no Python per row),
types the fields it needs, and separates lines it cannot read into a
quarantine with a reason instead of failing the job or dropping them silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.columns import csv_fields, field, to_int, to_long, truncated_int

# Field positions (from 0) in an event export line.
EVENT_TYPE, TEAM_ID = 7, 13
PLAYER_ID, PLAYER_NAME = 73, 74
X, Y = 77, 78
RECIPIENT_ID, RECIPIENT_NAME = 79, 80
END_X, END_Y = 85, 86
MIN_FIELDS = 87

EVENT_LOG_COLUMNS = ["file_name", "line_no", "event_type", "team_id", "player_id", "player_name",
                     "x", "y", "recipient_id", "recipient_name", "end_x", "end_y"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason"]


DEFAULT_POSITIONS = {
    "event_type": EVENT_TYPE, "team_id": TEAM_ID, "player_id": PLAYER_ID,
    "player_name": PLAYER_NAME, "x": X, "y": Y, "recipient_id": RECIPIENT_ID,
    "recipient_name": RECIPIENT_NAME, "end_x": END_X, "end_y": END_Y,
}


def parse_event_lines(lines: DataFrame, positions: dict[str, int] | None = None,
                      min_fields: int = MIN_FIELDS) -> DataFrame:
    """Type every non-header line; ``reason`` is set for lines that cannot be read.

    ``lines`` has ``file_name``, ``line_no`` (1-based) and ``line``. Line 1 of
    each file is its header and yields nothing. ``positions`` overrides the
    field position of any output column. Empty fields and numbers that do not
    parse become null; coordinates are decimals truncated toward zero; a line
    with fewer than ``min_fields`` fields gets a reason. ``unread_id`` names a
    team or recipient id that is there but is not an integer.
    """
    pos = {**DEFAULT_POSITIONS, **(positions or {})}
    split = lines.where(F.col("line_no") != 1).select(
        "file_name", "line_no", csv_fields(F.col("line")).alias("f"))
    f = F.col("f")

    def unread(column: str, parse) -> Column:
        text = field(f, pos[column])
        return text.isNotNull() & parse(text).isNull()

    return split.select(
        "file_name", "line_no",
        field(f, pos["event_type"]).alias("event_type"),
        to_int(field(f, pos["team_id"])).alias("team_id"),
        to_long(field(f, pos["player_id"])).alias("player_id"),
        field(f, pos["player_name"]).alias("player_name"),
        truncated_int(field(f, pos["x"])).alias("x"),
        truncated_int(field(f, pos["y"])).alias("y"),
        to_long(field(f, pos["recipient_id"])).alias("recipient_id"),
        field(f, pos["recipient_name"]).alias("recipient_name"),
        truncated_int(field(f, pos["end_x"])).alias("end_x"),
        truncated_int(field(f, pos["end_y"])).alias("end_y"),
        F.when(unread("team_id", to_int), F.lit("team id is not an integer")).when(
            unread("recipient_id", to_long), F.lit("recipient id is not an integer")).alias("unread_id"),
        F.when(F.size(f) < min_fields, F.lit(f"fewer than {min_fields} fields")).alias("reason"),
    )


def event_log(lines: DataFrame) -> DataFrame:
    """Parsed event rows of the readable lines."""
    return parse_event_lines(lines).where(F.col("reason").isNull()).select(*EVENT_LOG_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read, with file, line number and reason."""
    return parse_event_lines(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_event_log(lines: DataFrame, out: str, positions: dict[str, int] | None = None) -> tuple[str, str]:
    """Write the parsed rows to ``out/events`` and the quarantined lines
    (file, line number, reason) to ``out/quarantine``, overwriting; returns
    both paths. Each write computes only what its table needs: the
    quarantine pass splits lines to count fields and types nothing."""
    parsed = parse_event_lines(lines, positions)
    events, held = f"{out}/events", f"{out}/quarantine"
    parsed.where(F.col("reason").isNull()).select(*EVENT_LOG_COLUMNS).write.mode(
        "overwrite").parquet(events)
    parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode(
        "overwrite").parquet(held)
    return events, held
