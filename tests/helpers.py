"""Shared test helpers: DuckDB views over a table folder, row normalisation."""

import math
import os

import duckdb

TABLES = ["players", "tennis_matches", "match_events", "event_lines", "eeg_readings",
          "eeg_messages"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits=9):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits)
    if isinstance(value, list | tuple):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows(records, digits=9):
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=repr)
