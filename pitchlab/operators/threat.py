"""How likely the ball leads to a goal from each part of the pitch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows

LENGTH, WIDTH, CELL = 120, 80, 10
COLUMNS, ROWS = LENGTH // CELL, WIDTH // CELL


def pitch_cell(x: Column, y: Column) -> Column:
    """Number of the 10 by 10 cell that holds a point; null off the pitch.

    Cells count across the pitch first. A point on an inner edge belongs to the
    cell with the larger coordinates, one on the outer edge to the last cell.
    """
    column, row = F.least(F.floor(x / CELL), F.lit(COLUMNS - 1)), F.least(F.floor(y / CELL), F.lit(ROWS - 1))
    return F.when(x.between(0, LENGTH) & y.between(0, WIDTH), column * ROWS + row).cast("int")


def cell_moves(events: DataFrame) -> DataFrame:
    """Passes and shots on the pitch, counted per ``player_id``, ``cell`` and
    ``end_cell`` (null unless a pass arrived): ``actions`` and ``goals``.

    Copies of an event count once. The table has a few rows per player and
    pair of cells, however many events there are.
    """
    is_pass = F.col("event_type") == "Pass"
    arrived = is_pass & F.col("recipient_id").isNotNull()
    goal = ~is_pass & F.col("shot_outcome").eqNullSafe("Goal")
    return events.where(F.col("event_type").isin("Pass", "Shot")).select(
        "event_id", "player_id", pitch_cell(F.col("x"), F.col("y")).alias("cell"),
        F.when(arrived, pitch_cell(F.col("end_x"), F.col("end_y"))).alias("end_cell"), goal.alias("goal"),
    ).where("cell IS NOT NULL").dropDuplicates(["event_id"]).groupBy("player_id", "cell", "end_cell").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if("goal").alias("goals"))


def cell_threat(moves: DataFrame) -> DataFrame:
    """``threat`` of every cell, with its ``actions`` and ``goals``.

    An action leads to a goal if it is one, or if it moves the ball to a cell
    from which the next action does. That is one linear equation per cell. Cells
    from which no goal can be reached have no threat; without them the
    equations have exactly one solution. The driver receives one row per pair
    of the 96 cells.
    """
    n = COLUMNS * ROWS
    actions, goals, arriving = np.zeros(n), np.zeros(n), np.zeros((n, n))
    for cell, end, count, scored in moves.groupBy("cell", "end_cell").agg(F.sum("actions"), F.sum("goals")).collect():
        actions[cell] += count
        goals[cell] += scored
        if end is not None:
            arriving[cell, end] += count
    live = goals > 0
    while (grown := live | (arriving[:, live].sum(axis=1) > 0)).sum() > live.sum():
        live = grown
    threat = np.zeros(n)
    threat[live] = np.linalg.solve(np.diag(actions[live]) - arriving[np.ix_(live, live)], goals[live])
    return literal_rows(moves.sparkSession, [
        (i, i // ROWS * CELL, i % ROWS * CELL, int(actions[i]), int(goals[i]), float(threat[i])) for i in range(n)],
        "cell INT, x INT, y INT, actions BIGINT, goals BIGINT, threat DOUBLE")


def passing_gain(moves: DataFrame, threat: DataFrame) -> DataFrame:
    """Per player with an arriving pass: ``passes``, the summed threat where they
    start and end, and the ``gain`` from start to end."""
    start = threat.select("cell", F.col("threat").alias("from"))
    end = threat.select(F.col("cell").alias("end_cell"), F.col("threat").alias("to"))
    return moves.where("player_id IS NOT NULL AND end_cell IS NOT NULL").join(
        F.broadcast(start), "cell").join(F.broadcast(end), "end_cell").groupBy("player_id").agg(
        F.sum("actions").alias("passes"), F.sum(F.col("actions") * F.col("from")).alias("threat_from"),
        F.sum(F.col("actions") * F.col("to")).alias("threat_to")).withColumn(
        "gain", F.col("threat_to") - F.col("threat_from"))

