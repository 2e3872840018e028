"""Threat of pitch cells and repeated passing sequences."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck, rows
from pitchlab.operators import episodes, patterns
from pitchlab.operators import threat as th
from pitchlab.operators.patterns import chain_patterns
from pitchlab.plans import match_analysis

EVENTS = ("event_id long, player_id long, event_type string, x double, y double, recipient_id long, "
          "end_x double, end_y double, shot_outcome string")


def test_threat_of_a_worked_example(spark):
    # Made-up events: cell A (0, 0) has a pass to B and a miss, B (110, 70) a goal.
    # C and D only pass to each other, so no goal follows from there.
    events = spark.createDataFrame([
        (1, 7, "Pass", 0.0, 0.0, 8, 120.0, 80.0, None), (1, 7, "Pass", 0.0, 0.0, 8, 120.0, 80.0, None),
        (2, 7, "Shot", 9.9, 9.9, None, None, None, "Saved"), (3, 8, "Shot", 110.0, 70.0, None, None, None, "Goal"),
        (4, 9, "Pass", 50.0, 10.0, 9, 60.0, 10.0, None), (5, 9, "Pass", 60.0, 10.0, 9, 50.0, 10.0, None),
        (6, 9, "Pass", 0.0, 80.1, 9, 50.0, 10.0, None), (7, None, "Pass", float("nan"), 1.0, 9, 5.0, 1.0, None),
        (8, 7, "pass", 0.0, 0.0, 8, 5.0, 5.0, None)], EVENTS)
    moves = th.cell_moves(events)
    threat = th.cell_threat(moves)
    cells = {(r.x, r.y): r.threat for r in threat.collect()}
    assert len(cells) == 96
    assert {at: v for at, v in cells.items() if v} == {(0, 0): 0.5, (110, 70): 1.0}
    assert rows(th.passing_gain(moves, threat).collect()) == [(7, 1, 0.5, 1.0, 0.5), (9, 2, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_threat_is_the_limit_of_value_iteration(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    got = match_analysis.pitch_threat(spark, folder, scratch).collect()
    cell = "least(floor({0}x / 10), 11)::INT * 8 + least(floor({0}y / 10), 7)::INT"
    inside = "coalesce({0}x BETWEEN 0 AND 120 AND {0}y BETWEEN 0 AND 80, false)"
    actions = duck(folder).sql(f"""
        SELECT DISTINCT event_id, player_id, {cell.format('')} AS here,
               CASE WHEN event_type = 'Pass' AND recipient_id IS NOT NULL AND {inside.format('end_')}
                    THEN {cell.format('end_')} END AS there,
               event_type = 'Shot' AND shot_outcome IS NOT DISTINCT FROM 'Goal' AS goal
        FROM match_events WHERE event_type IN ('Pass', 'Shot') AND {inside.format('')}""").fetchall()
    value, total, moves = np.zeros(96), np.zeros(96), np.zeros((96, 96))
    goals = np.zeros(96)
    for _, _, here, there, goal in actions:
        total[here] += 1
        goals[here] += goal
        if there is not None:
            moves[here, there] += 1
    for _ in range(5000):
        value = (goals + moves @ value) / np.maximum(total, 1)
    expected = {}
    for _, player, here, there, _ in actions:
        if player is not None and there is not None:
            own = expected.setdefault(player, [0, 0.0, 0.0])
            own[0] += 1
            own[1] += value[here]
            own[2] += value[there]
    assert rows(got, 6) == rows([(p, n, a, b, b - a) for p, (n, a, b) in expected.items()], 6)


def _supported(chain):
    """Every pattern of a chain, by trying all orders of its players."""
    players = set(chain)
    for n in range(2, len(players) + 1):
        for pattern in permutations(players, n):
            rest = iter(chain)
            if all(player in rest for player in pattern):
                yield pattern


def test_patterns_match_brute_force(spark):
    rng = np.random.default_rng(4)
    chains = [(int(team), rng.integers(1, 6, rng.integers(0, 9)).tolist()) for team in rng.integers(1, 4, 400)]
    chains += [(9, [1, 2, 1, 3])] * 5 + [(8, [1, 2])] * 4
    counts = Counter((team, pattern) for team, chain in chains for pattern in _supported(chain))
    of_team = Counter(team for team, _ in chains)
    got = chain_patterns(spark.createDataFrame(chains, "team_id int, chain array<bigint>"), one_in=20)
    assert rows(got.collect()) == rows([
        (team, pattern, n) for (team, pattern), n in counts.items() if n >= 5 and n * 20 >= of_team[team]])
    assert {tuple(r.players) for r in got.where("team_id = 9").collect()} == {
        (1, 2), (1, 3), (2, 1), (2, 3), (1, 2, 3), (2, 1, 3)}


def test_more_chains_and_patterns_are_shared_by_more_tasks(spark, monkeypatch):
    chains = spark.range(3000).selectExpr(
        "CAST(id % 100 AS INT) AS team_id", "array(id % 7, 10 + id % 5, 20 + id % 3) AS chain")
    expected = rows(chain_patterns(chains).collect())
    monkeypatch.setattr(patterns, "_CHAINS_PER_TASK", 100)
    monkeypatch.setattr(patterns, "_PATTERNS_IN_MEMORY", 10)
    assert rows(chain_patterns(chains).collect()) == expected
    many = spark.range(3000).selectExpr("id AS team_id", "array(id) AS players", "array(id) AS rest")
    per_task = patterns._dealt(many).groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.sum("count")).first()[0] == 3000
    assert per_task.agg(F.max("count")).first()[0] <= 200


def test_no_chains_have_no_patterns(spark):
    assert chain_patterns(spark.createDataFrame([], "team_id int, chain array<bigint>")).isEmpty()


def test_chains_of_more_matches_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(episodes, "_EVENTS_PER_TASK", 500)
    events = spark.range(10_000).selectExpr(
        "id AS event_id", "id % 200 AS match_id", "CAST(id AS INT) AS event_index", "1 AS period",
        "1 AS possession_team_id", "1 AS team_id", "id AS player_id")
    per_task = episodes.possession_chains(events).groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("chain")).alias("n"))
    assert per_task.agg(F.sum("n")).first()[0] == 10_000
    assert per_task.agg(F.max("n")).first()[0] <= 1_500


def test_pairs_of_players_match_sql(spark, mid_dir):
    got = match_analysis.pass_chain_patterns(spark, mid_dir)
    expected = duck(mid_dir).sql("""
        WITH events AS (
            SELECT DISTINCT event_id, match_id, event_index, period, possession_team_id, team_id, player_id
            FROM match_events),
        placed AS (
            SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY event_index, event_id) AS place,
                   row_number() OVER (PARTITION BY match_id ORDER BY event_index, event_id)
                   - row_number() OVER (PARTITION BY match_id, period, possession_team_id
                                        ORDER BY event_index, event_id) AS run
            FROM events),
        touches AS (
            SELECT possession_team_id AS team, (match_id, period, run) AS held, player_id AS player,
                   min(place) AS first, max(place) AS last
            FROM placed WHERE team_id = possession_team_id AND player_id IS NOT NULL GROUP BY ALL),
        sizes AS (
            SELECT possession_team_id AS team, count(DISTINCT (match_id, period, run)) AS n FROM placed GROUP BY ALL)
        SELECT team, [a.player, b.player] AS players, count(*) AS support
        FROM touches a JOIN touches b USING (team, held) JOIN sizes USING (team)
        WHERE a.player != b.player AND a.first < b.last
        GROUP BY team, a.player, b.player, n HAVING count(*) >= 5 AND count(*) * 2000 >= n""").fetchall()
    assert rows(got.where("size(players) = 2").collect()) == rows(expected)
