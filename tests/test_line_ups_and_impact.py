"""National sides, player impact, the chances of passes and repaired recordings."""

import math
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from helpers import duck
from pitchlab.operators import line_ups
from pitchlab.operators.impact import player_impacts
from pitchlab.operators.pass_chance import pass_chances
from pitchlab.operators.repair import repair_recordings
from pitchlab.plans import eeg, match_analysis
from pitchlab.sources import tables


def test_best_side_equals_trying_every_side(spark, monkeypatch):
    # Made-up squads: three places, and players who can stand at one or two of them.
    monkeypatch.setattr(line_ups, "PLACES", ("CB", "CB", "ST"))
    rng = np.random.default_rng(5)
    players = [(n, p, int(rng.integers(40, 90)), ["CB", "ST", "ST, CB", " CB ,GK", "LB", "cb"][rng.integers(6)])
               for n in range(12) for p in range(int(rng.integers(1, 6)))]
    for nation in range(12):
        squad = [p for p in players if p[0] == nation]
        group = [(p[1], p[2], code.strip()) for p in squad for code in p[3].split(",")]
        filled, total, line_up = line_ups._best_side(pd.DataFrame(group, columns=["player_id", "rating", "code"]))
        best = (0, 0)
        for side in permutations(squad + [None] * 3, 3):
            fits = [p for p, place in zip(side, ("CB", "CB", "ST"))
                    if p and place in [c.strip() for c in p[3].split(",")]]
            best = max(best, (len(fits), sum(p[2] for p in fits)))
        assert (filled, total) == best
        assert sum(p is not None for p in line_up) == filled


def test_impact_of_a_single_match(spark):
    events = spark.createDataFrame([(1, 5, 1, 10, 1.2), (1, 5, 1, 10, 1.2), (2, 5, 2, 20, None), (3, 5, 2, None, math.nan),
                                    (4, 6, 3, 30, 0.5)],
                                   "event_id long, match_id long, team_id int, player_id long, shot_xg double")
    got = {r.player_id: (r.matches, round(r.impact, 9)) for r in player_impacts(events).collect()}
    assert got == {10: (1, 0.1), 20: (1, -0.1)}
    assert player_impacts(events.where("match_id = 6")).count() == 0


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_impacts_solve_the_ridge_regression(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {r.player_id: r for r in match_analysis.player_impact(spark, folder).collect()}
    con = duck(folder)
    xg, sides = {}, {}
    for match, team, total in con.sql("""
            SELECT match_id, team_id, coalesce(sum(shot_xg) FILTER (isfinite(shot_xg)), 0)
            FROM (SELECT DISTINCT event_id, match_id, team_id, shot_xg FROM match_events) GROUP BY 1, 2""").fetchall():
        xg.setdefault(match, {})[team] = total
    for match, team, player in con.sql("SELECT DISTINCT match_id, team_id, player_id FROM match_events "
                                       "WHERE player_id IS NOT NULL").fetchall():
        if len(xg[match]) == 2:
            sides.setdefault(match, []).append((player, 1 if team == min(xg[match]) else -1))
    at = {p: i for i, p in enumerate(sorted({p for side in sides.values() for p, _ in side}))}
    x, d = np.zeros((len(sides), len(at))), np.zeros(len(sides))
    for i, (match, side) in enumerate(sides.items()):
        d[i] = xg[match][min(xg[match])] - xg[match][max(xg[match])]
        for player, sign in side:
            x[i, at[player]] += sign
    expected = np.linalg.solve(x.T @ x + 10 * np.eye(len(at)), x.T @ d)
    assert set(got) == set(at)
    assert max(abs(got[p].impact - expected[i]) for p, i in at.items()) < 1e-6


def test_chances_of_passes(spark, mid_dir, scratch):
    judged = match_analysis.pass_difficulty(spark, mid_dir, scratch).toPandas()
    assert judged.event_id.is_unique and judged.chance.between(0, 1, inclusive="neither").all()
    assert len(judged) == duck(mid_dir).sql(
        "SELECT count(DISTINCT event_id) FROM match_events WHERE event_type = 'Pass'").fetchall()[0][0]
    share = judged.arrived.mean()
    loss = spark.read.parquet(f"{scratch}/log_loss").first().log_loss
    assert loss < 0.8 * -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert abs(judged.chance.sum() / judged.arrived.sum() - 1) < 0.05
    assert spark.read.parquet(f"{scratch}/passers").agg({"passes": "sum"}).first()[0] == len(judged)


def test_a_match_has_no_say_in_its_own_chances(spark, small_dir):
    events = tables.match_events(spark, small_dir).where("event_type = 'Pass'").limit(600)
    first = events.selectExpr("* EXCEPT (match_id, event_id)", "event_id", "event_id % 3 AS match_id")
    turned = first.selectExpr("* EXCEPT (recipient_id)",
                              "if(match_id = 1, if(recipient_id IS NULL, 7, NULL), recipient_id) AS recipient_id")
    chances = [{r.event_id: r.chance for r in pass_chances(e).collect() if r.event_id % 3 == 1} for e in (first, turned)]
    assert chances[0] and chances[0].keys() == chances[1].keys()
    assert all(abs(chances[0][e] - chances[1][e]) < 1e-9 for e in chances[0])
    alone = {r.chance for r in pass_chances(first.where("match_id = 1")).collect()}
    assert alone == {0.5}
    all_arrive = pass_chances(first.where("recipient_id IS NOT NULL")).collect()
    assert all(0 < r.chance < 1 for r in all_arrive)


def test_gaps_are_filled_along_the_line(spark):
    nan, inf = math.nan, math.inf
    # Made-up readings with sensor errors.
    readings = spark.createDataFrame([
        (1, "a", 0.0, 2.0, None), (2, "a", 0.25, -1.0, nan), (3, "a", 1.0, 4.0, inf), (3, "a", 1.0, 4.0, inf),
        (4, "a", 1.0, None, -0.5), (5, "a", 1.0, 8.0, None), (6, "a", 2.0, nan, None), (7, "b", 0.5, None, 3.0)],
        "reading_id long, source_file string, time double, p double, q double")
    got = {r.reading_id: (r.features, r.repaired) for r in repair_recordings(readings, ["p", "q"]).collect()}
    assert got == {1: ([2.0, None], 0), 2: ([2.5, None], 1), 3: ([4.0, None], 0), 4: ([4.0, None], 1),
                   5: ([8.0, None], 0), 6: ([8.0, None], 1), 7: ([None, 3.0], 0)}


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_repaired_recordings_equal_a_plain_loop(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {r.reading_id: r for r in eeg.eeg_recording_repair(spark, folder).collect()}
    files = {}
    for row in duck(folder).sql(f"SELECT DISTINCT ON (reading_id) source_file, time, reading_id, "
                                f"{', '.join(tables.EEG_CHANNELS)} FROM eeg_readings").fetchall():
        files.setdefault(row[0], []).append(row[1:])
    assert len(got) == sum(map(len, files.values()))
    for file_rows in files.values():
        file_rows.sort(key=lambda r: r[:2])
        for c in range(2, 27):
            good = [i for i, r in enumerate(file_rows) if r[c] is not None and math.isfinite(r[c]) and r[c] >= 0]
            at = np.searchsorted(good, range(len(file_rows)))
            for i, r in enumerate(file_rows):
                value = got[r[1]].features[c - 2]
                after = file_rows[good[at[i]]] if at[i] < len(good) else None
                if after is r:
                    assert value == r[c]
                    continue
                before = file_rows[good[at[i] - 1]] if at[i] else None
                if before and after and before[0] < after[0]:
                    want = before[c] + (after[c] - before[c]) * (r[0] - before[0]) / (after[0] - before[0])
                else:
                    want = (before or after or {c: None})[c]
                assert value == (want if want is None else pytest.approx(want, rel=1e-12))
