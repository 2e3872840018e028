import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlab.operators import pass_network as pn
from pitchlab.operators.forecast import _records, forecast
from pitchlab.operators.market import cross_fitted_values
from pitchlab.plans import pass_network
from pitchlab.sources import tables


def true_neighbours(points, k):
    ids = np.array(sorted(points))
    x = np.array([points[i] for i in ids])
    out = {}
    for row, i in enumerate(ids):
        away = np.sqrt(((x - x[row]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, away)) if j != row][:k]
        out[int(i)] = [(int(ids[j]), away[j]) for j in order]
    return out


def test_influence_solves_its_equation(spark, small_dir):
    schema = "team_id INT, player_id LONG, recipient_id LONG"
    one = spark.createDataFrame([(1, 10, 11), (2, 5, 5), (2, 5, 6), (2, 6, 5)], schema)
    got = {(r.team_id, r.player_id): round(r.influence, 6) for r in pn.influence(one).collect()}
    assert got[1, 10] == 0.350877 and got[1, 11] == 0.649123
    passes = pn.kept_passes(tables.match_events(spark, small_dir), None).where("player_id IS NOT NULL")
    r = {(x.team_id, x.player_id): x.influence for x in pass_network.team_pass_influence(spark, small_dir).collect()}
    teams, made, links = {}, {}, passes.groupBy("team_id", "player_id", "recipient_id").count().collect()
    for t, p in r:
        teams.setdefault(t, []).append(p)
    for x in links:
        made[x.team_id, x.player_id] = made.get((x.team_id, x.player_id), 0) + x["count"]
    expected = {}
    for t, members in teams.items():
        silent = sum(r[t, p] for p in members if (t, p) not in made)
        assert sum(r[t, p] for p in members) == pytest.approx(1)
        for p in members:
            expected[t, p] = (0.15 + 0.85 * silent) / len(members)
    for x in links:
        expected[x.team_id, x.recipient_id] += 0.85 * r[x.team_id, x.player_id] * x["count"] / made[
            x.team_id, x.player_id]
    assert r == pytest.approx(expected)


def swapped(matches, match_id):
    """The table with winner and loser of one match exchanged."""
    pairs = [(c, c.replace("winner_", "loser_")) for c in matches.columns if c.startswith("winner_")]
    pairs += [(f"w_{c[2:]}", c) for c in matches.columns if c.startswith("l_")]
    other = dict(pairs) | {b: a for a, b in pairs}
    return matches.select(*[F.when(F.col("match_id") == match_id, F.col(other.get(c, c))).otherwise(F.col(c)).alias(c)
                            for c in matches.columns])


def test_forecast_ignores_who_won(spark, small_dir, odd_dir):
    matches = tables.tennis_matches(spark, odd_dir).dropDuplicates(["match_id"])
    before = {r.match_id: r for r in forecast(matches).collect()}
    last = matches.orderBy(F.desc("tourney_date"), "match_id").first().match_id
    after = {r.match_id: r for r in forecast(swapped(matches, last)).collect()}
    assert after.keys() == before.keys()
    assert after[last].player_1_won != before[last].player_1_won
    assert after[last].probability == pytest.approx(before[last].probability, abs=1e-9)
    assert forecast(matches.limit(0)).count() == 0
    # Half of these matches lie on the last day, so none is later than 70 % of them.
    assert forecast(tables.tennis_matches(spark, small_dir).dropDuplicates(["match_id"])).count() == 0


def test_records_hold_only_earlier_days(spark):
    rows = [(1, 20190101, 7, 8), (2, 20190101, 7, 9), (3, 20190102, 8, 7), (4, 20190105, 7, 8)]
    matches = spark.createDataFrame(rows, "match_id LONG, tourney_date INT, winner_id LONG, loser_id LONG")
    got = {(r.player, r.tourney_date): (r.won, r.played) for r in _records(matches, []).collect()}
    assert got[7, 20190101] == (0, 0) and got[7, 20190102] == (2, 2) and got[7, 20190105] == (2, 3)
    assert got[8, 20190105] == (1, 2) and got[9, 20190101] == (0, 0)


def test_own_price_never_reaches_an_estimate(spark, small_dir, scratch):
    inputs = ["age", "overall", "potential"]
    players = tables.players(spark, small_dir).select("player_id", "value_eur", *inputs)
    own = players.where("value_eur > 0").first().player_id
    dearer = players.withColumn("value_eur", F.when(F.col("player_id") == own, 10**9).otherwise(F.col("value_eur")))
    a, b = ([r.estimate for r in cross_fitted_values(t, inputs).where(F.col("player_id") == own).collect()]
            for t in (players, dearer))
    assert a == b
    alone = cross_fitted_values(players.where(F.col("player_id") == own), inputs).collect()
    assert all(r.estimate == 0 for r in alone)
    assert cross_fitted_values(players.limit(0), inputs).count() == 0
