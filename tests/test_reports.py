"""Grouped player reports: worked cases, order rules, the suite, and SQL."""

import pytest

from helpers import duck, rows
from pitchlab.operators.reports import REPORTS, grouped_report, report_suite, run_report
from pitchlab.plans import reports as jobs
from pitchlab.sources import tables

SCHEMA = "nationality STRING, club STRING, age INT, wage_eur BIGINT, overall INT, potential INT"


def test_null_key_counts_zero(spark):
    df = spark.createDataFrame([("A", None, 20, 100, 60, 70), ("A", None, 21, 200, 61, 71),
                                (None, "C", 22, 300, 62, 72)], SCHEMA)
    got = grouped_report(df, "nationality", ("players",)).collect()
    assert sorted(got, key=lambda r: str(r[0])) == [("A", 2), (None, 0)]


def test_numeric_keys_sort_as_numbers(spark):
    df = spark.createDataFrame([("A", "x", 30, 10000, 60, 70), ("B", "y", 20, 2000, 61, 71)], SCHEMA)
    got = grouped_report(df, "wage_eur", ("players",), "key").collect()
    assert [r[0] for r in got] == [2000, 10000]


def test_descending_order_breaks_ties_by_key_nulls_first(spark):
    # Made-up players: three clubs tie on mean wage, one has no wage at all.
    data = [("N", "b", 20, 100, 60, 70), ("N", "a", 20, 100, 60, 70), ("N", None, 20, 100, 60, 70),
            ("N", "z", 20, None, 60, 70), ("N", "c", 20, 300, 60, 70)]
    df = spark.createDataFrame(data, SCHEMA)
    got = grouped_report(df, "club", ("avg_wage_eur",), "avg_wage_eur", 4).collect()
    assert [r[0] for r in got] == ["c", None, "a", "b"]
    full = grouped_report(df, "club", ("avg_wage_eur",), "avg_wage_eur").collect()
    assert full[-1][0] == "z" and full[-1][1] is None


def test_keys_compare_exactly(spark):
    data = [("Été", "x", 20, 1, 1, 1), ("Ete", "x", 20, 1, 1, 1), ("ete ", "x", 20, 1, 1, 1)]
    got = grouped_report(spark.createDataFrame(data, SCHEMA), "nationality", ("players",)).collect()
    assert len(got) == 3


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_match_sql_on_odd_rows(spark, odd_dir, name):
    got = jobs.__dict__[name](spark, odd_dir).collect()
    expected = duck(odd_dir).execute(jobs.PLAYER_REPORT_SQL[name]).fetchall()
    if REPORTS[name].order is None:
        assert rows(got) == rows(expected)
    else:
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_suite_equals_standalone_reports(spark, odd_dir):
    players = tables.players(spark, odd_dir)
    suite = report_suite(players).collect()
    for name, spec in REPORTS.items():
        mine = sorted((r for r in suite if r.report == name), key=lambda r: r.report_rank)
        alone = run_report(players, name).collect()
        assert len(mine) == len(alone), name
        if spec.order is None:
            alone = sorted(alone, key=lambda r: (r[0] is not None, r[0]))
        for a, b in zip(mine, alone):
            assert a.group_value == (None if b[0] is None else str(b[0])), name
            for m in spec.measures:
                assert a[m] == b[m], (name, m)
            for m in {"players", "avg_wage_eur", "avg_overall", "avg_potential"} - set(spec.measures):
                assert a[m] is None
        assert [r.report_rank for r in mine] == list(range(1, len(mine) + 1))


def test_suite_publishes_one_table_per_report(spark, odd_dir, scratch):
    out = f"{scratch}/suite"
    first = jobs.player_report_suite(spark, odd_dir, out).count()
    again = jobs.player_report_suite(spark, odd_dir, out).count()
    assert first == again
    one = spark.read.parquet(f"{out}/report=report_club_by_wage_top10")
    assert one.count() == min(10, tables.players(spark, odd_dir).select("club").distinct().count())


def test_suite_ranks_the_aggregate_not_the_players(spark, odd_dir):
    suite = report_suite(tables.players(spark, odd_dir))
    # The ranking reads the written aggregate, never the player table again.
    plan = suite._jdf.queryExecution().executedPlan().toString()
    assert "players.parquet" not in plan
