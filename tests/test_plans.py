"""Physical plans: filters reach the scan, scans read only needed columns,
aggregations combine before shuffling, top-k avoids a full sort."""

import pytest

from pitchlab.plans import pass_network, reports


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pass_filters_reach_the_scan(spark, mid_dir):
    plan = _plan(pass_network.pass_network_links(spark, mid_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(event_type,Pass)" in scan and "EqualTo(team_id,217)" in scan
    assert "IsNotNull(recipient_id)" in scan
    assert "ReadSchema: struct<event_type:string,team_id:int,player_id:bigint,recipient_id:bigint>" in scan
    assert "partial_count" in plan


def test_top_k_keeps_only_k_rows_per_task(spark, mid_dir):
    plan = _plan(reports.report_club_by_wage_top10(spark, mid_dir))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "partial_avg" in plan
    assert "ReadSchema: struct<club:string,overall:int,wage_eur:bigint>" in plan


def test_match_networks_group_without_extra_shuffles(spark, mid_dir):
    plan = _plan(pass_network.match_pass_network_nodes(spark, mid_dir))
    assert plan.count("Exchange hashpartitioning") == 1
