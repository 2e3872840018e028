"""Pass networks: worked network, layouts, SQL on odd rows, raw export lines."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows
from pitchlab.operators import pass_network as pn
from pitchlab.plans import pass_network as jobs
from pitchlab.sources import event_log as el

EVENTS = ("match_id BIGINT, event_type STRING, team_id INT, player_id BIGINT, player_name STRING, "
          "x DOUBLE, y DOUBLE, recipient_id BIGINT, recipient_name STRING, end_x DOUBLE, end_y DOUBLE")


def _events(spark, data):
    return spark.createDataFrame(data, EVENTS)


def test_worked_network(spark):
    # Made-up passes: 1->2 twice, 1->3, 2->1; plus rows that must not count.
    data = [
        (1, "Pass", 217, 1, "Ana de Silva", 10.0, 20.0, 2, "Bo", 50.0, 40.0),
        (1, "Pass", 217, 1, "Ana de Silva", 11.5, 21.9, 2, "Bo", 50.0, 40.0),
        (1, "Pass", 217, 1, "Ana de Silva", 14.0, 21.0, 3, "Cy", 1.0, 1.0),
        (1, "Pass", 217, 2, "Bo", 50.0, 40.0, 1, "Ana de Silva", 1.0, 1.0),
        (1, "pass", 217, 2, "Bo", 50.0, 40.0, 1, "Ana de Silva", 1.0, 1.0),
        (1, "Pass ", 217, 2, "Bo", 50.0, 40.0, 1, "Ana de Silva", 1.0, 1.0),
        (1, "Pass", 217, 2, "Bo", 50.0, 40.0, None, None, None, None),
        (1, "Pass", 206, 2, "Bo", 50.0, 40.0, 1, "Ana de Silva", 1.0, 1.0),
    ]
    passes = pn.kept_passes(_events(spark, data))
    nodes = {r.id: r for r in pn.pass_network_nodes(passes).collect()}
    assert set(nodes) == {1, 2}
    assert (nodes[1].x, nodes[1].y, nodes[1].passes) == (11, 20, 3)
    assert (nodes[2].x, nodes[2].y, nodes[2].passes) == (50, 40, 1)
    links = sorted(tuple(r) for r in pn.pass_network_links(passes).collect())
    assert links == [(1, 2, 2), (1, 3, 1), (2, 1, 1)]
    vertices = sorted(tuple(r) for r in pn.pass_vertices(passes).collect())
    assert vertices == [(1, "Ana de Silva"), (2, "Bo"), (3, "Cy")]


def test_node_layout_example(spark):
    nodes = spark.createDataFrame([(7, "Ana de Silva ", 11, 20, 13), (8, "Bo", 1, 2, 0),
                                   (9, None, 3, 4, 5)],
                                  "id BIGINT, name STRING, x BIGINT, y BIGINT, passes BIGINT")
    got = {r.id: r for r in pn.pass_node_layout(nodes).collect()}
    a = got[7]
    assert (a.label, a.cx, a.cy, a.radius, a.diameter) == ("Silva", 110, 200, 2, 5)
    assert (a.box_x, a.box_y, a.label_x, a.label_y) == (108, 198, 112, 200)
    assert got[8].label == "Bo" and got[9].label is None


def test_link_layout_keeps_links_to_receivers(spark):
    nodes = spark.createDataFrame([(1, "A", 10, 20, 25)],
                                  "id BIGINT, name STRING, x BIGINT, y BIGINT, passes BIGINT")
    links = spark.createDataFrame([(1, 2, 12), (1, 1, 13)], "src_id BIGINT, dst_id BIGINT, passes BIGINT")
    got = {(r.src_id, r.dst_id): r for r in pn.pass_link_layout(nodes, links).collect()}
    assert got[(1, 2)].alpha == 240 and got[(1, 2)].x2 is None and got[(1, 2)].x1 == 100
    assert got[(1, 1)].alpha == 255 and got[(1, 1)].y2 == 200


@pytest.mark.parametrize("name", ["pass_vertices", "pass_network_nodes", "pass_network_links",
                                  "pass_node_layout", "pass_link_layout",
                                  "match_pass_network_nodes", "match_pass_network_links"])
def test_networks_match_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    expected = duck(odd_dir).execute(getattr(jobs, name.upper() + "_SQL")).fetchall()
    assert rows(got) == rows(expected)


def test_match_links_sum_to_team_links(spark, mid_dir):
    per_match = jobs.match_pass_network_links(spark, mid_dir).where(F.col("team_id") == 217)
    summed = per_match.groupBy("src_id", "dst_id").agg(F.sum("passes").alias("passes"))
    assert rows(summed.collect()) == rows(jobs.pass_network_links(spark, mid_dir).collect())


# ------------------------------------------------------------- export lines

def _brute_force_parse(file_name, line_no, line):
    """Reference parse with Python's csv module."""
    if line_no == 1:
        return None
    text = line[:-1] if line.endswith("\r") else line
    fields = next(csv.reader(io.StringIO(text))) if text else [""]
    if len(fields) < 87:
        return ("quarantined", file_name, line_no)

    def f(i):
        return fields[i] if i < len(fields) and fields[i] != "" else None

    def num(i, cast):
        v = f(i)
        try:
            return cast(v) if v is not None else None
        except ValueError:
            return None

    def trunc(i):
        v = num(i, float)
        return None if v is None or v != v else int(v)

    return (file_name, line_no, f(7), num(13, int), num(73, int), f(74), trunc(77), trunc(78),
            num(79, int), f(80), trunc(85), trunc(86))


def _lines(spark, data):
    return spark.createDataFrame(data, "file_name STRING, line_no BIGINT, line STRING")


def _line(**fields):
    parts = [""] * 90
    for k, v in fields.items():
        parts[int(k[1:])] = v
    return ",".join(parts)


def test_event_lines_parse_like_python_csv(spark, scratch):
    header = ",".join(f"c{i}" for i in range(90))
    data = [
        ("events/1.csv", 1, header),
        ("events/1.csv", 2, _line(f7="Pass", f13="217", f73="5", f74='"Smith, Jr."', f77="61.5",
                                   f78="61", f79="6", f80="Ann", f85="-0.5", f86="80")),
        ("events/1.csv", 3, _line(f7="Pass", f13="217", f73="x5", f74="Bé", f77="", f78="7.9",
                                   f79="", f80="")),
        ("events/1.csv", 4, ""),
        ("events/1.csv", 5, "a,b,c"),
        ("events/2.csv", 2, _line(f7="Pass ", f13="217", f73="5", f79="6") + "\r"),
        ("events/2.csv", 3, _line(f7='"Pa""ss"', f13="2.17", f73="9", f79="6")),
    ]
    parsed = el.parse_event_lines(_lines(spark, data))
    good = rows(parsed.where(F.col("reason").isNull()).select(*el.EVENT_LOG_COLUMNS).collect())
    bad = sorted((r.file_name, r.line_no) for r in
                 parsed.where(F.col("reason").isNotNull()).collect())
    ref = [_brute_force_parse(*d) for d in data]
    assert good == rows([r for r in ref if r is not None and r[0] != "quarantined"])
    assert bad == sorted((r[1], r[2]) for r in ref if r is not None and r[0] == "quarantined")


def test_event_lines_parse_like_python_csv_on_real_lines(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        lines = jobs.tables.event_lines(spark, folder)
        ref = [_brute_force_parse(r.file_name, r.line_no, r.line) for r in lines.collect()]
        parsed = el.parse_event_lines(lines)
        good = rows(parsed.where(F.col("reason").isNull()).select(*el.EVENT_LOG_COLUMNS).collect())
        assert good == rows([r for r in ref if r is not None and r[0] != "quarantined"])


def test_team_network_from_lines_matches_brute_force(spark, mid_dir, scratch):
    lines = jobs.tables.event_lines(spark, mid_dir).collect()
    counts = {}
    for r in lines:
        p = _brute_force_parse(r.file_name, r.line_no, r.line)
        if p is None or p[0] == "quarantined":
            continue
        if p[2] == "Pass" and p[3] == 217 and p[8] is not None and p[4] is not None:
            counts[(p[4], p[8])] = counts.get((p[4], p[8]), 0) + 1
    out = f"{scratch}/team"
    got = jobs.team_pass_network(spark, mid_dir, out).collect()
    assert sorted(tuple(r) for r in got) == sorted((a, b, n) for (a, b), n in counts.items())
    nodes = spark.read.parquet(f"{out}/nodes")
    assert set(nodes.columns) == {"id", "name", "x", "y", "passes"}
    assert spark.read.parquet(f"{out}/quarantine").columns == ["file_name", "line_no", "reason"]


def test_event_log_load_writes_both_tables(spark, odd_dir, scratch):
    out = f"{scratch}/log"
    parsed = jobs.event_log_load(spark, odd_dir, out)
    total = jobs.tables.event_lines(spark, odd_dir).where(F.col("line_no") != 1).count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.columns == el.QUARANTINE_COLUMNS
    assert parsed.count() + quarantined.count() == total
    assert parsed.columns == el.EVENT_LOG_COLUMNS


def test_small_pass_operators(spark):
    data = [(1, "Pass", 217, 1, "Ana", 10.0, 20.0, 2, "Bo", 1.0, 1.0),
            (1, "Pass", 217, 1, "Anà", 13.0, None, 2, "Bo", 1.0, 1.0),
            (1, "Pass", 217, 2, "Bo", None, None, 1, "Ana", 1.0, 1.0)]
    passes = pn.kept_passes(_events(spark, data))
    names = sorted(tuple(r) for r in pn.pass_player_names(passes).collect())
    assert names == [(1, "Ana"), (1, "Anà"), (2, "Bo")]
    degree = sorted(tuple(r) for r in pn.pass_out_degree(pn.pass_edges(passes)).collect())
    assert degree == [(1, 2), (2, 1)]
    means = {r.id: (r.x, r.y) for r in pn.pass_mean_position(passes).collect()}
    assert means == {1: (11, 20), 2: (None, None)}
    triplets = pn.pass_triplets(pn.pass_vertices(passes), pn.pass_edges(passes)).collect()
    assert sorted((r.src_name, r.dst_name) for r in triplets) == [
        ("Ana", "Bo"), ("Ana", "Bo"), ("Bo", "Ana")]


@pytest.mark.parametrize("name", ["match_pass_node_layout", "match_pass_link_layout",
                                  "match_pass_involvement"])
def test_match_layouts_match_sql(spark, odd_dir, mid_dir, name):
    for folder in (odd_dir, mid_dir):
        got = getattr(jobs, name)(spark, folder).collect()
        expected = duck(folder).execute(getattr(jobs, name.upper() + "_SQL")).fetchall()
        assert rows(got) == rows(expected)


def test_pass_endpoints_keep_both_ends(spark):
    data = [(1, "Pass", 217, 1, "Ana", 10.0, 20.0, 2, "Bo", 50.0, 40.0),
            (1, "Pass", 217, 1, "Ana", 10.0, 20.0, 2, "Bo", 50.0, 40.0)]
    ends = pn.pass_endpoints(pn.kept_passes(_events(spark, data))).collect()
    assert sorted((r.id, r.name, r.x, r.y, r.role) for r in ends) == [
        (1, "Ana", 10.0, 20.0, "passer"), (1, "Ana", 10.0, 20.0, "passer"),
        (2, "Bo", 50.0, 40.0, "recipient"), (2, "Bo", 50.0, 40.0, "recipient")]


def test_parsed_and_quarantined_views(spark):
    data = [("events/1.csv", 1, "header"), ("events/1.csv", 2, "short,line"),
            ("events/1.csv", 3, _line(f7="Pass", f13="217", f73="5", f79="6"))]
    lines = _lines(spark, data)
    assert [r.line_no for r in el.event_log(lines).collect()] == [3]
    held = el.quarantine(lines).collect()
    assert [(r.line_no, r.reason) for r in held] == [(2, "fewer than 87 fields")]


def test_pass_involvement_worked_case(spark):
    data = [(1, "Pass", 217, 1, "Ana", 10.0, 20.0, 2, "Bo", 1.0, 1.0),
            (1, "Pass", 217, 1, "Ana", 10.0, 20.0, 3, "Cy", 1.0, 1.0),
            (1, "Pass", 217, 2, "Bo", 10.0, 20.0, 1, "Ana", 1.0, 1.0),
            (1, "Pass", 217, 2, "Bo", 10.0, 20.0, 1, "Ana", 1.0, 1.0)]
    got = {r.id: (r.made, r.received, r.made_share)
           for r in pn.pass_involvement(pn.kept_passes(_events(spark, data))).collect()}
    assert got == {1: (2, 2, 0.5), 2: (2, 1, 0.5), 3: (0, 1, 0.0)}


@pytest.mark.parametrize("name", ["match_pass_named_links", "pass_network_centrality",
                                  "player_name_variants"])
def test_named_pass_queries_match_sql(spark, odd_dir, mid_dir, name):
    for folder in (odd_dir, mid_dir):
        expected = duck(folder).execute(getattr(jobs, f"{name.upper()}_SQL")).fetchall()
        assert rows(getattr(jobs, name)(spark, folder).collect()) == rows(expected)


def test_unreadable_recipient_is_quarantined(spark, scratch):
    def line(recipient):
        fields = [""] * 90
        fields[7], fields[13], fields[73], fields[79] = "Pass", "217", "5", recipient
        return ",".join(fields)

    lines = [("e/1.csv", 1, "header"), ("e/1.csv", 2, line("x9")), ("e/1.csv", 3, line("9")),
             ("e/1.csv", 4, line(""))]
    spark.createDataFrame(lines, "file_name STRING, line_no LONG, line STRING").write.parquet(
        f"{scratch}/event_lines.parquet")
    links = jobs.team_pass_network(spark, scratch, out=f"{scratch}/out").collect()
    held = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r.src_id, r.dst_id) for r in links] == [(5, 9)]
    assert [(r.line_no, r.reason) for r in held] == [(2, "recipient id is not an integer")]
