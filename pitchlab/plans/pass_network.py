"""Pass network jobs over match events and over raw event exports.

The team jobs build one network for team 217 over the whole table; the match
jobs build a network for every (match, team) in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import pass_network as pn
from pitchlab.session import run_dir
from pitchlab.sources import event_log as el
from pitchlab.sources import tables

TEAM = 217
MATCH_TEAM = ["match_id", "team_id"]

_EVENT_COLUMNS = ["match_id", "event_type", "team_id", "player_id", "player_name", "x", "y",
                  "recipient_id", "recipient_name", "end_x", "end_y"]


def _team_passes(spark: SparkSession, folder: str) -> DataFrame:
    return pn.kept_passes(tables.match_events(spark, folder).select(*_EVENT_COLUMNS), TEAM)


def _all_passes(spark: SparkSession, folder: str) -> DataFrame:
    return pn.kept_passes(tables.match_events(spark, folder).select(*_EVENT_COLUMNS), None)


def pass_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every player who made or received a team 217 pass, with one name."""
    return pn.pass_vertices(_team_passes(spark, folder))


def pass_network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Team 217 passers: name, integer mean start position, passes made."""
    return pn.pass_network_nodes(_team_passes(spark, folder))


def pass_network_links(spark: SparkSession, folder: str) -> DataFrame:
    """Team 217 passes per ordered passer-recipient pair."""
    return pn.pass_network_links(_team_passes(spark, folder))


def pass_node_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Team 217 nodes scaled for a 1200 x 800 drawing."""
    return pn.pass_node_layout(pn.pass_network_nodes(_team_passes(spark, folder)))


def pass_link_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Team 217 links with endpoint positions and opacity for drawing."""
    return pn.pass_link_layout(*pn.pass_network(_team_passes(spark, folder)))


def match_pass_network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Network nodes of every team in every match, in one job."""
    return pn.pass_network_nodes(_all_passes(spark, folder), by=MATCH_TEAM)


def match_pass_network_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pass counts per ordered pair for every team in every match."""
    return pn.pass_network_links(_all_passes(spark, folder), by=MATCH_TEAM)


def match_pass_node_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Plot-ready nodes of every team's network in every match."""
    nodes = pn.pass_network_nodes(_all_passes(spark, folder), by=MATCH_TEAM)
    return pn.pass_node_layout(nodes, by=MATCH_TEAM)


def match_pass_link_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Plot-ready links of every team's network in every match; the nodes
    and links come from one scan of the kept passes."""
    return pn.pass_link_layout(*pn.pass_network(_all_passes(spark, folder), by=MATCH_TEAM), by=MATCH_TEAM)


def match_pass_involvement(spark: SparkSession, folder: str) -> DataFrame:
    """Per player per match and team: kept passes made and received, and the
    share of the team's passes in that match the player made."""
    return pn.pass_involvement(_all_passes(spark, folder), by=MATCH_TEAM)


def match_pass_named_links(spark: SparkSession, folder: str) -> DataFrame:
    """Passes per ordered pair of players with both names, for every team in
    every match."""
    return pn.named_links(_all_passes(spark, folder), by=MATCH_TEAM)


def pass_network_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Players of every team in every match ranked by passes made and received;
    rank 1 is the team's hub."""
    return pn.centrality(_all_passes(spark, folder), by=MATCH_TEAM)


def team_pass_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each team's passing over all matches flows through each player."""
    return pn.influence(_all_passes(spark, folder), by=["team_id"])


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Players whom the match events record under more than one name."""
    return pn.name_variants(tables.match_events(spark, folder))


# Reference SQL: named links of every team in every match.
MATCH_PASS_NAMED_LINKS_SQL = """
WITH kept AS (SELECT * FROM match_events WHERE event_type = 'Pass' AND player_id IS NOT NULL
              AND recipient_id IS NOT NULL),
names AS (SELECT match_id, team_id, id, min(name) AS name FROM (
            SELECT match_id, team_id, player_id AS id, player_name AS name FROM kept
            UNION ALL SELECT match_id, team_id, recipient_id, recipient_name FROM kept)
          GROUP BY ALL)
SELECT k.match_id, k.team_id, k.player_id, s.name, k.recipient_id, d.name, count(*)
FROM kept k JOIN names s ON (k.match_id, k.team_id, k.player_id) = (s.match_id, s.team_id, s.id)
JOIN names d ON (k.match_id, k.team_id, k.recipient_id) = (d.match_id, d.team_id, d.id)
GROUP BY ALL
"""

# Reference SQL: passes made and received with each team's ranking per match.
PASS_NETWORK_CENTRALITY_SQL = """
WITH kept AS (SELECT * FROM match_events WHERE event_type = 'Pass' AND player_id IS NOT NULL
              AND recipient_id IS NOT NULL),
ends AS (SELECT match_id, team_id, player_id AS id, player_name AS name, 1 AS made, 0 AS got FROM kept
         UNION ALL SELECT match_id, team_id, recipient_id, recipient_name, 0, 1 FROM kept),
sums AS (SELECT match_id, team_id, id, min(name) AS name, sum(made)::BIGINT AS made,
                sum(got)::BIGINT AS received, count(*) AS total FROM ends GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY match_id, team_id ORDER BY total DESC)::INT FROM (
  SELECT match_id, team_id, id, name, made, received, total FROM sums)
"""

# Reference SQL: every spelling of players who have several.
PLAYER_NAME_VARIANTS_SQL = """
WITH uses AS (SELECT player_id AS id, player_name AS name FROM match_events
              UNION ALL SELECT recipient_id, recipient_name FROM match_events),
pairs AS (SELECT id, name, count(*) AS n FROM uses WHERE id IS NOT NULL AND name IS NOT NULL
          GROUP BY ALL)
SELECT id, name, n FROM pairs WHERE id IN (SELECT id FROM pairs GROUP BY id HAVING count(*) > 1)
"""


def _read_outcome(spark: SparkSession, out: str, outcome: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == outcome).select(*columns)


def event_log_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse raw export lines into typed events; unreadable lines are
    quarantined with a reason. Both tables are written under ``out``
    (``events`` and ``quarantine``); the parsed rows are returned."""
    out = out or run_dir(spark, "event_log")
    events, _ = el.write_event_log(tables.event_lines(spark, folder), out)
    return spark.read.parquet(events)


NOT_AN_ID = "player id is not an integer"


def team_pass_network(spark: SparkSession, folder: str, out: str | None = None,
                      team_id: int = TEAM) -> DataFrame:
    """Team pass network straight from raw export lines.

    A kept pass line has enough fields, type exactly ``Pass``, the team's id
    and an integer recipient id. Short lines, and kept passes whose passer id
    is not an integer, are quarantined with file and line number, and so are pass
    lines whose team or recipient id is there but unreadable. Writes
    ``out/nodes``, ``out/links`` and ``out/quarantine``; returns the links.
    """
    out = out or run_dir(spark, "team_pass_network")
    parsed = el.parse_event_lines(tables.event_lines(spark, folder))
    is_pass = ((F.col("event_type") == "Pass") & (F.col("team_id") == F.lit(team_id))
               & F.col("recipient_id").isNotNull())
    classified = parsed.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when((F.col("event_type") == "Pass") & F.coalesce(
            F.col("team_id") == F.lit(team_id), F.lit(True)), F.col("unread_id"))
        )
    classified = classified.withColumn("reason", F.coalesce(
        "reason", F.when(is_pass & F.col("player_id").isNull(), F.lit(NOT_AN_ID))))
    # One scan and one write: kept passes and quarantined lines, split by outcome.
    staged = classified.where(F.col("reason").isNotNull() | is_pass).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "pass").otherwise("quarantined"))
    staged_path = f"{out}/staged"
    staged.write.mode("overwrite").partitionBy("outcome").parquet(staged_path)
    passes = _read_outcome(spark, staged_path, "pass", el.EVENT_LOG_COLUMNS)
    _read_outcome(spark, staged_path, "quarantined", el.QUARANTINE_COLUMNS).write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    pn.pass_network_nodes(passes).write.mode("overwrite").parquet(f"{out}/nodes")
    pn.pass_network_links(passes).write.mode("overwrite").parquet(f"{out}/links")
    return spark.read.parquet(f"{out}/links")


_KEPT_217 = ("SELECT * FROM match_events WHERE event_type = 'Pass' AND team_id = 217 "
             "AND recipient_id IS NOT NULL")

# Reference SQL (DuckDB, view ``match_events``): vertices of the team 217 network.
PASS_VERTICES_SQL = f"""
WITH kept AS ({_KEPT_217}),
ends AS (SELECT player_id AS id, player_name AS name FROM kept
         UNION ALL SELECT recipient_id, recipient_name FROM kept)
SELECT id, min(name) AS name FROM ends WHERE id IS NOT NULL GROUP BY id
"""

# Reference SQL: team 217 nodes with integer mean positions.
PASS_NETWORK_NODES_SQL = f"""
WITH kept AS ({_KEPT_217})
SELECT player_id AS id, min(player_name) AS name,
       CAST(sum(CAST(trunc(x) AS BIGINT)) AS BIGINT) // count(x) AS x,
       CAST(sum(CAST(trunc(y) AS BIGINT)) AS BIGINT) // count(y) AS y,
       count(*) AS passes
FROM kept WHERE player_id IS NOT NULL GROUP BY player_id
HAVING count(x) > 0 AND count(y) > 0
"""

# Reference SQL: team 217 links.
PASS_NETWORK_LINKS_SQL = f"""
WITH kept AS ({_KEPT_217})
SELECT player_id AS src_id, recipient_id AS dst_id, count(*) AS passes
FROM kept WHERE player_id IS NOT NULL GROUP BY player_id, recipient_id
"""

# Reference SQL: plot-ready nodes.
PASS_NODE_LAYOUT_SQL = f"""
WITH nodes AS ({PASS_NETWORK_NODES_SQL})
SELECT id,
       string_split(rtrim(name), ' ')[-1] AS label,
       10 * x AS cx, 10 * y AS cy, passes // 5 AS radius, (2 * passes) // 5 AS diameter,
       10 * x - passes // 5 AS box_x, 10 * y - passes // 5 AS box_y,
       10 * x + passes // 5 AS label_x, 10 * y AS label_y
FROM nodes
"""

# Reference SQL: plot-ready links.
PASS_LINK_LAYOUT_SQL = f"""
WITH nodes AS ({PASS_NETWORK_NODES_SQL}), links AS ({PASS_NETWORK_LINKS_SQL})
SELECT l.src_id, l.dst_id, l.passes, 10 * a.x AS x1, 10 * a.y AS y1,
       10 * b.x AS x2, 10 * b.y AS y2, least(255, 20 * l.passes) AS alpha
FROM links l LEFT JOIN nodes a ON a.id = l.src_id LEFT JOIN nodes b ON b.id = l.dst_id
"""

_KEPT_ALL = "SELECT * FROM match_events WHERE event_type = 'Pass' AND recipient_id IS NOT NULL"

# Reference SQL: nodes of every (match, team) network.
MATCH_PASS_NETWORK_NODES_SQL = f"""
WITH kept AS ({_KEPT_ALL})
SELECT match_id, team_id, player_id AS id, min(player_name) AS name,
       CAST(sum(CAST(trunc(x) AS BIGINT)) AS BIGINT) // count(x) AS x,
       CAST(sum(CAST(trunc(y) AS BIGINT)) AS BIGINT) // count(y) AS y,
       count(*) AS passes
FROM kept WHERE player_id IS NOT NULL GROUP BY match_id, team_id, player_id
HAVING count(x) > 0 AND count(y) > 0
"""

# Reference SQL: links of every (match, team) network.
MATCH_PASS_NETWORK_LINKS_SQL = f"""
WITH kept AS ({_KEPT_ALL})
SELECT match_id, team_id, player_id AS src_id, recipient_id AS dst_id, count(*) AS passes
FROM kept WHERE player_id IS NOT NULL GROUP BY match_id, team_id, player_id, recipient_id
"""

# Reference SQL: plot-ready nodes of every (match, team) network.
MATCH_PASS_NODE_LAYOUT_SQL = f"""
WITH nodes AS ({MATCH_PASS_NETWORK_NODES_SQL})
SELECT match_id, team_id, id,
       string_split(rtrim(name), ' ')[-1] AS label,
       10 * x AS cx, 10 * y AS cy, passes // 5 AS radius, (2 * passes) // 5 AS diameter,
       10 * x - passes // 5 AS box_x, 10 * y - passes // 5 AS box_y,
       10 * x + passes // 5 AS label_x, 10 * y AS label_y
FROM nodes
"""

# Reference SQL: plot-ready links of every (match, team) network.
MATCH_PASS_LINK_LAYOUT_SQL = f"""
WITH nodes AS ({MATCH_PASS_NETWORK_NODES_SQL}), links AS ({MATCH_PASS_NETWORK_LINKS_SQL})
SELECT l.match_id, l.team_id, l.src_id, l.dst_id, l.passes,
       10 * a.x AS x1, 10 * a.y AS y1, 10 * b.x AS x2, 10 * b.y AS y2,
       least(255, 20 * l.passes) AS alpha
FROM links l
LEFT JOIN nodes a ON a.match_id = l.match_id AND a.team_id = l.team_id AND a.id = l.src_id
LEFT JOIN nodes b ON b.match_id = l.match_id AND b.team_id = l.team_id AND b.id = l.dst_id
"""

# Reference SQL: passes made and received per player per (match, team) network.
MATCH_PASS_INVOLVEMENT_SQL = f"""
WITH kept AS ({_KEPT_ALL}),
ends AS (SELECT match_id, team_id, player_id AS id, 1 AS made, 0 AS received FROM kept
         UNION ALL
         SELECT match_id, team_id, recipient_id, 0, 1 FROM kept),
counts AS (SELECT match_id, team_id, id, sum(made) AS made, sum(received) AS received
           FROM ends WHERE id IS NOT NULL GROUP BY match_id, team_id, id),
totals AS (SELECT match_id, team_id, count(*) AS network_passes FROM kept
           WHERE player_id IS NOT NULL GROUP BY match_id, team_id)
SELECT c.match_id, c.team_id, c.id, CAST(c.made AS BIGINT) AS made,
       CAST(c.received AS BIGINT) AS received,
       CAST(c.made AS DOUBLE) / t.network_passes AS made_share
FROM counts c LEFT JOIN totals t ON c.match_id = t.match_id AND c.team_id = t.team_id
"""
