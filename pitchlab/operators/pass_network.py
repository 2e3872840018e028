"""Pass networks: who passes to whom, and where each passer stands on average.

A network is built from *kept passes*: events of type exactly ``Pass`` with a
recipient. The operators take a ``by`` list of grouping columns; with
``by=[]`` the whole input is one network (one team over a season), with
``by=["match_id", "team_id"]`` every team in every match gets its own network
in the same job. All counts are grouped aggregations with map-side partial
aggregation, so a team that appears in a large share of the events costs one
small partial row per task, not a hot shuffle partition.

Input columns (typed): ``event_type``, ``team_id``, ``player_id``,
``player_name``, ``x``, ``y``, ``recipient_id``, ``recipient_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.session import stage


def kept_passes(events: DataFrame, team_id: int | None = 217) -> DataFrame:
    """Events of type exactly ``Pass`` that have a recipient, for one team.

    ``team_id=None`` keeps every team. Case and spaces in the type matter, so
    ``pass`` and ``Pass `` are not passes.
    """
    cond = (F.col("event_type") == "Pass") & F.col("recipient_id").isNotNull()
    if team_id is not None:
        cond = cond & (F.col("team_id") == F.lit(team_id))
    return events.where(cond)


def pass_endpoints(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both ends of every pass as rows: the passer at the start point and the
    recipient at the end point, duplicates kept. One scan, no union."""
    ends = F.array(
        F.struct(F.col("player_id").alias("id"), F.col("player_name").alias("name"),
                 F.col("x").alias("x"), F.col("y").alias("y"), F.lit("passer").alias("role")),
        F.struct(F.col("recipient_id").alias("id"), F.col("recipient_name").alias("name"),
                 F.col("end_x").alias("x"), F.col("end_y").alias("y"),
                 F.lit("recipient").alias("role")),
    )
    return passes.select(*by, F.inline(ends))


def pass_vertices(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One vertex per player who passed or received, named by the smallest
    name (code-point order) the player carries on these passes."""
    ends = F.array(
        F.struct(F.col("player_id").alias("id"), F.col("player_name").alias("name")),
        F.struct(F.col("recipient_id").alias("id"), F.col("recipient_name").alias("name")),
    )
    return (passes.select(*by, F.inline(ends)).where(F.col("id").isNotNull())
            .groupBy(*by, "id").agg(F.min("name").alias("name")))


def pass_edges(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One directed edge per pass; parallel edges and self-passes stay."""
    return passes.select(*by, F.col("player_id").alias("src_id"),
                         F.col("recipient_id").alias("dst_id"), F.lit("pass").alias("label"))


def pass_triplets(vertices: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each edge with both vertex names (empty text for an unknown vertex).

    Edges are one row per pass, so a busy passer is a hot join key; the
    vertex table (one row per player) is written first, so that Spark knows its
    size and broadcasts it under the session's threshold.
    """
    vertices = stage(vertices, "vertices")
    src = vertices.select(*by, F.col("id").alias("src_id"), F.col("name").alias("src_name"))
    dst = vertices.select(*by, F.col("id").alias("dst_id"), F.col("name").alias("dst_name"))
    return (edges.join(src, [*by, "src_id"], "left").join(dst, [*by, "dst_id"], "left")
            .select(*by, "src_id", F.coalesce("src_name", F.lit("")).alias("src_name"),
                    "dst_id", F.coalesce("dst_name", F.lit("")).alias("dst_name"), "label"))


def pass_player_names(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (passer id, name) pairs; two spellings give two rows."""
    return passes.select(*by, F.col("player_id").alias("id"),
                         F.col("player_name").alias("name")).distinct()


def pass_out_degree(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Passes made per player, from the edge table."""
    return edges.groupBy(*by, F.col("src_id").alias("id")).agg(F.count(F.lit(1)).alias("passes"))


def pass_mean_position(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Integer mean start position per passer: the sum of truncated
    coordinates integer-divided by their count (null without coordinates)."""
    x = F.col("x").try_cast("bigint")
    y = F.col("y").try_cast("bigint")
    agg = (passes.where(F.col("player_id").isNotNull())
           .groupBy(*by, F.col("player_id").alias("id"))
           .agg(F.sum(x).alias("sx"), F.count(x).alias("nx"),
                F.sum(y).alias("sy"), F.count(y).alias("ny")))
    return agg.select(*by, "id", F.expr("CASE WHEN nx > 0 THEN sx div nx END").alias("x"),
                      F.expr("CASE WHEN ny > 0 THEN sy div ny END").alias("y"))


def pass_involvement(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per player: kept passes made, passes received, and the share of the
    network's passes the player made. Both ends come from one scan; the totals
    per network are summed up from the players' counts."""
    ends = pass_endpoints(passes, by).where(F.col("id").isNotNull())
    counts = stage(ends.groupBy(*by, "id").agg(
        F.sum((F.col("role") == "passer").cast("bigint")).alias("made"),
        F.sum((F.col("role") == "recipient").cast("bigint")).alias("received")), "pass_involvement")
    totals = counts.groupBy(*by).agg(F.sum("made").alias("network_passes"))
    keyed = counts if by else counts.withColumn("__all", F.lit(0))
    totals = totals if by else totals.withColumn("__all", F.lit(0))
    joined = keyed.join(totals, list(by) or ["__all"], "left")
    return joined.select(*by, "id", "made", "received",
                         F.try_divide(F.col("made"), F.col("network_passes")).alias("made_share"))


def pass_network_nodes(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Network nodes: every passer's name, mean start position and passes made.

    The mean is an integer mean: the sum of the truncated coordinates
    integer-divided by the count of non-null ones. Only the passer's own start
    points count; a player who only receives has no node. One aggregation
    computes name, both means and the count.
    """
    x = F.col("x").try_cast("bigint")
    y = F.col("y").try_cast("bigint")
    agg = (passes.where(F.col("player_id").isNotNull())
           .groupBy(*by, F.col("player_id").alias("id"))
           .agg(F.min("player_name").alias("name"),
                F.sum(x).alias("sx"), F.count(x).alias("nx"),
                F.sum(y).alias("sy"), F.count(y).alias("ny"),
                F.count(F.lit(1)).alias("passes")))
    return agg.where((F.col("nx") > 0) & (F.col("ny") > 0)).select(
        *by, "id", "name",
        F.expr("sx div nx").alias("x"),
        F.expr("sy div ny").alias("y"),
        "passes")


def pass_network_links(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Passes per ordered (passer, recipient) pair; A to B differs from B to A."""
    return (passes.where(F.col("player_id").isNotNull())
            .groupBy(*by, F.col("player_id").alias("src_id"), F.col("recipient_id").alias("dst_id"))
            .agg(F.count(F.lit(1)).alias("passes")))


def pass_network(passes: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Nodes and links as :func:`pass_network_nodes` and :func:`pass_network_links`
    give them, from one scan: passes are summed up per pair of players and
    written, and the nodes are summed up from the pairs."""
    x, y = F.col("x").try_cast("bigint"), F.col("y").try_cast("bigint")
    pairs = stage(passes.where(F.col("player_id").isNotNull()).groupBy(
        *by, F.col("player_id").alias("src_id"), F.col("recipient_id").alias("dst_id")).agg(
        F.count(F.lit(1)).alias("passes"), F.min("player_name").alias("name"),
        F.sum(x).alias("sx"), F.count(x).alias("nx"), F.sum(y).alias("sy"), F.count(y).alias("ny")), "pass_pairs")
    nodes = pairs.groupBy(*by, F.col("src_id").alias("id")).agg(
        F.min("name").alias("name"), *[F.sum(c).alias(c) for c in ("sx", "nx", "sy", "ny", "passes")])
    return (nodes.where((F.col("nx") > 0) & (F.col("ny") > 0)).select(
        *by, "id", "name", F.expr("sx div nx").alias("x"), F.expr("sy div ny").alias("y"), "passes"),
        pairs.select(*by, "src_id", "dst_id", "passes"))


def pass_node_layout(nodes: DataFrame, scale: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Plot-ready nodes: scaled centre, circle radius and diameter growing with
    passes, the circle's bounding-box corner, and a short label (the last word
    of the name) placed to the right of the circle."""
    cx = F.col("x") * F.lit(scale)
    cy = F.col("y") * F.lit(scale)
    radius = F.expr("passes div 5")
    label = F.substring_index(F.rtrim(F.col("name")), " ", -1)
    return nodes.select(
        *by, "id", label.alias("label"), cx.alias("cx"), cy.alias("cy"),
        radius.alias("radius"), F.expr("(2 * passes) div 5").alias("diameter"),
        (cx - radius).alias("box_x"), (cy - radius).alias("box_y"),
        (cx + radius).alias("label_x"), cy.alias("label_y"))


def pass_link_layout(nodes: DataFrame, links: DataFrame, scale: int = 10,
                     by: Sequence[str] = ()) -> DataFrame:
    """Plot-ready links: both endpoints' scaled positions and an opacity of
    20 per pass, capped at 255. An endpoint without a node (a player who only
    receives) keeps the link with a null position."""
    src = nodes.select(*by, F.col("id").alias("src_id"),
                       (F.col("x") * scale).alias("x1"), (F.col("y") * scale).alias("y1"))
    dst = nodes.select(*by, F.col("id").alias("dst_id"),
                       (F.col("x") * scale).alias("x2"), (F.col("y") * scale).alias("y2"))
    return (links.join(src, [*by, "src_id"], "left").join(dst, [*by, "dst_id"], "left")
            .select(*by, "src_id", "dst_id", "passes", "x1", "y1", "x2", "y2",
                    F.least(F.lit(255).cast("bigint"), F.col("passes") * 20).alias("alpha")))


def _pass_ends(passes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Two rows per pass, one for each player in it, from one scan."""
    both = F.array(
        F.struct(F.col("player_id").alias("player_id"), F.col("player_name").alias("name"),
                 F.lit(1).alias("is_made")),
        F.struct(F.col("recipient_id").alias("player_id"), F.col("recipient_name").alias("name"),
                 F.lit(0).alias("is_made")))
    return passes.select(*by, F.inline(both))


def centrality(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per network and player: name, passes ``made`` and ``received``, their
    ``total`` and ``hub_rank`` (equal totals share a rank)."""
    players = _pass_ends(passes.where(F.col("player_id").isNotNull()), by).groupBy(*by, "player_id").agg(
        F.min("name").alias("name"), F.sum("is_made").alias("made"),
        F.sum(1 - F.col("is_made")).alias("received"), F.count(F.lit(1)).alias("total"))
    # A network has a squad's worth of rows, so ranking one is a small sort.
    return players.withColumn(
        "hub_rank", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("total"))).cast("int"))


def named_links(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Passes per ordered pair of players, with the smallest name that each
    player carries in the network.

    Passes are first counted per pair with the smallest name at either end; the
    names are then completed from those few rows, not from the passes.
    """
    links = stage(passes.where(F.col("player_id").isNotNull()).groupBy(
        *by, F.col("player_id").alias("src_id"), F.col("recipient_id").alias("dst_id")).agg(
        F.min("player_name").alias("from_name"), F.min("recipient_name").alias("to_name"),
        F.count(F.lit(1)).alias("passes")), "pass_links")
    names = links.select(*by, F.inline(F.array(
        F.struct(F.col("src_id").alias("id"), F.col("from_name").alias("name")),
        F.struct(F.col("dst_id").alias("id"), F.col("to_name").alias("name"))))).groupBy(
        *by, "id").agg(F.min("name").alias("name"))
    for side in ("src", "dst"):
        links = links.join(names.select(*by, F.col("id").alias(f"{side}_id"),
                                        F.col("name").alias(f"{side}_name")), [*by, f"{side}_id"])
    return links.select(*by, "src_id", "src_name", "dst_id", "dst_name", "passes")


def name_variants(events: DataFrame) -> DataFrame:
    """Every spelling, with its number of uses, of players who have several."""
    uses = _pass_ends(events, ()).where(
        F.col("player_id").isNotNull() & F.col("name").isNotNull()).groupBy("player_id", "name").agg(
        F.count(F.lit(1)).alias("uses"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("player_id"))
    return uses.withColumn("n", spellings).where("n > 1").drop("n")


def influence(passes: DataFrame, by: Sequence[str] = ("team_id",), damping: float = 0.85) -> DataFrame:
    """How much of each network's passing flows through each player (``influence``).

    A player passes their influence on to those they pass to, in proportion to
    the passes; a share of 1 - ``damping``, and all of players who never pass,
    goes to everyone alike. A network's influences sum to 1. Passes are counted
    per pair of players first, so a task gets one row per pair that occurs in a
    network, however many passes there are.
    """
    by = list(by)
    kinds = {f.name: f.dataType.simpleString() for f in passes.schema}
    links = passes.where(F.col("player_id").isNotNull()).groupBy(*by, "player_id", "recipient_id").agg(
        F.count(F.lit(1)).alias("passes"))

    def solve(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
        players, ends = np.unique(links[["player_id", "recipient_id"]].to_numpy(), return_inverse=True)
        source, target = ends.reshape(-1, 2).T
        n, weight = len(players), links["passes"].to_numpy(dtype=float)
        made = np.bincount(source, weight, n)
        share, silent = weight / made[source], made == 0
        now, before = np.full(n, 1 / n), np.zeros(n)
        while np.abs(now - before).sum() > 1e-14:
            before = now
            now = (1 - damping + damping * now[silent].sum()) / n + damping * np.bincount(
                target, share * now[source], n)
            now /= now.sum()
        return pd.DataFrame({**dict(zip(by, key)), "player_id": players, "influence": now})

    keys = "".join(f"{c} {kinds[c]}, " for c in by)
    return links.groupBy(*by).applyInPandas(solve, f"{keys}player_id {kinds['player_id']}, influence double")
