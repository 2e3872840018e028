"""Grouped player reports: counts and means per group, sorted, optionally top-k.

One operator, :func:`grouped_report`, covers every report; :data:`REPORTS` is
the catalogue of the 36 standard reports. :func:`report_suite` computes the
whole catalogue in a single aggregation over one scan, using grouping sets,
instead of 36 separate scans and shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.functions.ranking import ranked


@dataclass(frozen=True)
class ReportSpec:
    """One report: group key, measures, order and row limit.

    ``measures`` holds ``"players"`` (count of non-null keys, so a null group
    has 0) and ``"avg_<column>"`` (mean of non-null values). ``order`` is None
    for no order, ``"key"`` for the key ascending (nulls first), or a measure,
    sorted descending with nulls last and ties broken by key ascending, nulls
    first.
    """

    title: str
    key: str
    measures: tuple[str, ...]
    order: str | None = None
    limit: int | None = None


_WR = ("avg_wage_eur", "avg_overall")

REPORTS: dict[str, ReportSpec] = {
    "report_foot_count": ReportSpec("Player count per preferred foot", "preferred_foot", ("players",)),
    "report_foot_rating": ReportSpec("Mean rating per preferred foot", "preferred_foot", ("avg_overall",)),
    "report_foot_wage": ReportSpec("Mean wage per preferred foot", "preferred_foot", ("avg_wage_eur",)),
    "report_nation_count": ReportSpec("Player count per nationality", "nationality", ("players",)),
    "report_nation_count_top20": ReportSpec(
        "Top 20 nationalities by player count", "nationality", ("players",), "players", 20),
    "report_nation_by_wage": ReportSpec(
        "Mean wage and rating per nationality, by wage", "nationality", _WR, "avg_wage_eur"),
    "report_nation_by_wage_top10": ReportSpec(
        "Top 10 nationalities by mean wage", "nationality", _WR, "avg_wage_eur", 10),
    "report_nation_by_rating": ReportSpec(
        "Mean wage and rating per nationality, by rating", "nationality", _WR, "avg_overall"),
    "report_nation_by_rating_top10": ReportSpec(
        "Top 10 nationalities by mean rating", "nationality", _WR, "avg_overall", 10),
    "report_club_by_wage": ReportSpec("Mean wage and rating per club, by wage", "club", _WR, "avg_wage_eur"),
    "report_club_by_wage_top10": ReportSpec("Top 10 clubs by mean wage", "club", _WR, "avg_wage_eur", 10),
    "report_club_by_rating_top10": ReportSpec("Top 10 clubs by mean rating", "club", _WR, "avg_overall", 10),
    "report_age_by_count": ReportSpec("Player count per age, by count", "age", ("players",), "players"),
    "report_age_by_wage": ReportSpec("Mean wage per age, by wage", "age", ("avg_wage_eur",), "avg_wage_eur"),
    "report_age_by_rating": ReportSpec("Mean wage and rating per age, by rating", "age", _WR, "avg_overall"),
    "report_body_type_by_wage": ReportSpec(
        "Mean wage and rating per body type, by wage", "body_type", _WR, "avg_wage_eur"),
    "report_body_type_by_rating": ReportSpec(
        "Mean wage and rating per body type, by rating", "body_type", _WR, "avg_overall"),
    "report_penalties_by_wage": ReportSpec(
        "Mean wage per penalties rating, by wage", "mentality_penalties", ("avg_wage_eur",), "avg_wage_eur"),
    "report_penalties_by_rating": ReportSpec(
        "Mean rating per penalties rating, by rating", "mentality_penalties", ("avg_overall",), "avg_overall"),
    "report_aggression_by_wage": ReportSpec(
        "Mean wage per aggression rating, by wage", "mentality_aggression", ("avg_wage_eur",), "avg_wage_eur"),
    "report_aggression_by_rating": ReportSpec(
        "Mean rating per aggression rating, by rating", "mentality_aggression", ("avg_overall",),
        "avg_overall"),
    "report_height_profile": ReportSpec("Mean wage and rating per height", "height_cm", _WR, "key"),
    "report_height_by_wage": ReportSpec(
        "Mean wage and rating per height, by wage", "height_cm", _WR, "avg_wage_eur"),
    "report_weight_by_wage": ReportSpec(
        "Mean wage and rating per weight, by wage", "weight_kg", _WR, "avg_wage_eur"),
    "report_potential_by_rating": ReportSpec(
        "Mean rating per potential, by rating", "potential", ("avg_overall",), "avg_overall"),
    "report_club_by_potential": ReportSpec(
        "Mean potential per club, by potential", "club", ("avg_potential",), "avg_potential"),
    "report_club_by_potential_top10": ReportSpec(
        "Top 10 clubs by mean potential", "club", ("avg_potential",), "avg_potential", 10),
    "report_nation_by_potential": ReportSpec(
        "Mean potential per nationality, by potential", "nationality", ("avg_potential",), "avg_potential"),
    "report_nation_by_potential_top10": ReportSpec(
        "Top 10 nationalities by mean potential", "nationality", ("avg_potential",), "avg_potential", 10),
    "report_age_distribution": ReportSpec("Player count per age", "age", ("players",), "key"),
    "report_value_distribution": ReportSpec("Player count per market value", "value_eur", ("players",), "key"),
    "report_wage_distribution": ReportSpec("Player count per wage", "wage_eur", ("players",), "key"),
    "report_height_distribution": ReportSpec("Player count per height", "height_cm", ("players",), "key"),
    "report_weight_distribution": ReportSpec("Player count per weight", "weight_kg", ("players",), "key"),
    "report_weak_foot_distribution": ReportSpec(
        "Player count per weak-foot rating", "weak_foot", ("players",), "key"),
    "report_reputation_distribution": ReportSpec(
        "Player count per international reputation", "international_reputation", ("players",), "key"),
}

MEASURES = ("players", "avg_wage_eur", "avg_overall", "avg_potential")
SUITE_COLUMNS = ["report", "group_value", *MEASURES, "report_rank"]


def _measure(key: str, measure: str) -> Column:
    if measure == "players":
        return F.count(key).alias("players")
    if not measure.startswith("avg_"):
        raise ValueError(f"unknown measure {measure!r}")
    return F.avg(measure[len("avg_"):]).alias(measure)


def _sort_columns(key: str, order: str) -> list[Column]:
    if order == "key":
        return [F.col(key).asc_nulls_first()]
    return [F.col(order).desc_nulls_last(), F.col(key).asc_nulls_first()]


def grouped_report(df: DataFrame, key: str, measures: tuple[str, ...] | list[str],
                   order: str | None = None, limit: int | None = None) -> DataFrame:
    """Group ``df`` by ``key`` and compute ``measures``; sort and cut if asked.

    The aggregation is two-phase (partial per task, final after the shuffle),
    so only one row per key and task crosses the network; a top-k becomes a
    ``TakeOrderedAndProject`` that keeps ``limit`` rows per task.
    """
    out = df.groupBy(key).agg(*[_measure(key, m) for m in measures])
    if order is not None:
        out = out.orderBy(*_sort_columns(key, order))
    if limit is not None:
        out = out.limit(limit)
    return out


def run_report(players: DataFrame, name: str) -> DataFrame:
    """Run the catalogue report ``name`` on a typed player table."""
    spec = REPORTS[name]
    return grouped_report(players, spec.key, spec.measures, spec.order, spec.limit)


def _catalogue(spark: SparkSession, reports: dict[str, ReportSpec], keys: list[str]) -> DataFrame:
    rows = []
    n = len(keys)
    for name, spec in reports.items():
        # grouping_id() sets a bit for every column left out of the grouping set.
        gid = (1 << n) - 1 - (1 << (n - 1 - keys.index(spec.key)))
        rows.append((name, gid, *[m in spec.measures for m in MEASURES], spec.order, spec.limit))
    schema = ", ".join(["report STRING", "gid BIGINT"] + [f"has_{m} BOOLEAN" for m in MEASURES]
                       + ["sort_by STRING", "top INT"])
    return literal_rows(spark, rows, schema)


def report_suite(players: DataFrame, reports: dict[str, ReportSpec] | None = None) -> DataFrame:
    """All reports of the catalogue as one long table.

    One scan feeds one grouping-sets aggregation (one grouping set per distinct
    report key), so the player table is read and shuffled once however many
    reports there are. The small aggregate is then matched with the catalogue
    (a broadcast of one row per report), ranked per report (a range-sorted
    ranking, so no report's groups need fit one task) and cut to each
    report's limit. ``group_value`` is the group key as text.
    """
    reports = reports or REPORTS
    spark = players.sparkSession
    keys = list(dict.fromkeys(spec.key for spec in reports.values()))
    types = dict(players.dtypes)
    n = len(keys)

    grouped = players.select(*keys, "wage_eur", "overall", "potential").groupingSets(
        [[k] for k in keys], *keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.avg("wage_eur").alias("avg_wage_eur"),
        F.avg("overall").alias("avg_overall"),
        F.avg("potential").alias("avg_potential"),
    )

    def by_gid(value_of) -> Column:
        # One CASE over the grouping id, written as SQL text: a single call
        # to build however many keys there are.
        branches = []
        for i, k in enumerate(keys):
            val = value_of(k)
            if val is not None:
                branches.append(f"WHEN gid = {(1 << n) - 1 - (1 << (n - 1 - i))} THEN {val}")
        return F.expr(f"CASE {' '.join(branches)} END") if branches else F.lit(None)

    numeric = {k for k in keys if types[k] in ("int", "bigint", "smallint", "tinyint")}
    flat = grouped.select(
        "gid",
        by_gid(lambda k: f"CAST(`{k}` AS STRING)").alias("group_value"),
        by_gid(lambda k: f"CAST(`{k}` AS BIGINT)" if k in numeric else None).alias("key_num"),
        by_gid(lambda k: None if k in numeric else f"`{k}`").alias("key_str"),
        F.col("n"), "avg_wage_eur", "avg_overall", "avg_potential",
    ).withColumn("players", F.when(F.col("group_value").isNull(), F.lit(0)).otherwise(F.col("n")))

    catalogue = _catalogue(spark, reports, keys)
    joined = flat.join(F.broadcast(catalogue), "gid")
    sort_value = (F.when(F.col("sort_by") == "players", F.col("players").cast("double"))
                  .when(F.col("sort_by") == "avg_wage_eur", F.col("avg_wage_eur"))
                  .when(F.col("sort_by") == "avg_overall", F.col("avg_overall"))
                  .when(F.col("sort_by") == "avg_potential", F.col("avg_potential")))
    ranks = ranked(joined.withColumn("sort_value", sort_value), ["report"],
                   [F.col("sort_value").desc_nulls_last(), F.col("key_num").asc_nulls_first(),
                    F.col("key_str").asc_nulls_first()], rank_col="report_rank")
    return ranks.where(F.col("top").isNull() | (F.col("report_rank") <= F.col("top"))).select(
        "report", "group_value",
        *[F.when(F.col(f"has_{m}"), F.col(m)).cast("bigint" if m == "players" else "double").alias(m)
          for m in MEASURES],
        F.col("report_rank").cast("int"),
    )
