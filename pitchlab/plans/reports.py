"""Player report jobs: the 36 catalogue reports and the whole suite.

Each ``report_*`` function reads the player table from a folder of Parquet
tables and returns that report. :func:`player_report_suite` computes all of
them from one typed read and publishes each report as its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators.reports import REPORTS, SUITE_COLUMNS, report_suite, run_report
from pitchlab.session import run_dir
from pitchlab.sources import tables


def _report_job(name: str):
    spec = REPORTS[name]

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return run_report(tables.players(spark, folder), name)

    job.__name__ = name
    job.__doc__ = f"{spec.title}, from the player table in ``folder``."
    return job


report_foot_count = _report_job("report_foot_count")
report_foot_rating = _report_job("report_foot_rating")
report_foot_wage = _report_job("report_foot_wage")
report_nation_count = _report_job("report_nation_count")
report_nation_count_top20 = _report_job("report_nation_count_top20")
report_nation_by_wage = _report_job("report_nation_by_wage")
report_nation_by_wage_top10 = _report_job("report_nation_by_wage_top10")
report_nation_by_rating = _report_job("report_nation_by_rating")
report_nation_by_rating_top10 = _report_job("report_nation_by_rating_top10")
report_club_by_wage = _report_job("report_club_by_wage")
report_club_by_wage_top10 = _report_job("report_club_by_wage_top10")
report_club_by_rating_top10 = _report_job("report_club_by_rating_top10")
report_age_by_count = _report_job("report_age_by_count")
report_age_by_wage = _report_job("report_age_by_wage")
report_age_by_rating = _report_job("report_age_by_rating")
report_body_type_by_wage = _report_job("report_body_type_by_wage")
report_body_type_by_rating = _report_job("report_body_type_by_rating")
report_penalties_by_wage = _report_job("report_penalties_by_wage")
report_penalties_by_rating = _report_job("report_penalties_by_rating")
report_aggression_by_wage = _report_job("report_aggression_by_wage")
report_aggression_by_rating = _report_job("report_aggression_by_rating")
report_height_profile = _report_job("report_height_profile")
report_height_by_wage = _report_job("report_height_by_wage")
report_weight_by_wage = _report_job("report_weight_by_wage")
report_potential_by_rating = _report_job("report_potential_by_rating")
report_club_by_potential = _report_job("report_club_by_potential")
report_club_by_potential_top10 = _report_job("report_club_by_potential_top10")
report_nation_by_potential = _report_job("report_nation_by_potential")
report_nation_by_potential_top10 = _report_job("report_nation_by_potential_top10")
report_age_distribution = _report_job("report_age_distribution")
report_value_distribution = _report_job("report_value_distribution")
report_wage_distribution = _report_job("report_wage_distribution")
report_height_distribution = _report_job("report_height_distribution")
report_weight_distribution = _report_job("report_weight_distribution")
report_weak_foot_distribution = _report_job("report_weak_foot_distribution")
report_reputation_distribution = _report_job("report_reputation_distribution")


def player_report_suite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every report over one typed read of the player table.

    Writes the suite partitioned by report, so each report is its own table
    under ``out/report=<name>``, overwriting earlier output, and returns the
    written rows read back.
    """
    out = out or run_dir(spark, "player_reports")
    report_suite(tables.players(spark, folder)).write.mode("overwrite").partitionBy(
        "report").parquet(out)
    return spark.read.option("basePath", out).parquet(out).select(*SUITE_COLUMNS)


# Reference SQL for each report, for DuckDB over the player table (view ``players``).
PLAYER_REPORT_SQL = {
    "report_foot_count": (
        "SELECT preferred_foot, count(preferred_foot) AS players FROM players GROUP BY preferred_foot"),
    "report_foot_rating": (
        "SELECT preferred_foot, avg(overall) AS avg_overall FROM players GROUP BY preferred_foot"),
    "report_foot_wage": (
        "SELECT preferred_foot, avg(wage_eur) AS avg_wage_eur FROM players GROUP BY preferred_foot"),
    "report_nation_count": (
        "SELECT nationality, count(nationality) AS players FROM players GROUP BY nationality"),
    "report_nation_count_top20": (
        "SELECT nationality, count(nationality) AS players FROM players GROUP BY nationality ORDER BY players DESC NULLS LAST, nationality ASC NULLS FIRST LIMIT 20"),
    "report_nation_by_wage": (
        "SELECT nationality, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY nationality ORDER BY avg_wage_eur DESC NULLS LAST, nationality ASC NULLS FIRST"),
    "report_nation_by_wage_top10": (
        "SELECT nationality, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY nationality ORDER BY avg_wage_eur DESC NULLS LAST, nationality ASC NULLS FIRST LIMIT 10"),
    "report_nation_by_rating": (
        "SELECT nationality, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY nationality ORDER BY avg_overall DESC NULLS LAST, nationality ASC NULLS FIRST"),
    "report_nation_by_rating_top10": (
        "SELECT nationality, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY nationality ORDER BY avg_overall DESC NULLS LAST, nationality ASC NULLS FIRST LIMIT 10"),
    "report_club_by_wage": (
        "SELECT club, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY club ORDER BY avg_wage_eur DESC NULLS LAST, club ASC NULLS FIRST"),
    "report_club_by_wage_top10": (
        "SELECT club, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY club ORDER BY avg_wage_eur DESC NULLS LAST, club ASC NULLS FIRST LIMIT 10"),
    "report_club_by_rating_top10": (
        "SELECT club, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY club ORDER BY avg_overall DESC NULLS LAST, club ASC NULLS FIRST LIMIT 10"),
    "report_age_by_count": (
        "SELECT age, count(age) AS players FROM players GROUP BY age ORDER BY players DESC NULLS LAST, age ASC NULLS FIRST"),
    "report_age_by_wage": (
        "SELECT age, avg(wage_eur) AS avg_wage_eur FROM players GROUP BY age ORDER BY avg_wage_eur DESC NULLS LAST, age ASC NULLS FIRST"),
    "report_age_by_rating": (
        "SELECT age, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY age ORDER BY avg_overall DESC NULLS LAST, age ASC NULLS FIRST"),
    "report_body_type_by_wage": (
        "SELECT body_type, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY body_type ORDER BY avg_wage_eur DESC NULLS LAST, body_type ASC NULLS FIRST"),
    "report_body_type_by_rating": (
        "SELECT body_type, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY body_type ORDER BY avg_overall DESC NULLS LAST, body_type ASC NULLS FIRST"),
    "report_penalties_by_wage": (
        "SELECT mentality_penalties, avg(wage_eur) AS avg_wage_eur FROM players GROUP BY mentality_penalties ORDER BY avg_wage_eur DESC NULLS LAST, mentality_penalties ASC NULLS FIRST"),
    "report_penalties_by_rating": (
        "SELECT mentality_penalties, avg(overall) AS avg_overall FROM players GROUP BY mentality_penalties ORDER BY avg_overall DESC NULLS LAST, mentality_penalties ASC NULLS FIRST"),
    "report_aggression_by_wage": (
        "SELECT mentality_aggression, avg(wage_eur) AS avg_wage_eur FROM players GROUP BY mentality_aggression ORDER BY avg_wage_eur DESC NULLS LAST, mentality_aggression ASC NULLS FIRST"),
    "report_aggression_by_rating": (
        "SELECT mentality_aggression, avg(overall) AS avg_overall FROM players GROUP BY mentality_aggression ORDER BY avg_overall DESC NULLS LAST, mentality_aggression ASC NULLS FIRST"),
    "report_height_profile": (
        "SELECT height_cm, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY height_cm ORDER BY height_cm ASC NULLS FIRST"),
    "report_height_by_wage": (
        "SELECT height_cm, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY height_cm ORDER BY avg_wage_eur DESC NULLS LAST, height_cm ASC NULLS FIRST"),
    "report_weight_by_wage": (
        "SELECT weight_kg, avg(wage_eur) AS avg_wage_eur, avg(overall) AS avg_overall FROM players GROUP BY weight_kg ORDER BY avg_wage_eur DESC NULLS LAST, weight_kg ASC NULLS FIRST"),
    "report_potential_by_rating": (
        "SELECT potential, avg(overall) AS avg_overall FROM players GROUP BY potential ORDER BY avg_overall DESC NULLS LAST, potential ASC NULLS FIRST"),
    "report_club_by_potential": (
        "SELECT club, avg(potential) AS avg_potential FROM players GROUP BY club ORDER BY avg_potential DESC NULLS LAST, club ASC NULLS FIRST"),
    "report_club_by_potential_top10": (
        "SELECT club, avg(potential) AS avg_potential FROM players GROUP BY club ORDER BY avg_potential DESC NULLS LAST, club ASC NULLS FIRST LIMIT 10"),
    "report_nation_by_potential": (
        "SELECT nationality, avg(potential) AS avg_potential FROM players GROUP BY nationality ORDER BY avg_potential DESC NULLS LAST, nationality ASC NULLS FIRST"),
    "report_nation_by_potential_top10": (
        "SELECT nationality, avg(potential) AS avg_potential FROM players GROUP BY nationality ORDER BY avg_potential DESC NULLS LAST, nationality ASC NULLS FIRST LIMIT 10"),
    "report_age_distribution": (
        "SELECT age, count(age) AS players FROM players GROUP BY age ORDER BY age ASC NULLS FIRST"),
    "report_value_distribution": (
        "SELECT value_eur, count(value_eur) AS players FROM players GROUP BY value_eur ORDER BY value_eur ASC NULLS FIRST"),
    "report_wage_distribution": (
        "SELECT wage_eur, count(wage_eur) AS players FROM players GROUP BY wage_eur ORDER BY wage_eur ASC NULLS FIRST"),
    "report_height_distribution": (
        "SELECT height_cm, count(height_cm) AS players FROM players GROUP BY height_cm ORDER BY height_cm ASC NULLS FIRST"),
    "report_weight_distribution": (
        "SELECT weight_kg, count(weight_kg) AS players FROM players GROUP BY weight_kg ORDER BY weight_kg ASC NULLS FIRST"),
    "report_weak_foot_distribution": (
        "SELECT weak_foot, count(weak_foot) AS players FROM players GROUP BY weak_foot ORDER BY weak_foot ASC NULLS FIRST"),
    "report_reputation_distribution": (
        "SELECT international_reputation, count(international_reputation) AS players FROM players GROUP BY international_reputation ORDER BY international_reputation ASC NULLS FIRST"),
}
