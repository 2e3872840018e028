"""Feature preparation: codes, reshapes, splits, keeper scores, sensor arrays."""

import pytest
from pyspark.sql import functions as F

from helpers import rows
from pitchlab.operators import features as fx
from pitchlab.sources import tables


def test_frequency_codes_example(spark):
    df = spark.createDataFrame([(None,), ("Hard",), ("Clay",), ("Hard",), ("Grass",)], "s STRING")
    codes = {r.value: r.code for r in fx.frequency_codes(df, ["s"], "null").collect()}
    assert codes == {"Hard": 0, "Clay": 1, "Grass": 2, "null": 3}


def test_frequency_codes_ties_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("e",)], "s STRING")
    codes = fx.frequency_codes(df, ["s"], "na").orderBy("code").collect()
    assert [r.value for r in codes] == ["B", "b", "e", "é"]


def test_value_band_excludes_bounds(spark):
    df = spark.createDataFrame([(150000,), (175000,), (200000,), (None,)], "label BIGINT")
    assert [r.label for r in fx.value_band_filter(df).collect()] == [175000]


def test_sensor_features_skip_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 2.0), (3, float("nan"), 1.0)],
                               "reading_id BIGINT, a DOUBLE, b DOUBLE")
    got = fx.sensor_features(df, ["a", "b"]).collect()
    assert [(r.reading_id, r.features) for r in got] == [(1, [1.0, 2.0])]


def test_entry_codes_mean_one_value_on_both_sides(spark, mid_dir):
    matches = tables.tennis_matches(spark, mid_dir)
    player_rows = fx.tennis_player_rows(matches)
    entries = matches.select(F.inline(F.array(
        F.struct(F.col("match_id"), F.lit(1).alias("label"), F.col("winner_entry").alias("e")),
        F.struct(F.col("match_id"), F.lit(0).alias("label"), F.col("loser_entry").alias("e")))))
    assert player_rows.count() == 2 * matches.count()
    pairs = (player_rows.select("entryIndex").distinct().count(),
             entries.select(F.coalesce("e", F.lit("null"))).distinct().count())
    assert pairs[0] == pairs[1]


def test_hash_split_properties(spark, mid_dir):
    rows_ = fx.tennis_player_rows(tables.tennis_matches(spark, mid_dir))
    a = fx.hash_split(rows_, "match_id", 12345)
    b = fx.hash_split(rows_.repartition(7).orderBy(F.rand(3)), "match_id", 12345)
    c = fx.hash_split(rows_, "match_id", 999)
    side_a = {r.match_id: r.in_training for r in a.collect()}
    side_b = {r.match_id: r.in_training for r in b.collect()}
    side_c = {r.match_id: r.in_training for r in c.collect()}
    assert side_a == side_b and side_a != side_c
    per_match = a.groupBy("match_id").agg(F.countDistinct("in_training").alias("n"))
    assert per_match.where("n > 1").count() == 0


def test_hash_split_share_on_many_keys(spark):
    keys = spark.range(20000).withColumnRenamed("id", "match_id")
    share = fx.hash_split(keys, "match_id", 12345).where("in_training").count() / 20000
    assert abs(share - 0.7) < 0.02


def test_value_features_are_complete_and_ordered(spark, odd_dir):
    feats = fx.player_value_features(tables.players(spark, odd_dir))
    assert feats.columns == ["player_id", *fx.PLAYER_VALUE_FEATURES, "label"]
    assert len(fx.PLAYER_VALUE_FEATURES) == 62
    nulls = feats.select([F.sum(F.col(c).isNull().cast("int")).alias(c)
                          for c in fx.PLAYER_VALUE_FEATURES]).first()
    assert all(v == 0 for v in nulls)
    assert feats.where((F.col("label") <= 150000) | (F.col("label") >= 200000)).count() == 0


def test_goalkeeper_scores_are_exact(spark):
    df = spark.createDataFrame(
        [("K", 30, "N", 70, 73, "C", 1, 1, 1, 66, 67, 68, 69, 63, 1)],
        "short_name STRING, age INT, nationality STRING, overall INT, potential INT, club STRING, "
        "value_eur BIGINT, wage_eur BIGINT, international_reputation INT, gk_diving INT, "
        "gk_handling INT, gk_kicking INT, gk_positioning INT, gk_reflexes INT, player_id BIGINT")
    got = fx.goalkeeper_scores(df).first()
    assert got.gk_score == 66.6 and got.overall_potential == 71.5
    assert fx.goalkeeper_scores(df.withColumn("club", F.lit(None).cast("string"))).count() == 0


def test_per_side_entry_codes(spark):
    # Made-up matches: winners mostly "Q", losers mostly "WC".
    data = [(i, "Hard", "Q" if i < 3 else None, "WC" if i < 4 else "Q") for i in range(5)]
    matches = spark.createDataFrame(data, "match_id BIGINT, surface STRING, winner_entry STRING, "
                                          "loser_entry STRING")
    for c in ("w", "l"):
        for s in fx.SERVE_STATS:
            matches = matches.withColumn(f"{c}_{s}", F.lit(1))
    for c in ("winner", "loser"):
        for s in fx.PLAYER_STATS:
            matches = matches.withColumn(f"{c}_{s}", F.lit(1.0))
    shared = {(r.label, r.entryIndex) for r in fx.tennis_player_rows(matches).collect()}
    apart = fx.tennis_player_rows(matches, per_side_index=True).collect()
    winners = {r.entryIndex for r in apart if r.label == 1}
    losers = {r.entryIndex for r in apart if r.label == 0}
    assert winners == {0.0, 1.0} and losers == {0.0, 1.0}
    assert len({code for _, code in shared}) == 3


def test_sql_over_players(spark, odd_dir):
    from pitchlab.sources.files import sql_over_players
    players = tables.players(spark, odd_dir)
    got = sql_over_players(players, "SELECT preferred_foot, count(preferred_foot) AS n "
                                    "FROM fifa GROUP BY preferred_foot").collect()
    assert sum(r.n for r in got) == players.where("preferred_foot IS NOT NULL").count()


def test_fill_cast_and_assemble(spark):
    df = spark.createDataFrame([("61.5", None, "x", 1), ("junk", "Hard", None, 2)],
                               "a STRING, s STRING, t STRING, n INT")
    filled = fx.fill_categories(df, ["s", "t"], "na").collect()
    assert [(r.s, r.t) for r in filled] == [("na", "x"), ("Hard", "na")]
    doubles = fx.cast_numeric(df, ["a", "n"]).collect()
    assert [(r.a, r.n) for r in doubles] == [(61.5, 1.0), (None, 2.0)]
    ints = fx.cast_numeric(df, ["a"], "int").collect()
    assert [r.a for r in ints] == [61, None]
    nums = spark.createDataFrame([(1.0, 2.0, 3.0)], "x DOUBLE, y DOUBLE, z DOUBLE")
    vec = fx.assemble_features(nums, ["z", "x"]).first().features
    assert list(vec) == [3.0, 1.0]
    filled_numbers = fx.fill_numeric(spark.createDataFrame([(None,), (float("nan"),), (4.0,)],
                                                           "v DOUBLE"), ["v"]).collect()
    assert [r.v for r in filled_numbers] == [0.0, 0.0, 4.0]
