"""Feature preparation: fills, frequency codes, reshapes, splits and vectors.

Everything here is a projection, filter, join or grouped count, so it stays in
whole-stage code generation. Category codes are a small grouped table joined
back by value; it is counted and broadcast when small, with a shuffle join
beyond that size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.ranking import ranked
from pitchlab.session import stage
from pitchlab.sources.tables import EEG_CHANNELS, PLAYER_RATINGS

# ---------------------------------------------------------------- fills, casts


def fill_categories(df: DataFrame, cols: Sequence[str], token: str) -> DataFrame:
    """Replace null in the category columns ``cols`` with the text ``token``."""
    return df.na.fill(token, list(cols))


def cast_numeric(df: DataFrame, cols: Sequence[str], to: str = "double") -> DataFrame:
    """Cast ``cols`` to numbers in one projection; malformed values become null.

    Text goes through ``double`` first so that "61.5" becomes 61 for integer
    targets instead of null.
    """
    wanted = set(cols)
    types = dict(df.dtypes)

    def cast(c: str) -> Column:
        col = F.col(f"`{c}`")
        if types[c] == "string":
            col = col.try_cast("double")
        return col.try_cast(to).alias(c)

    return df.select(*[cast(c) if c in wanted else F.col(f"`{c}`") for c in df.columns])


def fill_numeric(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null and NaN in the numeric columns ``cols`` with ``value``."""
    return df.na.fill(value, list(cols))


# ---------------------------------------------------------- frequency coding


def frequency_codes(df: DataFrame, cols: Sequence[str], null_token: str) -> DataFrame:
    """Frequency codes for several category columns in one pass.

    Returns ``(column_name, value, rows, code)``: null becomes ``null_token``;
    code 0 is the most frequent value, then 1, 2, ... by falling count, ties in
    ascending code-point order. The columns are stacked into (name, value)
    pairs and counted by one grouped aggregation; numbering runs per column
    without putting a column's values in one task.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.col(f"`{c}`").cast("string"),
                                          F.lit(null_token)).alias("value"))
                      for c in cols])
    return codes_from_pairs(df.select(F.inline(pairs)))


def codes_from_pairs(pairs: DataFrame) -> DataFrame:
    """Frequency codes from ``(column_name, value)`` rows, one row per
    occurrence: ``(column_name, value, rows, code)``, numbered per column."""
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    numbered = ranked(counts, ["column_name"], [F.desc("rows"), F.asc("value")], rank_col="code")
    return numbered.select("column_name", "value", "rows", (F.col("code") - 1).cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], null_token: str,
                suffix: str = "_index", names: dict[str, str] | None = None) -> DataFrame:
    """Add a double code column for each category column, from ``codes``.

    A value missing from ``codes`` gets a null code. The output column is
    ``<col><suffix>`` unless ``names`` gives another name. The code table is
    written first: Spark then knows its size in bytes and broadcasts it under
    the session's threshold, so rows are not shuffled by category value (one
    value can hold most rows); a larger one is joined with skew splitting.
    """
    names = names or {}
    codes = stage(codes, "category_codes")
    out = df
    for c in cols:
        key = F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null_token))
        lookup = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"),
            F.col("code").cast("double").alias(names.get(c, f"{c}{suffix}")))
        out = out.withColumn(f"__k_{c}", key).join(
            lookup, F.col(f"__k_{c}") == F.col(f"__v_{c}"), "left").drop(f"__k_{c}", f"__v_{c}")
    return out


# ------------------------------------------------------------------- tennis

SERVE_STATS = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]
PLAYER_STATS = ["seed", "age", "rank", "rank_points"]
TENNIS_FEATURES = SERVE_STATS + PLAYER_STATS + ["surfaceIndex", "entryIndex"]
TENNIS_ROW_COLUMNS = ["match_id", *TENNIS_FEATURES, "label"]
NULL_TOKEN_TENNIS = "null"


def _side(prefix_stat: str, prefix_player: str, label: int) -> Column:
    fields = [F.col("match_id").alias("match_id")]
    fields += [F.col(f"{prefix_stat}_{s}").cast("double").alias(s) for s in SERVE_STATS]
    fields += [F.col(f"{prefix_player}_{s}").cast("double").alias(s) for s in PLAYER_STATS]
    fields += [F.col("surface").alias("surface"), F.col(f"{prefix_player}_entry").alias("entry"),
               F.lit(label).alias("label")]
    return F.struct(*fields)


def tennis_player_rows(matches: DataFrame, per_side_index: bool = False) -> DataFrame:
    """Two rows per match: the winner's (label 1) and the loser's (label 0).

    Both share 15 feature names: nine serve statistics, seed, age, rank, rank
    points (doubles, missing as 0), the surface code and the entry code.
    Surfaces are coded by their count over matches; entries are coded once
    over all produced rows, so one code means one entry on both sides and the
    code cannot give away the label. Null category values code as ``"null"``.
    ``per_side_index=True`` codes winner and loser entries separately, by
    each side's own counts, so one code can mean two entries.
    """
    sides = matches.select(F.inline(F.array(_side("w", "winner", 1), _side("l", "loser", 0))))

    def pair(name: str, col: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"),
                        F.coalesce(F.col(col), F.lit(NULL_TOKEN_TENNIS)).alias("value"))

    # One pass over the matches counts surfaces once per match and entries
    # once per side.
    codes = codes_from_pairs(matches.select(F.inline(F.array(
        pair("surface", "surface"), pair("entry", "winner_entry"), pair("entry", "loser_entry")))))
    coded = apply_codes(sides, codes, ["surface"], NULL_TOKEN_TENNIS,
                        names={"surface": "surfaceIndex"})
    if per_side_index:
        codes = (frequency_codes(matches.select(F.col("winner_entry").alias("w")), ["w"],
                                 NULL_TOKEN_TENNIS)
                 .unionByName(frequency_codes(matches.select(F.col("loser_entry").alias("l")),
                                              ["l"], NULL_TOKEN_TENNIS)))
        side = F.when(F.col("label") == 1, F.lit("w")).otherwise(F.lit("l"))
        key = F.coalesce(F.col("entry"), F.lit(NULL_TOKEN_TENNIS))
        lookup = codes.select(F.col("column_name").alias("__side"), F.col("value").alias("__v"),
                              F.col("code").cast("double").alias("entryIndex"))
        lookup = stage(lookup, "category_codes")
        coded = coded.join(lookup, (side == F.col("__side")) & (key == F.col("__v")), "left")
    else:
        coded = apply_codes(coded, codes, ["entry"], NULL_TOKEN_TENNIS,
                            names={"entry": "entryIndex"})
    filled = fill_numeric(coded, SERVE_STATS + PLAYER_STATS, 0.0)
    return filled.select(*TENNIS_ROW_COLUMNS)


# --------------------------------------------------------------------- splits


def hash_split(df: DataFrame, key: str, seed: int, train: float = 0.7,
               name: str = "in_training") -> DataFrame:
    """Mark rows for training by a seeded hash of ``key``.

    The mark depends only on the key and the seed, so every row of one key
    (both rows of a match, copies of a row) lands on the same side whatever
    the row order or partitioning, and reruns give the same split.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed).cast("bigint")), F.lit(1_000_000))
    return df.withColumn(name, bucket < F.lit(int(round(train * 1_000_000))))


# ------------------------------------------------------------ player value

PLAYER_CATEGORIES = ["preferred_foot", "work_rate", "body_type", "team_position",
                     "nation_position", "player_traits"]
PLAYER_NUMERICS = [
    "age", "height_cm", "weight_kg", "overall", "potential", "wage_eur",
    "international_reputation", "weak_foot", "skill_moves", "release_clause_eur",
    "pace", "shooting", "passing", "dribbling", "defending", "physic",
    "gk_diving", "gk_handling", "gk_kicking", "gk_reflexes", "gk_speed", "gk_positioning",
    *PLAYER_RATINGS,
]
PLAYER_CODE_COLUMNS = [f"{c}_index" for c in PLAYER_CATEGORIES]
PLAYER_VALUE_FEATURES = PLAYER_CODE_COLUMNS + PLAYER_NUMERICS
NULL_TOKEN_PLAYERS = "na"
VALUE_BAND = (150_000, 200_000)


def player_category_codes(players: DataFrame) -> DataFrame:
    """Frequency codes of the six player category columns over the whole table."""
    return frequency_codes(players, PLAYER_CATEGORIES, NULL_TOKEN_PLAYERS)


def value_band_filter(df: DataFrame, low: int = VALUE_BAND[0], high: int = VALUE_BAND[1],
                      col: str = "label") -> DataFrame:
    """Keep rows with ``low < col < high``; both bounds are excluded."""
    return df.where((F.col(col) > low) & (F.col(col) < high))


def player_value_features(players: DataFrame, band: tuple[int, int] | None = VALUE_BAND) -> DataFrame:
    """The value model's rows: ``player_id``, 62 features and ``label``.

    Six category codes (computed over the whole table, before the band) are
    followed by 56 numeric columns as doubles with missing values as 0; the
    label is ``value_eur``. Features and label stay in the same row, so no
    row-position join is needed. ``band`` keeps labels strictly inside it.
    """
    codes = player_category_codes(players)
    rows = players.select("player_id", *PLAYER_CATEGORIES, *PLAYER_NUMERICS,
                          F.col("value_eur").alias("label"))
    if band is not None:
        rows = value_band_filter(rows, *band)
    coded = apply_codes(rows, codes, PLAYER_CATEGORIES, NULL_TOKEN_PLAYERS)
    typed = coded.select("player_id", *PLAYER_CODE_COLUMNS,
                         *[F.col(c).cast("double").alias(c) for c in PLAYER_NUMERICS], "label")
    return fill_numeric(typed, PLAYER_NUMERICS, 0.0)


# ---------------------------------------------------------------- keepers

KEEPER_FIELDS = ["short_name", "age", "nationality", "overall", "potential", "club", "value_eur",
                 "wage_eur", "international_reputation", "gk_diving", "gk_handling",
                 "gk_kicking", "gk_positioning", "gk_reflexes"]
KEEPER_POINT = ["gk_score", "overall_potential"]


def goalkeeper_rows(players: DataFrame) -> DataFrame:
    """Keeper rows: the 14 keeper fields, dropping rows with any of them null."""
    return players.select("player_id", *KEEPER_FIELDS).na.drop(how="any", subset=KEEPER_FIELDS)


def goalkeeper_scores(players: DataFrame) -> DataFrame:
    """Keeper score (mean of diving, handling, kicking, positioning and
    reflexes; not speed) and the mean of overall and potential."""
    keepers = goalkeeper_rows(players)
    skill_sum = (F.col("gk_diving") + F.col("gk_handling") + F.col("gk_kicking")
                 + F.col("gk_positioning") + F.col("gk_reflexes"))
    return keepers.select(
        "player_id", "short_name", "club", "nationality",
        (skill_sum.cast("double") / 5.0).alias("gk_score"),
        ((F.col("overall") + F.col("potential")).cast("double") / 2.0).alias("overall_potential"))


# ----------------------------------------------------------------- sensors


def sensor_features(readings: DataFrame, channels: Sequence[str] = EEG_CHANNELS,
                    keep: Sequence[str] = ("reading_id",)) -> DataFrame:
    """Pack the channels of each complete reading into a ``features`` array.

    Rows with any channel null or NaN are skipped; ``time`` is not used.
    """
    complete = None
    for c in channels:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        complete = ok if complete is None else complete & ok
    return readings.where(complete).select(
        *keep, F.array(*[F.col(c).cast("double") for c in channels]).alias("features"))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an ML vector, in order; a null is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)
