"""File sources and sinks: header CSVs, nested CSV recordings, text records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.sources.tables import EEG_CHANNELS

SENSOR_FILE_SCHEMA = ", ".join(["time DOUBLE"] + [f"{c} DOUBLE" for c in EEG_CHANNELS])


def read_header_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read comma-separated files with a header line.

    With ``schema`` (a DDL string) columns are typed at the scan and bound by
    position; without it every column is text, named from the header.
    """
    reader = spark.read.option("header", True).option("sep", ",")
    if schema:
        reader = reader.schema(schema).option("enforceSchema", True)
    return reader.csv(path)


def read_sensor_recordings(spark: SparkSession, root: str, depth: int = 3,
                           schema: str = SENSOR_FILE_SCHEMA) -> DataFrame:
    """Read every CSV recording ``depth`` folders below ``root``.

    The fixed schema (``time`` and the 25 channels) is bound by position, not
    by header name; ``NaN`` reads as NaN and an empty field as null. Adds
    ``source_file``, the file's path relative to ``root``.
    """
    root = root.rstrip("/")
    glob = "/".join([root] + ["*"] * depth + ["*.csv"])
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
          .option("nanValue", "NaN").option("mode", "PERMISSIVE").csv(glob))
    path = F.col("_metadata.file_path")
    # The path comes as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    relative = F.regexp_extract(path, r"([^/]+(?:/[^/]+){%d})$" % depth, 1)
    return df.select(relative.alias("source_file"), *df.columns)


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """One record (column ``value``) per line of the text files at ``path``."""
    return spark.read.text(path)


def sql_over_players(players: DataFrame, sql: str, view: str = "fifa") -> DataFrame:
    """Answer SQL text over the player table, registered under ``view``.

    The view is a temporary view of the session, so the query is planned by
    Catalyst like any DataFrame code (pruning, pushdown, partial aggregation).
    """
    players.createOrReplaceTempView(view)
    return players.sparkSession.sql(sql)


def write_predictions_csv(scored: DataFrame, path: str, single_file: bool = False,
                          cols: tuple[str, ...] = ("label", "prediction")) -> None:
    """Write ``label, prediction`` as header CSV, overwriting ``path``.

    By default every task writes its own part. ``single_file`` asks for one
    file, which funnels the rows through one task: use it only for small
    outputs such as a hold-out set's predictions.
    """
    out = scored.select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
