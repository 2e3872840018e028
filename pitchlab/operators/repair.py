"""Fill the gaps in recordings from the values around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.session import stage


def repair_recordings(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Every reading with all ``channels`` as ``features`` and the number ``repaired``.

    Null, infinite, NaN and negative values are missing. Each is replaced by the
    value at its time on the line between the nearest present values of its
    channel before and after it in the recording (the only one's value at either
    end, null if there is none). Copies of a reading count once.

    A recording may be long, so it is cut into slices by time: a slice fills its
    own gaps, and a small table with the outermost values of every slice serves
    those that reach beyond it.
    """
    slices = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["time", "reading_id"]
    rows = stage(readings.dropDuplicates(["reading_id"]).select("source_file", *order, *[
        F.when((F.col(c) >= 0) & (F.col(c) < float("inf")), F.col(c)).alias(c) for c in channels
    ]).repartitionByRange(slices, "source_file", *order).withColumn("slice", F.spark_partition_id()), "recordings")

    def point(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))

    def nearest(window, column: Column, to: int) -> Column:
        return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, to))

    # The outermost values of each slice, then for each slice those beyond it.
    edges = rows.groupBy("source_file", "slice").agg(
        *[F.max(point(c)).alias(f"last_{c}") for c in channels], *[F.min(point(c)).alias(f"first_{c}") for c in channels])
    recording = Window.partitionBy("source_file")
    beyond = edges.select(
        "source_file", "slice",
        *[nearest(recording.orderBy("slice"), F.col(f"last_{c}"), -1).alias(f"earlier_{c}") for c in channels],
        *[nearest(recording.orderBy(F.desc("slice")), F.col(f"first_{c}"), -1).alias(f"later_{c}") for c in channels])
    within = Window.partitionBy("source_file", "slice")
    placed = rows.select("*", *[
        nearest(within.orderBy(*order), point(c), 0).alias(f"before_{c}") for c in channels], *[
        nearest(within.orderBy(*[F.desc(o) for o in order]), point(c), 0).alias(f"after_{c}") for c in channels])
    placed = placed.join(beyond, ["source_file", "slice"])

    def filled(c: str) -> Column:
        a, b = F.coalesce(f"before_{c}", f"earlier_{c}"), F.coalesce(f"after_{c}", f"later_{c}")
        share = (F.col("time") - a["time"]) / (b["time"] - a["time"])
        return F.coalesce(F.col(c), F.when(a["time"] < b["time"], a["value"] + (b["value"] - a["value"]) * share),
                          a["value"], b["value"])

    gaps = sum((F.col(c).isNull() & filled(c).isNotNull()).cast("int") for c in channels)
    return placed.select("reading_id", "source_file", "time", F.array(*[filled(c) for c in channels]).alias("features"),
                         gaps.alias("repaired"))
