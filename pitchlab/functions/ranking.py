"""Row numbers and running sums within groups, without one task per group.

A window partitioned by a group puts each whole group in one task. Here the
rows are range-partitioned by (group, order) instead, so one group may span
many tasks; the slice of each row is written down once, each slice is
numbered and summed with a window over that slice alone, and a small table of
per-slice totals (one row per slice and group) gives every slice its offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, group: Sequence[str], order: Sequence[Column],
           sums: Sequence[str] = (), rank_col: str = "rank",
           partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1, 2, ... in ``order`` within each ``group``) and, for
    each column in ``sums``, its running total up to and including the row
    (column ``running_<name>``) and its group total (``total_<name>``).

    ``order`` must be a total order within a group (end it with a unique
    column) so that ranks are repeatable. Rows whose group columns are null
    form a group of their own. An empty ``group`` ranks the whole table.
    """
    from pitchlab.session import stage

    group = list(group)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The slice a row lands in is fixed by writing it down once: the local
    # windows and the offset table must agree on it, even after a retry.
    sliced = stage(df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                   .withColumn("__slice", F.spark_partition_id()), "ranked_slices")
    local = Window.partitionBy("__slice", *group).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sliced.groupBy("__slice", *group).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__t_{c}") for c in sums])
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        F.col("__slice").alias("__at"), *[F.col(g).alias(f"__g_{g}") for g in group],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sums],
        *[F.sum(f"__t_{c}").over(whole).alias(f"total_{c}") for c in sums])
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group],
                  F.col("__slice") == F.col("__at"))
    numbered = sliced.withColumns(
        {"__local_rank": F.row_number().over(local)}
        | {f"__local_{c}": F.sum(c).over(upto) for c in sums})
    out = numbered.join(offsets, same, "left").withColumns(
        {rank_col: (F.col("__off_n") + F.col("__local_rank")).cast("bigint")}
        | {f"running_{c}": F.col(f"__off_{c}") + F.col(f"__local_{c}") for c in sums})
    return out.drop("__slice", "__at", "__local_rank", "__off_n", *[f"__g_{g}" for g in group],
                    *[f"__local_{c}" for c in sums], *[f"__off_{c}" for c in sums])
