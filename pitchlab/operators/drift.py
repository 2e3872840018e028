"""How far each recording's channels lie from those of all other recordings.

Distributions are compared on a grid of values per channel. Two neighbouring
grid values have at most a small share of all readings between them, and also of
all readings without the largest recording. Of a recording and the others taken
together, one always has few values in every gap then, and between two grid
values the difference of their shares cannot grow by more than that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.session import stage

STEPS = 500  # grid values per channel and population
ACCURACY = 10_000  # of the quantile sketches: ranks are off by 1 / ACCURACY at most


def _counted(channel: str):
    return F.when(~F.isnan(channel), F.col(channel))


def recording_medians(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """``readings`` and ``median`` of every ``source_file`` and ``channel``."""
    wide = readings.groupBy("source_file").agg(*[F.struct(
        F.lit(c).alias("channel"), F.count(_counted(c)).alias("readings"),
        F.percentile_approx(_counted(c), 0.5, ACCURACY).alias("median")).alias(c) for c in channels])
    return wide.select("source_file", F.inline(F.array(*channels)))


def _grids(readings: DataFrame, medians: DataFrame, channels: Sequence[str]) -> dict[str, np.ndarray]:
    largest = {r.channel: r.source_file for r in medians.groupBy("channel").agg(
        F.max_by("source_file", F.struct("readings", "source_file")).alias("source_file")).collect()}
    steps = [i / STEPS for i in range(STEPS + 1)]
    found = readings.agg(*[F.percentile_approx(values, steps, ACCURACY) for c in channels for values in (
        _counted(c), F.when(F.col("source_file") != F.lit(largest.get(c)), _counted(c)))]).first()
    return {c: np.unique(np.array((found[2 * i] or []) + (found[2 * i + 1] or []), dtype=float))
            for i, c in enumerate(channels)}


def _histograms(readings: DataFrame, grids: dict[str, np.ndarray]) -> DataFrame:
    """Per recording, channel and grid cell, the number of values and the highest.

    Cell i holds the values above grid value i - 1, up to grid value i.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            file, names = pd.factorize(batch["source_file"])
            for channel, grid in grids.items():
                values = batch[channel].to_numpy(dtype=float)
                there = ~np.isnan(values)
                cells = pd.DataFrame({"file": file[there], "cell": np.searchsorted(grid, values[there]),
                                      "value": values[there]})
                summed = cells.groupby(["file", "cell"])["value"].agg(["size", "max"]).reset_index()
                yield pd.DataFrame({"source_file": names[summed["file"]], "channel": channel,
                                    "cell": summed["cell"], "n": summed["size"], "top": summed["max"]})

    return readings.select("source_file", *grids).mapInPandas(
        count, "source_file string, channel string, cell int, n bigint, top double").groupBy(
        "source_file", "channel", "cell").agg(F.sum("n").alias("n"), F.max("top").alias("top"))


def channel_drift(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """One row per ``source_file`` and ``channel``: ``readings``, ``drift``,
    ``median`` and ``others_median``.

    ``drift`` is the largest difference between the share of the recording's
    values at or below any number and that of all others' values (the
    Kolmogorov-Smirnov distance), at most 0.01 too low. It is null where either
    side has no values. Null and NaN don't count; copies of a reading count once.

    Every task sums up its readings per grid cell. Only the grid and the totals
    per cell, whose size is fixed, pass through the driver.
    """
    readings = stage(readings.select("reading_id", "source_file", *channels).dropDuplicates(
        ["reading_id"]).drop("reading_id"), "drift_readings")
    medians = stage(recording_medians(readings, channels), "recording_medians")
    grids = _grids(readings, medians, channels)
    cells = stage(_histograms(readings, grids), "drift_cells")

    # The highest value of a cell and the highest of any other recording: one of
    # them belongs to the others, whichever recording is compared.
    best = cells.groupBy("channel", "cell").agg(F.max(F.struct("top", "source_file")).alias("best"))
    totals = {channel: (np.zeros(len(grid) + 1, dtype=np.int64), {}) for channel, grid in grids.items()}
    for r in cells.join(best, ["channel", "cell"]).groupBy("channel", "cell").agg(
            F.sum("n").alias("n"), F.first("best").alias("best"),
            F.max(F.when(F.col("source_file") != F.col("best.source_file"), F.col("top"))).alias("next")).collect():
        totals[r.channel][0][r.cell] = r.n
        totals[r.channel][1][r.cell] = (r.best.source_file, r.best.top, r.next)

    def compare(own: pd.DataFrame) -> pd.DataFrame:
        found = []
        for channel, rows in own.groupby("channel"):
            everyone, tops = totals[channel]
            mine = np.zeros_like(everyone)
            mine[rows["cell"]] = rows["n"]
            others = np.cumsum(everyone - mine)
            if others[-1]:
                gaps = np.abs(np.cumsum(mine) / mine.sum() - others / others[-1])
                file, top, runner_up = tops[int(np.searchsorted(others, others[-1] / 2))]
                name = own["source_file"].iloc[0]
                found.append((name, channel, float(gaps.max()), runner_up if file == name else top))
        return pd.DataFrame(found, columns=["source_file", "channel", "drift", "others_median"])

    compared = cells.groupBy("source_file").applyInPandas(
        compare, "source_file string, channel string, drift double, others_median double")
    # A recording without values of its own still has the others' median.
    middles = literal_rows(readings.sparkSession, [
        (c, tops[int(np.searchsorted(np.cumsum(n), n.sum() / 2))][1]) for c, (n, tops) in totals.items() if n.sum()],
        "channel STRING, middle DOUBLE")
    return medians.join(compared, ["source_file", "channel"], "left").join(F.broadcast(middles), "channel", "left").select(
        "source_file", "channel", "readings", "drift", "median",
        F.when(F.col("readings") == 0, F.col("middle")).otherwise(F.col("others_median")).alias("others_median"))
