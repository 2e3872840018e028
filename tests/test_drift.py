"""Channels of EEG recordings against those of all other recordings."""

import numpy as np
import pytest

from pitchlab.operators.drift import channel_drift
from pitchlab.plans import eeg
from pitchlab.sources import tables


def _check(got, values):
    """``values``: per recording and channel, all that count."""
    assert {(r.source_file, r.channel) for r in got} == set(values)
    assert len(got) == len(values)
    for r in got:
        own = np.sort(values[r.source_file, r.channel])
        others = np.sort(np.concatenate([[]] + [
            v for (file, channel), v in values.items() if channel == r.channel and file != r.source_file]))
        assert r.readings == len(own)
        for median, side in ((r.median, own), (r.others_median, others)):
            if not len(side):
                assert median is None
                continue
            assert median in side
            assert (side <= median).mean() >= 0.49 and (side >= median).mean() >= 0.49
        if not len(own) or not len(others):
            assert r.drift is None
            continue
        at = np.concatenate([own, others])
        exact = np.abs(np.searchsorted(own, at, "right") / len(own)
                       - np.searchsorted(others, at, "right") / len(others)).max()
        assert 0 <= r.drift <= 1
        assert r.drift == pytest.approx(exact, abs=0.01)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_drift_of_given_recordings(spark, request, folder):
    folder = request.getfixturevalue(folder)
    readings = tables.eeg_readings(spark, folder).dropDuplicates(["reading_id"]).toPandas()
    values = {(file, c): own[c].dropna().to_numpy() for file, own in readings.groupby("source_file")
              for c in tables.EEG_CHANNELS}
    _check(eeg.eeg_channel_drift(spark, folder).collect(), values)


def test_drift_beside_a_huge_recording(spark):
    # Made-up readings: one recording holds 98 % of them, others a narrow band or
    # a single repeated value, and one has no value at all.
    rng = np.random.default_rng(2)
    parts = {"huge": rng.normal(0, 100, 60_000), "narrow": rng.normal(3, 0.01, 900), "error": np.full(300, -1.0),
             "none": np.full(4, np.nan), "endless": np.array([np.inf, -np.inf, 0.0])}
    rows = [(i, file, float(v)) for i, (file, v) in enumerate((f, v) for f, part in parts.items() for v in part)]
    readings = spark.createDataFrame(rows + rows[:50], "reading_id long, source_file string, a double")
    _check(channel_drift(readings, ["a"]).collect(),
           {(file, "a"): part[~np.isnan(part)] for file, part in parts.items()})


def test_drift_of_one_and_of_no_recording(spark):
    readings = spark.createDataFrame([(1, "f", 1.0, None), (2, "f", 2.0, None)],
                                     "reading_id long, source_file string, a double, b double")
    _check(channel_drift(readings, ["a", "b"]).collect(), {("f", "a"): np.array([1.0, 2.0]), ("f", "b"): np.array([])})
    assert channel_drift(readings.limit(0), ["a", "b"]).isEmpty()
