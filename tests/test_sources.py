"""File sources and sinks."""

import os

from pitchlab.sources import files
from pitchlab.sources.tables import EEG_CHANNELS


def test_sensor_recordings_three_folders_deep(spark, scratch):
    header = ",".join(["Time"] + [f"c{i}" for i in range(25)])
    row = ",".join(["0.5"] + ["1.25"] * 24 + ["NaN"])
    empty = ",".join(["0.75", ""] + ["2"] * 24)
    for rel, lines in [("s01/day1/trial01/rec_1.csv", [row, empty]), ("s02/day2/trial09/rec_2.csv", [row]),
                       ("s01/day1/rec_x.csv", [row])]:
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write("\n".join([header, *lines]) + "\n")
    got = files.read_sensor_recordings(spark, scratch).collect()
    assert sorted(r.source_file for r in got) == ["s01/day1/trial01/rec_1.csv"] * 2 + [
        "s02/day2/trial09/rec_2.csv"]
    first = [r for r in got if r.time == 0.5][0]
    assert first.af3_theta == 1.25 and first.af4_gamma != first.af4_gamma
    second = [r for r in got if r.time == 0.75][0]
    assert second.af3_theta is None and second.af3_alpha == 2.0
    assert len(got[0]) == 2 + len(EEG_CHANNELS)


def test_predictions_csv_overwrites(spark, scratch):
    scored = spark.createDataFrame([(1, 1.0), (0, 1.0), (1, 0.0)], "label INT, prediction DOUBLE")
    path = f"{scratch}/pred"
    files.write_predictions_csv(scored.repartition(3), path, single_file=True)
    files.write_predictions_csv(scored.repartition(3), path, single_file=True)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["label", "prediction"] and back.count() == 3
    assert len(back.inputFiles()) == 1


def test_header_csv_typed_by_position(spark, scratch):
    path = f"{scratch}/t.csv"
    with open(path, "w") as out:
        out.write("a,b\n1,x\n2,\n")
    got = files.read_header_csv(spark, path, "first INT, second STRING").collect()
    assert [tuple(r) for r in got] == [(1, "x"), (2, None)]
    text = files.read_text_records(spark, path).collect()
    assert [r.value for r in text] == ["a,b", "1,x", "2,"]


def test_recording_paths_with_special_characters(spark, scratch):
    import os

    from pitchlab.sources.files import read_sensor_recordings
    name = "s 1/day+1/é%20/rec_1.csv"
    os.makedirs(os.path.dirname(f"{scratch}/{name}"))
    with open(f"{scratch}/{name}", "w") as out:
        out.write(",".join(f"c{i}" for i in range(26)) + "\n" + ",".join(["1.0"] * 26) + "\n")
    assert read_sensor_recordings(spark, scratch).first().source_file == name
