"""Command pipes: record framing, failures, empty partitions, placement, reduce."""

import hashlib
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pitchlab.operators import pipes
from pitchlab.plans import pipes as jobs


def _text(spark, values, parts=1):
    return spark.createDataFrame([(v,) for v in values], "value STRING").repartition(parts)


def test_output_split_at_delimiter(spark):
    df = _text(spark, ["x"])
    got = pipes.pipe(df, "printf 'a,,b,,' > \"$OUTPUT\"", delimiter=",").collect()
    assert [r.value for r in got] == ["a", "", "b"]
    assert pipes.pipe(df, ": > \"$OUTPUT\"").count() == 0
    assert pipes.pipe(df, "true").count() == 0


def test_records_reach_command_with_delimiter_after_each(spark):
    df = _text(spark, ["a", "", "b\r", "é"])
    got = pipes.pipe(df.coalesce(1), "od -An -c \"$INPUT\" | tr -s ' ' > \"$OUTPUT\"").collect()
    assert "\\n" in "".join(r.value for r in got)
    same = pipes.pipe(df.coalesce(1), "cat \"$INPUT\" > \"$OUTPUT\"").collect()
    assert [r.value for r in same] == ["a", "", "b\r", "é"]


def test_failure_fails_the_job(spark):
    with pytest.raises(Exception, match="status 3"):
        pipes.pipe(_text(spark, ["a"]), "exit 3").collect()


def test_time_limit(spark):
    with pytest.raises(Exception, match="timed out"):
        pipes.pipe(_text(spark, ["a"]), "sleep 5", timeout=0.5).collect()


def test_command_runs_for_empty_partitions(spark):
    df = spark.createDataFrame([("a",)], "value STRING").repartition(4)
    assert df.rdd.getNumPartitions() == 4
    got = pipes.pipe(df, jobs.COUNT_RECORDS).collect()
    assert sorted(int(r.value) for r in got) == [0, 0, 0, 1]


def test_rows_never_reach_the_command_line(spark):
    df = _text(spark, ["$(touch /tmp/never-made)", "; exit 9"])
    got = pipes.pipe(df, "cat \"$INPUT\" > \"$OUTPUT\"").collect()
    assert len(got) == 2


def test_tree_reduce_sum(spark):
    df = spark.createDataFrame([(str(i),) for i in range(1, 101)], "value STRING").repartition(16)
    assert pipes.reduce_plan(16, 3) == [16, 5, 1]
    got = pipes.tree_reduce(df, jobs.SUM_INTEGERS, depth=3).collect()
    assert [r.value for r in got] == ["5050"]
    one = pipes.tree_reduce(df.coalesce(1), jobs.SUM_INTEGERS, depth=2).collect()
    assert [r.value for r in one] == ["5050"]
    with pytest.raises(ValueError):
        pipes.tree_reduce(df, jobs.SUM_INTEGERS, depth=1)


def test_tree_reduce_wages(spark, odd_dir):
    from pitchlab.sources import tables
    total = tables.players(spark, odd_dir).agg(F.sum("wage_eur")).first()[0]
    assert [r.line for r in jobs.pipe_tree_reduce(spark, odd_dir).collect()] == [str(total)]


def test_by_key_keeps_keys_together(spark, odd_dir):
    got = jobs.pipe_by_key(spark, odd_dir).collect()
    ids = [r.match_id for r in got]
    assert len(ids) == len(set(ids))
    from pitchlab.sources import tables
    expected = {r.match_id: r["count"] for r in
                tables.match_events(spark, odd_dir).groupBy("match_id").count().collect()}
    assert {r.match_id: r.events for r in got} == expected


def test_by_partition_id(spark, odd_dir):
    got = jobs.pipe_by_partition_id(spark, odd_dir).collect()
    assert len(got) == 5
    from pitchlab.sources import tables
    counts = {r.period: r["count"] for r in
              tables.match_events(spark, odd_dir).groupBy("period").count().collect()}
    for r in got:
        if r.records:
            assert r.min_period == r.max_period and counts[r.min_period] == r.records
        else:
            assert r.min_period is None and r.max_period is None


def test_rebalanced_runs(spark, odd_dir):
    got = jobs.pipe_rebalanced(spark, odd_dir).collect()
    from pitchlab.sources import tables
    lines = tables.event_lines(spark, odd_dir).where("line != ''").count()
    assert len(got) == 16 and sum(r.records for r in got) == lines


def test_upper_case_keeps_other_bytes(spark, odd_dir):
    from pitchlab.sources import tables
    lines = [r.line for r in tables.event_lines(spark, odd_dir).where("line != ''").collect()]

    def upper_ascii(s):
        return "".join(c.upper() if "a" <= c <= "z" else c for c in s)

    got = sorted(r.line for r in jobs.pipe_text_records(spark, odd_dir).collect())
    assert got == sorted(upper_ascii(s) for s in lines)


def test_file_pipes(spark):
    files = spark.createDataFrame([("dir/a.txt", "x\ny\n"), ("b.txt", ""), ("c.txt", "one")],
                                  "name STRING, content STRING")
    got = {r.name: r.content for r in jobs.file_newline_counts(files).collect()}
    assert got == {"a.txt": "2\n", "b.txt": "0\n", "c.txt": "0\n"}
    # Made-up payloads, invalid UTF-8 included.
    blobs = spark.createDataFrame([("1.bin", b"\x00\xff"), ("2.bin", b"")],
                                  "name STRING, content BINARY")
    got = {r.name: bytes(r.content) for r in jobs.file_digests(blobs).collect()}
    assert got["1.bin"] == (hashlib.sha256(b"\x00\xff").hexdigest() + "\n").encode()
    assert got["2.bin"] == (hashlib.sha256(b"").hexdigest() + "\n").encode()


@pytest.mark.parametrize("command, tool", [(jobs.SHA256_PER_FILE, "sha256sum"), (jobs.NEWLINES_PER_FILE, "wc")])
def test_one_process_reads_many_files(spark, scratch, command, tool):
    counting = os.path.join(scratch, tool)
    with open(counting, "w") as script:
        script.write(f'#!/bin/sh\necho x >> "{scratch}/runs"\nexec {shutil.which(tool)} "$@"\n')
    os.chmod(counting, 0o755)
    contents = {f"{i} {i}.bin": b"\n" * i for i in range(200)} | {"b \n'c": b"x\n", ".hidden": b"", "-c": b"\n"}
    files = spark.createDataFrame(list(contents.items()), "name string, content binary").coalesce(1)
    got = pipes.pipe(files, command, "binary_files", env={"PATH": f"{scratch}:{os.environ['PATH']}"}).collect()
    assert {r.name: bytes(r.content).decode() for r in got} == {
        name: f"{hashlib.sha256(data).hexdigest() if tool == 'sha256sum' else data.count(10)}\n"
        for name, data in contents.items()}
    with open(f"{scratch}/runs") as runs:
        assert len(runs.readlines()) == 1


def test_file_name_clashes_fail(spark):
    clash = spark.createDataFrame([("x/a.txt", "1"), ("y/a.txt", "2")],
                                  "name STRING, content STRING").coalesce(1)
    with pytest.raises(Exception, match="share the name"):
        jobs.file_newline_counts(clash).collect()
    dup = spark.createDataFrame([("a.txt", "1\n")], "name STRING, content STRING")
    with pytest.raises(ValueError, match="two output files"):
        jobs.require_unique_names(dup.unionByName(dup))


def test_reduce_runs_the_command_once_per_partition_and_level(spark, scratch):
    command = f'echo x >> "{scratch}/runs"; awk \'{{ s += $1 }} END {{ printf "%.0f\\n", s + 0 }}\' "$INPUT" > "$OUTPUT"'
    numbers = spark.range(1, 101, numPartitions=16).selectExpr("CAST(id AS STRING) AS value")
    assert pipes.tree_reduce(numbers, command, 3).first().value == "5050"
    with open(f"{scratch}/runs") as runs:
        assert len(runs.readlines()) == sum(pipes.reduce_plan(16, 3))


def test_sums_stay_exact_beyond_doubles(spark):
    numbers = [2**53 + 1, 2**60 + 7, -5, -3 * 10**18, 999_999_999, 1, 0, -(10**9)]
    records = spark.createDataFrame([(str(n),) for n in numbers], "value string").repartition(3)
    assert [r.value for r in pipes.tree_reduce(records, jobs.SUM_INTEGERS, 3).collect()] == [str(sum(numbers))]
    for n in (-5, -(10**9), 10**9, -(10**18) - 1):
        one = spark.createDataFrame([(str(n),)], "value string").coalesce(1)
        assert pipes.pipe(one, jobs.SUM_INTEGERS).first().value == str(n)
