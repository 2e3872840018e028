"""Randomised properties: the JVM-side parsers agree with plain Python ones."""

import csv
import io
import math
import random
import re

from pyspark.sql import functions as F

from pitchlab.functions.columns import csv_fields
from pitchlab.streaming.messages import parse_vector

ALPHABET = ['a', 'B', ' ', ',', '"', 'é', '1', '.', '\r', '-']


def _random_line(rng):
    fields = ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 6)))
              for _ in range(rng.randrange(1, 8))]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    line = buf.getvalue()
    if rng.random() < 0.2:
        line += "\r"
    return line


def _python_fields(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return [""]
    return next(csv.reader(io.StringIO(text, newline=""), strict=False))


def test_csv_fields_agree_with_python_csv(spark):
    rng = random.Random(17)
    lines = [_random_line(rng) for _ in range(600)] + ["", ",", '""', '"a,b",c', "\r"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _python_fields(line), repr(line)


def _python_vector(token, dim):
    number = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    dense = re.fullmatch(r"\[([^\[\]()]*)\]", token)
    if dense:
        parts = dense.group(1).split(",")
        if len(parts) != dim or not all(re.fullmatch(number, p) for p in parts):
            return None
        values = [float(p) for p in parts]
        return values if all(math.isfinite(v) for v in values) else None
    sparse = re.fullmatch(rf"\({dim},\[([^\[\]]*)\],\[([^\[\]]*)\]\)", token)
    if not sparse:
        return None
    idx = sparse.group(1).split(",") if sparse.group(1) else []
    vals = sparse.group(2).split(",") if sparse.group(2) else []
    if not all(re.fullmatch(r"[0-9]+", i) for i in idx) or not all(re.fullmatch(number, v) for v in vals):
        return None
    idx = [int(i) for i in idx]
    vals = [float(v) for v in vals]
    if len(set(idx)) != len(idx) or len(idx) != len(vals) or any(i >= dim for i in idx):
        return None
    if not all(math.isfinite(v) for v in vals):
        return None
    out = [0.0] * dim
    for i, v in zip(idx, vals):
        out[i] = v
    return out


def _random_token(rng, dim):
    def num():
        return rng.choice(["1", "-2.5", "3.", ".5", "1e3", "NaN", "x", "", "7d", "1e400", "0"])
    kind = rng.random()
    if kind < 0.45:
        n = dim if rng.random() < 0.7 else rng.choice([dim - 1, dim + 1])
        return "[" + ",".join(num() for _ in range(n)) + "]" + rng.choice(["", "", "\n", ")"])
    if kind < 0.9:
        k = rng.randrange(0, dim + 2)
        idx = [str(rng.randrange(0, dim + 1)) for _ in range(k)]
        vals = [num() for _ in range(k if rng.random() < 0.8 else k + 1)]
        size = dim if rng.random() < 0.9 else dim + 1
        return f"({size},[{','.join(idx)}],[{','.join(vals)}])"
    return rng.choice(["junk", "", "[]", "()", "[1,2,3", "(4,[0],[1])"])


def test_vector_parser_agrees_with_python(spark):
    rng = random.Random(5)
    dim = 4
    tokens = [_random_token(rng, dim) for _ in range(800)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i INT, token STRING")
    got = {r.i: r.v for r in df.select("i", parse_vector(F.col("token"), dim).alias("v")).collect()}
    valid = 0
    for i, token in enumerate(tokens):
        expected = _python_vector(token, dim)
        valid += expected is not None
        assert got[i] == expected, repr(token)
    assert valid > 50


def test_ranks_and_running_sums_agree_with_brute_force(spark):
    from pitchlab.functions.ranking import ranked
    rng = random.Random(3)
    groups = ["a", "b", None]
    data = [(rng.choice(groups), rng.randrange(40), i, rng.randrange(9)) for i in range(2500)]
    df = spark.createDataFrame(data, "g STRING, v INT, id INT, w INT")
    for group, members_of in ((["g"], groups), ([], [...])):
        expected = {}
        for g in members_of:
            run = 0
            members = sorted((d for d in data if g is ... or d[0] == g), key=lambda d: (-d[1], d[2]))
            total = sum(d[3] for d in members)
            for i, d in enumerate(members):
                run += d[3]
                expected[d[2]] = (i + 1, run, total)
        out = ranked(df, group, [F.desc("v"), F.asc("id")], sums=["w"], partitions=7).collect()
        assert {r.id: (r["rank"], r.running_w, r.total_w) for r in out} == expected


def test_very_long_quoted_field(spark):
    from pitchlab.functions.columns import csv_fields
    long = "x," * 50_000 + '""'
    row = spark.createDataFrame([(f'a,"{long}",b',)], "line STRING").select(
        csv_fields(F.col("line")).alias("f")).first()
    assert row.f == ["a", long.replace('""', '"'), "b"]
