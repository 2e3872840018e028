import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pitchlab.llm import phrases

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, min_count, longest, top):
    """The report from counts of every run of words."""
    counts, total = defaultdict(Counter), Counter()
    for r in docs:
        lang = "und" if r.lang is None else r.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(SMALL)):
            ws = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(ws)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(ws[i:i + n]) for i in range(len(ws) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 100 * f[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                rows.append((" ".join(p), a, f[p[:k]], f[p[k:]], total[lang], score))
        rows.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, i + 1, *x) for i, x in enumerate(rows[:top])]
    return sorted(out)


@pytest.mark.parametrize("folder, min_count, top", [("sf0.01", 100, 2000), ("odd", 2, 50), ("sf0.001", 7, 2000)])
def test_collocations_match_full_counts(spark, data_root, folder, min_count, top):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    got = sorted(map(tuple, phrases.collocations(docs, min_count, top=top).collect()))
    assert got == expected(docs.collect(), min_count, 5, top)


def test_odd_rows(spark):
    # Rows made up for the test.
    rows = [(None, "New\tYork  city. NEW york"), ("und", "new york city"), ("en", "a a a a, a a"), ("en", None),
            ("en", ""), ("en", " . "), ("x y", "é b É b é b"), ("en", "one\ntwo one\rtwo one two"), ("en", "w")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang STRING, text STRING, n INT")
    for min_count in (1, 2):
        got = sorted(map(tuple, phrases.collocations(docs, min_count, longest=3).collect()))
        assert got == expected(docs.collect(), min_count, 3, 2000)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key(monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK", 400)
    rng = np.random.default_rng(2)
    for _ in range(50):
        keys = rng.zipf(1.2, 20_000) % 5000
        true = np.bincount(keys, minlength=5000)
        summary = phrases.Summary(20_000 // 100 + 1)
        for part in np.array_split(keys, 30):
            own, n = np.unique(part.astype(np.uint32), return_counts=True)
            summary.add(own, n)
        summary.pruned()
        assert len(summary.keys) <= summary.capacity and summary.lost < 100
        have = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
        for key in np.flatnonzero(true).tolist():
            assert have.get(key, 0) <= true[key] <= have.get(key, 0) + summary.lost
        assert set(np.flatnonzero(true >= 100).tolist()) <= set(have)


def test_partial_counts_do_not_follow_the_number_of_files(spark, monkeypatch):
    rows, add_up = spark.sparkContext.accumulator(0), phrases.added_up

    def counted(parts, keys):
        for batch in add_up(parts, keys):
            rows.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(phrases, "added_up", counted)
    docs = spark.range(0, 4000, 1, 40).selectExpr("'en' AS lang", "'one two three four five' AS text")
    found = {r.phrase: r.n for r in phrases.frequent_runs(docs, 100, 3).collect()}
    assert len(found) == 13 and found.pop("") == 20_000 and set(found.values()) == {4000}
    assert 13 <= rows.value <= 13 * 2 * spark.sparkContext.defaultParallelism


def test_numbers_survive_packing():
    numbers = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for own in (numbers, numbers[:1], numbers[:0]):
        assert phrases._unpacked(pa.scalar(phrases._packed(own), pa.binary()), len(own)).tolist() == own.tolist()
