import os
import re
from collections import Counter, defaultdict

import pytest

from pitchlab.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, min_docs, top):
    """The audit term by term, without cells."""
    groups, in_docs, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for r in docs:
        lang, source = r.lang or "", r.source or ""
        found = Counter(t.translate(SMALL) for t in TERM.findall(r.text or ""))
        groups[lang].add(source)
        in_docs[lang].update(found.keys())
        counts[lang, source].update(found)
        counts[lang].update(found)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(key):
            total = sum(counts[key][t] for t in kept)
            return {t: 1 + 10**9 * (counts[key][t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, own = shares(lang), {s: shares((lang, s)) for s in sources}
        for s in sources:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources - {s}]
            more = [(t, own[s][t] - whole[t]) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, upto in (("pair", pairs, None), ("term", more, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, i, v, k + 1) for k, (i, v) in enumerate(items[:upto])]
    return sorted(out)


@pytest.mark.parametrize("min_docs, top", [(30, 50), (3, 4)])
def test_audit_matches_term_by_term(spark, small_dir, odd_dir, min_docs, top):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        got = sorted(map(tuple, source_divergence.audit(docs, min_docs, top).collect()))
        assert got == expected(docs.collect(), min_docs, top)


def test_odd_rows(spark, no_docs):
    # Rows made up for the test; the last two columns are named like inner ones.
    rows = [(None, None, None), ("en", "a", "Éa the THE the_x9y"), ("en", "a", "Éa the THE the_x9y"),
            ("en", "b", ""), ("en", None, "the \U0001f600 ffi"), ("fr", "a", "the")]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows],
                                 "lang STRING, source STRING, text STRING, n INT, term STRING")
    for min_docs in (1, 2, 9):
        got = sorted(map(tuple, source_divergence.audit(docs, min_docs).collect()))
        assert got == expected(docs.collect(), min_docs, 50)
    empty = spark.createDataFrame([], docs.schema)
    assert source_divergence.audit(empty).count() == 0


def test_shares_of_very_large_counts(spark):
    from pyspark.sql import functions as F
    n, total, terms = 2 * 10**14, 2.1 * 10**14, 3 * 10**8
    got = spark.range(1).select(source_divergence._billionths(
        F.lit(n), F.lit(int(total)), F.lit(terms))).first()[0]
    assert got == 1 + 10**9 * (n + 5) // (int(total) + 5 * terms)
