"""How far the sources of each language differ in their choice of words.

Within a language every source is a group. The share of each term in a group,
smoothed and in whole billionths, is compared with its share in every other
source and in the whole language. All arithmetic is on integers, so results
are exact and repeatable.

Most terms have the same pair of counts (in the group, in the language) as many
others, and their value depends on these alone. So terms are not ranked one by
one: each cell of equal counts is evaluated once, cells of equal value are
merged and ranked by how many terms they hold together, and only the cells that
reach the report are expanded into terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.tallies import added_up
from pitchlab.llm.words import as_bytes, word_batches
from pitchlab.session import stage

_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SCALE = (32_000, 31_250)  # a billion in two steps, so that 64 bits suffice
_SMOOTHING = 5


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``n_docs`` from
    documents with ``lang``, ``source`` and ``text``; rows can repeat a key.

    Each group also has one row with an empty term, even without any text.
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs, sources = batch.column(0), batch.column(1)
        pairs = pa.table([langs, sources], names=["lang", "source"]).group_by(
            ["lang", "source"], use_threads=False).aggregate([([], "count_all")])
        zeros = pa.array(np.zeros(pairs.num_rows, dtype=np.int64))
        empty = pa.array([""] * pairs.num_rows)
        yield from pa.table([pairs["lang"], pairs["source"], empty, zeros, zeros], names=names).to_batches()
        place = {pair: k for k, pair in enumerate(zip(pairs["lang"].to_pylist(), pairs["source"].to_pylist()))}
        group = np.array([place[pair] for pair in zip(langs.to_pylist(), sources.to_pylist())], dtype=np.int64)
        for begin, _, words in word_batches(as_bytes(batch.column(2)), separators=_NOT_LETTER):
            if not len(words):
                continue
            hashes, at, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
            doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            own, n = np.unique(doc * len(hashes) + term, return_counts=True)
            cell = group[begin + own // len(hashes)] * len(hashes) + own % len(hashes)
            cell, back = np.unique(cell, return_inverse=True)
            data = words.data.tobytes()
            terms = pa.array([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())],
                             pa.binary()).cast(pa.string())
            in_group = pa.array(cell // len(hashes))
            yield pa.RecordBatch.from_arrays(
                [pairs["lang"].combine_chunks().take(in_group), pairs["source"].combine_chunks().take(in_group),
                 terms.take(pa.array(cell % len(hashes))),
                 pa.array(np.bincount(back, weights=n).astype(np.int64)),
                 pa.array(np.bincount(back).astype(np.int64))], names=names)

    names = ["lang", "source", "term", "n", "n_docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added_up((part for batch in batches for part in count(batch)), names[:3])

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                         "text")
    return filled.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")


def kept_terms(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """``lang``, ``term``, ``lang_n`` and ``sources`` (each source with its ``n``)
    for every term in at least ``min_docs`` documents of the language, and for
    the empty term, which lists all sources."""
    found = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return found.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"),
        F.collect_list(F.struct("source", "n")).alias("sources")).filter(
        (F.col("n_docs") >= min_docs) | (F.col("term") == "")).drop("n_docs")


def _group_totals(terms: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: occurrences of kept terms there (``group_total``)
    and in the language (``lang_total``), and the number of these terms."""
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"),
                                      F.count_if(F.col("term") != "").alias("n_terms"))
    groups = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("group_total"))
    return groups.join(langs, "lang")


def _billionths(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term: 1 + floor(10^9 (n + 5) / (total + 5 terms))."""
    first, second = _SCALE
    scaled, below = first * (n + _SMOOTHING), total + _SMOOTHING * terms
    return 1 + second * F.call_function("div", scaled, below) + F.call_function(
        "div", second * (scaled % below), below)


def _source_pairs(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` (their summed
    differences), in parts that are still to be added up.

    The report lists all pairs of a language's sources, and a task holds as
    many sums.
    """
    below: dict[str, dict[str, int]] = {}
    for r in totals.select("lang", "source", (F.col("group_total") + _SMOOTHING * F.col("n_terms")).alias(
            "below")).toLocalIterator():
        below.setdefault(r.lang, {})[r.source] = r.below

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique().to_pylist():
                rows = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
                names = pa.array(list(below[lang]), pa.string())
                scale = np.array(list(below[lang].values()), dtype=np.int64)
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), dtype=np.int64))
                lists = rows.filter(pc.not_equal(rows["term"], ""))["sources"].combine_chunks()
                if not len(lists):
                    continue
                counts = np.zeros((len(lists), len(names)), dtype=np.int64)
                cells = lists.flatten()
                counts[np.repeat(np.arange(len(lists)), pc.list_value_length(lists)),
                       pc.index_in(cells.field("source"), names)] = cells.field("n")
                first, second = _SCALE
                whole, rest = np.divmod(first * (counts + _SMOOTHING), scale)
                shares = second * whole + second * rest // scale
                for k in range(len(names)):
                    total[k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
        for lang, total in sums.items():
            names = list(below[lang])
            for k, source in enumerate(names):
                others = [i for i in range(len(names)) if i != k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(others), pa.string()), pa.array([source] * len(others), pa.string()),
                     pa.array([names[i] for i in others], pa.string()), pa.array(total[k, others])],
                    names=["lang", "source", "item", "value"])

    return terms.mapInArrow(run, "lang string, source string, item string, value long")


def _leading_terms(terms: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source overuses most: ``lang``, ``source``,
    ``item``, ``value`` and ``rank``."""
    used = terms.filter("term != ''").select("lang", "term", "lang_n", F.inline("sources"))
    cell = ["lang", "source", "n", "lang_n"]
    value = _billionths(F.col("n"), F.col("group_total"), F.col("n_terms")) - _billionths(
        F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    cells = used.groupBy(cell).agg(F.count(F.lit(1)).alias("held")).join(totals, ["lang", "source"]).select(
        *cell, "held", value.alias("value")).filter("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Each value holds a term at least, so no later one than the top-th can matter.
    merged = cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held")).withColumn(
        "place", F.row_number().over(by_value)).filter(F.col("place") <= top)
    before = F.sum("held").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    reached = merged.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < top).select(
        "lang", "source", "value")
    wanted = cells.join(reached, ["lang", "source", "value"]).select(*cell, "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return used.join(wanted, cell).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= top).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def audit(docs: DataFrame, min_docs: int = 30, top: int = 50, lang_col: str = "lang",
          source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Rows ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks all other sources of the language by how far their
    terms differ in all, part ``term`` the ``top`` terms that the source uses
    more than its language does. Terms are runs of letters, with only A-Z
    lowered; each language keeps those in ``min_docs`` documents or more. Null
    texts, languages and sources count as empty ones; repeated rows count each
    time. A source without text has pairs but no terms. Ties go by item.
    """
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       F.col(text_col).alias("text"))
    terms = stage(kept_terms(docs, min_docs), "source_terms")
    totals = stage(_group_totals(terms), "source_totals")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(terms, totals).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(
        _leading_terms(terms, totals, top).withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")
