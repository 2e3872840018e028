"""Phrases whose words occur together more often than chance would have it.

Counting every run of words exactly would need a row for nearly each of them,
although few are frequent. So a first pass only finds out which runs can be:
their hashes are dealt to hash partitions, and each partition keeps a
Misra-Gries summary. With more counters than its mass divided by the threshold,
a summary never loses a run that reaches the threshold, and summaries merge in
any order. A second pass counts the runs that survived, this time exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.tallies import added_up
from pitchlab.llm.words import as_bytes, runs, word_batches
from pitchlab.session import stage

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_APART = _BREAK.copy()
_APART[list(b" \t")] = True
_ROWS = 256  # texts turned into bytes at a time
_BLOCK = 500_000  # runs that a task sums up before it passes them on
_BYTES_PER_PARTITION, _MOST_PARTITION_BITS = 16 << 20, 12
_FILTER_BITS = 27
_TASKS_PER_CORE, _MOST_TASK_BYTES = 2, 1 << 30  # of the exact count


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters once ``pruned``.

    ``keys`` are sorted. The true sum of a key lies between its counter (0 if it
    has none) and that plus ``lost``, which stays below mass / capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_new = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((keys, counts))
        self._n_new += len(keys)
        if self._n_new > max(self.capacity, _BLOCK):
            self.pruned()

    def pruned(self) -> Summary:
        """Merge what was added, then take as much from every counter as leaves
        no more than ``capacity`` of them."""
        parts = [(self.keys, self.counts), *self._new]
        keys = np.concatenate([k for k, _ in parts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], np.concatenate([c for _, c in parts])[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(keys) else counts
        if len(self.keys) > self.capacity:
            at = len(self.keys) - self.capacity - 1
            less = int(np.partition(self.counts, at)[at])
            self.lost += less
            self.counts = self.counts - less
            self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]
        self._new, self._n_new = [], 0
        return self


def _runs_of_words(batch: pa.RecordBatch, longest: int) -> Iterator[tuple]:
    """Per part of the texts: its words, the language of each text, and for each
    number of words the hashes and first words of all runs."""
    if batch.num_rows > _ROWS:
        for at in range(0, batch.num_rows, _ROWS):
            yield from _runs_of_words(batch.slice(at, _ROWS), longest)
        return
    langs = batch.column(0).to_pylist()
    seeds = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
    seed = np.array([seeds[x] for x in langs], dtype=np.uint64)
    for begin, end, words in word_batches(as_bytes(batch.column(1)), separators=_APART):
        if not len(words):
            continue
        own = np.repeat(seed[begin:end], np.diff(words.first))
        piece = np.cumsum(_BREAK[words.data], dtype=np.int32)[words.starts]
        hashes, found = words.hashes(), []
        for n in range(1, min(longest, len(words)) + 1):
            at = np.flatnonzero(piece[:len(piece) - n + 1] == piece[n - 1:])
            found.append((runs(hashes, n)[at] ^ own[at], at))
        yield words, langs[begin:end], found


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, most of them small, byte by byte and compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(raw: pa.BinaryScalar, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(raw.as_buffer(), 4 * size, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4")[:, 0]


def _summed_runs(docs: DataFrame, longest: int, bits: int) -> DataFrame:
    """For blocks of runs and each hash partition (the first ``bits`` of a hash):
    ``part``, ``mass``, ``size``, ``keys`` (the next 32 bits, as steps) and their ``counts``."""
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, n = [], 0
        for batch in batches:
            for _, _, found in _runs_of_words(batch, longest):
                for hashes, _ in found:
                    held.append(hashes >> np.uint64(32 - bits))
                    n += len(hashes)
                if n > _BLOCK:
                    yield np.concatenate(held)
                    held, n = [], 0
        if n:
            yield np.concatenate(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            block, counts = np.unique(block, return_counts=True)
            edges = np.searchsorted(block, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
            parts = np.flatnonzero(np.diff(edges))
            low = block.astype(np.uint32)
            cuts = [slice(edges[p], edges[p + 1]) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([int(counts[c].sum()) for c in cuts], pa.int64()),
                 pa.array([c.stop - c.start for c in cuts], pa.int32()),
                 pa.array([_packed(np.diff(low[c], prepend=np.uint32(0))) for c in cuts], pa.binary()),
                 pa.array([_packed(counts[c]) for c in cuts], pa.binary())],
                names=["part", "mass", "size", "keys", "counts"])

    return docs.mapInArrow(run, "part int, mass long, size int, keys binary, counts binary")


def _survivors(summed: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """A bitmap over the first bits of all hashes: set where a run can reach
    ``min_count``. Its size is fixed, however many there are."""
    masses = dict(summed.groupBy("part").agg(F.sum("mass")).collect())
    n_flags = 1 << (_FILTER_BITS - bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, size, keys, counts in zip(*batch.columns):
                part, size = part.as_py(), size.as_py()
                if part not in summaries:
                    summaries[part] = Summary(masses[part] // min_count + 1)
                summaries[part].add(np.cumsum(_unpacked(keys, size), dtype=np.uint32),
                                    _unpacked(counts, size).astype(np.int64))
        for part, summary in summaries.items():
            summary.pruned()
            can = summary.keys[summary.counts + summary.lost >= min_count]
            flags = np.zeros(n_flags, dtype=bool)
            flags[can >> np.uint32(32 - _FILTER_BITS + bits)] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(flags).tobytes()], pa.binary())],
                names=["part", "flags"])

    flags = np.zeros((1 << bits, n_flags // 8), dtype=np.uint8)
    dealt = summed.select("part", "size", "keys", "counts").repartition(1 << bits, "part")
    for part, own in dealt.mapInArrow(run, "part int, flags binary").toLocalIterator():
        flags[part] = np.frombuffer(own, dtype=np.uint8)
    return flags.reshape(-1)


def _partial_counts(docs: DataFrame, flags: Broadcast, longest: int, text_bytes: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all runs that ``flags`` lets through, added
    up by each task, and the number of all words as that of the empty phrase.

    Nearly every task meets nearly every frequent run, so the rows are as many as
    both multiplied. Tasks therefore follow the cores, not the files of the table,
    until one of them would have to read too much.
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        can = flags.value
        for words, langs, found in _runs_of_words(batch, longest):
            sizes = np.diff(words.first).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array([""] * len(langs)), pa.array([0] * len(langs), pa.int32()),
                 pa.array(sizes, pa.int64())], names=names)
            doc = np.repeat(np.arange(len(langs)), sizes)
            data, starts, ends = words.data.tobytes(), words.starts, words.ends
            for n, (hashes, at) in enumerate(found, 1):
                place = hashes >> np.uint64(64 - _FILTER_BITS)
                hit = np.flatnonzero((can[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128)
                _, first, times = np.unique(hashes[hit], return_index=True, return_counts=True)
                first = at[hit[first]]
                spans = zip(starts[first].tolist(), ends[first + n - 1].tolist())
                phrases = [data[a:b] for a, b in spans] if n == 1 else [b" ".join(data[a:b].split()) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[i] for i in doc[first].tolist()], pa.string()),
                     pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(first), n, dtype=np.int32)), pa.array(times.astype(np.int64))], names=names)

    names = ["lang", "phrase", "words", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added_up((part for batch in batches for part in count(batch)), names[:3])

    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(max(_TASKS_PER_CORE * cores, text_bytes // _MOST_TASK_BYTES)).mapInArrow(
        run, "lang string, phrase string, words int, n long")


def frequent_runs(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (their number) and ``n`` of all runs of up to
    ``longest`` words that occur ``min_count`` times or more in their language,
    and of the empty phrase, which stands for all words."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(_MOST_PARTITION_BITS, (size // _BYTES_PER_PARTITION).bit_length())
    spark = docs.sparkSession
    flags = spark.sparkContext.broadcast(
        _survivors(stage(_summed_runs(docs, longest, bits), "summed_runs"), min_count, bits))
    found = stage(_partial_counts(docs, flags, longest, size).groupBy(
        "lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(
        (F.col("n") >= min_count) | (F.col("words") == 0)), "frequent_runs")
    flags.destroy()  # written down, so no task needs the bitmap again
    return found


def _part(first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice("split", first, size), " ")


def _cut_scores(found: DataFrame) -> DataFrame:
    """Each phrase of several words with its worst cut: ``a`` occurrences, ``l``
    and ``r`` of its parts, ``n`` words in all and ``score``."""
    total = found.filter("words = 0").select("lang", F.col("n").alias("total"))
    cuts = found.filter("words > 1").withColumn("split", F.split("phrase", " ")).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "words", F.col("n").alias("a"), "cut", _part(F.lit(1), F.col("cut")).alias(
        "left"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])

    def whole(x: Column) -> Column:
        return x.cast("decimal(38,0)")

    # The products need up to 128 bits.
    score = F.call_function("div", 1000 * whole(F.col("a")) * F.col("total"), whole(F.col("l")) * F.col("r"))
    scored = cuts.join(total, "lang").withColumn("score", score)
    return scored.groupBy("lang", "phrase", "words").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("worst")).select(
        "lang", "phrase", "words", "worst.*").drop("cut")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``.

    Phrases have 2 to ``longest`` words, don't cross punctuation or line ends,
    and occur ``min_count`` times or more; only A-Z are lowered. The score tells
    how many thousandths as often as by chance the two parts of the worst cut
    meet. A phrase that only occurs inside a longer one is left out. Ties go by
    occurrences, then by phrase. Texts without a language count as ``und``, null
    texts as empty; repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_col).alias("text"))
    found = frequent_runs(docs, min_count, longest)
    # What a longer phrase covers entirely, one a word longer covers as well.
    longer = found.filter("words > 2").withColumn("split", F.split("phrase", " "))
    inner = longer.select("lang", F.col("n").alias("a"), F.explode(F.array(
        _part(F.lit(1), F.col("words") - 1), _part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return _cut_scores(found).join(inner, ["lang", "phrase", "a"], "left_anti").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
