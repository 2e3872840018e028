"""Packing whole documents into as few fixed-length sequences as possible.

Which documents share a sequence depends on their lengths alone, and there are
no more lengths than tokens in a sequence. So the plan is made on the number of
pieces of each length: a small table, whatever the size of the corpus. From the
longest piece down, the gap it leaves is looked up among the lengths, the sums
of two and the sums of three lengths that are still available, and all pieces
that such a combination can serve are used up at once. What never fits exactly
is placed best fit. Each pattern of lengths then stands for a run of sequences,
and every piece finds its own from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.ranking import ranked
from pitchlab.llm.tokens import TextEncoder
from pitchlab.llm.words import as_bytes
from pitchlab.session import stage

_ROWS = 1024


def _exact_filling(gap: int, free: np.ndarray, pieces: int, upto: int | None = None) -> tuple[int, ...] | None:
    """That many available lengths, none above ``upto``, that add up to ``gap``;
    longest first.

    ``free`` counts the available pieces of each length.
    """
    upto = min(gap - pieces + 1, len(free) - 1 if upto is None else upto)
    if pieces == 1:
        return (gap,) if gap == upto and free[gap] else None
    if pieces == 2:
        long = np.arange(upto, (gap - 1) // 2, -1)
        fits = (free[long] > 0) & (free[gap - long] > (2 * long == gap))
        k = int(fits.argmax()) if len(fits) else 0
        return (int(long[k]), gap - int(long[k])) if len(fits) and fits[k] else None
    for first in np.flatnonzero(free[:upto + 1])[::-1].tolist():
        if pieces * first < gap:
            break
        free[first] -= 1
        rest = _exact_filling(gap - first, free, pieces - 1, first)
        free[first] += 1
        if rest:
            return (first, *rest)
    return None


def _exact_fit(counts: dict[int, int], capacity: int, most: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns that fill sequences exactly, with up to ``most`` pieces beside
    the longest; best fit for what is left."""
    free = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        free[length] = n
    patterns = [(int(free[capacity]), (capacity,))] if free[capacity] else []
    free[capacity] = 0
    for pieces in range(1, most + 1):
        for length in np.flatnonzero(free)[::-1].tolist():
            while free[length]:
                free[length] -= 1
                filling = _exact_filling(capacity - length, free, pieces, length)
                free[length] += 1
                if not filling:
                    break
                pattern = (length, *filling)
                times = min(int(free[x]) // pattern.count(x) for x in pattern)
                patterns.append((times, pattern))
                for x in pattern:
                    free[x] -= times
    return patterns + _best_fit({x: int(free[x]) for x in np.flatnonzero(free).tolist()}, capacity)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns ``(sequences, lengths)`` that use every piece exactly once.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    Filling one gap with several pieces can use up those that a later one needs,
    so sums of one, two and three lengths are tried, and the plan with the
    fewest sequences is taken.
    """
    return min((_exact_fit(counts, capacity, most) for most in (1, 2, 3)),
               key=lambda patterns: sum(n for n, _ in patterns))


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit from the longest piece down, for all equal pieces at once."""
    rooms: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(left, reverse=True):
        n = left[length]
        for room in sorted(r for r in rooms if r >= length):
            # The fullest sequences first; each takes as many of the pieces as fit.
            fit, groups = room // length, rooms.pop(room)
            while groups and n:
                times, pattern = groups.pop()
                used = min(times, n // fit)
                rest = n - used * fit if used < times else 0
                if used:
                    rooms.setdefault(room - fit * length, []).append((used, pattern + (length,) * fit))
                if rest:
                    rooms.setdefault(room - rest * length, []).append((1, pattern + (length,) * rest))
                if times > used + (rest > 0):
                    groups.append((times - used - (rest > 0), pattern))
                n -= used * fit + rest
            if groups:
                rooms.setdefault(room, []).extend(groups)
            if not n:
                break
        fit = capacity // length
        for times, held in ((n // fit, fit), (1, n % fit)):
            if times and held:
                rooms.setdefault(capacity - held * length, []).append((times, (length,) * held))
    return [group for groups in rooms.values() for group in groups]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, ...]:
    """For runs of equal lengths in a pattern, sorted by length and rank: the
    length, the first rank served, pieces per sequence, first sequence and offset."""
    served: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pattern in patterns:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            per = pattern.count(length)
            rows.append((length, served.get(length, 0), per, sequence, offset))
            served[length] = served.get(length, 0) + times * per
            offset += per * length
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)


def _pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Token ids of all documents, cut only where one exceeds ``capacity``."""
    kind = docs.schema["id"].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(vocabulary).encode
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                doc, piece, ids = [], [], []
                for k, own in enumerate(encode(as_bytes(batch.column(1)))):
                    own = np.append(own, np.uint32(end_id)).astype("<u4")
                    for i, start in enumerate(range(0, len(own), capacity)):
                        doc.append(k)
                        piece.append(i)
                        ids.append(own[start:start + capacity].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()),
                     pa.array([i * capacity for i in piece], pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                     *[pa.array(ids, pa.binary())] * with_ids], names=names)

    return docs.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long"
                           + ", ids binary" * with_ids).withColumn("row", F.monotonically_increasing_id())


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place the token ids of every document, each followed by ``end_id``.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of its
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` there. ``with_ids`` adds ``ids`` (little-endian unsigned 32-bit),
    for which all ids are shuffled once. Only documents longer than
    ``capacity`` are cut, into pieces of that length and a rest. Null texts count
    as empty, and an empty text still has its end id; repeated rows are placed
    once each. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stage(_pieces(docs, vocabulary, capacity, end_id, with_ids), "token_pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    lengths, ranks, per, first, offsets = _places(plan(counts, capacity))
    keys = (lengths << 48) + ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() - 1
            k = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            nth = rank - ranks[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first[k] + nth // per[k]),
                 pa.array(offsets[k] + nth % per[k] * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    order = ranked(pieces.drop("ids"), ["length"], [F.col("row")])
    columns = ["id", "piece", "start", "length", "ids_crc32", "row"]
    kinds = ", ".join(f"{c} {order.schema[c].dataType.simpleString()}" for c in columns)
    placed = order.select(*columns, "rank").mapInArrow(place, f"{kinds}, sequence_id long, offset long")
    if with_ids:
        placed = placed.join(pieces.select("row", "ids"), "row")
    return placed.drop("row").withColumnRenamed("id", id_col)
