"""Packing documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. A piece of a document
goes to the fullest window that still has room for it (best fit); when none
has, the fullest window is closed and a new one is opened. What is still open
when a partition ends is merged in a second, much smaller pass.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.tokens import TextEncoder
from pitchlab.llm.words import as_bytes
from pitchlab.session import run_dir

_ROWS = 256
_COLUMNS = ("start long, length long, doc_tokens long, ids binary, sequence_id long, "
            "offset long, closed boolean")


class Windows:
    """The open windows of one partition.

    A piece is a tuple ``(id, start, doc_tokens, ids)``. Closed windows come
    out as lists of rows whose offsets leave no gap.
    """

    def __init__(self, capacity: int, most: int, first_sequence: int):
        self.capacity, self.most, self.next = capacity, most, first_sequence
        self.open: list[tuple[int, int, list[tuple]]] = []  # (room, age, pieces) by room

    def rows(self, pieces: list[tuple], closed: bool) -> list[tuple]:
        out, offset = [], 0
        for key, start, total, ids in pieces:
            out.append((key, start, len(ids), total, ids.tobytes(), self.next, offset, closed))
            offset += len(ids)
        self.next += 1
        return out

    def add(self, piece: tuple) -> list[tuple]:
        """Place a piece; returns the rows of the window closed for it, if any."""
        size, done = len(piece[3]), []
        if size == self.capacity:
            return self.rows([piece], True)
        k = bisect.bisect_left(self.open, (size,))
        if k < len(self.open):
            room, age, pieces = self.open.pop(k)
            pieces.append(piece)
        else:
            if len(self.open) == self.most:
                done = self.rows(self.open.pop(0)[2], True)
            room, age, pieces = self.capacity, self.next, [piece]
            while any(age == other for _, other, _ in self.open):
                age += 1
        if room == size:
            return done + self.rows(pieces, True)
        bisect.insort(self.open, (room - size, age, pieces))
        return done

    def leave(self) -> Iterator[list[tuple]]:
        """The windows that are still open, unfinished."""
        for _, _, pieces in self.open:
            yield self.rows(pieces, False)

    def merge(self) -> Iterator[list[tuple]]:
        """Finish the open windows: their pieces fill sequences to the last
        token, cut where one ends, so only the very last one is short."""
        row, room = [], self.capacity
        for _, _, pieces in self.open:
            for key, start, total, ids in pieces:
                while len(ids):
                    row.append((key, start, total, ids[:room]))
                    start, ids, room = start + len(row[-1][3]), ids[room:], room - len(row[-1][3])
                    if not room:
                        yield self.rows(row, True)
                        row, room = [], self.capacity
        if row:
            yield self.rows(row, True)


def _batches(rows: Iterator[list[tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for more in rows:
        held.extend(more)
        if len(held) >= _ROWS:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(id_type: pa.DataType) -> pa.Schema:
    longs = [(n, pa.int64()) for n in ("start", "length", "doc_tokens")]
    return pa.schema([("id", id_type), *longs, ("ids", pa.binary()), ("sequence_id", pa.int64()),
                      ("offset", pa.int64()), ("closed", pa.bool_())])


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, open_windows: int = 64,
         end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of every document, each followed by ``end_id``.

    One row per piece: ``id_col``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` in that sequence. Only documents longer than
    ``capacity`` are cut, and those whose rest is merged at the end. Each
    document, empty and null texts too, has at least its end id. Repeated rows
    are packed once each. A reader pads the few short sequences.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    spark = docs.sparkSession

    def pieces(batches, encode):
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                keys = batch.column(0).to_pylist()
                for key, ids in zip(keys, encode(as_bytes(batch.column(1)))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        yield key, start, len(ids), ids[start:start + capacity].copy()

    def first(batches):
        windows, schema = Windows(capacity, open_windows, TaskContext.get().partitionId() << 32), None

        def rows():
            for piece in pieces(source, TextEncoder(vocabulary).encode):
                yield windows.add(piece)
            yield from windows.leave()

        head = next(batches, None)
        if head is not None:
            schema = _schema(head.schema.field(0).type)
            source = _again(head, batches)
            yield from _batches(rows(), schema)

    def second(batches):
        def rows():
            group, windows = None, None
            for batch in _again(head, batches):
                for now, *piece, ids in zip(*[c.to_pylist() for c in batch.columns]):
                    if now != group:
                        yield from windows.merge() if windows else ()
                        group = now
                        windows = Windows(capacity, open_windows, (1 << 60) + (group << 32))
                    yield windows.add((*piece, np.frombuffer(ids, dtype="<u4")))
            yield from windows.merge()

        head = next(batches, None)
        if head is not None:
            yield from _batches(rows(), _schema(head.schema.field(1).type))

    path = run_dir(spark, "packed")
    packed = docs.select(id_col, text_col).mapInArrow(first, f"id {kind}, {_COLUMNS}")
    packed.write.option("compression", "zstd").parquet(path)
    staged = spark.read.parquet(path)
    rest = staged.filter("not closed")
    # A few dozen windows a partition are left; a task can merge those of many.
    rest = rest.withColumn("group", F.floor(F.shiftright("sequence_id", 32) / 64))
    merged = rest.repartition("group").sortWithinPartitions("sequence_id", "offset").select(
        "group", "id", "start", "doc_tokens", "ids").mapInArrow(second, f"id {kind}, {_COLUMNS}")
    return staged.filter("closed").unionByName(merged).drop("closed").withColumnRenamed("id", id_col)


def _again(head, rest):
    yield head
    yield from rest
