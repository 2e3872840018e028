"""Token sequences written in the order in which training reads them.

A keyed permutation gives each sequence its own slot in a global random order
without any shuffle-sized table of random numbers: a Feistel network permutes
the next larger power of four, and a number that lands outside the range is
sent through again until it falls inside (cycle-walking). Runs of slots are
then written as shards of equal length, so slot ``s`` is row ``s % stride`` of
shard ``s // stride`` and a reader that stopped can go on from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.tokens import TextEncoder
from pitchlab.llm.words import as_bytes, mix
from pitchlab.session import run_dir

ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of the given indices in the order that ``key`` stands for.

    Over all indices below ``size`` the slots are each number below ``size``
    once.
    """
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key % (1 << 64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        return (left << np.uint64(half)) | right

    out = once(np.asarray(index, dtype=np.uint64))
    outside = np.flatnonzero(out >= size)
    while len(outside):
        out[outside] = once(out[outside])
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, length: int, end_id: int,
                    text_col: str) -> DataFrame:
    """The documents' ids one after the other, cut into sequences.

    Rows are ``part``, ``place`` (0, 1, ... within the part), ``n_tokens`` and
    ``ids`` (little-endian unsigned 16-bit, or 32-bit for large vocabularies).
    The last sequence of a part is filled up with ``end_id``; ``n_tokens``
    counts without the filling.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(vocabulary)
        width = "<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        part, place = TaskContext.get().partitionId(), 0
        rest = np.zeros(0, dtype=width)

        def rows(block: np.ndarray, sizes: list[int]) -> pa.RecordBatch:
            ids = [row.tobytes() for row in block]
            places = range(place, place + len(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64()),
                 pa.array(sizes, pa.int32()), pa.array(ids, pa.binary())],
                names=["part", "place", "n_tokens", "ids"])

        for batch in batches:
            texts = as_bytes(batch.column(0))
            for begin in range(0, len(texts), 512):
                found = [rest]
                for ids in encode.encode(texts[begin:begin + 512]):
                    found += [ids.astype(width), np.array([end_id], dtype=width)]
                stream = np.concatenate(found)
                full = len(stream) // length
                if full:
                    yield rows(stream[:full * length].reshape(full, length), [length] * full)
                place += full
                rest = stream[full * length:]
        if len(rest):
            last = np.full((1, length), end_id, dtype=width)
            last[0, :len(rest)] = rest
            yield rows(last, [len(rest)])

    return docs.select(text_col).mapInArrow(
        cut, "part int, place long, n_tokens int, ids binary")


def write_training_order(docs: DataFrame, vocabulary: str, key: int, length: int = 2048,
                         stride: int = 4096, end_id: int = 1, text_col: str = "text",
                         path: str | None = None) -> DataFrame:
    """Write all token sequences as shards in training order and read them back.

    Rows are ``shard``, ``slot``, ``n_tokens`` and ``ids``; each shard is a
    folder ``shard=N`` with one file of ``stride`` slots in order (fewer in the
    last). The order depends on ``key`` and the number of sequences. Null and
    empty texts contribute their end id; an empty table writes no shard.
    """
    spark = docs.sparkSession
    base = path or run_dir(spark, "training_order")
    token_sequences(docs, vocabulary, length, end_id, text_col).write.option(
        "compression", "zstd").parquet(f"{base}/sequences")
    sequences = spark.read.parquet(f"{base}/sequences")
    # One row per input partition is enough to number all sequences.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = sequences.count()

    @F.pandas_udf("long")
    def slot_of(index):
        import pandas as pd

        return pd.Series(permute(index.to_numpy(), total, key))

    slots = sequences.join(F.broadcast(parts), "part").select(
        slot_of(F.col("before") + F.col("place")).alias("slot"), "n_tokens", "ids")
    shards = max(1, -(-total // stride))
    slots.withColumn("shard", F.floor(F.col("slot") / stride)).repartition(
        min(shards, 1 << 20), "shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").option("compression", "zstd").parquet(f"{base}/shards")
    return read_from(spark, f"{base}/shards")


def read_from(spark, shards: str, slot: int = 0, stride: int = 4096) -> DataFrame:
    """The rows of written shards from ``slot`` on; earlier shards are not opened."""
    rows = spark.read.schema("slot long, n_tokens int, ids binary, shard long").parquet(shards)
    return rows.filter((F.col("shard") >= slot // stride) & (F.col("slot") >= slot)).select(
        "shard", "slot", "n_tokens", "ids")
