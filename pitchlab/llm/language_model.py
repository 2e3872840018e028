"""Scoring texts with an interpolated n-gram model (deleted interpolation).

The probability of a token mixes the maximum-likelihood estimates of all
orders up to ``order`` and a uniform share for unknown words. The mixture
weights depend on how often the context was seen and are learned by
expectation-maximisation on text that was deleted from the counts.

Documents are dealt to blocks of about equal size. Each block counts its own
n-grams, the counts are added up by ranges of n-gram hashes, and every block
gets back how often its n-grams occur elsewhere. That one number serves twice:
without the block's own counts it is the estimate with the block deleted, with
them it is the count over the whole corpus. No task ever holds the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.words import Words, as_bytes, mix, word_batches
from pitchlab.session import run_dir

BLOCK_BYTES = 8 << 20
MIN_BLOCKS = 8
CONTEXT_BUCKETS = 24
_STEPS = 4  # cells per doubling of a likelihood ratio
_START, _END = (mix(np.array([k], dtype=np.uint64))[0] for k in (101, 102))


@dataclass(frozen=True)
class Model:
    """``weights[b, k]``: share of order ``k`` (0: uniform) after a context of
    frequency bucket ``b``; ``tokens`` and ``types`` of the training text."""

    order: int
    weights: np.ndarray
    tokens: int
    types: int


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: long runs of zeros that compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(
        np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def _grams(words: Words, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each place of each padded text.

    A padded text is ``order - 1`` start marks, its words and one end mark.
    Also returns the text of each place and whether it holds a token (words and
    end marks do, start marks do not).
    """
    sizes = np.diff(words.first)
    pad = order - 1
    begin = np.concatenate([[0], np.cumsum(sizes + order)])
    marks = np.full(begin[-1], _START, dtype=np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes + order)
    place = np.arange(begin[-1]) - begin[text]
    is_word = (place >= pad) & (place < pad + sizes[text])
    marks[is_word] = words.hashes()[words.first[0]:words.first[-1]]
    marks[begin[1:] - 1] = _END
    keys = [marks]
    for k in range(1, order):
        longer = np.zeros_like(marks)
        longer[1:] = keys[-1][:-1]
        keys.append(mix(longer * np.uint64(0x9FB21C651E98DF25) + marks + np.uint64(k)))
    return keys, text, place >= pad


def _counted(token: np.ndarray, k: int, order: int) -> np.ndarray:
    """The places whose n-gram of order ``k`` (from 1) is counted: tokens, and
    for shorter orders the last start mark, which is a context."""
    if k == order:
        return token
    counted = token.copy()
    counted[:-1] |= token[1:]
    return counted


def _count_block(order: int, buckets: int):
    edges = np.array([-(-(b << 64) // buckets) for b in range(1, buckets)], dtype=np.uint64)

    def count(table: pa.Table) -> pa.Table:
        # Texts outside the training set count 0: their n-grams are asked for.
        train = table["train"].to_numpy()
        found: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
        for begin, _, words in word_batches(as_bytes(table["text"])):
            keys, text, token = _grams(words, order)
            for k in range(order):
                at = _counted(token, k + 1, order)
                found[k > 0].append((keys[k][at], train[begin + text[at]]))
        block = table["block"][0].as_py()
        rows = []
        for longer, parts in enumerate(found):
            if not parts:
                continue
            keys, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([p[1] for p in parts]), len(keys))
            cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
            for bucket in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[bucket], cuts[bucket + 1])
                rows.append((bucket, block, bool(longer),
                             _pack(np.diff(keys[part], prepend=np.uint64(0))),
                             _pack(counts[part].astype(np.uint32))))
        columns = list(zip(*rows)) if rows else [[]] * 5
        kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
        return pa.table({n: pa.array(c, type=t) for n, c, t in zip(
            ("bucket", "block", "longer", "keys", "counts"), columns, kinds)})

    return count


def _merge_bucket(table: pa.Table) -> pa.Table:
    """Add up one range of n-grams; tell each block what the others counted."""
    rows, types, tokens = [], 0, 0
    bucket = table["bucket"][0].as_py()
    for longer in (False, True):
        part = table.filter(pa.compute.equal(table["longer"], longer))
        blocks = part["block"].to_pylist()
        keys = [np.cumsum(_unpack(b, np.uint64), dtype=np.uint64) for b in part["keys"].to_pylist()]
        counts = [_unpack(b, np.uint32) for b in part["counts"].to_pylist()]
        if not keys:
            continue
        every, back = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(back, np.concatenate(counts), len(every)).astype(np.int64)
        if not longer:
            real = (every != _START) & (total > 0)
            types, tokens = int(real.sum()), int(total[real].sum())
        at = 0
        for block, own, n in zip(blocks, keys, counts):
            other = total[back[at:at + len(own)]] - n
            at += len(own)
            shared = other > 0
            if shared.any():
                rows.append((block, bucket, longer,
                             _pack(np.diff(own[shared], prepend=np.uint64(0))),
                             _pack(other[shared].astype(np.uint64)), 0, 0))
    rows.append((-1, bucket, False, b"", b"", types, tokens))
    kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    names = ("block", "bucket", "longer", "keys", "counts", "types", "tokens")
    return pa.table({n: pa.array(c, type=t) for n, c, t in zip(names, zip(*rows), kinds)})


def _elsewhere(shared: pa.Table, longer: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts that a block got back."""
    part = shared.filter(pa.compute.equal(shared["longer"], longer)).sort_by("bucket")
    keys = [np.cumsum(_unpack(b, np.uint64), dtype=np.uint64) for b in part["keys"].to_pylist()]
    counts = [_unpack(b, np.uint64) for b in part["counts"].to_pylist()]
    if not keys:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(keys), np.concatenate(counts).astype(np.int64)


class _Block:
    """Counts for every place of a block's texts."""

    def __init__(self, docs: pa.Table, shared: pa.Table, order: int, own: bool):
        texts = as_bytes(docs["text"])
        parts = [(begin, *_grams(words, order)) for begin, _, words in word_batches(texts)]
        self.text = np.concatenate([begin + text for begin, _, text, _ in parts])
        self.token = np.concatenate([token for *_, token in parts])
        self.train = docs["train"].to_numpy()[self.text]
        known = [_elsewhere(shared, longer) for longer in (False, True)]
        self.counts = []
        for k in range(order):
            keys, back = np.unique(np.concatenate([p[1][k] for p in parts]), return_inverse=True)
            other, n = known[k > 0]
            total = np.zeros(len(keys), dtype=np.int64)
            if len(other):
                at = np.minimum(np.searchsorted(other, keys), len(other) - 1)
                total = np.where(other[at] == keys, n[at], 0)
            if own:
                counted = self.train & _counted(self.token, k + 1, order)
                total = total + np.bincount(back[counted], minlength=len(keys))
            self.counts.append(total[back])

    def estimates(self, tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Maximum-likelihood estimates of each token, one row per order from 1,
        and the frequency bucket of its context."""
        at = np.flatnonzero(self.token)
        rows = [self.counts[0][at] / max(tokens, 1)]
        context = np.full(len(at), tokens)
        for k in range(1, len(self.counts)):
            context = self.counts[k - 1][at - 1]
            rows.append(self.counts[k][at] / np.maximum(context, 1))
        bucket = np.minimum(np.log2(context + 1.0).astype(np.int64), CONTEXT_BUCKETS - 1)
        return np.stack(rows), bucket


def fit_weights(cells: np.ndarray, counts: np.ndarray, order: int, steps: int = 200) -> np.ndarray:
    """Mixture weights by expectation-maximisation.

    ``cells[i]`` is the context bucket and, for each order, the estimate as a
    multiple of the uniform probability, in steps of a fourth of a doubling
    (-1: zero). Buckets that saw no deleted text take the weights of the next
    lower bucket that did; without any, all weight is uniform.
    """
    weights = np.zeros((CONTEXT_BUCKETS, order + 1))
    last = np.eye(order + 1)[0]
    for bucket in range(CONTEXT_BUCKETS):
        here = cells[:, 0] == bucket
        if here.any():
            step = cells[here, 1:]
            ratio = np.concatenate([np.ones((len(step), 1)), np.where(
                step < 0, 0.0, 2.0 ** ((step + 0.5) / _STEPS - 32))], axis=1)
            n = counts[here].astype(float)
            last = np.full(order + 1, 1.0 / (order + 1))
            for _ in range(steps):
                share = ratio * last
                share /= share.sum(axis=1, keepdims=True)
                last = (n + 0.0) @ share / n.sum()
            # Some mass always stays with unknown words.
            last = np.maximum(last, np.eye(order + 1)[0] * 1e-4)
            last /= last.sum()
        weights[bucket] = last
    return weights


def _blocks(docs: DataFrame, train: Column, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(MIN_BLOCKS, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train")), blocks


def score_texts(docs: DataFrame, train: Column, order: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every text with a model of the rows where ``train`` holds.

    One row per document: ``id_col``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in the training text), ``train_tokens``,
    ``base_score`` (add-one unigram model) and ``score`` (interpolated model),
    both log10 probabilities of the whole text. ASCII capitals count as small
    letters. A null text is an empty one. Without training text every token has
    probability one over the empty vocabulary plus one, so scores are 0.
    """
    spark = docs.sparkSession
    rows, blocks = _blocks(docs, train, id_col, text_col)
    path = run_dir(spark, "ngram_counts")
    counted = rows.groupBy("block").applyInArrow(
        _count_block(order, blocks),
        "bucket int, block int, longer boolean, keys binary, counts binary")
    counted.groupBy("bucket").applyInArrow(
        _merge_bucket, "block int, bucket int, longer boolean, keys binary, counts binary, "
        "types long, tokens long").write.option("compression", "zstd").parquet(path)
    shared = spark.read.parquet(path)
    total = shared.filter("block = -1").agg(F.sum("types"), F.sum("tokens")).first()
    types, tokens = total[0] or 0, total[1] or 0
    shared = shared.filter("block >= 0").select("block", "bucket", "longer", "keys", "counts")

    def cells(docs_in: pa.Table, shared_in: pa.Table) -> pa.Table:
        if docs_in.num_rows == 0:
            return pa.table({"cell": pa.array([], pa.list_(pa.int32())), "n": pa.array([], pa.int64())})
        rate, bucket = _Block(docs_in, shared_in, order, own=False).estimates(tokens)
        step = np.where(rate > 0, np.floor(
            (np.log2(np.maximum(rate, 1e-300) * (types + 1)) + 32) * _STEPS), -1)
        cell, n = np.unique(np.concatenate([bucket[None], step]).astype(np.int32).T, axis=0,
                            return_counts=True)
        return pa.table({"cell": pa.array(cell.tolist(), pa.list_(pa.int32())), "n": pa.array(n)})

    seen = rows.filter("train").groupBy("block").cogroup(
        shared.groupBy("block")).applyInArrow(cells, "cell array<int>, n long").groupBy(
        "cell").agg(F.sum("n").alias("n")).toArrow()
    weights = fit_weights(np.array(seen["cell"].to_pylist(), dtype=np.int64).reshape(-1, order + 1),
                          seen["n"].to_numpy(), order)
    model = Model(order, weights, tokens, types)
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _score_block(model), f"id {id_type}, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")
    return scored.withColumnRenamed("id", id_col)


def _score_block(model: Model):
    def score(docs: pa.Table, shared: pa.Table) -> pa.Table:
        names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
        if docs.num_rows == 0:
            empty = [pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())] * 2
            return pa.table([docs["id"], *empty], names=["id", *names])
        block = _Block(docs, shared, model.order, own=True)
        rate, bucket = block.estimates(model.tokens)
        text, n = block.text[block.token], docs.num_rows
        seen = block.counts[0][block.token]
        weights = model.weights[bucket]
        chance = weights[:, 0] / (model.types + 1) + np.einsum("ik,ki->i", weights[:, 1:], rate)
        base = np.log10((seen + 1) / (model.tokens + model.types + 1))
        columns = [np.bincount(text, minlength=n), np.bincount(text, seen > 0, n).astype(np.int64),
                   np.full(n, model.tokens, dtype=np.int64), np.bincount(text, base, n),
                   np.bincount(text, np.log10(chance), n)]
        return pa.table([docs["id"], *map(pa.array, columns)], names=["id", *names])

    return score
