"""Near copies of documents by MinHash with tensored banding.

A document is the set of its shingles (runs of neighbouring words). Two
documents are linked when their sets overlap by at least 80 %. To find such
pairs, each document gets two small collections of short MinHash bands, and
every pair of a band from the first and a band from the second collection is
the key of one hash table: 2 x 12 bands make 144 tables, where plain banding
would have to compute 144 pairs of bands. Two documents at the limit miss each
other in all tables once in 100,000 cases. Candidates are then confirmed on
the full sets.

Most bands occur once, so they are dropped before any table is built. Groups of
copies can be huge, so nodes (documents with equal sets count as one) first meet
only the node with the most exact copies in each table, the likely original.
That joins most of a group at little cost. Among the nodes that share a table with
one they are not joined to, sets that overlap enough also share one of their
rarest shingles (the prefix filter). Every pair that does is compared, unless
sizes or sketches prove it too different, so large groups of texts with a common
passage don't make all their pairs candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.components import components
from pitchlab.llm.words import as_bytes, mix, release_memory, runs, word_batches
from pitchlab.session import small_batches, stage

BANDS = 12
BAND_ROWS = 2
MINS = 2 * BANDS * BAND_ROWS
PERCENT = 80
_SEEDS = mix(np.arange(1, 2 * MINS + 1, dtype=np.uint64)) | np.uint64(1)
_FLAG_BITS = 24
_ROWS = 512
_FEW_PAIRS = 8  # pairs per row up to which comparing all of them at once is cheap


def _shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    for begin, end, found in word_batches(texts):
        hashes = found.hashes()
        for i in range(end - begin):
            own = hashes[found.first[i]:found.first[i + 1]]
            yield np.unique(runs(own, min(words, len(own)))) if len(own) else own


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)
        del batch
    release_memory()


def signatures(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, two sums that identify the set, and its minima."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            sizes, sums, mins = [], [], []
            for shingles in _shingle_sets(as_bytes(batch.column(1)), words):
                sizes.append(len(shingles))
                sums.append((shingles.sum(dtype=np.uint64), mix(shingles ^ _SEEDS[0]).sum(dtype=np.uint64)))
                mins.append([((shingles ^ a) * b).min() >> np.uint64(32) for a, b in zip(
                    _SEEDS[:MINS], _SEEDS[MINS:])] if len(shingles) else [0] * MINS)
            one, two = np.array(sums, dtype=np.uint64).reshape(-1, 2).T.astype(np.int64)
            flat = np.array(mins, dtype=np.uint64).astype(np.uint32).reshape(-1).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(one), pa.array(two),
                 pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, MINS, dtype=np.int32), flat)],
                names=["id", "n_shingles", "set_a", "set_b", "mins"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n_shingles long, set_a long, set_b long, mins array<int>")


def _table_rows(nodes: DataFrame) -> DataFrame:
    """``key``, ``id``, ``copies`` and ``n_shingles`` for every table key of every
    node whose two bands both occur elsewhere."""
    hashes = F.array(*[F.xxhash64(F.lit(k), *[F.get("mins", F.lit(k * BAND_ROWS + r)) for r in range(BAND_ROWS)])
                       for k in range(2 * BANDS)])
    bands = nodes.select("id", "copies", "n_shingles", F.posexplode(hashes).alias("band", "hash"))
    shared = stage(bands.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"),
                   "shared_bands")
    own = bands.join(shared, "hash", "left_semi").groupBy("id", "copies", "n_shingles").agg(
        F.collect_list(F.when(F.col("band") < BANDS, F.col("hash"))).alias("first"),
        F.collect_list(F.when(F.col("band") >= BANDS, F.col("hash"))).alias("second"))
    keys = F.flatten(F.transform("first", lambda a: F.transform("second", lambda b: F.xxhash64(a, b))))
    return own.select("id", "copies", "n_shingles", F.explode(keys).alias("key"))


def _id_flags(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the hashes of the column ``id``."""
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - _FLAG_BITS)
    set_bits = ids.groupBy(F.shiftright(place, 5).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits")).toArrow()
    flags = np.zeros(1 << (_FLAG_BITS - 5), dtype=np.uint32)
    flags[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    return np.unpackbits(flags.view(np.uint8), bitorder="little").astype(bool)


def _likely(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` (column ``id``) whose id is in ``ids``, and a few more,
    found without a shuffle."""
    flags = table.sparkSession.sparkContext.broadcast(np.packbits(_id_flags(ids)))
    columns = table.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(len(columns)).to_numpy()
            yield batch.select(columns).filter(pa.array((flags.value[at >> 3] << (at & 7).astype(np.uint8)) & 128 > 0))

    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - _FLAG_BITS).alias("__place")
    return table.select(*columns, place).mapInArrow(run, table.schema)


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``sketch`` and ``shingles`` of the documents in ``ids``
    and a few more, from their whole texts.

    A bit of the sketch tells whether an odd number of shingles falls on it, so
    two sets differ in at least as many shingles as their sketches do in bits.
    A sketch has two to four bits per shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            sizes, sketches, found = [], [], []
            for shingles in _shingle_sets(as_bytes(batch.column(1)), words):
                bits = max(64, 2 << len(shingles).bit_length())
                odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                sizes.append(len(shingles))
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
                found.append(shingles.tobytes())
            ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(sketches) if sketches else np.zeros(0, np.int64)),
                 pa.array(found, pa.binary())], names=["id", "n_shingles", "sketch", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    return _likely(docs, ids).mapInArrow(run, f"id {kind}, n_shingles long, sketch array<long>, shingles binary")


def _pairs_with_originals(rows: DataFrame) -> DataFrame:
    """Every node beside the likely originals that it meets in two tables: of
    each table key, the node with the most exact copies."""
    first = stage(rows.groupBy("key").agg(
        F.min(F.struct((-F.col("copies")).alias("c"), F.col("id"))).alias("first"),
        F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", F.col("first.id").alias("other")), "originals")
    return rows.join(first, "key").filter("id != other").groupBy("id", "other").agg(
        F.count(F.lit(1)).alias("n")).filter("n > 1").select("id", "other")


def _with_component(rows: DataFrame, joined: DataFrame) -> DataFrame:
    return rows.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))


def _open_nodes(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """The ``id`` of all nodes that share a table key with another component."""
    rows = _with_component(rows, joined)
    mixed = rows.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    return rows.join(mixed.select("key"), "key", "left_semi").select("id").distinct()


def _rare_rows(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """``key``, ``id``, ``n_shingles`` and ``at`` (the place in the node's order, rarest
    first) of the rarest shingles of every node in ``ids``, as far as nodes share them.

    So many count as the rarest that each set that overlaps enough has one of
    them among its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                keys = np.frombuffer(batch.column(1)[k].as_buffer(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch.column(0).take(pa.array(np.full(len(keys), k)))], names=["key", "id"])

    kind = sets.schema["id"].dataType.simpleString()
    nodes = stage(ids, "open_nodes")
    rows = _likely(sets.select("id", "shingles"), nodes).mapInArrow(run, f"key long, id {kind}")
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    own = Window.partitionBy("id")
    order = own.orderBy("n", "key")
    ranked = rows.join(shared, "key").withColumn("place", F.row_number().over(order)).withColumn(
        "n_shared", F.count(F.lit(1)).over(own)).join(sets.select("id", "n_shingles"), "id").join(nodes, "id")
    # What no other node has comes first and finds nothing.
    at = F.col("n_shingles") - F.col("n_shared") + F.col("place") - 1
    return ranked.withColumn("at", at).filter(
        F.col("at") <= F.col("n_shingles") - F.ceil(PERCENT * F.col("n_shingles") / 100)).select(
        "key", "id", "n_shingles", "at")


def _main_parts(rows: DataFrame, step: int) -> DataFrame:
    """For each key with several components its number of rows ``n``, the
    component with most of them (``main``, ``n_main``) and one node of that."""
    parts = rows.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("id", "key", F.lit(step)), "id")).alias("one"))
    return stage(parts.groupBy("key").agg(
        F.max(F.struct("n", "component", F.col("one.id").alias("id"))).alias("most"), F.sum("n").alias("n")).filter(
        "n > most.n").select("key", "n", F.col("most.n").alias("n_main"), F.col("most.component").alias("main"),
                             F.col("most.id").alias("other")), "main_parts")


def _all_open_pairs(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """All pairs of different components that share a key and can overlap enough.

    One side of such a pair is outside the key's main component, so the many
    nodes of a large group are never held against each other.
    """
    rows = rows.join(parts.select("key", "main"), "key")
    a = rows.filter("component != main").select("key", *(F.col(c).alias(f"{c}_a") for c in (
        "id", "n_shingles", "at", "component")))
    both = F.col("n_shingles_a") + F.col("n_shingles")
    # Nothing before the first shared shingle is shared, so the rest must be enough.
    rest = F.least(F.col("n_shingles_a") - F.col("at_a"), F.col("n_shingles") - F.col("at"))
    return a.join(rows, "key").filter(
        (F.col("component_a") != F.col("component")) & ((F.col("component") == F.col("main")) | (
            F.col("id_a") < F.col("id"))) & ((100 + PERCENT) * rest >= PERCENT * both)).select(
        F.col("id_a").alias("id"), F.col("id").alias("other"))


def _differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ. One can be twice as long as the
    other; then its halves are laid over each other first."""
    def folded(x: Column, other: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.when(F.size(x) > F.size(other), F.zip_with(
            F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda u, v: u.bitwiseXOR(v))).otherwise(x)

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda u, v: F.bit_count(u.bitwiseXOR(v))),
                       F.lit(0), lambda so_far, n: so_far + n)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets overlap enough, as ``u`` and ``v``.

    Pairs whose sizes or sketches rule a link out are dropped before any set is
    moved.
    """
    pairs = pairs.filter("id != other").select(
        F.least("id", "other").alias("u"), F.greatest("id", "other").alias("v")).distinct()
    for side in ("u", "v"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)
    small, large = F.least("n_u", "n_v"), F.greatest("n_u", "n_v")
    likely = F.when(100 * small >= PERCENT * large, (100 + PERCENT) * _differing_bits(
        F.col("sketch_u"), F.col("sketch_v")) <= (100 - PERCENT) * (small + large))
    pairs = stage(pairs.filter(likely).select("u", "v"), "candidate_pairs")
    wanted = _likely(sets.select("id", "shingles"), pairs.select(F.col("u").alias("id")).unionByName(
        pairs.select(F.col("v").alias("id"))))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a = np.frombuffer(left.as_buffer(), dtype=np.uint64)
                b = np.frombuffer(right.as_buffer(), dtype=np.uint64)
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                both = int((a[at] == b).sum())
                keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["u"].dataType.simpleString()
    both = pairs.join(wanted.select(F.col("id").alias("u"), F.col("shingles").alias("left")), "u").join(
        wanted.select(F.col("id").alias("v"), F.col("shingles").alias("right")), "v")
    return both.select("u", "v", "left", "right").mapInArrow(confirm, f"u {kind}, v {kind}")


def groups(docs: DataFrame, words: int = 5, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is its own).

    ASCII capitals count as small letters. Documents without words, null texts
    too, have no shingles and stand alone. Rows that repeat an id are rows of
    one document and share its fate.
    """
    with small_batches(docs.sparkSession, _ROWS):
        return _groups(docs, words, id_col, text_col)


def _groups(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    found = stage(signatures(docs, words, id_col, text_col), "signatures")
    # Equal sets are one node, named after its smallest id.
    sets = stage(found.filter("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct_sets")
    nodes = stage(found.join(sets.select(F.col("node").alias("id"), "copies"), "id").select(
        "id", "copies", "n_shingles", "mins").dropDuplicates(["id"]), "distinct_signatures")
    shared = stage(_table_rows(nodes), "table_rows")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    full = stage(_full_sets(texts, shared, words), "shingle_sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stage(_confirmed(pairs, full), "confirmed_links")

    links = confirmed(_pairs_with_originals(shared))
    joined = components(links)
    shared, step, whole = stage(_rare_rows(full, _open_nodes(shared, joined)), "rare_rows"), 0, False
    while not whole:
        rows = _with_component(shared, joined)
        parts = _main_parts(rows, step)
        n, pairs = parts.agg(F.sum("n"), F.sum(F.expr("n * (n - n_main)"))).first()
        if not n:
            break
        whole = pairs <= _FEW_PAIRS * n
        if not whole:  # first try one node of the main component per key
            more = confirmed(rows.join(parts, "key").filter("component != main").select("id", "other"))
            whole = more.isEmpty()
        if whole:
            more = confirmed(_all_open_pairs(rows, parts))
        links = links.unionByName(more)
        joined, step = components(links), step + 1
    labels = sets.join(joined, "node", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    rows = found.select("id", "n_shingles", "set_a", "set_b").join(
        labels, ["n_shingles", "set_a", "set_b"], "left")
    own = F.coalesce("component_id", "id")
    return rows.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"),
                       F.col("id").eqNullSafe(own).alias("kept"))
