"""Fingerprints of documents as sums over their paragraphs.

A paragraph is hashed to a wide vector and a document's fingerprint is the sum
of its paragraphs' vectors, each lane modulo a power of 2. Sums do not depend on the
order of paragraphs, and a paragraph can be added to or taken from a
fingerprint without reading the rest of the document.

The vector has three parts. Every paragraph changes all the dense lanes, which
make equal fingerprints of different texts practically impossible, and adds one
to the count lane. It changes only one of the many sparse lanes, so the share of
sparse lanes in which two documents agree tells how many paragraphs differ, and
with the counts how many they have in common. The sparse lanes form levels, each
fed by half as many paragraphs as the one before, so that very long texts leave
some level readable.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.session import stage

DENSE = 4
_DIGITS, _BASE = 5, 4  # a sparse lane is found digit by digit
SPARSE = _BASE ** _DIGITS
LEVELS = 8
PER_LEVEL = SPARSE // LEVELS
LANES = DENSE + 1 + SPARSE
MODULUS, SPARSE_MODULUS = 1 << 32, 1 << 8


def paragraphs(text: Column) -> Column:
    """The lines of a text that are not empty; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def _lane(digest: Column, lane: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(lane)), F.lit(MODULUS))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def multiset_sum(items: Column) -> Column:
    """The lane sums of an array of texts (array of ``LANES`` bigints)."""
    def total(values: Column, value: Callable[[Column], Column], modulus: int = MODULUS) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"),
                           lambda so_far, v: F.pmod(so_far + value(v), F.lit(modulus)))

    def sparse(hashed: Column, digits: int) -> Column:
        if not digits:
            return F.array(total(hashed, lambda h: h["value"], SPARSE_MODULUS))
        below = _BASE ** (digits - 1)

        def part(digit: Column) -> Column:
            own = F.filter(hashed, lambda h: F.floor(h["spot"] / below) % _BASE == digit)
            return _once(own, lambda found: F.when(
                F.size(found) == 0, F.array_repeat(F.lit(0).cast("bigint"), below)).otherwise(
                sparse(found, digits - 1)))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_BASE - 1)), part))

    def lanes(hashed: Column) -> Column:
        dense = [total(hashed, lambda h: _lane(h["digest"], k)) for k in range(DENSE)]
        return F.concat(F.array(*dense, F.size(hashed).cast("bigint")), sparse(hashed, _DIGITS))

    def level(digest: Column) -> Column:
        return F.least(F.lit(LEVELS - 1), F.floor(-F.log2((_lane(digest, -3) + 1) / MODULUS)))

    digests = F.transform(items, lambda p: F.sha2(p, 256))
    return _once(F.transform(digests, lambda d: F.struct(
        d.alias("digest"), (level(d) * PER_LEVEL + _lane(d, -1) % PER_LEVEL).alias("spot"),
        (_lane(d, -2) % (SPARSE_MODULUS - 1) + 1).alias("value"))), lanes)


def _reduced(lanes: Column) -> Column:
    return F.transform(lanes, lambda v, i: F.pmod(v, F.when(i <= DENSE, F.lit(MODULUS)).otherwise(SPARSE_MODULUS)))


def add(left: Column, right: Column) -> Column:
    """Fingerprint lanes of both multisets together."""
    return _reduced(F.zip_with(left, right, lambda a, b: a + b))


def remove(whole: Column, part: Column) -> Column:
    """Fingerprint lanes of ``whole`` without the paragraphs of ``part``."""
    return _reduced(F.zip_with(whole, part, lambda a, b: a - b))


def to_text(lanes: Column) -> Column:
    """Lanes as lower-case hexadecimal text, eight digits for each of the first
    ``DENSE + 1`` and two for each sparse one."""
    return F.array_join(F.transform(lanes, lambda v, i: F.lpad(
        F.lower(F.hex(v)), F.when(i <= DENSE, 8).otherwise(2), F.lit("0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common paragraphs among all of both sides, 0 to 1.

    Differing paragraphs fall on the sparse lanes of a level at random, so the
    share of lanes they leave untouched gives their number. The first level with
    enough untouched lanes and those after it count, which serves up to about
    40,000 differing paragraphs. Equal fingerprints give 1; two documents without
    paragraphs are equal.
    """
    def fallen(changed: Column) -> Column:
        """Differing paragraphs that fell on each level."""
        def on(level: Column) -> Column:
            touched = F.aggregate(F.slice(changed, level * PER_LEVEL + 1, F.lit(PER_LEVEL)), F.lit(0),
                                  lambda so_far, one: so_far + one)
            return F.log(F.greatest(1 - touched / PER_LEVEL, F.lit(0.5 / PER_LEVEL))) / math.log(1 - 1 / PER_LEVEL)
        return F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), on)

    def altogether(found: Column) -> Column:
        def since(level: int) -> Column:
            return F.aggregate(F.slice(found, level + 1, LEVELS), F.lit(0.0), lambda a, b: a + b) * 2 ** level
        return F.coalesce(*[F.when(F.get(found, F.lit(level)) <= 2.5 * PER_LEVEL, since(level))
                            for level in range(LEVELS - 1)], since(LEVELS - 1))

    changed = F.slice(F.zip_with(left, right, lambda a, b: (a != b).cast("int")), DENSE + 2, SPARSE)
    n, m = F.get(left, F.lit(DENSE)), F.get(right, F.lit(DENSE))
    differ = F.greatest(_once(_once(changed, fallen), altogether), F.abs(n - m).cast("double"))
    return F.when(left == right, F.lit(1.0)).otherwise(
        F.greatest((n + m - differ) / (n + m + differ), F.lit(0.0)))


def beside_next(df: DataFrame, id_col: str, carried: list[str], rows_per_slice: int = 2000,
                max_cells: int = 65536) -> DataFrame:
    """Add ``next_<name>`` for each carried column: its value in the row with
    the next higher id (after the last row, the first).

    Ids are cut into slices of about ``rows_per_slice`` rows, each ordered by
    itself; the first row of a slice is also sent to the slice before it. No
    task orders the whole table, and each row is shuffled about once. The slice
    edges come from row counts over at most ``max_cells`` equal cells of the id
    range, which is what bounds the small tables joined here. Rows that repeat
    an id follow each other in no fixed order; rows with a null id are left out.
    """
    df = df.filter(F.col(id_col).isNotNull())
    low, high = df.agg(F.min(id_col), F.max(id_col)).first()
    if low is None:
        return df.withColumns({f"next_{c}": F.col(c) for c in carried})
    width = -(-(high - low + 1) // max_cells)
    cell = F.floor((F.col(id_col) - low) / width).cast("int")
    counts = df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"),
                                                F.min(id_col).alias("first_id"))
    upto = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = stage(counts.withColumn("slice", F.floor(
        F.coalesce(F.sum("n").over(upto), F.lit(0)) / rows_per_slice).cast("int")), "id_cells")
    slices = cells.groupBy("slice").agg(F.min("first_id").alias("first_id"))
    order = Window.orderBy("slice")
    last = slices.agg(F.max("slice")).first()[0]
    firsts = stage(slices.select("first_id", F.coalesce(
        F.lag("slice").over(order), F.lit(last)).alias("guest_of")), "slice_starts")

    placed = df.withColumn("cell", cell).join(
        F.broadcast(cells.select("cell", "slice")), "cell").join(
        F.broadcast(firsts), F.col(id_col) == F.col("first_id"), "left")
    own = F.struct(F.col("slice").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("at"), F.lit(True).alias("guest"))
    rows = placed.withColumn("__in", F.explode(
        F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest)))).select(
        *df.columns, F.col("__in.at").alias("__at"), F.col("__in.guest").alias("__guest"))
    follow = Window.partitionBy("__at").orderBy("__guest", id_col)
    return rows.withColumns({f"next_{c}": F.lead(c).over(follow) for c in carried}).filter(
        ~F.col("__guest")).drop("__at", "__guest")


def with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare each document with an edited copy of itself and with the next one.

    The edited copy has the second half of its code points replaced by the
    first as many (or all) of the next document. Returns ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. A null text counts as empty.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own = texts.withColumn("lanes", multiset_sum(paragraphs(F.col("text"))))
    rows = beside_next(own, id_col, ["text", "lanes"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.withColumn("n_chars", n.cast("bigint")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    rows = rows.withColumn("edited_lanes", multiset_sum(paragraphs(F.col("edited"))))
    lanes, edited, following = F.col("lanes"), F.col("edited_lanes"), F.col("next_lanes")
    return rows.select(
        id_col, "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        to_text(lanes).alias("fingerprint"), to_text(edited).alias("edited_fingerprint"),
        likeness(lanes, edited).alias("near_edited"), likeness(lanes, following).alias("near_next"))
