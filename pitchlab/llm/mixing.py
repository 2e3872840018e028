"""Mixing sources to target weights.

Every source gets a target in words. A source whose target exceeds its size
contributes complete epochs first; the part that is left is drawn by weighted
sampling without replacement (Efraimidis and Spirakis): each document gets an
exponential key scaled by its quality weight, and the documents with the
smallest keys are taken until their running size reaches the budget.

The outcome is one small row per source that says how many epochs it gives and
up to which key it is sampled. Applying it needs neither a sort of the
documents nor a join by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.ranking import ranked
from pitchlab.llm.host_rules import words
from pitchlab.session import stage

_SLOTS = 1024


def text_size(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.size(words(text)).cast("bigint")


def text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of symbols in the text."""
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]"))
    return F.greatest(F.lit(0.05), 1 - 10 * symbols / F.greatest(
        F.length(F.coalesce(text, F.lit(""))), F.lit(1)))


def source_key(source: Column) -> Column:
    """A never-null text that is equal for equal sources; null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def sampling_key(id_col: Column, quality: Column, seed: int) -> Column:
    """Exponential key of a document: smaller for higher quality, repeatable."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality


def _slot(key: Column) -> Column:
    """One of about a thousand slots, in the order of keys. The first half parts
    the keys of good documents, the second those of documents full of symbols,
    which are up to 20 times as large."""
    return F.floor(_SLOTS / 2 * (2 - F.exp(-key) - F.exp(-key / 20))).cast("int")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source of ``sizes`` (columns ``source_key``, ``size``): its
    ``source_size`` and its weight, given out in turn by source name in code
    point order with the null source last."""
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")).withColumn(
        "nameless", F.col("source_key") == "")
    order = ranked(sources, [], [F.asc("nameless"), F.asc("source_key")], rank_col="place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    return order.select("source_key", "source_size",
                        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))


def water_level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """The words per unit of weight that make the targets add up to ``total``
    when none may exceed ``max_epochs`` times its source's size.

    Each step raises the level by what the full sources give back, so it ends
    when no further source fills up.
    """
    level, full = 0.0, -1
    while True:
        limit = max_epochs * F.col("source_size")
        is_full = F.lit(level) * F.col("weight") >= limit if full >= 0 else F.lit(False)
        row = sources.agg(
            F.sum(F.when(is_full, limit)).alias("given"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("open"),
            F.sum(is_full.cast("int")).alias("full")).first()
        if not row["open"] or row["full"] == full:
            return level if row["open"] or full >= 0 else 0.0
        full = row["full"]
        level = max(level, (total - (row["given"] or 0.0)) / row["open"])


def plan(sizes: DataFrame, sources: DataFrame, share: float, max_epochs: float = 2.0) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``epochs`` and ``last_key``.

    ``sizes`` has a row per document (``source_key``, ``size``, ``key``);
    ``sources`` adds ``source_size`` and ``weight``. The targets share
    ``share`` times all words. Keys are first summed in a fixed number of slots
    per source; only the slot in which the budget runs out is put in order.
    """
    sources = stage(sources, "source_weights")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(sources, total, max_epochs)
    size = F.col("source_size")
    target = F.least(F.lit(level) * F.col("weight"), max_epochs * size).cast("double")
    targets = sources.withColumn("target", target).withColumn(
        "epochs", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("bigint"))
    targets = targets.withColumn("budget", F.col("target") - F.col("epochs") * size)

    slotted = sizes.filter("size > 0").withColumn("slot", _slot(F.col("key")))
    before = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slotted.groupBy("source_key", "slot").agg(
        F.sum("size").alias("slot_size"), F.max("key").alias("slot_end")).select(
        "source_key", "slot", "slot_size", F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("before"),
        F.max("slot_end").over(before).alias("key_before"))
    last = slots.join(targets.select("source_key", "budget"), "source_key").filter(
        (F.col("before") < F.col("budget"))
        & (F.col("budget") <= F.col("before") + F.col("slot_size"))).drop("slot_size")
    running = F.sum("size").over(Window.partitionBy("source_key").orderBy("key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    # The document that crosses the budget is taken if that ends nearer to it.
    cut = slotted.join(last, ["source_key", "slot"]).withColumn(
        "upto", F.col("before") + running).filter(
        F.col("upto") - F.col("size") / 2 <= F.col("budget")).groupBy("source_key").agg(
        F.max("key").alias("in_last"))
    found = last.join(cut, "source_key", "left").withColumn("last_key", F.coalesce("in_last", "key_before"))
    return stage(targets.join(found.select("source_key", "last_key"), "source_key", "left").select(
        "source_key", "source_size", "target", "epochs",
        F.coalesce("last_key", F.lit(-1.0)).alias("last_key")), "mixing_plan")


def apply_plan(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents that carry
    ``source_key`` and ``key``."""
    copies = F.col("epochs") + (F.col("key") <= F.col("last_key")).cast("bigint")
    return docs.join(mix, "source_key", "left").withColumn("copies", copies).drop(
        "epochs", "last_key")


def mix_table(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = 2.0,
              seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
              text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``source_size``, ``target`` and
    ``taken`` (words taken, repeats counted).

    Documents without words take nothing. Rows that repeat an id share its key
    and are taken or left together. An empty table gives an empty result.
    """
    text = F.col(text_col)
    sizes = stage(docs.select(
        F.col(id_col), source_key(F.col(source_col)).alias("source_key"),
        text_size(text).alias("size"),
        sampling_key(F.col(id_col), text_quality(text), seed).alias("key")), "document_sizes")
    mixed = apply_plan(sizes, plan(sizes, cyclic_weights(sizes, weights), share, max_epochs))
    return mixed.select(id_col, "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float,
                  max_epochs: float = 2.0, seed: int = 0, id_col: str = "doc_id",
                  source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed table itself: each document as often as it is taken."""
    text = F.col(text_col)
    keyed = docs.select(
        F.struct("*").alias("__doc"), source_key(F.col(source_col)).alias("source_key"),
        sampling_key(F.col(id_col), text_quality(text), seed).alias("key"))
    sizes = stage(keyed.select("source_key", "key", text_size(
        F.col("__doc")[text_col]).alias("size")), "document_sizes")
    mixed = apply_plan(keyed, plan(sizes, cyclic_weights(sizes, weights), share, max_epochs))
    return mixed.withColumn("__copy", F.explode(F.array_repeat(
        F.lit(1), F.col("copies").cast("int")))).select("__doc.*")
