"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. ``run`` writes
every stage's result as a Parquet table in the session's shared folder and
hands it on, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlab.llm import host_rules, mixing, near_duplicates, packing, toxicity
from pitchlab.llm.queries import SOURCE_WEIGHTS, VOCABULARY
from pitchlab.llm.tokens import vocabulary_path
from pitchlab.session import stage

MAX_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, model, score_col="__toxicity").filter(
        f"__toxicity < {MAX_TOXICITY}").drop("__toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return host_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    copies = near_duplicates.groups(docs).filter("not kept").select("doc_id")
    return docs.join(stage(copies, "near_copies"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, share=1.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, vocabulary_path(VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "_"))
    return docs
