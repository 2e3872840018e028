"""Jobs over a folder of Parquet tables, each ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm import (exact_fit, fingerprints, host_rules, language_model, mixing, near_duplicates,
                          packing, page_text, phrases, source_divergence, toxicity, training_order)
from pitchlab.llm.tokens import vocabulary_path

VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def interpolated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out
    from the training text."""
    held_out = _fold(7) == 2
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def host_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, its source's record and the verdict."""
    return host_rules.screen(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate", "host_rejected")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of one and a half times all words."""
    return mixing.mix_table(_table(spark, folder, "documents"), SOURCE_WEIGHTS, share=1.5)


def paragraph_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy."""
    return fingerprints.with_edits(_table(spark, folder, "documents"))


def shuffled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences, written and returned in training order."""
    return training_order.write_training_order(
        _table(spark, folder, "documents"), vocabulary_path(VOCABULARY), key=20240229)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    packed = packing.pack(_table(spark, folder, "documents"), vocabulary_path(VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fourth of them are never read."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    model = toxicity.learn(docs, _table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.groups(_table(spark, folder, "documents"), words=4)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's choice of words is from the others of its language."""
    return source_divergence.audit(_table(spark, folder, "documents"))


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the fewest sequences that hold it uncut."""
    return exact_fit.pack(_table(spark, folder, "documents"), vocabulary_path(VOCABULARY))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.collocations(_table(spark, folder, "documents"))
