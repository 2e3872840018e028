"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Confirmed examples are rare and nobody labels ordinary text, so the classifier
is trained by non-negative positive-unlabelled learning: unlabelled texts count
as harmless, less the share of toxic ones that the class prior says is among
them, and that corrected risk is not allowed to fall below zero.

Texts are bags of words and word beginnings. Only features that are clearly
more common in toxic texts get a weight, so long harmless texts do not add up
to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.words import Words, as_bytes, release_memory, word_batches
from pitchlab.session import stage

SLOTS = 1 << 22
_IMAGINED = 5
_ROWS = 256  # texts turned into bytes at a time
_BEGINNINGS = (None, 5, 6, 7, 8)
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Model:
    """``weights`` of the feature slots ``slots``; all others weigh nothing."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _slots(words: Words) -> list[np.ndarray]:
    """For each kind of feature, the slot of every word."""
    salts = np.arange(len(_BEGINNINGS), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [((h ^ salt) & np.uint64(SLOTS - 1)).astype(np.int32)
            for h, salt in zip(words.prefix_hashes(*_BEGINNINGS), salts)]


def _text_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for begin, end, words in word_batches(as_bytes(batch["text"]), separators=_SEPARATORS):
            kinds = _slots(words)
            for i in range(end - begin):
                own = slice(words.first[i], words.first[i + 1])
                out.append(np.unique(np.concatenate([k[own] for k in kinds])))
        yield pa.RecordBatch.from_arrays(
            [batch["toxic"], pa.array(out, pa.list_(pa.int32()))], names=["toxic", "slots"])


def _telling(texts: DataFrame, n: int, n_toxic: int, prior: float,
             min_texts: int = 3, min_lift: float = 3.0) -> np.ndarray:
    """The feature slots that get a weight, in order.

    At least ``min_texts`` toxic texts have such a feature, and ``min_lift`` times
    as large a share of them as of the harmless texts, which are the unlabelled
    ones less the toxic ones that the prior expects.
    """
    counts = texts.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.count_if("toxic").alias("in_toxic"), F.count(F.lit(1)).alias("in_all"))
    in_harmless = F.greatest(F.col("in_all") - prior * n / n_toxic * F.col("in_toxic"), F.lit(0.0))
    # A few imagined texts at the class share keep chance finds in rare features out.
    lift = ((F.col("in_toxic") + _IMAGINED * prior) / n_toxic) / (
        (in_harmless + _IMAGINED * (1 - prior)) / ((1 - prior) * n))
    found = counts.filter(F.col("in_toxic") >= min_texts).filter(lift > min_lift).select("slot").toArrow()
    return np.sort(found["slot"].to_numpy())


def learn(docs: DataFrame, reviewed: DataFrame, most_texts: int = 10_000,
          id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit the classifier on a repeatable random sample of reviewed texts.

    ``reviewed`` has ``id_col`` and ``toxic`` (1: confirmed). ``most_texts``
    bounds the sample. Its features are counted by Spark; the driver trains on
    those that tell toxic texts apart and never holds the others. Only confirmed
    labels are used: all texts of the sample count as unlabelled, whatever
    their label, and the class prior is the confirmed share of ``reviewed``.
    Without a confirmed example nothing can be learned and every text gets a
    score near 0.
    """
    prior = reviewed.agg(F.avg(F.coalesce("toxic", F.lit(0)))).first()[0] or 0.0
    prior = min(max(prior, 1e-4), 0.99)
    chosen = stage(reviewed.groupBy(id_col).agg(F.max(
        F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")).orderBy(
        F.xxhash64(id_col, F.lit(17))).limit(most_texts), "toxicity_sample")
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(
        F.broadcast(chosen), id_col).select("text", "toxic")
    n, n_toxic = sample.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    if not n_toxic:
        return Model(np.zeros(0, np.int32), np.zeros(0), float(np.log(prior / (1 - prior))))
    texts = sample.mapInArrow(_text_slots, "toxic boolean, slots array<int>")
    telling = _telling(texts, n, n_toxic, prior)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_slots(batches):
            slots = batch["slots"].flatten().to_numpy()
            tells = np.isin(slots, telling)
            offsets = np.concatenate([[0], np.cumsum(tells)])[batch["slots"].offsets.to_numpy()]
            own = np.searchsorted(telling, slots[tells])
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(own, pa.int32()))],
                names=["toxic", "features"])

    table = sample.mapInArrow(features, "toxic boolean, features array<int>").toArrow()
    found = table["features"].combine_chunks()
    weights, bias = train(found.flatten().to_numpy(), np.diff(found.offsets.to_numpy()),
                          table["toxic"].to_numpy(), prior, len(telling))
    return Model(telling, weights, bias)


def train(feature: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, prior: float,
          n_features: int, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk of a linear classifier
    with logistic loss.

    Text ``i`` has the next ``sizes[i]`` entries of ``feature``. Every text counts as
    unlabelled, the confirmed ones (``toxic``) as toxic besides.
    """
    bias = float(np.log(prior / (1 - prior)))
    n, n_toxic = len(sizes), int(toxic.sum())
    text = np.repeat(np.arange(n, dtype=np.int32), sizes)

    weights, seen, seen_bias = np.zeros(n_features), np.full(n_features, 1e-12), 1e-6
    for _ in range(steps):
        z = np.bincount(text, weights[feature], n) + bias
        p = 1 / (1 + np.exp(-z))
        as_harmless = np.logaddexp(0, z)
        slope = p / n - toxic * prior * p / n_toxic
        if as_harmless.mean() >= prior * as_harmless[toxic].mean():
            slope += toxic * prior * (p - 1) / n_toxic
        else:  # the corrected risk fell below zero: undo the overfitting
            slope = -slope
        step = np.bincount(feature, slope[text], n_features) + 1e-5 * weights
        seen += step * step
        seen_bias += slope.sum() ** 2
        weights -= 0.3 * step / np.sqrt(seen)
        bias -= 0.3 * slope.sum() / np.sqrt(seen_bias)
    return weights, float(bias)


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the toxicity score of every text, from 0 to 1.

    Only the text is looked at. Null and empty texts get the score of a text
    without any telling word.
    """

    def of_texts(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts))
        for begin, end, words in word_batches(texts, separators=_SEPARATORS):
            found = []
            for slots in _slots(words):
                at = np.flatnonzero(weights[slots])
                owner = np.searchsorted(words.first, at, side="right") - 1
                found.append(owner * SLOTS + slots[at])
            pairs = np.unique(np.concatenate(found))  # a repeated word counts once
            out[begin:end] = np.bincount(pairs // SLOTS, weights[pairs % SLOTS], end - begin)
        return 1 / (1 + np.exp(-(out + model.bias)))

    def scores(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(SLOTS, dtype=np.float32)
        weights[model.slots] = model.weights
        for part in parts:
            found = [of_texts(as_bytes(part.slice(at, _ROWS)), weights) for at in range(0, len(part), _ROWS)]
            del part
            yield pa.array(np.concatenate(found) if found else np.zeros(0))
        release_memory()

    # Explicit types: the annotations above are text at run time.
    scores.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(score_col, F.arrow_udf(scores, "double")(F.col(text_col)))
