"""Message transformations that work the same on batch and streaming DataFrames.

Messages carry UTF-8 text of space-separated vector literals, either dense
``[v0,...,v24]`` or sparse ``(25,[i,...],[v,...])``. Everything is built from
column expressions (regular expressions, ``split``, ``transform``), so it runs
in the JVM without Python and a malformed token turns into null instead of
failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# leading-dot fraction), optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER = r"[0-9]+"


def decode_payload(payload: Column) -> Column:
    """UTF-8 text of a binary payload; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def message_tokens(messages: DataFrame, payload: str = "payload",
                   keep: tuple[str, ...] = ("msg_id", "publish_ts")) -> DataFrame:
    """One row per space-separated token of each message (column ``token``).

    Splits at every single space and drops empty pieces; nothing else is
    trimmed, so a trailing newline stays in the last token.
    """
    pieces = F.split(decode_payload(F.col(payload)), " ")
    return messages.select(*keep, F.explode(pieces).alias("token")).where(F.col("token") != "")


def minute_window(ts: Column) -> Column:
    """Start of the 60-second, epoch-aligned window holding ``ts``."""
    return F.date_trunc("minute", ts)


def window_token_counts(tokens: DataFrame, ts: str = "publish_ts") -> DataFrame:
    """Occurrences of each exact token per one-minute window of ``ts``."""
    return (tokens.withColumn("window_start", minute_window(F.col(ts)))
            .groupBy("window_start", "token").agg(F.count(F.lit(1)).alias("count")))


def _numbers(text: Column) -> Column:
    return F.transform(F.split(text, ","), lambda s: s.try_cast("double"))


def _all_numbers(text: Column) -> Column:
    """Every comma-separated piece of ``text`` is a decimal number."""
    return F.forall(F.split(text, ","), lambda s: s.rlike(rf"\A{NUMBER}\z"))


def _all_finite(values: Column) -> Column:
    return F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v)
                    & (F.abs(v) != float("inf")))


def parse_vector(token: Column, dim: int = 25) -> Column:
    """The ``dim`` values of a dense or sparse vector literal, or null.

    Dense: ``[`` + exactly ``dim`` numbers + ``]``. Sparse:
    ``(dim,[indices],[values])`` with distinct indices in ``0..dim-1`` and as
    many values as indices; other positions are 0. Any other text, a wrong
    length, a bad index or a non-finite number gives null.
    """
    dense_body = F.regexp_extract(token, r"\A\[([^\[\]()]*)\]\z", 1)
    is_dense = token.rlike(r"\A\[[^\[\]()]*\]\z") & _all_numbers(dense_body)
    dense = _numbers(dense_body)
    dense_ok = is_dense & (F.size(dense) == dim) & _all_finite(dense)

    sparse_re = rf"\A\({dim},\[([^\[\]]*)\],\[([^\[\]]*)\]\)\z"
    idx_text = F.regexp_extract(token, sparse_re, 1)
    val_text = F.regexp_extract(token, sparse_re, 2)
    is_sparse = token.rlike(sparse_re)
    empty = F.array().cast("array<string>")
    idx_parts = F.when(idx_text == "", empty).otherwise(F.split(idx_text, ","))
    val_parts = F.when(val_text == "", empty).otherwise(F.split(val_text, ","))
    idx = F.transform(idx_parts, lambda s: F.when(s.rlike(rf"\A{INTEGER}\z"), s.try_cast("int")))
    vals = F.transform(val_parts, lambda s: F.when(s.rlike(rf"\A{NUMBER}\z"), s.try_cast("double")))
    sparse_ok = (is_sparse
                 & F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < dim))
                 & (F.size(F.array_distinct(idx)) == F.size(idx))
                 & (F.size(vals) == F.size(idx))
                 & _all_finite(vals))
    sparse = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.coalesce(F.get(vals, F.array_position(idx, i).cast("int") - 1),
                             F.lit(0.0)))
    return F.when(dense_ok, dense).when(sparse_ok, sparse)


def token_vectors(rows: DataFrame, dim: int = 25, token: str = "token") -> DataFrame:
    """Keep rows whose token is a valid vector, with its values as ``features``."""
    return rows.withColumn("features", parse_vector(F.col(token), dim)).where(
        F.col("features").isNotNull())
