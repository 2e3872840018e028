"""Small column expressions: CSV field splitting, lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its comma: either a double-quoted field (a doubled quote
# inside stands for one quote) or a run of non-commas. The line gets a leading
# comma so that every match is non-empty, even for an empty first field. The
# possessive repeats keep the matcher's stack flat however long a field is.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into its fields, keeping quoted fields whole.

    One trailing carriage return is dropped first. Quotes around a field are
    removed and doubled quotes inside it are undone. An empty line gives one
    empty field.
    """
    text = F.concat(F.lit(","), F.regexp_replace(line, r"\r\z", ""))
    return F.transform(F.regexp_extract_all(text, F.lit(_CSV_FIELD), 1), _unquote)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (from 0) of a split line; empty or missing gives null."""
    value = F.get(fields, position)
    return F.when(value != "", value)


def to_long(text: Column) -> Column:
    """Parse an integer; decimals, junk and empty text give null."""
    return text.try_cast("bigint")


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer; anything else gives null."""
    return text.try_cast("int")


def truncated_int(value: Column) -> Column:
    """A decimal (text such as "61.5", or a double) truncated toward zero.

    Unparseable or out-of-range values give null.
    """
    number = value.try_cast("double")
    return F.when(F.abs(number) < 2147483648.0, number.cast("int"))


def _sql_literal(value, kind: str) -> str:
    if value is None:
        return f"CAST(NULL AS {kind})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"CAST({value} AS {kind})"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS {kind})"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST('{text}' AS {kind})"


def literal_rows(spark, rows, schema: str):
    """A small DataFrame of literal ``rows``, built by one SQL statement.

    ``schema`` is a list of ``name TYPE`` pairs separated by ", ", such as
    ``"k INT, v STRING"`` (simple types only). Unlike a DataFrame made from a
    Python list, it is a local relation inside the JVM and needs no Python
    worker; unlike one built column by column, it costs one call.
    """
    fields = [part.strip().rsplit(" ", 1) for part in schema.split(", ")]
    fields = [(name.strip("`"), kind) for name, kind in fields]
    names = ", ".join(f"`{n}`" for n, _ in fields)
    if not rows:
        cols = ", ".join(f"CAST(NULL AS {k}) AS `{n}`" for n, k in fields)
        return spark.sql(f"SELECT {cols} WHERE FALSE")
    values = ", ".join(
        "(" + ", ".join(_sql_literal(v, k) for v, (_, k) in zip(row, fields)) + ")"
        for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
