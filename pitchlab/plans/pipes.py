"""Command pipe jobs over the sports tables.

Each job picks the records, decides how they are placed in partitions, runs
a shell command per partition with :func:`pitchlab.operators.pipes.pipe`, and
types what the command writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import pipes
from pitchlab.session import stage
from pitchlab.sources import tables

# Shell commands; each reads "$INPUT" and writes "$OUTPUT".
UPPER_CASE = "LC_ALL=C tr 'a-z' 'A-Z' < \"$INPUT\" > \"$OUTPUT\""
COUNT_RECORDS = "wc -l < \"$INPUT\" | tr -d ' ' > \"$OUTPUT\""
# Sums of any length: awk counts in doubles, so billions and the rest are carried apart.
SUM_INTEGERS = r"""awk '
    { digits = $1; sign = sub(/^-/, "", digits) ? -1 : 1; n = length(digits)
      if (n > 9) high += sign * substr(digits, 1, n - 9)
      low += sign * (n > 9 ? substr(digits, n - 8) : digits)
      if (low >= 1e9) { low -= 1e9; high++ }
      if (low < 0) { low += 1e9; high-- } }
    END { if (high < 0) { printf "-"; high = -high; if (low > 0) { high--; low = 1e9 - low } }
          if (high > 0) printf "%.0f%09.0f\n", high, low; else printf "%.0f\n", low }
    ' "$INPUT" > "$OUTPUT"
"""
COUNT_PER_VALUE = "sort \"$INPUT\" | uniq -c | awk '{ print $2 \" \" $1 }' > \"$OUTPUT\""
COUNT_MIN_MAX = ("awk 'BEGIN { n = 0 } { if (n == 0 || $1 + 0 < lo) lo = $1 + 0; "
                 "if (n == 0 || $1 + 0 > hi) hi = $1 + 0; n++ } "
                 "END { if (n == 0) print \"0  \"; else printf \"%.0f %.0f %.0f\\n\", n, lo, hi }' "
                 "\"$INPUT\" > \"$OUTPUT\"")


def _first_word_per_file(command: str) -> str:
    """Write the first word that ``command`` prints about each input file to a
    same-named output file. One process reads as many files as fit on a command
    line, and prints one line per file in their order."""
    return f"""cd "$INPUT" && find . -type f -print0 | xargs -0 -r sh -c '
        lines=$({command} -- "$@") || exit 1
        for file do
            read -r word rest || exit 1
            printf "%s\\n" "${{word#\\\\}}" > "$OUTPUT/${{file##*/}}" || exit 1
        done <<END
$lines
END
    ' sh"""


NEWLINES_PER_FILE = _first_word_per_file("wc -l")
SHA256_PER_FILE = _first_word_per_file("sha256sum")  # marks names that it escapes by a backslash in front


def _event_line_records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.event_lines(spark, folder).where(F.col("line") != "").select("line")


def pipe_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case ASCII letters of every non-empty export line with ``tr``,
    one command run per partition."""
    out = pipes.pipe(_event_line_records(spark, folder), UPPER_CASE)
    return out.withColumnRenamed("value", "line")


def pipe_rebalanced(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """Spread export lines over 16 partitions and count each run's records."""
    spread = pipes.rebalance(_event_line_records(spark, folder), partitions)
    return pipes.pipe(spread, COUNT_RECORDS).select(
        F.col("value").try_cast("bigint").alias("records"))


def pipe_by_key(spark: SparkSession, folder: str, partitions: int = 32) -> DataFrame:
    """Events per match, counted by a per-key command that sees each match
    whole because records are placed by match id."""
    ids = tables.match_events(spark, folder).select("match_id")
    placed = pipes.by_key(ids, partitions, "match_id").select(
        F.col("match_id").cast("string").alias("value"))
    fields = F.split(F.col("value"), " ")
    return pipes.pipe(placed, COUNT_PER_VALUE).select(
        F.get(fields, 0).try_cast("bigint").alias("match_id"),
        F.get(fields, 1).try_cast("bigint").alias("events"))


def pipe_by_partition_id(spark: SparkSession, folder: str, partitions: int = 5) -> DataFrame:
    """Place each event's period in partition ``period - 1`` and report each
    run's record count, minimum and maximum."""
    periods = tables.match_events(spark, folder).select("period")
    placed = pipes.by_partition_id(periods, partitions, F.col("period") - 1).select(
        F.col("period").cast("string").alias("value"))
    fields = F.split(F.col("value"), " ")
    return pipes.pipe(placed, COUNT_MIN_MAX).select(
        F.get(fields, 0).try_cast("bigint").alias("records"),
        F.get(fields, 1).try_cast("int").alias("min_period"),
        F.get(fields, 2).try_cast("int").alias("max_period"))


def pipe_tree_reduce(spark: SparkSession, folder: str, depth: int = 3) -> DataFrame:
    """Total of all player wages by a summing command, reduced level by level."""
    wages = tables.players(spark, folder).where(F.col("wage_eur").isNotNull()).select(
        F.col("wage_eur").cast("string").alias("value"))
    return pipes.tree_reduce(wages, SUM_INTEGERS, depth).withColumnRenamed("value", "line")


def file_newline_counts(files: DataFrame) -> DataFrame:
    """For ``(name, content)`` text files, each file's newline count as a
    same-named file, one command run per partition of files."""
    return pipes.pipe(files, NEWLINES_PER_FILE, "text_files")


def file_digests(files: DataFrame) -> DataFrame:
    """For ``(name, content)`` binary files, each file's SHA-256 hex digest as
    a same-named binary file."""
    return pipes.pipe(files, SHA256_PER_FILE, "binary_files")


def require_unique_names(files: DataFrame, col: str = "name") -> DataFrame:
    """Fail when two output files share a name; otherwise return ``files``.

    The files are written first, so the command that makes them runs once."""
    files = stage(files, "output_files")
    clash = files.groupBy(col).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"two output files are named {clash[0][col]!r}")
    return files
