"""Quality rules judged by host.

Each document is measured against a few text rules. The failures are counted
by host, every host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to the table, and the verdict on the host goes back to its
documents: on a host with a bad record a document must pass every rule, on any
other host only the two strict ones.

Everything here is a column expression or an aggregation, so it runs inside
the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.session import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    ``min_words`` and ``max_repeat_percent`` are strict: a document that breaks
    one is dropped whatever its host. The others only count where the host's
    shrunk failure rate is above ``max_host_rate``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_words_per_line: float = 0.3
    min_word_length: float = 2.0
    max_word_length: float = 12.0
    max_host_rate: float = 0.5


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _repeated_words(df: DataFrame, words_col: str) -> DataFrame:
    """Add ``n_repeat_words``: words that lie in a window of five words found
    at least twice in the text.

    Windows are compared by their 64-bit hash. Only texts that do repeat a
    window pay for the sort that finds which.
    """
    def after(column: str, n: int) -> Column:
        return F.slice(column, n + 1, F.greatest(F.size(column) - n, F.lit(0)))

    def both(left: Column, right: Column) -> Column:
        return F.xxhash64(left, right)

    # Hashes of runs of one, two, four and five words, each from shorter runs.
    df = df.withColumn("__one", F.transform(words_col, lambda x: F.xxhash64(x)))
    df = df.withColumn("__two", F.zip_with("__one", after("__one", 1), both))
    df = df.withColumn("__four", F.zip_with("__two", after("__two", 2), both))
    df = df.withColumn("__five", F.zip_with("__four", after("__one", 4), both))
    df = df.withColumn("__windows", F.slice("__five", 1, F.greatest(
        F.size("__five") - WINDOW + 1, F.lit(0)))).drop("__one", "__two", "__four", "__five")
    repeats = F.size("__windows") > F.size(F.array_distinct("__windows"))
    ordered = F.array_sort(F.transform(
        F.col("__windows"), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("__sorted", F.when(repeats, ordered))
    at = F.col("__sorted")

    def found_twice(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(at, k - 1)["h"])
        return x["h"].eqNullSafe(before) | x["h"].eqNullSafe(F.get(at, k + 1)["h"])

    df = df.withColumn("__starts", F.array_sort(F.transform(
        F.filter(at, found_twice), lambda x: x["i"])))
    starts = F.col("__starts")
    covered = F.aggregate(
        F.transform(starts, lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop(
        "__windows", "__sorted", "__starts")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of every text: ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words``. A null text has no
    words and all measures 0."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumn("__words", words(text)).withColumn("__lines", lines)
    df = df.withColumns({
        "n_words": F.size("__words").cast("bigint"),
        "word_chars": F.length(F.array_join("__words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_lines": F.size("__lines").cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
    })
    return _repeated_words(df, "__words").drop("__words", "__lines")


def with_failures(measured: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add ``base_failed`` (a strict rule is broken) and ``any_failed``."""
    n = F.col("n_words")
    length = F.col("word_chars") / F.greatest(n, F.lit(1))
    strict = (n < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n)
    soft = ((F.col("n_symbols") > rules.max_symbols_per_word * n)
            | (F.col("n_dup_lines") > rules.max_dup_line_words_per_line * F.col("n_lines"))
            | (length < rules.min_word_length) | (length > rules.max_word_length))
    return measured.withColumns({"base_failed": strict, "any_failed": strict | soft})


def host_verdicts(failures: DataFrame, host_col: str, rules: Rules = Rules()) -> DataFrame:
    """One row per host: ``documents``, ``failed``, ``host_rate``, ``host_rejected``.

    Host failure rates are taken as draws from a beta distribution whose mean
    and spread are matched to the rates seen (the part of the spread that
    small hosts show by chance is taken off first). A host's rate is then the
    posterior mean, so that a host with three documents is hardly judged and
    one with thousands is judged by its own record. A null host is a host of
    its own.
    """
    hosts = stage(failures.groupBy(host_col).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.col("any_failed").cast("bigint")).alias("failed")), "hosts")
    n, rate = F.col("documents"), F.col("failed") / F.col("documents")
    seen = hosts.agg(F.sum("documents").alias("n"), F.sum("failed").alias("f"),
                     F.count(F.lit(1)).alias("hosts"), F.sum(n * rate * rate).alias("squares")).first()
    a, b = beta_prior(seen["n"] or 0, seen["f"] or 0, seen["hosts"], seen["squares"] or 0.0)
    shrunk = (F.col("failed") + a) / (n + a + b)
    return hosts.withColumns({"host_rate": shrunk, "host_rejected": shrunk > rules.max_host_rate})


def beta_prior(n: int, failed: int, hosts: int, squares: float) -> tuple[float, float]:
    """Beta parameters by the method of moments.

    ``squares`` is the sum over hosts of documents times squared rate. With no
    spread beyond chance the prior gets the strength of 1000 documents; a table
    without documents gives the uniform prior.
    """
    if not n:
        return 1.0, 1.0
    mean = min(max(failed / n, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    spread = squares / n - mean * mean - chance * hosts / n
    strength = chance / spread - 1 if spread > 0 else 1000.0
    strength = min(max(strength, 1.0), 1000.0)
    return mean * strength, (1 - mean) * strength


def judge(failures: DataFrame, verdicts: DataFrame, host_col: str) -> DataFrame:
    """Add each host's ``host_rate`` and ``host_rejected``, and ``kept``."""
    v = verdicts.select(F.col(host_col).alias("__host"), "host_rate", "host_rejected")
    joined = failures.join(v, F.col(host_col).eqNullSafe(F.col("__host")), "left").drop("__host")
    bad_host = F.coalesce("host_rejected", F.lit(False))
    return joined.withColumn(
        "kept", ~F.col("base_failed") & ~(bad_host & F.col("any_failed")))


def screen(docs: DataFrame, host_col: str = "source", text_col: str = "text",
           rules: Rules = Rules()) -> DataFrame:
    """One row per document with its measures, its host's rate and ``kept``.

    The text is read once; measures, not texts, are written down and joined.
    Other columns of ``docs`` are kept unless they share a name with a measure.
    """
    light = measure(docs.drop(*MEASURES, "n_lines", "host_rate", "host_rejected"), text_col)
    failures = stage(with_failures(light.drop(text_col), rules), "rule_failures")
    return judge(failures, host_verdicts(failures, host_col, rules), host_col)


def keep_good(docs: DataFrame, host_col: str = "source", text_col: str = "text",
              rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    measured = with_failures(measure(docs.select(
        F.struct("*").alias("__doc"), F.col(text_col).alias("__text"),
        F.col(host_col).alias("__source")), "__text"), rules).drop("__text")
    # Texts are kept beside their measures, so no join brings them together.
    staged = stage(measured, "measured_documents")
    verdicts = host_verdicts(staged, "__source", rules)
    return judge(staged, verdicts, "__source").filter("kept").select("__doc.*")
