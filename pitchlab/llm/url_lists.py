"""URL filters whose lists change over time.

A list (of adult hosts, say) gains and loses domains on dated days. Its
entries become validity intervals, and every page capture is judged by the
entries that were active when it was fetched, not by today's list. An entry
covers its domain and all sub-domains.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def host(url: Column) -> Column:
    """Lower-case host of a URL without a trailing dot; null if it has none."""
    found = F.regexp_extract(url, _HOST, 1)
    name = F.lower(F.regexp_replace(found, r"\.+$", ""))
    return F.when(name != "", name)


def parent_domains(name: Column, most: int = 127) -> Column:
    """A host and its parent domains, such as ``a.b.org``, ``b.org``, ``org``.

    Host names have at most 127 labels, so ``most`` only bounds the work on
    texts that are no host names.
    """
    labels = F.split(name, r"\.")
    n = F.size(labels)
    starts = F.sequence(F.greatest(n - most + 1, F.lit(1)), n)
    return F.array_distinct(F.concat(F.array(name), F.transform(
        starts, lambda i: F.array_join(F.slice(labels, i, n), "."))))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``[active_from, active_to)`` per ``list_name`` and ``domain``.

    ``changes`` has ``list_name``, ``domain``, ``changed_on`` (date) and
    ``listed`` (true when the domain was added). The last change of a day
    wins, an addition over a removal; ``active_to`` is null while the entry
    stands. Rows with a null domain or date are ignored.
    """
    name = F.lower(F.trim("domain"))
    daily = changes.filter(F.col("domain").isNotNull() & F.col("changed_on").isNotNull()).groupBy(
        "list_name", name.alias("domain"), "changed_on").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list_name", "domain").orderBy("changed_on")
    return daily.withColumn("active_to", F.lead("changed_on").over(order)).filter("listed").select(
        "list_name", "domain", F.col("changed_on").alias("active_from"), "active_to")


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url",
                   fetched_col: str = "fetched_on") -> DataFrame:
    """Every capture with ``host``, ``matches`` (list and domain of each active
    entry, in order) and ``blocked``.

    Hosts repeat far more often than they are new, so the lists are looked up
    once for each host and day; an entry is spread over the months it is
    active in, so that a capture meets only the entries of its own month.
    A capture without a host or a date is matched by nothing.
    """
    seen = captures.drop("matches", "blocked").withColumn("host", host(F.col(url_col)))
    day = F.to_date(F.col(fetched_col))
    visits = seen.select("host", day.alias("__day")).filter(
        F.col("host").isNotNull() & F.col("__day").isNotNull()).distinct()
    last = visits.agg(F.max("__day")).first()[0] or date(1970, 1, 1)
    month = F.trunc("__day", "month")
    entries = validity(changes).filter(F.col("active_from") <= F.lit(last)).withColumn(
        "__month", F.explode(F.sequence(
            F.trunc("active_from", "month"),
            F.trunc(F.greatest(F.least(F.coalesce("active_to", F.lit(last)), F.lit(last)),
                               F.col("active_from")), "month"),
            F.expr("interval 1 month"))))
    asked = visits.withColumn("domain", F.explode(parent_domains(F.col("host")))).withColumn(
        "__month", month)
    active = (F.col("__day") >= F.col("active_from")) & (
        F.col("active_to").isNull() | (F.col("__day") < F.col("active_to")))
    found = asked.join(entries, ["domain", "__month"]).filter(active).groupBy("host", "__day").agg(
        F.array_sort(F.collect_set(F.struct("list_name", "domain"))).alias("matches"))
    found = found.select(F.col("host").alias("__host"), F.col("__day").alias("__on"), "matches")
    joined = seen.join(found, (F.col("host") == F.col("__host")) & (day == F.col("__on")), "left")
    none = F.array().cast("array<struct<list_name:string,domain:string>>")
    return joined.drop("__host", "__on").withColumn(
        "matches", F.coalesce("matches", none)).withColumn("blocked", F.size("matches") > 0)
