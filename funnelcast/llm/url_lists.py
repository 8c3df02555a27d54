"""URL filtering against dated lists: was this page listed on the day it was fetched?

List entries name a host, which covers its subdomains, or a host with the start of a path.
Each entry holds from its date until the next one for the same name, which makes validity
intervals. A capture is joined with the names that could cover it and keeps the entries
active at its fetch time; the most specific one decides.

Intervals are stored once per month they touch, and captures look up their own month. A
name with a long history or a host with a third of all captures thus never becomes one
task's work, and every capture meets only a few intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"


def url_host(url: str = "url") -> Column:
    """The lower-case host of a URL, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.nullif(host, F.lit(""))


def _start_keys(steps: Column) -> Column:
    """A key for each start of ``steps``, made from the key before it, so that long paths cost no more than their length."""
    return F.aggregate(steps, F.array().cast("array<string>"), lambda keys, step: F.concat(
        keys, F.array(F.md5(F.concat_ws("/", F.try_element_at(keys, F.lit(-1)), step)))))


def name_key(name: str = "name") -> Column:
    """The key of a list name."""
    return F.element_at(_start_keys(F.split(name, "/")), -1)


def covering_keys(url: str = "url", deepest: str | None = None) -> Column:
    """The keys of all list names that would cover a URL: its host's suffixes and its host with each start of its path.

    The column ``deepest`` says how many steps, the host included, a list name has at most.
    """
    labels = F.split(url_host(url), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.md5(F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1)
    steps = F.concat(F.array(url_host(url)), F.filter(F.split(path, "/"), lambda s: s != ""))
    return F.array_union(hosts, _start_keys(F.slice(steps, F.lit(1), F.col(deepest)) if deepest else steps))


def _month(at: str | Column) -> Column:
    return F.year(at) * 12 + F.month(at)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``name, action, valid_from, valid_to`` from dated ``entries(name, action, listed_at)``.

    ``valid_to`` is null while nothing follows. Of entries for one name at one instant, the
    smallest action in alphabetical order counts. Rows with a null are left out, and a
    ``remove`` entry ends an interval without starting one. Hosts are the same in any case, paths aren't.
    """
    host = F.substring_index("name", "/", 1)
    name = F.concat(F.lower(host), F.substr("name", F.length(host) + 1))
    changes = (entries.where("name IS NOT NULL AND action IS NOT NULL AND listed_at IS NOT NULL")
               .groupBy(name.alias("name"), "listed_at").agg(F.min("action").alias("action"))
               .withColumn("month", _month("listed_at")))
    # The next change is in the same month or is the first of the next month with any.
    firsts = changes.groupBy("name", "month").agg(F.min("listed_at").alias("first"))
    firsts = firsts.select("name", "month", F.lead("first").over(Window.partitionBy("name").orderBy("month")).alias("later"))
    soon = F.lead("listed_at").over(Window.partitionBy("name", "month").orderBy("listed_at"))
    return (changes.withColumn("soon", soon).join(firsts, ["name", "month"])
            .select("name", "action", F.col("listed_at").alias("valid_from"), F.coalesce("soon", "later").alias("valid_to"))
            .where(F.col("action") != REMOVE))


def filtered_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture with the list entry that was active when it was fetched.

    ``captures`` has ``page_id, url, fetched_at``; the result adds ``host, blocked, matched_name,
    action, valid_from, valid_to``. The longest matching name decides. A capture without a host
    or a fetch time matches nothing and isn't blocked. Captures that repeat wholly are reported
    once; further columns are ignored.
    """
    last = captures.agg(F.max("fetched_at")).first()[0]
    intervals = validity_intervals(entries)
    until = F.least(F.coalesce("valid_to", F.lit(last).cast("timestamp")), F.lit(last).cast("timestamp"))
    by_month = intervals.where(F.col("valid_from") <= F.lit(last).cast("timestamp")).withColumn(
        "month", F.explode(F.sequence(_month("valid_from"), _month(until)))).withColumn("name_key", name_key()) \
        .withColumnRenamed("name", "matched_name")
    deepest = F.coalesce(entries.agg(F.max(F.size(F.split("name", "/")))).scalar(), F.lit(1))
    asked = (captures.select("page_id", "url", "fetched_at", _month("fetched_at").alias("month"), deepest.alias("deepest"))
             .withColumn("covering", F.explode_outer(covering_keys(deepest="deepest"))))
    active = ((F.col("covering") == F.col("name_key")) & (asked["month"] == by_month["month"])
              & (F.col("valid_from") <= F.col("fetched_at"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    match = F.when(F.col("matched_name").isNotNull(), F.struct(
        F.length("matched_name").alias("length"), "matched_name", "action", "valid_from", "valid_to"))
    return (asked.join(by_month, active, "left").groupBy("page_id", "url", "fetched_at").agg(F.max(match).alias("match"))
            .select("page_id", "url", "fetched_at", url_host().alias("host"),
                    F.coalesce(F.col("match.action") == BLOCK, F.lit(False)).alias("blocked"),
                    "match.matched_name", "match.action", "match.valid_from", "match.valid_to"))
