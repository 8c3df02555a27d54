"""Page captures against the history of a block list: was a page listed when it was fetched?

A list name is a host, which covers its subdomains, or a host and a path, which covers what lies
below it. Each capture is asked under every name that could cover it: the ends of its host with
the starts of its path. A path start is known by a hash that grows step by step, so a URL with
thousands of steps costs as much as its length, and only as many steps are looked at as the
longest listed path has.

A name's history becomes intervals in which it is listed. They are stored once per month that
they touch, and a capture looks in its own month, so a name with a long history or a host with
many captures is spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADD, REMOVE = "add", "remove"
_ADDRESS = r"^(?i:https?)://(?:[^/?#]*@)?([^/?#:]*)(?::[^/?#]*)?(?:/([^?#]*))?"


def _month(at: Column | str) -> Column:
    return F.year(at) * 12 + F.month(at)


def _path_keys(steps: Column) -> Column:
    """One hash for each start of a path, the empty one included."""
    return F.aggregate(steps, F.array(F.lit(0).cast("bigint")),
                       lambda keys, step: F.concat(keys, F.array(F.xxhash64(F.element_at(keys, -1), step))))


def _steps(path: Column) -> Column:
    return F.when(path == "", F.array().cast("array<string>")).otherwise(F.split(path, "/"))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``host, path, path_key, valid_from, valid_to``: when each name of ``entries(name, action, listed_at)`` was listed.

    ``valid_to`` is NULL while nothing ends the listing. Of entries for one name at one instant,
    an addition wins. Names that differ in the case of the host or a final slash are one.
    """
    name = F.regexp_replace("name", "/$", "")
    host, path = F.lower(F.substring_index(name, "/", 1)), F.regexp_extract(name, "^[^/]*/(.*)$", 1)
    changes = (entries.where("name IS NOT NULL AND action IS NOT NULL AND listed_at IS NOT NULL")
               .groupBy(host.alias("host"), path.alias("path"), "listed_at").agg(F.bool_or(F.col("action") == ADD).alias("listed")))
    by_name = Window.partitionBy("host", "path").orderBy("listed_at")
    # Entries that change nothing are left out, so that each interval is whole.
    turns = changes.withColumn("before", F.coalesce(F.lag("listed").over(by_name), F.lit(False))).where("listed != before")
    return (turns.withColumn("valid_to", F.lead("listed_at").over(by_name)).where("listed")
            .select("host", "path", F.element_at(_path_keys(_steps(F.col("path"))), -1).alias("path_key"),
                    F.col("listed_at").alias("valid_from"), "valid_to"))


def blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture_id, url, fetched_at, blocked`` for each capture of a page.

    ``blocked`` is NULL without a URL or a fetch time, and false for addresses other than http and
    https. Rows that repeat a ``capture_id`` are copies and reported once.
    """
    pages = captures.select("capture_id", "url", "fetched_at").dropDuplicates(["capture_id"])
    intervals = listed_intervals(entries)
    last_fetch = captures.agg(F.max("fetched_at")).scalar()
    deepest = F.coalesce(entries.agg(F.max(F.size(F.split("name", "/")))).scalar(), F.lit(1))
    until = F.least(F.coalesce("valid_to", last_fetch), last_fetch)
    by_month = intervals.where(F.col("valid_from") <= last_fetch).select(
        "*", F.explode(F.sequence(_month("valid_from"), _month(until))).alias("month"))

    host, path = F.lower(F.regexp_extract("url", _ADDRESS, 1)), F.regexp_extract("url", _ADDRESS, 2)
    labels = F.split("page_host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (pages.where(F.col("url").rlike("^(?i:https?)://") & F.col("fetched_at").isNotNull())
             .select("capture_id", "fetched_at", _month("fetched_at").alias("month"), host.alias("page_host"), path.alias("page_path"))
             .withColumn("steps", F.slice(_steps(F.col("page_path")), F.lit(1), deepest))
             .withColumn("path_key", F.explode(_path_keys(F.col("steps"))))
             .withColumn("host", F.explode(ends)))
    # The hash finds the path and the texts confirm it.
    same_path = (F.col("path") == "") | F.startswith(F.concat("page_path", F.lit("/")), F.concat("path", F.lit("/")))
    blocked = (asked.join(by_month, ["host", "path_key", "month"])
               .where(same_path & (F.col("valid_from") <= F.col("fetched_at"))
                      & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
               .select("capture_id", F.lit(True).alias("found")).distinct())
    known = F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    return pages.join(blocked, "capture_id", "left").select(
        "capture_id", "url", "fetched_at", F.when(known, F.coalesce("found", F.lit(False))).alias("blocked"))
