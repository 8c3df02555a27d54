"""Sharding by fixed virtual slots.

A document belongs for good to one of a few thousand slots, by a hash of its id and text. A
small, versioned map says which shard holds each slot. Shards are balanced by editing the map, so
documents move only with their slots. There are as many map rows as slots at any corpus size.

Rows that are wholly equal are counted first and dealt out in portions, each with a slot of its
own, so a row that repeats without end still spreads over all shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096
# Copies of one row that stay together.
PORTION = 1024


def record_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text and eight for the id; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint")


def slotted(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, portion, copies, slot``: all rows, up to ``PORTION`` equal ones in each."""
    rows = documents.select("doc_id", record_bytes().alias("size"),
                            F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    portion = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / PORTION)))
    counted = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("n")).withColumn("portion", portion)
    return counted.select(
        "doc_id", "size", "text_crc32", "portion", F.least(F.lit(PORTION), F.col("n") - F.col("portion") * PORTION).alias("copies"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text_crc32", "portion"), F.lit(slots)).cast("int").alias("slot"))


def slot_loads(portions: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``slot, n_rows, n_bytes`` for every slot, empty ones included."""
    loads = portions.groupBy("slot").agg(F.sum("copies").alias("n_rows"), F.sum(F.col("size") * F.col("copies")).alias("n_bytes"))
    every = portions.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(loads, "slot", "left").fillna(0, ["n_rows", "n_bytes"])


def _placed(loads: DataFrame, shards: int, version: int) -> DataFrame:
    """Give each slot without a shard, largest first, to the shard with the fewest bytes so far."""
    fixed = F.struct("slot", F.col("shard").cast("int").alias("shard"), "n_rows", "n_bytes")
    free = F.struct((-F.col("n_bytes")).alias("minus_bytes"), "slot", "n_rows")
    row = loads.agg(F.collect_list(F.when(F.col("shard").isNotNull(), fixed)).alias("fixed"),
                    F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), free))).alias("free"))
    used = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        "fixed", F.lit(0).cast("bigint"), lambda b, s: b + F.when(s["shard"] == shard, s["n_bytes"]).otherwise(0)))

    def give(done, slot):
        shard = F.array_position(done["used"], F.array_min(done["used"])).cast("int") - 1
        more = F.transform(done["used"], lambda b, i: F.when(i == shard, b - slot["minus_bytes"]).otherwise(b))
        entry = F.struct(slot["slot"].alias("slot"), shard.alias("shard"), slot["n_rows"].alias("n_rows"),
                         (-slot["minus_bytes"]).alias("n_bytes"))
        return F.struct(more.alias("used"), F.concat(done["map"], F.array(entry)).alias("map"))

    filled = F.aggregate("free", F.struct(used.alias("used"), F.col("fixed").alias("map")), give)
    return row.select(F.inline(filled["map"])).withColumn("version", F.lit(version))


def new_map(loads: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: ``slot, shard, n_rows, n_bytes, version``, near equal in bytes."""
    return _placed(loads.withColumn("shard", F.lit(None).cast("int")), shards, 1)


def rebalanced_map(old: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of the map for new ``loads`` or another number of ``shards``.

    A shard keeps its slots, in the order of their numbers, until it holds its fair part of all
    bytes. Only the slots beyond that, and those of shards that no longer exist, move.
    """
    version = old.agg(F.max("version")).first()[0] + 1
    fair = F.sum("n_bytes").over(Window.partitionBy(F.lit(1))) / shards
    so_far = F.sum("n_bytes").over(Window.partitionBy("shard").orderBy("slot"))
    stays = (so_far <= fair) & (F.col("shard") < shards)
    current = loads.join(old.select("slot", "shard"), "slot").withColumn("stays", stays)
    return _placed(current.withColumn("shard", F.when(F.col("stays"), F.col("shard"))), shards, version)


def store_map(slot_map: DataFrame, folder: str) -> None:
    """Keep a version of the map beside the earlier ones in ``folder``."""
    slot_map.write.partitionBy("version").mode("append").parquet(folder)


def updated_map(old: DataFrame | None, loads: DataFrame, shards: int) -> DataFrame:
    """The map to use for ``loads``: the old one if it still holds, its next version, or a first one."""
    if old is None:
        return new_map(loads, shards)
    same = old.join(loads, ["slot", "n_rows", "n_bytes"]).agg(F.count(F.lit(1)), F.max("shard")).first()
    if same[0] == old.count() == loads.count() and same[1] == shards - 1:
        return old
    return rebalanced_map(old, loads, shards)


def sharded(portions: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, shard, position, virtual_slot, map_version`` of every document.

    ``portions`` are the documents as ``slotted`` gives them, and the map has to count the same ones.
    ``position`` numbers a shard's documents from 0 without gaps: each slot starts where the
    one before it in the shard ends, so numbering never brings a whole shard together. A null
    text is empty and a document without an id is placed by its text.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("slot", "shard", F.col("version").alias("map_version"),
                             F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size", "portion")
    place = F.sum("copies").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("copies")
    first = F.col("start") + F.col("place")
    # One row per slot: small at any corpus size.
    return (portions.withColumn("place", place).join(F.broadcast(starts), "slot")
            .select("doc_id", "size", "text_crc32", "shard", F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("position"),
                    F.col("slot").alias("virtual_slot"), "map_version"))
