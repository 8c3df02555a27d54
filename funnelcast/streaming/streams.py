"""Streaming upkeep of per-key state, with exactly-once results across restarts.

Each micro-batch is reduced to one partial state per key, which ``foreachBatch`` appends to the
table ``state``. Reports merge the partial states of each key, so they are current after every
micro-batch. A micro-batch reads and writes only what arrived: no state is held in memory between
batches, however many keys there are. The checkpoint keeps the progress; a batch replayed after a
restart carries the same partial states under the same number, and merging them twice changes
nothing. No watermark is set: rows count however late they arrive, NULL timestamps included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelcast.operators import assignment as A
from funnelcast.operators import funnel as FN
from funnelcast.operators import staging as ST
from funnelcast.sources.marts import append_batch, read_batches
from funnelcast.sources.tables import SCHEMAS, STEP_FLAGS, STEP_NAMES


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files with ``table``'s declared schema, read as an unbounded stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(source_dir)


def current_state(spark: SparkSession, store: str, keys: Sequence[str], merges: Sequence[Column]) -> DataFrame:
    """The state of each key that a stream keeps under ``store``; ``merges`` combine its partial states."""
    return read_batches(spark, store, "state").groupBy(*keys).agg(*merges)


def keyed_state_stream(updates: DataFrame, keys: Sequence[str], aggs: Sequence[Column], store: str,
                       checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start a query adding ``aggs`` per ``keys`` of each micro-batch to the table ``state`` under ``store``."""
    def add(batch: DataFrame, number: int) -> None:
        append_batch(batch.groupBy(*keys).agg(*aggs), store, "state", number)

    writer = updates.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- experiment results ---------------------------------------------------------------------

def exposure_state_aggs() -> list[Column]:
    ts = F.col("event_timestamp")
    return [F.min(A.arm_index()).alias("arm_lo"), F.max(A.arm_index()).alias("arm_hi"),
            F.min(F.struct(ts.isNull().alias("ts_missing"), ts.alias("event_timestamp"),
                           F.col("converted").alias("converted"))).alias("first")]


def start_exposure_state(spark: SparkSession, source_dir: str, store: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep, per user, the arms seen on valid rows and the first valid exposure."""
    valid = A.valid_assignments(ST.stage_exposures(read_stream(spark, source_dir, "ab_exposures", files_per_trigger)))
    return keyed_state_stream(valid, ["user_id"], exposure_state_aggs(), store, checkpoint_dir, available_now=available_now)


def _first(spark: SparkSession, store: str) -> DataFrame:
    """The first exposures of the users whose stored state is clean."""
    merges = [F.min("arm_lo").alias("arm_lo"), F.max("arm_hi").alias("arm_hi"), F.min("first").alias("first")]
    return A.first_exposure(current_state(spark, store, ["user_id"], merges).withColumn("valid_rows", F.lit(1)))


def experiment_results_from_state(spark: SparkSession, store: str, countries: DataFrame) -> DataFrame:
    """The experiment results of all rows so far; ``countries`` is the staged lookup."""
    return A.experiment_results(A.country_enrichment(_first(spark, store), countries))


def arm_conversion_from_state(spark: SparkSession, store: str) -> DataFrame:
    """Current clean users, conversions and rate per arm."""
    return (_first(spark, store).groupBy("experiment_group")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("converted").cast("bigint").alias("conversions"))
            .select("experiment_group", "n", "conversions",
                    F.try_divide(F.col("conversions").cast("double"), F.col("n")).alias("rate")))


# --- funnel counts -------------------------------------------------------------------------

def start_journey_state(spark: SparkSession, step_dirs: dict[str, str], store: str, checkpoint_dir: str,
                        files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep, per visitor, one flag per step table seen, whichever stream delivers first."""
    streams = [read_stream(spark, step_dirs[s], f"{s}_page_visits", files_per_trigger)
               .select(F.lit(s).alias("step"), F.col("user_id").cast("bigint")) for s in STEP_NAMES]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    aggs = [F.max(F.col("step") == F.lit(s)).alias(f) for s, f in zip(STEP_NAMES, STEP_FLAGS)]
    return keyed_state_stream(union, ["user_id"], aggs, store, checkpoint_dir, available_now=available_now)


def funnel_counts_from_state(spark: SparkSession, store: str) -> DataFrame:
    state = current_state(spark, store, ["user_id"], [F.max(f).alias(f) for f in STEP_FLAGS])
    return FN.funnel_step_counts(state.where(F.col(STEP_FLAGS[0])))


# --- daily exposures -----------------------------------------------------------------------

DAILY_KEYS = ["day", "group", "user_id"]


def start_daily_exposures(spark: SparkSession, source_dir: str, store: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep raw row counts per (day, group label, user); late rows land in their own day."""
    raw = read_stream(spark, source_dir, "ab_exposures", files_per_trigger).select(
        F.to_date("timestamp").alias("day"), F.col("group"), F.col("user_id"))
    return keyed_state_stream(raw, DAILY_KEYS, [F.count(F.lit(1)).alias("rows")],
                              store, checkpoint_dir, available_now=available_now)


def daily_exposures_from_state(spark: SparkSession, store: str) -> DataFrame:
    """Exposures (repeats counted) and distinct non-NULL users per (day, group)."""
    # Counts add up over batches, but a replayed batch counts once.
    per_batch = current_state(spark, store, [*DAILY_KEYS, "batch"], [F.max("rows").alias("rows")])
    state = per_batch.groupBy(*DAILY_KEYS).agg(F.sum("rows").alias("rows"))
    return state.groupBy("day", "group").agg(F.sum("rows").cast("bigint").alias("exposures"),
                                             F.count("user_id").cast("bigint").alias("users"))
