"""Incremental upkeep of the journey and experiment results, batch by batch.

Both keep a per-key state whose merge is a semilattice join (``bool_or`` of flags,
``min``/``max`` of arm indexes, ``min`` of the ordering struct): merging is
associative, commutative and idempotent, so batches may arrive in any order and a
batch merged twice, or re-merged after a stop, changes nothing. The state keeps
keys the mart does not show: visitors seen on later steps before their home row,
and contaminated users, who must stay out when a later batch repeats one arm.

A merge reduces the batch to its users' states and appends those to the table ``state``, so it
writes about as much as has arrived. The marts are read from that table with one ``groupBy``
over the users. The profile and country lookups, read whole, are reduced to one row per user
once per run and stored beside the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import assignment as A
from funnelcast.operators import funnel as FN
from funnelcast.sources.marts import append_batch, read_batches, write_and_reload
from funnelcast.sources.tables import STEP_FLAGS, STEP_NAMES


def journey_state(steps_long: DataFrame) -> DataFrame:
    """Per visitor, one flag per step seen so far (entry step not required yet)."""
    return steps_long.groupBy("user_id").agg(
        *[F.bool_or(F.col("step") == F.lit(s)).alias(f) for s, f in zip(STEP_NAMES, STEP_FLAGS)])


def exposure_state(exposures: DataFrame) -> DataFrame:
    """Per user over valid rows: lowest and highest arm index and the first exposure so far."""
    return A.exposure_summary(A.valid_assignments(exposures)).select("user_id", "arm_lo", "arm_hi", "first")


def store_profile_lookup(spark: SparkSession, store: str, users: DataFrame) -> DataFrame:
    return write_and_reload(spark, FN.profile_per_user(users), store, "profile_lookup")


def store_country_lookup(spark: SparkSession, store: str, countries: DataFrame) -> DataFrame:
    return write_and_reload(spark, A.country_per_user(countries), store, "country_lookup")


def merge_journey_batch(store: str, batch: int, steps: DataFrame) -> None:
    """Merge a batch of ``(step, user_id)`` rows into the stored state."""
    append_batch(journey_state(steps), store, "state", batch)


def current_journey(spark: SparkSession, store: str, profiles: DataFrame) -> DataFrame:
    """The journey table after all batches so far: visitors whose entry step has arrived, with their profile.

    ``profiles`` is the one-row-per-user lookup from ``store_profile_lookup``.
    """
    # Flags take so little room in files that one scan task reads millions of users. They are dealt out
    # before they are grouped; a user has one row per batch, so none is too large for a task.
    state = read_batches(spark, store, "state").repartition("user_id").groupBy("user_id").agg(*[F.bool_or(f).alias(f) for f in STEP_FLAGS])
    return FN.attach_profile(state.where(F.col(STEP_FLAGS[0])), profiles)


def merge_exposure_batch(store: str, batch: int, exposures: DataFrame) -> None:
    """Merge a batch of staged exposures into the stored state."""
    append_batch(exposure_state(exposures), store, "state", batch)


def current_results(spark: SparkSession, store: str, country_lookup: DataFrame) -> DataFrame:
    """The experiment results after all batches so far.

    ``country_lookup`` is the one-row-per-user lookup from ``store_country_lookup``.
    """
    state = read_batches(spark, store, "state").groupBy("user_id").agg(
        F.lit(1).alias("valid_rows"), F.min("arm_lo").alias("arm_lo"), F.max("arm_hi").alias("arm_hi"), F.min("first").alias("first"))
    return A.experiment_results(A.attach_country(A.first_exposure(state), country_lookup))


def apply_journey_batches(spark: SparkSession, store: str, batches: Sequence[DataFrame],
                          users: DataFrame) -> DataFrame:
    """Merge every batch in order and store the resulting table ``user_journey``; ``users`` are staged profiles."""
    profiles = store_profile_lookup(spark, store, users)
    for number, batch in enumerate(batches):
        merge_journey_batch(store, number, batch)
    return write_and_reload(spark, current_journey(spark, store, profiles), store, "user_journey")


def apply_exposure_batches(spark: SparkSession, store: str, batches: Sequence[DataFrame],
                           countries: DataFrame) -> DataFrame:
    """Merge every batch in order and store the resulting table ``experiment_results``; ``countries`` is the staged lookup."""
    lookup = store_country_lookup(spark, store, countries)
    for number, batch in enumerate(batches):
        merge_exposure_batch(store, number, batch)
    return write_and_reload(spark, current_results(spark, store, lookup), store, "experiment_results")
