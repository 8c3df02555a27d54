"""Staging: typed, renamed projections of the raw tables.

Staging never deduplicates or folds case except where stated: repeated rows and label
variants survive so the quality checks downstream can see them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.sources.tables import STEP_NAMES


def stage_step(visits: DataFrame) -> DataFrame:
    """One step table: keep the visitor id of every row, drop the page label."""
    return visits.select(F.col("user_id").cast("bigint").alias("user_id"))


def stage_steps(steps: Mapping[str, DataFrame]) -> DataFrame:
    """All step tables stacked as ``(step, user_id)``, repeats kept.

    The page text (sometimes thousands of characters long) is never read, so the
    Parquet scan fetches only ``user_id``.
    """
    parts = [stage_step(steps[name]).select(F.lit(name).alias("step"), "user_id")
             for name in STEP_NAMES if name in steps]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stage_users(profiles: DataFrame) -> DataFrame:
    """Profiles as ``(user_id, signup_date, device, gender)``; device and sex lower-cased.

    Only letters change case: white space and unlisted values pass through.
    """
    return profiles.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("date").cast("date").alias("signup_date"),
        F.lower("device").alias("device"),
        F.lower("sex").alias("gender"),
    )


def stage_exposures(exposures: DataFrame) -> DataFrame:
    """Exposure log with ``timestamp -> event_timestamp`` and ``group -> experiment_group``.

    Values are kept exactly as logged; no case folding or trimming.
    """
    return exposures.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("event_timestamp"),
        F.col("group").alias("experiment_group"),
        F.col("landing_page"),
        F.col("converted").cast("int").alias("converted"),
    )


def stage_countries(countries: DataFrame) -> DataFrame:
    """Country lookup with values as given, repeats and conflicts kept."""
    return countries.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("country"))
