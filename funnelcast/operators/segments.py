"""Segment reports over the segment mart: rollups, selections, matrices and shares.

All of these read the segment mart, which holds one row per (device, gender) pair, so
they work on a handful of rows whatever the traffic. Windows without a partition are
used only on those reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import percent, safe_percent, title_case
from funnelcast.operators.funnel import COUNT_COLUMNS, SEGMENT_DIMS, UNKNOWN_SEGMENT
from funnelcast.sources.tables import STEP_LABELS

ROLLUP_RATES = ("payment_reach_pct", "purchase_rate_pct", "payment_dropoff_pct")
MATRIX_GENDERS = ("female", "male", "unknown")


def known_segments(segments: DataFrame, dim: str = "device", unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """Segment rows whose ``dim`` is not exactly ``unknown``; the other dimension may be."""
    return segments.where(F.col(dim) != F.lit(unknown)).select(*SEGMENT_DIMS, *COUNT_COLUMNS)


def _rollup_rates() -> list[Column]:
    h, p, c = F.col("home_users"), F.col("payment_users"), F.col("confirmation_users")
    return [safe_percent(p, h).alias("payment_reach_pct"), safe_percent(c, h).alias("purchase_rate_pct"),
            safe_percent(p - c, p).alias("payment_dropoff_pct")]


def rollup(segments: DataFrame, dim: str, with_search: bool = True,
           unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """Counts summed over the other dimension per known value of ``dim``, rates recomputed.

    ``payment_reach_pct`` and ``purchase_rate_pct`` are over entry users,
    ``payment_dropoff_pct`` over payment users; 2 dp; NULL on a zero denominator.
    Rates come from the summed counts, never from averaging segment rates.
    """
    counts = [c for c in COUNT_COLUMNS if with_search or c != "search_users"]
    return (segments.where(F.col(dim) != F.lit(unknown))
            .groupBy(dim).agg(*[F.sum(n).cast("bigint").alias(n) for n in counts])
            .select(dim, *counts, *_rollup_rates()))


def device_rollup(segments: DataFrame) -> DataFrame:
    return rollup(segments, "device", with_search=True)


def gender_rollup(segments: DataFrame) -> DataFrame:
    return rollup(segments, "gender", with_search=False)


def selected_segment_counts(segments: DataFrame, dim: str = "device",
                            values: Sequence[str] | None = None,
                            unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """Users per step for chosen values of ``dim``, long form ``(segment, step, users)``.

    ``values=None`` selects every known value; an empty list selects nothing.
    """
    chosen = (F.col(dim) != F.lit(unknown)) if values is None else F.col(dim).isin(list(values))
    summed = (segments.where(chosen).groupBy(dim)
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]))
    rows = F.array(*[F.struct(F.lit(label).alias("step"), F.col(c).alias("users"))
                     for label, c in zip(STEP_LABELS, COUNT_COLUMNS)])
    return summed.select(F.col(dim).alias("segment"), F.inline(rows))


def _by_dimension(dims: Sequence[str] = SEGMENT_DIMS) -> Column:
    """A row's value of each dimension as ``(dimension, segment)``, so that one pass serves all dimensions."""
    return F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dims])


def segment_values(segments: DataFrame, dims: Sequence[str] = SEGMENT_DIMS,
                   unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """Known values of each dimension with their 1-based place in code-point order."""
    known = (segments.select(F.inline(_by_dimension(dims))).where(F.col("segment") != F.lit(unknown))
             .select("dimension", F.col("segment").alias("value")).distinct())
    w = Window.partitionBy("dimension").orderBy("value")
    return known.select("dimension", "value", F.row_number().over(w).alias("position"))


def dropoff_matrix(segments: DataFrame, genders: Sequence[str] = MATRIX_GENDERS,
                   unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """Device x gender matrix of payment drop-off, one row per known device.

    The pivot values are explicit, so a gender column exists even when all its cells are
    NULL, and no other gender gets a column.
    """
    return (segments.where(F.col("device") != F.lit(unknown))
            .groupBy("device").pivot("gender", list(genders)).agg(F.max("payment_dropoff_pct"))
            .select("device", *[F.col(g).cast("double").alias(g) for g in genders]))


def segment_metrics_long(segments: DataFrame, rates: Sequence[str] = ROLLUP_RATES,
                         unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """The rollup rates of each known device and gender as ``(dimension, segment, variable, value)``."""
    counts = ("home_users", "payment_users", "confirmation_users")
    return (segments.select(*counts, F.inline(_by_dimension())).where(F.col("segment") != F.lit(unknown))
            .groupBy("dimension", "segment").agg(*[F.sum(n).alias(n) for n in counts])
            .select("dimension", "segment", *_rollup_rates())
            .unpivot(["dimension", "segment"], list(rates), "variable", "value"))


def segment_share_gap(device_roll: DataFrame) -> DataFrame:
    """Each device's share of entry traffic and its drop-off gap to the best device.

    The gap uses the rollup's 2 dp values; NULL when the device's own drop-off is NULL.
    """
    everything = Window.partitionBy()
    return device_roll.select(
        "device",
        percent("home_users", F.sum("home_users").over(everything)).alias("traffic_share_pct"),
        (F.col("payment_dropoff_pct") - F.min("payment_dropoff_pct").over(everything)).alias("dropoff_gap_pp"))


def ordered_report(segments: DataFrame) -> DataFrame:
    """Segment rows in report order (device, then gender, by code point) with a 1-based position."""
    w = Window.orderBy("device", "gender")
    return (segments.select(F.row_number().over(w).alias("position"), "device", "gender",
                            "home_users", "payment_dropoff_pct")
            .orderBy("position"))


def label_case(staged_or_raw_profiles: DataFrame) -> DataFrame:
    """Each raw device and sex spelling with its lower-case key and title-case label.

    ``rows`` counts the profile rows with that raw value, repeats included.
    """
    parts = []
    for dim, raw in (("device", "device"), ("gender", "sex")):
        parts.append(staged_or_raw_profiles.where(F.col(raw).isNotNull())
                     .groupBy(F.col(raw).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(dim).alias("dimension"), "raw_value",
                             F.lower("raw_value").alias("key_value"),
                             title_case(F.lower("raw_value")).alias("display_label"), "rows"))
    return parts[0].unionByName(parts[1])
