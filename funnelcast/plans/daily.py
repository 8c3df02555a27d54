"""Day-by-day experiment monitoring: the split per day and the readout as of each day.

The cumulative readout asks, for every calendar day D, what the full cleaning would
give on the log cut at the end of D. Recomputing the cleaning per day costs one pass
per day. Instead one pass over the valid rows (NULL timestamps excluded) derives, per
user, the exposure every prefix keeps and the two days that matter:

* a user's first exposure is the same in every prefix that contains any of their
  rows, because it is their earliest row and ties share one timestamp;
* the user enters on the day of that row and drops out, contaminated, on the day
  their second arm first appears.

Each user then contributes +1 (and their conversion) on the entry day and -1 on the
drop-out day; a running sum over the few day rows gives every day's totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import percent, ratio
from funnelcast.operators.assignment import ARM_PAGES, arm_index, is_valid
from funnelcast.operators.inference import (ALPHA, PRACTICAL_THRESHOLD_PP, abs_lift_pp, p_value, pc, pooled_rate, pt, srm_columns,
                                             z_stat)


def daily_srm_check(first: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """Split check per calendar day of first exposure; NULL-time first exposures are left out."""
    arm = F.col("experiment_group")
    return (first.where(F.col("event_timestamp").isNotNull())
            .groupBy(F.to_date("event_timestamp").alias("day"))
            .agg(F.count_if(arm == F.lit(pairs[0][0])).cast("bigint").alias("nc"),
                 F.count_if(arm == F.lit(pairs[1][0])).cast("bigint").alias("nt"))
            .select("day", "nc", "nt", *srm_columns()))


def user_timeline(exposures: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """Per user over valid, timed rows: entry day, arm and outcome kept, and drop-out day.

    ``leave_day`` is the day the user's second arm first appears (NULL if never).
    """
    ts = F.col("event_timestamp")
    rows = exposures.where(is_valid(pairs) & ts.isNotNull()).select(
        "user_id", ts.alias("ts"), F.col("converted"), arm_index(pairs).alias("arm"))
    per_arm_first = [F.min(F.when(F.col("arm") == i, F.col("ts"))).alias(f"first_{i}") for i in range(len(pairs))]
    summary = rows.groupBy("user_id").agg(
        F.min(F.struct("ts", "converted", "arm")).alias("first"), *per_arm_first)
    second_arm_time = F.element_at(F.array_sort(F.array(*[F.col(f"first_{i}") for i in range(len(pairs))])), 2)
    return summary.select(
        "user_id", F.to_date("first.ts").alias("enter_day"), F.col("first.arm").alias("arm"),
        F.col("first.converted").alias("converted"), F.to_date(second_arm_time).alias("leave_day"))


def cumulative_totals(exposures: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """``(day, nc, nt, xc, xt)`` of the clean experiment as of the end of every logged day."""
    c, t, conv = F.col("arm") == 0, F.col("arm") == 1, F.col("converted").cast("bigint")
    turns = F.array(F.struct(F.col("enter_day").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col("leave_day").alias("day"), F.lit(-1).alias("sign")))
    changes = (user_timeline(exposures, pairs).select("arm", "converted", F.inline(turns)).where(F.col("day").isNotNull())
               .groupBy("day").agg(*[F.sum(F.when(arm, F.col("sign") * n).otherwise(0)).alias(name) for name, arm, n in (
                   ("dnc", c, F.lit(1)), ("dnt", t, F.lit(1)), ("dxc", c, conv), ("dxt", t, conv))]))
    zero = F.lit(0).cast("bigint")
    logged_days = (exposures.where(F.col("event_timestamp").isNotNull())
                   .select(F.to_date("event_timestamp").alias("day")).distinct()
                   .select("day", zero.alias("dnc"), zero.alias("dnt"), zero.alias("dxc"), zero.alias("dxt")))
    per_day = logged_days.unionByName(changes).groupBy("day").agg(*[F.sum(d).alias(d) for d in ("dnc", "dnt", "dxc", "dxt")])
    # One row per calendar day: a window without a partition is fine on these few rows.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", *[F.sum(f"d{n}").over(upto).cast("bigint").alias(n) for n in ("nc", "nt", "xc", "xt")])


def cumulative_daily_readout(exposures: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """For each logged day, nc/nt/xc/xt, z, p-value and absolute lift on the log up to that day."""
    return (cumulative_totals(exposures, pairs)
            .select("day", "nc", "nt", "xc", "xt", z_stat().alias("z"), abs_lift_pp().alias("abs_lift_pp"))
            .select("day", "nc", "nt", "xc", "xt", "z", p_value().alias("p_value"), "abs_lift_pp"))


def _log_factorial(n: Column) -> Column:
    return F.try_reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("logGamma"), n.cast("double") + 1.0).cast("double")


def experiment_monitor(totals: DataFrame, alpha: float = ALPHA, expected_lift_pp: float = PRACTICAL_THRESHOLD_PP) -> DataFrame:
    """What may be concluded on each day of a running test, however often it has been looked at.

    ``totals`` has ``day, nc, nt, xc, xt`` as of the end of each day. Two likelihood ratios weigh
    the evidence: one for a split other than 50/50, with every split equally likely beforehand,
    and one for a difference in conversion, with lifts around ``expected_lift_pp`` in size. Under
    no effect such a ratio ever exceeds ``1 / alpha`` with a chance of at most ``alpha``, so the
    largest one so far gives a p-value that holds on all days together. The split comes first: a
    broken one makes the test ``INVALID``. Then ``GO`` and ``NO-GO`` follow the sign of a proven
    lift, and without proof the test has to ``CONTINUE``.
    """
    nc, nt = F.col("nc"), F.col("nt")
    users = nc + nt
    log_split = users * F.lit(math.log(2)) + _log_factorial(nc) + _log_factorial(nt) - _log_factorial(users + 1)
    rate, w = pooled_rate(), F.lit((expected_lift_pp / 100) ** 2)
    v = rate * (1 - rate) * (ratio(F.lit(1), nc) + ratio(F.lit(1), nt))
    gap = pt() - pc()
    log_lift = F.when(v > 0, F.log(v / (v + w)) / 2 + gap * gap * w / (2 * v * (v + w))).otherwise(F.lit(0.0))
    # One row per day: a window without a partition is fine on these few rows.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def p(log_ratio: str) -> Column:
        return F.exp(-F.greatest(F.max(log_ratio).over(so_far), F.lit(0.0)))

    decision = (F.when(F.col("p_split") < alpha, "INVALID").when(F.col("p_lift") >= alpha, "CONTINUE")
                .when(F.col("abs_lift_pp") > 0, "GO").otherwise("NO-GO"))
    return (totals.select("day", "nc", "nt", "xc", "xt", abs_lift_pp().alias("abs_lift_pp"), log_split.alias("log_split"),
                          log_lift.alias("log_lift"))
            .withColumns({"p_split": p("log_split"), "p_lift": p("log_lift")})
            .select("day", "nc", "nt", "xc", "xt", "abs_lift_pp", "log_split", "log_lift", "p_split", "p_lift",
                    decision.alias("decision")))


def contamination_by_day(valid: DataFrame, pairs: Sequence[tuple[str, str]] = ARM_PAGES) -> DataFrame:
    """Per day of valid exposures: active users and those seen in a second arm for the first time.

    A user becomes contaminated when the later of their arms first appears. Rows without a time
    count as latest and form the NULL day. One shuffle brings each user's few distinct days together.
    """
    ts = F.col("event_timestamp")
    arm_starts = [f"start_{i}" for i in range(len(pairs))]
    users = valid.withColumn("arm", arm_index(pairs)).groupBy("user_id").agg(
        (F.min("arm") != F.max("arm")).alias("contaminated"),
        # Structs, since a collected set leaves out NULL itself.
        F.collect_set(F.struct(F.to_date(ts).alias("day"))).alias("days"),
        *[F.min(F.when(F.col("arm") == i, ts)).alias(name) for i, name in enumerate(arm_starts)])
    all_timed = F.forall(F.array(*arm_starts), lambda t: t.isNotNull())
    since = F.when(all_timed, F.to_date(F.greatest(*arm_starts)))
    return (users.select("contaminated", since.alias("since"), F.inline("days"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("active_users"),
                                F.count_if(F.col("contaminated") & F.col("day").eqNullSafe(F.col("since"))).alias("newly_contaminated"))
            .withColumn("contaminated_pct", percent("newly_contaminated", "active_users")))
