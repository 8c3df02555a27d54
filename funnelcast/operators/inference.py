"""Experiment statistics as one aggregate per group followed by column expressions.

Every test reduces the clean users to ``(nc, nt, xc, xt)`` (users and conversions in
control and treatment) per group in a single partial/final aggregate, then derives
rates, the sample-ratio check, the pooled z-test, lifts, the unpooled interval,
projections and the verdict as column expressions on those few rows. Nothing is
collected; any number of experiments or segments run in one job through ``by``.

Zero denominators give NULL (``try_divide``), and a NULL p-value never passes a test.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import (chi2_upper_tail_df1, normal_two_sided_p, percent, ratio,
                                              round_half_away, yes_no)
from funnelcast.operators.assignment import ARM_PAGES, POLICIES, is_clean

ALPHA = 0.05
Z_95 = 1.96
PRACTICAL_THRESHOLD_PP = 1.0
SUBGROUP_COUNTRIES = ("US", "UK", "CA")
SUBGROUP_MIN_USERS = 100
MONTH_DAYS = 30
FALLBACK_DAYS = 22
FIXED_WINDOW_DAYS = 21
PLANNED_START = dt.datetime(2026, 3, 2)


def _c(name: str) -> Column:
    return F.col(name)


def _arm_aggregates(control: str = ARM_PAGES[0][0], treatment: str = ARM_PAGES[1][0]) -> list[Column]:
    arm = F.col("experiment_group")
    return [F.count_if(arm == F.lit(control)).cast("bigint").alias("nc"),
            F.count_if(arm == F.lit(treatment)).cast("bigint").alias("nt"),
            F.coalesce(F.sum(F.when(arm == F.lit(control), F.col("converted"))), F.lit(0)).cast("bigint").alias("xc"),
            F.coalesce(F.sum(F.when(arm == F.lit(treatment), F.col("converted"))), F.lit(0)).cast("bigint").alias("xt")]


def arm_totals(results: DataFrame, by: Sequence[str] = (), control: str = ARM_PAGES[0][0],
               treatment: str = ARM_PAGES[1][0]) -> DataFrame:
    """``(nc, nt, xc, xt)`` per ``by`` group of a one-row-per-user table."""
    aggs = _arm_aggregates(control, treatment)
    return results.groupBy(*by).agg(*aggs) if by else results.agg(*aggs)


def summary_totals(summary: DataFrame) -> DataFrame:
    """``(nc, nt, xc, xt, first_ts, last_ts)`` straight from an exposure summary over the whole log.

    The arm counts cover clean users (arm index 0 is control, 1 treatment) and the
    timestamp bounds cover every raw row, so a readout needs one scan and one shuffle.
    """
    clean = is_clean()
    conv = F.col("first.converted")
    return summary.agg(
        F.count_if(clean & (F.col("arm_lo") == 0)).cast("bigint").alias("nc"),
        F.count_if(clean & (F.col("arm_lo") == 1)).cast("bigint").alias("nt"),
        F.coalesce(F.sum(F.when(clean & (F.col("arm_lo") == 0), conv)), F.lit(0)).cast("bigint").alias("xc"),
        F.coalesce(F.sum(F.when(clean & (F.col("arm_lo") == 1), conv)), F.lit(0)).cast("bigint").alias("xt"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


# --- column expressions over (nc, nt, xc, xt) ------------------------------------------

def pc() -> Column:
    return ratio(_c("xc"), _c("nc"))


def pt() -> Column:
    return ratio(_c("xt"), _c("nt"))


def pooled_rate() -> Column:
    return ratio(_c("xc") + _c("xt"), _c("nc") + _c("nt"))


def se_pooled() -> Column:
    """``sqrt(q(1-q)(1/nt + 1/nc))`` with ``q`` the pooled rate."""
    q = pooled_rate()
    return F.sqrt(q * (F.lit(1.0) - q) * (F.try_divide(F.lit(1.0), _c("nt")) + F.try_divide(F.lit(1.0), _c("nc"))))


def se_unpooled() -> Column:
    """``sqrt(pc(1-pc)/nc + pt(1-pt)/nt)``."""
    return F.sqrt(F.try_divide(pc() * (F.lit(1.0) - pc()), _c("nc")) + F.try_divide(pt() * (F.lit(1.0) - pt()), _c("nt")))


def z_stat() -> Column:
    """Pooled two-proportion z of treatment against control; NULL when the error is 0."""
    return F.try_divide(pt() - pc(), se_pooled())


def p_value() -> Column:
    return normal_two_sided_p(z_stat())


def chi2_srm() -> Column:
    """Goodness-of-fit chi-square of the split against 50/50."""
    e = (_c("nc") + _c("nt")).cast("double") / F.lit(2.0)
    return F.try_divide(F.pow(_c("nc") - e, 2) + F.pow(_c("nt") - e, 2), e)


def abs_lift_pp() -> Column:
    return (pt() - pc()) * F.lit(100.0)


def rounded_lift_pp(digits: int = 3) -> Column:
    """The absolute lift in points, rounded half away from zero.

    Whole numbers only, since the difference of two rates may fall short of an exact half.
    """
    nc, nt, xc, xt = (_c(n).cast("decimal(18,0)") for n in ("nc", "nt", "xc", "xt"))
    steps = (xt * nc - xc * nt) * F.lit(100 * 10 ** digits)
    users = F.nullif(nc * nt, F.lit(0))
    nearest = F.call_function("div", F.abs(steps) * 2 + users, users * 2)
    return F.signum(steps.cast("double")) * nearest / F.lit(10.0 ** digits)


def rel_lift_pct() -> Column:
    return F.try_divide(pt() - pc(), pc()) * F.lit(100.0)


def significant(p: Column, alpha: float = ALPHA) -> Column:
    return F.coalesce(p < F.lit(alpha), F.lit(False))


def practical_label(lift: Column, threshold: float = PRACTICAL_THRESHOLD_PP) -> Column:
    return (F.when(lift.isNull(), F.lit(None).cast("string"))
            .when(F.abs(lift) < F.lit(threshold), F.lit("below_threshold"))
            .when(lift > 0, F.lit("meaningful")).otherwise(F.lit("harmful")))


def verdict(p: Column, lift: Column, alpha: float = ALPHA) -> Column:
    """``GO`` only for a significant positive lift; ``NO-GO`` otherwise, NULLs included."""
    return F.when((p < F.lit(alpha)) & (lift > 0), F.lit("GO")).otherwise(F.lit("NO-GO"))


def days_in_test(first_ts: Column, last_ts: Column, fallback: int = FALLBACK_DAYS) -> Column:
    """Whole 24-hour periods from first to last timestamp, at least 1; ``fallback`` without timestamps."""
    elapsed = F.greatest(F.timestamp_diff("DAY", first_ts, last_ts).cast("int"), F.lit(1))
    return F.when(first_ts.isNull(), F.lit(fallback)).otherwise(elapsed).cast("int")


def monthly_users(days: Column, horizon: int = MONTH_DAYS) -> Column:
    return F.try_divide((_c("nc") + _c("nt")).cast("double"), days) * F.lit(float(horizon))


def monthly_delta(lift: Column, users: Column) -> Column:
    return lift / F.lit(100.0) * users


# --- reports ------------------------------------------------------------------------------

def srm_check(totals: DataFrame, alpha: float = ALPHA) -> DataFrame:
    chi2 = chi2_srm()
    return totals.select("nc", "nt", chi2.alias("chi2")).select(
        "nc", "nt", "chi2", chi2_upper_tail_df1("chi2").alias("p_srm")).select(
        "nc", "nt", "chi2", "p_srm", significant(F.col("p_srm"), alpha).alias("srm_detected"))


def two_proportion_ztest(totals: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    return (totals.select(*by, "xt", "nt", "xc", "nc", z_stat().alias("z"))
            .withColumn("p_value", normal_two_sided_p("z"))
            .withColumn("significant", significant(F.col("p_value"), alpha)))


def lift(totals: DataFrame) -> DataFrame:
    return totals.select(pc().alias("pc"), pt().alias("pt"), abs_lift_pp().alias("abs_lift_pp"),
                         rel_lift_pct().alias("rel_lift_pct"))


def lift_interval(totals: DataFrame, z: float = Z_95) -> DataFrame:
    return (totals.select(abs_lift_pp().alias("abs_lift_pp"), se_unpooled().alias("se"))
            .select("abs_lift_pp", "se",
                    (F.col("abs_lift_pp") - F.lit(z) * F.col("se") * F.lit(100.0)).alias("ci_low_pp"),
                    (F.col("abs_lift_pp") + F.lit(z) * F.col("se") * F.lit(100.0)).alias("ci_high_pp")))


def practical_significance(totals: DataFrame, threshold: float = PRACTICAL_THRESHOLD_PP) -> DataFrame:
    return (totals.select(abs_lift_pp().alias("abs_lift_pp"))
            .select("abs_lift_pp", F.lit(threshold).alias("threshold_pp"),
                    practical_label(F.col("abs_lift_pp"), threshold).alias("practical")))


def rate_arithmetic(results: DataFrame, by: Sequence[str] = ("country",)) -> DataFrame:
    """Pooled and unpooled standard errors of the arm difference per group."""
    return arm_totals(results, by=by).select(*by, "nc", "nt", "xc", "xt",
                                             se_pooled().alias("se_pooled"),
                                             se_unpooled().alias("se_unpooled"))


def subgroup_totals(results: DataFrame, dim: str = "country",
                    values: Sequence[str] = SUBGROUP_COUNTRIES) -> DataFrame:
    return arm_totals(results.where(F.col(dim).isin(list(values))), by=(dim,))


def subgroup_effects(results: DataFrame, dim: str = "country", values: Sequence[str] = SUBGROUP_COUNTRIES,
                     min_n: int = SUBGROUP_MIN_USERS, alpha: float = ALPHA, tests: int = 1) -> DataFrame:
    """Per-subgroup effect; a subgroup with under ``min_n`` users in either arm is skipped.

    Rates are percentages to 3 dp, the lift 3 dp from unrounded rates, the p-value 4 dp;
    ``significant`` compares the unrounded p-value with ``alpha / tests``.
    """
    level = alpha / tests
    return (subgroup_totals(results, dim, values)
            .where((F.col("nc") >= min_n) & (F.col("nt") >= min_n))
            .select(F.col(dim), F.col("nc").alias("n_control"), F.col("nt").alias("n_treatment"),
                    round_half_away(percent(_c("xc"), _c("nc")), 3).alias("cr_control_pct"),
                    round_half_away(percent(_c("xt"), _c("nt")), 3).alias("cr_treatment_pct"),
                    rounded_lift_pp(3).alias("lift_pp"),
                    p_value().alias("p_raw"))
            .select(dim, "n_control", "n_treatment", "cr_control_pct", "cr_treatment_pct", "lift_pp",
                    round_half_away("p_raw", 4).alias("p_value"),
                    yes_no(F.col("p_raw") < F.lit(level)).alias("significant")))


def subgroup_bonferroni(results: DataFrame, dim: str = "country", values: Sequence[str] = SUBGROUP_COUNTRIES,
                        min_n: int = SUBGROUP_MIN_USERS, alpha: float = ALPHA) -> DataFrame:
    """Subgroup effects judged at ``alpha / len(values)``, whether or not a subgroup is skipped."""
    return subgroup_effects(results, dim, values, min_n, alpha, tests=len(values))


def familywise_error(results: DataFrame, dim: str = "country", values: Sequence[str] = SUBGROUP_COUNTRIES,
                     min_n: int = SUBGROUP_MIN_USERS, alpha: float = ALPHA) -> DataFrame:
    """Family-wise error ``1-(1-alpha)^m`` and the corrected level ``alpha/m`` for ``m`` subgroups."""
    m = len(values)
    passes = (F.col("nc") >= min_n) & (F.col("nt") >= min_n)
    return subgroup_totals(results, dim, values).agg(F.count_if(passes).cast("int").alias("tested")).select(
        F.lit(m).cast("int").alias("m"), "tested",
        (F.lit(1.0) - F.pow(F.lit(1.0 - alpha), F.lit(float(m)))).alias("fwer"),
        (F.lit(alpha) / F.lit(float(m))).alias("corrected_alpha"))


def test_duration(exposures: DataFrame, fallback: int = FALLBACK_DAYS) -> DataFrame:
    """First and last timestamp of the uncleaned log and the whole days between them."""
    ts = F.col("event_timestamp")
    return (exposures.agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
            .select("first_ts", "last_ts",
                    days_in_test(F.col("first_ts"), F.col("last_ts"), fallback).alias("days_in_test")))


def monthly_impact(totals_with_bounds: DataFrame, horizon: int = MONTH_DAYS) -> DataFrame:
    """Monthly traffic and extra conversions over the measured test length.

    Takes ``summary_totals`` output, which carries the raw timestamp bounds beside the
    clean arm counts.
    """
    days = days_in_test(F.col("first_ts"), F.col("last_ts"))
    return (totals_with_bounds.select("*", days.alias("days_in_test"))
            .select("days_in_test", monthly_users(F.col("days_in_test"), horizon).alias("monthly_users"),
                    abs_lift_pp().alias("abs_lift_pp"))
            .select("days_in_test", "monthly_users", "abs_lift_pp",
                    monthly_delta(F.col("abs_lift_pp"), F.col("monthly_users")).alias("monthly_delta")))


def monthly_impact_fixed(totals: DataFrame, days: int = FIXED_WINDOW_DAYS, horizon: int = MONTH_DAYS) -> DataFrame:
    """Monthly projection assuming a fixed test window of ``days`` days."""
    return (totals.select(F.lit(days).cast("int").alias("days"),
                          monthly_users(F.lit(days), horizon).alias("monthly_users"),
                          abs_lift_pp().alias("abs_lift_pp"))
            .select("days", "monthly_users", "abs_lift_pp",
                    monthly_delta(F.col("abs_lift_pp"), F.col("monthly_users")).alias("monthly_delta")))


def ship_decision(totals: DataFrame, alpha: float = ALPHA,
                  threshold: float = PRACTICAL_THRESHOLD_PP) -> DataFrame:
    """The coded rule (significant and positive) with the ignored checks returned beside it."""
    return (totals.select(p_value().alias("p_value"), abs_lift_pp().alias("abs_lift_pp"),
                          chi2_srm().alias("chi2"))
            .select("p_value", "abs_lift_pp",
                    significant(chi2_upper_tail_df1("chi2"), alpha).alias("srm_detected"),
                    (F.abs("abs_lift_pp") < F.lit(threshold)).alias("below_threshold"),
                    verdict(F.col("p_value"), F.col("abs_lift_pp"), alpha).alias("verdict")))


def _readout(totals: DataFrame, days: Column, also: Sequence[str] = (), alpha: float = ALPHA, z: float = Z_95,
             threshold: float = PRACTICAL_THRESHOLD_PP, horizon: int = MONTH_DAYS) -> DataFrame:
    """Every figure of the recommendation from arm totals and the test's length; nothing rounded."""
    base = totals.select(
        "nc", "nt", "xc", "xt", *also, pc().alias("rate_control"), pt().alias("rate_treatment"),
        chi2_srm().alias("chi2"), z_stat().alias("z"), abs_lift_pp().alias("abs_lift_pp"),
        rel_lift_pct().alias("rel_lift_pct"), se_unpooled().alias("se"), days.alias("days_in_test"))
    return (base.select(
        "*", chi2_upper_tail_df1("chi2").alias("p_srm"), normal_two_sided_p("z").alias("p_value"),
        monthly_users(F.col("days_in_test"), horizon).alias("monthly_users"))
        .select(
            "nc", "nt", "xc", "xt", *also, "rate_control", "rate_treatment", "chi2", "p_srm",
            significant(F.col("p_srm"), alpha).alias("srm_detected"), "z", "p_value",
            significant(F.col("p_value"), alpha).alias("significant"), "abs_lift_pp", "rel_lift_pct",
            (F.col("abs_lift_pp") - F.lit(z) * F.col("se") * F.lit(100.0)).alias("ci_low_pp"),
            (F.col("abs_lift_pp") + F.lit(z) * F.col("se") * F.lit(100.0)).alias("ci_high_pp"),
            practical_label(F.col("abs_lift_pp"), threshold).alias("practical"), "days_in_test",
            "monthly_users", monthly_delta(F.col("abs_lift_pp"), F.col("monthly_users")).alias("monthly_delta"),
            verdict(F.col("p_value"), F.col("abs_lift_pp"), alpha).alias("verdict")))


def experiment_readout(totals_with_bounds: DataFrame) -> DataFrame:
    """The whole recommendation as one row, over the measured length of the test."""
    return _readout(totals_with_bounds, days_in_test(F.col("first_ts"), F.col("last_ts")))


def in_window_readout(first: DataFrame, start: dt.datetime = PLANNED_START, days: int = FIXED_WINDOW_DAYS) -> DataFrame:
    """The recommendation over users first exposed in the ``days`` days from ``start``.

    ``first`` holds the clean users' first exposures over the whole log. ``users_outside`` counts
    those before or after the window or without a time.
    """
    ts = F.col("event_timestamp")
    begin, end = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (start, start + dt.timedelta(days=days)))
    inside = F.coalesce((ts >= begin) & (ts < end), F.lit(False))
    # Users outside keep their row but lose their arm, so that one aggregate counts both.
    counted = first.select(F.when(inside, F.col("experiment_group")).alias("experiment_group"), "converted")
    outside = F.count_if(F.col("experiment_group").isNull()).cast("bigint").alias("users_outside")
    return _readout(counted.agg(*_arm_aggregates(), outside), F.lit(days), also=("users_outside",)).drop("days_in_test")


def verdict_sensitivity(policies: DataFrame) -> DataFrame:
    """The verdict under each cleaning policy, and whether it differs from the first policy's.

    ``policies`` has ``policy, nc, nt, xc, xt``, as ``assignment.policy_totals`` gives them.
    """
    judged = _readout(policies, F.lit(FIXED_WINDOW_DAYS), also=("policy",))
    usual = F.max(F.when(F.col("policy") == F.lit(POLICIES[0]), F.col("verdict"))).over(Window.partitionBy())
    return judged.select("policy", "nc", "nt", "xc", "xt", "p_srm", "z", "p_value", "abs_lift_pp", "ci_low_pp",
                         "ci_high_pp", "verdict", (F.col("verdict") != usual).alias("verdict_changed"))


def sample_size(rate: Column, lift: float = 0.02, z_level: float = 1.959964, z_power: float = 0.841621) -> Column:
    """Users per arm that show a rise of ``rate`` by ``lift``; NULL if that would exceed 1.

    The defaults stand for a two-sided level of 0.05 and a power of 0.8.
    """
    target = rate + F.lit(lift)
    spread = rate * (F.lit(1.0) - rate) + target * (F.lit(1.0) - target)
    return F.when(target <= 1, F.lit((z_level + z_power) ** 2 / lift ** 2) * spread)


def dashboard_readout(totals: DataFrame, alpha: float = ALPHA, z: float = Z_95,
                      days: int = FIXED_WINDOW_DAYS, horizon: int = MONTH_DAYS) -> DataFrame:
    """The dashboard's experiment summary: rates in percent and a fixed projection window."""
    base = totals.select(
        "nc", "nt", percent(_c("xc"), _c("nc")).alias("rate_control_pct"), percent(_c("xt"), _c("nt")).alias("rate_treatment_pct"),
        abs_lift_pp().alias("abs_lift_pp"), se_unpooled().alias("se"), z_stat().alias("z"),
        monthly_users(F.lit(days), horizon).alias("monthly_users"))
    return (base.withColumn("p_value", normal_two_sided_p("z"))
            .select("nc", "nt", "rate_control_pct", "rate_treatment_pct", "abs_lift_pp",
                    (F.col("abs_lift_pp") - F.lit(z) * F.col("se") * F.lit(100.0)).alias("ci_low_pp"),
                    (F.col("abs_lift_pp") + F.lit(z) * F.col("se") * F.lit(100.0)).alias("ci_high_pp"),
                    "z", "p_value", significant(F.col("p_value"), alpha).alias("significant"),
                    "monthly_users", monthly_delta(F.col("abs_lift_pp"), F.col("monthly_users")).alias("monthly_delta"),
                    verdict(F.col("p_value"), F.col("abs_lift_pp"), alpha).alias("verdict")))


def srm_columns(alpha: float = ALPHA) -> list[Column]:
    """``chi2``, ``p_srm`` and ``srm_detected`` for rows carrying ``nc`` and ``nt``."""
    chi2 = chi2_srm()
    p = chi2_upper_tail_df1(chi2)
    return [chi2.alias("chi2"), p.alias("p_srm"), significant(p, alpha).alias("srm_detected")]


def tail_probability(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The two tail probabilities used by the readout, per group: the z-test's two-sided
    normal tail and the split check's chi-square upper tail, beside their statistics."""
    return (totals.select(*by, z_stat().alias("z"), chi2_srm().alias("chi2"))
            .select(*by, "z", normal_two_sided_p("z").alias("p_normal_two_sided"),
                    "chi2", chi2_upper_tail_df1("chi2").alias("p_chi2_df1")))
