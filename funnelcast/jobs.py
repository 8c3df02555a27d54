"""One job per report: each takes ``(spark, root)``, reads the raw tables under ``root``
with their declared schemas, and returns a lazy DataFrame.

Jobs compose the operators into single plans; Catalyst prunes every scan to the
columns a report needs and pushes the arm/page filter into the exposure scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.functions import expressions as X
from funnelcast.operators import assignment as A
from funnelcast.operators import behaviour as B
from funnelcast.operators import funnel as FN
from funnelcast.operators import inference as I
from funnelcast.operators import quality as Q
from funnelcast.operators import segments as SG
from funnelcast.operators import staging as ST
from funnelcast.operators.blocklist import blocked_captures
from funnelcast.plans import builds, daily
from funnelcast.session import warehouse_dir, work_dir
from funnelcast.sources.marts import write_and_reload
from funnelcast.sources.tables import STEP_NAMES, read_table, read_tables, step_tables

# --- shared inputs ---------------------------------------------------------------------------


def staged_steps(spark: SparkSession, root: str) -> DataFrame:
    """The four step tables under root, staged and stacked."""
    return ST.stage_steps(step_tables(spark, root))


def staged_users(spark: SparkSession, root: str) -> DataFrame:
    """The profile table under root, staged."""
    return ST.stage_users(read_table(spark, root, "user_profiles"))


def staged_exposures(spark: SparkSession, root: str) -> DataFrame:
    """The exposure log under root, staged."""
    return ST.stage_exposures(read_table(spark, root, "ab_exposures"))


def staged_countries(spark: SparkSession, root: str) -> DataFrame:
    """The country lookup under root, staged."""
    return ST.stage_countries(read_table(spark, root, "user_countries"))


def _flags(spark, root):
    return FN.journey_flags(staged_steps(spark, root))


def _journey(spark, root):
    return FN.user_journey(_flags(spark, root), staged_users(spark, root))


def _segments(spark, root):
    return FN.funnel_segments(_journey(spark, root))


def _counts(spark, root):
    return FN.funnel_step_counts(_flags(spark, root))


def _metrics(spark, root):
    return FN.funnel_metrics(_counts(spark, root))


def _valid_summary(spark, root):
    """Per-user summary over valid rows only (the filter reaches the Parquet scan)."""
    return A.exposure_summary(A.valid_assignments(staged_exposures(spark, root)))


def _full_summary(spark, root):
    """Per-user summary over every raw row, for reports that also need the raw time span."""
    return A.exposure_summary(staged_exposures(spark, root))


def _first(spark, root):
    return A.first_exposure(_valid_summary(spark, root))


def _enriched(spark, root):
    return A.country_enrichment(_first(spark, root), staged_countries(spark, root))


def _results(spark, root):
    return A.experiment_results(_enriched(spark, root))


def _totals(spark, root):
    """Clean-arm totals. Country never changes them, so the country lookup is skipped."""
    return I.summary_totals(_valid_summary(spark, root))


def _totals_with_span(spark, root):
    return I.summary_totals(_full_summary(spark, root))


# --- staging ----------------------------------------------------------------------------------

def stage_steps(spark, root):
    """Every step-table row as (step, user_id), repeats kept."""
    return staged_steps(spark, root)


def stage_users(spark, root):
    """Profiles renamed, with device and sex lower-cased."""
    return staged_users(spark, root)


def stage_exposures(spark, root):
    """The exposure log renamed, values exactly as logged."""
    return staged_exposures(spark, root)


def stage_countries(spark, root):
    """The country lookup as given."""
    return staged_countries(spark, root)


def label_case(spark, root):
    """Each raw device and sex spelling with its key and display label."""
    return SG.label_case(read_table(spark, root, "user_profiles"))


# --- funnel -----------------------------------------------------------------------------------

def journey_flags(spark, root):
    """One row per home visitor with one flag per step table."""
    return _flags(spark, root)


def user_journey(spark, root):
    """Journeys with device and gender from the visitor's profile."""
    return _journey(spark, root)


def funnel_step_counts(spark, root):
    """Journeys and journeys reaching each later step, one row."""
    return _counts(spark, root)


def step_rows(spark, root):
    """The step counts as one (step, step_order, users) row per step."""
    return FN.step_rows(_counts(spark, root))


def funnel_metrics(spark, root):
    """The step mart: users, loss since the previous step and 2 dp percentages."""
    return _metrics(spark, root)


def funnel_segments(spark, root):
    """The segment mart: counts and rates per (device, gender)."""
    return _segments(spark, root)


def funnel_metrics_by_segment(spark, root):
    """The step mart computed separately for every (device, gender) segment."""
    return FN.funnel_metrics_by_segment(_journey(spark, root))


def dropoff_summary(spark, root):
    """The step mart's five report columns under their display labels."""
    return FN.dropoff_summary(_metrics(spark, root))


def funnel_transitions(spark, root):
    """The three step-to-step transitions with users lost and drop-off."""
    return FN.funnel_transitions(_metrics(spark, root))


def funnel_bottleneck(spark, root):
    """The transition that loses the largest share of users."""
    return FN.funnel_bottleneck(FN.funnel_transitions(_metrics(spark, root)))


def ordered_report(spark, root):
    """Segment rows with their place in (device, gender) order."""
    return SG.ordered_report(_segments(spark, root))


def known_segments(spark, root):
    """Segment rows without the 'unknown' device."""
    return SG.known_segments(_segments(spark, root), "device")


def device_rollup(spark, root):
    """Counts and recomputed rates per known device."""
    return SG.device_rollup(_segments(spark, root))


def gender_rollup(spark, root):
    """Counts and recomputed rates per known gender, without search."""
    return SG.gender_rollup(_segments(spark, root))


def selected_segment_counts(spark, root):
    """Users per step for every known device, in long form."""
    return SG.selected_segment_counts(_segments(spark, root), "device")


def segment_values(spark, root):
    """Known values of each segment dimension with their sorted place."""
    return SG.segment_values(_segments(spark, root))


def dropoff_matrix(spark, root):
    """Device by gender matrix of payment drop-off."""
    return SG.dropoff_matrix(_segments(spark, root))


def segment_metrics_long(spark, root):
    """The rollup rates of each known device and gender in long form."""
    return SG.segment_metrics_long(_segments(spark, root))


def segment_share_gap(spark, root):
    """Each known device's traffic share and drop-off gap to the best device."""
    return SG.segment_share_gap(SG.device_rollup(_segments(spark, root)))


def safe_percent(spark, root):
    """Payment drop-off per segment as an explicit ``(part, whole, pct)`` triple."""
    seg = _segments(spark, root)
    return seg.select("device", "gender",
                      (F.col("payment_users") - F.col("confirmation_users")).alias("part"),
                      F.col("payment_users").alias("whole"),
                      X.safe_percent(F.col("payment_users") - F.col("confirmation_users"),
                                     "payment_users").alias("pct"))


def null_labels(spark, root):
    """How many missing segment and country values each fixed label replaces."""
    def missing(relation: DataFrame, name: str, columns, label: str) -> DataFrame:
        counts = relation.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = [F.struct(F.lit(c).alias("column_name"), F.lit(label).alias("label"), F.col(c).alias("labelled_rows"),
                         F.col("total_rows")) for c in columns]
        return counts.select(F.lit(name).alias("relation"), F.inline(F.array(*rows)))

    return (missing(_journey(spark, root), "int_user_journey", FN.SEGMENT_DIMS, FN.UNKNOWN_SEGMENT)
            .unionByName(missing(_enriched(spark, root), "int_experiment", ("country",), A.UNKNOWN_COUNTRY)))


def _approx_distinct(column: str, lg_entries: int):
    """Approximate distinct non-NULL values by theta sketch; 0 where there are none."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries)).cast("double")
    return F.when(F.count(column) > 0, estimate).otherwise(F.lit(0.0))


def approx_step_visitors(spark, root, lg_entries: int = 16):
    """Approximate distinct visitors per step table with a theta sketch.

    A theta sketch with 2^16 nominal entries is exact below 65,536 distinct ids and has a
    relative standard error near 0.4% above; sketches merge across tasks, so repeats,
    order and hot ids do not matter.
    """
    # One row without a visitor per step, so that an empty table is reported as 0.
    every_step = spark.range(1).select(F.explode(F.array(*map(F.lit, STEP_NAMES))).alias("step"),
                                       F.lit(None).cast("bigint").alias("user_id"))
    return (staged_steps(spark, root).select("step", "user_id").unionByName(every_step).groupBy("step")
            .agg(_approx_distinct("user_id", lg_entries).alias("approx_visitors")))


# --- experiment cleaning ----------------------------------------------------------------------

def valid_assignments(spark, root):
    """Exposure rows whose arm matches the page shown."""
    return A.valid_assignments(staged_exposures(spark, root))


def contaminated_users(spark, root):
    """Users with valid rows in both arms and their valid-row counts."""
    return A.contaminated_users(_valid_summary(spark, root))


def exclude_contaminated(spark, root):
    """Valid rows of users seen in one arm only, repeats kept."""
    valid = A.valid_assignments(staged_exposures(spark, root))
    return A.exclude_contaminated(valid, A.exposure_summary(valid))


def first_exposure(spark, root):
    """Each clean user's first valid exposure."""
    return _first(spark, root)


def country_enrichment(spark, root):
    """First exposures with the user's single distinct country, else NULL."""
    return _enriched(spark, root)


def experiment_results(spark, root):
    """One row per clean user with arm, page, outcome and labelled country."""
    return _results(spark, root)


def cohort_filter(spark, root):
    """Clean treatment users in the US."""
    return A.cohort_filter(_results(spark, root), arm="treatment", country="US")


def crawler_users(spark, root):
    """Users of the raw log who are active in twelve or more hours of a day, with their sessions."""
    return B.crawler_users(staged_exposures(spark, root))


def conversion_delay(spark, root):
    """Share of users converted by days since first exposure, per arm."""
    return B.conversion_delay(staged_exposures(spark, root))


def dropoff_drivers(spark, root):
    """How much device and gender each matter for the payment drop-off, the other held fixed."""
    return B.dropoff_drivers(_journey(spark, root))


def url_capture_filter(spark, root):
    """Which page captures were on the block list when they were fetched."""
    return blocked_captures(read_table(spark, root, "page_captures"), read_table(spark, root, "url_list_entries"))


def cleaning_attrition(spark, root):
    """Rows and users lost at each cleaning stage."""
    return A.cleaning_attrition(_full_summary(spark, root))


def srm_by_country(spark, root):
    """Split check per country value of the clean experiment (``Unknown`` and off-list values included).

    A market whose assignment broke shows up here even when the overall split looks fine.
    """
    return (I.arm_totals(_results(spark, root), by=("country",))
            .select("country", "nc", "nt", *I.srm_columns()))


def funnel_by_signup_cohort(spark, root):
    """The four-step funnel mart per sign-up month of the visitor's profile.

    Visitors without a profile or without a sign-up date form the NULL cohort. One
    journey pass and one profile pass; the month is attached by the same per-user join
    as the segment mart.
    """
    flags = _flags(spark, root)
    months = (staged_users(spark, root).groupBy("user_id")
              .agg(F.min(F.date_trunc("month", "signup_date").cast("date")).alias("signup_month")))
    journey = flags.join(months, "user_id", "left")
    return FN.funnel_metrics(FN.funnel_step_counts(journey, by=("signup_month",)), by=("signup_month",))


def daily_exposures(spark, root):
    """Raw exposures and distinct non-NULL users per calendar day and raw arm label, no cleaning.

    NULL timestamps form their own day and label variants their own groups. Distinct
    users per (day, label) come from a grouped distinct over (day, label, user), which
    partial aggregation keeps compact for a hot user.
    """
    raw = read_table(spark, root, "ab_exposures").select(F.to_date("timestamp").alias("day"), "group", "user_id")
    per_user = raw.groupBy("day", "group", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_user.groupBy("day", "group").agg(F.sum("rows").cast("bigint").alias("exposures"),
                                                F.count("user_id").cast("bigint").alias("users"))


def approx_exposed_users(spark, root, lg_entries: int = 16):
    """Approximate distinct users per raw arm label, before any cleaning (theta sketch)."""
    return (read_table(spark, root, "ab_exposures").groupBy("group")
            .agg(_approx_distinct("user_id", lg_entries).alias("approx_users")))


# --- statistics -------------------------------------------------------------------------------

def arm_counts(spark, root):
    """Users per arm and each arm's share of all clean users."""
    everything = Window.partitionBy()
    return (_results(spark, root).groupBy("experiment_group").agg(F.count(F.lit(1)).alias("n"))
            .select("experiment_group", "n", F.sum("n").over(everything).cast("bigint").alias("total"))
            .select("experiment_group", "n", "total", X.percent("n", "total").alias("share_pct")))


def arm_conversion(spark, root):
    """Users, conversions and conversion rate per arm."""
    return (_results(spark, root).groupBy("experiment_group")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("converted").cast("bigint").alias("conversions"))
            .select("experiment_group", "n", "conversions", X.ratio("conversions", "n").alias("rate")))


def test_duration(spark, root):
    """Whole days between the first and last raw timestamp."""
    return I.test_duration(staged_exposures(spark, root))


def srm_check(spark, root):
    """Split check of the clean experiment against 50/50."""
    return I.srm_check(_totals(spark, root))


def two_proportion_ztest(spark, root):
    """Pooled two-proportion z-test of treatment against control."""
    return I.two_proportion_ztest(_totals(spark, root))


def lift(spark, root):
    """Absolute lift in points and relative lift in percent."""
    return I.lift(_totals(spark, root))


def lift_interval(spark, root):
    """95% interval of the absolute lift from unpooled errors."""
    return I.lift_interval(_totals(spark, root))


def practical_significance(spark, root):
    """The lift labelled against the 1 pp threshold."""
    return I.practical_significance(_totals(spark, root))


def rate_arithmetic(spark, root):
    """Pooled and unpooled standard errors per country value."""
    return I.rate_arithmetic(_results(spark, root))


def tail_probability(spark, root):
    """Both tail probabilities for the whole experiment and for each country value."""
    results = _results(spark, root)
    overall = I.tail_probability(I.arm_totals(results)).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("country"), "*")
    by_country = I.tail_probability(I.arm_totals(results, by=("country",)), by=("country",)).select(
        F.lit("country").alias("scope"), "*")
    return overall.unionByName(by_country)


def subgroup_effects(spark, root):
    """Per-country effect at the uncorrected 0.05 level."""
    return I.subgroup_effects(_results(spark, root))


def subgroup_bonferroni(spark, root):
    """Per-country effect at the Bonferroni level 0.05 / 3."""
    return I.subgroup_bonferroni(_results(spark, root))


def familywise_error(spark, root):
    """Family-wise error rate and corrected level of the country tests."""
    return I.familywise_error(_results(spark, root))


def monthly_impact(spark, root):
    """Monthly traffic and extra conversions over the measured test length."""
    return I.monthly_impact(_totals_with_span(spark, root))


def monthly_impact_fixed(spark, root):
    """Monthly traffic and extra conversions over a fixed 21-day window."""
    return I.monthly_impact_fixed(_totals(spark, root))


def ship_decision(spark, root):
    """GO or NO-GO, with the split and threshold checks beside it."""
    return I.ship_decision(_totals(spark, root))


def experiment_readout(spark, root):
    """The whole experiment recommendation in one row."""
    return I.experiment_readout(_totals_with_span(spark, root))


def dashboard_experiment_readout(spark, root):
    """The dashboard experiment summary with a fixed 21-day window."""
    return I.dashboard_readout(_totals(spark, root))


def report_rounding(spark, root):
    """Readout statistics and funnel percentages with their 2, 3 and 4 dp report values."""
    readout = experiment_readout(spark, root)
    stats = ("rate_control", "rate_treatment", "chi2", "p_srm", "z", "p_value", "abs_lift_pp",
             "rel_lift_pct", "ci_low_pp", "ci_high_pp", "monthly_users", "monthly_delta")
    exp_long = (readout.select(*[F.col(s).cast("double").alias(s) for s in stats])
                .unpivot([], list(stats), "metric", "value")
                .select(F.lit("experiment_readout").alias("source"), "metric", "value"))
    counts = _counts(spark, root)
    h = F.col("home_users")
    funnel_long = counts.select(
        F.inline(F.array(*[F.struct(F.lit(f"{c}_of_home_pct").alias("metric"), X.percent(c, h).alias("value"))
                           for c in FN.COUNT_COLUMNS[1:]]))
    ).select(F.lit("funnel_step_counts").alias("source"), "metric", "value")
    return exp_long.unionByName(funnel_long).select(
        "source", "metric", "value", *[X.round_half_away("value", d).alias(f"round_{d}dp") for d in (2, 3, 4)])


def report_labels(spark, root):
    """The readout's display strings: signed lifts, percentages, thousands and Yes/No."""
    r = experiment_readout(spark, root)
    return r.select(
        X.percent_label("rate_control").alias("rate_control_label"),
        X.percent_label("rate_treatment").alias("rate_treatment_label"),
        X.signed("abs_lift_pp", 2, " pp").alias("lift_label"),
        F.concat(F.lit("["), X.signed("ci_low_pp", 2, " pp"), F.lit(", "),
                 X.signed("ci_high_pp", 2, " pp"), F.lit("]")).alias("interval_label"),
        F.when(F.col("p_value").isNotNull(), F.format_string("%.4f", "p_value")).alias("p_value_label"),
        X.thousands("monthly_users").alias("monthly_users_label"),
        X.signed("monthly_delta", 0).alias("monthly_delta_label"),
        X.yes_no("significant").alias("significant_label"),
        X.yes_no("srm_detected").alias("srm_label"),
        "verdict")


def _device_traffic(spark, root):
    """The device rollup with each device's share of home traffic and of the experiment's monthly users.

    The two studies meet only as totals: the one-row projection is stacked under the rollup
    rows and spread with a window over those few rows, never joined by user id.
    """
    roll = SG.device_rollup(_segments(spark, root))
    traffic = I.monthly_impact(_totals_with_span(spark, root)).select("monthly_users")
    everything = Window.partitionBy()
    share = X.ratio("home_users", F.sum("home_users").over(everything))
    return (roll.unionByName(traffic, allowMissingColumns=True)
            .select(*roll.columns, share.alias("traffic_share"), F.max("monthly_users").over(everything).alias("monthly_users"))
            .where(F.col("device").isNotNull())
            .withColumn("segment_monthly_users", F.col("monthly_users") * F.col("traffic_share")))


def opportunity_sizing(spark, root, lift_pp: float = 2.0):
    """Extra monthly conversions for a ``lift_pp`` lift in each known device segment."""
    return (_device_traffic(spark, root)
            .select("device", "traffic_share", "segment_monthly_users", F.lit(float(lift_pp)).alias("lift_pp"))
            .withColumn("extra_conversions", F.col("segment_monthly_users") * F.col("lift_pp") / F.lit(100.0)))


def followup_test_plan(spark, root, lift: float = 0.02):
    """Per device, the users and days a next test needs to show that ``lift`` more payers confirm."""
    return (_device_traffic(spark, root)
            .select("device", X.ratio("confirmation_users", "payment_users").alias("base_rate"), "segment_monthly_users")
            .select("device", "base_rate", (F.col("base_rate") + F.lit(lift)).alias("target_rate"),
                    I.sample_size(F.col("base_rate"), lift).alias("users_per_arm"), "segment_monthly_users")
            .withColumn("days_needed", X.ratio(F.lit(2.0 * I.MONTH_DAYS) * F.col("users_per_arm"), "segment_monthly_users")))


def in_window_readout(spark, root):
    """The readout over users first exposed inside the planned test window."""
    return I.in_window_readout(_first(spark, root))


def verdict_sensitivity(spark, root):
    """Whether other treatments of users with several exposures would change the verdict."""
    return I.verdict_sensitivity(A.policy_totals(valid_assignments(spark, root)))


# --- quality ----------------------------------------------------------------------------------

def relations(spark, root, materialize: bool = False) -> dict[str, DataFrame]:
    """The project's named relations (staging, intermediate, marts) as DataFrames.

    With ``materialize`` the journey and the cleaned experiment, which several checks
    and marts share, are computed once, written as tables under the shared folder and
    read back, so the checks start from files instead of recomputing them.
    """
    rels = builds.staging_relations(read_tables(spark, root))
    journey, enriched = builds.journey_relation(rels), builds.experiment_relation(rels)
    if materialize:
        scratch = work_dir(spark, "relations", root)
        journey = write_and_reload(spark, journey, scratch, "int_user_journey")
        enriched = write_and_reload(spark, enriched, scratch, "int_experiment")
    rels.update({
        "int_user_journey": journey,
        "int_experiment": enriched,
        "mart_funnel_metrics": FN.funnel_metrics(FN.funnel_step_counts(journey)),
        "mart_funnel_segments": FN.funnel_segments(journey),
        "mart_experiment_results": A.experiment_results(enriched),
    })
    return rels


def check_not_null(spark, root):
    """NULL counts of the 29 declared not-null columns."""
    return Q.check_not_null(relations(spark, root, materialize=True))


def check_unique(spark, root):
    """Repeated-value counts of the 10 declared unique columns."""
    return Q.check_unique(relations(spark, root, materialize=True))


def check_accepted_values(spark, root):
    """Off-list value counts of the 4 declared accepted-value checks."""
    return Q.check_accepted_values(relations(spark, root))


def quality_report(spark, root):
    """All 43 declared checks with failures and pass flags."""
    return Q.quality_report(relations(spark, root, materialize=True))


# --- day-by-day monitoring -------------------------------------------------------------------

def daily_srm_check(spark, root):
    """Split check per calendar day of first exposure."""
    return daily.daily_srm_check(_first(spark, root))


def cumulative_daily_readout(spark, root):
    """The readout as of the end of each logged day."""
    return daily.cumulative_daily_readout(staged_exposures(spark, root))


def experiment_monitor(spark, root):
    """What may be concluded on each day of the test, however often it is looked at."""
    return daily.experiment_monitor(daily.cumulative_totals(staged_exposures(spark, root)))


def contamination_by_day(spark, root):
    """Active and newly contaminated users per day."""
    return daily.contamination_by_day(valid_assignments(spark, root))


# --- builds -----------------------------------------------------------------------------------

def warehouse_build(spark, root):
    """All checks, then each mart whose upstream checks pass; one status row per mart."""
    return builds.warehouse_build(spark, root, warehouse_dir(spark, root))


def funnel_mart_build(spark, root):
    """Builds and stores the journey and both funnel marts; returns the step mart."""
    return builds.funnel_mart_build(spark, root, warehouse_dir(spark, root))


def experiment_mart_build(spark, root):
    """Builds and stores the experiment results mart; returns it as written."""
    return builds.experiment_mart_build(spark, root, warehouse_dir(spark, root))


def funnel_analysis_report(spark, root):
    """Builds the funnel marts, then gives the funnel analysis in long rows from the stored tables."""
    builds.funnel_mart_build(spark, root, warehouse_dir(spark, root))
    return builds.funnel_analysis_report(spark, warehouse_dir(spark, root))


def layered_views(spark, root):
    """Registers the nine named relations as views; returns their row counts."""
    return builds.layered_views(spark, root)
