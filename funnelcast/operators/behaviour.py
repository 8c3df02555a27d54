"""How users behave over time and what drives their losses: crawlers, conversion delay, drop-off drivers.

Rows are reduced before users are brought together: a user's log becomes one row per half
hour, and a funnel becomes eight counts. So neither a crawler with a tenth of the log nor a large
segment ever lies in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.expressions import chi2_upper_tail_df1, percent, ratio
from funnelcast.operators.assignment import ARM_PAGES, arm_index, exposure_summary, first_exposure, is_valid
from funnelcast.operators.inference import ALPHA, significant

CRAWLER_HOURS = 12
SESSION_GAP_MINUTES = 30

# The two values of each attribute that are compared.
DRIVERS = {"device": ("desktop", "mobile"), "gender": ("female", "male")}


def crawler_users(exposures: DataFrame, hours: int = CRAWLER_HOURS, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Users of the staged log who are active in ``hours`` or more clock hours of one day.

    Returns ``user_id, exposures, traffic_pct, sessions, largest_session, longest_minutes,
    contaminated``. A session ends where nothing follows for more than ``gap_minutes``. Rows whose
    times share a slot of that length are in one session, so a user's rows are first reduced to
    one per slot. Few users are active that long, and only their slots are brought into order.
    """
    ts, valid = F.col("event_timestamp"), is_valid()
    logged = exposures.where(F.col("user_id").isNotNull())
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour(ts))
    suspects = (logged.groupBy("user_id", F.to_date(ts).alias("day")).agg(F.bit_or(hour_bit).alias("hours"))
                .where(F.bit_count("hours") >= hours).select("user_id").distinct())

    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)
    arm = F.when(valid, arm_index())
    slots = logged.groupBy("user_id", F.floor(seconds / (60 * gap_minutes)).alias("slot")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first"), F.max(ts).alias("last"),
        F.min(arm).alias("arm_lo"), F.max(arm).alias("arm_hi"))
    # A hash join, since a merge join would sort everybody's slots.
    slots = slots.join(suspects.hint("shuffle_hash"), "user_id", "left_semi")

    # All steps from here on find a user's rows together already.
    in_time = Window.partitionBy("user_id").orderBy("first")
    before = F.lag("last").over(in_time)
    apart = before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("first")) > gap_minutes * 60_000_000)
    timed = F.col("first").isNotNull()
    steps = slots.withColumn("starts", (timed & apart).cast("int"))
    sessions = steps.withColumn("session", F.when(timed, F.sum("starts").over(in_time))).groupBy("user_id", "session").agg(
        F.sum("rows").alias("rows"), F.timestamp_diff("MICROSECOND", F.min("first"), F.max("last")).alias("length"),
        F.min("arm_lo").alias("arm_lo"), F.max("arm_hi").alias("arm_hi"))
    users = sessions.groupBy("user_id").agg(
        F.sum("rows").cast("bigint").alias("exposures"), F.count("session").alias("sessions"),
        F.max(F.when(F.col("session").isNotNull(), F.col("rows"))).cast("bigint").alias("largest_session"),
        (F.max("length") / 60_000_000).alias("longest_minutes"),
        F.coalesce(F.min("arm_lo") != F.max("arm_hi"), F.lit(False)).alias("contaminated"))
    everything = exposures.agg(F.count(F.lit(1))).scalar()
    return users.select(
        "user_id", "exposures", percent("exposures", everything).alias("traffic_pct"), "sessions", "largest_session",
        "longest_minutes", "contaminated")


def conversion_delay(exposures: DataFrame) -> DataFrame:
    """Share of users converted by whole days since their first exposure, per arm (Kaplan and Meier's estimate).

    Returns ``experiment_group, day, at_risk, conversions, converted_share`` from day 0 to the arm's
    longest observation. Clean users whose first exposure has a time take part. They convert at
    their earliest valid row with a conversion; others are observed until the log ends.
    """
    ts = F.col("event_timestamp")
    bought = F.min(F.when(is_valid() & (F.col("converted") == 1), ts)).alias("bought")
    users = first_exposure(exposure_summary(exposures)).where(ts.isNotNull()).select(
        "user_id", "experiment_group", ts.alias("start"))
    log_end = exposures.agg(F.max(ts)).scalar()
    observed = users.join(exposures.groupBy("user_id").agg(bought), "user_id").select(
        "experiment_group", F.col("bought").isNotNull().alias("converts"),
        F.timestamp_diff("DAY", F.col("start"), F.coalesce("bought", log_end)).cast("int").alias("day"))

    # From here on there is one row per arm and day.
    counts = observed.groupBy("experiment_group", "day").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("converts").alias("conversions"))
    every_day = counts.groupBy("experiment_group").agg(F.max("day").alias("last")).select(
        "experiment_group", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    arm = Window.partitionBy("experiment_group")
    daily = every_day.join(counts, ["experiment_group", "day"], "left").fillna(0, ["users", "conversions"]).withColumn(
        "at_risk", F.sum("users").over(arm.orderBy(F.desc("day"))))
    unconverted = F.product(1 - ratio("conversions", "at_risk")).over(
        arm.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("experiment_group", "day", "at_risk", "conversions", (1 - unconverted).alias("converted_share"))


def dropoff_drivers(journey: DataFrame, drivers: dict[str, Sequence[str]] = DRIVERS, alpha: float = ALPHA) -> DataFrame:
    """How much more payers one device or gender loses than the other, with the other attribute held fixed.

    Returns, per attribute, the plain gap of the lost shares in points, the gap pooled over the
    values of the other attribute (Mantel and Haenszel's weights), and the test of that gap.
    There is always one row per attribute; zero denominators give NULL.
    """
    (first, (a, b)), (second, (c, d)) = drivers.items()
    cells = [(x, y) for x in (a, b) for y in (c, d)]
    payers = journey.where("visited_payment")

    def name(kind: str, x: str, y: str) -> str:
        return f"{kind}_{x}_{y}"

    counts = []
    for x, y in cells:
        here = (F.col(first) == x) & (F.col(second) == y)
        lost = here & ~F.coalesce("completed_purchase", F.lit(False))
        counts += [F.count_if(here).cast("double").alias(name("n", x, y)), F.count_if(lost).cast("double").alias(name("a", x, y))]

    def total(columns: Sequence[Column]) -> Column:
        return sum(columns[1:], columns[0])

    def compared(attribute: str, strata: Sequence[tuple[tuple[str, str], tuple[str, str]]]) -> Column:
        """``strata``: for each value of the other attribute, the two cells to compare."""
        gap, weight, excess, variance = [], [], [], []
        for one, two in strata:
            n1, a1, n2, a2 = (F.col(name(kind, *cell)) for cell in (one, two) for kind in "na")
            n, lost = n1 + n2, a1 + a2
            for terms, value in ((gap, ratio(a1 * n2 - a2 * n1, n)), (weight, ratio(n1 * n2, n)), (excess, a1 - ratio(n1 * lost, n)),
                                 (variance, ratio(n1 * n2 * lost * (n - lost), n * n * (n - 1)))):
                terms.append(F.when((n1 > 0) & (n2 > 0), value).otherwise(0.0))
        share = [ratio(total([F.col(name("a", *cell)) for cell in side]), total([F.col(name("n", *cell)) for cell in side]))
                 for side in zip(*strata, strict=True)]
        return F.struct(F.lit(attribute).alias("attribute"), (100 * (share[0] - share[1])).alias("raw_gap_pp"),
                        percent(total(gap), total(weight)).alias("adjusted_gap_pp"),
                        ratio(total(excess) * total(excess), total(variance)).alias("chi2"))

    rows = F.array(compared(first, [((a, y), (b, y)) for y in (c, d)]), compared(second, [((x, c), (x, d)) for x in (a, b)]))
    return (payers.agg(*counts).select(F.inline(rows)).withColumn("p_value", chi2_upper_tail_df1("chi2"))
            .withColumn("matters", significant(F.col("p_value"), alpha)))
