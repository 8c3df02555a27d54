"""The funnel: journeys, step counts, the step mart and the segment mart.

A journey is one row per visitor of the entry step with one boolean flag per step.
Steps are independent sets, not an ordered path: a visitor may pay without searching,
and visitors missing from the entry step are ignored.

Plan shape: the step tables are tagged, stacked and grouped by visitor with ``bool_or``
flags, which is one shuffle for any number of steps; partial aggregation collapses
repeated rows (and any hot visitor id) before the shuffle. All later reports work on
the few reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.expressions import label_or, safe_percent
from funnelcast.sources.tables import STEP_FLAGS, STEP_LABELS, STEP_NAMES

UNKNOWN_SEGMENT = "unknown"
SEGMENT_DIMS = ("device", "gender")
COUNT_COLUMNS = ("home_users", "search_users", "payment_users", "confirmation_users")
# Short step names used in transition labels, e.g. 'Home → Search'.
TRANSITION_NAMES = ("Home", "Search", "Payment", "Confirm")
# Display labels of the drop-off summary table, mart column -> label, in table order.
DROPOFF_SUMMARY_LABELS = (
    ("step", "Step"),
    ("users", "Users"),
    ("drop_off_count", "Drop-off Count"),
    ("drop_off_pct", "Drop-off % (from prev step)"),
    ("conversion_from_home_pct", "Cumulative % (from home)"),
)


def journey_flags(steps_long: DataFrame, steps: Sequence[str] = STEP_NAMES,
                  flags: Sequence[str] = STEP_FLAGS) -> DataFrame:
    """``(step, user_id)`` rows -> one row per entry-step visitor with one flag per step."""
    aggs = [F.bool_or(F.col("step") == F.lit(step)).alias(flag) for step, flag in zip(steps, flags)]
    return (steps_long.groupBy("user_id").agg(*aggs)
            .where(F.col(flags[0]))
            .select("user_id", *flags))


def profile_per_user(users: DataFrame) -> DataFrame:
    """One ``(user_id, device, gender)`` row per profiled visitor.

    Profiles repeat only as exact copies, so any copy's values will do; ``min`` keeps
    this a plain partial aggregate.
    """
    return users.groupBy("user_id").agg(F.min("device").alias("device"),
                                         F.min("gender").alias("gender"))


def attach_profile(flags: DataFrame, profiles: DataFrame, flag_cols: Sequence[str] = STEP_FLAGS) -> DataFrame:
    """Journeys joined with a one-row-per-user ``(user_id, device, gender)`` lookup."""
    return flags.join(profiles, "user_id", "left").select("user_id", "device", "gender", *flag_cols)


def user_journey(flags: DataFrame, users: DataFrame, flag_cols: Sequence[str] = STEP_FLAGS) -> DataFrame:
    """Journeys with device and gender from the staged profiles; no profile gives NULLs.

    Both sides are grouped by ``user_id`` first, so the join reuses that partitioning.
    """
    return attach_profile(flags, profile_per_user(users), flag_cols)


def step_count_aggs(flag_cols: Sequence[str] = STEP_FLAGS,
                    names: Sequence[str] = COUNT_COLUMNS) -> list[Column]:
    first = [F.count(F.lit(1)).cast("bigint").alias(names[0])]
    return first + [F.count_if(F.col(f)).cast("bigint").alias(n) for f, n in zip(flag_cols[1:], names[1:])]


def funnel_step_counts(journey: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All journeys and those reaching each later step, one row (per ``by`` group).

    Without ``by`` an empty journey table still gives one row of zeros.
    """
    aggs = step_count_aggs()
    if by:
        return journey.groupBy(*by).agg(*aggs)
    return journey.agg(*aggs)


def step_rows(counts: DataFrame, by: Sequence[str] = (), labels: Sequence[str] = STEP_LABELS,
              count_cols: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Wide step counts -> one ``(step, step_order, users)`` row per step."""
    rows = F.array(*[F.struct(F.lit(label).alias("step"), F.lit(i + 1).alias("step_order"),
                              F.col(c).alias("users"))
                     for i, (label, c) in enumerate(zip(labels, count_cols))])
    return counts.select(*by, F.inline(rows))


def funnel_metrics(counts: DataFrame, by: Sequence[str] = (), labels: Sequence[str] = STEP_LABELS,
                   count_cols: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """The step mart from wide counts: users, loss since the previous step and percentages.

    Row 1 is fixed at ``0, 0.0, 100.0``. Later rows: ``drop_off_count = previous - users``
    (negative when a later step has more users), ``drop_off_pct = 100 * drop / previous``
    and ``conversion_from_home_pct = 100 * users / entry users``, 2 dp, NULL on a zero
    denominator. The previous step is read from the same wide row, so no window is needed.
    """
    entry = F.col(count_cols[0])
    structs = [F.struct(F.lit(labels[0]).alias("step"), F.lit(1).alias("step_order"),
                        entry.alias("users"), F.lit(0).cast("bigint").alias("drop_off_count"),
                        F.lit(0.0).alias("drop_off_pct"), F.lit(100.0).alias("conversion_from_home_pct"))]
    for i in range(1, len(count_cols)):
        prev, cur = F.col(count_cols[i - 1]), F.col(count_cols[i])
        structs.append(F.struct(
            F.lit(labels[i]).alias("step"), F.lit(i + 1).alias("step_order"), cur.alias("users"),
            (prev - cur).cast("bigint").alias("drop_off_count"),
            safe_percent(prev - cur, prev).alias("drop_off_pct"),
            safe_percent(cur, entry).alias("conversion_from_home_pct")))
    return counts.select(*by, F.inline(F.array(*structs)))


def funnel_segments(journey: DataFrame, dims: Sequence[str] = SEGMENT_DIMS,
                    unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """The segment mart: step counts and rates per segment of entry visitors.

    NULL segment values become ``unknown`` before grouping; other values keep their
    case and white space.
    """
    h, s, p, c = (F.col(n) for n in COUNT_COLUMNS)
    return (journey.select(*[label_or(d, unknown).alias(d) for d in dims], *STEP_FLAGS)
            .groupBy(*dims).agg(*step_count_aggs())
            .select(*dims, *COUNT_COLUMNS,
                    safe_percent(s, h).alias("search_rate_pct"),
                    safe_percent(p, h).alias("payment_rate_pct"),
                    safe_percent(c, h).alias("purchase_rate_pct"),
                    safe_percent(p - c, p).alias("payment_dropoff_pct")))


def funnel_metrics_by_segment(journey: DataFrame, dims: Sequence[str] = SEGMENT_DIMS,
                              unknown: str = UNKNOWN_SEGMENT) -> DataFrame:
    """The four-step mart computed separately for every segment in one job."""
    labelled = journey.select(*[label_or(d, unknown).alias(d) for d in dims], *STEP_FLAGS)
    return funnel_metrics(funnel_step_counts(labelled, by=dims), by=dims)


def dropoff_summary(metrics: DataFrame, labels=DROPOFF_SUMMARY_LABELS) -> DataFrame:
    """The step mart's five report columns under their display labels, in step order."""
    return (metrics.orderBy("step_order")
            .select(*[F.col(c).alias(label) for c, label in labels]))


def funnel_transitions(metrics: DataFrame, names: Sequence[str] = TRANSITION_NAMES) -> DataFrame:
    """Step-to-step transitions (rows 2..n of the step mart) with users lost and drop-off."""
    short = F.array(*[F.lit(n) for n in names])
    label = F.concat(F.element_at(short, F.col("step_order") - 1), F.lit(" → "),
                     F.element_at(short, F.col("step_order")))
    return (metrics.where(F.col("step_order") > 1)
            .select(label.alias("transition"), "step_order",
                    F.col("drop_off_count").alias("users_lost"), "drop_off_pct"))


def funnel_bottleneck(transitions: DataFrame) -> DataFrame:
    """The transition losing the largest share of users; ties go to the earlier step.

    A NULL drop-off never wins, and there is no row when all are NULL.
    """
    return (transitions.where(F.col("drop_off_pct").isNotNull())
            .orderBy(F.desc("drop_off_pct"), F.asc("step_order")).limit(1))
