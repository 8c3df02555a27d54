"""Properties that must hold whatever the data: idempotent cleaning, layout independence."""

from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.operators import assignment as A
from funnelcast.operators import funnel as FN
from funnelcast.operators.staging import stage_exposures, stage_steps, stage_users
from funnelcast.sources.tables import read_table, step_tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_cleaning_is_idempotent(spark, odd_dir):
    first = jobs.first_exposure(spark, odd_dir)
    again = A.first_exposure(A.exposure_summary(A.valid_assignments(first)))
    assert rows(again) == rows(first)


def test_repartitioning_changes_nothing(spark, odd_dir):
    staged = stage_exposures(read_table(spark, odd_dir, "ab_exposures"))
    shuffled = staged.repartition(13, F.rand(seed=3))
    summary = A.exposure_summary(A.valid_assignments(shuffled))
    assert rows(A.first_exposure(summary)) == rows(jobs.first_exposure(spark, odd_dir))
    assert rows(A.cleaning_attrition(A.exposure_summary(shuffled))) == rows(jobs.cleaning_attrition(spark, odd_dir))
    steps = stage_steps(step_tables(spark, odd_dir)).repartition(5, F.rand(seed=9))
    users = stage_users(read_table(spark, odd_dir, "user_profiles")).repartition(3)
    journey = FN.user_journey(FN.journey_flags(steps), users)
    assert rows(FN.funnel_segments(journey)) == rows(jobs.funnel_segments(spark, odd_dir))


def test_segments_add_up_to_the_funnel(spark, odd_dir):
    seg = jobs.funnel_segments(spark, odd_dir)
    sums = seg.agg(*[F.sum(c).alias(c) for c in FN.COUNT_COLUMNS]).collect()[0]
    counts = jobs.funnel_step_counts(spark, odd_dir).collect()[0]
    assert tuple(sums) == tuple(counts)


def test_attrition_identity_on_odd_rows(spark, odd_dir):
    a = jobs.cleaning_attrition(spark, odd_dir).collect()[0]
    assert a.raw_rows == a.null_id_rows + a.invalid_rows + a.contaminated_rows + a.later_rows + a.clean_users
    assert a.clean_users == jobs.experiment_results(spark, odd_dir).count()
