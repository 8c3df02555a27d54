import tempfile

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.operators.staging import stage_countries, stage_exposures, stage_steps, stage_users
from funnelcast.plans import upserts
from funnelcast.sources.marts import append_batch, read_batches
from funnelcast.sources.tables import read_table, step_tables
from funnelcast.streaming import streams
from tests.builders import COUNTRIES, EXPOSURES, funnel_tables, ts, write_root


def rows(df):
    return sorted(map(repr, df.collect()))


def test_journey_merge_in_any_order_and_twice(spark):
    root = write_root(spark, funnel_tables())
    steps = stage_steps(step_tables(spark, root))
    users = stage_users(read_table(spark, root, "user_profiles"))
    # later steps first, home last; the last batch merged twice
    batches = [steps.where(F.col("step") != "home"), steps.where(F.col("step") == "home"),
               steps.where(F.col("step") == "home")]
    store = tempfile.mkdtemp(prefix="journey-")
    out = upserts.apply_journey_batches(spark, store, batches, users)
    assert rows(out) == rows(jobs.user_journey(spark, root))
    # Users are dealt out before they are grouped, not gathered in the tasks that read the files.
    plan = upserts.current_journey(spark, store, upserts.store_profile_lookup(spark, store, users))._jdf.queryExecution()
    assert "REPARTITION_BY_COL" in plan.executedPlan().toString()


def test_exposure_merge_removes_new_contamination_and_takes_earlier_rows(spark):
    root = write_root(spark, {"ab_exposures": EXPOSURES, "user_countries": COUNTRIES})
    staged = stage_exposures(read_table(spark, root, "ab_exposures"))
    countries = stage_countries(read_table(spark, root, "user_countries"))
    late_first = staged.where(F.col("event_timestamp") >= F.lit(ts("2017-01-06 00:00:00")))
    early = staged.where(F.col("event_timestamp") < F.lit(ts("2017-01-06 00:00:00")))
    store = tempfile.mkdtemp(prefix="exp-")
    lookup = upserts.store_country_lookup(spark, store, countries)
    upserts.merge_exposure_batch(store, 0, late_first)
    after_first = {r.user_id for r in upserts.current_results(spark, store, lookup).collect()}
    assert 4 in after_first  # only the treatment row of user 4 seen so far
    out = upserts.apply_exposure_batches(spark, store, [late_first, early, early], countries)
    assert rows(out) == rows(jobs.experiment_results(spark, root))
    upserts.merge_exposure_batch(store, 1, early)
    assert rows(upserts.current_results(spark, store, lookup)) == rows(out)


def test_a_failed_batch_leaves_the_others(spark):
    store = tempfile.mkdtemp(prefix="batches-")
    append_batch(spark.range(3), store, "t", 0)
    with pytest.raises(Exception, match="stop"):
        append_batch(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).alias("id")), store, "t", 1)
    append_batch(spark.range(2), store, "t", 1)
    assert sorted(tuple(r) for r in read_batches(spark, store, "t").collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]


def test_streams_survive_restart(spark):
    root = write_root(spark, {**funnel_tables(), "ab_exposures": EXPOSURES, "user_countries": COUNTRIES})
    run = tempfile.mkdtemp(prefix="stream-")
    exposures = read_table(spark, root, "ab_exposures")
    countries = stage_countries(read_table(spark, root, "user_countries"))
    so_far = {"a": F.col("user_id") <= 4, "b": F.col("user_id") > 4}
    for part, users in so_far.items():
        exposures.where(users).write.parquet(f"{run}/src/{part}")
        streams.start_exposure_state(spark, f"{run}/src/*", f"{run}/changes", f"{run}/ckpt", 1,
                                     available_now=True).awaitTermination()
        seen = write_root(spark, {"user_countries": COUNTRIES, "ab_exposures": [
            tuple(r) for r in spark.read.parquet(f"{run}/src/*").collect()]})
        assert rows(streams.experiment_results_from_state(spark, f"{run}/changes", countries)) == rows(jobs.experiment_results(spark, seen))
    assert rows(streams.arm_conversion_from_state(spark, f"{run}/changes")) == rows(jobs.arm_conversion(spark, root))

    dirs = {}
    for step, table in (("home", "home_page_visits"), ("search", "search_page_visits"),
                        ("payment", "payment_page_visits"), ("confirmation", "confirmation_page_visits")):
        read_table(spark, root, table).write.parquet(f"{run}/steps_{step}/a")
        dirs[step] = f"{run}/steps_{step}/*"
    streams.start_journey_state(spark, dirs, f"{run}/jchanges", f"{run}/jckpt", 1, available_now=True).awaitTermination()
    assert rows(streams.funnel_counts_from_state(spark, f"{run}/jchanges")) == rows(jobs.funnel_step_counts(spark, root))

    streams.start_daily_exposures(spark, f"{run}/src/*", f"{run}/dchanges", f"{run}/dckpt", 1,
                                  available_now=True).awaitTermination()
    daily = {(r.day, r.group): (r.exposures, r.users) for r in streams.daily_exposures_from_state(spark, f"{run}/dchanges").collect()}
    assert sum(e for e, _ in daily.values()) == len(EXPOSURES)
    assert daily[(ts("2017-01-08 00:00:00").date(), "treatment")] == (1, 1)


def test_streams_hold_no_state_and_count_a_repeated_batch_once(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    root = write_root(spark, {"ab_exposures": EXPOSURES})
    read_table(spark, root, "ab_exposures").write.parquet(f"{run}/src/a")
    query = streams.start_daily_exposures(spark, f"{run}/src/*", f"{run}/store", f"{run}/ckpt", available_now=True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    before = rows(streams.daily_exposures_from_state(spark, f"{run}/store"))
    assert before == rows(jobs.daily_exposures(spark, root))
    # What a batch leaves that was stopped after its write and runs again.
    again = spark.createDataFrame(read_batches(spark, f"{run}/store", "state").where("batch = 0").drop("batch").collect(),
                                  read_batches(spark, f"{run}/store", "state").drop("batch").schema)
    append_batch(again, f"{run}/store", "state", 0)
    assert rows(streams.daily_exposures_from_state(spark, f"{run}/store")) == before
