import math

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.functions import expressions as X
from funnelcast.operators import assignment as A
from funnelcast.operators.assignment import ARM_PAGES
from funnelcast.operators import inference as I
from funnelcast.plans import daily
from tests.builders import COUNTRIES, EXPOSURES, ts, write_root


@pytest.fixture(scope="module")
def exp_root(spark):
    return write_root(spark, {"ab_exposures": EXPOSURES, "user_countries": COUNTRIES})


def test_cleaning_keeps_expected_users(spark, exp_root):
    got = {r.user_id: (r.experiment_group, r.converted, r.country)
           for r in jobs.experiment_results(spark, exp_root).collect()}
    assert got == {1: ("control", 0, "US"), 2: ("treatment", 1, "UK"), 5: ("treatment", 0, "CA"),
                   6: ("control", 1, "Unknown")}
    assert [tuple(r) for r in jobs.contaminated_users(spark, exp_root).collect()] == [(4, 2)]
    kept = {r.user_id for r in jobs.exclude_contaminated(spark, exp_root).collect()}
    assert kept == {1, 2, 5, 6}


@pytest.mark.parametrize("parts", [1, 32])
def test_exclusion_with_heavy_users(spark, parts):
    # made-up heavy users for the test: 50 has one arm only, 51 appears in both arms
    rows = EXPOSURES + [(50, ts("2017-01-03 10:00:00"), "control", "old_page", i % 2) for i in range(6)] + \
        [(51, ts("2017-01-03 10:00:00"), arm, page, 0) for arm, page in ARM_PAGES for _ in range(3)]
    root = write_root(spark, {"ab_exposures": rows})
    valid = A.valid_assignments(jobs.staged_exposures(spark, root))
    got = A.exclude_contaminated(valid, A.exposure_summary(valid), parts=parts)
    ids = [r.user_id for r in got.collect()]
    assert sorted(set(ids)) == [1, 2, 5, 6, 50] and ids.count(50) == 6 and ids.count(5) == 2


def test_readout_of_fixture(spark, exp_root):
    r = jobs.experiment_readout(spark, exp_root).collect()[0]
    assert (r.nc, r.nt, r.xc, r.xt) == (2, 2, 1, 1)
    assert r.z == 0.0 and r.p_value == 1.0 and r.days_in_test == 21 and r.verdict == "NO-GO"
    assert jobs.subgroup_effects(spark, exp_root).count() == 0
    fw = jobs.familywise_error(spark, exp_root).collect()[0]
    assert (fw.m, fw.tested) == (3, 0) and abs(fw.fwer - (1 - 0.95 ** 3)) < 1e-15


def test_attrition_adds_up(spark, exp_root):
    a = jobs.cleaning_attrition(spark, exp_root).collect()[0]
    assert (a.raw_rows, a.null_id_rows, a.invalid_rows, a.contaminated_users, a.contaminated_rows,
            a.later_rows, a.clean_users) == (10, 0, 3, 1, 2, 1, 4)


def test_ties_nulls_and_null_ids(spark):
    rows = [
        (10, ts("2026-03-02 10:00:00"), "control", "old_page", 1),
        (10, ts("2026-03-02 10:00:00"), "control", "old_page", 0),    # tie: smaller converted wins
        (11, None, "treatment", "new_page", 1),                        # NULL time sorts last
        (11, ts("2026-03-05 10:00:00"), "treatment", "new_page", 0),
        (12, None, "treatment", "new_page", 1),                        # only a NULL time: kept
        (None, ts("2026-03-03 10:00:00"), "control", "old_page", 1),   # NULL id: never a user
        (None, ts("2026-03-03 11:00:00"), "treatment", "new_page", 1),
        # made-up label variants for the test: none of them is valid
        (13, ts("2026-03-03 10:00:00"), "Control", "old_page", 1),
        (13, ts("2026-03-03 10:00:00"), "treatment ", "new_page", 1),
        (14, ts("2026-03-03 10:00:00"), "control", None, 1),
        (10, ts("2026-03-02 10:00:00"), "control", "old_page", 0),    # exact repeat
    ]
    countries = [(10, "US"), (10, "US"), (11, "UK"), (11, "US"), (12, None), (12, "CA ")]
    root = write_root(spark, {"ab_exposures": rows, "user_countries": countries})
    first = {r.user_id: (r.event_timestamp, r.converted) for r in jobs.first_exposure(spark, root).collect()}
    assert first == {10: (ts("2026-03-02 10:00:00"), 0), 11: (ts("2026-03-05 10:00:00"), 0), 12: (None, 1)}
    country = {r.user_id: r.country for r in jobs.country_enrichment(spark, root).collect()}
    assert country == {10: "US", 11: None, 12: "CA "}
    a = jobs.cleaning_attrition(spark, root).collect()[0]
    assert a.raw_rows == a.null_id_rows + a.invalid_rows + a.contaminated_rows + a.later_rows + a.clean_users
    assert (a.null_id_rows, a.invalid_rows, a.clean_users) == (2, 3, 3)


def test_test_duration_rules(spark):
    root = write_root(spark, {"ab_exposures": [(1, ts("2026-03-02 00:00:00"), "control", "old_page", 0),
                                               (2, ts("2026-03-02 23:00:00"), "x", "y", 0)]})
    assert jobs.test_duration(spark, root).collect()[0].days_in_test == 1
    root = write_root(spark, {"ab_exposures": [(1, None, "control", "old_page", 0)]})
    r = jobs.test_duration(spark, root).collect()[0]
    assert (r.first_ts, r.last_ts, r.days_in_test) == (None, None, 22)


VECTORS = [  # xt, nt, xc, nc, z, p, lift_pp, ci_low, ci_high, verdict
    (100, 1000, 100, 1000, 0.0, 1.0, 0.0, -2.629616, 2.629616, "NO-GO"),
    (120, 1000, 100, 1000, 1.429301, 0.152918, 2.0, -0.741199, 4.741199, "NO-GO"),
    (130, 1000, 100, 1000, 2.102741, 0.035488, 3.0, 0.206742, 5.793258, "GO"),
    (70, 1000, 100, 1000, -2.405394, 0.016155, -3.0, -5.440967, -0.559033, "NO-GO"),
    (10500, 100000, 10000, 100000, 3.686174, 0.000228, 0.5, 0.234151, 0.765849, "GO"),
    (180, 1200, 100, 1000, 3.503824, 0.000459, 5.0, 2.254251, 7.745749, "GO"),
]


def totals(spark, xt, nt, xc, nc):
    return spark.createDataFrame([(nc, nt, xc, xt)], "nc bigint, nt bigint, xc bigint, xt bigint")


@pytest.mark.parametrize("v", VECTORS)
def test_statistical_vectors(spark, v):
    xt, nt, xc, nc, z, p, lift, lo, hi, verdict = v
    t = totals(spark, xt, nt, xc, nc)
    zt = I.two_proportion_ztest(t).collect()[0]
    assert abs(zt.z - z) < 1e-6 and abs(zt.p_value - p) < 1e-6
    li = I.lift_interval(t).collect()[0]
    assert abs(li.abs_lift_pp - lift) < 1e-9 and abs(li.ci_low_pp - lo) < 1e-6 and abs(li.ci_high_pp - hi) < 1e-6
    assert I.ship_decision(t).collect()[0].verdict == verdict
    swapped = I.two_proportion_ztest(totals(spark, xc, nc, xt, nt)).collect()[0]
    assert abs(swapped.z + zt.z) < 1e-12 and abs(swapped.p_value - zt.p_value) < 1e-12


def test_srm_and_zero_variance(spark):
    s = I.srm_check(totals(spark, 180, 1200, 100, 1000)).collect()[0]
    assert abs(s.chi2 - 18.181818) < 1e-6 and s.srm_detected
    t = totals(spark, 0, 100, 0, 100)
    zt = I.two_proportion_ztest(t).collect()[0]
    assert zt.z is None and zt.p_value is None and not zt.significant
    li = I.lift_interval(t).collect()[0]
    assert (li.abs_lift_pp, li.ci_low_pp, li.ci_high_pp) == (0.0, 0.0, 0.0)
    assert I.ship_decision(t).collect()[0].verdict == "NO-GO"
    empty = I.srm_check(totals(spark, 0, 0, 0, 0)).collect()[0]
    assert empty.chi2 is None and empty.p_srm is None and not empty.srm_detected
    lift = I.lift(totals(spark, 0, 0, 0, 0)).collect()[0]
    assert lift.abs_lift_pp is None and lift.rel_lift_pct is None


def test_tail_probabilities_match_python(spark):
    zs = [0.0, 0.5, 1.0, 1.96, 2.5, 3.0, 5.0, 8.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double").select(
        "z", X.normal_two_sided_p("z").alias("p"), X.chi2_upper_tail_df1(F.col("z") * F.col("z")).alias("q"),
        X.chi2_upper_tail(F.col("z") * F.col("z"), F.lit(1)).alias("g"))
    for r in df.collect():
        want = math.erfc(abs(r.z) / math.sqrt(2))
        assert math.isclose(r.p, want, rel_tol=1e-12, abs_tol=1e-300)
        assert math.isclose(r.q, want, rel_tol=1e-12, abs_tol=1e-300)
        assert math.isclose(r.g, want, rel_tol=1e-9, abs_tol=1e-15)


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (-0.125,), (23 / 40,), (1 / 3,)], "x double").select(
        X.round_half_away("x", 2).alias("r2"), X.safe_percent(F.lit(23), F.lit(4000)).alias("p"),
        X.safe_percent(F.lit(1), F.lit(0)).alias("z"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [2.68, -0.13, 0.58, 0.33]
    assert got[0][1] == 0.58 and got[0][2] is None
    eighths = spark.range(1).select(X.safe_percent(F.lit(323), F.lit(8000), 3).alias("p"))
    assert eighths.first().p == 4.038


def test_subgroups_skip_small_arms_and_use_corrected_level(spark):
    rows = []
    uid = 0
    for country, n, xc, xt in (("US", 300, 30, 60), ("UK", 150, 15, 27), ("CA", 99, 10, 10)):
        for arm, x in (("control", xc), ("treatment", xt)):
            for i in range(n):
                uid += 1
                page = "old_page" if arm == "control" else "new_page"
                rows.append((uid, ts("2026-03-03 10:00:00"), arm, page, 1 if i < x else 0, country))
    root = write_root(spark, {"ab_exposures": [r[:5] for r in rows], "user_countries": [(r[0], r[5]) for r in rows]})
    eff = {r.country: r for r in jobs.subgroup_effects(spark, root).collect()}
    bon = {r.country: r for r in jobs.subgroup_bonferroni(spark, root).collect()}
    assert set(eff) == {"US", "UK"} == set(bon)
    assert eff["US"].significant == "Yes" and bon["US"].significant == "Yes"
    # 10% against 18% of 150 users each: p is about 0.046, below 0.05 but above a third of it.
    assert eff["UK"].significant == "Yes" and bon["UK"].significant == "No"
    assert eff["US"].lift_pp == 10.0 and eff["US"].cr_control_pct == 10.0
    assert jobs.familywise_error(spark, root).collect()[0].tested == 2


def brute_force_cumulative(spark, root):
    """The full cleaning redone on each day's prefix of the log, one day at a time."""
    staged = jobs.staged_exposures(spark, root)
    days = sorted({r[0] for r in staged.select(F.to_date("event_timestamp")).collect() if r[0] is not None})
    out = {}
    for d in days:
        prefix = staged.where(F.to_date("event_timestamp") <= F.lit(d))
        t = I.summary_totals(A.exposure_summary(A.valid_assignments(prefix))).collect()[0]
        out[d] = (t.nc, t.nt, t.xc, t.xt)
    return out


def test_cumulative_readout_equals_per_day_recleaning(spark):
    rows = [
        (1, ts("2026-03-01 10:00:00"), "control", "old_page", 1),
        (1, ts("2026-03-03 10:00:00"), "treatment", "new_page", 0),   # contaminated from day 3
        (2, ts("2026-03-02 10:00:00"), "treatment", "new_page", 0),
        (2, ts("2026-03-01 12:00:00"), "treatment", "new_page", 1),   # earlier row arrives later in file
        (3, ts("2026-03-02 09:00:00"), "control", "new_page", 1),     # invalid
        (4, None, "control", "old_page", 1),                           # NULL time: never counted
        (5, ts("2026-03-04 10:00:00"), "control", "old_page", 0),
        (5, ts("2026-03-04 10:00:00"), "treatment", "new_page", 1),   # both arms the same day
        (6, ts("2026-03-04 23:59:59"), "treatment", "new_page", 1),
        (None, ts("2026-03-05 10:00:00"), "control", "old_page", 1),  # NULL id still makes a day
    ]
    root = write_root(spark, {"ab_exposures": rows})
    got = {r.day: (r.nc, r.nt, r.xc, r.xt) for r in jobs.cumulative_daily_readout(spark, root).collect()}
    assert got == brute_force_cumulative(spark, root)
    assert len(got) == 5


def test_daily_srm_days(spark, exp_root):
    got = {r.day: (r.nc, r.nt) for r in daily.daily_srm_check(jobs.first_exposure(spark, exp_root)).collect()}
    assert sum(nc + nt for nc, nt in got.values()) == 4
