"""Reports on the small hand-made tables, with every value worked out by hand from their rows.

Home is reached by visitors 1 to 8, search by 1 to 4, payment by 1, 2 and 5, confirmation by 1.
Clean experiment users: 1 control US, 2 treatment UK converted, 5 treatment CA, 6 control without
a country, converted.
"""

import datetime as dt

import pytest

from funnelcast import jobs
from funnelcast.operators import assignment as A
from tests.builders import COUNTRIES, EXPOSURES, funnel_tables, ts, write_root

ALONE = pytest.approx(0.3173105)  # one user where half a user was planned per arm: chi-square 1



FUNNEL = [("Home Page", 8, 0, 0.0, 100.0), ("Search Page", 4, 4, 50.0, 50.0), ("Payment Page", 3, 1, 25.0, 37.5),
          ("Confirmation Page", 1, 2, 66.67, 12.5)]
REPORTS = {
    "stage_countries": COUNTRIES,
    "stage_steps": [("home", i) for i in range(1, 9)] + [("search", i) for i in (1, 2, 3, 4, 99)]
    + [("payment", i) for i in (1, 2, 5)] + [("confirmation", 1)],
    "arm_counts": [("control", 2, 4, 50.0), ("treatment", 2, 4, 50.0)],
    "arm_conversion": [("control", 2, 1, 0.5), ("treatment", 2, 1, 0.5)],
    "step_rows": [(step, i, users) for i, (step, users, *_) in enumerate(FUNNEL, 1)],
    "dropoff_summary": FUNNEL,
    "funnel_by_signup_cohort": [(None, step, i, *rest) for i, (step, *rest) in enumerate(FUNNEL, 1)],
    "label_case": [("device", "Desktop", "desktop", "Desktop", 4), ("device", "Mobile", "mobile", "Mobile", 3),
                   ("gender", "Female", "female", "Female", 4), ("gender", "Male", "male", "Male", 3)],
    "null_labels": [("int_experiment", "country", "Unknown", 1, 4), ("int_user_journey", "device", "unknown", 1, 8),
                    ("int_user_journey", "gender", "unknown", 1, 8)],
    "practical_significance": [(0.0, 1.0, "below_threshold")],
    "monthly_impact": [(21, pytest.approx(4 / 21 * 30), 0.0, 0.0)],
    "monthly_impact_fixed": [(21, pytest.approx(4 / 21 * 30), 0.0, 0.0)],
    "opportunity_sizing": [("desktop", pytest.approx(4 / 7), pytest.approx(4 / 7 * 40 / 7), 2.0, pytest.approx(4 / 7 * 40 / 7 / 50)),
                           ("mobile", pytest.approx(3 / 7), pytest.approx(3 / 7 * 40 / 7), 2.0, pytest.approx(3 / 7 * 40 / 7 / 50))],
    # Half of each arm converts, so the interval is 1.96 * sqrt(1/8 + 1/8) = 0.98 wide on each side.
    "dashboard_experiment_readout": [(2, 2, 50.0, 50.0, 0.0, pytest.approx(-98.0), pytest.approx(98.0), 0.0, 1.0, False,
                                      pytest.approx(40 / 7), 0.0, "NO-GO")],
    "segment_metrics_long": [
        ("device", "desktop", "payment_dropoff_pct", 50.0), ("device", "desktop", "payment_reach_pct", 50.0),
        ("device", "desktop", "purchase_rate_pct", 25.0), ("device", "mobile", "payment_dropoff_pct", 100.0),
        ("device", "mobile", "payment_reach_pct", 33.33), ("device", "mobile", "purchase_rate_pct", 0.0),
        ("gender", "female", "payment_dropoff_pct", None), ("gender", "female", "payment_reach_pct", 0.0),
        ("gender", "female", "purchase_rate_pct", 0.0), ("gender", "male", "payment_dropoff_pct", 66.67),
        ("gender", "male", "payment_reach_pct", 100.0), ("gender", "male", "purchase_rate_pct", 33.33)],
    "daily_srm_check": [(dt.date(2017, 1, d), c, 1 - c, 1.0, ALONE, False) for d, c in ((2, 1), (3, 0), (7, 0), (10, 1))],
    "srm_by_country": [(c, n, 1 - n, 1.0, ALONE, False) for c, n in (("CA", 0), ("UK", 0), ("US", 1), ("Unknown", 1))],
    # User 4 enters control on the 5th and treatment on the 6th.
    "contamination_by_day": [(dt.date(2017, 1, d), 1, int(d == 6), 100.0 * (d == 6)) for d in (2, 3, 5, 6, 7, 8, 10)],
    # Desktop: 1 of 2 payers confirms; mobile: 0 of 1. (1.959964 + 0.841621)^2 / 0.02^2 = 19622.197
    "followup_test_plan": [
        ("desktop", 0.5, 0.52, pytest.approx(19622.197 * 0.4996), pytest.approx(4 / 7 * 40 / 7),
         pytest.approx(60 * 19622.197 * 0.4996 / (4 / 7 * 40 / 7))),
        ("mobile", 0.0, 0.02, pytest.approx(19622.197 * 0.0196), pytest.approx(3 / 7 * 40 / 7),
         pytest.approx(60 * 19622.197 * 0.0196 / (3 / 7 * 40 / 7)))],
    "daily_exposures": [(r[1].date(), r[2], 1, 1) for r in EXPOSURES],
}


@pytest.fixture(scope="module")
def root(spark):
    return write_root(spark, {**funnel_tables(), "ab_exposures": EXPOSURES, "user_countries": COUNTRIES})


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, root, name):
    def key(row):
        return [str(v) for v in row if isinstance(v, str | int | dt.date) and not isinstance(v, bool)]
    assert sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=key) == sorted(REPORTS[name], key=key)


def test_cohort_of_one_arm_and_country(spark, root):
    results = jobs.experiment_results(spark, root)
    assert [r.user_id for r in A.cohort_filter(results, "treatment", "UK").collect()] == [2]
    assert sorted(r.user_id for r in A.cohort_filter(results, "treatment", None).collect()) == [2, 5]


def test_staged_values(spark):
    root = write_root(spark, {"user_profiles": [(1, dt.date(2024, 1, 2), "MOBILE", "Male")],
                              "ab_exposures": [(None, ts("2017-01-02 13:00:00"), "Control", "old page", 1)]})
    assert [tuple(r) for r in jobs.stage_users(spark, root).collect()] == [(1, dt.date(2024, 1, 2), "mobile", "male")]
    assert [tuple(r) for r in jobs.stage_exposures(spark, root).collect()] == [
        (None, ts("2017-01-02 13:00:00"), "Control", "old page", 1)]


def test_exact_half_in_the_step_report(spark):
    """23 of 4000 visitors stay: exactly 0.575%."""
    root = write_root(spark, funnel_tables(home=range(4000), search=range(23), payment=(), confirmation=()))
    rows = {r.step: r.conversion_from_home_pct for r in jobs.funnel_metrics(spark, root).collect()}
    assert rows["Search Page"] == 0.58


def test_rate_errors_of_one_country(spark):
    """Per arm four users of one country, one converting in control and two in treatment."""
    users = [(i, ts("2017-01-02 13:00:00"), *(("control", "old_page") if i < 4 else ("treatment", "new_page")), int(i in (0, 4, 5)))
             for i in range(8)]
    root = write_root(spark, {"ab_exposures": users, "user_countries": [(i, "US") for i in range(8)]})
    row = jobs.rate_arithmetic(spark, root).first()
    assert tuple(row) == ("US", 4, 4, 1, 2, pytest.approx((3 / 8 * 5 / 8 / 2) ** 0.5), pytest.approx((3 / 64 + 1 / 16) ** 0.5))


def test_missing_p_value_has_no_label(spark):
    root = write_root(spark, {"ab_exposures": EXPOSURES[:1]})
    assert jobs.report_labels(spark, root).first().p_value_label is None


def test_verdict_under_other_cleaning(spark, root):
    """User 4 joins control unconverted by first touch; user 5 converts in a later exposure."""
    rows = {r.policy: r for r in jobs.verdict_sensitivity(spark, root).collect()}
    assert {p: (r.nc, r.nt, r.xc, r.xt) for p, r in rows.items()} == {
        "excluded": (2, 2, 1, 1), "first_touch": (3, 2, 1, 1), "ever_converted": (2, 2, 1, 2)}
    assert [r.verdict_changed for r in rows.values()] == [False] * 3


def test_verdict_that_depends_on_later_conversions(spark):
    """Made-up log: treatment converts only on second visits."""
    log = [(i, ts("2026-03-03 10:00:00"), "control", "old_page", 0) for i in range(30)]
    log += [(100 + i, ts(f"2026-03-0{day} 10:00:00"), "treatment", "new_page", day - 3) for i in range(30) for day in (3, 4)]
    rows = {r.policy: r for r in jobs.verdict_sensitivity(spark, write_root(spark, {"ab_exposures": log})).collect()}
    assert {p: (r.verdict, r.verdict_changed) for p, r in rows.items()} == {
        "excluded": ("NO-GO", False), "first_touch": ("NO-GO", False), "ever_converted": ("GO", True)}


def test_readouts_of_an_empty_log(spark):
    root = write_root(spark, {})
    assert [(r.nc, r.verdict, r.verdict_changed) for r in jobs.verdict_sensitivity(spark, root).collect()] == [(0, "NO-GO", False)] * 3
    assert [(r.nc, r.users_outside, r.verdict) for r in jobs.in_window_readout(spark, root).collect()] == [(0, 0, "NO-GO")]
    assert jobs.contamination_by_day(spark, root).collect() == []


def test_window_of_the_planned_test(spark):
    """The window holds its first instant but not its end; a user without a time is outside."""
    times = ("2026-03-01 23:59:59", "2026-03-02 00:00:00", "2026-03-22 23:59:59", "2026-03-23 00:00:00", None)
    log = [(i, ts(t), "control", "old_page", 1) for i, t in enumerate(times)]
    log.append((9, ts("2026-03-05 00:00:00"), "treatment", "new_page", 0))
    row = jobs.in_window_readout(spark, write_root(spark, {"ab_exposures": log})).first()
    assert (row.nc, row.nt, row.xc, row.xt, row.users_outside) == (2, 1, 2, 0, 3)
    assert row.monthly_users == pytest.approx(3 / 21 * 30)
    assert row.abs_lift_pp == -100


def test_contamination_without_a_time(spark):
    """An arm seen only without a time comes last, so the user counts under the day without a date."""
    log = [(1, ts("2026-03-05 08:00:00"), "control", "old_page", 0), (1, None, "treatment", "new_page", 0),
           (2, ts("2026-03-05 09:00:00"), "control", "old_page", 0), (2, ts("2026-03-05 07:00:00"), "treatment", "new_page", 0)]
    rows = jobs.contamination_by_day(spark, write_root(spark, {"ab_exposures": log * 2})).collect()
    assert {tuple(r) for r in rows} == {(dt.date(2026, 3, 5), 2, 1, 50.0), (None, 1, 1, 100.0)}
