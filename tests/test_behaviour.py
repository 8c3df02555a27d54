"""Crawlers, conversion delay, drop-off drivers and daily monitoring on small made-up logs."""

import math

import pytest

from funnelcast import jobs
from funnelcast.operators import behaviour as B
from funnelcast.operators import inference as I
from funnelcast.plans import daily
from tests.builders import ts, write_root


def log_rows(user, times, arm="control", page="old_page", converted=0):
    return [(user, ts(t), arm, page, converted) for t in times]


def test_crawlers_and_their_sessions(spark):
    rows = log_rows(1, [f"2026-03-02 {h:02}:10:00" for h in range(12)])             # 12 hours of one day
    rows += log_rows(2, [f"2026-03-02 {h:02}:10:00" for h in range(13, 24)] + ["2026-03-03 00:10:00"])  # 11 and 1
    rows += log_rows(3, [f"2026-03-02 {m // 60:02}:{m % 60:02}:00" for m in range(0, 720, 30)] + ["2026-03-02 23:00:00.000001"])
    rows += [(3, None, "treatment", "new_page", 0), (3, ts("2026-03-02 11:59:59"), "control", "new_page", 0), (None, None, None, None, 0)]
    df = jobs.staged_exposures(spark, write_root(spark, {"ab_exposures": rows}))
    got = {r.user_id: tuple(r)[1:] for r in B.crawler_users(df).collect()}
    total = len(rows)
    assert got == {1: (12, 100 * 12 / total, 12, 1, 0.0, False), 3: (27, 100 * 27 / total, 2, 25, 719 + 59 / 60, True)}
    assert B.crawler_users(df.where("false")).count() == 0


def test_only_suspects_are_brought_into_order(spark):
    df = jobs.staged_exposures(spark, write_root(spark, {"ab_exposures": log_rows(1, ["2026-03-02 01:10:00"])}))
    plan = B.crawler_users(df)._jdf.queryExecution().executedPlan().toString()
    # The join that keeps suspects is read by the window, so it stands below it.
    assert "SortMergeJoin" not in plan and 0 < plan.index("Window") < plan.index("ShuffledHashJoin")


def test_conversion_delay(spark):
    rows = log_rows(1, ["2026-03-02 10:00:00"], converted=1) + log_rows(2, ["2026-03-02 10:00:00"])
    rows += log_rows(2, ["2026-03-04 09:59:59"], converted=1)                        # after one whole day
    rows += log_rows(3, ["2026-03-03 12:00:00"]) + log_rows(4, ["2026-03-05 12:00:00"])
    rows += log_rows(5, ["2026-03-02 12:00:00"], "treatment", "new_page")
    rows += [(6, None, "treatment", "new_page", 1), (9, ts("2026-03-06 12:00:00"), None, None, 0)]  # the log's end
    df = jobs.staged_exposures(spark, write_root(spark, {"ab_exposures": rows}))
    got = {(r.experiment_group, r.day): (r.at_risk, r.conversions, r.converted_share) for r in B.conversion_delay(df).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        ("control", 0): (4, 1), ("control", 1): (3, 1), ("control", 2): (1, 0), ("control", 3): (1, 0),
        **{("treatment", d): (1, 0) for d in range(5)}}
    assert [round(got["control", d][2], 9) for d in range(4)] == [0.25, 0.5, 0.5, 0.5]
    assert B.conversion_delay(df.where("false")).count() == 0


def test_dropoff_drivers(spark):
    # lost and confirmed payers by device and gender
    cells = {("desktop", "female"): (8, 2), ("desktop", "male"): (12, 8), ("mobile", "female"): (6, 6), ("mobile", "male"): (3, 9)}
    rows = [(d, g, True, i >= lost) for (d, g), (lost, won) in cells.items() for i in range(lost + won)]
    rows += [("tablet", "male", True, False), ("desktop", None, True, True), ("desktop", "male", False, None)]
    df = spark.createDataFrame(rows, "device string, gender string, visited_payment boolean, completed_purchase boolean")
    got = {r.attribute: r for r in B.dropoff_drivers(df).collect()}
    assert set(got) == {"device", "gender"}
    device = got["device"]
    assert device.raw_gap_pp == pytest.approx(100 * (20 / 30 - 9 / 24))
    weights = [10 * 12 / 22, 20 * 12 / 32]
    gaps = [(8 * 12 - 6 * 10) / 22, (12 * 12 - 3 * 20) / 32]
    assert device.adjusted_gap_pp == pytest.approx(100 * sum(gaps) / sum(weights))
    variance = 10 * 12 * 14 * 8 / (22 * 22 * 21) + 20 * 12 * 15 * 17 / (32 * 32 * 31)
    assert device.chi2 == pytest.approx((8 - 10 * 14 / 22 + 12 - 20 * 15 / 32) ** 2 / variance)
    assert device.p_value == pytest.approx(math.erfc(math.sqrt(device.chi2 / 2))) and device.matters
    nobody = B.dropoff_drivers(df.where("false")).collect()
    assert [tuple(r) for r in nobody] == [(a, None, None, None, None, False) for a in ("device", "gender")]
    one_side = {r.attribute: r for r in B.dropoff_drivers(df.where("device = 'desktop'")).collect()}
    assert one_side["device"].adjusted_gap_pp is None and one_side["gender"].adjusted_gap_pp is not None


def test_monitor_decides_day_by_day(spark):
    days = [(1, 0, 0, 0, 0), (2, 10, 12, 1, 1), (3, 5000, 5000, 400, 600), (4, 5000, 5100, 420, 590), (5, 5000, 9000, 420, 900)]
    df = spark.createDataFrame([(ts(f"2026-03-0{d}").date(), *n) for d, *n in days], "day date, nc long, nt long, xc long, xt long")
    rows = daily.experiment_monitor(df).orderBy("day").collect()
    assert [r.decision for r in rows] == ["CONTINUE", "CONTINUE", "GO", "GO", "INVALID"]
    split = math.log(2 ** 22 * math.factorial(10) * math.factorial(12) / math.factorial(23))
    assert rows[1].log_split == pytest.approx(split) and rows[0].log_split == 0 and rows[0].log_lift == 0
    v, w, d = 0.1 * 0.9 * 2 / 5000, 0.0001, 0.04
    assert rows[2].log_lift == pytest.approx(0.5 * math.log(v / (v + w)) + d * d * w / (2 * v * (v + w)))
    assert all(a.p_split >= b.p_split and a.p_lift >= b.p_lift for a, b in zip(rows, rows[1:]))
    swapped = daily.experiment_monitor(df.selectExpr("day", "nt AS nc", "nc AS nt", "xt AS xc", "xc AS xt")).orderBy("day").collect()
    assert [r.p_lift for r in swapped] == pytest.approx([r.p_lift for r in rows]) and swapped[2].decision == "NO-GO"


def test_lift_rounds_exact_halves_away_from_zero(spark):
    # With 8,000 users an arm, one more conversion is exactly 0.0125 points.
    df = spark.createDataFrame([(8000, 8000, x, x + s) for x in range(1, 201) for s in (1, -1)] + [(10 ** 12, 10 ** 12, 5, 125_000_005)],
                               "nc long, nt long, xc long, xt long")
    got = [(r.xt - r.xc, r.lift) for r in df.select("xc", "xt", I.rounded_lift_pp().alias("lift")).collect()]
    assert set(got) == {(1, 0.013), (-1, -0.013), (125_000_000, 0.013)}
    assert spark.createDataFrame([(0, 5, 0, 1)], df.schema).select(I.rounded_lift_pp()).first()[0] is None
