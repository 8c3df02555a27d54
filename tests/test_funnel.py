from funnelcast import jobs
from funnelcast.operators import quality as Q
import pytest

from tests.builders import funnel_tables, write_root


@pytest.fixture(scope="module")
def base_root(spark):
    return write_root(spark, funnel_tables())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_journey_ignores_visitors_missing_from_home(spark, base_root):
    root = base_root
    flags = {r.user_id: r for r in jobs.journey_flags(spark, root).collect()}
    assert sorted(flags) == list(range(1, 9))
    assert flags[5].visited_payment and not flags[5].visited_search
    assert all(r.visited_home for r in flags.values())


def test_step_mart_matches_hand_worked_values(spark, base_root):
    root = base_root
    got = sorted(rows(jobs.funnel_metrics(spark, root)), key=lambda r: r[1])
    assert got == [("Home Page", 1, 8, 0, 0.0, 100.0), ("Search Page", 2, 4, 4, 50.0, 50.0),
                   ("Payment Page", 3, 3, 1, 25.0, 37.5), ("Confirmation Page", 4, 1, 2, 66.67, 12.5)]


def test_segment_mart_matches_hand_worked_values(spark, base_root):
    root = base_root
    got = {(r.device, r.gender): (r.home_users, r.search_users, r.payment_users, r.confirmation_users,
                                  r.payment_dropoff_pct) for r in jobs.funnel_segments(spark, root).collect()}
    assert got == {("desktop", "female"): (2, 1, 0, 0, None), ("desktop", "male"): (2, 2, 2, 1, 50.0),
                   ("mobile", "female"): (2, 1, 0, 0, None), ("mobile", "male"): (1, 0, 1, 0, 100.0),
                   ("unknown", "unknown"): (1, 0, 0, 0, None)}


def test_empty_home_gives_four_rows_with_fixed_first_row(spark):
    root = write_root(spark, funnel_tables(home=()))
    got = sorted(rows(jobs.funnel_metrics(spark, root)), key=lambda r: r[1])
    assert [r[2] for r in got] == [0, 0, 0, 0]
    assert got[0][3:] == (0, 0.0, 100.0)
    assert all(r[4] is None and r[5] is None for r in got[1:])


def test_later_step_larger_gives_negative_drop_off(spark):
    root = write_root(spark, funnel_tables(payment=(1, 2, 5, 6, 7)))
    pay = [r for r in jobs.funnel_metrics(spark, root).collect() if r.step_order == 3][0]
    assert (pay.users, pay.drop_off_count, pay.drop_off_pct) == (5, -1, -25.0)


def test_repeated_step_row_changes_counts_not_but_fails_unique(spark):
    base = funnel_tables()
    base["search_page_visits"] = base["search_page_visits"] + [(1, "search_page")]
    root = write_root(spark, base)
    assert rows(jobs.funnel_step_counts(spark, root)) == [(8, 4, 3, 1)]
    uniq = {(r.relation, r.column_name): r.failures for r in jobs.check_unique(spark, root).collect()}
    assert uniq[("stg_funnel_search", "user_id")] == 1
    assert uniq[("stg_funnel_home", "user_id")] == 0


def test_transitions_and_bottleneck(spark, base_root):
    root = base_root
    got = sorted(rows(jobs.funnel_transitions(spark, root)), key=lambda r: r[1])
    assert got == [("Home → Search", 2, 4, 50.0), ("Search → Payment", 3, 1, 25.0),
                   ("Payment → Confirm", 4, 2, 66.67)]
    assert rows(jobs.funnel_bottleneck(spark, root)) == [("Payment → Confirm", 4, 2, 66.67)]


def test_bottleneck_ties_go_to_earlier_step_and_null_never_wins(spark):
    # search 1-4 and payment 1-2 give 50% twice; confirmation empty keeps payment drop-off 100%.
    root = write_root(spark, funnel_tables(search=(1, 2, 3, 4), payment=(1, 2), confirmation=(1, 2)))
    assert rows(jobs.funnel_bottleneck(spark, root))[0][1] == 2
    root = write_root(spark, funnel_tables(home=()))
    assert rows(jobs.funnel_bottleneck(spark, root)) == []


def test_rollups_recompute_rates_from_sums(spark, base_root):
    root = base_root
    dev = {r.device: r for r in jobs.device_rollup(spark, root).collect()}
    assert set(dev) == {"desktop", "mobile"}
    assert (dev["desktop"].home_users, dev["desktop"].payment_users, dev["desktop"].payment_dropoff_pct) == (4, 2, 50.0)
    assert (dev["mobile"].payment_reach_pct, dev["mobile"].payment_dropoff_pct) == (33.33, 100.0)
    gen = {r.gender: r for r in jobs.gender_rollup(spark, root).collect()}
    assert "search_users" not in jobs.gender_rollup(spark, root).columns
    assert (gen["male"].home_users, gen["male"].payment_users, gen["male"].confirmation_users) == (3, 3, 1)


def test_segment_reports_on_odd_labels(spark):
    base = funnel_tables(home=range(1, 12))
    # made-up label variants for the test: trailing space, upper case, unlisted value
    base["user_profiles"] = base["user_profiles"] + [(9, None, "Mobile ", "male"), (10, None, "TABLET", None),
                                                     (9, None, "Mobile ", "male"), (11, None, None, "F")]
    root = write_root(spark, base)
    values = {(r.dimension, r.value): r.position for r in jobs.segment_values(spark, root).collect()}
    assert values[("device", "desktop")] == 1 and values[("device", "mobile")] == 2
    assert values[("device", "mobile ")] == 3 and values[("device", "tablet")] == 4
    assert ("gender", "unknown") not in values and values[("gender", "f")] == 1
    known = {(r.device, r.gender) for r in jobs.known_segments(spark, root).collect()}
    assert ("tablet", "unknown") in known and not any(d == "unknown" for d, _ in known)
    matrix = {r.device: (r.female, r.male, r.unknown) for r in jobs.dropoff_matrix(spark, root).collect()}
    assert matrix["desktop"] == (None, 50.0, None) and matrix["tablet"] == (None, None, None)
    order = [(r.position, r.device, r.gender) for r in jobs.ordered_report(spark, root).collect()]
    assert [p for p, _, _ in order] == list(range(1, len(order) + 1))
    assert [(d, g) for _, d, g in order] == sorted((d, g) for _, d, g in order)


def test_selected_segment_counts_explicit_and_empty(spark, base_root):
    from funnelcast.operators import segments as SG
    seg = jobs.funnel_segments(spark, base_root)
    got = {(r.segment, r.step): r.users for r in SG.selected_segment_counts(seg, "gender", ["female"]).collect()}
    assert got == {("female", "Home Page"): 4, ("female", "Search Page"): 2, ("female", "Payment Page"): 0,
                   ("female", "Confirmation Page"): 0}
    assert SG.selected_segment_counts(seg, "device", []).count() == 0


def test_share_gap_and_segment_funnels(spark, base_root):
    root = base_root
    gap = {r.device: (r.traffic_share_pct, r.dropoff_gap_pp) for r in jobs.segment_share_gap(spark, root).collect()}
    assert gap["desktop"][1] == 0.0 and gap["mobile"][1] == 50.0
    assert abs(gap["desktop"][0] - 400 / 7) < 1e-9 and abs(gap["desktop"][0] + gap["mobile"][0] - 100) < 1e-9
    per_seg = jobs.funnel_metrics_by_segment(spark, root).collect()
    assert len(per_seg) == 4 * 5
    overall = {r.step_order: r.users for r in jobs.funnel_metrics(spark, root).collect()}
    for order, users in overall.items():
        assert sum(r.users for r in per_seg if r.step_order == order) == users


def test_declared_checks_are_43():
    assert len(Q.declared_checks()) == 43
