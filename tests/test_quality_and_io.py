import os
import tempfile

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.functions.casts import strict_casts
from funnelcast.operators import quality as Q
from funnelcast.plans import builds
from funnelcast.plans.csv_build import csv_warehouse_build
from funnelcast.sources.csv import read_csv_table, read_exposures_csv, write_csv
from funnelcast.sources.marts import read_stored, write_table
from tests.builders import COUNTRIES, EXPOSURES, funnel_tables, ts, write_root


def test_quality_counts_on_failing_input(spark):
    tables = funnel_tables()
    # made-up dirty rows for the test: repeated ids, NULL and unlisted labels
    tables["user_profiles"] += [(1, None, "Desktop", "Male"), (8, None, None, "F"), (9, None, "Tablet", None)]
    exposures = EXPOSURES + [(None, ts("2017-01-05 00:00:00"), "Control", "old_page", 0),
                             (8, ts("2017-01-05 00:00:00"), None, "old_page", 0),
                             (9, ts("2017-01-05 00:00:00"), "TREATMENT", "new_page", 0)]
    countries = COUNTRIES + [(1, "US"), (2, "GB"), (5, None), (6, "us")]
    root = write_root(spark, {**tables, "ab_exposures": exposures, "user_countries": countries})
    report = {(r.relation, r.column_name, r.check): r.failures for r in jobs.quality_report(spark, root).collect()}
    assert len(report) == 43
    assert report[("stg_users", "user_id", "unique")] == 1
    assert report[("stg_users", "device", "not_null")] == 1
    assert report[("stg_users", "gender", "not_null")] == 1
    assert report[("stg_users", "device", "accepted_values")] == 1          # 'tablet'
    assert report[("stg_experiment", "user_id", "not_null")] == 1
    assert report[("stg_experiment", "experiment_group", "not_null")] == 1
    assert report[("stg_experiment", "experiment_group", "accepted_values")] == 2   # Control, TREATMENT
    assert report[("stg_countries", "user_id", "unique")] == 3
    assert report[("stg_countries", "country", "accepted_values")] == 2      # GB, us
    assert report[("mart_funnel_metrics", "step", "unique")] == 0
    assert report[("mart_experiment_results", "experiment_group", "accepted_values")] == 0


def test_nulls_are_counted_in_every_relation(spark):
    tables = funnel_tables()
    # made-up rows without ids or labels for the test
    tables["home_page_visits"] += [(None, "home_page")] * 2
    tables["search_page_visits"] += [(None, "search_page")]
    tables["user_profiles"] += [(8, None, None, None), (9, None, "Mobile", None), (None, None, None, "Male")]
    exposures = EXPOSURES + [(None, None, "control", "old_page", 0), (8, None, None, "old_page", 1), (9, None, None, None, 1)]
    root = write_root(spark, {**tables, "ab_exposures": exposures, "user_countries": COUNTRIES + [(6, None), (None, None)]})
    counts = {(r.relation, r.column_name): r.failures for r in jobs.check_not_null(spark, root).collect()}
    assert len(counts) == 29 and {k: n for k, n in counts.items() if n} == {
        ("stg_funnel_home", "user_id"): 2, ("stg_funnel_search", "user_id"): 1, ("stg_users", "user_id"): 1,
        ("stg_users", "device"): 2, ("stg_users", "gender"): 2, ("stg_experiment", "user_id"): 1,
        ("stg_experiment", "experiment_group"): 2, ("stg_countries", "user_id"): 1, ("stg_countries", "country"): 2,
        ("int_user_journey", "user_id"): 1}


def test_warehouse_build_blocks_failing_marts_and_keeps_old_copy(spark):
    clean = write_root(spark, {**funnel_tables(), "ab_exposures": EXPOSURES,
                               "user_countries": COUNTRIES + [(6, "UK"), (7, "US"), (3, "US")]})
    warehouse = tempfile.mkdtemp(prefix="wh-")
    status = {r.mart: (r.upstream_failures, r.status, r.rows_written)
              for r in builds.warehouse_build(spark, clean, warehouse).collect()}
    assert status["mart_funnel_metrics"] == (0, "written", 4)
    assert status["mart_experiment_results"][1] == "written"
    first = sorted(tuple(r) for r in read_stored(spark, warehouse, "mart_experiment_results").collect())
    dirty = write_root(spark, {**funnel_tables(), "ab_exposures": EXPOSURES[:4],
                               "user_countries": COUNTRIES + [(1, "US")]})
    status = {r.mart: r.status for r in builds.warehouse_build(spark, dirty, warehouse).collect()}
    assert status == {"mart_funnel_metrics": "written", "mart_funnel_segments": "written",
                      "mart_experiment_results": "skipped"}
    assert sorted(tuple(r) for r in read_stored(spark, warehouse, "mart_experiment_results").collect()) == first
    assert read_stored(spark, warehouse, "quality_report").count() == 43


def test_mart_builds_rerun_to_one_clean_build(spark):
    root = write_root(spark, {**funnel_tables(), "ab_exposures": EXPOSURES, "user_countries": COUNTRIES})
    warehouse = tempfile.mkdtemp(prefix="wh-")
    a = sorted(tuple(r) for r in builds.funnel_mart_build(spark, root, warehouse).collect())
    b = sorted(tuple(r) for r in builds.funnel_mart_build(spark, root, warehouse).collect())
    assert a == b and len(a) == 4
    assert read_stored(spark, warehouse, "int_user_journey").count() == 8
    assert builds.experiment_mart_build(spark, root, warehouse).count() == 4
    views = {r.view_name: r.row_count for r in builds.layered_views(spark, root).collect()}
    assert len(views) == 9 and views["int_user_journey"] == 8 and views["stg_experiment"] == len(EXPOSURES)


def test_csv_round_trip_and_failures(spark):
    rows = EXPOSURES + [(None, None, None, None, 0), (42, ts("2026-03-02 00:00:00.000001"), "control ", "old page", 1)]
    root = write_root(spark, {"ab_exposures": rows})
    raw = tempfile.mkdtemp(prefix="csv-")
    src = jobs.read_table(spark, root, "ab_exposures")
    write_csv(src, f"{raw}/ab_exposures")
    back = read_exposures_csv(spark, raw)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))
    write_csv(src, f"{raw}/packed", compression="gzip")
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{raw}/packed") if name.startswith("part-"))
    assert sorted(map(repr, read_exposures_csv(spark, raw, "packed").collect())) == sorted(map(repr, src.collect()))

    bad_header = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{bad_header}/ab_exposures")
    with open(f"{bad_header}/ab_exposures/part.csv", "w") as f:
        f.write("user_id,ts,group,landing_page,converted\n1,2026-03-02 00:00:00.000000,control,old_page,0\n")
    with pytest.raises(Exception):
        read_exposures_csv(spark, bad_header).count()

    bad_value = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{bad_value}/ab_exposures")
    with open(f"{bad_value}/ab_exposures/part.csv", "w") as f:
        f.write("user_id,timestamp,group,landing_page,converted\nabc,2026-03-02 00:00:00.000000,control,old_page,0\n")
    with pytest.raises(Exception):
        read_exposures_csv(spark, bad_value).count()
    with pytest.raises(Exception):
        read_exposures_csv(spark, bad_value).select("group").collect()


def test_csv_keeps_every_text(spark):
    raw = tempfile.mkdtemp(prefix="csv-")
    texts = ["a\nb", "a\r\nb", "a\rb", 'say "hi"', 'x",y', '"', "\\N", "\\", 'back\\"slash', "", " ", " x ", "a,b", "NULL", "é", None]
    src = spark.createDataFrame(list(enumerate(texts)), "user_id bigint, country string")
    write_csv(src, f"{raw}/user_countries")
    assert dict(tuple(r) for r in read_csv_table(spark, raw, "user_countries").collect()) == dict(enumerate(texts))


def test_csv_written_by_hand(spark):
    raw = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{raw}/user_countries")
    with open(f"{raw}/user_countries/part.csv", "w") as f:
        f.write('user_id,country\n1,"say ""hi"""\n2,"x"",y"\n3,"two\nlines"\n4,\n5,""\n6,\\N\n"7",US\n')
    assert dict(tuple(r) for r in read_csv_table(spark, raw, "user_countries").collect()) == {
        1: 'say "hi"', 2: 'x",y', 3: "two\nlines", 4: None, 5: "", 6: "\\N", 7: "US"}


def test_csv_columns_in_another_order(spark):
    raw = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{raw}/user_countries")
    with open(f"{raw}/user_countries/part.csv", "w") as f:
        f.write("country,user_id\nUS,7\n")
    assert [tuple(r) for r in read_csv_table(spark, raw, "user_countries").collect()] == [(7, "US")]


def test_parquet_without_a_column_fails(spark):
    root = tempfile.mkdtemp(prefix="renamed-")
    spark.range(3).selectExpr("id AS user_id", "'US' AS land").write.parquet(f"{root}/user_countries.parquet")
    with pytest.raises(ValueError, match="country"):
        jobs.read_table(spark, root, "user_countries")


def test_parquet_with_another_type_fails(spark):
    root = tempfile.mkdtemp(prefix="retyped-")
    spark.range(3).selectExpr("CAST(id AS STRING) AS user_id", "'US' AS country").write.parquet(f"{root}/user_countries.parquet")
    with pytest.raises(TypeError, match="user_id"):
        jobs.read_table(spark, root, "user_countries")


def test_stored_tables_survive_sessions_failures_and_rebuilds(spark):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    write_table(spark.range(3), warehouse, "mart")
    before = read_stored(spark.newSession(), warehouse, "mart")
    with pytest.raises(Exception):
        write_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).alias("id")), warehouse, "mart")
    assert read_stored(spark, warehouse, "mart").count() == 3
    write_table(spark.range(5), warehouse, "mart")
    assert before.count() == 3 and read_stored(spark, warehouse, "mart").count() == 5


def test_analysis_reads_stored_marts_only(spark):
    root = write_root(spark, funnel_tables())
    warehouse = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(FileNotFoundError):
        builds.funnel_analysis_report(spark, warehouse)
    builds.funnel_mart_build(spark, root, warehouse)
    rows = builds.funnel_analysis_report(spark, warehouse).collect()
    figures = {(r.section, r.segment, r.variable): r.value for r in rows}
    assert len(figures) == len(rows)
    # Eight visitors reach home, four of them search, three pay and one confirms.
    assert {k[1:]: v for k, v in figures.items() if k[0] == "transition"} == {
        ("Home → Search", "users_lost"): 4.0, ("Home → Search", "drop_off_pct"): 50.0,
        ("Search → Payment", "users_lost"): 1.0, ("Search → Payment", "drop_off_pct"): 25.0,
        ("Payment → Confirm", "users_lost"): 2.0, ("Payment → Confirm", "drop_off_pct"): 66.67}
    assert {k[1:]: v for k, v in figures.items() if k[0] == "bottleneck"} == {
        ("Payment → Confirm", "users_lost"): 2.0, ("Payment → Confirm", "drop_off_pct"): 66.67}
    # Desktop: visitors 1, 2, 3 and 7; 1 and 2 pay and 1 confirms. Male: 1, 2 and 5, who all pay.
    assert {k[2]: v for k, v in figures.items() if k[:2] == ("device_rollup", "desktop")} == {
        "home_users": 4.0, "search_users": 3.0, "payment_users": 2.0, "confirmation_users": 1.0, "payment_reach_pct": 50.0,
        "purchase_rate_pct": 25.0, "payment_dropoff_pct": 50.0}
    assert {k[2]: v for k, v in figures.items() if k[:2] == ("gender_rollup", "male")} == {
        "home_users": 3.0, "payment_users": 3.0, "confirmation_users": 1.0, "payment_reach_pct": 100.0, "purchase_rate_pct": 33.33,
        "payment_dropoff_pct": 66.67}
    assert figures["metrics_long", "device:mobile", "payment_dropoff_pct"] == 100.0


def test_csv_tables_of_every_kind(spark):
    from funnelcast.sources.tables import RAW_TABLES
    root = write_root(spark, {**funnel_tables(), "ab_exposures": EXPOSURES, "user_countries": COUNTRIES})
    raw = tempfile.mkdtemp(prefix="csv-")
    for name in RAW_TABLES:
        src = jobs.read_table(spark, root, name)
        write_csv(src, f"{raw}/{name}")
        assert sorted(map(repr, read_csv_table(spark, raw, name).collect())) == sorted(map(repr, src.collect()))


def test_strict_casts(spark):
    ok = spark.createDataFrame([("1", "2026-03-02 10:00:00.5", "0"), (None, None, "1")], "a string, b string, c string")
    got = strict_casts(ok, {"a": "bigint", "b": "timestamp_ntz", "c": "int"}).collect()
    assert got[0].a == 1 and got[1].a is None and got[0].b == ts("2026-03-02 10:00:00.500000")
    bad = spark.createDataFrame([("1.7",)], "a string")
    with pytest.raises(Exception):
        strict_casts(bad, {"a": "int"}).collect()
    bad_date = spark.createDataFrame([("2026-02-30",)], "a string")
    with pytest.raises(Exception):
        strict_casts(bad_date, {"a": "date"}).collect()


def test_approximate_counts_exact_when_small(spark):
    root = write_root(spark, {**funnel_tables(search=(1, 1, 2, 99)), "ab_exposures": EXPOSURES})
    approx = {r.step: r.approx_visitors for r in jobs.approx_step_visitors(spark, root).collect()}
    assert approx == {"home": 8.0, "search": 3.0, "payment": 3.0, "confirmation": 1.0}
    users = {r.group: r.approx_users for r in jobs.approx_exposed_users(spark, root).collect()}
    assert users == {"control": 4.0, "treatment": 5.0}
    empty = write_root(spark, {**funnel_tables(search=()), "ab_exposures": [(None, None, "lost", "old_page", 0)]})
    assert {r.step: r.approx_visitors for r in jobs.approx_step_visitors(spark, empty).collect()}["search"] == 0.0
    assert [tuple(r) for r in jobs.approx_exposed_users(spark, empty).collect()] == [("lost", 0.0)]


def test_approximate_counts_within_two_percent(spark):
    ids = spark.range(0, 200000).select((F.col("id") * 7919 % 1000003).alias("user_id"))
    est = ids.agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 16))).collect()[0][0]
    exact = ids.distinct().count()
    assert abs(est - exact) / exact < 0.02


def test_csv_build_sets_bad_rows_aside(spark):
    """Exact copies count once; rows that break a check are kept apart with its name."""
    tables = funnel_tables()
    tables["home_page_visits"].append((1, "home_page"))
    tables["user_profiles"] += [(8, None, "Tablet", "Male"), (1, None, "Desktop", "Female"), (2, None, "Desktop", "Male")]
    tables |= {"ab_exposures": EXPOSURES + [EXPOSURES[0], (None, None, "", "old_page", 0), (9, None, None, "old_page", 0)],
               "user_countries": COUNTRIES + [(5, "UK"), (2, "Uk"), (7, None)]}
    raw, warehouse = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="wh-")
    root = write_root(spark, tables)
    for name in tables:
        write_csv(jobs.read_table(spark, root, name), f"{raw}/{name}")
    counts = {r.relation: tuple(r)[1:] for r in csv_warehouse_build(spark, raw, warehouse).collect()}
    assert counts == {
        "stg_funnel_home": (9, 1, 0, 8), "stg_funnel_search": (5, 0, 0, 5), "stg_funnel_payment": (3, 0, 0, 3),
        "stg_funnel_confirmation": (1, 0, 0, 1), "stg_users": (10, 1, 3, 6), "stg_experiment": (13, 1, 2, 10),
        "stg_countries": (7, 0, 4, 3), "mart_funnel_metrics": (None, None, None, 4),
        "mart_funnel_segments": (None, None, None, 5), "mart_experiment_results": (None, None, None, 4)}
    apart = read_stored(spark, warehouse, "quarantine_stg_countries").collect()
    assert {(r.user_id, r.country, *r.broken_checks) for r in apart} == {
        (5, "CA", "unique user_id"), (5, "UK", "unique user_id"), (2, "Uk", "accepted_values country"), (7, None, "not_null country")}
    apart = read_stored(spark, warehouse, "quarantine_stg_experiment").collect()
    assert {(r.experiment_group, *r.broken_checks) for r in apart} == {
        ("", "not_null user_id", "accepted_values experiment_group"), (None, "not_null experiment_group")}
    report = read_stored(spark, warehouse, "quality_report")
    assert report.count() == 43 and report.where("NOT passed").count() == 0

    write_csv(spark.createDataFrame([("x", "US")], "user_id string, country string"), f"{raw}/user_countries")
    with pytest.raises(Exception, match="user_countries"):
        csv_warehouse_build(spark, raw, warehouse)
    assert read_stored(spark, warehouse, "mart_experiment_results").count() == 4


def test_dashboard_reads_stored_marts_only(spark):
    root = write_root(spark, {**funnel_tables(), "ab_exposures": EXPOSURES, "user_countries": COUNTRIES})
    warehouse = tempfile.mkdtemp(prefix="wh-")
    builds.funnel_mart_build(spark, root, warehouse)
    with pytest.raises(FileNotFoundError, match="mart_experiment_results"):
        builds.stored_mart_dashboard(spark, warehouse)
    builds.experiment_mart_build(spark, root, warehouse)
    rows = builds.stored_mart_dashboard(spark.newSession(), warehouse).collect()
    figures = {(r.section, r.item, r.metric): (r.value, r.label) for r in rows}
    assert len(figures) == len(rows) == 4 * 4 + 2 * 2 * 4 + 2 * 3 + 14  # no country has 100 users
    assert figures["funnel", "Payment Page", "conversion_from_home_pct"] == (37.5, None)
    assert figures["device", "desktop", "Payment Page"] == (2.0, None)
    assert figures["gender", "female", "Search Page"] == (2.0, None)
    assert figures["matrix", "mobile", "female"] == (None, None)
    assert figures["experiment", "overall", "verdict"] == (None, "NO-GO")
    assert figures["experiment", "overall", "rel_lift_pct"] == (0.0, None)
    assert figures["experiment", "overall", "p_srm"] == (1.0, None)
