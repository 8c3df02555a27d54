"""Warehouse builds: raw tables -> checked staging -> stored intermediates -> marts.

``warehouse_build`` runs every declared check and writes each mart only when the
checks on the relations it is built from pass, leaving a blocked mart's earlier
content in place. The two narrower builds write their marts unconditionally and
record the staging checks beside them. Intermediates are written once and read back,
so the checks and marts that share them do not recompute the journey or the
cleaning, and a lost executor costs at most the stage it was running.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import assignment as A
from funnelcast.operators import funnel as FN
from funnelcast.operators import inference as I
from funnelcast.operators import quality as Q
from funnelcast.operators import segments as SG
from funnelcast.operators import staging as ST
from funnelcast.sources.marts import read_stored, write_and_reload, write_table
from funnelcast.sources.tables import STEP_NAMES, read_tables

MARTS = ("mart_funnel_metrics", "mart_funnel_segments", "mart_experiment_results")
BUILD_STATUS_SCHEMA = "mart string, upstream_failures bigint, status string, rows_written bigint"


def staging_relations(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven staging relations under their project names."""
    rels: dict[str, DataFrame] = {}
    for step in STEP_NAMES:
        table = f"{step}_page_visits"
        if table in tables:
            rels[f"stg_funnel_{step}"] = ST.stage_step(tables[table])
    if "user_profiles" in tables:
        rels["stg_users"] = ST.stage_users(tables["user_profiles"])
    if "ab_exposures" in tables:
        rels["stg_experiment"] = ST.stage_exposures(tables["ab_exposures"])
    if "user_countries" in tables:
        rels["stg_countries"] = ST.stage_countries(tables["user_countries"])
    return rels


def _steps_long(rels: dict[str, DataFrame]) -> DataFrame:
    return ST.stage_steps({s: rels[f"stg_funnel_{s}"] for s in STEP_NAMES})


def journey_relation(rels: dict[str, DataFrame]) -> DataFrame:
    return FN.user_journey(FN.journey_flags(_steps_long(rels)), rels["stg_users"])


def experiment_relation(rels: dict[str, DataFrame]) -> DataFrame:
    """``int_experiment``: first exposures of clean users with their country, unlabelled."""
    summary = A.exposure_summary(A.valid_assignments(rels["stg_experiment"]))
    return A.country_enrichment(A.first_exposure(summary), rels["stg_countries"])


def funnel_marts(journey: DataFrame) -> dict[str, DataFrame]:
    return {"mart_funnel_metrics": FN.funnel_metrics(FN.funnel_step_counts(journey)),
            "mart_funnel_segments": FN.funnel_segments(journey)}


def _record_checks(spark: SparkSession, rels: dict[str, DataFrame], warehouse: str, name: str) -> DataFrame:
    return write_and_reload(spark, Q.quality_report(rels), warehouse, name)


def funnel_mart_build(spark: SparkSession, raw_root: str, warehouse: str) -> DataFrame:
    """Step tables and profiles -> stored journey, step mart and segment mart.

    The staging checks on the step and profile relations are recorded in
    ``quality_funnel_staging``; they do not block. Returns the step mart as written.
    """
    tables = read_tables(spark, raw_root, tuple(f"{s}_page_visits" for s in STEP_NAMES) + ("user_profiles",))
    rels = staging_relations(tables)
    _record_checks(spark, rels, warehouse, "quality_funnel_staging")
    journey = write_and_reload(spark, journey_relation(rels), warehouse, "int_user_journey")
    for name, mart in funnel_marts(journey).items():
        write_table(mart, warehouse, name)
    return read_stored(spark, warehouse, "mart_funnel_metrics")


def experiment_mart_build(spark: SparkSession, raw_root: str, warehouse: str) -> DataFrame:
    """Exposure log and countries -> stored one-row-per-user experiment results.

    The staging checks on ``stg_experiment`` and ``stg_countries`` run before the write
    and are recorded in ``quality_experiment_staging``. Returns the mart as written.
    """
    rels = staging_relations(read_tables(spark, raw_root, ("ab_exposures", "user_countries")))
    _record_checks(spark, rels, warehouse, "quality_experiment_staging")
    write_table(A.experiment_results(experiment_relation(rels)), warehouse, "mart_experiment_results")
    return read_stored(spark, warehouse, "mart_experiment_results")


def warehouse_build(spark: SparkSession, raw_root: str, warehouse: str) -> DataFrame:
    """Every declared check, then each mart whose upstream checks all pass.

    Returns one row per mart: ``upstream_failures`` (failed checks on the relations it is
    built from), ``status`` (``written`` or ``skipped``) and ``rows_written``. A mart's
    own checks run after it is written and do not count toward its status. The full
    report is written as ``quality_report``.
    """
    rels = staging_relations(read_tables(spark, raw_root))
    rels["int_user_journey"] = write_and_reload(spark, journey_relation(rels), warehouse, "int_user_journey")
    rels["int_experiment"] = write_and_reload(spark, experiment_relation(rels), warehouse, "int_experiment")

    upstream = write_and_reload(spark, Q.quality_report(rels), warehouse, "quality_upstream")
    failed = {r["relation"]: r["n"] for r in
              upstream.where(~F.col("passed")).groupBy("relation").agg(F.count(F.lit(1)).alias("n")).collect()}

    built = {**funnel_marts(rels["int_user_journey"]),
             "mart_experiment_results": A.experiment_results(rels["int_experiment"])}
    status = []
    for mart in MARTS:
        failures = sum(failed.get(rel, 0) for rel in Q.MART_UPSTREAM[mart])
        if failures == 0:
            rels[mart] = write_and_reload(spark, built[mart], warehouse, mart)
            status.append((mart, failures, "written", rels[mart].count()))
        else:
            rels[mart] = built[mart]
            status.append((mart, failures, "skipped", None))

    mart_checks = Q.quality_report({m: rels[m] for m in MARTS})
    write_table(upstream.unionByName(mart_checks), warehouse, "quality_report")
    return spark.createDataFrame(status, BUILD_STATUS_SCHEMA)


def layered_views(spark: SparkSession, raw_root: str) -> DataFrame:
    """Register the seven staging and two intermediate relations as temporary views.

    Returns the row count of each view, computed through SQL over the views.
    """
    rels = staging_relations(read_tables(spark, raw_root))
    rels["int_user_journey"] = journey_relation(rels)
    rels["int_experiment"] = experiment_relation(rels)
    for name, df in rels.items():
        df.createOrReplaceTempView(name)
    sql = " UNION ALL ".join(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in rels)
    return spark.sql(sql)


def funnel_analysis_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """The funnel analysis as one long table, read from the stored marts without rebuilding them.

    Sections: ``transition`` (users lost and drop-off per step change), ``device_rollup``
    and ``gender_rollup`` (summed counts and recomputed rates), ``metrics_long`` (the
    rollup rates in long form) and ``bottleneck`` (the worst transition).
    Columns: ``section, segment, variable, value``.
    """
    metrics = read_stored(spark, warehouse, "mart_funnel_metrics")
    segments = read_stored(spark, warehouse, "mart_funnel_segments")
    transitions = FN.funnel_transitions(metrics)
    dev, gen = SG.device_rollup(segments), SG.gender_rollup(segments)

    def melt(df: DataFrame, section: str, key: str) -> DataFrame:
        values = [c for c in df.columns if c not in (key, "step_order")]
        return (df.select(F.col(key).alias("segment"), *[F.col(v).cast("double").alias(v) for v in values])
                .unpivot("segment", values, "variable", "value")
                .select(F.lit(section).alias("section"), "segment", "variable", "value"))

    long_rates = SG.segment_metrics_long(segments).select(
        F.lit("metrics_long").alias("section"), F.concat_ws(":", "dimension", "segment").alias("segment"),
        "variable", "value")
    return (melt(transitions, "transition", "transition")
            .unionByName(melt(dev, "device_rollup", "device"))
            .unionByName(melt(gen, "gender_rollup", "gender"))
            .unionByName(long_rates)
            .unionByName(melt(FN.funnel_bottleneck(transitions), "bottleneck", "transition")))


def _figures(report: DataFrame, section: str, item: str | None, skip: tuple[str, ...] = ()) -> DataFrame:
    """A report's columns as rows ``section, item, metric, value, label``: numbers in value, texts in label."""
    named = report.select(F.col(item) if item else F.lit("overall").alias("item"), *[c for c in report.columns if c != item])
    rows = []
    for name, kind in named.dtypes[1:]:
        if name not in skip:
            text = kind == "string"
            rows.append(F.struct(F.lit(name).alias("metric"),
                                 (F.lit(None) if text else F.col(name)).cast("double").alias("value"),
                                 (F.col(name) if text else F.lit(None)).cast("string").alias("label")))
    return named.select(F.lit(section).alias("section"), F.col(named.columns[0]).alias("item"), F.inline(F.array(*rows)))


def stored_mart_dashboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every figure of the dashboard from the stored marts: ``section, item, metric, value, label``.

    Sections: ``funnel`` per step, ``device`` and ``gender`` with users per step, ``matrix`` with
    the payment drop-off by device and gender, ``experiment`` with the readout, and ``country``
    with the effect per country. Nothing is rebuilt; a missing mart is an error.
    """
    metrics, segments, results = (read_stored(spark, warehouse, mart) for mart in MARTS)
    totals = I.arm_totals(results)
    sections = [_figures(metrics, "funnel", "step", skip=("step_order",))]
    sections += [SG.selected_segment_counts(segments, dim).select(
        F.lit(dim).alias("section"), F.col("segment").alias("item"), F.col("step").alias("metric"),
        F.col("users").cast("double").alias("value"),
        F.lit(None).cast("string").alias("label")) for dim in FN.SEGMENT_DIMS]
    sections += [_figures(SG.dropoff_matrix(segments), "matrix", "device"),
                 _figures(I.dashboard_readout(totals), "experiment", None, skip=("significant",)),
                 _figures(I.lift(totals).select("rel_lift_pct"), "experiment", None),
                 _figures(I.srm_check(totals).select("p_srm"), "experiment", None),
                 _figures(I.subgroup_effects(results), "country", "country")]
    return reduce(DataFrame.unionByName, sections)
