"""Physical-plan properties that matter at scale."""

import re

import pytest

from funnelcast import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning)", text))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["funnel_metrics", "funnel_segments", "user_journey", "experiment_results",
                                  "experiment_readout", "cleaning_attrition", "cumulative_daily_readout",
                                  "quality_report", "subgroup_effects", "opportunity_sizing"])
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_step_scans_read_only_the_id(spark, sf001):
    text = plan(jobs.journey_flags(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", jobs.journey_flags(spark, sf001)._jdf.queryExecution()
                         .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schemas and all(s == "struct<user_id:bigint>" for s in schemas)
    assert exchanges(text) == 1


def test_cleaning_is_one_shuffle_with_pushed_arm_filter(spark, sf001):
    df = jobs.first_exposure(spark, sf001)
    text = plan(df)
    assert exchanges(text) == 1
    assert "Window" not in text
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(user_id)" in formatted
    assert "page" not in re.findall(r"ReadSchema: (struct<[^>]*>)", formatted)[0].replace("landing_page", "")


def test_readout_needs_one_shuffle_over_the_log(spark, sf001):
    text = plan(jobs.experiment_readout(spark, sf001))
    assert "Window" not in text and "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert exchanges(text) == 2  # per-user shuffle, then the single-row final aggregate


def test_results_join_reuses_user_partitioning(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.experiment_results(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert exchanges(text) == 2  # one per input table; the join adds none


@pytest.mark.parametrize("name", ["segment_values", "segment_metrics_long", "null_labels"])
def test_journeys_meet_profiles_once(spark, sf001, name):
    assert len(re.findall("FileScan parquet .*device", plan(getattr(jobs, name)(spark, sf001)))) == 1


def test_daily_readout_summarises_users_once(spark, sf001):
    scans = re.findall("FileScan parquet .*timestamp", plan(jobs.cumulative_daily_readout(spark, sf001)))
    assert len(scans) == 2  # users and logged days
