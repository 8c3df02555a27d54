from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.functions import expressions as X


def test_display_helpers(spark):
    df = spark.createDataFrame([(0.1188, -0.16, 278000.4, True), (None, 0.08, None, None)],
                               "rate double, lift double, users double, flag boolean")
    got = [tuple(r) for r in df.select(
        X.percent_label("rate"), X.signed("lift", 2, " pp"), X.thousands("users"), X.yes_no("flag"),
        X.title_case(F.lit(" desktop"))).collect()]
    assert got == [("11.88%", "-0.16 pp", "278,000", "Yes", " Desktop"), (None, "+0.08 pp", None, "No", " Desktop")]


def test_report_labels_follow_the_readout(spark, sf001):
    r = jobs.experiment_readout(spark, sf001).collect()[0]
    labels = jobs.report_labels(spark, sf001).collect()[0]
    assert labels.verdict == r.verdict
    assert labels.significant_label == ("Yes" if r.significant else "No")
    assert labels.lift_label == f"{r.abs_lift_pp:+.2f} pp"
    assert labels.interval_label == f"[{r.ci_low_pp:+.2f} pp, {r.ci_high_pp:+.2f} pp]"
    assert labels.monthly_users_label == f"{r.monthly_users:,.0f}"
