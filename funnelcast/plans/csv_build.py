"""Full build from raw CSV files that sets bad rows aside instead of skipping marts.

Each staging relation is stored once with the declared checks that every row breaks. Rows that
break none go on to the marts; the others lie in ``quarantine_<relation>`` with the names of
their broken checks, for someone to look into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import assignment as A
from funnelcast.operators import quality as Q
from funnelcast.plans.builds import MARTS, experiment_relation, funnel_marts, journey_relation, staging_relations
from funnelcast.sources.csv import read_csv_table
from funnelcast.sources.marts import read_stored, write_and_reload, write_table
from funnelcast.sources.tables import RAW_TABLES


def checked_rows(relation: str, staged: DataFrame) -> DataFrame:
    """The distinct rows of a staging relation with ``copies`` and ``broken_checks``.

    First come NULLs in columns declared not null and values off a declared list. Where a column
    is declared unique, all of the remaining rows that share a value break that check.
    """
    distinct = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("copies"))
    broken = [F.when(F.col(c).isNull(), F.lit(f"not_null {c}")) for c in Q.NOT_NULL.get(relation, ())]
    broken += [F.when(~F.col(c).isin(list(allowed)), F.lit(f"accepted_values {c}"))
               for (name, c), allowed in Q.ACCEPTED_VALUES.items() if name == relation]
    rows = distinct.withColumn("broken_checks", F.array_compact(F.array(*broken)))
    for c in Q.UNIQUE.get(relation, ()):
        if staged.columns == [c]:  # distinct rows are unique already
            continue
        sound = F.size("broken_checks") == 0
        shared = rows.where(sound).groupBy(c).agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1")
        rows = (rows.join(shared, c, "left")
                .withColumn("broken_checks", F.when(sound & F.col("sharing").isNotNull(), F.array(F.lit(f"unique {c}")))
                            .otherwise(F.col("broken_checks"))).drop("sharing"))
    return rows.select(*staged.columns, "copies", "broken_checks")


def csv_warehouse_build(spark: SparkSession, raw_root: str, warehouse: str) -> DataFrame:
    """Build the three marts from the CSV files under ``raw_root``, one folder per raw table.

    A wrong header or a value that doesn't parse fails the build. So does a declared check that
    still fails on the kept rows; its report is stored as ``quality_report``. Marts are replaced
    only after that, so a failed build leaves the earlier ones as they were.

    Returns ``relation, rows_read, repeats, quarantined, rows_written`` for the seven staging
    relations and the three marts; the middle three are NULL for marts.
    """
    kept, counts = {}, []
    for name, staged in staging_relations({t: read_csv_table(spark, raw_root, t) for t in RAW_TABLES}).items():
        rows = write_and_reload(spark, checked_rows(name, staged), warehouse, f"checked_{name}")
        sound = F.size("broken_checks") == 0
        write_table(rows.where(~sound), warehouse, f"quarantine_{name}")
        kept[name] = rows.where(sound).select(*staged.columns)
        counts.append(rows.agg(
            F.lit(name).alias("relation"), F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeats"),
            F.count_if(~sound).alias("quarantined"), F.count_if(sound).alias("rows_written")))

    kept["int_user_journey"] = write_and_reload(spark, journey_relation(kept), warehouse, "int_user_journey")
    kept["int_experiment"] = write_and_reload(spark, experiment_relation(kept), warehouse, "int_experiment")
    kept |= funnel_marts(kept["int_user_journey"])
    kept["mart_experiment_results"] = A.experiment_results(kept["int_experiment"])
    report = write_and_reload(spark, Q.quality_report(kept), warehouse, "quality_report")
    if failed := report.where(~F.col("passed")).collect():
        raise ValueError(f"checks fail on the kept rows: {[(r.relation, r.column_name, r.check) for r in failed]}")

    for mart in MARTS:
        write_table(kept[mart], warehouse, mart)
        none = F.lit(None).cast("bigint")
        counts.append(read_stored(spark, warehouse, mart).agg(
            F.lit(mart).alias("relation"), none.alias("rows_read"), none.alias("repeats"), none.alias("quarantined"),
            F.count(F.lit(1)).alias("rows_written")))
    return reduce(DataFrame.unionByName, counts)
