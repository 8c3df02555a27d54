"""Declarative data-quality checks that return failure counts.

Three kinds of check are declared per relation and column:

* ``not_null``        - rows where the column is NULL
* ``unique``          - distinct non-NULL values that occur in more than one row
* ``accepted_values`` - distinct non-NULL values outside an allowed list (exact match)

The report reads each relation once for its not-null and unique checks: one
``groupBy`` on the unique column counts rows and NULLs per value, and the not-null
failures are sums over those groups. Each accepted-value check is one distinct over its
column. The report is one union, so every check is reported even when others fail.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP_RELATIONS = ("stg_funnel_home", "stg_funnel_search", "stg_funnel_payment", "stg_funnel_confirmation")

NOT_NULL = {
    **{rel: ("user_id",) for rel in STEP_RELATIONS},
    "stg_users": ("user_id", "device", "gender"),
    "stg_experiment": ("user_id", "experiment_group", "converted"),
    "stg_countries": ("user_id", "country"),
    "int_user_journey": ("user_id", "visited_home", "visited_search", "visited_payment", "completed_purchase"),
    "int_experiment": ("user_id", "experiment_group", "converted"),
    "mart_funnel_metrics": ("step", "step_order", "users"),
    "mart_funnel_segments": ("device", "gender", "home_users"),
    "mart_experiment_results": ("user_id", "experiment_group", "converted"),
}

UNIQUE = {
    **{rel: ("user_id",) for rel in STEP_RELATIONS},
    "stg_users": ("user_id",),
    "stg_countries": ("user_id",),
    "int_user_journey": ("user_id",),
    "int_experiment": ("user_id",),
    "mart_experiment_results": ("user_id",),
    "mart_funnel_metrics": ("step",),
}

# Allowed values per (relation, column).
ACCEPTED_VALUES = {
    ("stg_users", "device"): ("mobile", "desktop"),
    ("stg_experiment", "experiment_group"): ("control", "treatment"),
    ("stg_countries", "country"): ("US", "UK", "CA"),
    ("mart_experiment_results", "experiment_group"): ("control", "treatment"),
}

# Which relations each mart is built from; their failures block the mart's write.
MART_UPSTREAM = {
    "mart_funnel_metrics": STEP_RELATIONS + ("stg_users", "int_user_journey"),
    "mart_funnel_segments": STEP_RELATIONS + ("stg_users", "int_user_journey"),
    "mart_experiment_results": ("stg_experiment", "stg_countries", "int_experiment"),
}

REPORT_SCHEMA = "relation string, column_name string, failures bigint"


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _per_relation(rel: str, df: DataFrame, checks: Sequence[tuple[str, str, object]]) -> DataFrame:
    """One aggregate for all ``(check, column, failure count expression)`` of a relation."""
    agg = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                              F.col(f"c{i}").alias("failures"))
                     for i, (check, column, _) in enumerate(checks)])
    return agg.select(F.lit(rel).alias("relation"), F.inline(rows))


def check_not_null(relations: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]] = NOT_NULL) -> DataFrame:
    parts = [_per_relation(rel, relations[rel], [("not_null", c, F.count_if(F.col(c).isNull())) for c in cols])
             for rel, cols in rules.items() if rel in relations]
    return _stack(parts).select("relation", "column_name", "failures")


def check_unique(relations: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]] = UNIQUE) -> DataFrame:
    parts = []
    for rel, cols in rules.items():
        if rel not in relations:
            continue
        for c in cols:
            repeated = (relations[rel].where(F.col(c).isNotNull()).groupBy(c)
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
            parts.append(repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(F.lit(rel).alias("relation"), F.lit(c).alias("column_name"), "failures"))
    return _stack(parts)


def check_accepted_values(relations: Mapping[str, DataFrame],
                          rules: Mapping[tuple[str, str], Sequence[str]] = ACCEPTED_VALUES) -> DataFrame:
    parts = []
    for (rel, c), allowed in rules.items():
        if rel not in relations:
            continue
        outside = relations[rel].where(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)))
        parts.append(outside.select(c).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                     .select(F.lit(rel).alias("relation"), F.lit(c).alias("column_name"), "failures"))
    return _stack(parts)


def _fused_checks(rel: str, df: DataFrame, not_null: Sequence[str], unique: Sequence[str]) -> list[DataFrame]:
    """Not-null and unique checks of one relation in one grouped pass per unique column."""
    if not unique:
        return [_per_relation(rel, df, [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null])]
    key = unique[0]
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                 *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(not_null)])
    checks = [("not_null", c, F.coalesce(F.sum(f"_null{i}"), F.lit(0))) for i, c in enumerate(not_null)]
    checks.append(("unique", key, F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1))))
    parts = [_per_relation(rel, groups, checks)]
    if len(unique) > 1:
        parts.append(check_unique({rel: df}, {rel: unique[1:]}).withColumn("check", F.lit("unique")))
    return parts


def quality_report(relations: Mapping[str, DataFrame], not_null: Mapping[str, Sequence[str]] = NOT_NULL,
                   unique: Mapping[str, Sequence[str]] = UNIQUE,
                   accepted: Mapping[tuple[str, str], Sequence[str]] = ACCEPTED_VALUES) -> DataFrame:
    """Every declared check on the given relations with its failures and ``passed = failures == 0``."""
    parts = []
    for rel, df in relations.items():
        if rel in not_null or rel in unique:
            parts += _fused_checks(rel, df, not_null.get(rel, ()), unique.get(rel, ()))
    rules = {k: v for k, v in accepted.items() if k[0] in relations}
    if rules:
        parts.append(check_accepted_values(relations, rules).withColumn("check", F.lit("accepted_values")))
    return _stack(parts).select("relation", "column_name", "check", F.col("failures").cast("bigint").alias("failures"),
                                (F.col("failures") == 0).alias("passed"))


def declared_checks(relations: Sequence[str] | None = None) -> list[tuple[str, str, str]]:
    """The declared ``(relation, column, check)`` triples, optionally for some relations only."""
    out = [(r, c, "not_null") for r, cols in NOT_NULL.items() for c in cols]
    out += [(r, c, "unique") for r, cols in UNIQUE.items() for c in cols]
    out += [(r, c, "accepted_values") for (r, c) in ACCEPTED_VALUES]
    return [t for t in out if relations is None or t[0] in relations]
