"""Declared schemas of the raw inputs and a reader that enforces them.

The funnel study has four step tables (one row per visitor who reached the page) and
a profile table; the experiment has an exposure log and a country lookup. Page captures and
the history of a block list stand apart. Ids are 64-bit. Reading with a declared schema lets Parquet prune columns and push filters
into the scan, and fails loudly when a file's types drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The four funnel steps in order: short step tag, raw table, journey flag, report label.
STEPS = (
    ("home", "home_page_visits", "visited_home", "Home Page"),
    ("search", "search_page_visits", "visited_search", "Search Page"),
    ("payment", "payment_page_visits", "visited_payment", "Payment Page"),
    ("confirmation", "confirmation_page_visits", "completed_purchase", "Confirmation Page"),
)
STEP_NAMES = tuple(s[0] for s in STEPS)
STEP_TABLES = tuple(s[1] for s in STEPS)
STEP_FLAGS = tuple(s[2] for s in STEPS)
STEP_LABELS = tuple(s[3] for s in STEPS)

SCHEMAS = {
    "home_page_visits": "user_id BIGINT, page STRING",
    "search_page_visits": "user_id BIGINT, page STRING",
    "payment_page_visits": "user_id BIGINT, page STRING",
    "confirmation_page_visits": "user_id BIGINT, page STRING",
    "user_profiles": "user_id BIGINT, date DATE, device STRING, sex STRING",
    "ab_exposures": ("user_id BIGINT, timestamp TIMESTAMP_NTZ, `group` STRING, "
                     "landing_page STRING, converted INT"),
    "user_countries": "user_id BIGINT, country STRING",
    "page_captures": "capture_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ",
    "url_list_entries": "name STRING, action STRING, listed_at TIMESTAMP_NTZ",
}

FUNNEL_TABLES = STEP_TABLES + ("user_profiles",)
EXPERIMENT_TABLES = ("ab_exposures", "user_countries")
RAW_TABLES = FUNNEL_TABLES + EXPERIMENT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root``; a missing column or one of another type is an error."""
    path, declared = table_path(root, name), T.StructType.fromDDL(SCHEMAS[name])
    table = spark.read.parquet(path)
    if missing := set(declared.names) - set(table.columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    if wrong := [c.name for c in declared if table.schema[c.name].dataType != c.dataType]:
        raise TypeError(f"{path} has columns of other types than declared: {wrong}")
    return table.select(*[f"`{c}`" for c in declared.names])


def read_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def step_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four step tables keyed by step tag (home, search, payment, confirmation)."""
    return {step: read_table(spark, root, table) for step, table, _, _ in STEPS}
