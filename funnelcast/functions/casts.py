"""Strict casts of text fields: a value that does not parse is an error, not a NULL.

``try_cast`` parses; a non-NULL input that yields NULL raises through ``raise_error``.
The check is independent of the session's ANSI setting and stays a built-in
expression, so it runs inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strict_cast(c: str, to: str) -> Column:
    raw = F.col(c)
    parsed = raw.try_cast(to)
    bad = raw.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"cannot cast {c} to {to}: "), raw.cast("string"))
    return F.when(bad, F.raise_error(message).cast(to)).otherwise(parsed).alias(c)


def strict_casts(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns strictly; other columns pass through."""
    return df.select(*[strict_cast(c, types[c]) if c in types else F.col(c) for c in df.columns])


# Declared types of the text fields that staging casts.
EXPOSURE_TYPES = {"user_id": "bigint", "timestamp": "timestamp_ntz", "converted": "int"}
PROFILE_TYPES = {"user_id": "bigint", "date": "date"}


def cast_summary(typed: DataFrame, table: str, types: Mapping[str, str]) -> DataFrame:
    """Per cast column: how many values parsed and how many were NULL to begin with."""
    cols = list(types)
    agg = typed.agg(*[F.count(c).alias(f"v_{c}") for c in cols], *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("target_type"),
                              F.col(f"v_{c}").cast("bigint").alias("parsed_values"),
                              F.col(f"n_{c}").cast("bigint").alias("null_values")) for c in cols])
    return agg.select(F.lit(table).alias("table_name"), F.inline(rows))
