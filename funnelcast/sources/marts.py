"""Stored tables: marts and intermediate relations as complete Parquet versions, and batches.

Every write makes a new version folder, and a table's content is its newest version that was
written to the end. A failed write therefore leaves the earlier content in place, and results
that were read from an earlier version stay readable after a rebuild. Versions that nobody
reads any more can be deleted at any time. Reading a table back after writing it also cuts
the lineage, so later steps start from durable files.

What arrives batch by batch is appended to one Parquet table, partitioned by batch.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"v(\d{8})-\w+")


def table_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _versions(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Version folders in the order of writing, each with whether it is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return []
    names = sorted(filter(_VERSION.fullmatch, (s.getPath().getName() for s in store.listStatus(path))))
    return [(name, store.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS"))) for name in names]


def write_table(df: DataFrame, warehouse: str, name: str) -> str:
    """Replace table ``name`` under ``warehouse`` with ``df``; returns the new version's folder."""
    folder = table_dir(warehouse, name)
    versions = _versions(df.sparkSession, folder)
    number = int(_VERSION.fullmatch(versions[-1][0])[1]) + 1 if versions else 1
    path = f"{folder}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read the newest complete version of a stored table."""
    folder = table_dir(warehouse, name)
    complete = [version for version, done in _versions(spark, folder) if done]
    if not complete:
        raise FileNotFoundError(f"no complete version of {name} in {folder}")
    return spark.read.parquet(f"{folder}/{complete[-1]}")


def write_and_reload(spark: SparkSession, df: DataFrame, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(write_table(df, warehouse, name))


def append_batch(df: DataFrame, warehouse: str, name: str, batch: int) -> None:
    """Add ``df`` to the table ``name`` as part of ``batch``.

    A batch that is added again, say after a stop, lies there twice, so readers have to reduce
    the rows in a way that repeats don't change.
    """
    df.withColumn("batch", F.lit(batch).cast("bigint")).write.partitionBy("batch").mode("append").parquet(table_dir(warehouse, name))


def read_batches(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """All rows added to the table ``name``, with their ``batch``."""
    return spark.read.parquet(table_dir(warehouse, name))
