"""Helpers for jobs over text: durable cuts in the plan and sorted groups read as a stream."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It lies in the folder that ``spark.checkpoint.dir`` names. Only a local-mode session without
    that setting gets one of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder.

    Later steps read the files, so losing an executor costs no earlier work.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``."""
    return df.mapInArrow(lambda batches: (function(batch) for batch in batches), schema)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of equal ``key`` in batches sorted by it; a group may span batches."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        start = 0
        for i, value in enumerate(keys):
            if held and i == start and value != held_key:
                yield pa.Table.from_batches(held)
                held = []
            if i > start and value != keys[start]:
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held, start = [], i
        if keys:
            held.append(batch.slice(start))
            held_key = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def map_sorted_groups(df: DataFrame, key: str, function: Callable[[pa.Table], dict | None], schema: pa.Schema,
                      ddl: str) -> DataFrame:
    """Bring equal ``key`` values together and apply ``function`` to each group.

    ``function`` returns columns as a dict, or nothing. Groups must be bounded by the caller.
    """
    def stream(batches):
        pending: list[pa.RecordBatch] = []
        for group in runs(batches, key):
            if (columns := function(group)) is not None:
                pending.append(pa.RecordBatch.from_pydict(columns, schema=schema))
            if len(pending) >= 1000:
                yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
                pending = []
        if pending:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(stream, ddl)
