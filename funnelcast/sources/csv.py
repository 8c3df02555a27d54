"""Raw tables as headed CSV text under a configurable root (one folder per table).

The files follow the usual rules of CSV: a field in double quotes may hold commas, line breaks
and doubled quotes. An empty field is NULL and a quoted empty field is an empty text; all other
texts are taken as they are, with their case and white space.

Columns are matched by header name, in whatever order the files have them; all files of a
folder must share one order. With ``enforceSchema`` off, Spark compares each file's header
with the expected names and fails on a mismatch, and ``FAILFAST`` turns any value that does
not parse as its type into a job failure instead of a NULL. Every value is checked whatever a
query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcast.sources.tables import SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# What an empty field is read as. It has to differ from every text, so it holds characters that
# text files don't.
_NULL = "\x00\x00"


def csv_options(timestamp_format: str = TIMESTAMP_FORMAT) -> dict[str, str]:
    """Options that reading and writing share."""
    return {
        "header": "true",
        "escape": '"',
        "timestampNTZFormat": timestamp_format,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_csv_table(spark: SparkSession, raw_root: str, name: str, folder: str | None = None,
                   timestamp_format: str = TIMESTAMP_FORMAT, line_breaks: bool = True) -> DataFrame:
    """Read every CSV file under ``raw_root/folder`` (default: the table name) with ``name``'s declared schema.

    Since a text may hold line breaks, each file is read by one task. Where none does,
    ``line_breaks=False`` lets Spark split large files.
    """
    path = f"{raw_root.rstrip('/')}/{folder or name}"
    declared = T.StructType.fromDDL(SCHEMAS[name])
    header = spark.read.option("header", "true").csv(path).columns
    if sorted(header) != sorted(declared.names):
        raise ValueError(f"{path} has columns {header}, expected {declared.names}")
    ordered = T.StructType([declared[column] for column in header])
    rows = (spark.read.schema(ordered).options(**csv_options(timestamp_format))
            .options(enforceSchema="false", mode="FAILFAST", nullValue=_NULL, multiLine=str(line_breaks).lower()).csv(path))
    columns = [F.col(f"`{column}`") for column in declared.names]
    # Always true, but it needs every value, so that a bad one fails a query that selects no column.
    return rows.select(*columns).where(F.pmod(F.xxhash64(*columns), F.lit(2)) < 2)


def read_exposures_csv(spark: SparkSession, raw_root: str, folder: str = "ab_exposures",
                       timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """The exposure log from CSV: user_id bigint, timestamp without zone, group, landing_page, converted int."""
    return read_csv_table(spark, raw_root, "ab_exposures", folder, timestamp_format)


def write_csv(df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT, compression: str = "none") -> None:
    """Write ``df`` as headed CSV files that ``read_csv_table`` reads back unchanged.

    ``compression`` is one of Spark's codecs, such as ``gzip``; reading tells it from the file names.
    """
    df.write.mode("overwrite").options(**csv_options(timestamp_format)).csv(path, compression=compression)
