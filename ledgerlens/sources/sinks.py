"""Writers: packed CSV, JSON lines and per-entity reports, each with a reader.

All writers are distributed (one file per task); nothing is funnelled
through the driver or a single task unless a caller asks for one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.listing import PACKED_COLUMNS

BOM = "﻿"

# Reading back the packed CSV: every column as text, so IDs keep leading zeros.
PACKED_READ_SCHEMA = T.StructType(
    [T.StructField(BOM + PACKED_COLUMNS[0], T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PACKED_COLUMNS[1:]])

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def packed_frame(companies: DataFrame, keep=()) -> DataFrame:
    """The 16 packed columns in order; extra columns dropped, missing ones null.
    Columns named in ``keep`` (such as a partition column) are kept after them."""
    have = set(companies.columns)
    cols = []
    for i, c in enumerate(PACKED_COLUMNS):
        value = F.col(c) if c in have else F.lit(None)
        name = BOM + c if i == 0 else c
        cols.append(value.cast("string").alias(name))
    return companies.select(*cols, *keep)


def gathered(df: DataFrame, partition_by) -> DataFrame:
    """Rows of one folder side by side, so that a folder gets one file, or a few if it is large.

    Otherwise every task would write a file into every folder."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_packed_csv(companies: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite",
                     partition_by=(), keep_order: bool = False) -> str:
    """Write the packed CSV: a U+FEFF byte-order mark before the header, UTF-8,
    CRLF lines, doubled quotes, nulls as empty fields. ``partition_by`` writes
    one folder per value (such as one per run). ``keep_order`` is for rows
    already sorted by folder. Returns the path."""
    df = packed_frame(companies if keep_order else gathered(companies, partition_by), keep=list(partition_by))
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_packed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read packed CSV files back as text columns (the byte-order mark is dropped)."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("lineSep",)}
    df = spark.read.options(**opts).option("multiLine", "true").schema(PACKED_READ_SCHEMA).csv(path)
    return df.withColumnRenamed(BOM + PACKED_COLUMNS[0], PACKED_COLUMNS[0])


def write_json_documents(df: DataFrame, path: str, mode: str = "overwrite", partition_by=()) -> str:
    """JSON lines, one object per row, every column present (nulls written as null),
    non-ASCII text as UTF-8 characters, decimals as exact numbers."""
    writer = gathered(df, partition_by).write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


class DuplicateReportKeyError(ValueError):
    """Two reports share one key."""


def write_reports(reports: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Store one UTF-8 text report per key as a (key, report) Parquet table.

    Lookups by key use Parquet predicate pushdown. Repeated keys are an error.
    """
    dup = reports.groupBy("key").count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateReportKeyError(f"report key repeated: {dup[0]['key']!r}")
    reports.select(F.col("key").cast("string"), F.col("report").cast("string")) \
        .write.mode(mode).parquet(path)
    return path


def read_reports(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.filter(F.col("key") == key) if key is not None else df
