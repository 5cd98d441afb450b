"""Reading the landed tables of a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Only the
columns a job selects are read (Parquet column pruning) and filters on plain
columns are pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "runs", "responses", "requests", "tokens", "html_pages", "page_log",
    "registry", "code_labels", "bundle_files", "quote_docs", "trades",
    "questions", "documents", "sealed_responses", "sealed_tokens", "run_kinds",
)

# Columns that identify a landed row; rows equal on these are copies of one
# capture, so keeping any one copy is exact.
COPY_KEYS = {
    "responses": ("run_id", "seq"),
    "requests": ("run_id", "seq"),
    "tokens": ("run_id", "seq"),
    "html_pages": ("run_id", "seq"),
    "sealed_responses": ("run_id", "seq"),
    "sealed_tokens": ("run_id", "seq"),
    "page_log": ("run_id", "page"),
    "trades": ("trade_id",),
    "code_labels": ("dimension", "label"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def read_unique(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with landed copies collapsed to one row per capture key."""
    df = read_table(spark, data_dir, name)
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(list(keys)) if keys else df


def responses_of_kind(responses: DataFrame, kind: str, run_kinds: DataFrame) -> DataFrame:
    """Responses of runs of one kind (``list``, ``dossier``, ``security``, ``search``)."""
    return responses.join(run_kinds.filter(F.col("kind") == kind).select("run_id"), "run_id", "left_semi")
