"""Jobs on the company master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import registry as G
from ..session import written
from .common import Landed
from .listing import ingest_company_list


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dated_sightings(ingest_company_list(spark, data_dir), Landed(spark, data_dir).table("code_labels"))


def refresh_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master brought up to date with all list runs, written as a new table."""
    return written(G.refresh_registry(Landed(spark, data_dir).table("registry"), _sightings(spark, data_dir)), "registry")


def build_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's values changed over the list runs, written as a table."""
    return written(G.build_company_history(_sightings(spark, data_dir)), "company_history")


def benchmark_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's standing in revenue and margin among its peers."""
    return G.benchmark_companies(Landed(spark, data_dir).table("registry"))
