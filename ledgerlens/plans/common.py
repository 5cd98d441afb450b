"""Shared loading for the end-to-end jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.responses import unique_responses
from ..session import apply_defaults
from ..sources.tables import read_table, read_unique, responses_of_kind


class Landed:
    """Lazy accessors for the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def unique(self, name: str) -> DataFrame:
        return read_unique(self.spark, self.data_dir, name)

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("runs")

    @cached_property
    def run_kinds(self) -> DataFrame:
        return self.table("run_kinds")

    @cached_property
    def list_runs(self) -> DataFrame:
        return self.runs.filter(F.col("kind") == "list")

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("responses")

    def responses_of(self, kind: str) -> DataFrame:
        return responses_of_kind(self.responses, kind, self.run_kinds)

    def unique_responses_of(self, kind: str) -> DataFrame:
        """Responses of one run kind with landed copies collapsed."""
        return unique_responses(self.responses_of(kind))

    @cached_property
    def html_pages(self) -> DataFrame:
        return self.unique("html_pages")
