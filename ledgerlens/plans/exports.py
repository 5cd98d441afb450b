"""Exports and data checks: packed CSV, JSON lines and stored reports (each
written and read back), the calendar view, and checks of list-run exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar as C
from ..operators import checks as K
from ..operators import dossier as D
from ..operators import listing as L
from ..operators import market as M
from ..operators import pages as P
from ..operators import responses as R
from ..session import scratch_path
from ..sources import sinks
from .common import Landed
from .listing import sightings


def write_packed_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The registry written as packed CSV and read back (the rows returned are the file's)."""
    out = path or scratch_path(spark, "write_packed_csv")
    sinks.write_packed_csv(Landed(spark, data_dir).table("registry"), out)
    back = sinks.read_packed_csv(spark, out)
    return back.select("juristic_id", "company_name", "province", "registered_capital_baht", "profile_url")


def write_json_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The registry written as JSON lines and read back with the same schema."""
    reg = Landed(spark, data_dir).table("registry")
    out = path or scratch_path(spark, "write_json_documents")
    sinks.write_json_documents(reg, out)
    back = sinks.read_json_documents(spark, out, reg.schema)
    return back.select("juristic_id", "company_name", "total_revenue_baht")


def write_reports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One stored report per registry company (name, a line break, province), read back."""
    reg = Landed(spark, data_dir).table("registry")
    reports = reg.select(F.col("juristic_id").alias("key"),
                         F.concat_ws("\n", "company_name", "province").alias("report"))
    out = path or scratch_path(spark, "write_reports")
    sinks.write_reports(reports, out)
    return sinks.read_reports(spark, out)


def normalize_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    dossier = d.responses_of("dossier")
    filings = D.filing_history(R.route_responses(dossier), keep_raw=True)
    docs = M.parse_documents(d.table("quote_docs")).filter(F.col("_v").isNotNull()).select(
        "doc_id", F.try_variant_get("_v", "$.retrieved_at", "string").alias("retrieved_at_text"))
    return C.normalize_calendar(filings, docs, M.unnest_candles(d.table("quote_docs")))


def verify_export_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    exported = L.dedup_companies(sightings(d))
    filters = K.run_filters(d.table("requests").join(d.list_runs.select("run_id"), "run_id", "left_semi"))
    return K.verify_export_filter(exported, filters, d.table("registry"))


def compare_ui_api_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    api = L.without_copies(L.api_sightings(d.responses_of("list"))).filter(F.col("source_rank") == L.RANK_REPLAY)
    ui = L.ui_sightings(P.extract_html_companies(d.html_pages)).filter(F.col("source_rank") == L.RANK_UI_TABLE)
    return K.compare_ui_api_rows(api, ui)


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: registry companies reached by list runs and by dossier runs."""
    d = Landed(spark, data_dir)
    listed = L.dedup_companies(sightings(d)).select("juristic_id")
    dossier = d.responses_of("dossier").select(F.col("entity_id").alias("juristic_id"))
    return K.collection_coverage(d.table("registry"), listed, dossier)


# Reference SQL (DuckDB dialect) for the coverage counts of dossier runs.
DOSSIER_COVERAGE_SQL = """
with dz as (select distinct trim(entity_id) as juristic_id from responses where starts_with(run_id, 'run-dossier-'))
select province, count(*) as companies, count(dz.juristic_id) as with_dossier
from registry r left join dz using (juristic_id) group by province
"""
