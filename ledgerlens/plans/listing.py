"""Jobs over list runs: from landed responses and UI pages to companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import listing as L
from ..operators import pages as P
from ..operators import envelopes as E
from ..operators import responses as R
from ..session import scratch_path, written
from ..sources import sinks
from .common import Landed


def api_rows(d: Landed, base_url=None) -> DataFrame:
    """Lineage-stamped API sightings of the list runs' 200-status bodies, as they landed."""
    return L.api_sightings(d.responses_of("list"), base_url)


def ui_rows(d: Landed) -> DataFrame:
    """Lineage-stamped sightings of the saved UI result pages."""
    return L.ui_sightings(P.extract_html_companies(d.html_pages))


def parsed_api_rows(d: Landed) -> DataFrame:
    """API sightings, each counted once, written once for jobs that read them several times."""
    return written(L.without_copies(api_rows(d)), "parsed_sightings")


def sightings(d: Landed) -> DataFrame:
    """Sightings of all sources; rows of responses that landed twice are there twice."""
    return L.union_sources(api_rows(d), ui_rows(d), d.runs)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.classify_responses(Landed(spark, data_dir).responses)


def explode_list_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.explode_list_payloads(Landed(spark, data_dir).responses_of("list"))


def normalize_companies(spark: SparkSession, data_dir: str, base_url: str | None = None) -> DataFrame:
    return L.normalize_companies(Landed(spark, data_dir).responses_of("list"), base_url)


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_amounts(Landed(spark, data_dir).responses_of("list"))


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    return L.stamp_lineage(L.without_copies(api_rows(d)), ui_rows(d))


def extract_html_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    out = P.extract_html_companies(Landed(spark, data_dir).html_pages)
    return out.select("run_id", "seq", "page", "kind", "pos", "juristic_id", "company_name",
                      "province", "registered_capital_baht", "total_revenue_baht")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    out = L.union_sources(L.without_copies(api_rows(d)), ui_rows(d), d.runs)
    return out.select("run_id", "source_rank", "seq", "pos", "juristic_id", "company_name",
                      "profile_url", "data_from_page")


def dedup_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    out = L.dedup_companies(sightings(Landed(spark, data_dir)))
    return out.select("run_id", "key", "source_rank", "seq", "pos", "juristic_id",
                      "company_name", "data_from_page")


def choose_page_source(spark: SparkSession, data_dir: str, allow_ui: bool = True,
                       force_ui: bool = False) -> DataFrame:
    d = Landed(spark, data_dir)
    return L.choose_page_source(parsed_api_rows(d), ui_rows(d), allow_ui, force_ui)


def order_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    columns = ["run_id", "key", "province", "juristic_id", "source_rank", "seq", "pos"]
    companies = written(L.dedup_companies(sightings(d)).select(*columns), "companies_to_order")
    return L.order_for_export(companies, d.runs).select("run_id", "key", "export_rank")


def resolve_page_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resolve_page_numbers(Landed(spark, data_dir).html_pages)


def total_page_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    return P.total_page_hints(d.responses, d.html_pages, d.list_runs)


def rank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rank_keys(Landed(spark, data_dir).table("tokens"))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    return E.decode_envelopes(d.responses, E.rank_keys(d.table("tokens")))


INGEST_COLUMNS = ("run_id",) + L.PACKED_COLUMNS


def ingest_company_list(spark: SparkSession, data_dir: str, base_url: str | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Each list run's landed API responses and UI pages to its deduplicated companies.

    Envelopes are opened where a run's keys open them; blocked, empty and
    unopened bodies hold no records. The result is written once as a Parquet
    table, then as packed CSV and JSON lines partitioned by run, and the
    table is read back, so later use does not recompute the ingest.
    """
    d = Landed(spark, data_dir)
    kept = d.list_runs.filter(F.col("responses_kept")).select("run_id")
    responses = E.open_bodies(d.responses.join(kept, "run_id", "left_semi"), E.rank_keys(d.table("tokens")))
    api = L.api_sightings(responses, base_url)
    ui = L.ui_sightings(P.extract_html_companies(d.html_pages.join(kept, "run_id", "left_semi")))
    companies = L.dedup_companies(L.union_sources(api, ui, d.runs, passive_lineage=True)).select(*INGEST_COLUMNS)
    out = output_dir or scratch_path(spark, "ingest_company_list")
    companies.write.mode("overwrite").parquet(f"{out}/companies")
    table = spark.read.parquet(f"{out}/companies")
    sinks.write_packed_csv(table, f"{out}/csv", partition_by=["run_id"])
    sinks.write_json_documents(table, f"{out}/json", partition_by=["run_id"])
    return table


# Reference SQL (DuckDB dialect) for the body classes; snippets are counted in
# characters.
CLASSIFY_RESPONSES_SQL = """
with r as (select distinct run_id, seq, body from responses),
k as (select run_id, seq, body,
             case when body is null or regexp_replace(body, '^\\s+|\\s+$', '', 'g') = '' then 'empty'
                  when not coalesce(json_valid(body), false)
                       and (contains(lower(body), 'incapsula incident id')
                            or contains(lower(body), '_incapsula_resource')) then 'blocked'
                  when coalesce(json_valid(body), false) then 'json'
                  else 'text' end as kind
      from r)
select run_id, seq, kind,
       case when kind = 'blocked' then substr(body, 1, 500) when kind = 'text' then substr(body, 1, 2000) end
         as snippet
from k
"""

# Reference SQL for the page each UI capture shows: the first of the row-index,
# active-marker, input-box and pager signals, and whether they disagree.
RESOLVE_PAGE_NUMBERS_SQL = r"""
with p as (select distinct run_id, seq, first_row_index, active_page, input_page, pager_text from html_pages),
c as (select run_id, seq,
             replace(regexp_replace(first_row_index, '^\s+|\s+$', '', 'g'), ',', '') as f,
             replace(regexp_replace(active_page, '^\s+|\s+$', '', 'g'), ',', '') as a,
             replace(regexp_replace(input_page, '^\s+|\s+$', '', 'g'), ',', '') as i,
             replace(regexp_extract(coalesce(pager_text, ''), '^\D*?([0-9][0-9,]*)\s*/', 1), ',', '') as g
      from p),
v as (select run_id, seq,
             case when regexp_matches(f, '^[+-]?[0-9]+$') and try_cast(f as int) >= 1
                  then (try_cast(f as int) - 1) // 10 + 1 end as from_index,
             case when regexp_matches(a, '^[+-]?[0-9]+$') and try_cast(a as int) >= 1 then try_cast(a as int) end as active,
             case when regexp_matches(i, '^[+-]?[0-9]+$') and try_cast(i as int) >= 1 then try_cast(i as int) end as inp,
             case when regexp_matches(g, '^[+-]?[0-9]+$') and try_cast(g as int) >= 1 then try_cast(g as int) end as pager
      from c)
select run_id, seq, coalesce(from_index, active, inp, pager) as resolved_page,
       len(list_distinct([from_index, active, inp, pager])) > 1 as has_disagreement
from v
"""
