"""Registry screens: keyword, facet and range filters, sorting and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import screen as S
from ..sources import sinks
from ..session import scratch_path
from .common import Landed


def resolve_codes(spark: SparkSession, data_dir: str, spec: S.ScreenSpec | None = None) -> DataFrame:
    d = Landed(spark, data_dir)
    spec = spec or S.default_screen()
    return S.resolve_codes(S.spec_labels(spark, spec), d.table("code_labels"))


def search_companies(spark: SparkSession, data_dir: str, keyword: str = "เทรดดิ้ง") -> DataFrame:
    return S.search_companies(Landed(spark, data_dir).table("registry"), keyword)


def filter_by_facets(spark: SparkSession, data_dir: str, spec: S.ScreenSpec | None = None) -> DataFrame:
    d = Landed(spark, data_dir)
    return S.filter_by_facets(d.table("registry"), d.table("code_labels"), spec or S.default_screen())


def filter_by_ranges(spark: SparkSession, data_dir: str, spec: S.ScreenSpec | None = None) -> DataFrame:
    return S.filter_by_ranges(Landed(spark, data_dir).table("registry"), spec or S.default_screen())


def screen_companies(spark: SparkSession, data_dir: str, spec: S.ScreenSpec | None = None,
                     export_path: str | None = None) -> DataFrame:
    """Answer a screen and write the packed CSV export of its result."""
    d = Landed(spark, data_dir)
    ranked = S.screen_companies(d.table("registry"), d.table("code_labels"), spec or S.default_screen())
    path = export_path or scratch_path(spark, "screen_companies")
    sinks.write_packed_csv(ranked.orderBy("rank"), path)
    return ranked


def screen_result_size(spark: SparkSession, data_dir: str, spec: S.ScreenSpec | None = None) -> DataFrame:
    d = Landed(spark, data_dir)
    return S.screen_result_size(d.table("registry"), d.table("code_labels"), spec or S.default_screen())


def sort_companies(spark: SparkSession, data_dir: str, sort_label: str = "ทุนจดทะเบียน") -> DataFrame:
    return S.sort_companies(Landed(spark, data_dir).table("registry"), sort_label)


def paginate_companies(spark: SparkSession, data_dir: str, sort_label: str = "ทุนจดทะเบียน",
                       pages: int = -1, cap: int = S.DEFAULT_PAGE_CAP, resume_from: int = 1) -> DataFrame:
    return S.paginate_companies(Landed(spark, data_dir).table("registry"), sort_label, pages, cap,
                                resume_from)


# Reference SQL (DuckDB dialect) for the capital sort: descending amounts with
# nulls last, the ID breaking ties.
SORT_BY_CAPITAL_SQL = """
select row_number() over (order by registered_capital_baht desc nulls last, juristic_id) as rank,
       juristic_id
from registry
"""

# Reference SQL for the default screen's size: active limited and public
# limited companies, capital 5 million to 100 billion baht, revenue at least
# 100 million and net profit at least 10 million.
DEFAULT_SCREEN_SIZE_SQL = """
with m as (
  select r.juristic_id from registry r
  where r.status_code in (select code from code_labels
                          where dimension = 'status' and label = 'ยังดำเนินกิจการอยู่')
    and r.juristic_type_code in (select code from code_labels where dimension = 'juristic_type'
                                 and label in ('บริษัทจำกัด', 'บริษัทมหาชนจำกัด'))
    and r.registered_capital_baht between 5000000 and 100000000000
    and r.total_revenue_baht >= 100000000
    and r.net_profit_baht >= 10000000)
select count(*) as matches, cast(ceil(count(*) / 10) as bigint) as total_pages from m
"""

# Reference SQL for the default screen itself, ranked by province then ID in
# code-point order with nulls first.
DEFAULT_SCREEN_SQL = """
select row_number() over (order by r.province nulls first, r.juristic_id nulls first) as rank,
       r.juristic_id, r.company_name, r.juristic_type, r.status, r.province, r.registered_capital_baht,
       r.total_revenue_baht, r.net_profit_baht, r.total_assets_baht, r.profile_url
from registry r
where r.status_code in (select code from code_labels where dimension = 'status' and label = 'ยังดำเนินกิจการอยู่')
  and r.juristic_type_code in (select code from code_labels where dimension = 'juristic_type'
                               and label in ('บริษัทจำกัด', 'บริษัทมหาชนจำกัด'))
  and r.registered_capital_baht between 5000000 and 100000000000
  and r.total_revenue_baht >= 100000000
  and r.net_profit_baht >= 10000000
"""

# Reference SQL for the default keyword search.
SEARCH_TRADING_SQL = """
select juristic_id, company_name from registry
where contains(company_name, 'เทรดดิ้ง') or juristic_id = 'เทรดดิ้ง' or business_type_code = 'เทรดดิ้ง'
"""

# Reference SQL for the default screen's amount ranges alone.
DEFAULT_RANGES_SQL = """
select juristic_id from registry
where registered_capital_baht between 5000000 and 100000000000
  and total_revenue_baht >= 100000000 and net_profit_baht >= 10000000
"""

# Reference SQL for the default screen's label facets alone.
DEFAULT_FACETS_SQL = """
select juristic_id from registry
where status_code in (select code from code_labels where dimension = 'status' and label = 'ยังดำเนินกิจการอยู่')
  and juristic_type_code in (select code from code_labels where dimension = 'juristic_type'
                             and label in ('บริษัทจำกัด', 'บริษัทมหาชนจำกัด'))
"""

# Reference SQL for resolving the default screen's labels to codes.
RESOLVE_DEFAULT_CODES_SQL = """
with l(dimension, label) as (values ('status', 'ยังดำเนินกิจการอยู่'), ('juristic_type', 'บริษัทจำกัด'),
                                    ('juristic_type', 'บริษัทมหาชนจำกัด'))
select l.dimension, l.label,
       case when c.code is not null then c.code when l.dimension = 'province' then null else l.label end as code,
       c.code is null and l.dimension = 'province' as error
from l left join (select distinct dimension, label, code from code_labels) c using (dimension, label)
"""

# Reference SQL for the default page request: capital sort, all pages up to
# the default cap of 200.
PAGINATE_DEFAULT_SQL = """
select * from (
  select cast(ceil(rank / 10) as int) as page, rank, juristic_id from (""" + SORT_BY_CAPITAL_SQL + """))
where page <= 200
"""
