"""Dossier jobs: from dossier-run responses to bundles, profiles, statements and reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bundles as B
from ..operators import dossier as D
from ..operators import responses as R
from ..operators.screen import top_revenue_ids
from .common import Landed


class Dossiers(Landed):
    """The dossier layer of one data folder, built lazily and shared by the jobs."""

    @cached_property
    def dossier_responses(self) -> DataFrame:
        return self.responses_of("dossier")

    @cached_property
    def routed(self) -> DataFrame:
        return R.route_responses(self.dossier_responses)

    @cached_property
    def bundles(self) -> DataFrame:
        return D.assemble_company_bundles(self.routed)

    @cached_property
    def profiles(self) -> DataFrame:
        return D.profile_snapshots(self.bundles)

    @cached_property
    def statements(self) -> DataFrame:
        return D.yearly_financials(self.routed)

    @cached_property
    def filings(self) -> DataFrame:
        return D.filing_history(self.routed)

    @cached_property
    def compact(self) -> DataFrame:
        return D.compact_companies(self.bundles, self.profiles, self.statements, self.filings)

    @cached_property
    def years(self) -> DataFrame:
        return D.company_years(self.statements, self.bundles)


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dossiers(spark, data_dir).routed.select(
        "run_id", "seq", "section", "section_key", "jp_type", "jp_no")


def assemble_company_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dossiers(spark, data_dir).bundles.drop("entity_id")


def capture_status(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dossiers(spark, data_dir)
    return D.capture_status(d.bundles, d.dossier_responses)


def profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dossiers(spark, data_dir).profiles


def yearly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dossiers(spark, data_dir).statements.drop(*D.EXTRA_RATIOS)


def filing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dossiers(spark, data_dir).filings


def latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.latest_filing(Dossiers(spark, data_dir).filings)


def latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.latest_statement(Dossiers(spark, data_dir).statements).drop(*D.RATIOS)


def compact_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Dossiers(spark, data_dir).compact
    return c.select("run_id", "juristic_id", "latest_submit_year",
                    F.col("latest_financial.fiscal_year").alias("latest_fiscal_year"),
                    F.transform("yearly_financials", lambda r: r["fiscal_year"]).alias("yearly_years"),
                    F.transform("submit_history", lambda r: r["submit_year"]).alias("submit_years"))


def headline_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Dossiers(spark, data_dir)
    return D.headline_financials(d.profiles, d.statements, d.bundles)


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.financial_ratios(Dossiers(spark, data_dir).years)


def financial_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.financial_trends(Dossiers(spark, data_dir).years)


def expand_company_years(spark: SparkSession, data_dir: str, as_of_year: int = D.DEFAULT_AS_OF_YEAR) -> DataFrame:
    reg = Landed(spark, data_dir).table("registry")
    companies = reg.select("juristic_id", F.coalesce("juristic_type_code", F.lit("7")).alias("type_digit"))
    return D.expand_company_years(companies, as_of_year)


def missing_sections(spark: SparkSession, data_dir: str, as_of_year: int = D.DEFAULT_AS_OF_YEAR) -> DataFrame:
    return D.missing_sections(Dossiers(spark, data_dir).dossier_responses, as_of_year)


def read_company_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.read_company_bundles(Landed(spark, data_dir).table("bundle_files"))


def lookup_companies(spark: SparkSession, data_dir: str, ids: list | None = None) -> DataFrame:
    """Dossier responses of the given IDs (default: the registry's top 100 by revenue)."""
    d = Dossiers(spark, data_dir)
    if ids is None:
        wanted = top_revenue_ids(d.table("registry"), 100)
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "juristic_id string")
    return D.lookup_companies(d.dossier_responses, wanted)


# Reference SQL (DuckDB dialect) for the expected sections of every registry
# company as of Buddhist year 2569.
EXPAND_COMPANY_YEARS_SQL = """
with s as (
  select * from (values ('profile', null), ('committees', null), ('committee_signs', null), ('mergers', null))
    t(section, year_be)
  union all
  select section, year_be from (values ('balancesheet'), ('submit')) a(section),
       (select unnest(range(2563, 2570)) as year_be) y)
select r.juristic_id, s.section, s.year_be::int as year_be, coalesce(r.juristic_type_code, '7') as type_digit
from registry r, s
"""

# Reference SQL for the dossier responses of the registry's top 100 companies
# by revenue (ties by ID).
LOOKUP_TOP_REVENUE_SQL = """
with ids as (select juristic_id from registry order by total_revenue_baht desc nulls last, juristic_id limit 100),
r as (select distinct run_id, seq, trim(entity_id) as entity_id, url from responses
      where starts_with(run_id, 'run-dossier-'))
select run_id, seq, entity_id, url from r where entity_id in (select juristic_id from ids)
"""

# Reference SQL (DuckDB dialect) for section routing of dossier responses.
_ROUTED_CTE = """
with r as (select distinct run_id, seq, channel, url, body from responses where starts_with(run_id, 'run-dossier-')),
k as (select *, regexp_replace(url, '[?#].*$', '') as path,
             case when contains(url, '/company-profiles/info/') then 'profile'
                  when contains(url, '/company-profiles/committee-signs/') then 'sign_committees'
                  when contains(url, '/company-profiles/committees/') then 'committees'
                  when contains(url, '/company-profiles/mergers/') then 'mergers'
                  when contains(lower(url), 'financial') or contains(lower(url), 'finance') then 'financial'
                  when contains(url, '/api/v1/fin/') then 'fin' else 'others' end as section
      from r
      where contains(url, '/api/') and body is not null and regexp_replace(body, '^\\s+|\\s+$', '', 'g') <> ''
        and not (not coalesce(json_valid(body), false)
                 and (contains(lower(body), 'incapsula incident id') or contains(lower(body), '_incapsula_resource')))),
n as (select *, row_number() over (partition by run_id, section = 'fin' order by seq) as fin_n from k)
"""

ROUTE_RESPONSES_SQL = _ROUTED_CTE + """
select run_id, seq, section,
       case when section = 'fin' then replace(regexp_replace(regexp_extract(path, '/api/v1/fin/(.*)$', 1), '/[^/]*$', ''),
                                              '/', '_') || '_' || fin_n end as section_key,
       case when regexp_matches(path, '/[0-9]+/[0-9]+/?$') then regexp_extract(path, '/([^/]+)/([^/]+)/?$', 1) end
         as jp_type,
       case when regexp_matches(path, '/[0-9]+/[0-9]+/?$') then regexp_extract(path, '/([^/]+)/([^/]+)/?$', 2) end
         as jp_no
from n
"""

# Reference SQL for each dossier run's capture status from its routed bundle.
CAPTURE_STATUS_SQL = _ROUTED_CTE + """,
b as (select run_id,
             coalesce(arg_max(body, seq) filter (where section = 'profile' and channel = 'passive'),
                      arg_min(body, seq) filter (where section = 'profile' and channel = 'fetch')) as profile,
             arg_max(body, seq) filter (where section in ('financial', 'fin')) as financial
      from n group by run_id),
bl as (select run_id, count(distinct url) as blocked_count from r
       where contains(url, '/api/') and not coalesce(json_valid(body), false)
         and (contains(lower(body), 'incapsula incident id') or contains(lower(body), '_incapsula_resource'))
       group by run_id),
x as (select run_id, coalesce(bl.blocked_count, 0)::int as blocked_count,
             coalesce(json_valid(b.profile) and json_type(b.profile::json) = 'OBJECT', false) as has_profile,
             coalesce(json_valid(b.financial) and json_type(b.financial::json) in ('OBJECT', 'ARRAY'), false) as has_fin,
             coalesce(json_valid(b.profile) and json_type(b.profile::json) = 'OBJECT'
                      and json_exists(b.profile, '$.kid') and json_exists(b.profile, '$.salt')
                      and json_exists(b.profile, '$.iv') and json_exists(b.profile, '$.ct'), false) as envelope
      from (select distinct run_id from r) left join b using (run_id) left join bl using (run_id))
select run_id,
       case when has_profile and has_fin then 'ok' when blocked_count > 0 then 'blocked' else 'partial' end as status,
       blocked_count, blocked_count > 0 as blocked_run, has_profile and not envelope as decoded
from x
"""

# Reference SQL for the bundle of each dossier run with routed responses.
ASSEMBLE_BUNDLES_SQL = _ROUTED_CTE + """,
s as (select *, case when section = 'fin'
                     then replace(regexp_replace(regexp_extract(path, '/api/v1/fin/(.*)$', 1), '/[^/]*$', ''), '/', '_')
                          || '_' || fin_n end as section_key from n)
select run_id,
       coalesce(arg_max(body, seq) filter (where section = 'profile' and channel = 'passive'),
                arg_min(body, seq) filter (where section = 'profile' and channel = 'fetch')) as profile,
       coalesce(arg_max(body, seq) filter (where section = 'committees' and channel = 'passive'),
                arg_min(body, seq) filter (where section = 'committees' and channel = 'fetch')) as committees,
       coalesce(arg_max(body, seq) filter (where section = 'sign_committees' and channel = 'passive'),
                arg_min(body, seq) filter (where section = 'sign_committees' and channel = 'fetch')) as sign_committees,
       coalesce(arg_max(body, seq) filter (where section = 'mergers' and channel = 'passive'),
                arg_min(body, seq) filter (where section = 'mergers' and channel = 'fetch')) as mergers,
       arg_max(body, seq) filter (where section in ('financial', 'fin')) as financial,
       coalesce(list(section_key order by seq) filter (where section = 'fin'), []) as financial_section_keys,
       (count(*) filter (where section = 'others'))::int as others_count
from s group by run_id
"""

# Reference SQL for the saved bundle files' flags, section-key order, others
# count and source status (section texts are compared separately, since JSON
# text formatting differs between engines).
READ_BUNDLES_SQL = """
with f as (select path, content, coalesce(json_valid(content), false) as valid from bundle_files),
g as (select path, valid, case when valid then content end as j from f),
h as (select path, valid, j, coalesce(json_type(j::json) = 'OBJECT', false) as ok from g)
select path, ok,
       case when not valid then 'not JSON' when not ok then 'root is not an object' end as error,
       case when ok then coalesce(json_keys(case when ok then j end::json, '$.financial_sections'), []) end
         as financial_section_keys,
       case when ok then coalesce(json_array_length(case when ok then j end::json, '$.others'), 0)::int end
         as others_count,
       case when ok then (case when ok then j end)::json->>'source_status' end as source_status
from h
"""

# Reference SQL for every filing of array-shaped financial bodies.
FILING_HISTORY_SQL = _ROUTED_CTE + """,
e as (select run_id, seq, body::json as j,
             row_number() over (partition by run_id order by seq) - 1 as section_pos
      from n where section in ('fin', 'financial')
        and coalesce(json_type(case when json_valid(body) then body end::json) = 'ARRAY', false)),
x as (select run_id, section_pos, i as row_pos, j->(i::int) as el
      from e, unnest(range(json_array_length(j)::bigint)) t(i)),
o as (select * from x where json_type(el) = 'OBJECT')
select run_id, section_pos::int as section_pos, row_pos::int as row_pos,
       case json_type(el->'submitYear')
            when 'VARCHAR' then el->>'submitYear'
            when 'BIGINT' then el->>'submitYear' when 'UBIGINT' then el->>'submitYear'
            when 'DOUBLE' then case when (el->>'submitYear')::double = floor((el->>'submitYear')::double)
                                    then ((el->>'submitYear')::double)::bigint::varchar else el->>'submitYear' end
            when 'BOOLEAN' then case when (el->>'submitYear') = 'true' then 'True' else 'False' end
       end as submit_year,
       coalesce(case json_type(el->'submitYear')
            when 'VARCHAR' then case when regexp_matches(trim(el->>'submitYear'), '^[+-]?[0-9]+$')
                                     then try_cast(trim(el->>'submitYear') as int) end
            when 'BIGINT' then try_cast(el->>'submitYear' as int) when 'UBIGINT' then try_cast(el->>'submitYear' as int)
            when 'DOUBLE' then case when (el->>'submitYear')::double = floor((el->>'submitYear')::double)
                                    then try_cast((el->>'submitYear')::double as int) end
       end, -1) as year_key,
       case when json_array_length(el->'submitDate') = 3
            then try_strptime(format('{:04d}-{:02d}-{:02d}', try_cast(el->'submitDate'->>0 as int),
                                     try_cast(el->'submitDate'->>1 as int), try_cast(el->'submitDate'->>2 as int)),
                              '%Y-%m-%d')::date end as submit_date,
       el->>'auCode' as auditor_code, el->>'statusCode' as status_code
from o
"""

# Reference SQL for each run's latest filing: highest year key, first filing
# on ties.
LATEST_FILING_SQL = """
with f as (""" + FILING_HISTORY_SQL + """)
select run_id, submit_year, submit_date, auditor_code, status_code from (
  select *, row_number() over (partition by run_id order by year_key desc, section_pos, row_pos) as rn from f)
where rn = 1
"""

# Reference SQL for every yearly statement row of object-shaped financial bodies,
# with the truthy fallbacks for assets and equity.
YEARLY_FINANCIALS_SQL = _ROUTED_CTE + """,
e as (select run_id, seq, body::json as j,
             row_number() over (partition by run_id order by seq) - 1 as section_pos
      from n where section in ('fin', 'financial')
        and coalesce(json_type(case when json_valid(body) then body end::json) = 'OBJECT', false)),
x as (select run_id, section_pos, i as row_pos, j->'finStatementDailyDtos'->(i::int) as el
      from e, unnest(range(coalesce(json_array_length(j, '$.finStatementDailyDtos'), 0)::bigint)) t(i)),
o as (select * from x where json_type(el) = 'OBJECT')
select run_id, section_pos::int as section_pos, row_pos::int as row_pos, case json_type(el->'fiscalYear') when 'VARCHAR' then el->'fiscalYear'->>'$' when 'BIGINT' then el->'fiscalYear'->>'$' when 'UBIGINT' then el->'fiscalYear'->>'$' when 'DOUBLE' then case when (el->'fiscalYear'->>'$')::double = floor((el->'fiscalYear'->>'$')::double) then ((el->'fiscalYear'->>'$')::double)::bigint::varchar else el->'fiscalYear'->>'$' end when 'BOOLEAN' then case when (el->'fiscalYear'->>'$') = 'true' then 'True' else 'False' end end as fiscal_year,
       coalesce(case json_type(el->'fiscalYear') when 'VARCHAR' then case when regexp_matches(trim(el->'fiscalYear'->>'$'), '^[+-]?[0-9]+$') then try_cast(trim(el->'fiscalYear'->>'$') as int) end when 'BIGINT' then try_cast(el->'fiscalYear'->>'$' as int) when 'UBIGINT' then try_cast(el->'fiscalYear'->>'$' as int) when 'DOUBLE' then case when (el->'fiscalYear'->>'$')::double = floor((el->'fiscalYear'->>'$')::double) then try_cast((el->'fiscalYear'->>'$')::double as int) end end, case json_type(el->'submitYear') when 'VARCHAR' then case when regexp_matches(trim(el->'submitYear'->>'$'), '^[+-]?[0-9]+$') then try_cast(trim(el->'submitYear'->>'$') as int) end when 'BIGINT' then try_cast(el->'submitYear'->>'$' as int) when 'UBIGINT' then try_cast(el->'submitYear'->>'$' as int) when 'DOUBLE' then case when (el->'submitYear'->>'$')::double = floor((el->'submitYear'->>'$')::double) then try_cast((el->'submitYear'->>'$')::double as int) end end, -1) as year_key,
       case when json_type(el->'totalIncome') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'totalIncome'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'totalIncome') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'totalIncome'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'totalIncome'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'totalIncome'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'totalIncome'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'totalIncome'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'totalIncome'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end as revenue, case when json_type(el->'netProfit') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'netProfit'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'netProfit') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'netProfit'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'netProfit'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'netProfit'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'netProfit'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'netProfit'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'netProfit'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end as net_profit,
       case when coalesce((case json_type(el->'assets') when 'NULL' then false when 'BOOLEAN' then (el->'assets')::boolean
             when 'VARCHAR' then (el->'assets'->>'$') <> '' when 'OBJECT' then len(json_keys(el->'assets')) > 0
             when 'ARRAY' then json_array_length(el->'assets') > 0 when 'BIGINT' then (el->'assets'->>'$')::double <> 0
             when 'UBIGINT' then (el->'assets'->>'$')::double <> 0 when 'DOUBLE' then (el->'assets'->>'$')::double <> 0
             else false end), false) then case when json_type(el->'assets') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'assets'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'assets') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'assets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'assets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'assets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'assets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'assets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'assets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end when coalesce((case json_type(el->'totalAsset') when 'NULL' then false when 'BOOLEAN' then (el->'totalAsset')::boolean
             when 'VARCHAR' then (el->'totalAsset'->>'$') <> '' when 'OBJECT' then len(json_keys(el->'totalAsset')) > 0
             when 'ARRAY' then json_array_length(el->'totalAsset') > 0 when 'BIGINT' then (el->'totalAsset'->>'$')::double <> 0
             when 'UBIGINT' then (el->'totalAsset'->>'$')::double <> 0 when 'DOUBLE' then (el->'totalAsset'->>'$')::double <> 0
             else false end), false) then case when json_type(el->'totalAsset') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'totalAsset'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'totalAsset') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'totalAsset'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'totalAsset'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'totalAsset'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'totalAsset'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'totalAsset'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'totalAsset'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end else case when json_type(el->'totalAssets') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'totalAssets'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'totalAssets') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'totalAssets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'totalAssets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'totalAssets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'totalAssets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'totalAssets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'totalAssets'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end end as assets,
       case when coalesce((case json_type(el->'equity') when 'NULL' then false when 'BOOLEAN' then (el->'equity')::boolean
             when 'VARCHAR' then (el->'equity'->>'$') <> '' when 'OBJECT' then len(json_keys(el->'equity')) > 0
             when 'ARRAY' then json_array_length(el->'equity') > 0 when 'BIGINT' then (el->'equity'->>'$')::double <> 0
             when 'UBIGINT' then (el->'equity'->>'$')::double <> 0 when 'DOUBLE' then (el->'equity'->>'$')::double <> 0
             else false end), false) then case when json_type(el->'equity') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'equity'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'equity') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'equity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'equity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'equity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'equity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'equity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'equity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end when coalesce((case json_type(el->'totalequity') when 'NULL' then false when 'BOOLEAN' then (el->'totalequity')::boolean
             when 'VARCHAR' then (el->'totalequity'->>'$') <> '' when 'OBJECT' then len(json_keys(el->'totalequity')) > 0
             when 'ARRAY' then json_array_length(el->'totalequity') > 0 when 'BIGINT' then (el->'totalequity'->>'$')::double <> 0
             when 'UBIGINT' then (el->'totalequity'->>'$')::double <> 0 when 'DOUBLE' then (el->'totalequity'->>'$')::double <> 0
             else false end), false) then case when json_type(el->'totalequity') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'totalequity'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'totalequity') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'totalequity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'totalequity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'totalequity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'totalequity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'totalequity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'totalequity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end else case when json_type(el->'totalEquity') in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast(try_cast(el->'totalEquity'->>'$' as decimal(38,10)) as decimal(24,4)) when json_type(el->'totalEquity') = 'VARCHAR' and (regexp_matches(regexp_replace(regexp_replace(el->'totalEquity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+$') or regexp_matches(regexp_replace(regexp_replace(el->'totalEquity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?[0-9]+\\.[0-9]*([eE][+-]?[0-9]+)?$')) then coalesce(try_cast(case when contains(regexp_replace(regexp_replace(el->'totalEquity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'e') or contains(regexp_replace(regexp_replace(el->'totalEquity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g'), 'E') then try_cast(regexp_replace(regexp_replace(el->'totalEquity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as double) end as decimal(24,4)), try_cast(try_cast(regexp_replace(regexp_replace(el->'totalEquity'->>'$', '^\\s+|\\s+$', '', 'g'), '[,\\s]', '', 'g') as decimal(38,10)) as decimal(24,4))) end end as equity,
       case when json_type(el->'debtToEquity') in ('BIGINT', 'UBIGINT', 'DOUBLE') then (el->'debtToEquity'->>'$')::double end as debt_to_equity, case when json_type(el->'netProfitMargin') in ('BIGINT', 'UBIGINT', 'DOUBLE') then (el->'netProfitMargin'->>'$')::double end as net_profit_margin,
       case when json_type(el->'returnOnAsset') in ('BIGINT', 'UBIGINT', 'DOUBLE') then (el->'returnOnAsset'->>'$')::double end as return_on_asset, case when json_type(el->'returnOnEquity') in ('BIGINT', 'UBIGINT', 'DOUBLE') then (el->'returnOnEquity'->>'$')::double end as return_on_equity
from o
"""

# Reference SQL for each run's latest statement: highest year key, last row on
# ties.
LATEST_STATEMENT_SQL = """
with y as (""" + YEARLY_FINANCIALS_SQL + """)
select run_id, fiscal_year, year_key, revenue, net_profit, assets, equity from (
  select *, row_number() over (partition by run_id order by year_key desc, section_pos desc, row_pos desc) as rn
  from y) where rn = 1
"""
