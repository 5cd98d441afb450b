"""Market jobs: quote documents, candles from trades, security runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import market as M
from ..operators import stocks
from ..operators.reports import quote_reports
from ..session import scratch_path
from ..sources import sinks
from .common import Landed


def _docs(spark, data_dir) -> DataFrame:
    return Landed(spark, data_dir).table("quote_docs")


def _securities(spark, data_dir) -> DataFrame:
    return M.assemble_securities(Landed(spark, data_dir).responses_of("security"))


def read_market_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.read_market_documents(_docs(spark, data_dir))


def unnest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unnest_candles(_docs(spark, data_dir))


def latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_candle(_docs(spark, data_dir))


def build_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot per quote document, also written as JSON lines, with a text report per symbol."""
    snapshots = M.build_market_snapshots(_docs(spark, data_dir))
    out = scratch_path(spark, "market_snapshots")
    sinks.write_json_documents(snapshots, f"{out}/snapshots")
    sinks.write_reports(quote_reports(M.market_snapshots_full(snapshots)), f"{out}/reports")
    return snapshots.drop("retrieved_at")


def market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.market_snapshots(M.build_market_snapshots(_docs(spark, data_dir)))


def build_candles(spark: SparkSession, data_dir: str, interval: str = "1 day") -> DataFrame:
    return M.build_candles(Landed(spark, data_dir).table("trades"), interval)


def last_n_candles(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return M.last_n_candles(M.build_candles(Landed(spark, data_dir).table("trades"), "1 day"), n)


def assemble_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _securities(spark, data_dir)


def security_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.security_profiles(_securities(spark, data_dir))


def top_shareholders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return M.top_shareholders(_securities(spark, data_dir), n)


def recent_corporate_actions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return M.recent_corporate_actions(_securities(spark, data_dir), n)


def trading_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.trading_history_summary(_securities(spark, data_dir))


def build_stock_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock to compare it with others."""
    return stocks.build_stock_screen(security_profiles(spark, data_dir), market_snapshots(spark, data_dir),
                                     Landed(spark, data_dir).table("trades"))


# Reference SQL (DuckDB dialect) for the daily candles: Bangkok days start at
# 17:00 UTC; open and close break ties on trade_id.
BUILD_CANDLES_SQL = """
with t as (select distinct on (trade_id) * from trades order by trade_id),
b as (select *, make_timestamp(((epoch_us(ts) - 61200000000) // 86400000000) * 86400000000
                               + 61200000000) as bar_start from t)
select symbol, bar_start,
       arg_min(price, (ts, trade_id)) as open, max(price) as high, min(price) as low,
       arg_max(price, (ts, trade_id)) as close, sum(volume) as volume,
       sum(price * volume) as value, count(*) as trades
from b group by symbol, bar_start
"""

LAST_N_CANDLES_SQL = """
with t as (select distinct on (trade_id) * from trades order by trade_id),
b as (select symbol, make_timestamp(((epoch_us(ts) - 61200000000) // 86400000000) * 86400000000
                                    + 61200000000) as bar_start,
             arg_max(price, (ts, trade_id)) as close
      from t group by all),
n as (select *, row_number() over (partition by symbol order by bar_start desc) as rn from b where true)
select symbol, cast(count(*) over (partition by symbol) - rn + 1 as int) as rank, bar_start, close
from n where rn <= 30
"""

# Reference SQL (DuckDB dialect) for the bars of the candle arrays, padded with
# nulls where an array is short.
UNNEST_CANDLES_SQL = """
with d as (select doc_id, doc::json as j from quote_docs
           where json_valid(doc) and json_type(doc::json) = 'OBJECT'),
i as (select doc_id, j, unnest(range(coalesce(json_array_length(j, '$.candlestick.time'), 0)::bigint)) as pos from d)
select doc_id, pos::int as pos,
       json_extract(j, '$.candlestick.time[' || pos || ']')::bigint as time_unix,
       to_timestamp(json_extract(j, '$.candlestick.time[' || pos || ']')::bigint) as ts,
       json_extract(j, '$.candlestick.open[' || pos || ']')::double as open,
       json_extract(j, '$.candlestick.high[' || pos || ']')::double as high,
       json_extract(j, '$.candlestick.low[' || pos || ']')::double as low,
       json_extract(j, '$.candlestick.close[' || pos || ']')::double as close,
       json_extract(j, '$.candlestick.volume[' || pos || ']')::bigint as volume,
       json_extract(j, '$.candlestick.value[' || pos || ']')::double as value
from i
"""

# Reference SQL (DuckDB dialect) for the security sections: the latest response
# per run and section counts when it is ok and its JSON body is truthy.
_SECURITY_SECTIONS_SQL = """
with r as (select distinct run_id, seq, entity_id, url, ok, body from responses where starts_with(run_id, 'run-sec-')),
s as (select run_id,
             replace(regexp_extract(regexp_replace(url, '[?#].*$', ''), '/([^/]+)/?$', 1), '-', '_') as section,
             arg_max(ok, seq) as ok, arg_max(body, seq) as body
      from r group by all),
v as (select run_id, section, body::json as j from s
      where ok and coalesce(json_valid(body), false)
        and case json_type(body::json)
              when 'NULL' then false when 'BOOLEAN' then body::json::boolean
              when 'VARCHAR' then body::json->>'$' <> ''
              when 'OBJECT' then len(json_keys(body::json)) > 0
              when 'ARRAY' then json_array_length(body::json) > 0
              else (body::json)::double <> 0 end)
"""

TOP_SHAREHOLDERS_SQL = _SECURITY_SECTIONS_SQL + """,
h as (select run_id, j->'majorShareholders' as a from v where section = 'shareholder'),
e as (select run_id, a, unnest(range(least(coalesce(json_array_length(a), 0), 10)::bigint)) as i from h)
select run_id, (i + 1)::int as pos, (a->i->>'sequence')::int as sequence, a->i->>'name' as name,
       (a->i->>'percentOfShare')::double as percent_of_share, (a->i->>'numberOfShare')::bigint as number_of_share
from e
"""

TRADING_HISTORY_SQL = _SECURITY_SECTIONS_SQL + """,
runs as (select distinct run_id from r),
h as (select run_id, j as a from v where section = 'historical'),
x as (select run_id, coalesce(json_array_length(a), 0)::int as days, a from runs left join h using (run_id))
select run_id, days,
       a->0->>'date' as latest_date, (a->0->>'close')::double as latest_close,
       (a->0->>'totalVolume')::bigint as latest_volume,
       a->(days - 1)->>'date' as oldest_date, (a->(days - 1)->>'close')::double as oldest_close,
       (a->(days - 1)->>'totalVolume')::bigint as oldest_volume
from x
"""

# Reference SQL for the typed view of saved quote documents.
READ_MARKET_DOCUMENTS_SQL = """
with f as (select doc_id, case when coalesce(json_valid(doc), false) then doc end as d from quote_docs),
g as (select doc_id, coalesce(json_type(d::json) = 'OBJECT', false) as parsed, d from f),
h as (select doc_id, parsed, case when parsed then d end::json as j from g)
select doc_id, parsed, j->>'symbol' as symbol, try_cast(j->>'retrieved_at' as timestamptz) as retrieved_at,
       (j->'quote'->>'last')::double as last, (j->'quote'->>'pe')::double as pe, (j->'quote'->>'eps')::double as eps,
       j->'quote'->>'marketStatus' as market_status,
       case when parsed then coalesce(json_array_length(j, '$.candlestick.time'), 0)::int end as candle_count,
       (j->'candlestick'->'close')::double[] as closes
from h
"""

# Reference SQL for one snapshot per readable quote document: quote fields and
# the bar at the last position of the candle arrays.
BUILD_MARKET_SNAPSHOTS_SQL = """
with f as (select doc_id, case when coalesce(json_valid(doc), false) then doc end as d from quote_docs),
g as (select doc_id, d::json as j from f where coalesce(json_type(d::json) = 'OBJECT', false)),
h as (select doc_id, j, coalesce(json_array_length(j, '$.candlestick.time'), 0) - 1 as last from g)
select doc_id, upper(trim(j->>'symbol')) as symbol,
       (j->'quote'->>'last')::double as last_price, (j->'quote'->>'change')::double as change,
       (j->'quote'->>'percentChange')::double as percent_change, (j->'quote'->>'pe')::double as pe,
       (j->'quote'->>'pbv')::double as pbv, (j->'quote'->>'eps')::double as eps,
       j->'quote'->>'marketStatus' as market_status,
       case when last >= 0 then json_extract(j, '$.candlestick.time[' || last || ']')::bigint end as time_unix,
       case when last >= 0 then strftime(to_timestamp(json_extract(j, '$.candlestick.time[' || last || ']')::bigint),
                                         '%Y-%m-%dT%H:%M:%SZ') end as time_iso,
       case when last >= 0 then json_extract(j, '$.candlestick.open[' || last || ']')::double end as open,
       case when last >= 0 then json_extract(j, '$.candlestick.high[' || last || ']')::double end as high,
       case when last >= 0 then json_extract(j, '$.candlestick.low[' || last || ']')::double end as low,
       case when last >= 0 then json_extract(j, '$.candlestick.close[' || last || ']')::double end as close,
       case when last >= 0 then json_extract(j, '$.candlestick.volume[' || last || ']')::bigint end as volume,
       case when last >= 0 then json_extract(j, '$.candlestick.value[' || last || ']')::double end as value
from h
"""

# Reference SQL for one snapshot per symbol: its latest retrieved document
# (ties to the higher doc_id).
MARKET_SNAPSHOTS_SQL = """
with s as (""" + BUILD_MARKET_SNAPSHOTS_SQL + """),
t as (select doc_id, try_cast(doc::json->>'retrieved_at' as timestamptz) as retrieved_at from quote_docs
      where coalesce(json_valid(doc), false) and json_type(case when json_valid(doc) then doc end::json) = 'OBJECT'),
r as (select s.*, t.retrieved_at,
             row_number() over (partition by symbol order by t.retrieved_at desc nulls last, s.doc_id desc) as rn
      from s join t using (doc_id) where symbol is not null)
select symbol, doc_id, last_price, pe, market_status, time_unix, close from r where rn = 1
"""

RECENT_CORPORATE_ACTIONS_SQL = _SECURITY_SECTIONS_SQL + """,
h as (select run_id, j as a from v where section = 'corporate_action'),
e as (select run_id, a, unnest(range(least(coalesce(json_array_length(a), 0), 10)::bigint)) as i from h)
select run_id, (i + 1)::int as pos, a->i->>'caType' as ca_type, a->i->>'recordDate' as record_date,
       a->i->>'paymentDate' as payment_date, a->i->>'remark' as remark
from e
"""

ASSEMBLE_SECURITIES_SQL = _SECURITY_SECTIONS_SQL + """,
runs as (select run_id, upper(trim(arg_min(entity_id, seq))) as symbol from r group by run_id),
b as (select run_id, section, j::varchar as body from v)
select runs.run_id, symbol,
       max(body) filter (where section = 'profile') as profile,
       max(body) filter (where section = 'info') as info,
       max(body) filter (where section = 'overview') as overview,
       max(body) filter (where section = 'shareholder') as shareholder,
       max(body) filter (where section = 'corporate_action') as corporate_action,
       max(body) filter (where section = 'historical') as historical
from runs left join b using (run_id) group by runs.run_id, symbol
"""

LATEST_CANDLE_SQL = """
with u as (""" + UNNEST_CANDLES_SQL + """)
select doc_id, pos, time_unix, close, volume from (
  select *, row_number() over (partition by doc_id order by pos desc) as rn from u) where rn = 1
"""

SECURITY_PROFILES_SQL = _SECURITY_SECTIONS_SQL + """,
runs as (select run_id, upper(trim(arg_min(entity_id, seq))) as symbol from r group by run_id),
p as (select run_id, j from v where section = 'profile'),
i as (select run_id, j from v where section = 'info'),
o as (select run_id, j from v where section = 'overview'),
h as (select run_id, j from v where section = 'shareholder')
select runs.run_id, symbol, p.j->>'name' as name, p.j->>'market' as market, p.j->>'industry' as industry,
       p.j->>'sector' as sector, (p.j->>'listedShare')::bigint as listed_share, (p.j->>'par')::double as par,
       (p.j->>'percentFreeFloat')::double as free_float_pct, (i.j->>'last')::double as last,
       (i.j->>'prior')::double as prior, (i.j->>'totalVolume')::bigint as total_volume,
       (i.j->>'totalValue')::double as total_value, (o.j->'indices')::varchar[] as indices,
       (o.j->>'cgScore')::int as cg_score, h.j->>'bookCloseDate' as book_close_date,
       (h.j->>'totalShareholder')::bigint as total_shareholder
from runs left join p using (run_id) left join i using (run_id) left join o using (run_id)
     left join h using (run_id)
"""
