"""Market data: saved quote-and-candle documents, security sections and trade prints.

Documents are read once with ``try_parse_json`` and typed by path. Trade
prints are deduplicated by ``trade_id`` (an even hash shuffle) before the
candle aggregation; the candle aggregation itself runs partially before its
shuffle, so a symbol holding a large share of prints does not become one hot
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonv
from ..functions.text import utrim

SECURITY_SECTIONS = ("profile", "info", "overview", "shareholder", "corporate_action", "historical")
CANDLE_ARRAYS = (("open", "double"), ("high", "double"), ("low", "double"), ("close", "double"),
                 ("volume", "bigint"), ("value", "double"))


def iso_utc(ts: Column) -> Column:
    """An instant as UTC text ``yyyy-MM-ddTHH:mm:ssZ`` (session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_documents(quote_docs: DataFrame) -> DataFrame:
    """quote_docs with the parsed document (null unless a JSON object)."""
    v = jsonv.parse(F.col("doc"))
    return quote_docs.select("doc_id", "path", F.when(jsonv.is_object(v), v).alias("_v"))


def _g(path: str, type_: str) -> Column:
    return jsonv.get(F.col("_v"), path, type_)


def read_market_documents(quote_docs: DataFrame) -> DataFrame:
    """One typed row per saved document; candle arrays kept as they are."""
    df = parse_documents(quote_docs)
    parsed = F.col("_v").isNotNull()
    return df.select(
        "doc_id", parsed.alias("parsed"),
        _g("symbol", "string").alias("symbol"),
        F.try_to_timestamp(_g("retrieved_at", "string")).alias("retrieved_at"),
        _g("quote.last", "double").alias("last"),
        _g("quote.pe", "double").alias("pe"),
        _g("quote.eps", "double").alias("eps"),
        _g("quote.marketStatus", "string").alias("market_status"),
        F.when(parsed, F.coalesce(F.size(_g("candlestick.time", "array<variant>")), F.lit(0)))
         .cast("int").alias("candle_count"),
        _g("candlestick.close", "array<double>").alias("closes"))


def unnest_candles(quote_docs: DataFrame) -> DataFrame:
    """One row per bar (element of ``time``); other arrays aligned by position, short ones null."""
    df = parse_documents(quote_docs).filter(F.col("_v").isNotNull()).select(
        "doc_id", _g("candlestick.time", "array<bigint>").alias("_time"),
        *[_g(f"candlestick.{n}", f"array<{t}>").alias("_" + n) for n, t in CANDLE_ARRAYS])
    df = df.select("*", F.posexplode("_time").alias("pos", "time_unix"))
    return df.select(
        "doc_id", F.col("pos").cast("int"), "time_unix",
        F.timestamp_seconds("time_unix").alias("ts"),
        *[F.get(F.col("_" + n), F.col("pos")).alias(n) for n, _ in CANDLE_ARRAYS])


def latest_bar(quote_docs: DataFrame) -> DataFrame:
    """Each parsed document with the bar at the last position of ``time`` (no explode)."""
    df = parse_documents(quote_docs).filter(F.col("_v").isNotNull())
    time = _g("candlestick.time", "array<bigint>")
    last = F.coalesce(F.size(time), F.lit(0)) - 1
    cols = {n: F.when(last >= 0, F.get(_g(f"candlestick.{n}", f"array<{t}>"), last)) for n, t in CANDLE_ARRAYS}
    return df.select("doc_id", "_v", F.when(last >= 0, last).cast("int").alias("pos"),
                     F.when(last >= 0, F.get(time, last)).alias("time_unix"),
                     *[c.alias(n) for n, c in cols.items()])


def latest_candle(quote_docs: DataFrame) -> DataFrame:
    """Each document's bar at the last array position, whatever its time."""
    return latest_bar(quote_docs).filter(F.col("pos").isNotNull()).select(
        "doc_id", "pos", "time_unix", "close", "volume")


def build_market_snapshots(quote_docs: DataFrame) -> DataFrame:
    """One snapshot per readable document: quote fields and the latest candle."""
    df = latest_bar(quote_docs)
    return df.select(
        "doc_id", F.upper(utrim(_g("symbol", "string"))).alias("symbol"),
        _g("quote.last", "double").alias("last_price"),
        _g("quote.change", "double").alias("change"),
        _g("quote.percentChange", "double").alias("percent_change"),
        _g("quote.pe", "double").alias("pe"),
        _g("quote.pbv", "double").alias("pbv"),
        _g("quote.eps", "double").alias("eps"),
        _g("quote.marketStatus", "string").alias("market_status"),
        "time_unix", iso_utc(F.timestamp_seconds("time_unix")).alias("time_iso"),
        *[n for n, _ in CANDLE_ARRAYS],
        F.try_to_timestamp(_g("retrieved_at", "string")).alias("retrieved_at"))


def market_snapshots(snapshots: DataFrame, cols=("doc_id", "last_price", "pe", "market_status",
                                                 "time_unix", "close")) -> DataFrame:
    """Per symbol, the snapshot of the latest retrieved document (ties: higher doc_id)."""
    pick = F.max_by(F.struct(*cols), F.struct("retrieved_at", "doc_id"))
    return (snapshots.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(pick.alias("_w"))
                     .select("symbol", "_w.*"))


def market_snapshots_full(snapshots: DataFrame) -> DataFrame:
    """``market_snapshots`` with every snapshot field."""
    return market_snapshots(snapshots, [c for c in snapshots.columns if c not in ("symbol", "retrieved_at")])


# --- trade prints -----------------------------------------------------------------

def unique_trades(trades: DataFrame) -> DataFrame:
    """Each trade once: rows sharing a trade_id are copies."""
    return trades.dropDuplicates(["trade_id"])


def bangkok_window(ts: str, interval: str) -> Column:
    """Bars of any length that start at Bangkok midnight (17:00 UTC)."""
    length = SparkSession.active().sql(
        f"SELECT unix_timestamp(timestamp'1970-01-01 00:00:00Z' + INTERVAL {interval})").first()[0]
    return F.window(ts, interval, startTime=f"{17 * 3600 % length} seconds")


def build_candles(trades: DataFrame, interval: str = "1 day") -> DataFrame:
    """OHLC, volume, value and trade count per symbol and Bangkok-aligned interval."""
    w = bangkok_window("ts", interval)
    t = unique_trades(trades).withColumn("_bar", w.start)
    order_first = F.struct("ts", "trade_id")
    return t.groupBy("symbol", F.col("_bar").alias("bar_start")).agg(
        F.min_by("price", order_first).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order_first).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum((F.col("price") * F.col("volume")).cast("decimal(38,4)")).cast("decimal(38,4)").alias("value"),
        F.count(F.lit(1)).alias("trades"))


def last_n_candles(candles: DataFrame, n: int = 30) -> DataFrame:
    """The newest n bars per symbol; rank 1 is the oldest of them.

    A per-symbol window over bars: one row per symbol and day, so the largest
    group is the symbol's trading days, not its trades.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("bar_start").desc())
    df = candles.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    kept = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return df.select("symbol", (kept - F.col("_rn") + 1).cast("int").alias("rank"), "bar_start", "close")


# --- security sections ------------------------------------------------------------

def assemble_securities(responses: DataFrame) -> DataFrame:
    """One row per security run: the six sections pivoted by conditional aggregation.

    A section holds the body of its latest response when that response is ok
    and its body is truthy JSON.
    """
    # Copies of a response cannot change which one is the latest.
    seg = F.regexp_replace(F.regexp_extract(F.regexp_replace(F.col("url"), r"[?#].*$", ""),
                                            r"/([^/]+)/?$", 1), "-", "_")
    j = F.to_json(jsonv.parse(F.col("body")))
    good = F.col("ok") & jsonv.truthy_j(j)
    r = responses.select("run_id", "seq", "entity_id", seg.alias("section"),
                 F.when(good, F.col("body")).alias("_value"))
    aggs = [F.max_by(F.when(F.col("section") == s, F.struct(F.col("_value").alias("v"))),
                     F.when(F.col("section") == s, F.col("seq")))["v"].alias(s)
            for s in SECURITY_SECTIONS]
    return r.groupBy("run_id").agg(
        F.upper(utrim(F.first("entity_id", ignorenulls=True))).alias("symbol"), *aggs)


def _sec(name: str, path: str, type_: str) -> Column:
    return jsonv.get(jsonv.parse(F.col(name)), path, type_)


def security_profiles(securities: DataFrame) -> DataFrame:
    """Listing, trading, overview and shareholder-register fields per security run."""
    return securities.select(
        "run_id", "symbol",
        _sec("profile", "name", "string").alias("name"),
        _sec("profile", "market", "string").alias("market"),
        _sec("profile", "industry", "string").alias("industry"),
        _sec("profile", "sector", "string").alias("sector"),
        _sec("profile", "listedShare", "bigint").alias("listed_share"),
        _sec("profile", "par", "double").alias("par"),
        _sec("profile", "percentFreeFloat", "double").alias("free_float_pct"),
        _sec("info", "last", "double").alias("last"),
        _sec("info", "prior", "double").alias("prior"),
        _sec("info", "totalVolume", "bigint").alias("total_volume"),
        _sec("info", "totalValue", "double").alias("total_value"),
        _sec("overview", "indices", "array<string>").alias("indices"),
        _sec("overview", "cgScore", "int").alias("cg_score"),
        _sec("shareholder", "bookCloseDate", "string").alias("book_close_date"),
        _sec("shareholder", "totalShareholder", "bigint").alias("total_shareholder"))


def _first_n(securities: DataFrame, column: str, path: str, n: int, fields) -> DataFrame:
    arr = _sec(column, path, "array<variant>")
    df = securities.select("run_id", F.posexplode(F.slice(arr, 1, n)).alias("_p", "_e"))
    return df.select("run_id", (F.col("_p") + 1).cast("int").alias("pos"),
                     *[jsonv.get(F.col("_e"), p, t).alias(name) for name, p, t in fields])


def top_shareholders(securities: DataFrame, n: int = 10) -> DataFrame:
    """The first n major shareholders in source order."""
    return _first_n(securities, "shareholder", "majorShareholders", n, (
        ("sequence", "sequence", "int"), ("name", "name", "string"),
        ("percent_of_share", "percentOfShare", "double"), ("number_of_share", "numberOfShare", "bigint")))


def recent_corporate_actions(securities: DataFrame, n: int = 10) -> DataFrame:
    """The first n corporate actions in source order (newest first as delivered)."""
    return _first_n(securities, "corporate_action", "$", n, (
        ("ca_type", "caType", "string"), ("record_date", "recordDate", "string"),
        ("payment_date", "paymentDate", "string"), ("remark", "remark", "string")))


def trading_history_summary(securities: DataFrame) -> DataFrame:
    """Per security run: history length and the first (latest) and last (oldest) rows."""
    arr = _sec("historical", "$", "array<variant>")
    df = securities.select("run_id", arr.alias("_h"))
    size = F.coalesce(F.size("_h"), F.lit(0))
    first, last = F.get(F.col("_h"), 0), F.get(F.col("_h"), size - 1)
    return df.select(
        "run_id", size.cast("int").alias("days"),
        jsonv.get(first, "date", "string").alias("latest_date"),
        jsonv.get(first, "close", "double").alias("latest_close"),
        jsonv.get(first, "totalVolume", "bigint").alias("latest_volume"),
        jsonv.get(last, "date", "string").alias("oldest_date"),
        jsonv.get(last, "close", "double").alias("oldest_close"),
        jsonv.get(last, "totalVolume", "bigint").alias("oldest_volume"))
