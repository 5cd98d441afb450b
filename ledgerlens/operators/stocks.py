"""One comparable row per stock, from profiles, quotes and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import utrim
from .market import build_candles


def _by_symbol(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol", F.upper(utrim(F.col("symbol")))).filter("symbol is not null")


def price_history(trades: DataFrame) -> DataFrame:
    """Per symbol, figures of its daily bars: turnover, return, volatility and worst fall.

    The windows hold one row per trading day, however many trades it had.
    """
    bars = build_candles(_by_symbol(trades)).select(
        "symbol", "bar_start", F.col("value").cast("double").alias("value"), F.col("close").cast("double").alias("close"))
    by_day = Window.partitionBy("symbol").orderBy("bar_start")
    high = F.max("close").over(by_day)
    bars = bars.select("symbol", "bar_start", "value", "close",
                       (F.try_divide("close", F.lag("close").over(by_day)) - 1).alias("step"),
                       (F.try_divide(high - F.col("close"), high) * 100).alias("fall"))
    first, last = F.min_by("close", "bar_start"), F.max_by("close", "bar_start")
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.avg("value").alias("avg_value"),
        ((F.try_divide(last, first) - 1) * 100).alias("return_pct"),
        F.when(F.count(F.lit(1)) >= 3, F.stddev_samp("step") * 100).alias("volatility_pct"),
        F.max("fall").alias("max_drawdown_pct"))


def build_stock_screen(profiles: DataFrame, snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Sector, valuation against the sector, liquidity, return, volatility and worst fall per symbol.

    ``profiles`` and ``snapshots`` are those of ``operators.market``. Of several
    profiles of a symbol that of the highest run ID counts. What a source lacks
    is null, only ``days`` is 0.
    """
    sectors = _by_symbol(profiles).groupBy("symbol").agg(F.max_by(F.struct("sector"), "run_id")["sector"].alias("sector"))
    quotes = _by_symbol(snapshots).select("symbol", "last_price", "pe")
    rows = sectors.join(quotes, "symbol", "full").join(price_history(trades), "symbol", "full")
    # A sector has as many values as listed stocks.
    medians = (sectors.join(quotes, "symbol").filter("sector is not null and pe > 0")
               .groupBy("sector").agg(F.median("pe").alias("_pe")))
    return rows.join(medians, "sector", "left").select(
        "symbol", "sector", "last_price", "pe", F.when(F.col("pe") > 0, F.col("pe") / F.col("_pe")).alias("pe_to_sector"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"), "avg_value", "return_pct", "volatility_pct", "max_drawdown_pct")
