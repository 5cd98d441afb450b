"""One calendar for filing years and dates, document times and candle times.

Registry years are Buddhist era (Gregorian + 543), filing dates arrive as
``[y, m, d]`` arrays, quote documents carry ``+07:00`` offset text and candle
times are epoch seconds. Each value is reported with its text as written and
its normalized form: Gregorian years, ISO dates and UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDDHIST_ERA_OFFSET = 543


def iso_instant(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def normalize_calendar(filings: DataFrame, documents: DataFrame, candles: DataFrame) -> DataFrame:
    """Rows of (kind, source_id, text_value, iso_value).

    ``filings`` is filing_history with ``submit_date_raw``; ``documents`` has
    doc_id and the ``retrieved_at`` text; ``candles`` is unnest_candles.
    """
    fid = F.concat_ws("|", "run_id", F.col("section_pos").cast("string"), F.col("row_pos").cast("string"))
    year_be = F.when(F.col("year_key") >= 0, F.col("year_key"))
    years = filings.select(F.lit("filing_year").alias("kind"), fid.alias("source_id"),
                           F.col("submit_year").alias("text_value"),
                           (year_be - BUDDHIST_ERA_OFFSET).cast("string").alias("iso_value"))
    dates = filings.select(F.lit("filing_date").alias("kind"), fid.alias("source_id"),
                           F.col("submit_date_raw").alias("text_value"),
                           F.date_format("submit_date", "yyyy-MM-dd").alias("iso_value"))
    retrieved = documents.select(F.lit("retrieved_at").alias("kind"), F.col("doc_id").cast("string").alias("source_id"),
                                 F.col("retrieved_at_text").alias("text_value"),
                                 iso_instant(F.try_to_timestamp(F.col("retrieved_at_text"))).alias("iso_value"))
    times = candles.select(F.lit("candle_time").alias("kind"),
                           F.concat_ws("|", F.col("doc_id").cast("string"), F.col("pos").cast("string")).alias("source_id"),
                           F.col("time_unix").cast("string").alias("text_value"),
                           iso_instant(F.timestamp_seconds("time_unix")).alias("iso_value"))
    return years.unionByName(dates).unionByName(retrieved).unionByName(times)
