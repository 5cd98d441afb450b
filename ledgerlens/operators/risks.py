"""A watch list of companies from their latest dossiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _known(flag: Column, *needed: Column) -> Column:
    """The flag, or null if a value it needs is missing."""
    there = F.lit(True)
    for value in needed:
        there = there & value.isNotNull()
    return F.when(there, flag)


def flag_company_risks(dossiers: DataFrame, statements: DataFrame, filings: DataFrame) -> DataFrame:
    """Squeezed margins, rising debt, weak liquidity, filing gaps and auditor changes per company.

    ``dossiers`` has ``run_id``, ``entity_id`` and ``captured_at`` of good
    dossiers; the latest of a company counts. ``statements`` and ``filings`` are
    those of ``operators.dossier``; rows without a year are left out. Arrays hold
    one company's years. ``risks`` counts the true flags, plus one each for any gap
    and any change of auditor.
    """
    latest = dossiers.filter("entity_id is not null").groupBy("entity_id").agg(
        F.max_by("run_id", F.struct("captured_at", "run_id")).alias("run_id"))
    place = F.struct("section_pos", "row_pos")
    figures = F.struct("year_key", "revenue", "net_profit_margin", "debt_to_equity", "current_ratio")
    years = (statements.filter("year_key >= 0").groupBy("run_id", "year_key").agg(F.max_by(figures, place).alias("s"))
             .groupBy("run_id").agg(F.max("s").alias("now"), F.collect_list("s").alias("all")))
    before = F.get(F.filter("all", lambda s: s["year_key"] == F.col("now.year_key") - 1), F.lit(0))
    filed = (filings.filter("year_key >= 0").groupBy("run_id", "year_key").agg(
        F.min_by(F.struct("auditor_code"), place)["auditor_code"].alias("auditor"))
        .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("year_key", "auditor"))).alias("filed")))
    rows = latest.join(years.withColumn("before", before), "run_id", "left").join(filed, "run_id", "left")
    now, old = (lambda c: F.col(f"now.{c}")), (lambda c: F.col(f"before.{c}"))
    squeeze = (now("revenue") > old("revenue")) & (now("net_profit_margin") < old("net_profit_margin"))
    filed_years = F.transform("filed", lambda f: f["year_key"])
    gaps = F.array_except(F.sequence(F.array_min(filed_years), F.array_max(filed_years)), filed_years)
    rows = rows.withColumn("_auditors", F.filter("filed", lambda f: f["auditor"].isNotNull())).select(
        "entity_id", "run_id", now("year_key").alias("latest_year"),
        _known(squeeze, *(side(c) for side in (now, old) for c in ("revenue", "net_profit_margin"))).alias("margin_squeeze"),
        (now("debt_to_equity") > old("debt_to_equity")).alias("debt_rising"),
        (now("current_ratio") < 1).alias("illiquid"),
        F.coalesce(gaps, F.array().cast("array<int>")).alias("gap_years"),
        F.coalesce(F.size(F.filter("_auditors", lambda f, i: (i > 0) & (
            f["auditor"] != F.get(F.col("_auditors"), i - 1)["auditor"]))), F.lit(0)).cast("long").alias("auditor_changes"))
    flags = [F.coalesce(F.col(c), F.lit(False)) for c in ("margin_squeeze", "debt_rising", "illiquid")]
    risks = sum((f.cast("int") for f in [*flags, F.size("gap_years") > 0, F.col("auditor_changes") > 0]), F.lit(0))
    return rows.withColumn("risks", risks)
