"""Readable text reports per company, quote and security.

Reports are built with column expressions (``concat_ws``, ``transform``,
``array_join``, ``format_number``) so they are rendered inside Spark tasks,
one row per entity. Number format: whole amounts with thousands separators
and no decimals, other amounts and every ratio with two decimals. Missing
values print as ``N/A`` in company and quote reports and as blank in
security reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NA = "N/A"

# Ratios of the latest statement in a company report.
STATEMENT_RATIOS = (
    ("debt_to_asset", "Debt to assets"), ("current_ratio", "Current ratio"), ("gross_profit_margin", "Gross margin (%)"),
    ("operating_profit_margin", "Operating margin (%)"), ("net_profit_margin", "Net margin (%)"),
    ("return_on_asset", "Return on assets (%)"), ("return_on_equity", "Return on equity (%)"),
)

# Fixed closing notes of a company report.
COMPANY_RISK_NOTES = (
    "Notes:",
    "- Figures are as filed with the registry and are not audited by this report.",
    "- A missing year means no statement was captured for it, not that the company had no activity.",
    "- Ratios are computed from the captured statements and can differ from published figures.",
)


def fmt_amount(c: Column, missing: str = NA) -> Column:
    """Whole values without decimals, others with two; thousands separators."""
    whole = c == F.floor(c)
    return F.when(c.isNull(), F.lit(missing)).when(whole, F.format_number(c, 0)).otherwise(F.format_number(c, 2))


def fmt_ratio(c: Column, missing: str = NA) -> Column:
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.format_number(c.cast("double"), 2))


def fmt_text(c: Column, missing: str = NA) -> Column:
    return F.when(c.isNull() | (F.trim(c.cast("string")) == ""), F.lit(missing)).otherwise(c.cast("string"))


def line(label: str, value: Column) -> Column:
    return F.concat(F.lit(label + ": "), value)


def company_reports(compact: DataFrame, headline: DataFrame) -> DataFrame:
    """One report per dossier run: overview, headline figures, one line per
    statement year (or a no-data line) and the fixed notes."""
    h = headline.select("run_id", *[F.col(c).alias("h_" + c) for c in headline.columns if c != "run_id"])
    df = compact.join(h, "run_id", "left")
    p = F.col("profile_snapshot")

    def year_line(r):
        return F.concat(F.lit("- "), fmt_text(r["fiscal_year"]), F.lit(": revenue "), fmt_amount(r["revenue"]),
                        F.lit(", net profit "), fmt_amount(r["net_profit"]), F.lit(", assets "),
                        fmt_amount(r["assets"]), F.lit(", equity "), fmt_amount(r["equity"]))

    years = F.when(F.size("yearly_financials") > 0,
                   F.array_join(F.transform("yearly_financials", year_line), "\n")) \
             .otherwise(F.lit("- No yearly statements were captured."))
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("# "), fmt_text(p["name_th"]), F.lit(" ("), fmt_text(F.col("juristic_id")), F.lit(")")),
        line("English name", fmt_text(p["name_en"])),
        line("Status", fmt_text(p["status"])),
        line("Business", fmt_text(p["business"])),
        F.lit(""),
        F.lit("Headline figures:"),
        line("- Fiscal year", fmt_text(F.col("h_fiscal_year"))),
        line("- Revenue (baht)", fmt_amount(F.col("h_revenue"))),
        line("- Net profit (baht)", fmt_amount(F.col("h_net_profit"))),
        line("- Profit growth (%)", fmt_ratio(p["profit_growth_pct"])),
        line("- Total assets (baht)", fmt_amount(F.col("h_assets"))),
        line("- Equity (baht)", fmt_amount(F.col("h_equity"))),
        line("- Debt to equity", fmt_ratio(F.col("h_debt_to_equity"))),
        *[line(f"- {label}", fmt_ratio(F.col(f"latest_financial.{ratio}"))) for ratio, label in STATEMENT_RATIOS],
        line("- Latest statement year", fmt_text(F.col("latest_financial.fiscal_year"))),
        line("- Latest statement revenue (baht)", fmt_amount(F.col("latest_financial.revenue"))),
        line("- Latest statement net profit (baht)", fmt_amount(F.col("latest_financial.net_profit"))),
        line("- Latest filing year", fmt_text(F.col("latest_submit_year"))),
        line("- Latest filing date", fmt_text(p["latest_submit_date"].cast("string"))),
        line("- Years on file", F.size("yearly_financials").cast("string")),
        F.lit(""),
        F.lit("Yearly statements:"),
        years,
        F.lit(""),
        *[F.lit(n) for n in COMPANY_RISK_NOTES])
    return df.select(F.col("run_id").alias("key"), "juristic_id", report.alias("report"))


def screened_company_reports(ranked: DataFrame, dossiers: DataFrame, headline: DataFrame, reports: DataFrame) -> DataFrame:
    """Every company of a screen with its latest good dossier, if there is one.

    ``dossiers`` has ``run_id``, ``entity_id`` and ``captured_at`` of good
    dossiers; of those captured at the same time the highest run ID counts.
    ``headline`` and ``reports`` are by run. Companies without a dossier keep
    their row; the registry's own amounts don't stand in for filed ones.
    """
    latest = dossiers.groupBy(F.col("entity_id").alias("juristic_id")).agg(
        F.max_by("run_id", F.struct("captured_at", "run_id")).alias("run_id"))
    found = latest.join(headline, "run_id", "left").join(reports, "run_id", "left")
    return ranked.join(found, "juristic_id", "left").select(
        "rank", "juristic_id", "company_name", F.col("run_id").isNotNull().alias("has_dossier"),
        F.col("run_id").alias("dossier_run_id"), "fiscal_year",
        *[F.col(c).cast("decimal(24,4)").alias(c) for c in ("revenue", "net_profit", "assets", "equity")], "report")


def quote_reports(snapshots: DataFrame) -> DataFrame:
    """One report per symbol: a quote block and a latest-candle block."""
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("# "), F.col("symbol")),
        F.lit("Quote:"),
        line("- Last price", fmt_ratio(F.col("last_price"))),
        line("- Change", fmt_ratio(F.col("change"))),
        line("- Change (%)", fmt_ratio(F.col("percent_change"))),
        line("- P/E", fmt_ratio(F.col("pe"))),
        line("- P/BV", fmt_ratio(F.col("pbv"))),
        line("- EPS", fmt_ratio(F.col("eps"))),
        line("- Market status", fmt_text(F.col("market_status"))),
        F.lit(""),
        F.lit("Latest candle:"),
        line("- Time (UTC)", fmt_text(F.col("time_iso"))),
        line("- Open", fmt_ratio(F.col("open"))),
        line("- High", fmt_ratio(F.col("high"))),
        line("- Low", fmt_ratio(F.col("low"))),
        line("- Close", fmt_ratio(F.col("close"))),
        line("- Volume", fmt_amount(F.col("volume"))),
        line("- Value", fmt_amount(F.col("value"))))
    return snapshots.select(F.col("symbol").alias("key"), report.alias("report"))


def security_reports(profiles: DataFrame, holders: DataFrame, actions: DataFrame,
                     history: DataFrame) -> DataFrame:
    """One report per security run: profile, trading, overview, top holders,
    corporate actions and, when there is any history, its summary."""
    def lines_of(df, text):
        return (df.groupBy("run_id")
                  .agg(F.array_sort(F.collect_list(F.struct("pos", text.alias("t")))).alias("_l"))
                  .select("run_id", F.array_join(F.transform("_l", lambda x: x["t"]), "\n").alias("_txt")))

    blank = ""
    h_lines = lines_of(holders, F.concat(F.col("pos").cast("string"), F.lit(". "), fmt_text(F.col("name"), blank),
                                         F.lit(" "), fmt_ratio(F.col("percent_of_share"), blank), F.lit("% "),
                                         fmt_amount(F.col("number_of_share"), blank), F.lit(" shares")))
    a_lines = lines_of(actions, F.concat(F.col("pos").cast("string"), F.lit(". "), fmt_text(F.col("ca_type"), blank),
                                         F.lit(" record "), fmt_text(F.col("record_date"), blank),
                                         F.lit(" payment "), fmt_text(F.col("payment_date"), blank),
                                         F.lit(" "), fmt_text(F.col("remark"), blank)))
    df = (profiles.join(h_lines.withColumnRenamed("_txt", "_holders"), "run_id", "left")
                  .join(a_lines.withColumnRenamed("_txt", "_actions"), "run_id", "left")
                  .join(history, "run_id", "left"))
    hist = F.when(F.coalesce(F.col("days"), F.lit(0)) > 0, F.concat_ws(
        "\n", F.lit(""), F.lit("Trading history:"),
        line("- Days", F.col("days").cast("string")),
        F.concat(F.lit("- Latest: "), fmt_text(F.col("latest_date"), blank), F.lit(" close "),
                 fmt_ratio(F.col("latest_close"), blank), F.lit(" volume "), fmt_amount(F.col("latest_volume"), blank)),
        F.concat(F.lit("- Oldest: "), fmt_text(F.col("oldest_date"), blank), F.lit(" close "),
                 fmt_ratio(F.col("oldest_close"), blank), F.lit(" volume "),
                 fmt_amount(F.col("oldest_volume"), blank))))
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("# "), F.coalesce(F.col("symbol"), F.lit("")), F.lit(" "), fmt_text(F.col("name"), blank)),
        line("Market", fmt_text(F.col("market"), blank)),
        line("Industry", fmt_text(F.col("industry"), blank)),
        line("Sector", fmt_text(F.col("sector"), blank)),
        line("Listed shares", fmt_amount(F.col("listed_share"), blank)),
        line("Par", fmt_ratio(F.col("par"), blank)),
        line("Free float (%)", fmt_ratio(F.col("free_float_pct"), blank)),
        F.lit(""),
        F.lit("Trading:"),
        line("- Last", fmt_ratio(F.col("last"), blank)),
        line("- Prior", fmt_ratio(F.col("prior"), blank)),
        line("- Volume", fmt_amount(F.col("total_volume"), blank)),
        line("- Value", fmt_amount(F.col("total_value"), blank)),
        F.lit(""),
        F.lit("Overview:"),
        line("- Indices", F.coalesce(F.array_join("indices", ", "), F.lit(blank))),
        line("- CG score", fmt_text(F.col("cg_score"), blank)),
        line("- Book close date", fmt_text(F.col("book_close_date"), blank)),
        line("- Shareholders", fmt_amount(F.col("total_shareholder"), blank)),
        F.lit(""),
        F.lit("Major shareholders:"),
        F.coalesce(F.col("_holders"), F.lit("")),
        F.lit(""),
        F.lit("Corporate actions:"),
        F.coalesce(F.col("_actions"), F.lit("")),
        hist)
    return df.select(F.col("run_id").alias("key"), "symbol", report.alias("report"))
