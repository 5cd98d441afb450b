"""Company dossiers: bundles from dossier-run responses, profiles, statements and filings.

A dossier run captures one company's registry pages: its profile, committees,
signatories, mergers and, per Buddhist year, balance-sheet and filing
responses. Runs are independent and small, so every job here groups by
``run_id``; per-run windows never see more than one run's few responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonv
from ..functions.amounts import AMOUNT_TYPE, clean_amount_j
from ..functions.text import utrim
from .envelopes import is_envelope
from .responses import BLOCK_MARKERS, body_kind, is_blocked, url_path

PROFILE_SECTIONS = ("profile", "committees", "sign_committees", "mergers")
BUDDHIST_OFFSET = 543
DEFAULT_AS_OF_YEAR = 2569
YEARS_BACK = 7

# Sections expected per company: four profile pages, plus a balance sheet and a
# filing per year.
PROFILE_EXPECTED = ("profile", "committees", "committee_signs", "mergers")
YEARLY_EXPECTED = ("balancesheet", "submit")


# --- bundles -----------------------------------------------------------------

def assemble_company_bundles(routed: DataFrame) -> DataFrame:
    """One bundle per dossier run from ``route_responses`` rows with bodies.

    Each profile section takes the last passive capture, else the first
    direct fetch; ``financial`` is the last financial or fin body; fin section
    keys are listed in arrival order. A grouped aggregation (partial before
    the shuffle), not a window.
    """
    aggs = []
    for sec in PROFILE_SECTIONS:
        is_sec = F.col("section") == sec
        aggs.append(F.max_by(F.when(is_sec & (F.col("channel") == "passive"), F.col("body")),
                             F.when(is_sec & (F.col("channel") == "passive"), F.col("seq"))).alias("_p_" + sec))
        aggs.append(F.min_by(F.when(is_sec & (F.col("channel") == "fetch"), F.col("body")),
                             F.when(is_sec & (F.col("channel") == "fetch"), F.col("seq"))).alias("_f_" + sec))
    fin = F.col("section").isin("financial", "fin")
    aggs += [
        F.max_by(F.when(fin, F.col("body")), F.when(fin, F.col("seq"))).alias("financial"),
        F.array_sort(F.collect_list(F.when(F.col("section") == "fin",
                                           F.struct("seq", "section_key")))).alias("_keys"),
        F.count_if(F.col("section") == "others").cast("int").alias("others_count"),
        F.first(utrim(F.col("entity_id")), ignorenulls=True).alias("entity_id"),
    ]
    b = routed.groupBy("run_id").agg(*aggs)
    return b.select(
        "run_id",
        *[F.coalesce(F.col("_p_" + s), F.col("_f_" + s)).alias(s) for s in PROFILE_SECTIONS],
        "financial",
        F.transform("_keys", lambda k: k["section_key"]).alias("financial_section_keys"),
        "others_count", "entity_id")


def capture_status(bundles: DataFrame, responses: DataFrame, markers=BLOCK_MARKERS) -> DataFrame:
    """ok / blocked / partial per dossier run, with its distinct blocked URL count."""
    resp = responses.filter(F.col("url").contains("/api/"))
    blocked = (resp.filter(is_blocked(F.col("body"), markers))
                   .groupBy("run_id").agg(F.count_distinct("url").cast("int").alias("blocked_count")))
    runs = responses.select("run_id").distinct()
    prof = jsonv.parse(F.col("profile"))
    finv = jsonv.parse(F.col("financial"))
    df = (runs.join(bundles.select("run_id", "profile", "financial"), "run_id", "left")
              .join(blocked, "run_id", "left").fillna({"blocked_count": 0}))
    has_profile = jsonv.is_object(prof)
    has_fin = jsonv.is_object(finv) | jsonv.is_array(finv)
    blocked_run = F.col("blocked_count") > 0
    return df.select(
        "run_id",
        F.when(has_profile & has_fin, F.lit("ok")).when(blocked_run, F.lit("blocked"))
         .otherwise(F.lit("partial")).alias("status"),
        "blocked_count", blocked_run.alias("blocked_run"),
        (has_profile & ~is_envelope(prof)).alias("decoded"))


# --- profile -----------------------------------------------------------------

PROFILE_FIELDS = {
    "_jpName": "jpName", "_jpNameE": "jpNameE", "_jpNo": "jpNo",
    "_sDesc": "jpStatus.jpStatDesc", "_sCode": "jpStatus.jpStatCode", "_jpStatCode": "jpStatCode",
    "_bDesc": "businessType.businessTypeDesc", "_bKeyin": "setupObjNameKeyin",
    "_fiscalYear": "fiscalYear", "_totalIncome": "totalIncome", "_netProfit": "netProfit",
    "_growth": "netProfitPctGrowth", "_totalAsset": "totalAsset", "_totalEquity": "totalEquity",
    "_dte": "debtToEquity",
}


def _text(n: str, fields: dict, src: Column) -> Column:
    return jsonv.text_at(F.col(n), src, fields[n], F.col(n + jsonv.TYPE_SUFFIX))


def _chain(names, fields: dict, src: Column) -> Column:
    return jsonv.first_truthy([(F.col(n), _text(n, fields, src), F.col(n + jsonv.TYPE_SUFFIX))
                               for n in names])


def _amount(n: str, fields: dict, src: Column) -> Column:
    return clean_amount_j(F.col(n), src, fields[n], F.col(n + jsonv.TYPE_SUFFIX))


def _double(n: str) -> Column:
    return jsonv.double_j(F.col(n), F.col(n + jsonv.TYPE_SUFFIX))


def profile_snapshots(bundles: DataFrame) -> DataFrame:
    """Twelve profile fields per bundle; all null unless the profile is a JSON object."""
    df = bundles.select("run_id", jsonv.parse(F.col("profile")).alias("_v"))
    df = df.select("run_id", F.when(jsonv.is_object(F.col("_v")), F.col("_v")).alias("_v"))
    df = jsonv.add_types(jsonv.stage_json(df, "_v", PROFILE_FIELDS), PROFILE_FIELDS)
    v, f = F.col("_v"), PROFILE_FIELDS
    return df.select(
        "run_id",
        _text("_jpName", f, v).alias("name_th"),
        _text("_jpNameE", f, v).alias("name_en"),
        _text("_jpNo", f, v).alias("juristic_id"),
        _chain(("_sDesc", "_sCode", "_jpStatCode"), f, v).alias("status"),
        _chain(("_bDesc", "_bKeyin"), f, v).alias("business"),
        _text("_fiscalYear", f, v).alias("fiscal_year"),
        _amount("_totalIncome", f, v).alias("revenue"),
        _amount("_netProfit", f, v).alias("net_profit"),
        _double("_growth").alias("profit_growth_pct"),
        _amount("_totalAsset", f, v).alias("total_assets"),
        _amount("_totalEquity", f, v).alias("equity"),
        _double("_dte").alias("debt_to_equity"))


# --- statements and filings ------------------------------------------------------

def _financial_bodies(routed: DataFrame, shape: str) -> DataFrame:
    """Fin and financial bodies of one JSON shape (object or array) with their
    position among the run's such bodies in arrival order (from 0)."""
    df = routed.filter(F.col("section").isin("fin", "financial")).select(
        "run_id", "seq", jsonv.parse(F.col("body")).alias("_v"))
    test = jsonv.is_object if shape == "object" else jsonv.is_array
    df = df.filter(test(F.col("_v")))
    w = Window.partitionBy("run_id").orderBy("seq")
    return df.withColumn("section_pos", (F.row_number().over(w) - 1).cast("int"))


STATEMENT_FIELDS = {
    "_fiscalYear": "fiscalYear", "_submitYear": "submitYear",
    "_totalIncome": "totalIncome", "_netProfit": "netProfit",
    "_assets": "assets", "_totalAsset": "totalAsset", "_totalAssetsPlural": "totalAssets",
    "_equity": "equity", "_equityLower": "totalequity", "_totalEquity": "totalEquity",
    "_dte": "debtToEquity", "_npm": "netProfitMargin", "_roa": "returnOnAsset", "_roe": "returnOnEquity",
    "_dta": "debtToAsset", "_current": "currentRatio", "_gpm": "grossProfitMargin", "_opm": "operatingProfitMargin",
}

# Ratios of a statement as filed; those of EXTRA_RATIOS go into documents and reports only.
EXTRA_RATIOS = ("debt_to_asset", "current_ratio", "gross_profit_margin", "operating_profit_margin")
RATIOS = ("debt_to_equity", "net_profit_margin", "return_on_asset", "return_on_equity") + EXTRA_RATIOS


def _year_key(*names) -> Column:
    out = None
    for n in names:
        k = jsonv.int_j(F.col(n), F.col(n + jsonv.TYPE_SUFFIX))
        out = k if out is None else F.coalesce(out, k)
    return F.coalesce(out.try_cast("int"), F.lit(-1))


def _amount_chain(names, fields) -> Column:
    e = F.col("elem")
    return jsonv.first_truthy([(F.col(n), _amount(n, fields, e), F.col(n + jsonv.TYPE_SUFFIX))
                               for n in names])


def yearly_financials(routed: DataFrame) -> DataFrame:
    """Every yearly statement row of every object-shaped financial body."""
    bodies = _financial_bodies(routed, "object")
    arr = jsonv.get(F.col("_v"), "finStatementDailyDtos", "array<variant>")
    rows = jsonv.explode_staged(bodies, arr, STATEMENT_FIELDS, ["run_id", "section_pos"],
                                pos="row_pos")
    f, e = STATEMENT_FIELDS, F.col("elem")
    return rows.select(
        "run_id", "section_pos", "row_pos",
        _text("_fiscalYear", f, e).alias("fiscal_year"),
        _year_key("_fiscalYear", "_submitYear").alias("year_key"),
        _amount("_totalIncome", f, e).alias("revenue"),
        _amount("_netProfit", f, e).alias("net_profit"),
        _amount_chain(("_assets", "_totalAsset", "_totalAssetsPlural"), f).alias("assets"),
        _amount_chain(("_equity", "_equityLower", "_totalEquity"), f).alias("equity"),
        _double("_dte").alias("debt_to_equity"),
        _double("_npm").alias("net_profit_margin"),
        _double("_roa").alias("return_on_asset"),
        _double("_roe").alias("return_on_equity"),
        _double("_dta").alias("debt_to_asset"),
        _double("_current").alias("current_ratio"),
        _double("_gpm").alias("gross_profit_margin"),
        _double("_opm").alias("operating_profit_margin"))


FILING_FIELDS = {"_submitYear": "submitYear", "_auCode": "auCode", "_statusCode": "statusCode"}


def ymd_date(arr: Column) -> Column:
    """A ``[y, m, d]`` JSON array as a date; absent or invalid gives null."""
    parts = jsonv.get(arr, "$", "array<int>")
    ok = F.size(parts) == 3
    text = F.format_string("%04d-%02d-%02d", F.get(parts, 0), F.get(parts, 1), F.get(parts, 2))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def filing_history(routed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every filing of every array-shaped financial body, in arrival and array order.
    ``keep_raw`` adds ``submit_date_raw``, the date's JSON text as written."""
    bodies = _financial_bodies(routed, "array")
    arr = jsonv.get(F.col("_v"), "$", "array<variant>")
    rows = jsonv.explode_staged(bodies, arr, FILING_FIELDS, ["run_id", "section_pos"], pos="row_pos")
    f, e = FILING_FIELDS, F.col("elem")
    return rows.select(
        "run_id", "section_pos", "row_pos",
        _text("_submitYear", f, e).alias("submit_year"),
        _year_key("_submitYear").alias("year_key"),
        ymd_date(jsonv.get(e, "submitDate")).alias("submit_date"),
        _text("_auCode", f, e).alias("auditor_code"),
        _text("_statusCode", f, e).alias("status_code"),
        *([jsonv.json_text(jsonv.get(e, "submitDate")).alias("submit_date_raw")] if keep_raw else []))


def latest_filing(filings: DataFrame) -> DataFrame:
    """Per run, the filing with the highest year key; the first such filing wins ties."""
    order = F.struct(F.col("year_key"), -F.col("section_pos"), -F.col("row_pos"))
    pick = F.max_by(F.struct("submit_year", "submit_date", "auditor_code", "status_code"), order)
    return filings.groupBy("run_id").agg(pick.alias("_w")).select("run_id", "_w.*")


def latest_statement(statements: DataFrame) -> DataFrame:
    """Per run, the statement with the highest year key; the last such row wins ties."""
    order = F.struct("year_key", "section_pos", "row_pos")
    pick = F.max_by(F.struct("fiscal_year", "year_key", "revenue", "net_profit", "assets", "equity", *RATIOS), order)
    return statements.groupBy("run_id").agg(pick.alias("_w")).select("run_id", "_w.*")


def _history(df: DataFrame, fields, name: str) -> DataFrame:
    """Per run, rows as structs sorted stably by year key (ties keep arrival order)."""
    s = F.struct("year_key", "section_pos", "row_pos", *fields)
    return df.groupBy("run_id").agg(F.array_sort(F.collect_list(s)).alias(name))


STATEMENT_COLUMNS = ("fiscal_year", "revenue", "net_profit", "assets", "equity") + RATIOS
FILING_COLUMNS = ("submit_year", "submit_date", "auditor_code", "status_code")


def compact_companies(bundles: DataFrame, profiles: DataFrame, statements: DataFrame,
                      filings: DataFrame) -> DataFrame:
    """One compact document per dossier run: profile snapshot with the latest
    filing, and the financial deep-dive with the latest statement and both
    histories sorted by year. Missing histories are empty arrays."""
    lf = latest_filing(filings).select(
        "run_id", F.col("submit_year").alias("latest_submit_year"),
        F.col("submit_date").alias("latest_submit_date"))
    ls = latest_statement(statements)
    ls = ls.select("run_id", F.struct(*[c for c in ls.columns if c != "run_id"]).alias("latest_financial"))
    yh = _history(statements, STATEMENT_COLUMNS, "yearly_financials")
    fh = _history(filings, FILING_COLUMNS, "submit_history")
    empty = F.array()
    df = (bundles.select("run_id", "entity_id").join(profiles, "run_id", "left")
                 .join(lf, "run_id", "left").join(ls, "run_id", "left")
                 .join(yh, "run_id", "left").join(fh, "run_id", "left"))
    return df.select(
        "run_id", "juristic_id",
        F.struct("name_th", "name_en", "juristic_id", "status", "business", "fiscal_year", "revenue",
                 "net_profit", "profit_growth_pct", "total_assets", "equity", "debt_to_equity",
                 "latest_submit_year", "latest_submit_date").alias("profile_snapshot"),
        "latest_submit_year", "latest_financial",
        F.coalesce(F.col("yearly_financials"), empty.cast(yh.schema["yearly_financials"].dataType))
         .alias("yearly_financials"),
        F.coalesce(F.col("submit_history"), empty.cast(fh.schema["submit_history"].dataType))
         .alias("submit_history"))


def _truthy_amount(c: Column) -> Column:
    return F.coalesce(c != 0, F.lit(False))


def headline_financials(profiles: DataFrame, statements: DataFrame, bundles: DataFrame) -> DataFrame:
    """Headline figures per run with a profile object: latest statement, else profile;
    null and zero fall through."""
    ls = latest_statement(statements)
    with_profile = bundles.filter(jsonv.is_object(jsonv.parse(F.col("profile")))).select("run_id")
    df = with_profile.join(profiles, "run_id", "left").join(
        ls.select("run_id", *[F.col(c).alias("s_" + c) for c in ls.columns if c != "run_id"]),
        "run_id", "left")

    def pick(s, p):
        return F.when(_truthy_amount(F.col(s)), F.col(s)).otherwise(F.col(p))

    fy = F.when(F.coalesce(F.col("s_fiscal_year") != "", F.lit(False)), F.col("s_fiscal_year")) \
          .otherwise(F.col("fiscal_year"))
    return df.select(
        "run_id", fy.alias("fiscal_year"),
        pick("s_revenue", "revenue").alias("revenue"),
        pick("s_net_profit", "net_profit").alias("net_profit"),
        pick("s_assets", "total_assets").alias("assets"),
        pick("s_equity", "equity").alias("equity"),
        pick("s_debt_to_equity", "debt_to_equity").alias("debt_to_equity"))


# --- per-company yearly series -------------------------------------------------

def company_years(statements: DataFrame, bundles: DataFrame) -> DataFrame:
    """One statement per company and year (year_key ≥ 0), the last row winning."""
    ent = bundles.select("run_id", utrim(F.col("entity_id")).alias("juristic_id"))
    s = statements.filter(F.col("year_key") >= 0).join(ent, "run_id", "inner")
    order = F.struct("run_id", "section_pos", "row_pos")
    pick = F.max_by(F.struct("revenue", "net_profit", "assets", "equity"), order)
    return (s.filter(F.col("juristic_id").isNotNull())
             .groupBy("juristic_id", "year_key").agg(pick.alias("_w"))
             .select("juristic_id", "year_key", "_w.*"))


def _with_prior(years: DataFrame) -> DataFrame:
    """Each company-year with the prior calendar year's row (an equi-join on
    year − 1, so a gap year gives nulls)."""
    prior = years.select("juristic_id", (F.col("year_key") + 1).alias("year_key"),
                         *[F.col(c).alias("prior_" + c) for c in ("revenue", "net_profit", "assets", "equity")])
    return years.join(prior, ["juristic_id", "year_key"], "left")


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double")))


def financial_ratios(years: DataFrame) -> DataFrame:
    """Debt, margin and return ratios per company and year."""
    df = _with_prior(years)
    a, e, p, r = F.col("assets"), F.col("equity"), F.col("net_profit"), F.col("revenue")
    debt = a - e
    return df.select(
        "juristic_id", F.col("year_key").cast("int"),
        _div(debt, e).alias("debt_to_equity"),
        _div(debt, a).alias("debt_to_asset"),
        (_div(p, r) * 100).alias("net_margin"),
        (_div(p, (a + F.col("prior_assets")) / 2) * 100).alias("roa"),
        (_div(p, (e + F.col("prior_equity")) / 2) * 100).alias("roe"))


def financial_trends(years: DataFrame) -> DataFrame:
    """Year-on-year revenue and profit growth and the direction of each year."""
    df = _with_prior(years)

    def growth(cur, prior):
        return _div(F.col(cur) - F.col(prior), F.abs(F.col(prior))) * 100

    pg = growth("net_profit", "prior_net_profit")
    return df.select(
        "juristic_id", F.col("year_key").cast("int"),
        growth("revenue", "prior_revenue").alias("revenue_growth_pct"),
        pg.alias("profit_growth_pct"),
        F.when(pg > 0, F.lit("better")).when(pg < 0, F.lit("worse")).when(pg == 0, F.lit("same"))
         .alias("direction"))


# --- expected sections -----------------------------------------------------------

def expected_sections(as_of_year: int = DEFAULT_AS_OF_YEAR) -> list:
    """The fixed 18 (section, Buddhist year) pairs expected for one as-of year."""
    rows = [(s, None) for s in PROFILE_EXPECTED]
    rows += [(s, y) for y in range(as_of_year - YEARS_BACK + 1, as_of_year + 1) for s in YEARLY_EXPECTED]
    return rows


def expand_company_years(companies: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Expected sections per company (juristic_id, type_digit): each company row
    explodes a literal array of the 18 expected (section, year) pairs, so the
    expansion runs where the company row is, with no join."""
    pairs = F.array(*[F.struct(F.lit(s).alias("section"), F.lit(y).cast("int").alias("year_be"))
                      for s, y in expected_sections(as_of_year)])
    return (companies.select("juristic_id", "type_digit", F.explode(pairs).alias("_e"))
                     .select("juristic_id", "_e.section", "_e.year_be", "type_digit"))


def captured_sections(responses: DataFrame, markers=BLOCK_MARKERS) -> DataFrame:
    """(juristic_id, section, year_be, type_digit) of successful dossier captures."""
    r = responses.filter(
        (F.col("status") == 200)
        & F.coalesce(body_kind(F.col("body"), markers=markers) != "blocked", F.lit(True)))
    path = url_path(F.col("url"))
    section = (F.when(path.contains("/company-profiles/info/"), F.lit("profile"))
                .when(path.contains("/company-profiles/committee-signs/"), F.lit("committee_signs"))
                .when(path.contains("/company-profiles/committees/"), F.lit("committees"))
                .when(path.contains("/company-profiles/mergers/"), F.lit("mergers"))
                .when(path.contains("/fin/balancesheet"), F.lit("balancesheet"))
                .when(path.contains("/fin/submit"), F.lit("submit")))
    year = F.regexp_extract(F.col("url"), r"[?&]fiscalYear=([0-9]+)", 1).try_cast("int")
    type_digit = F.regexp_extract(path, r"/([0-9])/[0-9]{13}/?$", 1)
    return r.select("run_id", "seq", utrim(F.col("entity_id")).alias("juristic_id"), section.alias("section"),
                    F.when(section.isin(*YEARLY_EXPECTED), year).alias("year_be"),
                    F.when(type_digit != "", type_digit).alias("type_digit")) \
            .filter(F.col("section").isNotNull()).distinct().drop("run_id", "seq")


def missing_sections(responses: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Expected sections and years of each dossier company with no successful capture."""
    ids = responses.select(utrim(F.col("entity_id")).alias("juristic_id")) \
        .filter(F.col("juristic_id").isNotNull() & (F.col("juristic_id") != "")).distinct()
    cap = captured_sections(responses)
    digits = cap.groupBy("juristic_id").agg(F.min("type_digit").alias("type_digit"))
    companies = ids.join(digits, "juristic_id", "left").fillna({"type_digit": "7"})
    expected = expand_company_years(companies, as_of_year)
    got = cap.select("juristic_id", "section", "year_be").distinct()
    return expected.join(got, on=[expected.juristic_id == got.juristic_id, expected.section == got.section,
                                  expected.year_be.eqNullSafe(got.year_be)], how="left_anti") \
                   .select("juristic_id", "section", "year_be")


def lookup_companies(responses: DataFrame, ids: DataFrame) -> DataFrame:
    """Responses whose trimmed entity_id is one of ``ids.juristic_id`` (exact text).

    ``ids`` is a caller's list or a top-k, so it is small; Catalyst broadcasts
    it when its estimated size is under the broadcast threshold and otherwise
    shuffles both sides.
    """
    r = responses.select("run_id", "seq", utrim(F.col("entity_id")).alias("entity_id"), "url")
    return r.join(ids.select(F.col("juristic_id").alias("entity_id")), "entity_id", "left_semi") \
            .select("run_id", "seq", "entity_id", "url").distinct()
