"""Dossier rules on a small made-up run."""

import datetime as dt
import json
from decimal import Decimal

from ledgerlens.operators import dossier as D
from ledgerlens.operators.reports import company_reports, screened_company_reports
from ledgerlens.operators.responses import route_responses
from ledgerlens.operators.risks import flag_company_risks

BASE = "https://registry.example.test/api/v1"
AT = dt.datetime(2026, 3, 1, 4, 5, 6)


def run_responses(spark, items):
    rows = [("run-dossier-1", i + 1, "0105500000001", channel, url, 200, True, json.dumps(body), None, 1, 0.1, AT)
            for i, (channel, url, body) in enumerate(items)]
    schema = ("run_id string, seq bigint, entity_id string, channel string, url string, status int, ok boolean,"
              " body string, page int, attempt int, duration_seconds double, captured_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_reports_show_all_ratios_of_the_latest_statement(spark):
    ratios = {"debtToAsset": 0.5, "currentRatio": 1.25, "grossProfitMargin": 30, "operatingProfitMargin": 20.5,
              "netProfitMargin": 10, "returnOnAsset": None, "returnOnEquity": -3}
    routed = route_responses(run_responses(spark, [
        ("passive", f"{BASE}/company-profiles/info/5/0105500000001", {"jpName": "x", "jpNo": "0105500000001"}),
        ("fetch", f"{BASE}/fin/balancesheet/year/5/0105500000001", {"finStatementDailyDtos": [{"fiscalYear": 2567, **ratios}, {"fiscalYear": 2566}]})]))
    bundles, statements = D.assemble_company_bundles(routed), D.yearly_financials(routed)
    profiles = D.profile_snapshots(bundles)
    compact = D.compact_companies(bundles, profiles, statements, D.filing_history(routed))
    report = company_reports(compact, D.headline_financials(profiles, statements, bundles)).first()["report"].splitlines()
    at = report.index("- Debt to assets: 0.50")
    assert report[at + 1:at + 7] == ["- Current ratio: 1.25", "- Gross margin (%): 30.00", "- Operating margin (%): 20.50",
                                     "- Net margin (%): 10.00", "- Return on assets (%): N/A", "- Return on equity (%): -3.00"]


def test_screened_companies_show_their_latest_dossier(spark):
    later = AT + dt.timedelta(days=1)
    ranked = spark.createDataFrame([(1, "A", "a"), (2, "B", "b"), (3, None, "c"), (4, "D", "d")], "rank long, juristic_id string, company_name string")
    dossiers = spark.createDataFrame([("r9", "A", AT), ("r1", "A", later), ("r2", "A", later), ("r3", "X", AT), ("r4", None, AT), ("r5", "D", None)],
                                     "run_id string, entity_id string, captured_at timestamp")
    headline = spark.createDataFrame([("r1", "2566", 1, 1, 1, 1), ("r2", "2567", 5, None, 7, 8), ("r9", "2568", 9, 9, 9, 9)],
                                     "run_id string, fiscal_year string, revenue int, net_profit int, assets int, equity int")
    reports = spark.createDataFrame([("r1", "old"), ("r2", "new"), ("r5", "bare")], "run_id string, report string")
    got = {r["rank"]: tuple(r)[3:] for r in screened_company_reports(ranked, dossiers, headline, reports).collect()}
    none = (False,) + (None,) * 7
    assert got == {1: (True, "r2", "2567", 5, None, 7, 8, "new"), 2: none, 3: none, 4: (True, "r5", None, None, None, None, None, "bare")}


def test_risks_of_the_latest_dossier(spark):
    dossiers = spark.createDataFrame([("r1", "A", AT), ("r2", "A", AT), ("r3", "B", AT), ("r4", None, AT)], "run_id string, entity_id string, captured_at timestamp")
    statements = [("r2", 0, 0, 2566, 5, 9.0, 1.0, 2.0), ("r2", 0, 1, 2567, 1, 1.0, 1.0, 2.0), ("r2", 1, 0, 2567, 6, 8.0, 1.5, 0.9),
                  ("r1", 0, 0, 2568, 1, 1.0, 1.0, 1.0), ("r2", 1, 1, -1, 1, 1.0, 1.0, 1.0)]
    filings = [("r2", 0, 0, 2562, "x"), ("r2", 0, 1, 2565, None), ("r2", 0, 2, 2566, "y"), ("r2", 0, 3, 2566, "x"), ("r2", 0, 4, 2567, "y")]
    got = flag_company_risks(
        dossiers, spark.createDataFrame(statements, "run_id string, section_pos int, row_pos int, year_key int, revenue int, "
                                                    "net_profit_margin double, debt_to_equity double, current_ratio double"),
        spark.createDataFrame(filings, "run_id string, section_pos int, row_pos int, year_key int, auditor_code string")).collect()
    assert sorted(map(tuple, got)) == [("A", "r2", 2567, True, True, True, [2563, 2564], 1, 5), ("B", "r3", None, None, None, None, [], 0, 0)]


def test_statements_fallbacks_and_headline_zero(spark):
    statements = {"finStatementDailyDtos": [
        {"fiscalYear": 2566, "totalIncome": 0, "netProfit": 5, "assets": 0, "totalAsset": 5, "equity": 7},
        {"fiscalYear": "2567", "totalIncome": 0, "netProfit": 6, "assets": 0, "equity": 0, "totalequity": 0,
         "totalEquity": 0},
        {"submitYear": "x", "totalAssets": 0}]}
    profile = {"jpName": "บริษัท ทดสอบ จำกัด", "jpNo": "0105500000001", "fiscalYear": 2567, "totalIncome": 9,
               "netProfit": 0, "jpStatus": {"jpStatDesc": "", "jpStatCode": "1"}}
    filings = [{"submitYear": "2566", "submitDate": [2024, 2, 30]}, {"submitYear": 2567, "submitDate": [2025, 1, 5]},
               {"submitYear": 2567, "submitDate": [2025, 2, 5], "auCode": "A1"}]
    routed = route_responses(run_responses(spark, [
        ("passive", f"{BASE}/company-profiles/info/5/0105500000001", profile),
        ("fetch", f"{BASE}/fin/balancesheet/year/5/0105500000001?fiscalYear=2567", statements),
        ("fetch", f"{BASE}/fin/submit/5/0105500000001", filings)]))
    rows = {r.row_pos: r for r in D.yearly_financials(routed).collect()}
    assert rows[0].year_key == 2566 and rows[0].assets == Decimal("5") and rows[0].equity == Decimal("7")
    assert rows[1].year_key == 2567 and rows[1].assets is None and rows[1].equity == Decimal("0")
    assert rows[2].year_key == -1 and rows[2].assets == Decimal("0")
    latest = D.latest_filing(D.filing_history(routed)).collect()
    assert [(r.submit_year, str(r.submit_date), r.auditor_code) for r in latest] == [("2567", "2025-01-05", None)]
    assert {r.row_pos: r.submit_date for r in D.filing_history(routed).collect()}[0] is None
    bundles = D.assemble_company_bundles(routed)
    profiles = D.profile_snapshots(bundles)
    p = profiles.collect()[0]
    assert p.status == "1" and p.revenue == Decimal("9") and p.net_profit == Decimal("0")
    h = D.headline_financials(profiles, D.yearly_financials(routed), bundles).collect()[0]
    assert h.revenue == Decimal("9") and h.net_profit == Decimal("6") and h.fiscal_year == "2567"
