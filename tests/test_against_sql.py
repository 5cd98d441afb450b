"""Jobs whose result plain SQL can state, compared with that SQL over the landed tables."""

import os

import pytest

from helpers import assert_same, duck
from ledgerlens.plans import dossier, exports, listing, market, screening


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    """The scale folder, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_build_candles(spark, sf_dir, con):
    assert_same(market.build_candles(spark, sf_dir), con, market.BUILD_CANDLES_SQL)


def test_sort_companies(spark, sf_dir, con):
    assert_same(screening.sort_companies(spark, sf_dir, "ทุนจดทะเบียน"), con, screening.SORT_BY_CAPITAL_SQL)


def test_screen_result_size(spark, sf_dir, con):
    assert_same(screening.screen_result_size(spark, sf_dir), con, screening.DEFAULT_SCREEN_SIZE_SQL)


def test_screen_companies(spark, sf_dir, con, scratch):
    df = screening.screen_companies(spark, sf_dir, export_path=scratch + "/screen")
    assert_same(df, con, screening.DEFAULT_SCREEN_SQL)


def test_classify_responses(spark, sf_dir, con):
    assert_same(listing.classify_responses(spark, sf_dir), con, listing.CLASSIFY_RESPONSES_SQL)


def test_last_n_candles(spark, sf_dir, con):
    assert_same(market.last_n_candles(spark, sf_dir), con, market.LAST_N_CANDLES_SQL)


def test_search_companies(spark, sf_dir, con):
    assert_same(screening.search_companies(spark, sf_dir), con, screening.SEARCH_TRADING_SQL)


def test_filter_by_ranges(spark, sf_dir, con):
    assert_same(screening.filter_by_ranges(spark, sf_dir), con, screening.DEFAULT_RANGES_SQL)


def test_filter_by_facets(spark, sf_dir, con):
    assert_same(screening.filter_by_facets(spark, sf_dir), con, screening.DEFAULT_FACETS_SQL)


def test_expand_company_years(spark, sf_dir, con):
    assert_same(dossier.expand_company_years(spark, sf_dir), con, dossier.EXPAND_COMPANY_YEARS_SQL)


def test_lookup_companies(spark, sf_dir, con):
    assert_same(dossier.lookup_companies(spark, sf_dir), con, dossier.LOOKUP_TOP_REVENUE_SQL)


def test_unnest_candles(spark, sf_dir, con):
    assert_same(market.unnest_candles(spark, sf_dir), con, market.UNNEST_CANDLES_SQL)


def test_collection_coverage_dossiers(spark, sf_dir, con):
    df = exports.collection_coverage(spark, sf_dir)
    assert_same(df, con, exports.DOSSIER_COVERAGE_SQL, ["province", "companies", "with_dossier"])


def test_top_shareholders(spark, sf_dir, con):
    assert_same(market.top_shareholders(spark, sf_dir), con, market.TOP_SHAREHOLDERS_SQL)


def test_trading_history_summary(spark, sf_dir, con):
    assert_same(market.trading_history_summary(spark, sf_dir), con, market.TRADING_HISTORY_SQL)


def test_route_responses(spark, sf_dir, con):
    assert_same(dossier.route_responses(spark, sf_dir), con, dossier.ROUTE_RESPONSES_SQL)


def test_capture_status(spark, sf_dir, con):
    assert_same(dossier.capture_status(spark, sf_dir), con, dossier.CAPTURE_STATUS_SQL)


def test_assemble_company_bundles(spark, sf_dir, con):
    df = dossier.assemble_company_bundles(spark, sf_dir)
    cols = [c for c in df.columns if c != "financial_section_keys"]
    assert_same(df, con, dossier.ASSEMBLE_BUNDLES_SQL, cols)
    got = {r.run_id: list(r.financial_section_keys) for r in df.collect()}
    want = {r[0]: list(r[1]) for r in con.sql(
        "select run_id, financial_section_keys from (" + dossier.ASSEMBLE_BUNDLES_SQL + ")").fetchall()}
    assert got == want


def test_resolve_page_numbers(spark, sf_dir, con):
    assert_same(listing.resolve_page_numbers(spark, sf_dir), con, listing.RESOLVE_PAGE_NUMBERS_SQL)


def test_read_company_bundles(spark, sf_dir, con):
    df = dossier.read_company_bundles(spark, sf_dir)
    assert_same(df, con, dossier.READ_BUNDLES_SQL, ["path", "ok", "error", "others_count", "source_status"])
    got = {r.path: r.financial_section_keys for r in df.collect()}
    want = {r[0]: r[1] for r in con.sql("select path, financial_section_keys from (" + dossier.READ_BUNDLES_SQL + ")")
            .fetchall()}
    assert {k: list(v) if v is not None else None for k, v in got.items()} == \
        {k: list(v) if v is not None else None for k, v in want.items()}
    assert df.filter("ok and profile is null and financial is null").count() <= df.filter("ok").count()


def test_read_market_documents(spark, sf_dir, con):
    df = market.read_market_documents(spark, sf_dir)
    assert_same(df, con, market.READ_MARKET_DOCUMENTS_SQL,
                ["doc_id", "parsed", "symbol", "retrieved_at", "last", "pe", "eps", "market_status", "candle_count"])
    got = {r.doc_id: r.closes for r in df.collect()}
    want = {r[0]: r[1] for r in con.sql("select doc_id, closes from (" + market.READ_MARKET_DOCUMENTS_SQL + ")")
            .fetchall()}
    assert {k: list(v) if v is not None else None for k, v in got.items()} == \
        {k: list(v) if v is not None else None for k, v in want.items()}


def test_build_market_snapshots(spark, sf_dir, con):
    assert_same(market.build_market_snapshots(spark, sf_dir), con, market.BUILD_MARKET_SNAPSHOTS_SQL)


def test_market_snapshots(spark, sf_dir, con):
    assert_same(market.market_snapshots(spark, sf_dir), con, market.MARKET_SNAPSHOTS_SQL)


def test_recent_corporate_actions(spark, sf_dir, con):
    assert_same(market.recent_corporate_actions(spark, sf_dir), con, market.RECENT_CORPORATE_ACTIONS_SQL)


def test_assemble_securities_sections_present(spark, sf_dir, con):
    df = market.assemble_securities(spark, sf_dir)
    cols = ["profile", "info", "overview", "shareholder", "corporate_action", "historical"]
    got = sorted((r.run_id, r.symbol, *[r[c] is not None for c in cols]) for r in df.collect())
    want = sorted((r[0], r[1], *[v is not None for v in r[2:]]) for r in con.sql(
        "select run_id, symbol, " + ", ".join(cols) + " from (" + market.ASSEMBLE_SECURITIES_SQL + ")").fetchall())
    assert got == want


def test_latest_candle(spark, sf_dir, con):
    assert_same(market.latest_candle(spark, sf_dir), con, market.LATEST_CANDLE_SQL)


def test_security_profiles(spark, sf_dir, con):
    df = market.security_profiles(spark, sf_dir)
    cols = [c for c in df.columns if c != "indices"]
    assert_same(df, con, market.SECURITY_PROFILES_SQL, cols)
    got = {r.run_id: r.indices for r in df.collect()}
    want = {r[0]: r[1] for r in con.sql("select run_id, indices from (" + market.SECURITY_PROFILES_SQL + ")").fetchall()}
    assert {k: list(v) if v is not None else None for k, v in got.items()} == \
        {k: list(v) if v is not None else None for k, v in want.items()}


def test_resolve_codes(spark, sf_dir, con):
    assert_same(screening.resolve_codes(spark, sf_dir), con, screening.RESOLVE_DEFAULT_CODES_SQL)


def test_paginate_companies(spark, sf_dir, con):
    assert_same(screening.paginate_companies(spark, sf_dir), con, screening.PAGINATE_DEFAULT_SQL)


def test_filing_history(spark, sf_dir, con):
    assert_same(dossier.filing_history(spark, sf_dir), con, dossier.FILING_HISTORY_SQL)


def test_latest_filing(spark, sf_dir, con):
    assert_same(dossier.latest_filing(spark, sf_dir), con, dossier.LATEST_FILING_SQL)


def test_yearly_financials(spark, sf_dir, con):
    assert_same(dossier.yearly_financials(spark, sf_dir), con, dossier.YEARLY_FINANCIALS_SQL)


def test_latest_statement(spark, sf_dir, con):
    assert_same(dossier.latest_statement(spark, sf_dir), con, dossier.LATEST_STATEMENT_SQL)
