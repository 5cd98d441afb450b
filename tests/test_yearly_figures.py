"""Ratios, trends and dates on small made-up figures."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators.calendar import normalize_calendar
from ledgerlens.operators.dossier import financial_ratios, financial_trends


@pytest.fixture(scope="module")
def years(spark):
    rows = [("A", 2565, 100, 10, 50, 20), ("A", 2566, 200, -5, 150, 60), ("A", 2568, 0, 5, 0, 0), ("B", 2566, 80, 4, 40, None),
            ("B", 2567, 80, 4, None, 10), ("C", 2565, 1, -8, 1, 1), ("C", 2566, 1, -4, 1, 1)]
    rows = [(i, y, *(None if v is None else Decimal(v) for v in figures)) for i, y, *figures in rows]
    return spark.createDataFrame(rows, "juristic_id string, year_key int, revenue decimal(24,4), net_profit decimal(24,4), "
                                       "assets decimal(24,4), equity decimal(24,4)")


def by_year(df):
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}


def test_ratios_need_all_values_and_the_year_before(years):
    got = by_year(financial_ratios(years))
    assert got["A", 2565] == pytest.approx((1.5, 0.6, 10.0, None, None))
    assert got["A", 2566] == pytest.approx((1.5, 0.6, -2.5, -5.0, -12.5))
    # 2567 is missing, and nothing can be divided by zero.
    assert got["A", 2568] == (None,) * 5
    assert got["B", 2566] == pytest.approx((None, None, 5.0, None, None))
    assert got["B", 2567] == pytest.approx((None, None, 5.0, None, None))


def test_trends_compare_with_the_year_before(years):
    got = by_year(financial_trends(years))
    assert got["A", 2565] == got["A", 2568] == (None, None, None)
    assert got["A", 2566] == pytest.approx((100.0, -150.0, "worse"))
    assert got["B", 2567] == pytest.approx((0.0, 0.0, "same"))
    # Half the loss of the year before is better.
    assert got["C", 2566] == pytest.approx((0.0, 50.0, "better"))


def test_dates_of_all_sources_on_one_calendar(spark):
    filings = spark.createDataFrame(
        [("r", 0, 0, "2567", 2567, "[2025,1,5]", dt.date(2025, 1, 5)), ("r", 0, 1, "x", -1, "[2024,2,30]", None)],
        "run_id string, section_pos int, row_pos int, submit_year string, year_key int, submit_date_raw string, submit_date date")
    documents = spark.createDataFrame([(7, "2026-03-01T04:05:06+07:00"), (8, "soon")], "doc_id long, retrieved_at_text string")
    candles = spark.createDataFrame([(7, 3, 86_399)], "doc_id long, pos int, time_unix long")
    assert sorted(map(tuple, normalize_calendar(filings, documents, candles).collect())) == [
        ("candle_time", "7|3", "86399", "1970-01-01T23:59:59Z"),
        ("filing_date", "r|0|0", "[2025,1,5]", "2025-01-05"), ("filing_date", "r|0|1", "[2024,2,30]", None),
        ("filing_year", "r|0|0", "2567", "2024"), ("filing_year", "r|0|1", "x", None),
        ("retrieved_at", "7", "2026-03-01T04:05:06+07:00", "2026-02-28T21:05:06Z"), ("retrieved_at", "8", "soon", None)]
