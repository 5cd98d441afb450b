"""The company master, peers, stocks and collection plans on small made-up rows."""

import datetime as dt
import json
import random
import statistics
from decimal import Decimal

from ledgerlens.operators import registry, stocks

A, B, C, NEW = "0105000000001", "0105000000002", "0105000000003", "0105000000009"
AMOUNTS = ", ".join(f"{c} decimal(24,4)" for c in registry.AMOUNT_COLUMNS)
VALUES = f"company_name string, status string, province string, {AMOUNTS}"


def day(n):
    return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)


def sightings(spark, rows):
    """Rows of ID, day, run, name, status, province and capital."""
    table = [(i, None if n is None else day(n).replace(tzinfo=None), run, name, status, province,
              None if cap is None else Decimal(cap), None, None, None, None) for i, n, run, name, status, province, cap in rows]
    schema = f"juristic_id string, data_retreive_at timestamp_ntz, run_id string, {VALUES}"
    labels = spark.createDataFrame([("status", "active", "1"), ("status", "running", "1b"), ("province", "x", "2")],
                                   "dimension string, label string, code string")
    return registry.dated_sightings(spark.createDataFrame(table, schema), labels)


def test_registry_takes_later_values_and_settles(spark):
    seen = sightings(spark, [
        (A, 5, "r1", "old name", "1", "", "7"), (A, 6, "r1", "lost tie", "1", "", None), (A, 6, "r2", "new name", "2", "", None),
        (B, 1, "r1", "too early", "1", "p", "9"), (NEW, 3, "r1", "fresh", "1", "", None), ("12", 9, "r1", "short id", "", "", None)])
    old = [(i, f"name {i[-1]}", "closed", "p1", Decimal(5), None, None, None, None, day(2)) for i in (A, B, C)]
    master = spark.createDataFrame(old, f"juristic_id string, {VALUES}, updated_at timestamp")
    once = registry.refresh_registry(master, seen)
    got = {r["juristic_id"]: (r["company_name"], r["status"], r["province"], r["registered_capital_baht"], r["change"]) for r in once.collect()}
    assert got == {A: ("new name", "closed", "p1", Decimal(5), "updated"), B: ("name 2", "closed", "p1", Decimal(5), "unchanged"),
                   C: ("name 3", "closed", "p1", Decimal(5), "unchanged"), NEW: ("fresh", "active", None, None, "new")}
    twice = registry.refresh_registry(once.drop("change"), seen)
    assert {r["change"] for r in twice.collect()} == {"unchanged"}
    assert sorted(map(tuple, twice.drop("change").collect())) == sorted(map(tuple, once.drop("change").collect()))


def test_history_has_a_version_per_change(spark):
    seen = sightings(spark, [(A, 1, "r1", "one", "1", "", None), (A, 2, "r2", "one", "", "p", None), (A, 3, "r3", "", "1", "p", None),
                             (A, 4, "r4", "two", "1", "p", "3"), (A, 4, "r3", "lost tie", "1", "p", "3"), (B, None, "r1", "no time", "", "", None)])
    rows = registry.build_company_history(seen).orderBy("version").collect()
    assert [(r["version"], r["valid_from"] and r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["sightings"], r["company_name"],
             r["status"], r["province"]) for r in rows] == [
        (1, rows[0]["valid_from"].day, rows[1]["valid_from"].day, 1, "one", "active", None),
        (2, rows[1]["valid_from"].day, rows[2]["valid_from"].day, 2, "one", "active", "p"),
        (3, rows[2]["valid_from"].day, None, 1, "two", "active", "p")]


def test_peers_match_plain_medians(spark):
    rng = random.Random(2)
    rows = [(f"{i:013}", rng.choice("xy") if i else "alone", "S", rng.choice([None, Decimal(0), *map(Decimal, range(1, 9))]),
             rng.choice([None, Decimal(-1), Decimal(2)])) for i in range(200)]
    rows[0] = (*rows[0][:3], Decimal(5), None)
    table = spark.createDataFrame(rows, "juristic_id string, business_type_code string, business_size_code string, "
                                        "total_revenue_baht decimal(24,4), net_profit_baht decimal(24,4)")
    margin = lambda r: None if r[4] is None or not r[3] else float(r[4]) / float(r[3]) * 100
    want = {}
    for r in rows:
        if r[3] is None:
            continue
        peers = [p for p in rows if p[1] == r[1] and p[3] is not None]
        margins = [margin(p) for p in peers if margin(p) is not None]
        own = margin(r)
        want[r[0]] = (own, len(peers), statistics.median(float(p[3]) for p in peers), statistics.median(margins) if margins else None,
                      sum(p[3] < r[3] for p in peers) / (len(peers) - 1) if len(peers) > 1 else None,
                      sum(m < own for m in margins) / (len(margins) - 1) if own is not None and len(margins) > 1 else None)
    got = {r[0]: tuple(r)[1:] for r in registry.benchmark_companies(table).collect()}
    assert got == want


def test_stocks_are_compared_by_their_days(spark):
    closes = [10, 12, 6, 9]
    trades = [("aa ", i, day(i + 2), Decimal(p), 100) for i, p in enumerate(closes)] + [("AA", 3, day(5), Decimal(9), 100), ("BB", 9, day(2), Decimal(4), 100)]
    profiles = [("r1", "AA", "old"), ("r2", "aa", "tech"), ("r1", "CC", "tech"), ("r1", "DD", None)]
    quotes = [("AA", 9.0, 10.0), ("CC", 1.0, 30.0), ("DD", 2.0, 5.0), ("EE", 3.0, -1.0)]
    rows = {r["symbol"]: r for r in stocks.build_stock_screen(
        spark.createDataFrame(profiles, "run_id string, symbol string, sector string"),
        spark.createDataFrame(quotes, "symbol string, last_price double, pe double"),
        spark.createDataFrame(trades, "symbol string, trade_id long, ts timestamp, price decimal(18,4), volume long")).collect()}
    assert set(rows) == {"AA", "BB", "CC", "DD", "EE"}
    a = rows["AA"]
    assert (a["sector"], a["days"], a["pe_to_sector"], a["max_drawdown_pct"]) == ("tech", 4, 0.5, 50.0)
    assert abs(a["return_pct"] + 10) < 1e-9 and abs(a["volatility_pct"] - 100 * statistics.stdev([0.2, -0.5, 0.5])) < 1e-9
    assert (rows["BB"]["days"], rows["BB"]["volatility_pct"], rows["BB"]["max_drawdown_pct"]) == (1, None, 0.0)
    assert (rows["CC"]["pe_to_sector"], rows["CC"]["days"], rows["CC"]["avg_value"]) == (1.5, 0, None)
    assert rows["DD"]["pe_to_sector"] is None and rows["EE"]["pe_to_sector"] is None


def responses(spark, rows):
    """Rows of run, seq, page, sort parameter, status and company IDs."""
    table = [(run, seq, page, "replay", f"https://x.test/api?page={page}{sort}", status, json.dumps({"items": [{"jpNo": i, "jpName": "n"} for i in ids]}),
              day(1)) for run, seq, page, sort, status, ids in rows]
    return spark.createDataFrame(table, "run_id string, seq long, page int, channel string, url string, status int, body string, captured_at timestamp")
