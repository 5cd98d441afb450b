"""List ingestion rules on small made-up responses."""

import datetime as dt
import json
from decimal import Decimal

from ledgerlens.operators import listing as L

URL = "https://registry.example.test/api/v1/company-profiles/infos"
AT = dt.datetime(2026, 3, 1, 4, 5, 6, 700000)


def responses(spark, bodies, channel="replay", status=200):
    rows = [("run-1", i + 1, None, channel, URL, status, True, b if isinstance(b, str) or b is None
             else json.dumps(b), 1, 1, 0.5, AT) for i, b in enumerate(bodies)]
    schema = ("run_id string, seq bigint, entity_id string, channel string, url string, status int, ok boolean,"
              " body string, page int, attempt int, duration_seconds double, captured_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_record_array_choice(spark):
    bodies = [
        [{"jpNo": "1"}, 5, {"jpNo": "2"}],
        {"items": [], "rows": [7, {"jpNo": "x"}], "data": [{"jpNo": "3"}]},
        [3, {"jpNo": "4"}],
        {"content": {"jpNo": "5"}},
        "not json",
    ]
    got = sorted((r.seq, r.pos) for r in L.explode_list_payloads(responses(spark, bodies)).collect())
    assert got == [(1, 0), (1, 2), (2, 0)]


def test_only_objects_are_records(spark):
    bodies = [[{}, None, [1], "{x", {"jpNo": "1"}, 2.5, True], [None, {"jpNo": "2"}], {"rows": [{}], "data": [{"jpNo": "3"}]}]
    got = sorted((r.seq, r.pos, r.record) for r in L.explode_list_payloads(responses(spark, bodies)).collect())
    assert got == [(1, 0, "{}"), (1, 4, '{"jpNo":"1"}'), (3, 0, "{}")]


def test_texts_with_escapes_and_any_white_space(spark):
    # Made-up names: quotes, backslashes, a line break and every kind of white space around them.
    names = ['a "b" \\ c', "d\ne", "\\", *(f"{chr(c)}x{chr(c)} y{chr(c)}" for c in range(1, 0x3001) if chr(c).isspace())]
    body = {"items": [{"jpNo": str(i), "jpName": n, "capAmt": f"\u3000{i},000\t"} for i, n in enumerate(names)]}
    got = {int(r.juristic_id): (r.company_name, r.registered_capital_baht)
           for r in L.normalize_companies(responses(spark, [body])).collect()}
    assert got == {i: (n.strip(), Decimal(i * 1000)) for i, n in enumerate(names)}


def test_normalize_fallbacks(spark):
    bodies = [{"contents": [
        {"jpName": "   ", "name": "ignored", "jpNo": 105500000001, "capAmt": "1,234"},
        {"jpName": 0, "name": "Second", "jpNo": "0105", "jpType": {"jpTypeDesc": "", "jpTypeAbbr": "บจ."},
         "jpStatus": {"jpStatDesc": ""}, "jpStatDesc": "ยังดำเนินกิจการอยู่", "totalIncome": " 1 234.50 "},
        {"title": "Third", "regNo": "0", "jpType": "5", "netProfit": "(100)", "totalAsset": "1.5e3",
         "totalEquity": "1e3"},
        {"jpName": "", "jpNo": ""},
        {"companyName": "Fourth", "jpTypeCode": "2", "locationProvince": {"pvDesc": " กรุงเทพมหานคร "},
         "capAmt": 5},
    ]}]
    rows = {r.pos: r for r in L.normalize_companies(responses(spark, bodies), "https://x.test").collect()}
    assert sorted(rows) == [0, 1, 2, 4]
    assert rows[0].company_name == "" and rows[0].juristic_id == "105500000001"
    assert rows[0].profile_url == "" and rows[0].registered_capital_baht == Decimal("1234")
    assert rows[0].juristic_type == "7"
    assert rows[1].company_name == "Second" and rows[1].juristic_type == "บจ."
    assert rows[1].status == "ยังดำเนินกิจการอยู่" and rows[1].total_revenue_baht == Decimal("1234.5")
    assert rows[1].profile_url == "https://x.test/company/profile/0105"
    assert rows[2].juristic_id == "0" and rows[2].juristic_type == "5"
    assert rows[2].net_profit_baht is None and rows[2].total_assets_baht == Decimal("1500")
    assert rows[2].shareholders_equity_baht is None
    assert rows[4].province == "กรุงเทพมหานคร" and rows[4].juristic_type == "2"
    assert rows[4].registered_capital_baht == Decimal("5")


def test_dedup_first_wins_and_is_idempotent(spark):
    bodies = [{"contents": [{"jpNo": "A", "jpName": "first"}, {"jpNo": "A", "jpName": "second"},
                            {"jpName": "no id"}]},
              {"contents": [{"jpNo": "B", "jpName": "b"}, {"jpNo": " A ", "jpName": "later"}]}]
    api = L.api_sightings(responses(spark, bodies))
    runs = spark.createDataFrame([("run-1", True, False)], "run_id string, filters_active boolean,"
                                 " filter_rebuilt boolean")
    once = L.dedup_companies(L.union_sources(api, api.limit(0), runs))
    got = {r.key: (r.seq, r.pos, r.company_name) for r in once.collect()}
    assert got == {"A": (1, 0, "first"), "B": (2, 0, "b")}
    twice = L.dedup_companies(once.drop("key"))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_repeated_response_counts_once(spark):
    body = {"contents": [{"jpNo": "A", "jpName": "x"}]}
    df = responses(spark, [body])
    doubled = df.unionByName(df)
    assert L.normalize_companies(doubled).count() == 1


def test_each_page_comes_from_one_source(spark):
    schema = "run_id string, source_rank int, data_from_page int, seq long, pos int, juristic_id string"
    api = spark.createDataFrame([("r", L.RANK_REPLAY, 1, 1, 0, "A"), ("r", L.RANK_REPLAY, 2, 2, 0, "B"), ("r", L.RANK_PASSIVE, 3, 3, 0, "C")], schema)
    ui = spark.createDataFrame([("r", L.RANK_UI_TABLE, 2, 9, 0, "B"), ("r", L.RANK_UI_TABLE, 2, 9, 1, "D"), ("r", L.RANK_UI_LINK, 3, 10, 0, "C")], schema)
    chosen = lambda **how: sorted((r["page"], r["source"], r["juristic_id"]) for r in L.choose_page_source(api, ui, **how).collect())
    assert chosen() == [(1, "api", "A"), (2, "api", "B"), (3, "ui", "C")]
    assert chosen(force_ui=True) == [(1, "api", "A"), (2, "ui", "B"), (2, "ui", "D"), (3, "ui", "C")]
    assert chosen(allow_ui=False) == [(1, "api", "A"), (2, "api", "B")]


def test_export_order_follows_the_sort_of_the_run(spark):
    rows = [(run, key, province, 1, seq, 0) for run in ("by-province", "as-seen")
            for seq, (key, province) in enumerate([("3", "ข"), ("2", "ก"), ("1", "ข"), ("4", None)])]
    companies = spark.createDataFrame(rows, "run_id string, key string, province string, source_rank int, seq long, pos int")
    runs = spark.createDataFrame([("by-province", " จังหวัด "), ("as-seen", None)], "run_id string, sort_label string")
    ranked = L.order_for_export(companies.withColumn("juristic_id", companies["key"]), runs).collect()
    order = lambda run: [r["key"] for r in sorted((r for r in ranked if r["run_id"] == run), key=lambda r: r["export_rank"])]
    assert order("by-province") == ["4", "2", "1", "3"] and order("as-seen") == ["3", "2", "1", "4"]
    assert sorted(r["export_rank"] for r in ranked) == [1, 1, 2, 2, 3, 3, 4, 4]
