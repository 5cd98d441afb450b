"""Rules that hold for odd collected data: missing pages, padded text, unknown labels, other intervals."""

from datetime import datetime

from pyspark.sql import functions as F

from ledgerlens.operators import market, screen
from ledgerlens.session import apply_defaults
from ledgerlens.sources import sinks


def test_packed_csv_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" 0105 ", "\tName  ")], "juristic_id string, company_name string")
    sinks.write_packed_csv(rows, str(tmp_path / "csv"))
    back = sinks.read_packed_csv(spark, str(tmp_path / "csv")).select("juristic_id", "company_name").collect()
    assert [tuple(r) for r in back] == [(" 0105 ", "\tName  ")]


def test_candles_of_any_length_start_at_bangkok_midnight(spark):
    trades = spark.createDataFrame(
        [("A", 1, datetime(2026, 2, 2, 18, 30), 10, 100)], "symbol string, trade_id long, ts timestamp, p int, volume long"
    ).withColumn("price", F.col("p").cast("decimal(18,4)"))
    starts = {i: market.build_candles(trades, i).select(F.date_format("bar_start", "dd HH:mm")).first()[0]
              for i in ("4 hours", "12 hours", "1440 minutes", "1 day", "5 minutes")}
    assert starts == {"4 hours": "02 17:00", "12 hours": "02 17:00", "1440 minutes": "02 17:00",
                      "1 day": "02 17:00", "5 minutes": "02 18:30"}


def test_facets_without_a_known_code_match_nothing(spark):
    rows = spark.createDataFrame([("1",)], "status_code string")
    assert rows.filter(screen.facet_predicate({"status": {"1"}})).count() == 1
    assert rows.filter(screen.facet_predicate({"status": set()})).count() == 0


def test_objects_with_repeated_keys_are_json(spark):
    apply_defaults(spark)
    row = spark.range(1).select(F.try_parse_json(F.lit('{"a": 1, "a": 2}')).alias("v"))
    assert row.select(F.try_variant_get("v", "$.a", "int")).first()[0] == 2
