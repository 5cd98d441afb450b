"""Total-page hints on made-up bodies and pages."""

from pyspark.sql import functions as F

from ledgerlens.operators.listing import explode_list_records
from ledgerlens.operators.pages import total_page_hints


def test_first_positive_hint_in_search_order(spark):
    bodies = {
        1: '{"totalPages": 0, "data": {"result": {"pageCount": 9}, "totalPage": "12"}}',
        2: '{"meta": {"pagesCount": 4}, "result": {"data": {"totalPages": 8}}}',
        3: '{"totalPages": "many"}',
        4: '[{"totalPages": 5}]',
        5: "not json",
    }
    rows = [("r", seq, body) for seq, body in bodies.items()] + [("r", 1, bodies[1]), ("other", 1, '{"totalPages": 3}')]
    responses = spark.createDataFrame(rows, "run_id string, seq long, body string")
    pages = spark.createDataFrame([("r", 6, "1 / 1,200"), ("r", 7, "1 / 8"), ("r", 8, None)],
                                  "run_id string, seq long, pager_text string")
    runs = spark.createDataFrame([("r",)], "run_id string")
    got = sorted((r.seq, r.origin, r.hint, r.hint_source, r.mismatch) for r in total_page_hints(responses, pages, runs).collect())
    assert got == [
        (1, "json", 12, "data.totalPage", False),
        (2, "json", 8, "result.data.totalPages", False),
        (3, "json", None, None, False),
        (6, "ui", 1200, "pager", True),
        (7, "ui", 8, "pager", False),
        (8, "ui", None, None, False),
    ]


def test_bodies_of_one_file_are_read_in_several_tasks(spark):
    bodies = spark.range(200, numPartitions=1).selectExpr(
        "'r' AS run_id", "id AS seq", "200 AS status", "1 AS page", "'replay' AS channel", "'u' AS url",
        "timestamp'2026-01-01' AS captured_at", """'[{"jpNo":"1"}]' AS body""")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert explode_list_records(bodies).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
