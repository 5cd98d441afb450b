"""Worked examples of the jobs' rules on small rows built here."""

import json
from ledgerlens.operators import market as M

PAGE_LOG = ("run_id string, page int, ok boolean, status int, rows int, appended_rows int, skipped_rows int,"
            " attempts int, duration_seconds double")


def test_latest_candle_is_last_position(spark):
    doc = {"symbol": "abc", "candlestick": {"time": [3, 1, 2], "open": [1.0, 2.0, 3.0], "high": [1.0, 2.0, 3.0],
                                            "low": [1.0, 2.0, 3.0], "close": [1.0, 2.0, 3.0],
                                            "volume": [1, 2, 3]}}
    docs = spark.createDataFrame([(1, "a", json.dumps(doc)), (2, "b", '{"symbol": "x", "candlestick": '),
                                  (3, "c", json.dumps({"symbol": "y"}))], "doc_id bigint, path string, doc string")
    got = [(r.doc_id, r.pos, r.time_unix, r.close) for r in M.latest_candle(docs).collect()]
    assert got == [(1, 2, 2, 3.0)]
