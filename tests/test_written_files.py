"""What the writers store, read as plain text and read back."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerlens.sources import sinks


def test_json_documents_keep_nulls_text_and_decimals(spark, scratch):
    schema = "juristic_id string, company_name string, revenue decimal(24,4), years array<struct<year:int,note:string>>"
    rows = [("0105", "บริษัท \"ก\"\nจำกัด", Decimal("12345678901234567890.1234"), [(2567, None)]), ("0106", None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    sinks.write_json_documents(docs, f"{scratch}/json")
    lines = [line for f in Path(f"{scratch}/json").glob("part-*") for line in f.read_text("utf-8").splitlines()]
    first, second = sorted(lines)
    assert "บริษัท" in first and "12345678901234567890.1234" in first and json.loads(first)["years"] == [{"year": 2567, "note": None}]
    assert json.loads(second) == {"juristic_id": "0106", "company_name": None, "revenue": None, "years": None}
    assert sorted(sinks.read_json_documents(spark, f"{scratch}/json", docs.schema).collect()) == sorted(docs.collect())


def test_reports_are_stored_once_per_key(spark, scratch):
    reports = spark.createDataFrame([("a", "one\r\nสอง \n"), ("b", "")], "key string, report string")
    sinks.write_reports(reports, f"{scratch}/reports")
    assert sorted(map(tuple, sinks.read_reports(spark, f"{scratch}/reports").collect())) == [("a", "one\r\nสอง \n"), ("b", "")]
    assert [r["report"] for r in sinks.read_reports(spark, f"{scratch}/reports", "b").collect()] == [""]
    with pytest.raises(sinks.DuplicateReportKeyError):
        sinks.write_reports(reports.union(reports), f"{scratch}/again")
    assert not Path(f"{scratch}/again").exists()


def test_each_folder_gets_one_file_from_many_tasks(spark, scratch):
    rows = spark.range(400, numPartitions=20).selectExpr("concat('r', id % 3) AS run_id", "cast(id AS string) AS juristic_id")
    sinks.write_packed_csv(rows, f"{scratch}/by_run_csv", partition_by=["run_id"])
    sinks.write_json_documents(rows, f"{scratch}/by_run_json", partition_by=["run_id"])
    for kind in ("csv", "json"):
        files = spark.read.text(f"{scratch}/by_run_{kind}").inputFiles()
        assert len(files) == 3 and len({f.rpartition("/")[0] for f in files}) == 3
    assert sinks.read_packed_csv(spark, f"{scratch}/by_run_csv").count() == 400
