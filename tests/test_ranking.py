"""Global numbering without one task that sorts everything."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import falling, nulls_last, number_rows, order_ranges


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_numbers_follow_the_order_in_each_group(spark, ranges):
    rng = random.Random(ranges)
    rows = [(i, "hot" if i % 4 else rng.choice(["a", None]), rng.choice([None, "x", "y", "ya", "ก", '"'])) for i in range(900)]
    df = spark.createDataFrame(rows, "id int, g string, v string").repartition(5)
    for order, key in ((nulls_last("v"), lambda r: (r[2] is None, r[2] or "")), (["v"], lambda r: (r[2] is not None, r[2] or ""))):
        got = number_rows(df, [*order, "id"], ["g"], "n", ranges)
        assert got.columns == ["id", "g", "v", "n"]
        want = set()
        for g in ("hot", "a", None):
            members = sorted((r for r in rows if r[1] == g), key=lambda r: (*key(r), r[0]))
            want |= {(*r, i + 1) for i, r in enumerate(members)}
        assert set(map(tuple, got.collect())) == want


def test_falling_order_and_no_rows(spark):
    df = spark.range(100).select((F.col("id") % 50).cast("decimal(24,4)").alias("v"), "id")
    got = number_rows(df.union(df.limit(1).selectExpr("null", "-1L")), [*falling("v"), "id"], num_ranges=4)
    ids = [r["id"] for r in got.orderBy("rank").collect()]
    assert ids == [i for v in range(49, -1, -1) for i in (v, v + 50)] + [-1]
    assert number_rows(df.limit(0), ["v", "id"]).count() == 0


def test_rows_fall_into_many_even_ranges(spark):
    df = spark.range(5000).withColumn("k", F.struct(F.when(F.col("id") % 7 > 0, F.col("id")).alias("v"), "id"))
    at = df.select("k", order_ranges(df, F.col("k"), 100).alias("at"))
    sizes = [r["count"] for r in at.groupBy("at").count().orderBy("at").collect()]
    assert len(sizes) == 100 and max(sizes) < 200
    assert [r["at"] for r in at.orderBy("k").collect()] == [i for i, n in enumerate(sizes) for _ in range(n)]
    # A row is compared with a few bounds, not with each.
    assert "filter(" not in at._jdf.queryExecution().optimizedPlan().toString()
