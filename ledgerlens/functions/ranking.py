"""Numbering rows in a global or per-group order without a single-task window.

``row_number()`` over a window with no partition (or a very large one) runs in
one task. ``number_rows`` cuts the order into ranges first: bounds come from a
small sample of the order columns, each row finds its range by comparing, and a
row's number is its place in the range after all rows of earlier ranges. Bounds
decide how evenly work is spread, never the result, and nothing is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled rows per range; more make the ranges more even.
SAMPLE_PER_RANGE = 20
MAX_RANGES = 1_000


def nulls_last(column: str) -> list[Column]:
    """Order parts for a column in rising order with nulls at the end."""
    return [F.col(column).isNull(), F.col(column)]


def falling(column: str) -> list[Column]:
    """Order parts for a numeric column in falling order with nulls at the end."""
    return [F.col(column).isNull(), -F.col(column)]


def order_ranges(df: DataFrame, key: Column, ranges: int) -> Column:
    """The number of the range of ``key`` (a struct) that a row falls into.

    The sample is the rows with the lowest hashes of the key: at most
    ``ranges * SAMPLE_PER_RANGE`` of them are sorted, whatever the table.
    """
    sample = df.select(key.alias("k")).orderBy(F.xxhash64("k"), "k").limit(ranges * SAMPLE_PER_RANGE)
    ordered = sample.agg(F.array_sort(F.collect_list("k")).alias("all"))
    bounds = ordered.select(F.to_json(F.filter("all", lambda _, i: (i % SAMPLE_PER_RANGE == 0) & (i > 0))).alias("b"))
    kind = ordered.schema["all"].dataType.simpleString()
    found = F.from_json(F.lit(bounds.first()["b"]), kind)
    # How many bounds are at or below the key, in halving steps: the time for a row
    # hardly grows with the ranges. Any row is comparable with the bounds, also one
    # whose parts are null.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(found, n + step - 1) <= key, n + step).otherwise(n))


def number_rows(df: DataFrame, order: list, partition_by: list | tuple = (), col: str = "rank",
                num_ranges: int | None = None) -> DataFrame:
    """Add ``col`` = 1..n in ``order`` within each ``partition_by`` group.

    ``order`` holds column names or expressions, each rising with nulls first
    (see ``nulls_last`` and ``falling`` for others). It must end in a unique
    tie-breaker for a deterministic result. ``df`` is read three times, twice for
    its order columns only, so write an expensive one first.
    """
    ranges = min(num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES)
    parts = [*map(F.col, partition_by), *(F.col(c) if isinstance(c, str) else c for c in order)]
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(parts)])
    ranged = df.withColumn("_key", key)
    ranged = ranged.withColumn("_range", order_ranges(df, key, ranges))
    groups = [F.col(c) for c in partition_by]
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group that has rows in it.
    offsets = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        F.struct(*groups, "_range").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    at = F.struct(*groups, "_range")
    place = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy("_key"))
    numbered = ranged.withColumn("_place", place).withColumn("_at", at).join(offsets, "_at")
    return numbered.withColumn(col, (F.col("_offset") + F.col("_place")).cast("bigint")).select(
        *[c for c in df.columns if c != col], col)
