"""Leave out rows before a shuffle that a join would drop after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table of keys has one bit per hash value: 8 MB whatever the number of keys.
BITS = 1 << 26
PAGE_BITS = 1 << 15


def likely_in(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` may equal those of a row of ``keys``.

    None that do are left out. Of the others about one stays for every BITS / n,
    for n different keys, so a join must follow. With so many keys that all bits
    are set, every row stays.
    """
    def bit(df: DataFrame) -> DataFrame:
        values = [F.col(c).cast(rows.schema[c].dataType) for c in columns]
        return df.withColumn("_bit", F.pmod(F.xxhash64(*values), F.lit(BITS))).withColumn(
            "_page", F.floor(F.col("_bit") / PAGE_BITS)).withColumn("_bit", F.col("_bit") % PAGE_BITS)

    pages = bit(keys.select(*columns)).groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.substring("_bits", (F.floor(F.col("_bit") / 8) + 1).cast("int"), F.lit(1))
    is_set = F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0
    return bit(rows).join(F.broadcast(pages), "_page").filter(is_set).select(*rows.columns)
