"""Exact copies of documents, found by naming their blocks.

A text is cut into blocks of fixed size. Sorting all blocks gives equal ones the
same number, their name. Then adjacent names are paired and the pairs sorted and
named in turn, until each text has one name left. Names are numbers of sorted
values, not hashes, so two texts share one if and only if they are equal.

Blocks are sorted in buckets. A block that a large share of all texts hold would
fill a bucket; the commonest blocks are therefore named apart, from a short list,
and their rows spread over all buckets. Every round of names is written once in
the shared folder, so a lost executor repeats little work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import written

BLOCK_BYTES = 4096

# No bucket's share of the values is large enough to matter to one task.
BUCKETS = 1 << 20

# So many values at most are named from the list of common ones. Any other value
# makes up less than one in so many of all.
COMMON_VALUES = 1_000


def even_spaces(text: str) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_blocks(docs: DataFrame, key: str, text: Column, block_bytes: int) -> DataFrame:
    """``key``, ``text_hash``, block number ``at``, number of blocks ``n`` and ``value``; empty texts have one block."""
    body = docs.select(F.col(key).alias("key"), text.cast("binary").alias("body"))
    last = F.greatest(F.ceil(F.octet_length("body") / block_bytes) - 1, F.lit(0)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("body", i * block_bytes + 1, F.lit(block_bytes)))
    return body.select("key", F.xxhash64("body").alias("text_hash"), (last + 1).alias("n"),
                       F.posexplode(cut).alias("at", "value"))


def name_values(rows: DataFrame) -> DataFrame:
    """Replace ``value`` by ``name``, a number that equal values share and no others have."""
    hashed = rows.withColumn("_hash", F.xxhash64("value"))
    # At most COMMON_VALUES hashes, and their values: small whatever the corpus.
    often = hashed.groupBy("_hash").count().filter("count > 1").orderBy(F.desc("count"), "_hash").limit(COMMON_VALUES)
    common = (hashed.join(F.broadcast(often), "_hash", "left_semi").agg(F.array_sort(F.collect_set("value")).alias("v"))
              .select(F.posexplode("v").alias("_common", "value")))
    spread = F.when(F.col("_common").isNull(), F.col("_hash")).otherwise(F.xxhash64("key", "text_hash", "at"))
    dealt = (hashed.join(F.broadcast(common), "value", "left")
             .withColumn("_bucket", F.pmod(spread, F.lit(BUCKETS)))
             .withColumn("value", F.when(F.col("_common").isNull(), F.col("value"))).drop("_hash"))
    place = F.dense_rank().over(Window.partitionBy("_bucket").orderBy("value"))
    return (dealt.withColumn("name", F.coalesce(-1 - F.col("_common"), place * BUCKETS + F.col("_bucket")).cast("long"))
            .drop("_common", "_bucket", "value"))


def adjacent_pairs(named: DataFrame) -> DataFrame:
    """Names 0 and 1, 2 and 3 and so on of each text as one value; 0, which names nothing, stands for a missing one."""
    side = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(0))
    return (named.groupBy("key", "text_hash", F.ceil(F.col("n") / 2).cast("int").alias("n"),
                          F.floor(F.col("at") / 2).cast("int").alias("pair"))
            .agg(F.struct(side(0).alias("left"), side(1).alias("right")).alias("value"))
            .withColumnRenamed("pair", "at"))


def text_names(docs: DataFrame, key: str, text: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One name per different ``key`` and ``text_hash``: ``round`` in which it was given, and ``name``."""
    named = written(name_values(text_blocks(docs, key, text, block_bytes)), "block_names")
    whole = lambda rows, i: rows.filter("n = 1").select("key", "text_hash", F.lit(i).alias("round"), "name")
    found = whole(named, 0)
    longest = named.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    # Each round halves the number of names, so 40 rounds would do for texts of petabytes.
    for i in range(1, (longest - 1).bit_length() + 1):
        named = written(name_values(adjacent_pairs(named.filter("n > 1"))), "block_names")
        found = found.union(whole(named, i))
    return found.distinct()


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row's group of equal texts: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are so with each run of white space as one space;
    null counts as empty. ``keep_id`` is the smallest key of the group, nulls
    aside, and ``kept`` says whether the row has it. A row that is there several
    times is counted, and returned, as often. Other columns are left out.
    """
    even = even_spaces(text)
    names = text_names(docs, key, even, block_bytes)
    rows = docs.select(F.col(key).alias("key"), even.cast("binary").alias("body")).select(
        "key", F.xxhash64("body").alias("text_hash"), F.sha2("body", 256).alias("text_sha256"))
    same = F.col("r.key").eqNullSafe(F.col("n.key")) & (F.col("r.text_hash") == F.col("n.text_hash"))
    rows = written(rows.alias("r").join(names.alias("n"), same).select("r.key", "text_sha256", "round", "name"), "text_names")
    # Written too, so that the join can split a group with a large share of all rows.
    groups = written(rows.groupBy("round", "name").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size")),
                     "text_groups")
    return rows.join(groups, ["round", "name"]).select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text no row with a smaller key has.

    Rows that repeat both key and text stay as often as they are there.
    """
    kept = exact_copies(docs, key, text).filter("kept").select(F.col(key).alias("_key"), F.col("text_sha256").alias("_text")).distinct()
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.sha2(even_spaces(text).cast("binary"), 256) == F.col("_text"))
    return docs.join(kept, same, "left_semi")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of others, and which of each group stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
