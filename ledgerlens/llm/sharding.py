"""Shuffle a corpus into shards with two passes and bounded memory.

The first pass scatters rows over buckets that fit in memory, by seeded hashes
of their keys. The second shuffles each bucket in memory (``shuffle`` is a
Fisher-Yates shuffle) and numbers its rows after those of the shard's earlier
buckets. Key and shard count alone decide a row's shard, and one more shard takes
rows only into itself. The same rows and seed always give the same order, whatever
the cluster and however often a task is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
BUCKET_BYTES = 64 << 20
SEED = 20_011

# Buckets are shuffled in one task each, up to this many tasks.
MOST_TASKS = 100_000


def _weights(key: str, first: int, last: int, seed: int) -> Column:
    """The highest of the key's weights for shards first to last, with its shard."""
    weight = lambda s: F.struct(F.xxhash64(F.lit(seed), s, F.col(key)).alias("weight"), s.cast("int").alias("shard"))
    return F.array_max(F.transform(F.sequence(F.lit(first), F.lit(last)), weight))


def shuffle_into_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS,
                        seed: int = SEED, bucket_bytes: int = BUCKET_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Each row's shard and its slot there, in shuffled order.

    ``keep`` names the columns to carry along (all by default); the result adds
    ``size`` (bytes of the text, none for null, plus 8), ``text_crc32``, ``law``,
    ``shard``, ``slot`` (from 0 without gaps) and ``grown_shard``, the shard if
    there were one more. Rows with equal keys share a shard.
    """
    added = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.struct(*keep).alias("row"), F.col(key).alias("key"),
                       (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = -(-total // (shards * bucket_bytes)) or 1
    best = _weights("key", 0, shards - 1, seed)
    # Rows of one key can be many; their texts spread them over the shard's buckets.
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "key", "text_crc32"), F.lit(buckets)).cast("int")
    rows = (rows.withColumn("best", best).withColumn("shard", F.col("best.shard")).withColumn("bucket", bucket)
            .withColumn("grown_shard", F.greatest("best", _weights("key", shards, shards, seed))["shard"]))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
               .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    carried = F.struct(F.xxhash64("key", "text_crc32").alias("order"), "size", "text_crc32", "grown_shard", "row")
    # ``shuffle`` draws by its seed, the task's number and what the task shuffled before. A stated
    # number of tasks, which Spark doesn't merge, and sorted buckets fix both.
    filled = (rows.repartition(min(shards * buckets, MOST_TASKS), "shard", "bucket").groupBy("shard", "bucket")
              .agg(F.collect_list(carried).alias("rows")).sortWithinPartitions("shard", "bucket"))
    shuffled = F.shuffle(F.array_sort("rows", lambda a, b: F.when(a["order"] < b["order"], -1).when(
        a["order"] > b["order"], 1).otherwise(0)), seed)
    return (filled.select("shard", "bucket", shuffled.alias("rows")).join(offsets, ["shard", "bucket"])
            .select("shard", "offset", F.posexplode("rows"))
            .select("col.row.*", "col.size", "col.text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("pos")).alias("slot"), "col.grown_shard"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """One folder per shard; its files hold whole buckets in shuffled order."""
    shuffled.write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shuffle_into_shards(docs, keep=["doc_id"])
