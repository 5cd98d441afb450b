"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

A pair links when ``percent`` of the union of both shingle sets is shared. The
result loses no link and needs no list of all pairs:

1. Each text becomes its set of shingle hashes; equal sets are one set.
2. Linked sets share one of their rarest shingles. Sets that share one meet in
   the tile of the smallest of them, and large tiles are cut into blocks.
3. Shingles are hashed into groups, and each set is a point of group counts in
   an R-tree per block. The summed minima of two points bound the overlap of
   their sets. Only sets with a possible partner send their texts, and pairs that
   pass the bound, and are not connected yet, are compared exactly.
4. Connected components of the links give each document its class.

Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.grouping import gathered, sorted_groups
from ledgerlens.llm.key_filter import likely_in
from ledgerlens.llm.shingles import SHINGLE_WORDS, mix, shingle_sets
from ledgerlens.session import scratch_path, ship_package, written

MIN_PERCENT = 80

# Shingles found in COMMON_DOCS or more of about SAMPLE_DOCS documents are
# looked up last. The sample decides how fast links are found, never which.
SAMPLE_DOCS = 4_000
COMMON_DOCS = 5

BLOCK_SETS = 1_000
LEAF_SETS = 16
SIZE_BAND = 1.25


class CountTree:
    """R-tree over group-count vectors, packed by size; only upper corners are needed."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > LEAF_SETS:
            top, low, high = self.levels[-1]
            cuts = np.arange(0, len(top), LEAF_SETS)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Sets that may share ``percent`` of the union with a set of this size and these counts."""
        found = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            found = found[(low[found] * percent <= size * 100) & (high[found] * 100 >= size * percent)]
            overlap = np.minimum(top[found], point).sum(axis=1, dtype=np.int64)
            # overlap / (size + other - overlap) >= percent / 100
            found = found[overlap * (100 + percent) >= percent * (size + low[found])]
            if depth:
                found = (found[:, None] * LEAF_SETS + np.arange(LEAF_SETS)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return self.order[found]


def group_counts(s: np.ndarray) -> np.ndarray:
    """Shingles per group, for about half as many groups as shingles; a power of two."""
    groups = 1 << max(6, len(s).bit_length() - 1)
    while True:
        counts = np.bincount((s & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
        if counts.max(initial=0) < 256:
            return counts.astype(np.uint8)
        groups *= 2


def stacked(counts: list[np.ndarray]) -> np.ndarray:
    """Points of one length: groups that agree in their lower bits are added up."""
    groups = min(map(len, counts))
    points = np.stack([c.reshape(-1, groups).sum(axis=0, dtype=np.uint32) for c in counts])
    return points.astype(np.uint16) if points.max(initial=0) < 1 << 16 else points


def with_partners(counts: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray,
                  percent: int) -> np.ndarray:
    """Which sets may link with another one, between ``left`` and ``right`` (or within equal sides)."""
    kept = np.zeros(len(sizes), bool)
    # Sets of about one size are judged together, so that small ones don't coarsen the points of large ones.
    bands = np.floor(np.log(sizes) / np.log(SIZE_BAND)).astype(np.int64)
    order = right[np.argsort(sizes[right], kind="stable")]
    for own in np.unique(bands[left]):
        band = left[bands[left] == own]
        low, high = sizes[band].min() * percent, sizes[band].max() * 100
        others = order[(sizes[order] * 100 >= low) & (sizes[order] * percent <= high)]
        if not len(others):
            continue
        points = stacked([counts[i] for i in [*band, *others]])
        tree = CountTree(points[len(band):], sizes[others])
        for a, point in zip(band.tolist(), points):
            if kept[a] and kept[others].all():
                continue
            near = others[tree.search(point, int(sizes[a]), percent)]
            near = near[near != a]
            kept[near] = True
            kept[a] |= len(near) > 0
    return kept


def link_sets(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets between ``left`` and ``right`` (or within equal sides)."""
    if not len(left) or not len(right):
        return []
    sizes = np.array([len(s) for s in sets])
    points = stacked([group_counts(s) for s in sets])
    tree = CountTree(points[right], sizes[right])
    root = np.arange(len(sets))
    links = []
    for a in left.tolist():
        # In a group of near copies soon only few sets are not connected yet.
        apart = right[root[right] != root[a]]
        if not len(apart):
            continue
        if len(apart) < len(right) // 4:
            near = apart[CountTree(points[apart], sizes[apart]).search(points[a], int(sizes[a]), percent)]
        else:
            near = right[tree.search(points[a], int(sizes[a]), percent)]
        near = near[root[near] != root[a]]
        while len(near):
            b = int(near[0])
            shared = len(sets[a]) + len(sets[b]) - len(np.union1d(sets[a], sets[b]))
            if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
                links.append((a, b))
                root[root == root[b]] = root[a]
                near = near[root[near] != root[a]]
            else:
                near = near[1:]
    return links


def common_shingles(docs: DataFrame, text: str, size: int) -> dict[str, np.ndarray]:
    """Hashes and document counts of shingles that many sampled documents share.

    At most SAMPLE_DOCS documents' shingles are counted, on average, so the
    table has a bounded size whatever the corpus.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    sample = docs.select(text).filter(F.abs(F.xxhash64(text) % 1_000_000) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingle_sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], names=["key"])

    rows = (sample.distinct().mapInArrow(run, "key long").groupBy("key").count()
            .filter(F.col("count") >= COMMON_DOCS).toPandas().sort_values("key"))
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return {"keys": keys[order], "docs": rows["count"].to_numpy(np.int64)[order]}


def rare_first(s: np.ndarray, n: int, common: dict[str, np.ndarray]) -> tuple[np.ndarray, int]:
    """The n first shingles of a set, rare ones before common ones, and how many are rare."""
    if not len(common["keys"]):
        return s[:n], min(n, len(s))
    at = np.minimum(np.searchsorted(common["keys"], s), len(common["keys"]) - 1)
    known = common["keys"][at] == s
    rare = s[~known][:n]
    if len(rare) == n:
        return rare, n
    rest = s[known][np.lexsort((s[known], common["docs"][at[known]]))]
    return np.concatenate([rare, rest[:n - len(rare)]]), len(rare)


def shingle_profiles(docs: DataFrame, key: str, text: str, percent: int, size: int) -> DataFrame:
    """Per document: text hash, set size, set hash, the shingles under which to look for links, and group counts."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, rare, hot, counts = [], [], [], [], []
            for s in shingle_sets(batch.column(text), size):
                n = len(s)
                first, k = rare_first(s, n + (-n * percent // 100) + 1 if n else 0, common.value)
                sizes.append(n)
                ids.append(int(mix(np.bitwise_xor.reduce(s, keepdims=True) + mix(s.sum(keepdims=True)))
                               .view(np.int64)[0]) if n else None)
                rare.append(first[:k].view(np.int64))
                hot.append(first[k:].view(np.int64))
                counts.append(group_counts(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(hot, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                names=["id", "text_hash", "n_shingles", "set", "rare", "common", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text, F.xxhash64(text).alias("text_hash")).mapInArrow(
        run, f"id {kind}, text_hash long, n_shingles long, set long, rare array<long>, common array<long>, counts binary")


def tiles(profiles: DataFrame) -> DataFrame:
    """``tile``, ``set``: any two sets that share a looked-up shingle share a tile."""
    rare = profiles.select("set", F.explode("rare").alias("key"))
    rare = rare.withColumn("tile", F.min("set").over(Window.partitionBy("key")))
    # A common shingle can be in a third of all texts: its minimum is combined
    # within tasks, and the join splits its rows.
    common = profiles.select("set", F.explode("common").alias("key"))
    common = common.join(common.groupBy("key").agg(F.min("set").alias("tile")), "key")
    met = rare.union(common.select(rare.columns)).filter("tile <> set").select("tile", "set").distinct()
    return met.union(met.select("tile", F.col("tile")).distinct())


def comparable(members: DataFrame, percent: int) -> DataFrame:
    """Leave out sets that are too large or too small to link with any other of their tile.

    By size, a set's neighbours are the nearest to it.
    """
    by_size = Window.partitionBy("tile").orderBy("n_shingles", "set")
    smaller, larger = F.lag("n_shingles").over(by_size), F.lead("n_shingles").over(by_size)
    return (members.withColumn("_near", (smaller * 100 >= F.col("n_shingles") * percent)
                               | (F.col("n_shingles") * 100 >= larger * percent))
            .filter("_near").drop("_near"))


def blocks(members: DataFrame) -> DataFrame:
    """Cut tiles of more than BLOCK_SETS sets; any two sets of a tile share a block ``i``, ``j``."""
    cuts = members.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("n"))
    part = F.pmod(F.xxhash64("set"), F.col("n")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    return (members.join(cuts, "tile").withColumn("part", part).withColumn("other", other)
            .select("tile", "set", "id", "text_hash", "n_shingles", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))


def find_links(docs: DataFrame, profiles: DataFrame, key: str, text: str, percent: int, size: int) -> DataFrame:
    """Links ``a``, ``b`` between sets that connect all linked sets."""
    # All rows of a set have the same size and counts.
    holders = profiles.filter("set is not null").groupBy("set").agg(
        F.min(F.struct("id", "text_hash")).alias("row"), F.min("n_shingles").alias("n_shingles")).select(
            "set", "row.*", "n_shingles")
    counts = profiles.select("set", "id", "counts").dropDuplicates(["set", "id"])
    members = blocks(comparable(tiles(profiles).join(holders, "set"), percent)).join(counts, ["set", "id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["tile", "i", "j"]):
            part, i, j = group.column("part").to_numpy(), group.column("i")[0].as_py(), group.column("j")[0].as_py()
            kept = with_partners([np.frombuffer(c, np.uint8) for c in group.column("counts").to_pylist()],
                                 group.column("n_shingles").to_numpy(), np.flatnonzero(part == i),
                                 np.flatnonzero(part == j), percent)
            if kept.any():
                yield from group.drop_columns(["counts", "n_shingles"]).filter(pa.array(kept)).to_batches()

    members = gathered(members, ["tile", "i", "j"])
    schema = members.drop("counts", "n_shingles").schema
    wanted = written(members.select(*schema.names, "counts", "n_shingles").mapInArrow(search, schema), "set_partners")
    # Rows may share an id, so a set's text is known by its hash too.
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    texts = likely_in(texts, wanted, ["text_hash"])
    rows = gathered(wanted.join(texts, ["id", "text_hash"]).drop("id", "text_hash"), ["tile", "i", "j"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["tile", "i", "j"]):
            sets = list(shingle_sets(group.column("text").combine_chunks(), size))
            ids, part = group.column("set").to_numpy(), group.column("part").to_numpy()
            i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
            links = link_sets(sets, np.flatnonzero(part == i), np.flatnonzero(part == j), percent)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = MIN_PERCENT,
                    size: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    The component is named by the smallest key that links reach, the row's own
    included. Null, empty and blank texts have no shingles and link with
    nothing. Rows that share a key are judged each by its own text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "shingle_profiles")
    shingle_profiles(docs, key, text, percent, size).write.parquet(path)
    profiles = spark.read.parquet(path)
    roots = connected_components(find_links(docs, profiles, key, text, percent, size))
    rows = (profiles.select("id", "n_shingles", "set").join(roots.withColumnRenamed("node", "set"), "set", "left")
            .withColumn("root", F.coalesce("root", "set")))
    first = rows.filter("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(first, "root", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
