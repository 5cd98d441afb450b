"""Compress vectors to four bytes: one codebook entry for each quarter.

Components become integers, so every run gives the same codebooks and codes.
Codebooks start as the quarters of the vectors with the smallest keys; each
round gives every quarter its nearest entry and moves the entries to the mean of
their quarters. Sums are made within tasks, so only codebook-sized tables move.

The nearest entry is found by walking lists of neighbours. Each entry has a list
of all others by distance. A search starts at some entry, reads its list, and goes
over to the list of any nearer entry it meets. Entries measured once are marked.
It ends at neighbours more than twice as far from the current entry as the vector
is: by the triangle inequality none of those can be nearer.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ship_package, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# So many vectors are searched at once.
BATCH_VECTORS = 10_000

# Components are cut off at this size, 8,192 before scaling, so that floats hold all distances exactly.
LARGEST = 1 << 23


class NeighbourLists:
    """A codebook whose entries each know all others by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries.astype(np.float64)
        apart = np.stack([((self.entries - e) ** 2).sum(axis=1) for e in self.entries])
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        self.squares = (self.entries ** 2).sum(axis=1)
        # A search starts at the entry with the nearest sum of components.
        sums = self.entries.sum(axis=1)
        self.by_sum = np.argsort(sums, kind="stable")
        self.sums = sums[self.by_sum]

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and its squared distance."""
        size, rows = len(self.entries), np.arange(len(points))
        at = self.by_sum[np.minimum(np.searchsorted(self.sums, points.sum(axis=1)), size - 1)]
        best = ((points - self.entries[at]) ** 2).sum(axis=1)
        squares = (points ** 2).sum(axis=1)
        seen = np.zeros((len(points), size), bool)
        seen[rows, at] = True
        while len(rows):
            # Vectors at the same entry read its list together.
            order = np.argsort(at[rows], kind="stable")
            nearer = []
            for own in np.split(rows[order], np.flatnonzero(np.diff(at[rows[order]])) + 1):
                entry = at[own[0]]
                # Distances are squared, so twice as far is four times as much.
                near = self.order[entry, :np.searchsorted(self.apart[entry], 4 * best[own].max(), side="right")]
                near = near[~seen[own[:, None], near].all(axis=0)]
                if len(near):
                    seen[own[:, None], near] = True
                    found = self.squares[near] + squares[own, None] - 2 * points[own] @ self.entries[near].T
                    least = found.min(axis=1)
                    first = np.where(found == least[:, None], near, size).min(axis=1)
                    better = (least < best[own]) | ((least == best[own]) & (first < at[own]))
                    moved = own[better]
                    at[moved], best[moved] = first[better], least[better]
                    nearer.append(moved)
            rows = np.concatenate(nearer) if nearer else rows[:0]
        return at, best


def whole_components(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as whole numbers, held as floats."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)


def usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def first_codebooks(vectors: DataFrame, key: str, vector: str) -> np.ndarray:
    """The quarters of the vectors with the smallest keys: parts x entries x components.

    The commonest length among them is the length of all vectors.
    """
    first = vectors.select(key, vector).orderBy(key, vector).limit(ENTRIES).toArrow()
    column = first.column(1).combine_chunks()
    sizes = [len(v) for v in column]
    length = max(Counter(sizes).items(), key=lambda x: (x[1], x[0]))[0] if sizes else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    column = column.filter(pa.array([n == length for n in sizes], pa.bool_()))
    return whole_components(column, max(length, 1)).reshape(len(column), PARTS, -1).transpose(1, 0, 2) if length else np.zeros((PARTS, 0, 0))


def move_entries(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(book) for book in codebooks]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_VECTORS):
                rows = whole_components(batch.column(0).slice(i, BATCH_VECTORS), parts * width).reshape(-1, parts, width)
                for p, book in enumerate(lists):
                    codes, _ = book.search(rows[:, p])
                    order = np.argsort(codes, kind="stable")
                    used, starts = np.unique(codes[order], return_index=True)
                    sums[p, used, :width] += np.add.reduceat(rows[order, p].astype(np.int64), starts)
                    sums[p, used, width] += np.diff(np.append(starts, len(codes)))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "n"])

    # One row per component of the codebooks at most.
    totals = vectors.select(vector).mapInArrow(run, "at long, n long").groupBy("at").agg(
        F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect()
    sums = np.zeros(codebooks.size + parts * entries, object)
    for row in totals:
        sums[row["at"]] = int(row["n"])
    sums = sums.reshape(parts, entries, width + 1)
    moved = codebooks.copy()
    for p, e in zip(*np.nonzero(sums[:, :, width])):
        moved[p, e] = [n // sums[p, e, width] for n in sums[p, e, :width]]
    return moved


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks of usable vectors after ROUNDS rounds over all of them."""
    ship_package(vectors.sparkSession)
    codebooks = first_codebooks(vectors, key, vector)
    if codebooks.size:
        vectors = vectors.filter(F.size(vector) == PARTS * codebooks.shape[2])
        for _ in range(ROUNDS):
            codebooks = move_entries(vectors, vector, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, keep: list[str], vector: str = "embedding") -> DataFrame:
    """The columns ``keep``, ``code`` (one byte per part) and ``error``, the squared distance to what the code stands for.

    Vectors of another length than the codebooks' are left out.
    """
    ship_package(vectors.sparkSession)
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(book) for book in codebooks if len(book)]
        for whole in batches:
            for batch in (whole.slice(i, BATCH_VECTORS) for i in range(0, whole.num_rows, BATCH_VECTORS)):
                rows = whole_components(batch.column(len(keep)), parts * width).reshape(-1, parts, width)
                found = [book.search(rows[:, p]) for p, book in enumerate(lists)]
                codes = np.stack([codes for codes, _ in found], 1).astype(np.uint8)
                error = sum(distance for _, distance in found).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(keep)], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    names=[*(f"_{i}" for i in range(len(keep))), "code", "error"])

    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    rows = vectors.filter((F.size(vector) == parts * width) & (F.size(vector) > 0)).select(*kept, F.col(vector).alias("_vector"))
    schema = ", ".join([*(f"_{i} {vectors.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)), "code binary", "error long"])
    return rows.mapInArrow(run, schema).withColumnsRenamed({f"_{i}": c for i, c in enumerate(keep)})


def decode_vectors(codes: list[bytes], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for."""
    index = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, len(codebooks))
    return np.concatenate([book[index[:, p]] for p, book in enumerate(codebooks)], axis=1) / SCALE


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``code`` in hex digits, ``error``, ``label_error`` and ``codebooks_sha256`` of each usable vector.

    Rows without a vector, or with a null or non-finite component, are left out,
    as are vectors of an unusual length. ``label_error`` is the error summed over
    all rows with the row's label; null is a label of its own. Rows that repeat a
    key are all coded. Other columns are left out.
    """
    vectors = vectors.filter(usable(F.col(vector)))
    codebooks = fit_codebooks(vectors, key, vector)
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    rows = written(encode_vectors(vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), vector),
                                  codebooks, ["key", "label"], vector), "vector_codes")
    totals = written(rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return rows.alias("r").join(totals.alias("t"), F.col("r.label").eqNullSafe(F.col("t.label"))).select(
        F.col("key").alias(key), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings and how much they lose."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
