"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the k smallest of a text's distinct shingle hashes. The
fingerprint of several parts together is the k smallest of theirs, so documents
fingerprinted in parts, or whole sources, are merged without their texts. Two
fingerprints estimate resemblance, containment and distinct shingle counts;
texts with fewer than k shingles are compared exactly.

Null and empty texts have the empty fingerprint, which is like itself (1.0) and
unlike all others (0.0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ledgerlens.llm.shingles import SHINGLE_WORDS, shingle_sets
from ledgerlens.session import ship_package

SKETCH_SIZE = 128


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def distinct_count(sketch: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Distinct shingles: exact below k, else estimated from the k-th smallest hash."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) * 2.0**64 / float(sketch[k - 1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Shared part of both shingle sets, judged by the k smallest hashes of their union."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    again = both[1:] == both[:-1]
    distinct = np.concatenate([[True], ~again])
    last = np.flatnonzero(distinct)[:k][-1]
    return float(np.count_nonzero(again[:last + 1])) / min(k, int(np.count_nonzero(distinct)))


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Part of a's shingles that b has too."""
    if not len(a):
        return 1.0
    union = np.union1d(a, b)[:k]
    return min(1.0, resemblance(a, b, k) * distinct_count(union, k) / distinct_count(a, k))


def compare_texts(df: DataFrame, text: str, others: dict[str, str], fingerprints: dict[str, str],
                  keep: list[str], k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint text columns of each row and compare them within the row.

    ``fingerprints`` maps text columns to the names of their fingerprint
    columns; ``others`` maps columns to the names of their resemblance to
    ``text``. Only the columns named in ``keep`` pass through.
    """
    ship_package(df.sparkSession)
    columns = list(dict.fromkeys([text, *others, *fingerprints]))
    schema = StructType([df.schema[c] for c in keep]
                        + [StructField(c, StringType()) for c in fingerprints.values()]
                        + [StructField(c, DoubleType()) for c in others.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Equal texts of a batch, such as a text and its neighbour's copy, are sketched once.
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                texts = pa.chunked_array([batch.column(f"_{c}").fill_null("") for c in columns])
                coded = texts.combine_chunks().dictionary_encode()
                sketches = [s[:k] for s in shingle_sets(coded.dictionary, size)]
                codes = coded.indices.to_numpy().reshape(len(columns), -1)
                names = [encode(s) for s in sketches]
                rows = dict(zip(columns, codes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in keep]
                    + [pa.array([names[i] for i in rows[c]], pa.string()) for c in fingerprints]
                    + [pa.array([resemblance(sketches[i], sketches[j], k)
                                 for i, j in zip(rows[text], rows[c])], pa.float64()) for c in others],
                    names=schema.names)

    return df.select(*keep, *[F.col(c).alias(f"_{c}") for c in columns]).mapInArrow(run, schema)


def fingerprint_texts(df: DataFrame, text: str = "text", name: str = "fingerprint", k: int = SKETCH_SIZE) -> DataFrame:
    """Add the fingerprint of a text column; all other columns stay."""
    ship_package(df.sparkSession)

    @F.pandas_udf(StringType())
    def fingerprint(texts):
        import pandas as pd
        return pd.Series([encode(s[:k]) for s in shingle_sets(pa.array(texts, pa.string()))], dtype=object)

    return df.withColumn(name, fingerprint(F.col(text)))


def _hashes(fingerprint: Column) -> Column:
    @F.pandas_udf(ArrayType(LongType()))
    def read(column):
        return column.map(lambda x: decode(x).view(np.int64))

    return read(fingerprint)


def merge_fingerprints(df: DataFrame, by: list[str], name: str = "fingerprint", k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per group for all its parts together.

    Copies of a hash are removed and the k smallest kept within each task
    before rows move, so a group of any size sends at most k rows per task.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf(StringType())
    def write(column):
        return column.map(lambda x: encode(np.sort(np.asarray(x, np.int64).view(np.uint64))))

    # Flipping the top bit makes signed order the unsigned order of the hashes. An
    # empty part is a null, which keeps its group but must not take a hash's place.
    smallest = Window.partitionBy(*by).orderBy(F.col("_hash").bitwiseXOR(F.lit(-(1 << 63))).asc_nulls_last())
    hashes = df.select(*by, F.explode_outer(_hashes(F.col(name))).alias("_hash")).distinct()
    kept = hashes.withColumn("_rank", F.row_number().over(smallest)).filter(F.col("_rank") <= k)
    return kept.groupBy(*by).agg(write(F.collect_list("_hash")).alias(name))
