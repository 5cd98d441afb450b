"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two of its boundaries, and the middle part moves to the end:
prefix, suffix, middle, or suffix, prefix, middle, each after its marker. Cuts
are drawn from a hash of the row's key, so every run gives the same result.

Boundaries are byte positions between characters (or other units) of a UTF-8
text, kept in a compressed set: one container per 65,536 positions, as a sorted
array, a bitmap or a list of runs, whichever is smallest. Running totals of the
containers' sizes lead to the one that holds the boundary of a given number, and
a search inside it gives the position. So texts are cut as bytes, undecoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import in_runs, utf8_column
from ledgerlens.session import ship_package

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1

# Of 100 texts, so many are rearranged, and of 100 of those, so many start with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20


@dataclass
class ArrayContainer:
    """Sorted members, two bytes each."""

    members: np.ndarray

    def select(self, k: int) -> int:
        return int(self.members[k])


@dataclass
class RunContainer:
    """First member of each run, and how many members lie before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


@dataclass
class BitmapContainer:
    """One bit per position; the number of members before each group of 64 speeds up the search."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        group = int(np.searchsorted(self.before, k, side="right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.bits[group * 8:group * 8 + 8], bitorder="little"))
        return group * 64 + int(inside[k - int(self.before[group])])


def container(inside: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for the positions marked in ``inside``."""
    members = np.flatnonzero(inside)
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if 4 * len(starts) <= min(2 * len(members), CONTAINER // 8):
        return RunContainer(starts.astype(np.uint16), np.searchsorted(members, starts).astype(np.uint16))
    if 2 * len(members) <= CONTAINER // 8:
        return ArrayContainer(members.astype(np.uint16))
    bits = np.packbits(np.pad(inside, (0, -len(inside) % 64)), bitorder="little")
    counts = np.unpackbits(bits).reshape(-1, 64).sum(axis=1)
    return BitmapContainer(bits, np.concatenate([[0], np.cumsum(counts)[:-1]]))


class BoundarySet:
    """A set of positions that finds its k-th smallest member without unpacking."""

    def __init__(self, inside: np.ndarray) -> None:
        parts = [inside[i:i + CONTAINER] for i in range(0, len(inside), CONTAINER)]
        self.containers = [container(part) for part in parts]
        self.totals = np.cumsum([np.count_nonzero(part) for part in parts])

    def __len__(self) -> int:
        return int(self.totals[-1]) if len(self.totals) else 0

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.totals, k, side="right"))
        return at * CONTAINER + self.containers[at].select(k - (int(self.totals[at - 1]) if at else 0))


def characters(data: np.ndarray) -> np.ndarray:
    """Marks each byte position of a UTF-8 text at which a character starts, and the end."""
    return np.append((data & 0xC0) != 0x80, True)


def lines(data: np.ndarray) -> np.ndarray:
    """Marks the start of each line and the end, to cut between lines only, as suits program code."""
    return np.concatenate([[True], data == 10]) if not len(data) or data[-1] == 10 else np.concatenate([[True], data[:-1] == 10, [True]])


def draws(seed: int, key: str) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the key alone."""
    code = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(code[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(data: np.ndarray, key: str, seed: int, boundaries: Callable) -> tuple:
    """Number of units, form, units before the middle and in it, and the new text."""
    text = data.tobytes()
    cuts = BoundarySet(boundaries(data))
    n = len(cuts) - 1
    first, last, rest, order = draws(seed, key)
    if not text or rest % 100 >= REARRANGED or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted((first % (n + 1), last % (n + 1)))
    i, j = cuts.select(a), cuts.select(b)
    parts = [(PREFIX, text[:i]), (SUFFIX, text[j:]), (MIDDLE, text[i:j])]
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    if form == "spm":
        parts[:2] = parts[1::-1]
    return n, form, a, b - a, b"".join(mark.encode() + part for mark, part in parts)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED,
                   boundaries: Callable[[np.ndarray], np.ndarray] = characters) -> DataFrame:
    """``key``, ``n`` units, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``, ``middle_chars`` and ``output``.

    Null and empty texts, and texts that hold a marker, stay as they are, as
    does one text in ten; null becomes empty. Rows with equal keys draw equal
    numbers; a null key draws as an empty one. Other columns are left out.
    ``boundaries`` marks where a text may be cut; the counts are of its units.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_runs(batch.column(2)):
                data, bounds = utf8_column(part)
                names = batch.column(1).slice(at, len(part)).to_pylist()
                rows = [rearranged(data[a:b], name, seed, boundaries)
                        for name, a, b in zip(names, bounds[:-1].tolist(), bounds[1:].tolist())]
                n, form, before, inside, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(n, pa.int64()), pa.array(form),
                     pa.array(before, pa.int64()), pa.array(inside, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    names=["key", "n", "form", "prefix_chars", "middle_chars", "output"])
                at += len(part)

    kind = docs.schema[key].dataType.simpleString()
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return docs.select(F.col(key).alias("key"), name.alias("name"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("key", key)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    parts = F.split(F.col(output), "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged, with checksums of the new text and of the one restored from it."""
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    docs = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restored_text()).alias("restored_sha256"))
