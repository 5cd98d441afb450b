"""Remove every byte that lies in a long string found earlier in the corpus.

A byte goes if some ``length``-byte string over it also starts earlier: in a
document with a smaller id, or further up in the same one. Copies are judged on
the input, so the first of any number of copies stays.

Each string is known by the smallest hash of the short grams inside it. Neighbours
mostly share that gram and form a run, so a corpus has one row per some 35 bytes.

1. A run whose bytes as a whole occur earlier is covered. Within a task this is
   settled before rows move, so a passage of any number of documents sends one
   row per task.
2. Runs that share their gram but not all their bytes are read again and compared
   string by string. Where very many runs share a gram, each string travels by its
   own hash, and only the first of each task, so no task compares the whole group.
3. Each document drops the bytes of its covered strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import BYTE_CODES, POWERS, mix, utf8_column
from ledgerlens.session import ship_package

LENGTH = 100
GRAM = 28

# Strings are hashed in pieces of this many starts, whatever the length of a text.
PIECE = 1 << 19

# Runs that a task gathers before it settles copies among them.
GATHERED_RUNS = 1 << 20

# Runs with one gram that are compared in one task, at most.
CROWDED_RUNS = 1 << 15

# Texts that share an id are told apart, and ordered, by a few bits above the byte's position.
POSITION_BITS = 40
TEXT_TAGS = 4096

RUN = "gram long, bytes long, doc long, at long, n long"


class Hashes:
    """Hashes of any stretch of some bytes, from one pass over them."""

    # Case counts here, so capitals get codes of their own.
    CODES = np.concatenate([BYTE_CODES[:65], mix(BYTE_CODES[65:91]), BYTE_CODES[91:]])

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.CODES[data] * up[:-1], out=self.sums[1:])

    def every(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    rising = np.minimum.accumulate(blocks, axis=1).ravel()
    falling = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(falling[:n], rising[width - 1:width - 1 + n])


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings that share their smallest gram: its hash, the hash of all bytes, text, start, strings.

    Of equal grams in a string the first counts, so no string comes twice in a run.
    """
    places = np.uint64((1 << 20) - 1)
    for low in range(0, len(data) - length + 1, PIECE):
        hashes = Hashes(data[low:low + PIECE + length - 1])
        grams = hashes.every(GRAM)
        least = lowest(grams & ~places | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & places
        starts = np.arange(low, low + len(least))
        text = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + length <= offsets[text + 1]
        first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                                               | (inside[1:] != inside[:-1])]))
        last = np.concatenate([first[1:], [len(least)]])
        first, last = first[inside[first]], last[inside[first]]
        yield (grams[least[first].astype(np.int64)], hashes.between(first, last + length - 1), text[first],
               starts[first] - offsets[text[first]], last - first)


def text_runs(docs: DataFrame, length: int, covered: bool) -> DataFrame:
    """Runs of all texts: either those covered by an earlier copy in the same task, or all others."""

    def settle(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        gram, whole, doc, at, n = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((at, doc, whole, gram))
        gram, whole, doc, at, n = (c[order] for c in (gram, whole, doc, at, n))
        head = np.concatenate([[True], (gram[1:] != gram[:-1]) | (whole[1:] != whole[:-1])])
        first = np.flatnonzero(head)[np.cumsum(head) - 1]
        later = (doc != doc[first]) | (at != at[first])
        pick = later if covered else ~later
        return pa.RecordBatch.from_arrays(
            [pa.array(c[pick]) for c in (gram.view(np.int64), whole.view(np.int64), doc, at, n)],
            names=["gram", "bytes", "doc", "at", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            docs = batch.column("doc").to_numpy(zero_copy_only=False)
            tags = batch.column("tag").to_numpy(zero_copy_only=False).astype(np.int64) << POSITION_BITS
            for gram, whole, text, at, n in runs(data, offsets, length):
                held.append((gram, whole, docs[text], at + tags[text], n))
                count += len(gram)
                if count >= GATHERED_RUNS:
                    yield settle(held)
                    held, count = [], 0
        if held:
            yield settle(held)

    return docs.mapInArrow(run, RUN)


def judge_runs(found: DataFrame) -> DataFrame:
    """``covered`` where the same bytes occur earlier, ``open`` where only some of them may."""
    same_gram, same_bytes = Window.partitionBy("gram"), Window.partitionBy("gram", "bytes")
    place = F.struct("doc", "at")
    return (found.repartition("gram")
            .withColumn("kinds", F.min("bytes").over(same_gram) != F.max("bytes").over(same_gram))
            .withColumn("covered", place > F.min(place).over(same_bytes))
            .withColumn("open", ~F.col("covered") & F.col("kinds"))
            .withColumn("crowded", F.count("*").over(same_gram) > CROWDED_RUNS)
            .filter("covered or open").select("gram", "doc", "at", "n", "covered", "crowded"))


def _tagged(df: DataFrame) -> DataFrame:
    """Split ``at`` into the text's tag and the byte's position."""
    return df.select("*", F.shiftright("at", POSITION_BITS).alias("tag"),
                     F.col("at").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).alias("start"))


def _per_text(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per text with its runs; their number is bounded by the text's length."""
    return _tagged(rows).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", *columns)).alias("runs"))


def every_string(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The hash of every string within some runs, its run, and its start there."""
    sizes = np.diff(offsets) - length + 1
    run = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    if not len(run):
        return np.zeros(0, np.uint64), run, inner
    value = np.concatenate([Hashes(data[low:low + PIECE + length - 1]).every(length)
                            for low in range(0, len(data) - length + 1, PIECE)])
    return value[offsets[run] + inner], run, inner


def found_earlier(value: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which strings are not the first with their hash."""
    order = np.lexsort((place, doc, value))
    head = np.concatenate([[True], value[order][1:] != value[order][:-1]])
    first = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
    later = np.zeros(len(value), bool)
    later[order] = (doc[order] != doc[first]) | (place[order] != place[first])
    return later


def stretches(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring strings as one row: ``doc``, ``at``, ``n``."""
    begins = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)])[:len(doc)])
    return doc[begins], place[begins], np.diff(np.append(begins, len(doc)))


def compare_strings(docs: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """Covered strings (``doc``, ``at``, ``n``) within runs that share a gram."""

    names = ["gram", "doc", "at", "n", "data"]

    def split(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Strings without their bytes, by their own hashes; rows with an ``n`` are covered already."""
        docs, at, data = zip(*held)
        value, run, inner = every_string(*utf8_column(pa.array(data, pa.large_binary())), length)
        doc, place = np.array(docs, np.int64)[run], np.array(at, np.int64)[run] + inner
        later = found_earlier(value, doc, place)
        covered = stretches(doc[later], place[later])
        for key, rows in ((value[~later].view(np.int64), (doc[~later], place[~later], np.zeros(np.sum(~later), np.int64))),
                          (mix(covered[1].astype(np.uint64)).view(np.int64), covered)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, (key, *rows)), pa.nulls(len(key), pa.binary())], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in range(batch.num_rows):
                text, doc, tag = (batch.column(c)[row].as_py() for c in ("text", "doc", "tag"))
                found, data = batch.column("runs")[row].values, text.encode()
                start, n, gram, crowded = (found.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                at = start + (tag << POSITION_BITS)
                strings = [data[a:a + k + length - 1] for a, k in zip(start.tolist(), n.tolist())]
                for i in np.flatnonzero(crowded).tolist():
                    held.append((doc, int(at[i]), strings[i]))
                    if len(held) >= CROWDED_RUNS:
                        yield from split(held)
                        held = []
                alone = ~crowded
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[alone]), pa.array(np.full(alone.sum(), doc)), pa.array(at[alone]),
                     pa.array(np.zeros(alone.sum(), np.int64)),
                     pa.array([s for s, c in zip(strings, crowded) if not c], pa.binary())], names=names)
        if held:
            yield from split(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal strings have equal grams, so a block of whole gram groups is compared at once."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            gram = batch.column("gram").to_numpy()
            if held and sum(b.num_rows for b in held) >= 1 << 15:
                last = held[-1].column("gram")[-1].as_py()
                cut = int(np.searchsorted(gram, last, side="right"))
                if cut < len(gram):
                    yield from judge(held + [batch.slice(0, cut)])
                    held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield from judge(held)

    def judge(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        if not table.num_rows:
            return
        gram, docs, at, n = (table.column(c).to_numpy() for c in names[:4])
        whole = table.column("data").is_valid().to_numpy()
        single, done = ~whole & (n == 0), n > 0
        data, offsets = utf8_column(table.column("data").drop_null().combine_chunks().cast(pa.large_binary()))
        value, run, inner = every_string(data, offsets, length)
        value = np.concatenate([value, gram[single].view(np.uint64)])
        doc = np.concatenate([docs[whole][run], docs[single]])
        place = np.concatenate([at[whole][run] + inner, at[single]])
        later = found_earlier(value, doc, place)
        rows = zip(stretches(doc[later], place[later]), (docs[done], at[done], n[done]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in rows], names=["doc", "at", "n"])

    # The key is not used, but with it Spark shuffles the texts once for this join and the last one.
    wanted = docs.join(_per_text(open_runs, "n", "gram", "crowded"), ["doc", "tag"]).select("key", "doc", "tag", "text", "runs")
    strings = wanted.mapInArrow(read, "gram long, doc long, at long, n long, data binary")
    return strings.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "doc long, at long, n long")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   kept_text: str | None = None) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` and the hash of what is left.

    ``kept_text`` names a column for the remaining text; characters cut in half
    are dropped there. Keys are whole numbers; null counts as the smallest.
    Null texts are empty. Texts that share a key are ordered by their hashes, and
    equal rows count as one document.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64(body).bitwiseAND(F.lit(TEXT_TAGS - 1)).alias("tag"), body.alias("text"))
    plain = rows.select("doc", "tag", "text")
    judged = judge_runs(text_runs(plain, length, covered=False))
    covered = (text_runs(plain, length, covered=True).select("doc", "at", "n")
               .union(judged.filter("covered").select("doc", "at", "n"))
               .union(compare_strings(rows, judged.filter("not covered"), length)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row, body in enumerate(batch.column("text").to_pylist()):
                data = np.frombuffer(body.encode(), np.uint8)
                found = batch.column("runs")[row]
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    start, n = (found.values.field(i).to_numpy() for i in range(2))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                left = data[~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                results.append((len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(),
                                *([left.decode(errors="ignore")] if kept_text else [])))
            kinds = [pa.int64()] * 3 + [pa.string()] * (2 if kept_text else 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *map(pa.array, zip(*results) if results else [[]] * len(kinds), kinds)], names=names)

    names = [key, "n_bytes", "n_removed", "n_spans", "kept_sha256", *([kept_text] if kept_text else [])]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return (rows.join(_per_text(covered, "n"), ["doc", "tag"], "left").select("key", "text", "runs")
            .mapInArrow(run, schema + (f", `{kept_text}` string" if kept_text else "")))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen before."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
