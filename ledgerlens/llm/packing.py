"""Pack tokenised documents into training sequences of several lengths.

Each document is routed to the shortest tier of context sizes that holds it;
longer ones first give whole windows of the longest tier. Every tier is packed
in turn, its gaps filled from shorter tiers, the last bit with a cut. So nearly
all sequences are full at a power of two and need no padding. The sequences of a
block are dealt to steps of about equal numbers of tokens with the same mix of
lengths.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ledgerlens.session import ship_package

WINDOWS = (2048, 1024, 512, 256)
END_ID = 1
STEP_TOKENS = 1 << 16

# Documents are packed in blocks of about this many tokens.
BLOCK_TOKENS = 1 << 20

# Distinct words kept with their ids, some 100 MB per worker. Beyond this only words
# that came again are kept: most words of a large corpus occur once.
KNOWN_WORDS = 500_000


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space and marks word ends.

    Such a tokenizer encodes every word alone, so each distinct word is encoded
    once. Words of letters are encoded together and told apart by their last
    token, which carries the end mark.
    """

    # These are white space for str.split but ordinary characters here.
    ODD_SPACE = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.repeated: set[str] = set()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode unknown words, without a closing comma or stop and each core once."""
        closed = [w for w in words if w[-1] in ",." and w[-2:-1].isalpha()]
        cores = words.difference(closed)
        cores.update(w[:-1] for w in closed)
        cores.update({w[-1] for w in closed})
        cores = cores.difference(self.known)
        letters = [w for w in cores if w.isalpha()]
        if letters:
            ids = self._encode([" ".join(letters)])[0]
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(letters):
                whole, ends = ids.tobytes(), (cuts * ids.itemsize).tolist()
                self.known.update((w, whole[a:b]) for w, a, b in zip(letters, [0, *ends], ends))
                cores.difference_update(letters)
        rest = list(cores)
        self.known.update(zip(rest, (x.tobytes() for x in self._encode(rest))))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in closed)

    def _forget(self) -> None:
        """Keep words that came again since the last time, the first ones up to half of what fits."""
        again = ((w, ids) for w, ids in self.known.items() if w in self.repeated)
        self.known = dict(islice(again, KNOWN_WORDS // 2))
        self.repeated = set()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        odd = [bool(self.ODD_SPACE.search(t)) for t in texts]
        split = [[] if strange else t.split() for t, strange in zip(texts, odd)]
        words = set().union(*split)
        unknown = words.difference(self.known)
        self.repeated |= words - unknown
        if unknown:
            self._learn(unknown)
        return [self._encode([t])[0] if strange else np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
                for t, words, strange in zip(texts, split, odd)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


class Packer:
    """Packs pieces ``(length, order, document, start)``; documents are indexes of the caller's."""

    def __init__(self, windows: tuple[int, ...]) -> None:
        self.windows = sorted(windows, reverse=True)
        self.pools: dict[int, list[tuple[int, int, int]]] = {w: [] for w in self.windows}
        self.waiting = 0

    def add(self, document: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Route a document; yields the whole windows of the longest tier that it fills."""
        start, top = 0, self.windows[0]
        while length - start >= top:
            yield [(top, document, start)]
            start += top
        self._put(length - start, document, start)

    def _put(self, length: int, document: int, start: int) -> None:
        if length:
            insort(self.pools[min(w for w in self.windows if w >= length)], (length, document, start))
            self.waiting += length

    def _take(self, tier: int, at: int) -> tuple[int, int, int]:
        piece = self.pools[tier].pop(at)
        self.waiting -= piece[0]
        return piece

    def _fill(self, window: int, pieces: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        gap = window - sum(p[0] for p in pieces)
        while gap:
            for tier in self.windows:
                at = bisect_right(self.pools[tier], (gap, float("inf"), 0))
                if at:
                    pieces.append(self._take(tier, at - 1))
                    break
            else:
                # Nothing fits whole: cut the shortest piece that is left.
                tier = min(w for w in self.windows if self.pools[w])
                length, document, start = self._take(tier, bisect_left(self.pools[tier], (gap, -1, 0)))
                pieces.append((gap, document, start))
                self._put(length - gap, document, start + gap)
            gap = window - sum(p[0] for p in pieces)
        return pieces

    def pack(self) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows, tier by tier; what cannot fill one waits for more documents."""
        for tier in self.windows:
            while self.pools[tier] and self.waiting >= tier:
                yield self._fill(tier, [self._take(tier, -1)])

    def rest(self) -> Iterator[list[tuple[int, int, int]]]:
        """The last windows, each a power of two long."""
        while self.waiting:
            yield self._fill(1 << (min(self.waiting, self.windows[0]).bit_length() - 1), [])


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   windows: tuple[int, ...] = WINDOWS, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``tokenizer`` is the path of a tokenizer file that the workers can read.
    Each document's ids end with ``end_id``; null and empty texts have only that
    one. ``start`` counts the document's ids before the piece and ``offset`` those
    of the sequence. ``window`` is the sequence's length and ``step`` the training
    step it is dealt to. ``with_ids`` adds the ids themselves.
    """
    ship_package(docs.sparkSession)
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step"]
    schema = StructType([docs.schema[key], *[StructField(n, LongType()) for n in names]])
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer), Packer(windows)
        first = TaskContext.get().partitionId() << 36
        keys: dict[int, object] = {}
        ids: dict[int, np.ndarray] = {}
        count = sequences = steps = tokens = 0
        full: list[list[tuple[int, int, int]]] = []

        def block() -> pa.RecordBatch:
            """Rows of the full sequences, dealt to steps back and forth by length."""
            nonlocal sequences, steps, tokens
            full.sort(key=lambda s: -sum(p[0] for p in s))
            n = max(1, round(sum(p[0] for s in full for p in s) / STEP_TOKENS))
            rows = []
            for i, sequence in enumerate(full):
                turn, at = divmod(i, n)
                offset, window = 0, sum(p[0] for p in sequence)
                for length, document, start in sequence:
                    piece = ids[document][start:start + length]
                    rows.append((keys[document], start, length, zlib.crc32(piece), len(ids[document]),
                                 first + sequences, offset, window, first + steps + (n - 1 - at if turn % 2 else at),
                                 *([piece.astype(np.int32)] if with_ids else [])))
                    offset += length
                sequences += 1
            steps += n
            tokens = 0
            full.clear()
            held = {document for pool in packer.pools.values() for _, document, _ in pool}
            for document in ids.keys() - held:
                del ids[document], keys[document]
            types = [key_type, *[pa.int64()] * len(names), *([pa.list_(pa.int32())] if with_ids else [])]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(types), types)],
                names=schema.names)

        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field(key).type
            for i in range(0, batch.num_rows, 128):
                part = batch.slice(i, 128)
                texts = part.column(text).fill_null("").to_pylist()
                for k, encoded in zip(part.column(key).to_pylist(), encoder.encode(texts)):
                    keys[count], ids[count] = k, np.append(encoded, np.uint32(end_id)).astype("<u4")
                    full.extend(packer.add(count, len(ids[count])))
                    tokens += len(ids[count])
                    count += 1
                if tokens >= BLOCK_TOKENS:
                    full.extend(packer.pack())
                    yield block()
        full.extend(packer.pack())
        full.extend(packer.rest())
        if full:
            yield block()

    return docs.select(key, text).mapInArrow(run, schema)


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, word_tokenizer(), with_ids=False)
