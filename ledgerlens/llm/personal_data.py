"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (byte range, card checksum, digit count) find
what is certain. Looser generators then propose overlapping spans: spelled-out
e-mail addresses, numbers without a country code, odd separators. Boosted trees
judge them by format and context alone. They learn on a sample of the corpus: right
are its certain spans rewritten in loose forms, wrong is what else is proposed. A proposal is redacted too if its
probability reaches its kind's threshold, the lowest at which proposals of the
other half of the sample were right often enough.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.llm.boosted_trees import BoostedTrees
from ledgerlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")

# The trees learn from at most this many proposals, from about this many texts.
SAMPLE_SPANS = 20_000
SAMPLE_TEXTS = 30_000

# Part of the proposals above a threshold that must be right.
LEAST_PRECISION = 0.98
LEAST_CONFIRMED = 20

Span = tuple[int, int, int]  # start, kind, end

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE = (
    (0, re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[\[(]? ?(?:@|\bat\b) ?[\])]? ?[\w-]{1,64}"
                   r"(?: ?[\[(]? ?(?:\.|\bdot\b) ?[\])]? ?[\w-]{2,64}){1,4}(?<=[a-z])")),
    (1, re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![0-9.])")),
    (2, re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{2,6}){2,4}(?![0-9])")),
    (3, re.compile(r"(?<![0-9])(?:\+|00)?[ (]{0,2}[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![0-9])")),
)

# Every loose e-mail address holds this: a sign or "at", then a name and a dot in some form.
MAIL_SIGN = re.compile(r"(?:@|at\b) ?[\])]? ?[\w-]{1,64} ?[\[(]? ?(?:\.|dot\b)")

CONTEXT = tuple(re.compile(p, re.I) for p in (
    r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|master|credit|pay", r"tel|phone|call|mobile|fax|cell"))

SEPARATORS = " -.()/,@+"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Certain spans, by start and kind; matches that fail their check are passed over."""
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        # The mailbox is the run before the sign, but not what an earlier match took.
        start = at
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            spans.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def propose(text: str, kinds: frozenset[int] = frozenset(range(len(KINDS)))) -> list[Span]:
    """Everything that looks like personal data; spans of different kinds may overlap."""
    if 0 in kinds and not MAIL_SIGN.search(text):
        kinds = kinds - {0}
    return [(m.start(), kind, m.end()) for kind, pattern in LOOSE if kind in kinds for m in pattern.finditer(text)]


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a span, without the checks of the strict rules."""
    start, kind, end = span
    found, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    groups = re.findall(r"[0-9]+", found)
    return [kind, len(found), sum(map(len, groups)), len(groups), len(groups[0]) if groups else 0,
            len(groups[-1]) if groups else 0, sum(map(str.isalpha, found)), *map(found.count, SEPARATORS),
            float(before[-1:].isalnum()), float(before[-1:] in "\"'=/:#"), float(after.isalnum()),
            *[float(bool(p.search(before))) for p in CONTEXT]]


def overlaps(a: Span, b: Span) -> bool:
    return a[0] < b[2] and b[0] < a[2]


def loose_form(found: str, kind: int) -> str:
    """A certain span as people also write it, such as without a plus or with "at" and "dot"."""
    form = zlib.crc32(found.encode())
    if kind == 0:
        mailbox, _, host = found.partition("@")
        at, dot = ((" at ", " dot "), (" [at] ", " [dot] "), (" (at) ", "."))[form % 3]
        return mailbox + at + host.replace(".", dot)
    if kind == 2:
        return re.sub("[ -]", "./"[form % 2], found)
    return re.sub("[ .-]+", " .-/"[form % 4], found.removeprefix("+")) if kind == 3 else found.replace(".", ". ")


def examples(text: str) -> list[tuple[list[float], bool]]:
    """Descriptions of proposals that the strict rules miss, and whether each is right."""
    certain = strict_spans(text)
    rows = [(describe(text, s), False) for s in propose(text) if not any(overlaps(s, c) for c in certain)]
    for start, kind, end in certain:
        before, new = text[max(0, start - 80):start], loose_form(text[start:end], kind)
        changed = before + new + text[end:end + 80]
        own = (len(before), kind, len(before) + len(new))
        if not any(overlaps(own, c) for c in strict_spans(changed)):
            rows += [(describe(changed, s), True) for s in propose(changed) if s[1] == kind and overlaps(s, own)]
    return rows


class SpanJudge:
    """The trees and one threshold per kind; above 1, a kind gets no further spans."""

    def __init__(self) -> None:
        self.trees = BoostedTrees()
        self.least = np.full(len(KINDS), 2.0)

    def fit(self, x: np.ndarray, y: np.ndarray) -> SpanJudge:
        half = np.arange(len(y)) % 2 == 0
        if len(y) < 4 or len(set(y[half])) < 2:
            return self
        self.trees.fit(x[half], y[half])
        p, x, y = self.trees.predict(x[~half]), x[~half], y[~half]
        for kind in range(len(KINDS)):
            own = np.flatnonzero(x[:, 0] == kind)
            own = own[np.argsort(-p[own], kind="stable")]
            right = np.cumsum(y[own])
            good = (right >= LEAST_PRECISION * np.arange(1, len(own) + 1)) & (right >= LEAST_CONFIRMED)
            # Spans of equal probability stand or fall together.
            good[:-1] &= p[own][:-1] != p[own][1:]
            if good.any():
                # Halfway to the next proposal, as new texts are never quite like the sample.
                last = np.flatnonzero(good)[-1]
                self.least[kind] = max(0.5, (p[own][last] + (p[own][last + 1] if last + 1 < len(own) else 0.5)) / 2)
        return self

    def more_spans(self, text: str, certain: list[Span]) -> list[Span]:
        """Likely spans that overlap neither certain ones nor likelier ones."""
        kinds = frozenset(np.flatnonzero(self.least <= 1).tolist())
        spans = [s for s in propose(text, kinds) if not any(overlaps(s, c) for c in certain)]
        if not spans:
            return []
        chances = self.trees.predict(np.array([describe(text, s) for s in spans], float))
        taken: list[Span] = []
        for i in np.argsort(-chances, kind="stable"):
            if chances[i] >= self.least[spans[i][1]] and not any(overlaps(spans[i], t) for t in taken):
                taken.append(spans[i])
        return taken


def may_hold_data(text: str) -> bool:
    return bool(re.search(r"[0-9@]", text) or MAIL_SIGN.search(text))


def fit_judge(docs: DataFrame, text: str = "text") -> SpanJudge:
    """Learn from a sample of texts which proposals are right."""
    ship_package(docs.sparkSession)
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, right = [], []
            for t in filter(may_hold_data, batch.column(0).to_pylist()):
                for row, y in examples(t):
                    rows.append(row)
                    right.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(right, pa.bool_())],
                                             names=["x", "y"])

    sample = docs.select(text).filter(F.col(text).isNotNull() & (F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000))
    rows = (sample.mapInArrow(run, "x array<double>, y boolean")
            .orderBy(F.xxhash64("x"), "y").limit(SAMPLE_SPANS).toPandas())
    return SpanJudge().fit(np.array(rows["x"].tolist(), float), rows["y"].to_numpy(float)) if len(rows) else SpanJudge()


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, spans: list[Span]) -> str:
    """Put the kind in brackets for each span; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame, judge: SpanJudge, keep: list[str], text: str = "text",
                       redacted: str | None = None) -> DataFrame:
    """The columns ``keep`` and, per text, the certain and all found spans.

    Spans are ``kind:start:end`` in characters, end exclusive. ``n_<kind>`` and
    ``base_sha256`` tell of the certain ones, ``spans`` of all. ``redacted`` names
    a column for the text without them; null texts stay null there and are empty
    elsewhere.
    """
    ship_package(docs.sparkSession)
    counts = [f"n_{k}" for k in KINDS]
    schema = StructType([*[docs.schema[c] for c in keep], *[StructField(c, LongType()) for c in counts],
                         StructField("base_sha256", StringType()), StructField("spans", StringType()),
                         *([StructField(redacted, StringType())] if redacted else [])])
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch.column(len(keep)).to_pylist():
                certain = found = []
                if t and may_hold_data(t):
                    certain = strict_spans(t)
                    found = sorted(certain + shared.value.more_spans(t, certain))
                kinds = [kind for _, kind, _ in certain]
                rows.append((*map(kinds.count, range(len(KINDS))), hashlib.sha256(written(certain).encode()).hexdigest(),
                             written(found), *([redact(t, found) if t else t] if redacted else [])))
            columns = zip(*rows) if rows else [[]] * (len(schema) - len(keep))
            kinds = [pa.int64()] * len(KINDS) + [pa.string()] * (len(schema) - len(keep) - len(KINDS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *map(pa.array, columns, kinds)],
                                             names=schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs, fit_judge(docs), ["doc_id"])
