"""Exact copies against plain comparison of texts."""

import hashlib
import re

import pytest

from ledgerlens.llm import exact_copies

SCHEMA = "doc_id long, text string, name string, keep_id string"


def expected(rows):
    even = [(i, re.sub("[ \t-\r]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in even:
        groups.setdefault(t, []).append(i)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, first[t], len(groups[t]), i == first[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in even), key=str)


@pytest.mark.parametrize("block_bytes, common", [(exact_copies.BLOCK_BYTES, exact_copies.COMMON_VALUES), (3, 2), (1, 1)])
def test_copies_match_plain_comparison(spark, monkeypatch, block_bytes, common):
    monkeypatch.setattr(exact_copies, "COMMON_VALUES", common)
    base = "abcabcabd" * 4
    texts = ["", None, " ", "  \t\n", "a", "a ", "a  b", "a\nb", "a b", "é" * 9, "é" * 8, base, base, base[:-1], base + "a",
             base * 40, base * 40, base * 40 + "x", "x" + base * 40, "abc", "abcabc", "abcabcabc", "ABC"] + ["hot text"] * 30
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(7, "twice"), (7, "twice"), (7, "other"), (None, "abc"), (None, None), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)
    found = exact_copies.exact_copies(docs, block_bytes=block_bytes)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_first_copies_stay(spark):
    rows = [(3, "a b", "x", "k"), (2, "a  b", "y", None), (4, None, None, None), (2, "c", "z", None), (1, "c", "w", None)]
    kept = exact_copies.drop_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, kept)) == [(1, "c", "w", None), (2, "a  b", "y", None), (4, None, None, None)]


def test_no_documents(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
