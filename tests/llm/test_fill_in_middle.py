"""Rearranged texts against plain string code, and back again."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlens.llm import fill_in_middle as fim


@pytest.mark.parametrize("share", [0.0, 0.001, 0.02, 0.5, 0.97, 1.0])
def test_boundary_sets_select_like_a_list(share):
    inside = np.random.default_rng(3).random(3 * fim.CONTAINER + 77) < share
    inside[1000:70_000] = share > 0.4
    members = np.flatnonzero(inside)
    cuts = fim.BoundarySet(inside)
    assert len(cuts) == len(members)
    assert all(cuts.select(k) == members[k] for k in [*range(0, len(members), 101), *range(len(members))[-3:]])


def plain_version(key, text):
    text = text or ""
    h = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_match_plain_version_and_come_back(spark):
    rng = random.Random(4)
    texts = ["", None, " ", "a", "é", "<P>", "x <M> y", "<P", "S><", "\U0001f600" * 70_000, "ab" * 100_000, "a" * 66_000 + "ñ" * 9]
    texts += ["".join(rng.choices("ab<>PSMé\U0001f600 \n", k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(3, "again", None, None), (3, "again", None, None), (None, "no key", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    found = fim.fill_in_middle(docs).withColumn("restored", fim.restored_text()).collect()
    expected = [(i, *plain_version("" if i is None else i, t), t or "") for i, t, *_ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_between_lines(spark):
    rows = [(i, "one\ntwo\nthree" + "\n" * (i % 2)) for i in range(40)]
    docs = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), boundaries=fim.lines)
    for r in docs.withColumn("restored", fim.restored_text()).collect():
        assert r["restored"] == rows[r["doc_id"]][1] and r["n"] == 3
        parts = r["output"].replace("<P>", "|").replace("<S>", "|").replace("<M>", "|").split("|")
        assert r["form"] == "plain" or all(p in ("", "one\n", "two\n", "three", "one\ntwo\n", "two\nthree", "three\n", "two\nthree\n")
                                           or p == r["restored"] for p in parts)
