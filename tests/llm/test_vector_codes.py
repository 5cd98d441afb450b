"""Vector codes against a plain version that measures every entry."""

import hashlib

import numpy as np
import pytest

from ledgerlens.llm import vector_codes as vc


def nearest(points, entries):
    apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("spread", [3, 40, 4000])
def test_search_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (256, 5)).astype(float)
    points = np.concatenate([rng.integers(-2 * spread, 2 * spread, (3000, 5)), entries]).astype(float)
    for k in (256, 9, 1):
        codes, distances = vc.NeighbourLists(entries[:k]).search(points)
        expected = nearest(points, entries[:k])
        assert (codes == expected[0]).all() and (distances == expected[1]).all()


def plain_version(rows):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 1024).reshape(len(kept), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()
    for i in range(5):
        found = [nearest(x[:, p], books[p]) for p in range(4)]
        for p in range(4) if i < 4 else ():
            for e in set(found[p][0]):
                books[p, e] = x[found[p][0] == e, p].sum(axis=0) // (found[p][0] == e).sum()
    digest = hashlib.sha256(",".join(str(int(v)) for v in books.ravel()).encode()).hexdigest()
    errors = sum(f[1] for f in found).astype(int)
    total = {}
    for r, e in zip(kept, errors):
        total[r[2]] = total.get(r[2], 0) + e
    return [(r[0], "".join(f"{found[p][0][i]:02x}" for p in range(4)), errors[i], total[r[2]], digest) for i, r in enumerate(kept)]


@pytest.mark.parametrize("n", [700, 20])
def test_codes_match_plain_version(spark, n):
    rng = np.random.default_rng(n)
    rows = [(int(i), v.tolist(), int(rng.integers(3))) for i, v in enumerate(rng.normal(0, 0.2, (n, 12)).astype(np.float32))]
    rows += [(n + 1, rows[3][1], None), (n + 2, [0.0] * 12, None), (n + 3, None, 1), (n + 4, [None] + [0.5] * 11, 1),
             (n + 5, [float("nan")] + [0.5] * 11, 1), (n + 6, [0.5] * 11 + [float("-inf")], 1)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, error int")
    found = vc.compress_vectors(table.repartition(3)).collect()
    assert sorted(map(tuple, found)) == plain_version(rows)


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vc.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    # A repeated row is coded twice, a vector of another length is left out, and huge components are cut off.
    rows = [(1, [1.0] * 8, 1), (1, [1.0] * 8, 1), (2, [1.0] * 4, 1), (None, [3e38] * 8, None)]
    found = vc.compress_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(str(r["vec_id"]) for r in found) == ["1", "1", "None"] and {r["error"] for r in found} == {0}


def test_codes_stand_for_near_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.2, (500, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    books = vc.fit_codebooks(table)
    codes = {r["vec_id"]: bytes(r["code"]) for r in vc.encode_vectors(table, books, ["vec_id"]).collect()}
    assert np.abs(vc.decode_vectors([codes[i] for i in range(500)], books) - x).mean() < 0.05
