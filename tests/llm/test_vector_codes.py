"""Vector codes against a plain nearest-entry search."""

import hashlib
import math
from collections import defaultdict

import numpy as np

from ratewise.llm import vector_codes


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing each part with every entry."""
    kept = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[k * width : (k + 1) * width] for k in range(parts)]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0], r[1]))[:entries]
    books = [[cut(v)[p] for _, v, _ in first] for p in range(parts)]
    best = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v, _ in kept:
            for p, part in enumerate(cut(v)):
                groups[p, best(part, books[p])[1]].append(part)
        for (p, k), found in groups.items():
            books[p][k] = [sum(c) // len(found) for c in zip(*found)]
    out, totals = [], defaultdict(int)
    for i, v, y in kept:
        found = [best(part, books[p]) for p, part in enumerate(cut(v))]
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), y))
        totals[y] += out[-1][2]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted(((i, c, d, totals[y], digest) for i, c, d, y in out), key=str)


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    # Coarse steps make many equal parts and ties.
    vectors = (np.round(rng.normal(0, 1, (500, 32)) * 2) / 2).tolist()
    rows = [(k, v, [None, 1, 2][k % 3]) for k, v in enumerate(vectors)]
    rows += [(3, vectors[3], 1), (3, vectors[9], 1), (600, None, 1), (601, [None] * 32, 1), (602, [float("nan")] * 32, 1), (0, [float("inf")] * 32, 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, label int, code string, of string")
    for parts, entries, rounds in ((16, 64, 2), (4, 40, 3), (2, 256, 1)):
        found = sorted(map(tuple, vector_codes.compress(table, parts, entries, rounds).collect()), key=str)
        assert found == brute_force(rows, parts, entries, rounds)


def test_tree_skips_and_still_finds_the_first_nearest():
    rng = np.random.default_rng(7)
    for spread in (2, 50, 10**7):
        entries = rng.integers(-spread, spread, (64, 3))
        queries = np.concatenate([rng.integers(-spread, spread, (3000, 3)), entries])
        best, index = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), 64)
        vector_codes.nearest(vector_codes.build(entries), entries, queries, best, index)
        squares = ((queries[:, None] - entries[None]) ** 2).sum(2)
        assert (best == squares.min(1)).all() and (index == squares.argmin(1)).all()


def test_odd_vectors(spark):
    kinds = "vec_id long, embedding array<double>, label string"
    rows = [(None, [1.0] * 16, "a"), (5, [2.0] * 16, None), (5, [2.0] * 16, None), (1, [1.0] * 3, "a"), (2, [], None), (7, [1e300] * 16, "b"), (8, [0.5] * 32, None)]
    found = {(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.compress(spark.createDataFrame(rows, kinds)).collect()}
    assert found == {(None, "02" * 16, 0, 0), (5, "00" * 16, 0, 0), (1, None, None, 0), (2, None, None, 0), (7, None, None, None), (8, None, None, 0)}
    for few in ([], [(1, None, "a")], [(1, [1.0] * 3, "a")]):
        assert len(vector_codes.compress(spark.createDataFrame(few, kinds)).collect()) == (few != [] and few[0][1] is not None)
