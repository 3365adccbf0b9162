"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string, error string, row int"


def _plain(rows, parts, entries, scale, rounds):
    """Codes and error by row, and the codebooks, without blocks or boxes."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    cut = np.array([[math.floor(scale * x) for x in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:entries]
    books = [[cut[i, p].tolist() for i in first] for p in range(parts)]

    def nearest(p):
        return [min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(books[p])) for point in cut[:, p].tolist()]

    for _ in range(rounds):
        for p in range(parts):
            chosen = nearest(p)
            for k in range(len(first)):
                members = [point for point, (_, c) in zip(cut[:, p].tolist(), chosen) if c == k]
                if members:
                    books[p][k] = [sum(x) // len(members) for x in zip(*members)]
    final = [nearest(p) for p in range(parts)]
    return [(r[0], bytes(f[i][1] for f in final), sum(f[i][0] for f in final)) for i, r in enumerate(kept)], books


@pytest.fixture(scope="module")
def rows():
    """Clustered made-up vectors with repeated rows, ties, null ids and unusable vectors."""
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 0.3, (9, 12))
    vectors = [(int(i), (middles[i % 9] + rng.normal(0, 0.02 if i % 2 else 0.3, 12)).tolist()) for i in rng.permutation(700)]
    vectors += [vectors[0]] * 40 + [(5, [0.25] * 12), (5, [0.0] * 12), (None, [1.0] * 12), (900, None), (901, []), (902, [None] + [0.1] * 11),
                                    (903, [math.nan] * 12), (904, [math.inf] * 12)]
    return [(*v, "ab"[i % 2] if i % 5 else None, "x", 1) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("chunk", [1 << 20, 1000])
def test_codes_equal_plain_version(spark, rows, chunk, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_COMPONENTS", chunk)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    coded, books = vector_codes.compress(table, parts=4, rounds=6)
    want, plain = _plain(rows, 4, 16, 4096, 6)
    assert books.tolist() == plain
    assert sorted(((r.vec_id, bytes(r.codes), r.error) for r in coded.collect()), key=str) == sorted(want, key=str)
    assert coded.columns == ["vec_id", "label", "row", "codes", "error"]


def test_fewer_vectors_than_entries(spark):
    rows = [(2, [0.5, -0.5], None, None, None), (1, [0.1, 0.2], None, None, None)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert books.tolist() == [[[409], [2048]], [[819], [-2048]]]
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0)}


def test_no_usable_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, "a", None, None)], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_hilbert_curve_visits_neighbours():
    """Each step along the curve through a full grid changes one coordinate by one."""
    for size, dims in [(8, 2), (4, 3)]:
        grid = np.stack(np.meshgrid(*[np.arange(size)] * dims, indexing="ij"), axis=-1).reshape(-1, dims)
        path = grid[vector_codes.hilbert_order(grid)]
        steps = np.abs(np.diff(path, axis=0)).sum(axis=1)
        assert (steps == 1).mean() > 0.99
