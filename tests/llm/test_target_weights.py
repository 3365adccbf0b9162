"""Weights and draws against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cellspark.llm import target_weights


def _features(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(rows, target, percent, least, buckets, longest):
    hashed = lambda text: [zlib.crc32(f.encode()) % buckets for f in _features(text, longest)[1]]
    corpus, wanted = Counter(b for _, t in rows for b in hashed(t)), Counter(b for t in target for b in hashed(t))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    scored = []
    for i, text in rows:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in hashed(text))
        scored.append((i, *((lambda n, f: (n, len(f)))(*_features(text, longest))), weight,
                       weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = able[:percent * len(able) // 100]
    return scored, [(r[0], r[4]) for r in drawn]


@pytest.mark.parametrize(("buckets", "longest", "least"), [(10_000, 1, 20), (70, 3, 0)])
def test_draw_equals_plain_python(spark, buckets, longest, least):
    rng = random.Random(buckets)
    words = ["Alpha", "beta", "GAMMA7", "é", "日本", "x" * 60, "y" * 200, "12", "ÉA", "delta"]
    make = lambda n, some: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(n))
    rows = [(i, make(rng.randint(0, 60), words)) for i in range(150)]
    rows += [rows[3], rows[3], (None, make(30, words)), (200, None), (201, ""), (202, " ,.\n"), (203, "beta " * 5000), (204, "z" * 100_000)]
    target = [make(30, words[:3]), None, "", "beta beta"]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, score int, place string").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_weights.draw_like_target(docs, wanted, percent=25, least_words=least, buckets=buckets, longest=longest).collect()
    scored, drawn = _expected(rows, target, 25, least, buckets, longest)
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(scored, key=str)
    assert [(r.doc_id, r.score) for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))


def test_planes_sum_signed_gains():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9000, 9000, 130)
    text, bucket = np.sort(rng.integers(0, 5, 4000)), rng.integers(0, 130, 4000)
    want = [gains[bucket[text == i]].sum() for i in range(6)]
    assert target_weights.GainPlanes(gains).weights(6, text, bucket).tolist() == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert target_weights.draw_like_target(none, some).count() == 0
    assert [r["rank"] for r in target_weights.draw_like_target(some, none).collect()] == [None]
