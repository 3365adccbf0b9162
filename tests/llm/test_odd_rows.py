"""Repeated and missing ids, and the chances of long and short documents, on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cellspark.llm import mixing, substring_dedup


def test_rows_that_repeat_an_id_are_cut_by_their_own_text(spark):
    rng = random.Random(9)
    text = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60))
    shared, own, twice = text(), text(), text()
    rows = [(1, shared), (1, own), (2, shared), (3, twice), (3, twice), (None, own + " end"), (None, None), (4, None)]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 60, 60), (1, 60, 60), (2, 60, 60), (3, 60, 60), (3, 60, 60), (None, 61, 60), (None, 0, 0), (4, 0, 0)]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.n_words, r.n_removed) for r in got), key=key) == sorted(want, key=key)
    alone = spark.createDataFrame([(1, shared), (1, own), (2, shared)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in substring_dedup.remove_repeated_passages(alone).collect()) == [(1, 0), (1, 60), (2, 60)]


def test_longer_documents_are_likelier_and_words_meet_the_target(spark):
    # Source b is owed a part of its words, and a is taken twice.
    rows = [(i, "word " * (4 if i % 3 else 256), "a" if i % 4 == 0 else "b") for i in range(8000)]
    docs = spark.createDataFrame([*rows, (9000, "", "b"), (9001, None, "b")], "doc_id long, text string, source string").withColumn("n_words", F.lit(1))
    got = mixing.planned_copies(docs, share=0.9).withColumn("long", F.length("text") > 100).withColumn("size", mixing.word_count(F.col("text")))
    for r in got.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("n_copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 256
    chance = {r.long: r.chance for r in got.filter("source = 'b' and size > 0").groupBy("long").agg(F.avg("n_copies").alias("chance")).collect()}
    # 6 doublings of the length at a power of a quarter.
    assert chance[True] / chance[False] == pytest.approx(2 ** 1.5, rel=0.15)
    again = mixing.planned_copies(docs.repartition(7), share=0.9).select("doc_id", "n_copies")
    assert again.exceptAll(got.select("doc_id", "n_copies")).isEmpty()
