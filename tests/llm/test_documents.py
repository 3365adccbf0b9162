"""Operators on documents against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cellspark.llm import (exact_dedup, language_id, line_dedup, mixing, near_dedup, neighbours, sentencepiece_bpe,
                           substring_dedup, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, size string, component string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    """Invented texts: copies, edited copies, a shared passage, a very long word and a long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "Re", "tu", "é"]) for _ in range(rng.randint(1, 5)))
    base = [[word() for _ in range(rng.randint(30, 90))] for _ in range(12)]
    passage = [word() for _ in range(50)]
    texts = [" ".join(x) for x in base]
    for x in base[:6]:
        for edits in (1, 2, 6):
            y = list(x)
            for _ in range(edits):
                y[rng.randrange(len(y))] = word()
            texts.append("\n".join([" ".join(y[:20]), "  ".join(y[20:])]))
    texts += [" ".join([*base[i], *passage, *base[i + 1]]) for i in range(3)]
    return [*texts, texts[0], texts[0].replace(" ", "\n "), None, "", " \t\n", "one", "one", "x" * 70_000, " ".join(passage * 40), "▁ a   b\x00"]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, "aa", f"s{i % 3}" if i % 5 else None, "x", None) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rows_are_gathered_by_band_once(spark):
    rows = spark.createDataFrame([(1, [7, 8]), (2, [7, 9]), (3, [9, 7]), (4, [5, 6])], "id long, bands array<long>")
    shared = near_dedup._shared_bands(rows.hint("merge"))
    found = {(r.band, r.id, r["size"]) for r in shared.collect()}
    assert found == {(7, 1, 3), (7, 2, 3), (7, 3, 3), (9, 2, 2), (9, 3, 2)}
    # Sizes and members are read from the same shuffle.
    assert "ReusedExchange" in shared._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group)


@pytest.mark.parametrize(("strays", "piece"), [(1024, 100), (32, 4096)])
def test_near_copies_within_a_template_equal_all_pairs(spark, monkeypatch, strays, piece):
    """Invented pages of one template lie just below the threshold to each other; a few are copies of one another.

    With few strays allowed, the group is split; otherwise it is dealt out in pieces.
    """
    monkeypatch.setattr(near_dedup, "STRAYS", strays)
    monkeypatch.setattr(near_dedup, "PIECE", piece)
    if strays == 1024:
        monkeypatch.setattr(near_dedup, "_split", lambda members, sets: pytest.fail("no group has so many strays"))
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    template = words(240)
    texts = [[*template, *words(42)] for _ in range(500)]
    for i in range(0, 120, 2):
        k = rng.randint(25, 38)
        texts[i + 1] = [*texts[i][:-k], *words(k)]
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert 400 < len(set(group)) < 500
    assert got == dict(enumerate(group))


def test_repeated_passages_equal_all_windows(docs, rows):
    seen: dict[tuple, int] = {}
    words = {i: _words(text) for i, text, *_ in rows}
    for w in words.values():
        for k in range(len(w) - 34):
            seen[tuple(w[k:k + 35])] = seen.get(tuple(w[k:k + 35]), 0) + 1
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for i, w in words.items():
        stays = [True] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k:k + 35])] > 1:
                stays[k:k + 35] = [False] * 35
        assert got[i] == (len(w), stays.count(False), " ".join(x for x, s in zip(w, stays) if s))


@pytest.mark.parametrize("digest", [exact_dedup.digest_of, lambda text: F.unhex(F.hex(F.length(text) % 3))])
def test_exact_duplicates_over_several_batches(spark, docs, rows, tmp_path, digest):
    """The second digest is made to collide: texts under it must still be told apart by their bytes."""
    docs.write.parquet(str(tmp_path / "documents"))
    got = exact_dedup.exact_duplicates(spark, str(tmp_path / "documents"), digest=digest, files_per_batch=1).collect()
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault("".join(_words(text)), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want


def test_pieces_equal_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: (r.ids, r.decoded) for r in sentencepiece_bpe.encode_and_decode(docs, MODEL).collect()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, MODEL).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "")
        assert got[i] == (ids, library.decode(ids))
        assert counts[i] == (len((text or "").encode()), len(ids))


def test_encoder_on_random_characters():
    encoder = sentencepiece_bpe.Encoder(open(MODEL, "rb").read())
    rng = random.Random(1)
    for _ in range(5000):
        text = " " * rng.choice([0, 0, 1, 37]) + "".join(rng.choice(" ▁\n\tabhhhthe019.,&&<>é日ｱ\x00→β😀") for _ in range(rng.randint(0, 30)))
        assert encoder.encode(text) == encoder.library.encode(text), text


def test_languages_of_unseen_texts(spark):
    """Two invented languages with letters in common."""
    rng = random.Random(5)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(i, make(["tho", "ing", "er"] if i % 2 else ["sch", "ein", "er"]), "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 !", "b"), (902, "", None)], "doc_id long, text string, lang string")
    held_out = language_id.held_out(F.col("doc_id"))
    got = language_id.predict(docs, language_id.train(docs.filter(~held_out))).select("*", held_out.alias("new")).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got if r.doc_id < 900)
    assert any(r.new for r in got if r.doc_id < 900)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in got if r.doc_id >= 900)


def test_boilerplate_lines_of_a_site(spark):
    pages = [(i, f"menu\nown {i}\n\nrare" if i < 3 else f" menu \nown {i}", "a") for i in range(20)]
    pages += [(100 + i, "copied page\nwith two lines", "a") for i in range(30)] + [(200, None, "a"), (201, "menu", None)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got[1].text == "own 1\n" and got[5].text == "own 5" and got[5].n_lines_removed == 1
    assert got[110].text == "copied page\nwith two lines"
    assert (got[200].text, got[200].n_lines, got[201].text) == (None, 0, "menu")


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", None][i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.planned_copies(docs).withColumn("size", mixing.word_count(F.col("text"))).groupBy("source").agg(
        F.first("source_size").alias("have"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("n_copies")).alias("taken"),
        F.max("n_copies").alias("most")).collect()
    total = sum(r.have for r in got)
    assert sum(r.target for r in got) == pytest.approx(1.5 * total)
    assert {r.source: round(r.target / r.have, 2) for r in got}["a"] == 2
    assert all(abs(r.taken - r.target) <= 7 and r.most <= 2 for r in got)
    assert mixing.mix_sources(docs).count() == mixing.planned_copies(docs).agg(F.sum("n_copies")).first()[0]


def test_neighbours_find_most_of_the_nearest(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(600)]
    table = spark.createDataFrame([*vectors, (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=10).collect()
    found = 0
    for q in range(0, 600, 20):
        score = {i: sum(a * b for a, b in zip(v, vectors[q][1])) for i, v in vectors if i != q}
        found += len(set(sorted(score, key=score.get)[-10:]) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 300 and found >= 270


def test_neighbours_of_unequal_length_and_many_dimensions(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 384))
    vectors *= rng.lognormal(0, 0.3, (1500, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    scores = vectors[::50] @ vectors.T
    scores[np.arange(30), np.arange(0, 1500, 50)] = -np.inf
    want = {(50 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.filter("vec_id % 50 = 0"), k=10).collect()} == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (near_dedup.near_duplicates(none), substring_dedup.remove_repeated_passages(none), line_dedup.drop_boilerplate(none),
                   mixing.mix_sources(none), language_id.predict(none, language_id.train(none)), token_counts.count_tokens(none, MODEL)):
        assert result.count() == 0
