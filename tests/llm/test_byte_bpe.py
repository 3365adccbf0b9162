"""Byte-level ids against the tiktoken library."""

from __future__ import annotations

import base64
import os
import random
import struct
import sys

import pytest
import tiktoken

from cellspark.llm import byte_bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    with open(RANKS, "rb") as file:
        return byte_bpe.ByteEncoder(file.read(), byte_bpe.SPLIT)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_random_texts(encoder, library):
    rng = random.Random(1)
    signs = ["the", "ing", "'s", "'ll", " ", "  ", "\n", "\t", "12", "é", "日本", "😀", "\x1c", "\xa0", "　", "x", "Zz", "<|endoftext|>", "!?", "_"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 25))) for _ in range(4000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == _packed(library.encode_ordinary(text)), text
        assert encoder.decode(ids) == text.encode()


def test_random_parts(encoder, library):
    """Parts of 1 to 70 letters, short ones merged together and long ones alone."""
    rng = random.Random(5)
    parts = ["".join(rng.choice("etaoinsrhlééè") for _ in range(rng.randint(1, 70))) for _ in range(6000)]
    ids = encoder.of(set(parts))
    assert all(ids[part] == _packed(library.encode_ordinary(part)) for part in parts)


def test_characters_are_of_the_same_kind(encoder, library):
    for begin in range(0, sys.maxunicode, 4096):
        text = "".join(f"a{chr(c)}1 {chr(c)}!" for c in range(begin, begin + 4096) if not 0xD800 <= c < 0xE000)
        assert encoder.encode_long(text) == _packed(library.encode_ordinary(text)), hex(begin)


def test_merges_without_shortcut(encoder, library):
    rng = random.Random(2)
    for text in ["x" * 5000, "ab" * 3000, "".join(rng.choice("etaoin") for _ in range(4000))]:
        assert _packed(encoder.merge(text.encode())) == _packed(library.encode_ordinary(text))


def test_long_text_is_cut_between_parts(encoder, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STRETCH", 10)
    text = "some words  and   spaces, it's\n\n a text " * 40
    assert encoder.encode_long(text) == _packed(library.encode_ordinary(text))


def test_forgotten_parts_are_encoded_again(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 30)
    with open(RANKS, "rb") as file:
        encoder = byte_bpe.ByteEncoder(file.read(), byte_bpe.SPLIT)
    text = "one two three four five six seven eight nine ten one two three " * 5
    assert encoder.encode_long(text) == _packed(library.encode_ordinary(text))
    assert encoder.encode(["one two", "", "eight"]) == [_packed(library.encode_ordinary(x)) for x in ["one two", "", "eight"]]
    assert encoder.held <= 30


def test_table_with_odd_rows(spark, library):
    rows = [(1, "a b", 5), (1, "a b", 5), (None, "x", 6), (3, None, 7), (4, "", 8), (5, "z" * 30_000, 9), (6, " é\x00\n ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(3)
    got = sorted(byte_bpe.encode_and_decode(docs, RANKS).collect(), key=str)
    want = sorted(((i, text or "") for i, text, _ in rows), key=str)
    assert sorted((r.doc_id, r.decoded.decode()) for r in got if r.doc_id) == sorted(w for w in want if w[0])
    for r in got:
        assert bytes(r.ids) == _packed(library.encode_ordinary(r.decoded.decode())) and r.n_tokens == len(r.ids) // 4
    assert len(got) == len(rows)
    assert byte_bpe.encode_and_decode(docs.limit(0), RANKS).count() == 0
