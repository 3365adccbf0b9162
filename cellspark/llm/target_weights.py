"""Draw the documents whose words look most like those of a target.

Words are counted in hashed buckets, over all documents and over all target texts.
A bucket's gain is the logarithm of how much more frequent it is in the target, as a
whole number.  A document's weight is the sum of the gains of its words.

Weights are summed by bits.  A document's bucket counts are written as planes: bit
``b`` of plane ``k`` is bit ``k`` of the count in bucket ``b``.  The gains are written
the same way, with a plane for the sign.  The weight is the number of bits that a
count plane and a gain plane share, times their power of two, summed over all pairs of
planes.  Planes of documents are kept as their non-zero 64-bit words, so an idle bucket
costs nothing, and a long document little more than a short one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.words import LOWER, text_slices
from cellspark.operators.quantiles import positions_in_groups
from cellspark.session import drop_staged, stage_table

# Bytes of a word: digits, letters after folding, and all parts of characters beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
#: Longer words are hashed one by one beyond this many bytes.
SHORT = 48


def _crc_table() -> np.ndarray:
    """The CRC-32 of the reflected polynomial 0xEDB88320, by byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


CRC = _crc_table()


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of byte strings after ``data[starts[i]:starts[i] + sizes[i]]`` is appended to each."""
    state, left, at = ~crc, np.flatnonzero(sizes > 0), 0
    while len(left) and at < SHORT:
        state[left] = CRC[(state[left] ^ data[starts[left] + at]) & 0xFF] ^ state[left] >> 8
        at += 1
        left = left[sizes[left] > at]
    crc = ~state
    for i in left:
        crc[i] = zlib.crc32(data[starts[i] + at:starts[i] + sizes[i]], int(crc[i]))
    return crc


def text_features(offsets: np.ndarray, data: np.ndarray, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the text and bucket of every run of 1 to ``longest`` words."""
    data = LOWER[data]
    solid = np.concatenate([[False], IN_WORD[data], [False]])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    inner = solid[1:-1]
    starts = np.flatnonzero(inner & (border[:-1] | ~solid[:-2]))
    sizes = np.flatnonzero(inner & (border[1:] | ~solid[2:])) + 1 - starts
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    crc = extend_crc(np.zeros(len(starts), np.uint32), data, starts, sizes)
    owners, found = [text], [crc % buckets]
    space = np.frombuffer(b" ", np.uint8)
    for more in range(1, longest):
        whole = np.flatnonzero(text[more:] == text[:-more])
        if not len(whole):
            break
        # ``crc`` holds the runs that are one word shorter, by their first word.
        crc = extend_crc(crc[:len(text) - more], space, np.zeros(len(text) - more, np.int64), np.ones(len(text) - more, np.int64))
        crc = extend_crc(crc, data, starts[more:], sizes[more:])
        owners.append(text[whole])
        found.append(crc[whole] % buckets)
    return np.diff(first), np.concatenate(owners), np.concatenate(found).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """Features per bucket over all rows of ``texts(text)``; each task adds up its own rows first."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, offsets, data in text_slices(batch):
                total += np.bincount(text_features(offsets, data, buckets, longest)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down; counts start at one."""
    ratio = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


class GainPlanes:
    """Whole-number gains as bit planes in two's complement."""

    def __init__(self, gains: np.ndarray):
        self.buckets = len(gains)
        n_planes = int(np.abs(gains).max(initial=0)).bit_length() + 1
        bits = gains[:, None] >> np.arange(n_planes) & 1 == 1
        padded = np.zeros((-(-self.buckets // 64) * 64, n_planes), bool)
        padded[:self.buckets] = bits
        self.planes = np.packbits(padded, axis=0, bitorder="little").T.copy().view("<u8").T
        self.powers = 1 << np.arange(n_planes)
        self.powers[-1] *= -1

    def weights(self, n_texts: int, text: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Sum of gains over the features of each text."""
        found, counts = np.unique(text * self.buckets + bucket, return_counts=True)
        text, bucket = np.divmod(found, self.buckets)
        word = text * len(self.planes) + (bucket >> 6)
        bit = np.uint64(1) << (bucket & 63).astype(np.uint64)
        weights = np.zeros(n_texts, np.int64)
        for k in range(int(counts.max(initial=0)).bit_length()):
            held = np.flatnonzero(counts >> k & 1)
            first = np.flatnonzero(np.diff(word[held], prepend=-1))
            if len(first):
                plane = np.bitwise_or.reduceat(bit[held], first)
                owner, place = np.divmod(word[held][first], len(self.planes))
                np.add.at(weights, owner, (np.bitwise_count(plane[:, None] & self.planes[place]) @ self.powers) << k)
        return weights


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs(doc_id, text)``."""
    planes = GainPlanes(gains)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_slices(batch):
                n_words, text, bucket = text_features(offsets, data, planes.buckets, longest)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(n_words), pa.array(np.bincount(text, minlength=len(rows))),
                    pa.array(planes.weights(len(rows), text, bucket))], ["doc_id", "n_words", "n_features", "weight"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {doc_id}, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                     buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row of ``docs(doc_id, text)``.

    The score is the weight plus Gumbel noise from the seed and the ``doc_id``, so
    the highest scores are a draw without replacement by importance.  Of the
    documents with ``least_words`` words, ``percent`` of a hundred are drawn and
    have a rank, from 1; equal scores go by ``doc_id``.  ``target(text)`` gives
    the texts to look like.

    A null or empty text has no features and weight 0, and is drawn only if
    ``least_words`` is 0.  Repeated rows are documents of their own with equal
    scores.  A null ``doc_id`` has the noise of an empty one and comes first among equals.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stage_table(document_weights(docs, gains, longest).select(
        "*", score.alias("score"), (F.col("n_words") >= least_words).alias("long_enough"), (-score).alias("order")), "target-scores")
    drawn = percent * scored.filter("long_enough").count() // 100
    placed = positions_in_groups(scored, ["long_enough"], ["order", "doc_id"], "place", keep=["n_words", "n_features", "weight", "score"])
    drop_staged(scored)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("long_enough") & (F.col("place") < drawn), F.col("place") + 1).alias("rank"))
