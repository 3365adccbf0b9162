"""Remove long passages that occur more than once, in one document or in several.

A passage is repeated if a window of ``WINDOW`` words also starts somewhere else.
Hashing every window would shuffle one number per word of the corpus.  Instead,
short anchors are hashed at cover positions only: those whose place in the
document, modulo ``PERIOD``, is in ``COVER``.  Any two remainders have a common
shift that brings both into the cover, so two equal windows always share an
anchor that starts at a cover position in both.  Only windows around repeated
anchors are then extended, that is, hashed in full and compared.

Hashes travel in packed messages, one per bucket and slice of texts.  A slice
sends each distinct hash once and marks its own repeats itself, so a passage
found in a third of all documents adds one number per slice to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.words import Words, hash_runs, hash_words, mix, text_slices

WINDOW = 35
PERIOD = 13
#: A difference cover: every remainder modulo PERIOD is a difference of two of these.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
BUCKET_BYTES = 16 << 20
MESSAGE = "bucket int, hashes binary, ids binary, places binary"


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values: the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _messages(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One message per bucket with each distinct hash, and one with the places of hashes repeated among these."""
    if not len(hashes):
        return
    order = np.argsort(hashes, kind="stable")
    hashes, ids, places = hashes[order], ids[order], places[order]
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    repeated = ~first | np.concatenate([~first[1:], [False]])
    known_ids, known_places = ids[repeated], places[repeated]
    hashes, ids, places = hashes[first], ids[first], places[first]
    bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
    order = np.lexsort((ids, bucket))
    bucket, starts = np.unique(bucket[order], return_index=True)
    bounds = np.append(starts, len(order))
    yield pa.RecordBatch.from_arrays([
        pa.array(bucket.astype(np.int32)), _packed(hashes[order], bounds), _packed(ids[order], bounds),
        _packed(places[order], bounds)], ["bucket", "hashes", "ids", "places"])
    if len(known_ids):
        ends = np.array([0, len(known_ids)])
        yield pa.RecordBatch.from_arrays([
            pa.array([int(known_ids[0] % buckets)], pa.int32()), pa.array([b""], pa.binary()), _packed(known_ids, ends),
            _packed(known_places, ends)], ["bucket", "hashes", "ids", "places"])


def _repeated(messages: DataFrame, buckets: int) -> DataFrame:
    """``id, places binary``: per document, where hashes start that occur more than once."""
    def compare(group: pa.Table) -> pa.Table:
        parts = {True: [], False: []}
        for hashes, ids, places in zip(*(group.column(c).to_pylist() for c in ("hashes", "ids", "places")), strict=True):
            parts[bool(hashes)].append((np.frombuffer(hashes, np.uint64), np.frombuffer(ids, np.int64), np.frombuffer(places, np.int32)))
        found = [(ids, places) for _, ids, places in parts[False]]
        if parts[True]:
            hashes, ids, places = (np.concatenate(x) for x in zip(*parts[True], strict=True))
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            hit = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
            found.append((ids[hit], places[hit]))
        ids, places = (np.concatenate(x) for x in zip(*found, strict=True))
        home = mix(ids.astype(np.uint64)) % np.uint64(buckets)
        order = np.lexsort((places, ids, home))
        home, starts = np.unique(home[order], return_index=True)
        bounds = np.append(starts, len(order))
        return pa.table([pa.array(home.astype(np.int32)), _packed(ids[order], bounds), _packed(places[order], bounds)], ["home", "ids", "places"])

    def collect(group: pa.Table) -> pa.Table:
        ids, places = (np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in (("ids", np.int64), ("places", np.int32)))
        order = np.argsort(ids, kind="stable")
        ids, starts = np.unique(ids[order], return_index=True)
        return pa.table([pa.array(ids), _packed(places[order], np.append(starts, len(order)))], ["id", "places"])

    # Places go back packed as well: one message to each group of documents.
    return (messages.groupBy("bucket").applyInArrow(compare, "home int, ids binary, places binary")
            .groupBy("home").applyInArrow(collect, "id long, places binary"))


def _placed(batches: Iterator[pa.RecordBatch], buckets: int, size: int,
            chosen: Callable[[pa.RecordBatch, Words, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Messages with the runs of ``size`` words that ``chosen`` picks by the document and place where they start."""
    for batch in batches:
        for rows, offsets, data in text_slices(batch):
            words = hash_words(offsets, data)
            hashes, at = hash_runs(words, size)
            document = np.repeat(np.arange(rows.num_rows), np.diff(words.first))[at]
            place = (at - words.first[document]).astype(np.int32)
            pick = chosen(rows, words, document, place)
            yield from _messages(hashes[pick], rows.column("id").to_numpy()[document[pick]], place[pick], buckets)


def _marks(rows: pa.RecordBatch, words: Words, reach: range) -> np.ndarray:
    """Words of the slice that lie at the given distances from the rows' marked places."""
    size = len(words.hashes)
    edges = np.zeros(size + 1, np.int32)
    for i, found in enumerate(rows.column("places").to_pylist()):
        if found:
            places = np.frombuffer(found, np.int32).astype(np.int64) + words.first[i]
            begin, end = np.maximum(places + reach.start, words.first[i]), np.minimum(places + reach.stop, words.first[i + 1])
            valid = begin < end
            np.add.at(edges, begin[valid], 1)
            np.add.at(edges, end[valid], -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs(doc_id, text)``.

    Every word is removed that is covered by a window of ``WINDOW`` words whose
    sequence also starts anywhere else, in the same document too; all copies go,
    the first included.  Windows are judged on the given texts.  Kept words are
    joined by one space.  A null or blank text has no words.  Every row is a
    document of its own, whether its ``doc_id`` is null or repeated.
    """
    spark = docs.sparkSession
    # Rows with the same id and text have the same repeated places, so they can share a key.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-volume // BUCKET_BYTES))
    cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _placed(batches, buckets, ANCHOR, lambda rows, words, document, place: np.flatnonzero(cover[place % PERIOD]))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(rows: pa.RecordBatch, words: Words, document: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.flatnonzero(_marks(rows, words, range(1 - PERIOD, 1))[words.first[document] + place])

        return _placed(batches, buckets, WINDOW, near)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_slices(batch):
                raw, kept, counts, removed = data.tobytes(), [], [], []
                split = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                first = np.concatenate([[0], np.cumsum([len(x) for x in split])]).astype(np.int64)
                keep = ~_marks(rows, Words(np.empty(first[-1], np.uint8), first), range(WINDOW))
                for i, found in enumerate(split):
                    stays = keep[first[i]:first[i + 1]]
                    counts.append(len(found))
                    removed.append(len(found) - int(stays.sum()))
                    kept.append(b" ".join(compress(found, stays.tolist()) if removed[-1] else found))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    shared_anchors = _repeated(texts.select("id", "text").mapInArrow(anchors, MESSAGE), buckets)
    # Both joins read the same columns of the texts, so that they are shuffled once.
    near_anchors = texts.join(shared_anchors, "id").select("id", "doc_id", "text", "places")
    shared_windows = _repeated(near_anchors.mapInArrow(windows, MESSAGE), buckets)
    return texts.join(shared_windows, "id", "left").select("id", "doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")
