"""Split Arrow batches of texts into words and hash them, for all texts of a batch at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  No Python object is made per word: words are byte
ranges of the batch's own buffer, and hashes are 64-bit numbers computed from
eight bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Texts of one batch are worked on in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of several texts: ``hashes`` of all words in order; text ``i`` has ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts as ``(rows, offsets, bytes)``; a null text is empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield batch.slice(begin, end - begin), offsets[begin:end + 1] - offsets[begin], data[offsets[begin]:offsets[end]]
        begin = end


def hash_words(offsets: np.ndarray, data: np.ndarray, lower: bool = False) -> Words:
    """Hash every word of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` folds A-Z."""
    solid = ~SPACE[data]
    starts, lasts = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    lasts[:-1] &= ~solid[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    starts[heads], lasts[tails] = solid[heads], solid[tails]
    starts, sizes = np.flatnonzero(starts), np.flatnonzero(lasts) + 1
    first = np.searchsorted(starts, offsets)
    sizes -= starts
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = LOWER[data] if lower else data
    eight = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    hashes = mix((eight[starts] & MASKS[np.minimum(sizes, 8)]) ^ (sizes.astype(np.uint64) * ODD))
    rest, at = np.flatnonzero(sizes > 8), 8
    while len(rest):
        left = sizes[rest] - at
        hashes[rest] = mix(hashes[rest] * ODD + (eight[starts[rest] + at] & MASKS[np.minimum(left, 8)]))
        rest, at = rest[left > 8], at + 8
    return Words(hashes, first)


def hash_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the run's first word.

    A run's hash is a polynomial in its words' hashes, from running sums, so the
    work doesn't grow with the size of the run.
    """
    n = len(words.hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    base = pow(int(ODD), -1, 1 << 64)
    up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, ODD)]), dtype=np.uint64)
    down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base))]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * down[:n], dtype=np.uint64)])
    runs = mix((sums[size:] - sums[:-size]) * up[:n - size + 1])
    ends = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n - size + 1) + size <= ends[:n - size + 1])
    return runs[at], at


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word runs of each text.

    A text with fewer words has its whole sequence as the only one, and a text
    without words has none.
    """
    runs, at = hash_runs(words, size)
    bounds = np.searchsorted(at, words.first)
    found = []
    for i in range(len(words.first) - 1):
        begin, end = words.first[i], words.first[i + 1]
        if end - begin >= size:
            hashes = np.sort(runs[bounds[i]:bounds[i + 1]])
            found.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
        elif end > begin:
            whole = np.uint64(end - begin)
            with np.errstate(over="ignore"):
                for h in words.hashes[begin:end]:
                    whole = whole * ODD + h
            found.append(mix(np.array([whole])))
        else:
            found.append(np.empty(0, np.uint64))
    return found
