"""Encode and decode texts with a byte-level BPE vocabulary of merge ranks.

A pattern splits a text into parts, which are encoded one by one.  Within a part, the
neighbours whose merge has the lowest rank are merged first, of equals those further
left.  A segment tree over the part's bytes holds the rank of each live pair at the byte
where it starts, so its root is the next merge, and a merge changes three leaves.  A
part of a million bytes thus takes some twenty steps a merge, not a million.

The trees of all new parts of a slice of texts are worked on together, one merge of
each at a time.  A worker remembers the ids of parts it has met lately.
"""

from __future__ import annotations

import base64
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cellspark.llm.pretokens import read_model
from cellspark.llm.words import text_slices

#: Contractions, letters, numbers and other signs, each with one space before it, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space between two signs always starts a part, so long texts can be cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Characters of a text that are split at once.
STRETCH = 1 << 20
#: Characters of the parts that a worker remembers in each of two generations.
REMEMBERED = 3_000_000
#: Parts of more bytes are merged one by one.
SHORT = 64
#: Parts merged together at once.
TOGETHER = 4096
#: No pair: above every rank.
NO_RANK = 1 << 32
#: No pair: above every rank and place.
NONE = (1 << 63) - 1


class ByteEncoder:
    """Encoder of one vocabulary, with the packed ids of the parts met lately."""

    def __init__(self, ranks: bytes, pattern: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Every way to make a token of two others, as one number for both, in order.
        pairs = sorted((left << 32 | right, rank) for token, rank in self.ranks.items() for k in range(1, len(token))
                       if (left := self.ranks.get(token[:k])) is not None and (right := self.ranks.get(token[k:])) is not None)
        self.pairs, self.merged = np.array(pairs).reshape(-1, 2).T.copy()
        self.forget()

    def forget(self) -> None:
        """Drop the parts remembered, so that an idle worker holds little memory."""
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def merge(self, part: bytes) -> list[int]:
        """Ids of one part, by merging its bytes in order of rank."""
        n, ranks = len(part), self.ranks
        tree = array("q", [NONE]) * (2 * n)
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))

        def pair(i: int) -> int:
            """Rank and place of the pair that starts at ``i``, as one number."""
            middle = after[i]
            rank = ranks.get(part[i:after[middle]]) if middle < n else None
            return NONE if rank is None else rank << 32 | i

        def update(i: int, value: int) -> None:
            i += n
            tree[i] = value
            while i > 1:
                value = min(value, tree[i ^ 1])
                i >>= 1
                if tree[i] == value:
                    return
                tree[i] = value

        for i in range(n - 1):
            tree[n + i] = pair(i)
        for i in range(n - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while n > 1 and tree[1] != NONE:
            i = tree[1] & 0xFFFFFFFF
            gone = after[i]
            end = after[i] = after[gone]
            if end < n:
                before[end] = i
            update(gone, NONE)
            update(i, pair(i))
            if before[i] >= 0:
                update(before[i], pair(before[i]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[part[i:after[i]]])
            i = after[i]
        return ids

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or NO_RANK; an id of -1 has no pair."""
        both = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, both), len(self.pairs) - 1)
        return np.where((self.pairs[at] == both) & (right >= 0), self.merged[at], NO_RANK)

    def merge_together(self, parts: list[bytes]) -> list[bytes]:
        """Packed ids of parts of similar length; each has its own tree, and each turn merges one pair of every part."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        bits = int(sizes.max() - 1).bit_length()
        width = 1 << bits
        places = np.arange(width)
        # Every part has one place more than its tree has leaves; it never holds an id, and stands for both ends.
        row = np.arange(len(parts)) * (width + 1)
        ids = np.full((len(parts), width + 1), -1)
        ids[:, :width][places < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(parts), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), len(parts))
        before = np.tile(np.arange(-1, width) % (width + 1), len(parts))
        tree = np.full((len(parts), 2 * width), NO_RANK << bits)
        tree[:, width:] = self._pair(ids[:, :-1], ids[:, 1:]) << bits | places
        for level in (1 << k for k in range(bits, 0, -1)):
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        ids, tree, root = ids.ravel(), tree.ravel(), np.arange(len(parts)) * (2 * width)
        while True:
            best = tree[root + 1]
            live = best < NO_RANK << bits
            if not live.all():
                row, root, best = row[live], root[live], best[live]
            if not len(row):
                break
            rank, at = best >> bits, best & width - 1
            here = row + at
            gone, left = after[here], before[here]
            end = after[row + gone]
            ids[here], ids[row + gone], after[here], before[row + end] = rank, -1, end, at
            leaf = root + width
            tree[leaf + gone] = NO_RANK << bits
            tree[leaf + at] = self._pair(rank, ids[row + end]) << bits | at
            # Without a part on the left, the merged one's own leaf is changed again.
            left = np.where(left < width, left, at)
            tree[leaf + left] = self._pair(ids[row + left], ids[row + after[row + left]]) << bits | left
            nodes = np.stack([gone, at, left]) + width
            for _ in range(bits):
                nodes >>= 1
                below = root + 2 * nodes
                tree[root + nodes] = np.minimum(tree[below], tree[below + 1])
        found = (ids >= 0).reshape(len(parts), -1)
        packed, ends = ids[found.ravel()].astype("<u4").tobytes(), (4 * np.cumsum(found.sum(axis=1))).tolist()
        return [packed[begin:end] for begin, end in zip([0, *ends[:-1]], ends, strict=True)]

    def _work_out(self, parts: Iterable[str]) -> dict[str, bytes]:
        """Packed ids by part; a part that is a token itself is not merged."""
        found, data = {}, sorted((part.encode() for part in parts), key=len)
        short = bisect_right(data, SHORT, key=len)
        for begin in range(0, short, TOGETHER):
            some = data[begin:min(begin + TOGETHER, short)]
            found.update(zip(map(bytes.decode, some), self.merge_together(some), strict=True))
        for part in data[short:]:
            found[part.decode()] = np.array(self.merge(part), "<u4").tobytes()
        found.update((part.decode(), self.ranks[part].to_bytes(4, "little")) for part in data if part in self.ranks)
        return found

    def of(self, parts: set[str]) -> dict[str, bytes]:
        """Packed ids by part, for all the given parts at least."""
        new = parts - self.recent.keys()
        if self.held + sum(map(len, new)) > REMEMBERED:
            self.earlier, self.recent, self.held, new = self.recent, {}, 0, parts
        known = new & self.earlier.keys()
        self.recent.update((part, self.earlier[part]) for part in known)
        self.recent.update(self._work_out(new - known))
        self.held += sum(map(len, new))
        return self.recent

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of some texts."""
        parts = [self.pattern.findall(text) for text in texts]
        ids = self.of(set().union(*parts))
        return [b"".join(map(ids.__getitem__, some)) for some in parts]

    def encode_long(self, text: str) -> bytes:
        """Packed ids of a text of any length, one stretch after another."""
        begin, found = 0, []
        while begin < len(text):
            cut = CUT.search(text, begin + STRETCH)
            end = cut.start() if cut else len(text)
            found += self.encode([text[begin:end]])
            begin = end
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a text, from its packed ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def encoder_of(ranks: bytes, pattern: str) -> ByteEncoder:
    """One encoder for all tasks of a worker."""
    return ByteEncoder(ranks, pattern)


def encode_and_decode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT) -> DataFrame:
    """``doc_id, n_tokens long, ids binary, decoded binary`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds the ids as little-endian unsigned 32-bit numbers, ``decoded`` the
    bytes they stand for.  The file has a line per token: its bytes in base 64 and
    its rank, which is its id.  Special tokens are ordinary text.  A null or empty
    text has no ids.  The vocabulary must hold every single byte, and the pattern must
    start a part at a space between two other signs.  Repeated rows and null ids of documents are encoded like others.
    """
    ranks = read_model(ranks_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks, pattern)
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                ids = encoder.encode(texts) if len(texts) > 1 else [encoder.encode_long(texts[0])]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([encoder.decode(x) for x in ids], pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])
        encoder.forget()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {doc_id}, n_tokens long, ids binary, decoded binary")
