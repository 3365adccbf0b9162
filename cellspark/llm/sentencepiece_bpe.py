"""Encode and decode texts with a SentencePiece model of merge type (BPE).

The library merges neighbouring pieces by priority until nothing merges.  The
same ids come from a search without merging.  A sequence of pieces is the
library's result exactly if every two neighbours could have been left apart by
the merges.  So the encoder takes the longest piece at each place (found for all
places at once by an Aho-Corasick automaton), checks it against the piece before,
falls back to the next shorter piece, and steps back where none fits.  A bit per
place records where no piece fits, so no place is tried twice.

Words are encoded one by one, and a worker remembers those it has met lately.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cellspark.llm.pretokens import MARK, load_model, read_model, split_words
from cellspark.llm.words import text_slices

#: Words, and pairs of pieces, that a worker remembers in each of two generations.
REMEMBERED = 200_000


class Encoder(dict):
    """Ids by word; as a dict it holds the words met lately, and works out the others."""

    def __init__(self, model: bytes):
        super().__init__()
        self.earlier: dict[str, tuple[int, ...]] = {}
        self.library = library = load_model(model)
        ids = range(library.vocab_size())
        self.text = {i: library.id_to_piece(i) for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.pieces = {piece: i for i, piece in self.text.items()}
        self.size = {i: len(piece) for i, piece in self.text.items()}
        self.rank = {i: -library.get_score(i) for i in self.text}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fallback = library.is_byte(self.bytes[0])
        self.halves: dict[int, tuple[int, int]] = {}
        self.apart: dict[int, bool] = {}
        self.characters = {piece for piece in self.pieces if len(piece) == 1}
        # Pieces that merging can make, short ones first, as their halves are needed for longer ones.
        self.automaton, self.shorter = ahocorasick.Automaton(), {}
        made: set[str] = set()
        for piece in sorted(self.pieces, key=len):
            i = self.pieces[piece]
            if len(piece) == 1 or self._find_halves(i, made):
                made.add(piece)
                self.automaton.add_word(piece, (i, len(piece)))
                self.shorter[i] = next((self.pieces[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in made), -1)
        self.automaton.make_automaton()

    def _find_halves(self, piece: int, made: set[str]) -> bool:
        """Find the two pieces whose merge makes a piece, if merging makes it at all."""
        text = self.text[piece]
        for k in range(1, len(text)):
            if text[:k] in made and text[k:] in made and self._meet(self.pieces[text[:k]], self.pieces[text[k:]], self.rank[piece]):
                self.halves[piece] = self.pieces[text[:k]], self.pieces[text[k:]]
                return True
        return False

    def _meet(self, one: int, other: int, before: float) -> bool:
        """Whether two neighbours are both made before anything merges across their border, up to the rank ``before``.

        Their merges are undone from the last to the first.  At no step may the
        pieces at the border have a merge that would have come first.  Of equal
        ranks the merge further left comes first, so one across the border beats
        one in the right piece only.
        """
        latest = before, False
        while True:
            across = self.pieces.get(self.text[one] + self.text[other])
            if across is not None and (self.rank[across], False) < latest:
                return False
            first, second = self.halves.get(one), self.halves.get(other)
            if first and (not second or self.rank[one] > self.rank[other]):
                latest, one = (self.rank[one], False), first[1]
            elif second:
                latest, other = (self.rank[other], True), second[0]
            else:
                return True

    def _compatible(self, key: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are; ``key`` holds both ids."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        known = self.apart[key] = self._meet(key >> 32, key & 0xFFFFFFFF, float("inf"))
        return known

    def search(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces, by backtracking."""
        n, size, apart = len(text), self.size, self.apart
        longest = [0] * n
        for end, (piece, length) in self.automaton.iter(text):
            longest[end - length + 1] = piece
        found: list[int] = []
        failed, at, before, piece = 0, 0, -1, longest[0]
        while True:
            while piece >= 0:
                end = at + size[piece]
                if not (failed and failed >> end & 1):
                    if before < 0:
                        break
                    key = before << 32 | piece
                    fits = apart.get(key)
                    if self._compatible(key) if fits is None else fits:
                        break
                piece = self.shorter[piece]
            if piece >= 0:
                found.append(piece)
                if end == n:
                    return found
                at, before, piece = end, piece, longest[end]
            else:
                failed |= 1 << at
                piece = found.pop()
                at -= size[piece]
                before = found[-1] if found else -1
                piece = self.shorter[piece]

    def merge_marks(self, count: int) -> list[int]:
        """Ids of white-space marks without a word, by merging neighbours in order of rank, the first of equals first.

        All these pieces can have one rank, and then which neighbours merge
        depends on what lies further left, so pairs can't be judged alone.
        """
        sizes, right = [1] * count, [*range(1, count), -1]
        left, queue = list(range(-1, count - 1)), []

        def offer(i: int) -> None:
            if i >= 0 and right[i] >= 0 and (both := self.pieces.get(MARK * (sizes[i] + sizes[right[i]]))) is not None:
                heapq.heappush(queue, (self.rank[both], i, sizes[i], sizes[right[i]]))

        for i in range(count):
            offer(i)
        while queue:
            _, i, one, other = heapq.heappop(queue)
            j = right[i]
            if j >= 0 and (sizes[i], sizes[j]) == (one, other):
                sizes[i], sizes[j], right[i] = one + other, 0, right[j]
                if right[j] >= 0:
                    left[right[j]] = i
                offer(left[i])
                offer(i)
        return [self.pieces[MARK * x] for x in sizes if x]

    def encode_word(self, word: str) -> list[int]:
        if self.characters.issuperset(word) and word[:1] != " ":
            return self.search(MARK + word)
        body = word.lstrip(" ")
        marks = len(word) - len(body) or int(word[:1] != "\n")
        ids: list[int] = []
        begin = 0
        while begin < len(body) or marks:
            end = begin
            while end < len(body) and body[end] in self.pieces:
                end += 1
            if marks:
                # The last mark belongs to the word if they share a piece; the others merge among themselves.
                found = self.search(MARK + body[:end])
                shared = self.size[found[0]] > 1
                ids += self.merge_marks(marks - shared) + found[1 - shared:]
                marks = 0
            elif end > begin:
                ids += self.search(body[begin:end])
            elif self.fallback:
                end += 1
                ids += [self.bytes[b] for b in body[begin].encode()]
            else:
                while end < len(body) and body[end] not in self.pieces:
                    end += 1
                ids.append(self.library.unk_id())
            begin = end
        return ids

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.encode_word(word)
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids = tuple(ids)
        return ids

    def forget(self) -> None:
        """Drop the words remembered, so that an idle worker holds little memory."""
        self.clear()
        self.earlier = {}

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text as the library's ``encode`` gives them."""
        return list(chain.from_iterable(map(self.__getitem__, split_words(text))))


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(model)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids array<int>, decoded string`` for every row of ``docs(doc_id, text)``.

    The ids have no begin or end marks; a null text is empty and has none.  The
    model must leave texts as they are but for white-space marks and one leading
    mark, and is refused otherwise.
    """
    model = read_model(model_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                ids = [encoder.encode(text) for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                    pa.array([encoder.library.decode(x) if x else "" for x in ids], pa.string())], ["doc_id", "ids", "decoded"])
        encoder.forget()

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, ids array<int>, decoded string")
