"""Count tokens without making them.

A text's tokens are those of its words, so only the number of pieces per distinct
word matters.  Each worker counts the pieces of a distinct word once, joins the
counts to the frequencies of words in each document, and sums.  The join stays
within the task: document frequencies are by far larger than the texts, and
shuffling them to one dictionary of all words would move every word of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.pretokens import load_model, read_model, split_words
from cellspark.llm.words import text_slices

#: Distinct words whose counts a worker remembers in each of two generations.
REMEMBERED = 400_000


class PieceCounts:
    """Number of pieces by word, for the words met lately."""

    def __init__(self, model: bytes):
        self.library = load_model(model)
        self.recent: dict[str, int] = {}
        self.earlier: dict[str, int] = {}

    def _count(self, words: list[str]) -> list[int]:
        # The library puts one mark before a text.  A word after a line break has none, so one is taken off again.
        pieces = self.library.encode([w[1:] if w[:1] == " " else w for w in words], num_threads=1)
        return [1 if w in ("", " ") else len(ids) - (w[0] == "\n") for w, ids in zip(words, pieces, strict=True)]

    def of(self, words: set[str]) -> dict[str, int]:
        """Counts that include all the given words."""
        new = words - self.recent.keys()
        if len(self.recent) + len(new) > REMEMBERED:
            self.earlier, self.recent, new = self.recent, {}, words
        known = new & self.earlier.keys()
        self.recent.update((w, self.earlier[w]) for w in known)
        missing = list(new - known)
        self.recent.update(zip(missing, self._count(missing), strict=True))
        return self.recent


@lru_cache(maxsize=1)
def counts_of(model: bytes) -> PieceCounts:
    """One set of counts for all tasks of a worker."""
    return PieceCounts(model)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs(doc_id, text)``.

    The count is the number of ids that the SentencePiece model gives without
    begin and end marks; a null text is empty and has none.
    """
    model = read_model(model_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counts_of(model)
        for batch in batches:
            for rows, offsets, _ in text_slices(batch):
                frequencies = [Counter(split_words(text)) for text in rows.column("text").to_pylist()]
                counts = pieces.of(set().union(*frequencies))
                totals = [sum(n * counts[w] for w, n in words.items()) for words in frequencies]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(totals, pa.int64())],
                                                 ["doc_id", "n_bytes", "n_tokens"])
        # An idle worker should hold little memory.
        pieces.recent, pieces.earlier = {}, {}

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_bytes long, n_tokens long")


def over_limit(counts: DataFrame, limit: int = 4096) -> DataFrame:
    """``counts`` with ``over_limit``: whether a document has more tokens than fit in one training sequence."""
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
