"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to ``ORDER`` bytes is counted
on labelled documents.  A byte that a context has seen costs the bits of its
share there; otherwise the model escapes to the next shorter context and pays
for the escape, down to equal chances for all bytes.  The counts are frozen
after training, so a text's code length under each language is a plain sum over
its bytes, and the language with the shortest code wins.

Frozen counts let the escapes be worked out once per context: the model is one
table of costs by context, byte and language, and a text is scored by looking up
its bytes.  Bytes are compared with A-Z in lower case and digits alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.llm.words import text_slices

ORDER = 3
SYMBOLS = 64
#: Documents of each language that the model is fitted on, about; all others only get predictions.
TRAINING_DOCUMENTS = 1500
#: Contexts of full length that were seen less often are cut off the tree.
LEAST_SEEN = 12
#: Languages that are worked on at once, which bounds the intermediate numbers.
LANGUAGES = 16
UNKNOWN = "und"
#: Every byte of a text takes many bytes of intermediate numbers, so texts are worked on in small slices.
SLICE_BYTES = 1 << 20

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[ord("0"):ord("9") + 1] = ord("0")


class Model(NamedTuple):
    """``costs[contexts[c] , s]`` are the bits of symbol ``s`` after the symbols ``c``, for each language."""

    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    costs: np.ndarray


def _grams(offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ``ORDER`` symbols before each place as one number; a text begins after spaces."""
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    grams, before = np.zeros(len(symbols), np.int32), symbols
    for k in range(ORDER):
        before = np.concatenate([before[:1], before[:-1]])
        before[heads] = 0
        grams += before.astype(np.int32) * SYMBOLS ** k
    return grams


def _symbol_table(ranked: list[int]) -> np.ndarray:
    """Symbol of each byte: space is 0, frequent bytes have their own, and the last stands for all others."""
    table = np.full(256, SYMBOLS - 1, np.uint8)
    chosen = [b for b in ranked if b != ord(" ")][:SYMBOLS - 2]
    table[[ord(" "), *chosen]] = range(len(chosen) + 1)
    return table[FOLD]


def _count(texts: DataFrame, key: str, count) -> pd.DataFrame:
    """Sums over all texts of what ``count`` finds per slice, by language; ``key`` names the number counted."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_slices(batch, size=SLICE_BYTES):
                names, of = np.unique(rows.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                at = np.repeat(of, np.diff(offsets)).astype(np.int64)
                found, n = np.unique((at << 32) | count(offsets, data), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names[found >> 32], pa.string()), pa.array(found & 0xFFFFFFFF), pa.array(n)], ["lang", key, "n"])

    return texts.mapInArrow(work, f"lang string, {key} long, n long").groupBy("lang", key).agg(F.sum("n").alias("n")).toPandas()


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on about ``documents`` rows of ``labelled(doc_id, text, lang)`` per language.

    The rows are drawn by a hash of their ``doc_id`` and used in full.  The sample
    bounds the counts that reach the driver.  Rows without text or label are no
    examples; without any examples the model knows no language.
    """
    examples = labelled.filter("text <> '' and lang is not null").select("doc_id", "text", "lang")
    sizes = examples.groupBy("lang").agg(F.count("*").alias("size"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30))
    share = F.floor(F.lit(documents << 30) / F.col("size"))
    sample = examples.join(F.broadcast(sizes), "lang").filter(draw < share).select("text", "lang")
    seen = _count(sample, "byte", lambda offsets, data: FOLD[data].astype(np.int64))
    ranked = seen.groupby("byte")["n"].sum().reset_index().sort_values(["n", "byte"], ascending=[False, True])["byte"].tolist()
    symbols = _symbol_table(ranked)
    counts = _count(sample, "gram", lambda offsets, data: _grams(offsets, symbols[data]).astype(np.int64) * SYMBOLS + symbols[data])
    languages = sorted(counts["lang"].unique())
    gram = counts["gram"].to_numpy()
    return Model(languages, symbols, *_costs(gram // SYMBOLS, gram % SYMBOLS, np.searchsorted(languages, counts["lang"].to_numpy(str)),
                                             counts["n"].to_numpy(), len(languages)))


def _costs(before: np.ndarray, symbol: np.ndarray, language: np.ndarray, n: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Context numbers and costs in bits, from how often each symbol followed each full context."""
    numbers, size, orders = np.zeros(1, np.int32), 1, []
    for order in range(ORDER + 1):
        # A shorter context is the same number without its leading symbols.
        contexts, at = np.unique(before % SYMBOLS ** order, return_inverse=True)
        often = np.bincount(at, n, len(contexts)) >= (LEAST_SEEN if order == ORDER else 1)
        contexts, at = contexts[often], np.where(often, np.cumsum(often) - 1, -1)[at]
        orders.append((at, numbers[contexts % SYMBOLS ** max(order - 1, 0)]))
        numbers = np.tile(numbers, SYMBOLS) if order else numbers
        numbers[contexts] = size + np.arange(len(contexts))
        size += len(contexts)
    costs = np.empty((size, SYMBOLS, languages), np.float32)
    for first in range(0, languages, LANGUAGES):
        some = costs[:, :, first:first + LANGUAGES]
        chances, done = np.full(some.shape, 1 / 256), 1
        for at, shorter in orders:
            own = (at >= 0) & (language >= first) & (language < first + LANGUAGES)
            counts = np.zeros((len(shorter), *some.shape[1:]))
            np.add.at(counts, (at[own], symbol[own], language[own] - first), n[own])
            kinds = (counts > 0).sum(axis=1, keepdims=True)
            total = np.maximum(counts.sum(axis=1, keepdims=True) + kinds, 1)
            escape = np.where(kinds > 0, kinds / total, 1)
            chances[done:done + len(shorter)] = np.where(counts > 0, counts / total, escape * chances[shorter])
            done += len(shorter)
        some[:] = -np.log2(chances)
    return numbers, costs


def code_lengths(model: Model, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Bits that each text takes under each language."""
    symbols = model.symbols[data]
    costs, at = model.costs.reshape(-1, len(model.languages)), model.contexts[_grams(offsets, symbols)].astype(np.int64) * SYMBOLS + symbols
    lengths = np.zeros((len(offsets) - 1, len(model.languages)))
    filled = np.flatnonzero(offsets[:-1] < offsets[1:])
    for first in range(0, len(model.languages) if len(filled) else 0, LANGUAGES):
        some = slice(first, first + LANGUAGES)
        lengths[filled, some] = np.add.reduceat(costs[:, some][at], offsets[filled], axis=0, dtype=np.float64)
    return lengths


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's probability if all were equally likely before.

    Only ``text`` is looked at.  A text that is null or has no letter, and any
    text if the model knows no language, is ``und`` with score 0.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def work(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            for rows, offsets, data in text_slices(batch, size=SLICE_BYTES):
                lengths = code_lengths(model, offsets, data)
                best = lengths.argmin(axis=1)
                odds = np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000.0)).sum(axis=1)
                known = rows.column("lettered").to_numpy(zero_copy_only=False)
                names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns), pa.array(names, pa.string()), pa.array(np.where(known, 1 / odds, 0.0))],
                    [*columns, "lang_pred", "score"])

    if not model.languages:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns), "lang_pred string", "score double"])
    return docs.select(*columns, has_letter(F.col("text")).alias("lettered")).mapInArrow(work, schema)


def has_letter(text: Column) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, told by a checksum of the id, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
