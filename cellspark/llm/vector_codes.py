"""Compress vectors to one small number per part, by codebooks learnt from all vectors.

Vectors become whole numbers and are cut into equal parts.  Each part position has
a codebook, whose entries move to the middle of the parts nearest to them, round by
round.  All sums and distances are exact whole numbers, so the result doesn't depend
on how Spark deals out the rows.

Chunks of vectors are stored once.  Within a chunk, the parts of each position are
sorted along a Hilbert curve and cut into blocks of neighbours, kept with their
bounding box and sum.  In each round, the distances from a block's box to the entries
leave a short list of entries that can be nearest to any of its members.  If one is
left, the block's sum is added to it as a whole; otherwise members are compared with
the listed entries only.  A round returns one sum per entry and component to the
driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from cellspark.session import drop_staged, stage_table

#: Components of one stored chunk, at most; bounds a task's memory.
CHUNK_COMPONENTS = 1 << 20
#: Members of a block.
BLOCK = 8
#: Whole-number components lie below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 26


def finite_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds no null, NaN or infinite component."""
    return vectors.filter((F.size(column) > 0) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"a vector has a component of {LARGEST // scale} or more")
    return scaled.astype(np.int64)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of whole-number points along a Hilbert curve through their bounding box (up to 63 dimensions count).

    Coordinates are turned into the curve's index by exchanging and inverting
    their lower bits from the top bit down, as in J. Skilling, "Programming the
    Hilbert curve" (2004), for all points at once.
    """
    axes = points.T[:63]
    bits = max(1, min(16, 63 // len(axes)))
    low = axes.min(axis=1, keepdims=True)
    axes = (axes - low) * ((1 << bits) - 1) // np.maximum(axes.max(axis=1, keepdims=True) - low, 1)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            inverted = axis >> bit & 1 == 1
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(inverted, below, swapped)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ flips:
            index = index << 1 | axis >> bit & 1
    return np.argsort(index, kind="stable")


class Blocks:
    """Parts of one position in a chunk, in blocks of neighbours; the last block is filled up with its last member."""

    def __init__(self, points: np.ndarray):
        self.count = len(points)
        filled = np.minimum(np.arange(-(-self.count // BLOCK) * BLOCK), self.count - 1)
        self.members = points[filled].reshape(-1, BLOCK, points.shape[1])
        self.low, self.high = self.members.min(axis=1), self.members.max(axis=1)
        starts = np.arange(0, self.count, BLOCK)
        self.sums, self.sizes = np.add.reduceat(points, starts), np.diff(starts, append=self.count)

    def shortlists(self, book: np.ndarray) -> np.ndarray:
        """Per block, which entries can be nearest to one of its members.

        An entry is out if every place in the box is nearer to the entry next to
        the box's middle.  The difference of the two squared distances changes
        evenly along each axis, so it is largest at a corner of the box.
        """
        middle = ((self.low + self.high)[:, None] - 2 * book) ** 2
        next_to = book[middle.sum(axis=2).argmin(axis=1)]
        apart = book - next_to[:, None]
        corner = np.where(apart > 0, self.high[:, None], self.low[:, None])
        return (next_to ** 2).sum(axis=1)[:, None] + 2 * (corner * apart).sum(axis=2) >= (book ** 2).sum(axis=1)

    def assign(self, book: np.ndarray, listed: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each member of some blocks; of equal distances, the lower entry wins."""
        codes = np.empty((len(blocks), BLOCK), np.int64)
        errors = np.empty_like(codes)
        sizes = listed[blocks].sum(axis=1)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            entries = np.argsort(~listed[blocks[same]], axis=1, kind="stable")[:, :size]
            distances = ((self.members[blocks[same]][:, :, None] - book[entries][:, None]) ** 2).sum(axis=3)
            codes[same] = np.take_along_axis(entries, distances.argmin(axis=2), axis=1)
            errors[same] = distances.min(axis=2)
        return codes, errors

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the parts nearest to each entry."""
        sums, counts = np.zeros_like(book), np.zeros(len(book), np.int64)
        listed = self.shortlists(book)
        settled = listed.sum(axis=1) == 1
        entry = listed[settled].argmax(axis=1)
        np.add.at(sums, entry, self.sums[settled])
        np.add.at(counts, entry, self.sizes[settled])
        open_blocks = np.flatnonzero(~settled)
        codes, _ = self.assign(book, listed, open_blocks)
        real = np.arange(BLOCK) < self.sizes[open_blocks, None]
        np.add.at(sums, codes[real], self.members[open_blocks][real])
        np.add.at(counts, codes[real], 1)
        return sums, counts


def _stored(values: np.ndarray) -> bytes:
    return values.astype("<i4").tobytes()


def _store_chunks(vectors: DataFrame, column: str, parts: int, scale: int) -> DataFrame:
    """One row per chunk: its ``rows``, and per part position the sorted parts and their order."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector")
            if not len(values):
                continue
            width = len(values[0])
            step = max(1, CHUNK_COMPONENTS // width)
            for begin in range(0, len(values), step):
                chunk = values.slice(begin, step)
                points = whole_numbers(chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), width), scale)
                cut = points.reshape(len(chunk), parts, -1)
                orders = [hilbert_order(cut[:, p]) for p in range(parts)]
                rows = batch.column("row").slice(begin, step)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(chunk)], pa.int32()), rows),
                    pa.array([[_stored(order) for order in orders]]),
                    pa.array([[_stored(cut[order, p]) for p, order in enumerate(orders)]])], ["rows", "orders", "points"])

    kept = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c not in (column, "codes", "error")]).alias("row")
    table = finite_vectors(vectors, column).select(kept, F.col(column).cast("array<double>").alias("vector"))
    schema = StructType().add("rows", ArrayType(table.schema["row"].dataType)).add("orders", ArrayType(BinaryType())).add(
        "points", ArrayType(BinaryType()))
    return stage_table(table.mapInArrow(work, schema), "vector-chunks")


def _blocks(batch: pa.RecordBatch, i: int, books: np.ndarray) -> list[Blocks]:
    return [Blocks(np.frombuffer(points, "<i4").astype(np.int64).reshape(-1, books.shape[2])) for points in batch.column("points")[i].as_py()]


def _sums(chunks: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts nearest to each entry of each codebook, over all chunks."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                for p, blocks in enumerate(_blocks(batch, i, books)):
                    total, count = blocks.totals(books[p])
                    sums[p] += total
                    counts[p] += count[:, None]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(counts.ravel()[used])], ["place", "total", "n"])

    found = chunks.select("points").mapInArrow(work, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
    sums, counts = np.zeros(books.size, np.int64), np.zeros(books.size, np.int64)
    for place, total, n in found:
        sums[place], counts[place] = total, n
    return sums.reshape(books.shape), counts.reshape(books.shape)


def compress(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 8, entries: int = 16,
             scale: int = 4096, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """The other columns of ``vectors`` with ``codes binary`` (one byte per part) and ``error long``, and the codebooks.

    Columns that are called ``codes`` or ``error`` already are replaced.

    Codebooks have the shape (parts, entries, components of a part).  They start
    as the parts of the vectors with the smallest keys (null keys last; equal
    keys by vector).  Fewer vectors than ``entries`` give as many entries; an
    entry that no part is nearest to stays.  ``error`` is the squared distance of
    the whole numbers ``floor(scale * x)`` to the entries, summed over parts.

    Rows with a null or empty vector, or with null or non-finite components, are
    left out.  Repeated rows each count.  All vectors must have one length, which
    ``parts`` divides, and components below 2**26 / ``scale``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is one byte, so a codebook has 1 to 256 entries")
    first = finite_vectors(vectors, column).select(key, F.col(column).cast("array<double>").alias("vector")).orderBy(
        F.col(key).asc_nulls_last(), "vector").limit(entries).collect()
    start = whole_numbers(np.array([r.vector for r in first]), scale)
    books = np.ascontiguousarray(start.reshape(len(first), parts, -1).swapaxes(0, 1)) if first else np.zeros((parts, 0, 1), np.int64)
    chunks = _store_chunks(vectors, column, parts, scale)
    for _ in range(rounds if first else 0):
        sums, counts = _sums(chunks, books)
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = batch.column("rows")[i].values
                codes, errors = np.empty((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for p, (order, blocks) in enumerate(zip(batch.column("orders")[i].as_py(), _blocks(batch, i, books), strict=True)):
                    order = np.frombuffer(order, "<i4")
                    code, error = blocks.assign(books[p], blocks.shortlists(books[p]), np.arange(len(blocks.sizes)))
                    codes[order, p] = code.ravel()[:len(rows)]
                    errors[order] += error.ravel()[:len(rows)]
                yield pa.RecordBatch.from_arrays([rows, pa.array([code.tobytes() for code in codes]), pa.array(errors)], ["row", "codes", "error"])

    schema = StructType().add("row", chunks.schema["rows"].dataType.elementType).add("codes", BinaryType()).add("error", LongType())
    coded = stage_table(chunks.mapInArrow(work, schema).select("row.*", "codes", "error"), "vector-codes")
    drop_staged(chunks)
    return coded, books
