"""Nearest neighbours by inner product, compared in blocks.

Vectors and queries lie in blocks of bounded size, and every pair of blocks is
one task's work: a matrix product scores all its pairs, whatever the lengths and
dimensions of the vectors.  The best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
#: Rounding of a matrix product, at most, as a share of the vectors' lengths.
ROUNDING = 1e-10


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared: no null, non-finite or all-zero vectors."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select("vec_id", vector.alias("vector")))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _candidates(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each query, the vectors that can be among its ``k`` best, ties included."""
    longest = np.sqrt((vectors ** 2).sum(axis=1).max())
    for turn in range(0, len(queries), 256):
        for i, scores in enumerate(queries[turn:turn + 256] @ vectors.T, turn):
            scores[ids == query_ids[i]] = -np.inf
            last = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
            yield np.flatnonzero((scores >= last - ROUNDING * longest * np.linalg.norm(queries[i])) & (scores > -np.inf))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id, embedding``; a query's own row is no candidate.
    Ties go to the smaller ``vec_id``.  Vectors that are null, zero, or hold
    nulls or non-finite numbers take no part, and only vectors of the same
    length are compared.  Rows that repeat a ``vec_id`` with the same vector
    count once.
    """
    base, asked = (usable_vectors(x).distinct().withColumn("length", F.size("vector")) for x in (vectors, queries))
    sizes = base.agg(F.count("*")).first()[0], asked.agg(F.count("*")).first()[0]
    blocks, turns = -(-max(sizes[0], 1) // BLOCK_ROWS), -(-max(sizes[1], 1) // QUERY_ROWS)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = base.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("turn", spread(turns))
    right = asked.withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int")).withColumn("block", spread(blocks))

    def work(own: pa.Table, other: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if own.num_rows and other.num_rows:
            own = own.sort_by("vec_id")
            ids, vectors = own.column("vec_id").to_numpy(), _matrix(own, "vector")
            query_ids, queries = other.column("vec_id").to_numpy(), _matrix(other, "vector")
            for query_id, query, near in zip(query_ids, queries, _candidates(vectors, ids, queries, query_ids, k), strict=True):
                # Summed one by one, equal vectors have equal scores.
                scores = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    keys = ["block", "turn", "length"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(work, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
