"""Thin deeply sequenced cells to a common number of molecules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.operators.keys import CELL
from cellspark.operators.quantiles import exact_median
from cellspark.session import stage_table

#: Numpy draws from urns of fewer than so many balls.
URN = 10 ** 9


def draw_molecules(molecules: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``size`` molecules, drawn without replacement, come from each entry."""
    total = int(molecules.sum())
    if total <= size:
        return molecules
    if total < URN:
        return rng.multivariate_hypergeometric(molecules, size, method="marginals")
    drawn = np.empty(0, np.int64)
    while len(drawn) < size:
        drawn = np.unique(np.concatenate([drawn, rng.integers(total, size=size - len(drawn))]))
    return np.bincount(np.searchsorted(np.cumsum(molecules), drawn, side="right"), minlength=len(molecules))


def median_depth(counts: DataFrame) -> int:
    """Median of all cells' whole molecules, rounded down; 0 without cells."""
    totals = counts.groupBy(*CELL).agg(F.sum(F.floor("raw_count")).alias("total"))
    row = exact_median(totals.select(F.lit(0).alias("all"), *CELL, "total"), ["all"], ["total"], lambda c: c).first()
    return int(row["total"]) if row else 0


def equalise_depth(counts: DataFrame, seed: int = 7, target: int | None = None) -> DataFrame:
    """``counts`` with ``thinned_count``: what is left of each count when its cell is thinned to ``target`` molecules.

    ``counts`` holds one positive count per sample, cell and gene, of which the
    whole part is molecules.  Cells with at most ``target`` of them (by default
    the median of all cells) keep all.  Every other cell keeps exactly
    ``target``, drawn without replacement.  The draw depends on the seed and the
    cell's own rows, in any order, so a task that runs again gives the same.
    """
    counts = stage_table(counts.select(*CELL, "gene_id", "raw_count"), "counts-to-thin")
    size = median_depth(counts) if target is None else target

    @F.pandas_udf("array<long>")
    def thinned(molecules: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series([draw_molecules(np.asarray(m), size, np.random.default_rng(k & (1 << 64) - 1))
                          for m, k in zip(molecules, key.tolist(), strict=True)], dtype=object)

    # A cell has at most one entry per gene, so its array is bounded by the genes.
    cells = counts.groupBy(*CELL).agg(F.array_sort(F.collect_list(F.struct("gene_id", "raw_count"))).alias("genes"))
    molecules = F.transform("genes", lambda g: F.floor(g["raw_count"]))
    return (cells.withColumn("thinned", thinned(molecules, F.xxhash64(*CELL, F.lit(seed))))
            .select(*CELL, F.explode(F.arrays_zip("genes", "thinned")).alias("row"))
            .select(*CELL, "row.genes.gene_id", "row.genes.raw_count", F.col("row.thinned").alias("thinned_count")))
