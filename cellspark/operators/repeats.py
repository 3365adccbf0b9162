"""Samples that hold the same cells under different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.operators.keys import CELL
from cellspark.session import stage_table


def shared_cells(counts: DataFrame) -> DataFrame:
    """``sample_a, sample_b, n_cells_a, n_cells_b, n_shared, share`` per pair of samples with a common cell.

    ``counts`` holds one count per sample, cell and gene.  Cells of two samples
    are the same if their IDs and all their genes and counts are equal, which is
    judged by 128 bits of hashes that don't depend on the rows' order.  Cells
    are first counted by the set of samples that hold them; pairs are formed
    once per such set, so a sample delivered twice costs one pair and not one
    per cell.  ``share`` is relative to the smaller sample.
    """
    mark = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "gene_id", "raw_count"))
    cells = stage_table(counts.filter(F.col("sample_id").isNotNull()).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_genes"), mark(1).alias("mark"), mark(2).alias("mark2")), "cell-marks")
    holders = cells.groupBy("cell_id", "n_genes", "mark", "mark2").agg(F.array_sort(F.collect_list("sample_id")).alias("samples"))
    sets = holders.filter(F.size("samples") > 1).groupBy("samples").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("n", "samples", F.posexplode("samples").alias("at", "sample_a"))
             .select("n", "sample_a", F.explode(F.slice("samples", F.col("at") + 2, F.size("samples"))).alias("sample_b"))
             .groupBy("sample_a", "sample_b").agg(F.sum("n").alias("n_shared")))
    sizes = cells.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_cells"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("sample_id").alias(f"sample_{side}"), F.col("n_cells").alias(f"n_cells_{side}")), f"sample_{side}")
    return pairs.select("sample_a", "sample_b", "n_cells_a", "n_cells_b", "n_shared",
                        (F.col("n_shared") / F.least("n_cells_a", "n_cells_b")).alias("share"))
