"""Genes whose expression differs between the batches of one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions.labels import usable_count
from cellspark.operators.normalize import TARGET_SUM

#: Expression values that differ by a smaller share count as equal.
SAME = 1e-9


def batch_effects(entries: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """``sample_id, batch, gene_pos, gene_id, mean_in, mean_out, auc`` per file, batch and expressed gene.

    ``entries(sample_id, cell_pos, gene_pos, raw_count)`` are scaled to 10,000
    per cell; repeated positions are added, and values that aren't above zero or
    lack a row in ``cells`` or ``genes`` are left out.  ``auc`` is the
    probability that a random cell of the batch expresses the gene more than a
    random other cell of the file, equal values counting half.  Cells without the
    gene take part as zeros but are never written out: they share the lowest
    rank, which shifts the ranks of all others.  A cell without a batch name
    only counts among the others.  Files with a single batch give no rows.
    """
    place = ["sample_id", "gene_pos"]
    known = (entries.filter(usable_count("raw_count"))
             .join(genes.select(*place, "gene_id"), place)
             .join(cells.select("sample_id", "cell_pos", "batch"), ["sample_id", "cell_pos"])
             .groupBy("sample_id", "cell_pos", "gene_pos").agg(
                 F.sum("raw_count").alias("value"), F.first("batch").alias("batch"), F.first("gene_id").alias("gene_id")))
    total = F.sum("value").over(Window.partitionBy("sample_id", "cell_pos"))
    scaled = known.withColumn("x", F.col("value") / total * TARGET_SUM)

    # A gene has at most one value per cell of its file; the sort spills to disk where it must.
    rising = Window.partitionBy(*place).orderBy("x")
    below = F.lag("x").over(rising)
    ranked = (scaled.withColumn("place", F.row_number().over(rising))
              .withColumn("step", F.when(F.col("x") <= below * (1 + SAME), 0).otherwise(1))
              .withColumn("tie", F.sum("step").over(rising.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("rank", F.avg("place").over(Window.partitionBy(*place, "tie"))))
    parts = ranked.groupBy(*place, "batch").agg(
        F.first("gene_id").alias("gene_id"), F.count("x").alias("n"), F.sum("x").alias("x"), F.sum("rank").alias("ranks"))
    # One entry per batch of the file.
    per_gene = parts.groupBy(*place).agg(
        F.first("gene_id").alias("gene_id"), F.sum("n").alias("n_values"),
        F.array_sort(F.collect_list(F.struct("batch", "n", "x", "ranks"))).alias("parts"))

    sizes = cells.groupBy("sample_id", "batch").agg(F.count(F.lit(1)).alias("n_in"))
    sizes = sizes.withColumn("n_all", F.sum("n_in").over(Window.partitionBy("sample_id"))).filter(
        F.col("batch").isNotNull() & (F.col("n_all") > F.col("n_in")))
    mine = lambda part: part["batch"].eqNullSafe(F.col("batch"))
    add = lambda parts, field: F.aggregate(parts, F.lit(0.0), lambda total, part: total + part[field])
    own, others = F.filter("parts", mine), F.filter("parts", lambda part: ~mine(part))
    n_in, n_out, zeros = F.col("n_in"), F.col("n_all") - F.col("n_in"), F.col("n_all") - F.col("n_values")
    n_own = add(own, "n")
    ranks = add(own, "ranks") + n_own * zeros + (n_in - n_own) * (zeros + 1) / 2
    return per_gene.join(sizes, "sample_id").select(
        "sample_id", "batch", "gene_pos", "gene_id", (add(own, "x") / n_in).alias("mean_in"),
        (add(others, "x") / n_out).alias("mean_out"), ((ranks - n_in * (n_in + 1) / 2) / (n_in * n_out)).alias("auc"))
