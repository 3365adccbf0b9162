"""Jobs that make samples and batches comparable, and keep published samples current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.catalog import load
from cellspark.operators import batches, counts, depth, qc
from cellspark.plans.long_counts import remove_outlier_cells
from cellspark.session import stage_table
from cellspark.sources.blocks import expand_sparse
from cellspark.sources.deliveries import apply_delivery


def equalise_depth(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Counts of healthy cells, thinned to the median depth of all cells."""
    return depth.equalise_depth(remove_outlier_cells(spark, root), seed)


def batch_effect_genes(spark: SparkSession, root: str) -> DataFrame:
    """How much each gene differs between the batches of every sparse or layered file."""
    layers = load(spark, root, "layer_entries").filter("layer = 'counts'")
    entries = expand_sparse(load(spark, root, "csr_blocks")).unionByName(
        layers.select("sample_id", "cell_pos", "gene_pos", F.col("value").alias("raw_count")))
    return batches.batch_effects(entries, load(spark, root, "cell_obs"), load(spark, root, "gene_var"))


def deliver_long_counts(store: str, rows: DataFrame, changes: DataFrame) -> None:
    """Publish a delivery of long counts: ``raw_counts`` of healthy cells and ``cell_metrics``, switched together.

    ``changes(sample_id, withdrawn)`` names the samples that the delivery adds, replaces or withdraws.
    """
    usable = stage_table(counts.qc_counts(rows), "delivered-counts")
    metrics = stage_table(qc.cell_metrics(usable), "delivered-metrics")
    apply_delivery(store, {"raw_counts": qc.filter_outlier_cells(usable, metrics), "cell_metrics": metrics}, changes)
