"""Reshaping long counts: integer coordinates and dense export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.functions.numeric import plain_decimal
from cellspark.operators.quantiles import positions_in_groups
from cellspark.session import stage_table


def _dictionary(counts: DataFrame, label: str, idx: str) -> DataFrame:
    return positions_in_groups(counts.select("sample_id", label).distinct(), ["sample_id"], label, idx)


def index_matrix(counts: DataFrame) -> DataFrame:
    """Encode counts as ``(sample_id, cell_idx, gene_idx, raw_count)``.

    Distinct cells and genes are numbered per sample in ascending binary order.
    The dictionaries hold one row per distinct label (an axis table, far
    smaller than the counts) and are numbered by a distributed sort, so a
    sample with very many cells is not ranked in one task.
    """
    cells = _dictionary(counts, "cell_id", "cell_idx")
    genes = _dictionary(counts, "gene_id", "gene_idx")
    return counts.join(cells, ["sample_id", "cell_id"]).join(genes, ["sample_id", "gene_id"]).select(
        "sample_id", "cell_idx", "gene_idx", "raw_count")


def fill_absent_zeros(counts: DataFrame, genes: DataFrame) -> DataFrame:
    """Dense export of a chosen gene list: every cell times every listed gene.

    The gene list is a fixed, caller-chosen panel (a broadcast of its distinct
    names), so the output grows with cells times panel size, as asked.
    """
    panel = genes.select("gene_id").distinct().withColumn("_k", F.lit(0))
    cells = counts.select("sample_id", "cell_id").distinct().withColumn("_k", F.lit(0))
    grid = cells.join(F.broadcast(panel), "_k").drop("_k")
    present = counts.join(F.broadcast(genes.select("gene_id").distinct()), "gene_id", "left_semi")
    return grid.join(present, ["sample_id", "cell_id", "gene_id"], "left").select(
        "sample_id", "cell_id", "gene_id", F.coalesce("raw_count", F.lit(0.0)).alias("raw_count"))


MTX_HEADER = "%%MatrixMarket matrix coordinate real general"


def matrix_market_lines(counts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Counts as the text lines of three files per sample: ``(sample_id, role, line_no, line)``.

    ``symbols(sample_id, gene_id, gene_symbol)`` names every gene of ``counts``.
    Barcodes and features ascend by ID, and the matrix ascends by cell, then
    gene, with 1-based positions.  All lines are numbered by distributed sorts.
    """
    cells = stage_table(_dictionary(counts, "cell_id", "cell_idx"), "cells")
    genes = stage_table(_dictionary(counts, "gene_id", "gene_idx"), "genes")
    coordinates = counts.join(cells, ["sample_id", "cell_id"]).join(genes, ["sample_id", "gene_id"])
    entries = positions_in_groups(coordinates, ["sample_id"], ["cell_idx", "gene_idx"], "_at", keep=["raw_count"])
    sizes = entries.groupBy("sample_id").agg(F.count(F.lit(1)).alias("_entries")).join(
        cells.groupBy("sample_id").agg(F.count(F.lit(1)).alias("_cells")), "sample_id").join(
        genes.groupBy("sample_id").agg(F.count(F.lit(1)).alias("_genes")), "sample_id")
    head = sizes.select("sample_id", F.lit("matrix").alias("role"), F.posexplode(F.array(
        F.lit(MTX_HEADER), F.concat_ws(" ", "_genes", "_cells", "_entries"))).alias("line_no", "line"))
    body = entries.select("sample_id", F.lit("matrix").alias("role"), (F.col("_at") + 2).alias("line_no"), F.concat_ws(
        " ", F.col("gene_idx") + 1, F.col("cell_idx") + 1, plain_decimal("raw_count")).alias("line"))
    barcodes = cells.select("sample_id", F.lit("barcodes").alias("role"), F.col("cell_idx").alias("line_no"),
                            F.col("cell_id").alias("line"))
    features = genes.join(symbols, ["sample_id", "gene_id"]).select(
        "sample_id", F.lit("features").alias("role"), F.col("gene_idx").alias("line_no"),
        F.concat_ws("\t", "gene_id", "gene_symbol", F.lit("Gene Expression")).alias("line"))
    return head.withColumn("line_no", F.col("line_no").cast("long")).unionByName(body).unionByName(barcodes).unionByName(features)
