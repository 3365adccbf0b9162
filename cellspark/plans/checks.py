"""Validation jobs: findings per file or sample, and the merged errors table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.catalog import load
from cellspark.operators import validate as v
from cellspark.plans.formats import dense_tokens
from cellspark.session import stage_table
from cellspark.sources.dense import tokenized_lines
from cellspark.sources.writers import write_result


def classify_inputs(spark: SparkSession, root: str) -> DataFrame:
    return v.classify_inputs(load(spark, root, "manifest"))


def _dense_findings(spark: SparkSession, root: str) -> DataFrame:
    lines = load(spark, root, "dense_lines")
    files = v.dense_files(load(spark, root, "manifest"), lines, load(spark, root, "long_counts"))
    return v.check_dense_format(files, tokenized_lines(lines, files))


def check_dense_format(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One finding per faulty dense file; writes the ``errors`` table, one row per code."""
    findings = stage_table(_dense_findings(spark, root), "findings")
    write_result(v.merge_error_logs(findings), "errors", out_dir)
    return findings


def check_seurat_layers(spark: SparkSession, root: str) -> DataFrame:
    return v.check_layers(load(spark, root, "manifest"), load(spark, root, "layer_entries"),
                          load(spark, root, "gene_var"), load(spark, root, "cell_obs"))


def all_findings(spark: SparkSession, root: str) -> DataFrame:
    return _dense_findings(spark, root).unionByName(check_seurat_layers(spark, root))


def merge_error_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All findings as one row per code, written as the ``errors`` table."""
    return write_result(v.merge_error_logs(all_findings(spark, root)), "errors", out_dir)


def validate_values(spark: SparkSession, root: str) -> DataFrame:
    return v.validate_values(dense_tokens(spark, root))


def validate_labels(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return v.validate_labels(dense_tokens(spark, root), strict)


def validate_files(spark: SparkSession, root: str) -> DataFrame:
    t = {n: load(spark, root, n) for n in ("manifest", "dense_lines", "long_counts", "mtx_lines",
                                           "csr_blocks", "layer_entries")}
    return v.validate_files(t["manifest"], t["dense_lines"], t["long_counts"], t["mtx_lines"],
                            t["csr_blocks"], t["layer_entries"])


def validate_long_tables(spark: SparkSession, root: str) -> DataFrame:
    """Required column roles of the long count and annotation tables."""
    rows = []
    for table in ("long_counts", "annotations"):
        ok, missing = v.long_table_columns(table, load(spark, root, table).columns)
        rows.append((table, ok, missing))
    return spark.createDataFrame(rows, "table string, ok boolean, missing array<string>")


# DuckDB statements over the input tables that state what the jobs above return.

CLASSIFY_INPUTS_SQL = r"""
SELECT file_id, sample_id, mode, mode IN ('h5ad', 'rds') AND group_id IS NOT NULL AS multi_sample FROM (
  SELECT file_id, any_value(sample_id) AS sample_id, any_value(group_id) AS group_id,
    CASE WHEN any_value(role) IN ('matrix', 'barcodes', 'features') THEN 'mtx'
         WHEN ends_with(lower(any_value(path)), '.h5ad') THEN 'h5ad'
         WHEN ends_with(lower(any_value(path)), '.h5') THEN 'h5'
         WHEN ends_with(lower(any_value(path)), '.rds') THEN 'rds'
         WHEN regexp_matches(lower(any_value(path)), '\.(csv|tsv)(\.gz)?$') THEN 'dense'
         WHEN ends_with(lower(any_value(path)), '.parquet') THEN 'long'
         ELSE 'error' END AS mode
  FROM manifest GROUP BY file_id)"""

CHECK_SEURAT_LAYERS_SQL = """
WITH s AS (SELECT DISTINCT sample_id FROM manifest WHERE format = 'rds')
SELECT sample_id, code, message FROM (
  SELECT sample_id,
    CASE WHEN sample_id NOT IN (SELECT sample_id FROM layer_entries WHERE layer = 'counts') THEN '8'
         WHEN sample_id NOT IN (SELECT sample_id FROM gene_var) THEN '9'
         WHEN sample_id NOT IN (SELECT sample_id FROM cell_obs) THEN '10' END AS code,
    CASE WHEN sample_id NOT IN (SELECT sample_id FROM layer_entries WHERE layer = 'counts') THEN 'no counts layer'
         WHEN sample_id NOT IN (SELECT sample_id FROM gene_var) THEN 'no gene names'
         WHEN sample_id NOT IN (SELECT sample_id FROM cell_obs) THEN 'no cell names' END AS message
  FROM s) WHERE code IS NOT NULL"""
