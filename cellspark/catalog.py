"""Input tables by name.

A dataset folder holds one Parquet table per input: ``manifest``,
``long_counts``, ``dense_lines``, ``mtx_lines``, ``csr_blocks``, ``cell_obs``,
``gene_var``, ``layer_entries``, ``sample_groups``, ``annotations`` and
``markers``.  Reading is lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "manifest", "long_counts", "dense_lines", "mtx_lines", "csr_blocks",
    "cell_obs", "gene_var", "layer_entries", "sample_groups", "annotations",
    "markers",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one input table of the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))
