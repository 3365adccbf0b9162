"""Long count rows: usable-row rules, label cleaning and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.functions.labels import clean_barcode, clean_gene_name, usable_count
from cellspark.operators.keys import CELL, HEADER_SAMPLE, KEY


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove rows whose sample value is the literal header ``SampleId``."""
    return df.filter(~F.col("sample_id").eqNullSafe(HEADER_SAMPLE))


def drop_nonpositive(df: DataFrame, value_col: str = "raw_count") -> DataFrame:
    """Keep rows whose value is above zero; null, NaN, zero and negatives go."""
    return df.filter(usable_count(F.col(value_col)))


def gene_rows(df: DataFrame) -> DataFrame:
    """Data rows that name a gene: no header rows, no null gene IDs."""
    return drop_header_rows(df).filter(F.col("gene_id").isNotNull())


def clean_labels(df: DataFrame, cell: bool = True, gene: bool = True) -> DataFrame:
    """Clean barcodes and gene names in place (per row, JVM-side)."""
    if cell:
        df = df.withColumn("cell_id", clean_barcode("cell_id"))
    if gene:
        df = df.withColumn("gene_id", clean_gene_name("gene_id"))
    return df


def gather_cells(df: DataFrame, keys=KEY) -> DataFrame:
    """Bring the rows of each cell together, for aggregates by ``keys`` and by cell.

    Few keys repeat, so an aggregate before the shuffle would hold nearly every
    row of its task and save nothing.  Long counts take a few bytes a row in
    their files, so such a task would have tens of millions of them.  The number
    of partitions is fixed for the same reason: merged by their size in bytes,
    they would hold millions of rows each.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *([k for k in keys if k in CELL] or keys))


def dedup_max(df: DataFrame, value_cols=("raw_count",), keys=KEY) -> DataFrame:
    """Largest value per key, separately for every value column."""
    return gather_cells(df, keys).groupBy(*keys).agg(*[F.max(c).alias(c) for c in value_cols])


def dedup_sum(df: DataFrame, value_cols=("raw_count",), keys=KEY) -> DataFrame:
    """Sum of the values per key (the layered-matrix import rule)."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in value_cols])


def qc_counts(long_counts: DataFrame) -> DataFrame:
    """Usable, cleaned, per-key maximum counts: the input of every QC metric.

    Usable rows have a sample other than the header literal, a gene ID, and a
    count that is present, not NaN and above zero.

    Labels are cleaned before the maximum is taken, so the counts are shuffled
    once, also for aggregates by cell that follow.
    """
    return dedup_max(clean_labels(drop_nonpositive(gene_rows(long_counts)).select(*KEY, "raw_count")))


def comparable_rows(long_counts: DataFrame) -> DataFrame:
    """Rows compared as stored: no header rows, gene IDs and counts present."""
    return gene_rows(long_counts).filter(
        F.col("raw_count").isNotNull() & ~F.isnan("raw_count")).select(*KEY, "raw_count")


def duplicate_report(rows: DataFrame, keys=KEY) -> DataFrame:
    """Per sample: rows, rows in repeated keys, rows removed and rows left."""
    per_key = gather_cells(rows, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("sample_id").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n_in_duplicated_keys"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_removed"),
        F.count(F.lit(1)).alias("n_left"),
    )
