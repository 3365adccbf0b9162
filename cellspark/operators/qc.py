"""Per-cell quality metrics, MAD outlier flags and the cell filter.

Plan shape: one aggregate by cell gives all sums; of the genes, only the values
are shuffled, gathered per cell on the map side.  The per-cell table (one row per
cell, far smaller than the counts) is stored once, because the medians, the
deviations and the final flag all read it.  Medians and MADs are exact and
ranked by a distributed sort; they come back as one row per sample.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.functions.species import DEFAULT_MITO_PREFIX
from cellspark.operators.keys import CELL
from cellspark.operators.quantiles import exact_median, exact_percentiles
from cellspark.session import stage_table

log = logging.getLogger(__name__)

# The four outlier tests of the QC job and their MAD factors.
DEFAULT_FACTORS = {
    "total_counts": 5.0,
    "n_genes_by_counts": 5.0,
    "pct_counts_in_top_20_genes": 5.0,
    "pct_counts_mt": 3.0,
}

METRIC_COLUMNS = ("sample_id", "cell_id", "total_counts", "n_genes_by_counts",
                  "pct_counts_mt", "complexity", "pct_counts_in_top_20_genes", "outlier")


def _per_cell(counts: DataFrame, mito: str | Column | None, top_n: int | None) -> DataFrame:
    """Sums per cell; ``mito`` tells mitochondrial genes by the prefix of their ID or by a condition."""
    aggs = [F.sum("raw_count").alias("total_counts"),
            F.count_if(F.col("raw_count") != 0).alias("n_genes_by_counts")]
    if mito is not None:
        is_mito = F.col("gene_id").startswith(mito) if isinstance(mito, str) else mito
        aggs.append(F.sum(F.when(is_mito, F.col("raw_count"))
                          .otherwise(F.lit(0.0))).alias("_mito"))
    if top_n is not None:
        # A cell has at most one value per gene, so its array is bounded by the genes.
        largest = F.slice(F.sort_array(F.collect_list("raw_count"), asc=False), 1, top_n)
        aggs.append(F.aggregate(largest, F.lit(0.0), lambda total, x: total + x).alias("_top"))
    return counts.groupBy(*CELL).agg(*aggs)


def _percent(part: str) -> F.Column:
    return F.when(F.col("total_counts") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col(part) * 100.0, F.col("total_counts")))


def cell_totals(counts: DataFrame) -> DataFrame:
    """Sum of counts and number of non-zero genes per cell."""
    return _per_cell(counts, None, None)


def mito_percent(counts: DataFrame, prefix: str = DEFAULT_MITO_PREFIX) -> DataFrame:
    """Percentage of a cell's counts on genes whose ID starts with ``prefix``."""
    return _per_cell(counts, prefix, None).select(
        *CELL, _percent("_mito").alias("pct_counts_mt"))


def cell_complexity(totals: DataFrame) -> DataFrame:
    """Genes per count; null when the total is zero."""
    return totals.select(*CELL, F.try_divide(F.col("n_genes_by_counts").cast("double"),
                                             F.col("total_counts")).alias("complexity"))


def top_genes_percent(counts: DataFrame, n: int = 20) -> DataFrame:
    """Share of a cell's total held by its own ``n`` largest counts, in percent."""
    return _per_cell(counts, None, n).select(
        *CELL, _percent("_top").alias(f"pct_counts_in_top_{n}_genes"))


def cell_metric_values(counts: DataFrame, mito: str | Column = DEFAULT_MITO_PREFIX,
                       top_n: int = 20) -> DataFrame:
    """All per-cell metrics before the outlier flag."""
    cells = _per_cell(counts, mito, top_n)
    return cells.select(
        *CELL, "total_counts", "n_genes_by_counts",
        _percent("_mito").alias("pct_counts_mt"),
        F.try_divide(F.col("n_genes_by_counts").cast("double"), F.col("total_counts")).alias("complexity"),
        _percent("_top").alias(f"pct_counts_in_top_{top_n}_genes"))


def median_and_mad(values: DataFrame, columns, by=("sample_id",)) -> DataFrame:
    """Exact median and unscaled median absolute deviation per group.

    Returns one row per group with ``_med_<c>`` and ``_mad_<c>``; even counts
    average the middle two values.  Both steps rank by a distributed sort, so
    no group's values are gathered in one task;
    the deviations keep every other column of ``values`` (the cell keys) to
    break ties between cells.
    """
    by = list(by)
    medians = exact_median(values, by, columns)
    deviations = values.join(medians, by).select(*[
        F.abs(F.col(c) - F.col(f"_med_{c}")).alias(c) if c in columns else F.col(c)
        for c in values.columns])
    mads = exact_median(deviations, by, columns, lambda c: f"_mad_{c}")
    return medians.join(mads, by)


def _fires(c: str, factor: float) -> F.Column:
    x, m, mad = F.col(c), F.col(f"_med_{c}"), F.col(f"_mad_{c}")
    return (x > m + F.lit(factor) * mad) | (x < m - F.lit(factor) * mad)


def mad_outliers(values: DataFrame, column: str, factor: float = 5.0,
                 by=("sample_id",)) -> DataFrame:
    """Flag values strictly beyond ``factor`` MADs from their group's median."""
    stats = median_and_mad(values, [column], by)
    return values.join(stats, list(by)).select(
        *[c for c in values.columns],
        F.col(f"_med_{column}").alias("median"), F.col(f"_mad_{column}").alias("mad"),
        F.coalesce(_fires(column, factor), F.lit(False)).alias("is_outlier"))


def classify_outliers(metrics: DataFrame, factors: dict | None = None,
                      combine: str = "all", by=("sample_id",)) -> DataFrame:
    """Add ``n_tests_fired`` and ``outlier`` from per-group MAD tests.

    ``combine="all"`` flags a cell only when every test fires (the default
    QC rule); ``"any"`` flags it when at least one does.
    """
    factors = dict(factors or DEFAULT_FACTORS)
    stats = median_and_mad(metrics, list(factors), by)
    fired = [F.coalesce(_fires(c, f), F.lit(False)).cast("int") for c, f in factors.items()]
    n_fired = fired[0]
    for f in fired[1:]:
        n_fired = n_fired + f
    flagged = metrics.join(stats, list(by)).withColumn("n_tests_fired", n_fired)
    need = len(factors) if combine == "all" else 1
    return flagged.select(*metrics.columns, "n_tests_fired",
                          (F.col("n_tests_fired") >= need).alias("outlier"))


def cell_metrics(counts: DataFrame, mito: str | Column = DEFAULT_MITO_PREFIX,
                 factors: dict | None = None, combine: str = "all") -> DataFrame:
    """The cell QC table: metrics plus the outlier flag; outlier cells are kept."""
    values = stage_table(cell_metric_values(counts, mito), "cell-values")
    return classify_outliers(values, factors, combine).select(*METRIC_COLUMNS)


def flagged_cells(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("outlier")).select(*CELL)


def filter_outlier_cells(counts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Drop the rows of flagged cells; cells without metrics or flag stay.

    The flagged cells, few among all, are stored by themselves: their size then
    tells the planner that the counts need no shuffle.
    """
    return counts.join(stage_table(flagged_cells(metrics), "flagged-cells"), list(CELL), "left_anti")


def filter_report(metrics: DataFrame) -> DataFrame:
    """Per sample: cells before filtering, cells flagged, cells left."""
    return metrics.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(F.col("outlier")).alias("n_flagged"),
    ).withColumn("n_after", F.col("n_before") - F.col("n_flagged"))


def log_filter_report(metrics: DataFrame) -> None:
    """Log cells before filtering, flagged and left, sample by sample."""
    for row in filter_report(metrics).toLocalIterator():
        log.info("%s: %d cells, %d flagged, %d left", *row)


def metric_distribution(metrics: DataFrame, metric: str = "total_counts",
                        bins: int = 20, by: str = "sample_id") -> DataFrame:
    """Quartiles and an equal-width histogram of one metric per group.

    The bin table is generated per group (``bins`` rows each), so empty bins
    appear with zero cells; the maximum falls into the last bin.
    """
    metrics = stage_table(metrics, "metric-values")
    quartiles = exact_percentiles(metrics, [by], [metric], [0.25, 0.5, 0.75],
                                  lambda c, f: f"_q{int(f * 4)}")
    stats = metrics.groupBy(by).agg(F.min(metric).alias("_lo"), F.max(metric).alias("_hi")).join(
        quartiles, by).select(by, "_lo", "_hi", F.array("_q1", "_q2", "_q3").alias("_q"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = metrics.join(stats.select(by, "_lo", "_hi"), by).select(
        by, F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.lit(bins), F.floor((F.col(metric) - F.col("_lo")) / width).cast("int") + 1)
        ).alias("bin"))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("n_cells"))
    grid = stats.select(by, "_lo", "_hi", "_q",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [by, "bin"], "left").select(
        by, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(
            F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("n_cells"), F.lit(0)).alias("n_cells"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
