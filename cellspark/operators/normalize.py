"""Library-size normalisation (counts scaled to 10,000 per cell)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions.labels import usable_count
from cellspark.session import stage_table

TARGET_SUM = 10000.0


def cell_position_totals(entries: DataFrame, cell_keys=("sample_id", "cell_pos"),
                         value_col: str = "raw_count") -> DataFrame:
    """Sum of a cell position's values, NaN and null ignored."""
    v = F.col(value_col)
    return entries.groupBy(*cell_keys).agg(
        F.coalesce(F.sum(F.when(~F.isnan(v), v)), F.lit(0.0)).alias("_cell_total"))


def scaled(value_col: str = "raw_count", total_col: str = "_cell_total",
           target: float = TARGET_SUM) -> F.Column:
    """``value / total * target``; 0 when the total is 0."""
    return F.when(F.col(total_col) == 0, F.lit(0.0)).otherwise(
        F.col(value_col) / F.col(total_col) * F.lit(target))


def normalize_total(entries: DataFrame, cell_keys=("sample_id", "cell_pos"),
                    value_col: str = "raw_count", target: float = TARGET_SUM,
                    out_col: str = "normalized_count", per_cell_bounded: bool = False) -> DataFrame:
    """Scale each value by its source cell position's total.

    The total is computed before any filter or deduplication.  By default it
    is an aggregate joined back on the cell keys, so Spark pre-aggregates
    map-side and adaptive execution can split a cell with very many rows.
    When a cell holds at most one value per gene (``per_cell_bounded``, as in
    a dense matrix) a window over the cell is used instead, which needs one
    exchange and computes the entries once.
    """
    if per_cell_bounded:
        v = F.col(value_col)
        total = F.coalesce(F.sum(F.when(~F.isnan(v), v)).over(Window.partitionBy(*cell_keys)), F.lit(0.0))
        return entries.withColumn("_cell_total", total).withColumn(
            out_col, scaled(value_col, "_cell_total", target)).drop("_cell_total")
    totals = cell_position_totals(entries, cell_keys, value_col)
    return entries.join(totals, list(cell_keys)).withColumn(
        out_col, scaled(value_col, "_cell_total", target)).drop("_cell_total")


def choose_normalized_layer(layers: DataFrame, target: float = TARGET_SUM, stored: bool = True) -> DataFrame:
    """Normalised values of layered samples: the stored ``data`` layer or computed.

    ``layers(sample_id, layer, gene_pos, cell_pos, value)``.  Per sample the
    stored layer is used when it has rows and differs from ``counts`` at some
    position (a position in one layer only differs); otherwise counts are
    scaled by their cell position's total, as they are for every sample without
    ``stored``.  One row per positive counts value.
    Both layers are brought side by side by one aggregate, which is stored: a
    layer holds at most one value per position.
    """
    pos = ["sample_id", "gene_pos", "cell_pos"]
    value = lambda layer: F.max(F.when(F.col("layer") == layer, F.col("value")))
    both = stage_table(layers.filter(F.col("layer").isin("counts", "data")).groupBy(*pos).agg(
        value("counts").alias("_c"), value("data").alias("_d")), "layer-positions")
    use = both.groupBy("sample_id").agg(
        (F.lit(stored) & (F.count("_d") > 0) & F.bool_or(~F.col("_c").eqNullSafe(F.col("_d")))).alias("use_stored"))
    totals = both.groupBy("sample_id", "cell_pos").agg(F.sum("_c").alias("_cell_total"))
    positive = both.filter(usable_count("_c"))
    return positive.join(use, "sample_id").join(totals, ["sample_id", "cell_pos"]).select(
        *pos,
        F.when(F.col("use_stored"), F.coalesce(F.col("_d"), F.lit(0.0)))
        .otherwise(scaled("_c", "_cell_total", target)).alias("normalized_count"),
        "use_stored", F.col("_c").alias("raw_count"))
