"""Exact percentiles per group without gathering a group in one task.

Spark's ``percentile`` merges a value-to-frequency map of each whole group in
one task, so a sample holding a third of all cells would be ranked in a
single task with a map as large as its distinct values.  Here the values are
instead sorted globally:

1. every (group, measure, value) row is range-partitioned and sorted by
   ``(group, measure, value, tie-break hash)``; the hash spreads a run of equal
   values over several partitions, so neither a hot group nor a hot value
   lands in one task;
2. each row gets its position in the sorted output, and the sorted rows are
   stored once as Parquet in the shared checkpoint folder, which fixes the
   order for the steps below (range bounds come from sampling);
3. per (group, measure, partition) the rows are counted; a running sum over
   those blocks (at most one row per partition for each group) gives each
   block's first rank;
4. the wanted ranks are turned into positions and looked up with a join on
   the position.

The result equals ``percentile`` (linear interpolation between the two
neighbouring ranks, nulls ignored); a group whose values are all null gets
null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.session import stage_table

# Lower bits of ``monotonically_increasing_id`` that count rows inside a partition.
_ROW_BITS = 33


def _interpolate(lo: F.Column, hi: F.Column, n: F.Column, fraction: float) -> F.Column:
    position = F.lit(fraction) * (n - 1)
    lower, higher = F.floor(position), F.ceil(position)
    mixed = (higher - position) * lo + (position - lower) * hi
    return F.when(n == 0, F.lit(None).cast("double")).when(
        (lower == higher) | (lo == hi), lo).otherwise(mixed)


def exact_percentiles(values: DataFrame, by, columns, fractions, names=None) -> DataFrame:
    """One row per group of ``by`` with the exact percentiles of ``columns``.

    ``names(column, fraction)`` gives each output column's name (default
    ``_p<i>_<column>`` with ``i`` the fraction's index).  Every group present
    in ``values`` appears in the output.
    """
    by, columns, fractions = list(by), list(columns), list(fractions)
    names = names or (lambda c, f: f"_p{fractions.index(f)}_{c}")
    stacked = values.select(
        *by,
        F.xxhash64(*values.columns).alias("_h"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("_m"), F.col(c).cast("double").alias("_v"))
                            for i, c in enumerate(columns)])).alias("_s"),
    ).select(*by, "_s._m", "_s._v", "_h")
    order = [*by, "_m", "_v", "_h"]
    ordered = (stacked.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pos", F.monotonically_increasing_id())
               .select(*by, "_m", "_v", "_pos"))
    stored = stage_table(ordered, "ranked")

    # Nulls sort first inside a group, so a block's non-null rows start after its nulls.
    blocks = stored.groupBy(*by, "_m", F.shiftright("_pos", _ROW_BITS).alias("_part")).agg(
        F.count("_v").alias("_n"),
        (F.min("_pos") + F.count(F.lit(1)) - F.count("_v")).alias("_start"))
    group = Window.partitionBy(*by, "_m")
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_total", F.sum("_n").over(group))

    ranks = []
    for f in fractions:
        position = F.lit(f) * (F.col("_total") - 1)
        ranks += [F.floor(position), F.ceil(position)]
    targets = blocks.filter(F.col("_n") > 0).select(
        *by, "_m", "_before", "_n", "_start",
        F.posexplode(F.array(*ranks)).alias("_k", "_rank"),
    ).filter((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_n"))
             ).select(*by, "_m", "_k", (F.col("_start") + F.col("_rank") - F.col("_before")).alias("_pos"))
    found = stored.select("_pos", "_v").join(targets, "_pos")

    totals = blocks.groupBy(*by).agg(*[
        F.sum(F.when(F.col("_m") == i, F.col("_n"))).alias(f"_n{i}") for i in range(len(columns))])
    picked = found.groupBy(*by).agg(*[
        F.max(F.when((F.col("_m") == i) & (F.col("_k") == k), F.col("_v"))).alias(f"_v{i}_{k}")
        for i in range(len(columns)) for k in range(2 * len(fractions))])
    out = totals.join(picked, by, "left")
    return out.select(*by, *[
        _interpolate(F.col(f"_v{i}_{2 * j}"), F.col(f"_v{i}_{2 * j + 1}"),
                     F.coalesce(F.col(f"_n{i}"), F.lit(0)), f).alias(names(c, f))
        for i, c in enumerate(columns) for j, f in enumerate(fractions)])


def exact_median(values: DataFrame, by, columns, names=None) -> DataFrame:
    """Exact medians (even counts average the middle two) per group."""
    return exact_percentiles(values, by, columns, [0.5],
                             (lambda c, f: names(c)) if names else (lambda c, f: f"_med_{c}"))


def positions_in_groups(rows: DataFrame, by, order_col: str | list[str], out_col: str, keep=()) -> DataFrame:
    """0-based position of each row inside its group of ``by``, by ``order_col``.

    ``order_col``, one column or several, must be distinct inside a group (a
    dictionary of labels).  The columns ``keep`` stay beside the position.
    Same method as the percentiles: a range-partitioned sort spreads a large
    group over many tasks, the sorted rows are stored once, and each row's
    position is its place in its partition shifted by the rows of its group in
    earlier partitions (a table of at most one row per group and partition).
    """
    by = list(by)
    order = [*by, *([order_col] if isinstance(order_col, str) else order_col)]
    ordered = (rows.select(*order, *keep).repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pos", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright("_pos", _ROW_BITS)))
    stored = stage_table(ordered, "positions")
    blocks = stored.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return stored.join(blocks, [*by, "_part"]).select(
        *order, *keep, (F.col("_before") + F.col("_pos") - F.col("_start")).cast("long").alias(out_col))


def top_k_per_group(rows: DataFrame, by, order, k: int, buckets: int = 64,
                    spread=None) -> DataFrame:
    """The first ``k`` rows of each group of ``by`` by the sort columns ``order``.

    Two rounds: rows are first ranked inside ``(group, bucket)`` pieces (the
    bucket a hash of ``spread``, by default every column), which splits a
    large group over many tasks; every group's first ``k`` rows are among the
    pieces' first ``k``, so the second ranking per group sees at most
    ``buckets * k`` rows.  Ties in ``order`` are broken the same way in both
    rounds only when ``order`` is a total order of the group's rows.
    """
    by = list(by)
    spread = list(spread or rows.columns)
    piece = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    first = Window.partitionBy(*by, "_bucket").orderBy(*order)
    candidates = rows.withColumn("_bucket", piece).withColumn("_r", F.row_number().over(first)).filter(
        F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*by).orderBy(*order)
    return candidates.withColumn("_r", F.row_number().over(final)).filter(F.col("_r") <= k).drop("_r")
