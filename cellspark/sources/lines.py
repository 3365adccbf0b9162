"""Positions of text lines.

Text tables hold ``(sample_id, ..., line_no, line)``.  Some lines (empty ones,
comments) take no position, so a line's position is its rank among the kept
lines of its file.  Ranking a whole file in one window would put a large file
into one task; instead lines are cut into blocks of ``block_size`` line
numbers, ranked inside each block, and shifted by the kept-line count of the
earlier blocks (a small per-block table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def rank_kept_lines(lines: DataFrame, file_keys, keep, pos_col: str,
                    order_col: str = "line_no", block_size: int = DEFAULT_BLOCK,
                    wide: bool = False) -> DataFrame:
    """Keep the lines where ``keep`` holds and number them from 0 per file.

    Rows repeating a line number are copies of one line: they share a rank
    and one of them is kept.  With ``wide`` (long text lines such as dense
    matrix rows) the ranking runs on a narrow ``(file, line_no)`` projection
    and the text is joined back on ``(file, line_no)``, which spreads the
    lines evenly over the tasks instead of keeping a block in one task.
    """
    file_keys = list(file_keys)
    kept = lines.filter(keep)
    if not wide:
        return _rank_in_place(kept, file_keys, pos_col, order_col, block_size)
    numbers = kept.select(*file_keys, order_col).withColumn(
        "_block", F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))
    in_block = Window.partitionBy(*file_keys, "_block").orderBy(order_col)
    ranked = numbers.withColumn("_in_block", F.dense_rank().over(in_block) - 1)
    sizes = ranked.groupBy(*file_keys, "_block").agg(F.max("_in_block").alias("_last"))
    earlier = Window.partitionBy(*file_keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per block of lines: small next to the lines themselves.
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_last") + 1).over(earlier), F.lit(0))).drop("_last")
    positions = ranked.join(offsets, [*file_keys, "_block"]).select(
        *file_keys, order_col, (F.col("_offset") + F.col("_in_block")).cast("long").alias(pos_col)
    ).dropDuplicates([*file_keys, order_col])
    return kept.join(positions, [*file_keys, order_col]).dropDuplicates([*file_keys, order_col])


def _rank_in_place(kept: DataFrame, file_keys, pos_col, order_col, block_size) -> DataFrame:
    kept = kept.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))
    in_block = Window.partitionBy(*file_keys, "_block").orderBy(order_col)
    same_line = Window.partitionBy(*file_keys, "_block", order_col).orderBy(order_col)
    ranked = (kept.withColumn("_in_block", F.dense_rank().over(in_block) - 1)
              .withColumn("_copy", F.row_number().over(same_line))
              .filter(F.col("_copy") == 1).drop("_copy"))
    sizes = ranked.groupBy(*file_keys, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*file_keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return ranked.join(offsets, [*file_keys, "_block"]).withColumn(
        pos_col, (F.col("_offset") + F.col("_in_block")).cast("long")).drop(
        "_block", "_in_block", "_offset")


def strip_cr(c) -> F.Column:
    """Line text without one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")
