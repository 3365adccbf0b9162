"""Connected components of links between rows, as repeated small joins.

Every link is rewired towards the smallest neighbour of its ends, alternately
among larger and among smaller neighbours, until each component is a star around
its smallest id.  The links stay distributed, each pass is stored in the shared
folder, and the number of passes grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.session import drop_staged, stage_table


def _to_smallest(directed: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each ``a`` at its smallest neighbour (or itself)."""
    lowest = directed.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low")).withColumn("low", F.least("low", "of"))
    moved = directed.join(lowest, F.col("a") == F.col("of"))
    if larger:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        lowest.filter("of <> low").select(F.col("of").alias("a"), F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Stored table ``id, component`` for every row of ``links(a, b)``'s ends; the component is its smallest id.

    Repeated links, links in both directions and links of a row with itself are
    allowed; a row that only links with itself is left out, as are null ends.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()

    current, before = stage_table(ordered(links.dropna(subset=["a", "b"])), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = ordered(_to_smallest(both, larger=True))
        replaced, current = current, stage_table(ordered(_to_smallest(stars, larger=False)), "links")
        drop_staged(replaced)
    members = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    placed = stage_table(members.unionByName(members.select(F.col("component").alias("id"), "component")).distinct(), "components")
    drop_staged(current)
    return placed
