"""Drop boilerplate lines by how often they occur within their own site.

Pages are grouped by host.  For each line, the pages of the host that contain it
are divided by all pages of the host; a line above the given ratio is site
boilerplate (menus, notices, cookie banners) and is dropped from every page.
Pages with the same text count as one page: otherwise a page that a host serves
under thousands of addresses would make its own content look like boilerplate.

A host with ``n`` pages can have at most (lines per page / ratio) such lines,
whatever its size, so the lines to drop fit in one short list per host.  The
texts are never exploded and put together again: each is filtered in place
against its host's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.session import stage_table

RATIO = 0.1


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO) -> DataFrame:
    """One row per host with boilerplate: ``host, lines array<long>`` (hashes of trimmed lines).

    A line must be on more than ``ratio`` of the host's pages, whatever their
    number, and on two at least: a line of one page repeats nothing.
    """
    content = pages.filter(F.col(text).isNotNull()).select(F.col(host).alias("host"), F.col(text).alias("text"),
                                                           F.xxhash64(text).alias("page"))
    totals = content.groupBy("host").agg(F.count_distinct("page").alias("pages")).withColumnRenamed("host", "of")
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_key))
    counts = (content.select("host", "page", F.explode(lines).alias("line"))
              .groupBy("host", "line").agg(F.count_distinct("page").alias("n")).filter("n > 1"))
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("of")))
            .filter(F.col("n") > ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO) -> DataFrame:
    """``pages`` without boilerplate lines, plus ``n_lines`` and ``n_lines_removed``.

    All rows stay, in their columns; a page without boilerplate keeps its text
    byte for byte.  A null text stays null with zero lines, null hosts form one
    host, and blank lines are never dropped.
    """
    found = stage_table(boilerplate_lines(pages, host, text, ratio), "boilerplate").select(
        F.col("host").alias("_host"), F.col("lines").alias("_drop"))
    lines = F.split(F.col(text), "\n")
    kept = F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda x: ~F.array_contains("_drop", _line_key(x)) | (F.trim(x) == "")))
    joined = pages.join(found, pages[host].eqNullSafe(F.col("_host")), "left").withColumn("_lines", lines).withColumn("_kept", kept)
    others = [c for c in pages.columns if c not in ("n_lines", "n_lines_removed")]
    count = lambda c: F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0))
    return joined.select(*[F.array_join("_kept", "\n").alias(c) if c == text else pages[c] for c in others],
                         count("_lines").alias("n_lines"), (count("_lines") - count("_kept")).alias("n_lines_removed"))
