"""Gene labels: annotation lookups, distinct genes and barcode collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.functions.labels import clean_barcode, clean_gene_name
from cellspark.functions.species import canonical_name, mito_prefix
from cellspark.operators.counts import gene_rows


def distinct_genes(long_counts: DataFrame) -> DataFrame:
    """Distinct gene IDs as stored, with the number of samples holding each."""
    return gene_rows(long_counts).groupBy("gene_id").agg(
        F.count_distinct("sample_id").alias("n_samples"))


def first_symbol_per_id(annotation: DataFrame) -> DataFrame:
    """The symbol of the first annotation row (by ``row_pos``) of each ID, nulls kept."""
    return annotation.filter(F.col("ensembl_id").isNotNull()).groupBy(
        F.col("ensembl_id").alias("gene_id")).agg(
        F.min_by("gene_symbol", "row_pos").alias("_symbol"))


def last_id_per_symbol(annotation: DataFrame, by=()) -> DataFrame:
    """The ID of the last usable annotation row of each cleaned symbol."""
    usable = annotation.filter(F.col("ensembl_id").isNotNull() & F.col("gene_symbol").isNotNull())
    return usable.groupBy(*by, clean_gene_name("gene_symbol").alias("_symbol")).agg(
        F.max_by(clean_gene_name("ensembl_id"), "row_pos").alias("_mapped_id"))


def gene_symbols(genes: DataFrame, annotation: DataFrame) -> DataFrame:
    """Label each distinct gene ID with its first annotation symbol, else itself."""
    return genes.select("gene_id").distinct().join(
        first_symbol_per_id(annotation), "gene_id", "left").select(
        "gene_id", F.coalesce("_symbol", "gene_id").alias("gene_symbol"))


def symbols_to_ids(rows: DataFrame, annotation: DataFrame, column: str = "gene_id") -> DataFrame:
    """Replace cleaned gene symbols by Ensembl IDs; unmatched names stay cleaned.

    Adds ``mapped``.  Rows with a column ``species`` (canonical names) use the
    annotation of their species; others use all of ``annotation``.  The lookup has one row per annotated symbol (a genome's
    worth), so the planner broadcasts it when its measured size allows.
    """
    cleaned = rows.withColumn(column, clean_gene_name(column))
    if "species" in rows.columns:
        lookup = last_id_per_symbol(annotation.withColumn("species", canonical_name("species")), ["species"])
        joined = cleaned.withColumn("_symbol", F.col(column)).join(lookup, ["species", "_symbol"], "left")
    else:
        lookup = last_id_per_symbol(annotation)
        joined = cleaned.join(lookup, cleaned[column] == lookup["_symbol"], "left")
    return joined.select(
        *[F.coalesce("_mapped_id", column).alias(column) if c == column else F.col(c)
          for c in rows.columns],
        F.col("_mapped_id").isNotNull().alias("mapped"))


def mark_mitochondrial(counts: DataFrame, species: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add ``species`` and ``is_mito``: does the gene's symbol start with its species' mitochondrial prefix?

    ``species(sample_id, species)`` holds canonical names.  A gene's symbol is
    that of the first annotation row of the species; without one, the gene ID
    serves.  Only genes whose symbol says something else than their ID are
    looked up, a few dozen per species.
    """
    symbols = annotations.filter(F.col("ensembl_id").isNotNull()).groupBy(
        canonical_name("species").alias("species"), F.col("ensembl_id").alias("gene_id")).agg(
        F.min_by(clean_gene_name("gene_symbol"), "row_pos").alias("_symbol"))
    prefix = mito_prefix("species")
    by_id = F.col("gene_id").startswith(prefix)
    told_by_symbol = symbols.select("species", "gene_id", F.col("_symbol").startswith(prefix).alias("_told")).filter(
        F.col("_told") != by_id)
    return (counts.join(species.select("sample_id", "species"), "sample_id", "left")
            .join(told_by_symbol, ["species", "gene_id"], "left")
            .select(*counts.columns, "species", F.coalesce("_told", by_id).alias("is_mito")))


def mapping_report(names: DataFrame, annotation: DataFrame, top: int = 10) -> DataFrame:
    """Per sample: distinct names mapped and unmapped, and the ``top`` smallest unmapped.

    The first-unmapped list is a per-sample top-k over distinct names, ranked
    in two rounds (hash pieces, then the pieces' winners) so that no sample's
    whole name list is ranked in one task; only ``top`` rows per sample are
    gathered.
    """
    from cellspark.operators.quantiles import top_k_per_group
    lookup = last_id_per_symbol(annotation).select("_symbol")
    distinct = names.select("sample_id", "gene_id").distinct()
    joined = distinct.join(lookup, distinct["gene_id"] == lookup["_symbol"], "left")
    unmapped = joined.filter(F.col("_symbol").isNull()).select("sample_id", "gene_id")
    first = top_k_per_group(unmapped, ["sample_id"], [F.col("gene_id")], top).groupBy("sample_id").agg(
        F.array_sort(F.collect_list("gene_id")).alias("first_unmapped"))
    counts = joined.groupBy("sample_id").agg(
        F.count("_symbol").alias("n_mapped"),
        F.count_if(F.col("_symbol").isNull()).alias("n_unmapped"))
    return counts.join(first, "sample_id", "left").select(
        "sample_id", "n_mapped", "n_unmapped",
        F.coalesce("first_unmapped", F.array().cast("array<string>")).alias("first_unmapped"))


def barcode_collisions(long_counts: DataFrame) -> DataFrame:
    """Clean barcodes that two or more distinct raw barcodes of a sample map to."""
    from cellspark.operators.counts import drop_header_rows
    cells = drop_header_rows(long_counts).select("sample_id", "cell_id").distinct()
    merged = cells.groupBy("sample_id", clean_barcode("cell_id").alias("clean_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("cell_id")).alias("raw_ids"))
    return merged.filter(F.col("_n") > 1).select("sample_id", "clean_id", "raw_ids")
