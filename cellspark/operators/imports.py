"""Per-format count import: entries in, raw and normalised long counts out.

Every format ends in the same ``entries`` shape ``(sample_id, cell_pos,
gene_pos, cell_id, gene_id, raw_count)``.  Normalisation always uses the
source cell position's total, before the positive filter and deduplication,
so barcodes that merge after cleaning keep their own scale factors.

Per-format rules:

=============  ==========  ===========  ==============  ==============
step           dense text  Matrix Mkt   h5ad / h5       layered (rds)
=============  ==========  ===========  ==============  ==============
clean cells    yes         yes          yes             yes
clean genes    yes         yes          yes             no
symbols->IDs   yes         no           no              no
drop <= 0      yes         no           yes             yes
duplicates     max         kept         max             sum
normalised     computed    computed     computed        stored or computed
=============  ==========  ===========  ==============  ==============
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.functions.labels import clean_barcode, clean_gene_name, is_cell_like, usable_count
from cellspark.operators.counts import dedup_max, dedup_sum
from cellspark.operators.genes import symbols_to_ids
from cellspark.operators.keys import KEY
from cellspark.operators.normalize import choose_normalized_layer, normalize_total
from cellspark.operators.samples import cell_assignments, cells_named
from cellspark.session import stage_table
from cellspark.sources import blocks as blk
from cellspark.sources import dense, mtx

log = logging.getLogger(__name__)

VALUES = ("raw_count", "normalized_count")
RESULT_COLUMNS = ("sample_id", "cell_id", "gene_id", "raw_count", "normalized_count")


def samples_of_format(manifest: DataFrame, formats) -> DataFrame:
    """Distinct ``(sample_id, group_id)`` of manifest files in the given formats."""
    return manifest.filter(F.col("format").isin(*formats)).select(
        "sample_id", "group_id").dropDuplicates(["sample_id"])


def _positive_max(entries: DataFrame) -> DataFrame:
    kept = entries.filter(usable_count(F.col("raw_count")))
    return dedup_max(kept, VALUES).select(*RESULT_COLUMNS)


# -- Matrix Market -----------------------------------------------------------

def bundle_mtx_files(manifest: DataFrame) -> DataFrame:
    """Per sample: the path of each role (smallest when several) and completeness."""
    files = manifest.filter(F.col("role").isin("matrix", "barcodes", "features")).dropDuplicates(["file_id"])
    aggs = []
    for role in ("matrix", "barcodes", "features"):
        is_role = F.col("role") == role
        aggs.append(F.min(F.when(is_role, F.col("path"))).alias(f"{role}_path"))
        aggs.append(F.count_distinct(F.when(is_role, F.col("file_id"))).alias(f"_n_{role}"))
    bundled = files.groupBy("sample_id").agg(*aggs)
    complete = (F.col("_n_matrix") == 1) & (F.col("_n_barcodes") == 1) & (F.col("_n_features") == 1)
    return bundled.select("sample_id", "matrix_path", "barcodes_path", "features_path",
                          complete.alias("complete"))


def import_mtx(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Matrix Market import: cleaned labels, normalised values, no filter or dedup.

    Only samples whose manifest lists exactly one matrix, barcodes and features
    file, and whose lines hold all three roles, are imported.  The entries are
    parsed once, and labels, cleaned one by one, are joined to the normalised
    entries last.
    """
    complete = bundle_mtx_files(manifest).filter("complete").select("sample_id")
    roles = lines.groupBy("sample_id").agg(F.count_distinct("role").alias("_roles")).filter(
        F.col("_roles") == 3).select("sample_id")
    entries = stage_table(mtx.read_mtx(lines).join(complete.join(roles, "sample_id"), "sample_id", "left_semi"), "mtx-entries")
    cells = mtx.read_barcodes(lines).select("sample_id", "cell_pos", clean_barcode("cell_id").alias("cell_id"))
    genes = mtx.read_features(lines).select("sample_id", "gene_pos", clean_gene_name("gene_id").alias("gene_id"))
    return normalize_total(entries).join(cells, ["sample_id", "cell_pos"], "left").join(
        genes, ["sample_id", "gene_pos"], "left").select(
        "sample_id", "cell_pos", "gene_pos", "cell_id", "gene_id", "raw_count", "normalized_count")


def tag_sample(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Matrix Market entries of samples whose matrix file is in the manifest."""
    listed = manifest.filter(F.col("role") == "matrix").select("sample_id").distinct()
    return mtx.read_mtx(lines).join(listed, "sample_id").select(
        "sample_id", "gene_pos", "cell_pos", "raw_count")


def dedup_axis_first(lines: DataFrame) -> DataFrame:
    """Drop entries at later positions of repeated barcodes or feature IDs."""
    cells = mtx.read_barcodes(lines)
    genes = mtx.read_features(lines).select("sample_id", "gene_pos", "gene_id")
    first_cells = cells.groupBy("sample_id", "cell_id").agg(F.min("cell_pos").alias("cell_pos"))
    first_genes = genes.groupBy("sample_id", "gene_id").agg(F.min("gene_pos").alias("gene_pos"))
    entries = mtx.read_mtx(lines)
    return entries.join(first_cells, ["sample_id", "cell_pos"]).join(
        first_genes, ["sample_id", "gene_pos"]).select(
        "sample_id", "cell_pos", "gene_pos", "cell_id", "gene_id", "raw_count")


# -- sparse blocks: h5ad and h5 ------------------------------------------------

def import_h5ad(manifest: DataFrame, blocks: DataFrame, obs: DataFrame, var: DataFrame,
                groups: DataFrame) -> DataFrame:
    """Annotated-matrix import: the largest positive values per key."""
    return _positive_max(h5ad_positions(manifest, blocks, obs, var, groups))


def h5ad_positions(manifest: DataFrame, blocks: DataFrame, obs: DataFrame, var: DataFrame,
                   groups: DataFrame) -> DataFrame:
    """Labelled and normalised values of annotated matrices, split into samples by the group table.

    Blocks are keyed by group; each file is expanded once and its cells are
    assigned to samples by label.
    """
    files = manifest.filter(F.col("format") == "h5ad").select(
        F.coalesce("group_id", "sample_id").alias("group_id")).distinct()
    entries = blk.expand_normalized(blocks.join(files.withColumnRenamed("group_id", "sample_id"), "sample_id", "left_semi"))
    assign = cell_assignments(obs, groups)
    cells = obs.select(F.col("sample_id").alias("group_id"), "cell_pos", clean_barcode("cell_id").alias("cell_id"))
    genes = var.select(F.col("sample_id").alias("group_id"), "gene_pos", clean_gene_name("gene_id").alias("gene_id"))
    return entries.withColumnRenamed("sample_id", "group_id").join(
        assign, ["group_id", "cell_pos"]).join(cells, ["group_id", "cell_pos"]).join(
        genes, ["group_id", "gene_pos"])


def import_named_sample(manifest: DataFrame, blocks: DataFrame, obs: DataFrame, var: DataFrame,
                        name: str) -> DataFrame:
    """Import the cells of one sample, known by its name, from all annotated-matrix files.

    Each file is searched for the metadata column that holds the name, reported
    as ``sample_column``.  Files without the name are logged; if no file has it,
    ``ValueError`` is raised.
    """
    files = manifest.filter(F.col("format") == "h5ad").select("sample_id").distinct()
    cells = stage_table(cells_named(obs.join(files, "sample_id", "left_semi"), name), "named-cells")
    columns = cells.select("sample_id", "sample_column").distinct()
    if columns.isEmpty():
        raise ValueError(f"No annotated-matrix file has a cell of sample {name!r}")
    for row in files.join(columns, "sample_id", "left_anti").toLocalIterator():
        log.warning("%s: no metadata column holds sample %r", row.sample_id, name)
    entries = blk.expand_normalized(blocks.join(columns, "sample_id", "left_semi")).join(
        cells.select("sample_id", "cell_pos", clean_barcode("cell_id").alias("cell_id")), ["sample_id", "cell_pos"])
    genes = var.select("sample_id", "gene_pos", clean_gene_name("gene_id").alias("gene_id"))
    counts = _positive_max(entries.join(genes, ["sample_id", "gene_pos"]))
    return counts.join(columns, "sample_id").select("sample_id", "sample_column", *RESULT_COLUMNS[1:])


def import_h5(manifest: DataFrame, blocks: DataFrame, obs: DataFrame, var: DataFrame) -> DataFrame:
    """Feature-barcode matrix import: the largest positive values per key."""
    return _positive_max(h5_positions(manifest, blocks, obs, var))


def h5_positions(manifest: DataFrame, blocks: DataFrame, obs: DataFrame, var: DataFrame) -> DataFrame:
    """Normalised values of feature-barcode matrices: gene-expression features named by symbol."""
    samples = manifest.filter(F.col("format") == "h5").select("sample_id").distinct()
    entries = blk.expand_normalized(blocks.join(samples, "sample_id", "left_semi"))
    gex = var.filter(F.col("feature_type").isNull() | (F.col("feature_type") == "Gene Expression")).select(
        "sample_id", "gene_pos", clean_gene_name(F.coalesce("gene_symbol", "gene_id")).alias("gene_id"))
    cells = obs.select("sample_id", "cell_pos", clean_barcode("cell_id").alias("cell_id"))
    return entries.join(gex, ["sample_id", "gene_pos"]).join(cells, ["sample_id", "cell_pos"])


# -- layered matrices (rds) ------------------------------------------------------

def layered_positions(manifest: DataFrame, layers: DataFrame, obs: DataFrame, var: DataFrame,
                      groups: DataFrame, stored: bool = True) -> DataFrame:
    """Positive counts with normalised values, labelled and assigned to samples.

    Returns ``(sample_id, cell_id, gene_id, raw_count, normalized_count, use_stored)``
    with one row per source position.
    """
    files = samples_of_format(manifest, ["rds"])
    layers = layers.join(files.select("sample_id"), "sample_id", "left_semi")
    chosen = choose_normalized_layer(layers, stored=stored)
    cells = obs.select("sample_id", "cell_pos", clean_barcode("cell_id").alias("cell_id"), "sample_label")
    genes = var.select("sample_id", "gene_pos", "gene_id")
    labelled = chosen.join(cells, ["sample_id", "cell_pos"]).join(genes, ["sample_id", "gene_pos"])
    grouped = files.join(groups.select("group_id").distinct().withColumn("_has_groups", F.lit(True)),
                         "group_id", "left").select("sample_id", "group_id", "_has_groups")
    named = groups.select("group_id", F.col("sample_id").alias("_member"), "sample_name").dropDuplicates(
        ["group_id", "sample_name"])
    with_group = labelled.join(grouped, "sample_id")
    assigned = with_group.join(named, (with_group["group_id"] == named["group_id"])
                               & (with_group["sample_label"] == named["sample_name"]), "left")
    kept = assigned.filter(F.col("_has_groups").isNull() | F.col("_member").isNotNull())
    return kept.select(F.when(F.col("_has_groups"), F.col("_member")).otherwise(
        with_group["sample_id"]).alias("sample_id"),
        "cell_id", "gene_id", "raw_count", "normalized_count", "use_stored")


def import_layers(manifest, layers, obs, var, groups) -> DataFrame:
    """Layered-matrix import: positive values summed per key, raw and normalised.

    ``use_stored`` tells whether the normalised values are those of the file.
    """
    pos = layered_positions(manifest, layers, obs, var, groups)
    return pos.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in VALUES], F.max("use_stored").alias("use_stored"))


def dedup_sum_counts(layers: DataFrame, obs: DataFrame, var: DataFrame) -> DataFrame:
    """Positive counts-layer values labelled by position and summed per cleaned key."""
    counts = layers.filter((F.col("layer") == "counts") & usable_count(F.col("value")))
    cells = obs.select("sample_id", "cell_pos", clean_barcode("cell_id").alias("cell_id"))
    genes = var.select("sample_id", "gene_pos", "gene_id")
    labelled = counts.join(cells, ["sample_id", "cell_pos"]).join(genes, ["sample_id", "gene_pos"])
    return dedup_sum(labelled.withColumnRenamed("value", "raw_count"))


# -- dense text ------------------------------------------------------------------

def orientation_inputs(tokens: DataFrame) -> DataFrame:
    """Per sample: cell-like shares of both axes and the shape test."""
    headers = dense.header_labels(tokens)
    rows = dense.row_labels(tokens)
    h = headers.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("_nh"), F.count_if(is_cell_like("raw_label")).alias("_ch"))
    r = rows.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_data_lines"), F.count_if(is_cell_like("row_label")).alias("_cr"))
    first = dense.value_tokens(tokens.filter(F.col("row_pos") == 0)).groupBy("sample_id").agg(
        F.count_if(_token_is_value()).alias("n_first_numeric"))
    return r.join(h, "sample_id", "left").join(first, "sample_id", "left")


def _token_is_value() -> F.Column:
    from cellspark.functions.labels import token_value
    return token_value(F.col("token")).isNotNull()


def decide_orientation(inputs: DataFrame) -> DataFrame:
    """``(sample_id, genes_in_rows)``.

    Cell-like header and gene-side row labels mean genes in rows; the reverse
    means genes in columns; otherwise genes are in columns exactly when the
    first data line holds more numeric values than there are data lines.
    """
    header_cells = F.coalesce(F.col("_ch"), F.lit(0)) > F.coalesce(F.col("_nh"), F.lit(0)) / 2
    row_cells = F.col("_cr") > F.col("n_data_lines") / 2
    shape_columns = F.coalesce(F.col("n_first_numeric"), F.lit(0)) > F.col("n_data_lines")
    genes_in_rows = (F.when(header_cells & ~row_cells, F.lit(True))
                     .when(row_cells & ~header_cells, F.lit(False))
                     .otherwise(~shape_columns))
    return inputs.select("sample_id", genes_in_rows.alias("genes_in_rows"))


def orient_matrix(matrix: DataFrame, orientation: DataFrame) -> DataFrame:
    """Entries as ``cell_id``/``gene_id`` labels with the cell position of each."""
    # One row per sample: broadcast, so that the entries stay where they are.
    m = matrix.join(F.broadcast(orientation), "sample_id")
    rows_are_genes = F.col("genes_in_rows")
    return m.select(
        "sample_id",
        F.when(rows_are_genes, F.col("col_label")).otherwise(F.col("row_label")).alias("cell_id"),
        F.when(rows_are_genes, F.col("row_label")).otherwise(F.col("col_label")).alias("gene_id"),
        "value", "genes_in_rows",
        F.when(rows_are_genes, F.col("col_pos")).otherwise(F.col("row_pos")).alias("cell_pos"),
        F.when(rows_are_genes, F.col("row_pos")).otherwise(F.col("col_pos")).alias("gene_pos"))


def dense_entries(tokens: DataFrame, orientation: str = "auto") -> DataFrame:
    """Oriented entries of the split lines of dense samples.

    ``orientation`` is ``auto``, ``genes_in_rows`` or ``genes_in_columns``.
    """
    if orientation == "auto":
        decided = decide_orientation(orientation_inputs(tokens))
    elif orientation in ("genes_in_rows", "genes_in_columns"):
        decided = dense.row_labels(tokens).select("sample_id").distinct().withColumn(
            "genes_in_rows", F.lit(orientation == "genes_in_rows"))
    else:
        raise ValueError(f"unknown orientation {orientation!r}")
    return orient_matrix(dense.read_dense_matrix(tokens), decided)


def dense_gene_labels(tokens: DataFrame) -> DataFrame:
    """``(sample_id, gene_id)`` of every gene label beside a value, from the labels alone."""
    side = decide_orientation(orientation_inputs(tokens))
    data = tokens.filter(~F.col("is_header"))
    rows = data.filter(F.col("n_fields") > 1).select("sample_id", F.col("row_label").alias("gene_id"))
    width = data.groupBy("sample_id").agg(F.max("n_fields").alias("_width"))
    columns = dense.header_labels(tokens).join(width, "sample_id").filter(F.col("col_pos") < F.col("_width") - 1).select(
        "sample_id", F.col("col_label").alias("gene_id"))
    return rows.join(side.filter("genes_in_rows"), "sample_id", "left_semi").unionByName(
        columns.join(side.filter("not genes_in_rows"), "sample_id", "left_semi"))


def dense_positions(tokens: DataFrame, orientation: str = "auto") -> DataFrame:
    """Positive dense values with normalised values and cleaned cells; genes as in the file."""
    entries = dense_entries(tokens, orientation).withColumnRenamed("value", "raw_count")
    normalized = normalize_total(entries, per_cell_bounded=True)
    return normalized.filter(usable_count(F.col("raw_count"))).select(
        "sample_id", clean_barcode("cell_id").alias("cell_id"), "gene_id", *VALUES)


def dense_counts(positions: DataFrame, annotation: DataFrame) -> DataFrame:
    """Map symbols to IDs and keep the largest values per key; ``n_merged`` counts the values behind a row."""
    mapped = symbols_to_ids(positions, annotation)
    return mapped.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in VALUES], F.count(F.lit(1)).alias("n_merged"))


def import_dense(samples: DataFrame, lines: DataFrame, annotation: DataFrame) -> DataFrame:
    """Dense import: normalise by source cell, keep positives, clean, map symbols, max per key.

    ``samples(sample_id, delimiter)`` lists the samples, by ``dense.dense_samples``
    from a manifest or ``dense.delimiters_by_content`` from the lines themselves.
    """
    return dense_counts(dense_positions(dense.tokenized_lines(lines, samples)), annotation)
