"""Import jobs of the matrix formats: Matrix Market, sparse blocks, layers, dense text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.catalog import INPUT_TABLES, load
from cellspark.functions.labels import is_count_token as count_token_rule
from cellspark.functions.labels import label_kind as kind_of
from cellspark.functions.labels import token_value
from cellspark.functions.species import canonical_name
from cellspark.operators import imports as im
from cellspark.operators import samples as smp
from cellspark.operators.keys import KEY
from cellspark.operators.normalize import choose_normalized_layer as choose_layer
from cellspark.operators.normalize import normalize_total as normalize_total_of
from cellspark.operators.qc import cell_metrics
from cellspark.operators.quantiles import exact_median
from cellspark.operators.counts import clean_labels, drop_nonpositive, gene_rows, qc_counts
from cellspark.operators.genes import symbols_to_ids
from cellspark.session import scratch_dir, stage_table
from cellspark.sources import blocks as blk
from cellspark.sources import dense, mtx
from cellspark.sources.writers import write_result

log = logging.getLogger(__name__)


def _t(spark, root, name):
    return load(spark, root, name)


# -- Matrix Market -------------------------------------------------------------

def read_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return mtx.read_barcodes(_t(spark, root, "mtx_lines"))


def read_features(spark: SparkSession, root: str) -> DataFrame:
    return mtx.read_features(_t(spark, root, "mtx_lines"))


def read_mtx(spark: SparkSession, root: str) -> DataFrame:
    return mtx.read_mtx(_t(spark, root, "mtx_lines"))


def tag_sample(spark: SparkSession, root: str) -> DataFrame:
    return im.tag_sample(_t(spark, root, "manifest"), _t(spark, root, "mtx_lines"))


def dedup_axis_first(spark: SparkSession, root: str) -> DataFrame:
    return im.dedup_axis_first(_t(spark, root, "mtx_lines"))


def bundle_mtx_files(spark: SparkSession, root: str) -> DataFrame:
    return im.bundle_mtx_files(_t(spark, root, "manifest"))


def write_counts(counts: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Run an import once and write its ``raw_counts`` and ``normalized_counts`` tables.

    The rows of a cell are stored side by side, where its labels and the few
    values that it repeats take next to no space, in all three tables.
    """
    counts = stage_table(counts.sortWithinPartitions("sample_id", "cell_id", "raw_count"), name)
    out_dir = out_dir or scratch_dir(counts.sparkSession, "results")
    write_result(counts.select(*KEY, "raw_count"), "raw_counts", out_dir)
    write_result(counts.select(*KEY, "normalized_count"), "normalized_counts", out_dir)
    return counts


def import_mtx_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Matrix Market import: every stored entry with cleaned labels and normalised value."""
    return write_counts(_mtx_counts(spark, root), "mtx-counts", out_dir)


def _mtx_counts(spark: SparkSession, root: str) -> DataFrame:
    return im.import_mtx(_t(spark, root, "manifest"), _t(spark, root, "mtx_lines"))


# -- sparse blocks ------------------------------------------------------------------

def expand_sparse(spark: SparkSession, root: str) -> DataFrame:
    return blk.expand_sparse(_t(spark, root, "csr_blocks"))


def resolve_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return blk.resolve_coordinates(expand_sparse(spark, root), _t(spark, root, "cell_obs"),
                                   _t(spark, root, "gene_var"))


def normalize_total(spark: SparkSession, root: str) -> DataFrame:
    """Sparse-block entries scaled to 10,000 per source cell position."""
    return blk.expand_normalized(_t(spark, root, "csr_blocks"))


def demultiplex_samples(spark: SparkSession, root: str) -> DataFrame:
    return smp.demultiplex_samples(expand_sparse(spark, root), _t(spark, root, "cell_obs"),
                                   _t(spark, root, "sample_groups"))


def find_sample_column(spark: SparkSession, root: str) -> DataFrame:
    return smp.find_sample_column(_t(spark, root, "cell_obs"), _t(spark, root, "sample_groups"))


def select_sample(spark: SparkSession, root: str, group: str | None = None,
                  name: str | None = None) -> DataFrame:
    """Entries of one group's cells labelled ``name``.

    Without arguments the first (group, name) pair of the group table is used.
    """
    if group is None or name is None:
        first = _t(spark, root, "sample_groups").orderBy("group_id", "sample_name").first()
        group, name = first["group_id"], first["sample_name"]
    return smp.select_sample(expand_sparse(spark, root), _t(spark, root, "cell_obs"), group, name)


def import_h5ad_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Annotated-matrix import, split into the samples of each file."""
    return write_counts(_h5ad_counts(spark, root), "h5ad-counts", out_dir)


def _h5ad_counts(spark: SparkSession, root: str) -> DataFrame:
    return im.import_h5ad(_t(spark, root, "manifest"), _t(spark, root, "csr_blocks"),
                          _t(spark, root, "cell_obs"), _t(spark, root, "gene_var"),
                          _t(spark, root, "sample_groups"))


def import_named_sample(spark: SparkSession, root: str, name: str = "lane2") -> DataFrame:
    """Counts of one sample, found by its name in the cell metadata of every annotated-matrix file."""
    return im.import_named_sample(_t(spark, root, "manifest"), _t(spark, root, "csr_blocks"),
                                  _t(spark, root, "cell_obs"), _t(spark, root, "gene_var"), name)


def import_h5_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Feature-barcode matrix import with genes named by symbol."""
    return write_counts(_h5_counts(spark, root), "h5-counts", out_dir)


def _h5_counts(spark: SparkSession, root: str) -> DataFrame:
    return im.import_h5(_t(spark, root, "manifest"), _t(spark, root, "csr_blocks"),
                        _t(spark, root, "cell_obs"), _t(spark, root, "gene_var"))


# -- layered matrices ------------------------------------------------------------------

def dedup_sum(spark: SparkSession, root: str) -> DataFrame:
    return im.dedup_sum_counts(_t(spark, root, "layer_entries"), _t(spark, root, "cell_obs"),
                               _t(spark, root, "gene_var"))


def choose_normalized_layer(spark: SparkSession, root: str) -> DataFrame:
    return choose_layer(_t(spark, root, "layer_entries")).drop("raw_count")


def import_seurat_layers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Layered-matrix import; the table ``normalization`` tells which samples kept their stored values."""
    out_dir = out_dir or scratch_dir(spark, "results")
    counts = write_counts(_layer_counts(spark, root), "layer-counts", out_dir)
    write_result(counts.groupBy("sample_id").agg(F.max("use_stored").alias("use_stored")), "normalization", out_dir)
    return counts.drop("use_stored")


def _layer_counts(spark: SparkSession, root: str) -> DataFrame:
    return im.import_layers(_t(spark, root, "manifest"), _t(spark, root, "layer_entries"),
                            _t(spark, root, "cell_obs"), _t(spark, root, "gene_var"),
                            _t(spark, root, "sample_groups"))


# -- dense text ----------------------------------------------------------------------

def dense_tokens(spark: SparkSession, root: str) -> DataFrame:
    return dense.tokenized_lines(_t(spark, root, "dense_lines"), dense.dense_samples(_t(spark, root, "manifest")))


def read_dense_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dense.read_dense_matrix(dense_tokens(spark, root))


def label_kind(spark: SparkSession, root: str) -> DataFrame:
    labels = dense.row_labels(dense_tokens(spark, root)).select(
        "sample_id", F.col("row_label").alias("label")).distinct()
    return labels.select("sample_id", "label", kind_of("label").alias("kind"))


def is_count_token(spark: SparkSession, root: str) -> DataFrame:
    tokens = dense.value_tokens(dense_tokens(spark, root)).select("token").distinct()
    return tokens.select("token", count_token_rule("token").alias("ok"))


def orientation_by_shape(spark: SparkSession, root: str) -> DataFrame:
    """Genes in columns when data row 0 holds more numbers than value column 0."""
    data = dense_tokens(spark, root).filter("not is_header")
    rows = data.groupBy("sample_id").agg(F.count_if(token_value("first_value").isNotNull()).alias("n_col_numeric"))
    first = dense.value_tokens(data.filter("row_pos = 0")).groupBy("sample_id").agg(
        F.count_if(token_value("token").isNotNull()).alias("n_row_numeric"))
    return rows.join(first, "sample_id", "left").select(
        "sample_id", F.coalesce("n_row_numeric", F.lit(0)).alias("n_row_numeric"),
        F.coalesce("n_col_numeric", F.lit(0)).alias("n_col_numeric")).withColumn(
        "genes_in_columns", F.col("n_row_numeric") > F.col("n_col_numeric"))


def _orientation_by_labels(tokens: DataFrame) -> DataFrame:
    from cellspark.functions.labels import is_cell_like, is_gene_like
    rows = dense.row_labels(tokens).filter(F.col("row_pos") < 10).groupBy("sample_id").agg(
        F.count_if(is_cell_like("row_label")).alias("n_cell_like"),
        F.count_if(~is_cell_like("row_label") & is_gene_like("row_label")).alias("n_gene_like"))
    head = dense.header_fields(tokens).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("_width"),
        F.count_if(~is_cell_like("label") & is_gene_like("label")).alias("_head_genes"))
    return rows.join(head, "sample_id", "left").select(
        "sample_id", "n_cell_like", "n_gene_like",
        ((F.col("n_cell_like") > F.col("n_gene_like"))
         | (F.coalesce("_head_genes", F.lit(0)) >= 0.7 * F.coalesce("_width", F.lit(0)))
         & (F.coalesce("_width", F.lit(0)) > 0)).alias("genes_in_columns"))


def orientation_by_labels(spark: SparkSession, root: str) -> DataFrame:
    """Genes in columns by cell-like and gene-like labels, as species inference decides."""
    return _orientation_by_labels(dense_tokens(spark, root))


def extract_gene_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Gene identifiers per dense sample: header labels or row labels by orientation."""
    tokens = dense_tokens(spark, root)
    side = _orientation_by_labels(tokens).select("sample_id", "genes_in_columns")
    header = dense.header_labels(tokens).select("sample_id", F.col("col_pos").alias("pos"),
                                                F.col("raw_label").alias("gene_id"))
    rows = dense.row_labels(tokens).select("sample_id", F.col("row_pos").alias("pos"),
                                           F.col("row_label").alias("gene_id"))
    picked = header.join(side.filter("genes_in_columns"), "sample_id", "left_semi").unionByName(
        rows.join(side.filter(~F.col("genes_in_columns")), "sample_id", "left_semi"))
    return picked.filter(F.col("gene_id").isNotNull() & (F.col("gene_id") != ""))


def orient_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense entries as cell and gene labels with the per-sample decision."""
    return im.dense_entries(dense_tokens(spark, root)).select(
        "sample_id", "cell_id", "gene_id", "value", "genes_in_rows")


def import_dense_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dense text import; logs per sample how many keys had more than one value."""
    annotation = _t(spark, root, "annotations").filter(F.col("species") == "human")
    counts = write_counts(im.import_dense(dense.dense_samples(_t(spark, root, "manifest")), _t(spark, root, "dense_lines"), annotation),
                           "dense-counts", out_dir)
    for row in counts.groupBy("sample_id").agg(F.count_if(F.col("n_merged") > 1)).toLocalIterator():
        log.info("%s: %d keys with more than one value", *row)
    return counts.drop("n_merged")


def mapping_report(spark: SparkSession, root: str) -> DataFrame:
    """Mapped and unmapped distinct gene names of dense samples."""
    from cellspark.functions.labels import clean_gene_name
    from cellspark.operators.genes import mapping_report as report
    names = im.dense_gene_labels(dense_tokens(spark, root)).select("sample_id", clean_gene_name("gene_id").alias("gene_id"))
    annotation = _t(spark, root, "annotations").filter(F.col("species") == "human")
    return report(names.filter(F.col("gene_id").isNotNull()), annotation)


# -- all formats together -----------------------------------------------------------

def union_samples(spark: SparkSession, root: str) -> DataFrame:
    """Raw counts of the Matrix Market, h5ad, h5 and layered imports as one table."""
    cols = ["sample_id", "cell_id", "gene_id", "raw_count"]
    return (_mtx_counts(spark, root).select(*cols)
            .unionByName(_h5ad_counts(spark, root).select(*cols))
            .unionByName(_h5_counts(spark, root).select(*cols))
            .unionByName(_layer_counts(spark, root).select(*cols)))


def import_uniform_counts(spark: SparkSession, root: str, duplicates: str = "max", normalisation: str = "computed",
                          species: str = "human", orientation: str = "auto", out_dir: str | None = None) -> DataFrame:
    """Counts above zero of every format under one set of choices, so that values mean the same in all samples.

    ``duplicates``: of several values per sample, cell and gene, keep the largest
    raw and the largest normalised one (``max``), add them (``sum``), or keep all
    rows (``keep``).  ``normalisation``: scale every value by its source cell's
    total (``computed``), or use the normalised layer of files that store one
    (``stored``).  ``species`` names the annotation that maps gene names of dense
    files, and ``orientation`` their layout: ``auto``, ``genes_in_rows`` or
    ``genes_in_columns``.  A cell without a positive total has normalised value 0.
    """
    combine = {"max": F.max, "sum": F.sum, "keep": None}
    if duplicates not in combine or normalisation not in ("computed", "stored"):
        raise ValueError(f"unknown choice: duplicates={duplicates!r}, normalisation={normalisation!r}")
    t = {name: _t(spark, root, name) for name in INPUT_TABLES}
    manifest, obs, var, groups = t["manifest"], t["cell_obs"], t["gene_var"], t["sample_groups"]
    annotation = t["annotations"].filter(canonical_name("species") == canonical_name(F.lit(species)))
    long = drop_nonpositive(gene_rows(t["long_counts"]))
    parts = [
        clean_labels(normalize_total_of(long, ("sample_id", "cell_id"))),
        symbols_to_ids(im.dense_positions(dense_tokens(spark, root), orientation), annotation),
        im.import_mtx(manifest, t["mtx_lines"]),
        im.h5ad_positions(manifest, t["csr_blocks"], obs, var, groups),
        im.h5_positions(manifest, t["csr_blocks"], obs, var),
        im.layered_positions(manifest, t["layer_entries"], obs, var, groups, stored=normalisation == "stored"),
    ]
    values = ["raw_count", "normalized_count"]
    rows = parts[0].select(*KEY, *values)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*KEY, *values))
    # A value above zero is scaled to one below zero only if its cell's total is.
    rows = drop_nonpositive(rows).withColumn("normalized_count", F.greatest("normalized_count", F.lit(0.0)))
    if combine[duplicates]:
        rows = rows.groupBy(*KEY).agg(*[combine[duplicates](c).alias(c) for c in values])
    return write_counts(rows, "uniform-counts", out_dir)


def sample_formats(manifest: DataFrame, groups: DataFrame) -> DataFrame:
    """Format of each sample, via the group table for samples inside multi-sample files."""
    files = manifest.filter(F.col("format").isNotNull()).groupBy("sample_id").agg(
        F.min("format").alias("format"))
    via_group = groups.join(files.withColumnRenamed("sample_id", "group_id"), "group_id").select(
        "sample_id", "format")
    return files.unionByName(via_group.join(files.select("sample_id"), "sample_id", "left_anti"))


def qc_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Outlier share and median total counts per imported sample, with its format."""
    metrics = cell_metrics(qc_counts(union_samples(spark, root)))
    per_sample = metrics.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if("outlier").alias("n_outliers")).join(
        exact_median(metrics, ["sample_id"], ["total_counts"], lambda c: "median_total_counts"),
        "sample_id")
    fmt = sample_formats(_t(spark, root, "manifest"), _t(spark, root, "sample_groups"))
    return per_sample.join(fmt, "sample_id", "left").select(
        "sample_id", "format", "n_cells", "n_outliers", "median_total_counts")


# DuckDB statements over the input tables that state what the jobs above return.

def _clean_cell(c: str) -> str:
    return rf"regexp_replace({c}, '\A([ACGTNacgtn]+)-[0-9]+\z', '\1')"


def _clean_gene(c: str) -> str:
    from cellspark.plans.long_counts import CLEAN_GENE_SQL
    return CLEAN_GENE_SQL.replace("gene_id", c)


EXPAND_SPARSE_SQL = """
WITH s AS (
  SELECT sample_id, major_start, indptr, indices, data, unnest(range(0, len(indptr) - 1)) AS i FROM csr_blocks
), e AS (
  SELECT sample_id, major_start + i AS cell_pos, indices, data,
         unnest(range(indptr[i + 1], indptr[i + 2])) AS j FROM s
)
SELECT sample_id, CAST(cell_pos AS BIGINT) AS cell_pos, indices[j + 1] AS gene_pos, data[j + 1] AS raw_count FROM e"""

NORMALIZE_TOTAL_SQL = f"""
WITH e AS ({EXPAND_SPARSE_SQL}),
t AS (SELECT sample_id, cell_pos, coalesce(sum(CASE WHEN NOT isnan(raw_count) THEN raw_count END), 0) AS tot
      FROM e GROUP BY ALL)
SELECT sample_id, cell_pos, gene_pos, raw_count,
       CASE WHEN tot = 0 THEN 0 ELSE raw_count / tot * 10000 END AS normalized_count
FROM e JOIN t USING (sample_id, cell_pos)"""

RESOLVE_COORDINATES_SQL = f"""
WITH e AS ({EXPAND_SPARSE_SQL})
SELECT e.sample_id, e.cell_pos, e.gene_pos, c.cell_id, g.gene_id, e.raw_count
FROM e LEFT JOIN cell_obs c ON c.sample_id = e.sample_id AND c.cell_pos = e.cell_pos
LEFT JOIN gene_var g ON g.sample_id = e.sample_id AND g.gene_pos = e.gene_pos"""

DEMULTIPLEX_SAMPLES_SQL = f"""
WITH e AS ({EXPAND_SPARSE_SQL}),
g AS (SELECT group_id, sample_name, min(sample_id) AS sample_id FROM sample_groups GROUP BY ALL)
SELECT g.sample_id, e.sample_id AS group_id, e.cell_pos, e.gene_pos, e.raw_count
FROM e JOIN cell_obs c ON c.sample_id = e.sample_id AND c.cell_pos = e.cell_pos
JOIN g ON g.group_id = c.sample_id AND g.sample_name = c.sample_label"""

FIND_SAMPLE_COLUMN_SQL = """
WITH v AS (
  SELECT sample_id AS group_id, 0 AS prio, 'sample_label' AS col, sample_label AS val FROM cell_obs
  UNION ALL SELECT sample_id, 1, 'cell_id', cell_id FROM cell_obs
  UNION ALL SELECT sample_id, 2, 'batch', batch FROM cell_obs
), n AS (SELECT DISTINCT group_id, sample_name FROM sample_groups)
SELECT n.group_id, n.sample_name, arg_min(v.col, v.prio) AS "column"
FROM n LEFT JOIN v ON v.group_id = n.group_id AND v.val = n.sample_name GROUP BY ALL"""

IMPORT_H5_COUNTS_SQL = f"""
WITH e AS ({EXPAND_SPARSE_SQL}),
h5 AS (SELECT DISTINCT sample_id FROM manifest WHERE format = 'h5'),
e5 AS (SELECT e.* FROM e JOIN h5 USING (sample_id)),
t AS (SELECT sample_id, cell_pos, coalesce(sum(CASE WHEN NOT isnan(raw_count) THEN raw_count END), 0) AS tot
      FROM e5 GROUP BY ALL),
g AS (SELECT sample_id, gene_pos, {_clean_gene("coalesce(gene_symbol, gene_id)")} AS gene_id FROM gene_var
      WHERE feature_type IS NULL OR feature_type = 'Gene Expression'),
c AS (SELECT sample_id, cell_pos, {_clean_cell("cell_id")} AS cell_id FROM cell_obs),
x AS (
  SELECT e5.sample_id, c.cell_id, g.gene_id, raw_count,
         CASE WHEN tot = 0 THEN 0 ELSE raw_count / tot * 10000 END AS normalized_count
  FROM e5 JOIN t USING (sample_id, cell_pos) JOIN g USING (sample_id, gene_pos) JOIN c USING (sample_id, cell_pos)
  WHERE raw_count IS NOT NULL AND NOT isnan(raw_count) AND raw_count > 0)
SELECT sample_id, cell_id, gene_id, max(raw_count) AS raw_count, max(normalized_count) AS normalized_count
FROM x GROUP BY ALL"""

IMPORT_H5AD_COUNTS_SQL = f"""
WITH e AS ({EXPAND_SPARSE_SQL}),
grp AS (SELECT DISTINCT coalesce(group_id, sample_id) AS group_id FROM manifest WHERE format = 'h5ad'),
ea AS (SELECT e.* FROM e JOIN grp ON grp.group_id = e.sample_id),
t AS (SELECT sample_id, cell_pos, coalesce(sum(CASE WHEN NOT isnan(raw_count) THEN raw_count END), 0) AS tot
      FROM ea GROUP BY ALL),
sg AS (SELECT group_id, sample_name, min(sample_id) AS sample_id FROM sample_groups GROUP BY ALL),
c AS (SELECT o.sample_id AS group_id, o.cell_pos, {_clean_cell("o.cell_id")} AS cell_id, sg.sample_id
      FROM cell_obs o JOIN sg ON sg.group_id = o.sample_id AND sg.sample_name = o.sample_label),
g AS (SELECT sample_id AS group_id, gene_pos, {_clean_gene("gene_id")} AS gene_id FROM gene_var),
x AS (
  SELECT c.sample_id, c.cell_id, g.gene_id, raw_count,
         CASE WHEN tot = 0 THEN 0 ELSE raw_count / tot * 10000 END AS normalized_count
  FROM ea JOIN t USING (sample_id, cell_pos)
  JOIN c ON c.group_id = ea.sample_id AND c.cell_pos = ea.cell_pos
  JOIN g ON g.group_id = ea.sample_id AND g.gene_pos = ea.gene_pos
  WHERE raw_count IS NOT NULL AND NOT isnan(raw_count) AND raw_count > 0)
SELECT sample_id, cell_id, gene_id, max(raw_count) AS raw_count, max(normalized_count) AS normalized_count
FROM x GROUP BY ALL"""

_MTX_LINES = r"""
lines AS (SELECT sample_id, role, line_no, regexp_replace(line, '\r\z', '') AS line FROM mtx_lines),
barcodes AS (
  SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY line_no) - 1 AS cell_pos,
         split_part(line, chr(9), 1) AS cell_id
  FROM lines WHERE role = 'barcodes' AND line <> ''),
features AS (
  SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY line_no) - 1 AS gene_pos,
         trim(string_split(line, chr(9))[1]) AS gene_id,
         CASE WHEN len(string_split(line, chr(9))) >= 2 THEN trim(string_split(line, chr(9))[2]) END AS gene_symbol,
         CASE WHEN len(string_split(line, chr(9))) >= 3 THEN trim(string_split(line, chr(9))[3])
              ELSE 'Gene Expression' END AS feature_type
  FROM lines WHERE role = 'features' AND line <> ''),
mdata AS (SELECT * FROM lines WHERE role = 'matrix' AND NOT starts_with(line, '%')),
size_line AS (SELECT sample_id, min(line_no) AS s FROM mdata GROUP BY ALL),
entries AS (
  SELECT m.sample_id,
         TRY_CAST(regexp_split_to_array(trim(line), '\s+')[1] AS BIGINT) - 1 AS gene_pos,
         TRY_CAST(regexp_split_to_array(trim(line), '\s+')[2] AS BIGINT) - 1 AS cell_pos,
         coalesce(TRY_CAST(regexp_split_to_array(trim(line), '\s+')[3] AS DOUBLE), 1.0) AS raw_count
  FROM mdata m JOIN size_line z ON z.sample_id = m.sample_id
  WHERE m.line_no > z.s AND trim(line) <> '')"""

READ_BARCODES_SQL = f"WITH {_MTX_LINES}\nSELECT sample_id, CAST(cell_pos AS BIGINT) AS cell_pos, cell_id FROM barcodes"

READ_FEATURES_SQL = (f"WITH {_MTX_LINES}\nSELECT sample_id, CAST(gene_pos AS BIGINT) AS gene_pos, gene_id, "
                     "gene_symbol, feature_type FROM features")

READ_MTX_SQL = f"WITH {_MTX_LINES}\nSELECT sample_id, gene_pos, cell_pos, raw_count FROM entries"

TAG_SAMPLE_SQL = f"""WITH {_MTX_LINES}
SELECT sample_id, gene_pos, cell_pos, raw_count FROM entries
WHERE sample_id IN (SELECT sample_id FROM manifest WHERE role = 'matrix')"""

DEDUP_AXIS_FIRST_SQL = f"""WITH {_MTX_LINES},
fc AS (SELECT sample_id, cell_id, min(cell_pos) AS cell_pos FROM barcodes GROUP BY ALL),
fg AS (SELECT sample_id, gene_id, min(gene_pos) AS gene_pos FROM features GROUP BY ALL)
SELECT e.sample_id, e.cell_pos, e.gene_pos, fc.cell_id, fg.gene_id, e.raw_count
FROM entries e JOIN fc ON fc.sample_id = e.sample_id AND fc.cell_pos = e.cell_pos
JOIN fg ON fg.sample_id = e.sample_id AND fg.gene_pos = e.gene_pos"""

BUNDLE_MTX_FILES_SQL = """
WITH f AS (SELECT DISTINCT file_id, sample_id, role, path FROM manifest WHERE role IN ('matrix', 'barcodes', 'features'))
SELECT sample_id,
       min(CASE WHEN role = 'matrix' THEN path END) AS matrix_path,
       min(CASE WHEN role = 'barcodes' THEN path END) AS barcodes_path,
       min(CASE WHEN role = 'features' THEN path END) AS features_path,
       count(DISTINCT CASE WHEN role = 'matrix' THEN file_id END) = 1
       AND count(DISTINCT CASE WHEN role = 'barcodes' THEN file_id END) = 1
       AND count(DISTINCT CASE WHEN role = 'features' THEN file_id END) = 1 AS complete
FROM f GROUP BY ALL"""

IMPORT_MTX_COUNTS_SQL = f"""WITH {_MTX_LINES},
b AS ({BUNDLE_MTX_FILES_SQL}),
ok AS (SELECT sample_id FROM b WHERE complete
       INTERSECT SELECT sample_id FROM mtx_lines GROUP BY sample_id HAVING count(DISTINCT role) = 3),
e AS (SELECT * FROM entries WHERE sample_id IN (SELECT sample_id FROM ok)),
t AS (SELECT sample_id, cell_pos, coalesce(sum(CASE WHEN NOT isnan(raw_count) THEN raw_count END), 0) AS tot
      FROM e GROUP BY ALL)
SELECT e.sample_id, e.cell_pos, e.gene_pos, {_clean_cell("b.cell_id")} AS cell_id,
       {_clean_gene("f.gene_id")} AS gene_id, e.raw_count,
       CASE WHEN tot = 0 THEN 0 ELSE e.raw_count / tot * 10000 END AS normalized_count
FROM e JOIN t USING (sample_id, cell_pos)
LEFT JOIN barcodes b ON b.sample_id = e.sample_id AND b.cell_pos = e.cell_pos
LEFT JOIN features f ON f.sample_id = e.sample_id AND f.gene_pos = e.gene_pos"""

DEDUP_SUM_SQL = f"""
SELECT l.sample_id, {_clean_cell("c.cell_id")} AS cell_id, g.gene_id, sum(l.value) AS raw_count
FROM layer_entries l JOIN cell_obs c ON c.sample_id = l.sample_id AND c.cell_pos = l.cell_pos
JOIN gene_var g ON g.sample_id = l.sample_id AND g.gene_pos = l.gene_pos
WHERE l.layer = 'counts' AND NOT isnan(l.value) AND l.value > 0 GROUP BY ALL"""

_LAYERS = """
c AS (SELECT sample_id, gene_pos, cell_pos, value AS cv FROM layer_entries WHERE layer = 'counts'),
d AS (SELECT sample_id, gene_pos, cell_pos, value AS dv FROM layer_entries WHERE layer = 'data'),
b AS (SELECT coalesce(c.sample_id, d.sample_id) AS sample_id, coalesce(c.gene_pos, d.gene_pos) AS gene_pos,
             coalesce(c.cell_pos, d.cell_pos) AS cell_pos, cv, dv
      FROM c FULL OUTER JOIN d ON c.sample_id = d.sample_id AND c.gene_pos = d.gene_pos AND c.cell_pos = d.cell_pos),
u AS (SELECT sample_id, count(dv) > 0 AND bool_or(cv IS DISTINCT FROM dv) AS use_stored FROM b GROUP BY ALL),
t AS (SELECT sample_id, cell_pos, sum(cv) AS tot FROM c GROUP BY ALL),
n AS (
  SELECT b.sample_id, b.gene_pos, b.cell_pos, b.cv AS raw_count, u.use_stored,
         CASE WHEN u.use_stored THEN coalesce(b.dv, 0)
              WHEN t.tot = 0 THEN 0 ELSE b.cv / t.tot * 10000 END AS normalized_count
  FROM b JOIN u USING (sample_id) JOIN t USING (sample_id, cell_pos)
  WHERE b.cv IS NOT NULL AND NOT isnan(b.cv) AND b.cv > 0)"""

CHOOSE_NORMALIZED_LAYER_SQL = f"""WITH {_LAYERS}
SELECT sample_id, gene_pos, cell_pos, normalized_count, use_stored FROM n"""

IMPORT_SEURAT_LAYERS_SQL = f"""WITH {_LAYERS},
rds AS (SELECT sample_id, any_value(group_id) AS group_id FROM manifest WHERE format = 'rds' GROUP BY ALL),
sg AS (SELECT group_id, sample_name, min(sample_id) AS member FROM sample_groups GROUP BY ALL),
x AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM sample_groups s WHERE s.group_id = rds.group_id)
              THEN sg.member ELSE n.sample_id END AS sample_id,
         {_clean_cell("o.cell_id")} AS cell_id, g.gene_id, raw_count, normalized_count,
         EXISTS (SELECT 1 FROM sample_groups s WHERE s.group_id = rds.group_id) AS has_groups
  FROM n JOIN rds USING (sample_id)
  JOIN cell_obs o ON o.sample_id = n.sample_id AND o.cell_pos = n.cell_pos
  JOIN gene_var g ON g.sample_id = n.sample_id AND g.gene_pos = n.gene_pos
  LEFT JOIN sg ON sg.group_id = rds.group_id AND sg.sample_name = o.sample_label)
SELECT sample_id, cell_id, gene_id, sum(raw_count) AS raw_count, sum(normalized_count) AS normalized_count
FROM x WHERE NOT has_groups OR sample_id IS NOT NULL GROUP BY ALL"""

SELECT_SAMPLE_SQL = f"""
WITH e AS ({EXPAND_SPARSE_SQL}),
p AS (SELECT group_id, sample_name FROM sample_groups ORDER BY group_id, sample_name LIMIT 1)
SELECT e.sample_id, e.cell_pos, e.gene_pos, e.raw_count
FROM e JOIN p ON p.group_id = e.sample_id
WHERE EXISTS (SELECT 1 FROM cell_obs c WHERE c.sample_id = e.sample_id AND c.cell_pos = e.cell_pos
              AND c.sample_label = p.sample_name)"""

UNION_SAMPLES_SQL = "\nUNION ALL\n".join(
    f"SELECT sample_id, cell_id, gene_id, raw_count FROM ({sql})"
    for sql in (IMPORT_MTX_COUNTS_SQL, IMPORT_H5AD_COUNTS_SQL, IMPORT_H5_COUNTS_SQL, IMPORT_SEURAT_LAYERS_SQL))
