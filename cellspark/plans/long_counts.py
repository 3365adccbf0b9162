"""Jobs over long count tables: deduplication, QC metrics, filtering, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.catalog import load
from cellspark.functions.labels import clean_barcode, clean_gene_name
from cellspark.functions.species import mito_prefix_of
from cellspark.operators import counts as cnt
from cellspark.operators import genes as gn
from cellspark.operators import qc
from cellspark.operators import summary as sm
from cellspark.operators.keys import CELL, KEY
from cellspark.operators.species_qc import species_metrics
from cellspark.session import scratch_dir, stage_table
from cellspark.sources.writers import write_result


def _long(spark, root) -> DataFrame:
    return load(spark, root, "long_counts").select(*KEY, "raw_count")


def _human_annotation(spark, root) -> DataFrame:
    return load(spark, root, "annotations").filter(F.col("species") == "human")


def qc_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable, cleaned, per-key maximum counts."""
    return cnt.qc_counts(_long(spark, root))


def read_long_counts(spark: SparkSession, root: str) -> DataFrame:
    """Long count rows as stored, without stray header rows."""
    return cnt.drop_header_rows(_long(spark, root))


def drop_nonpositive(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a count above zero, unchanged and with repeats."""
    return cnt.drop_nonpositive(_long(spark, root))


def dedup_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest count per stored (sample, cell, gene) key; negatives and zeros included."""
    return cnt.dedup_max(cnt.comparable_rows(_long(spark, root)))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: rows, rows in repeated keys, rows removed and rows left."""
    return cnt.duplicate_report(cnt.comparable_rows(_long(spark, root)))


def cell_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total counts and expressed genes per cell."""
    return qc.cell_totals(qc_counts(spark, root))


def mito_percent(spark: SparkSession, root: str, species: str = "human") -> DataFrame:
    """Mitochondrial share per cell with the species' gene prefix."""
    return qc.mito_percent(qc_counts(spark, root), mito_prefix_of(species))


def cell_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Expressed genes per count for each cell."""
    return qc.cell_complexity(cell_totals(spark, root))


def top_genes_percent(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Share of each cell's counts in its ``n`` largest genes."""
    return qc.top_genes_percent(qc_counts(spark, root), n)


def cell_qc_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-cell QC metrics and the four-test MAD outlier flag, written as ``cell_metrics``."""
    return write_result(qc.cell_metrics(qc_counts(spark, root)), "cell_metrics", out_dir)


def qc_outlier_cells(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cell QC for samples of any species and gene naming.

    Each sample's species is inferred from its gene IDs, and mitochondrial genes
    are found by their symbols in that species' annotation, so that samples with
    Ensembl IDs have a mitochondrial share too.  Writes ``cell_metrics`` (flagged
    cells included) and ``raw_counts`` (without them), and logs cells per sample.
    """
    out_dir = out_dir or scratch_dir(spark, "results")
    counts, metrics = species_metrics(load(spark, root, "qc_counts"), load(spark, root, "markers"),
                                      load(spark, root, "annotations"))
    metrics = write_result(metrics, "cell_metrics", out_dir)
    write_result(qc.filter_outlier_cells(counts, metrics), "raw_counts", out_dir)
    qc.log_filter_report(metrics)
    return metrics


def classify_outliers_any(spark: SparkSession, root: str) -> DataFrame:
    """Outlier flag with the four MAD tests combined by OR, with the number fired."""
    values = stage_table(qc.cell_metric_values(qc_counts(spark, root)), "cell-values")
    return qc.classify_outliers(values, combine="any").select(*CELL, "n_tests_fired", "outlier")


def mad_outliers(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Cells whose total counts lie beyond ``factor`` MADs from the sample median."""
    totals = stage_table(qc.cell_totals(qc_counts(spark, root)).select(*CELL, "total_counts"), "cell-totals")
    return qc.mad_outliers(totals, "total_counts", factor)


def round_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cell QC metrics with float columns rounded to 3 places, ties to even."""
    return sm.round_metrics(cell_qc_metrics(spark, root),
                            ("total_counts", "pct_counts_mt", "complexity", "pct_counts_in_top_20_genes"))


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: cells before filtering, flagged and left."""
    return qc.filter_report(cell_qc_metrics(spark, root))


def remove_outlier_cells(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Counts of all cells not flagged as outliers, without renormalising, written as ``raw_counts``.

    The QC-ready counts feed both the metrics and the filter, so they are
    stored once instead of being deduplicated twice.
    """
    counts = stage_table(qc_counts(spark, root), "qc-counts")
    metrics = stage_table(qc.cell_metrics(counts), "cell-metrics")
    qc.log_filter_report(metrics)
    return write_result(qc.filter_outlier_cells(counts, metrics), "raw_counts", out_dir)


def metric_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and a 20-bin histogram of total counts per sample."""
    totals = qc.cell_totals(qc_counts(spark, root))
    return qc.metric_distribution(totals, "total_counts")


def sample_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Seven statistics per sample over the cleaned long counts, written as ``sample_summary``."""
    rows = _long(spark, root)
    summary = sm.summary_from_per_gene(sm.summary_rows_combined(rows), sm.distinct_clean_genes(rows))
    return write_result(summary, "sample_summary", out_dir)


def gene_symbol_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct gene ID with its first human annotation symbol, or itself, written as ``gene_symbols``."""
    genes = cnt.gene_rows(_long(spark, root)).select("gene_id")
    return write_result(gn.gene_symbols(genes, _human_annotation(spark, root)), "gene_symbols", out_dir)


def collect_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Post-filter summary per sample plus the number of labelled genes.

    Writes the tables ``raw_counts`` (filtered), ``sample_summary`` and
    ``gene_symbols``; the first feeds everything after it.
    """
    out_dir = out_dir or scratch_dir(spark, "results")
    filtered = remove_outlier_cells(spark, root, out_dir)
    genes = stage_table(filtered.select("sample_id", "gene_id").distinct(), "sample-genes")
    n_genes = genes.groupBy("sample_id").agg(F.count("gene_id").alias("n_genes"))
    summary = write_result(sm.sample_summary(filtered, one_per_key=True, genes=n_genes), "sample_summary", out_dir)
    write_result(gn.gene_symbols(genes.select("gene_id"), _human_annotation(spark, root)), "gene_symbols", out_dir)
    first = gn.first_symbol_per_id(_human_annotation(spark, root)).filter(
        F.col("_symbol").isNotNull()).select("gene_id")
    labelled = genes.join(first, "gene_id").groupBy(
        "sample_id").agg(F.count(F.lit(1)).alias("n_labelled_genes"))
    return summary.join(labelled, "sample_id", "left").select(
        "sample_id", "n_cells", "n_genes", "total_umis", "median_umis_per_cell",
        F.coalesce("n_labelled_genes", F.lit(0)).cast("long").alias("n_labelled_genes"))


def clean_barcode_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct cell ID with its cleaned form."""
    cells = _long(spark, root).select("cell_id").filter(F.col("cell_id").isNotNull()).distinct()
    return cells.select("cell_id", clean_barcode("cell_id").alias("clean_id"))


def clean_gene_name_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-null gene label with its cleaned form."""
    genes = _long(spark, root).select("gene_id").filter(F.col("gene_id").isNotNull()).distinct()
    return genes.select("gene_id", clean_gene_name("gene_id").alias("clean_id"))


def barcode_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Clean barcodes reached from two or more raw barcodes of one sample."""
    return gn.barcode_collisions(_long(spark, root))


def distinct_genes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored gene IDs with the number of samples holding each."""
    return gn.distinct_genes(_long(spark, root))


def symbols_to_ids(spark: SparkSession, root: str) -> DataFrame:
    """Long count rows with symbols replaced by human Ensembl IDs where annotated."""
    rows = cnt.gene_rows(_long(spark, root))
    return gn.symbols_to_ids(rows, _human_annotation(spark, root))


def index_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts as integer coordinates; per-sample dictionaries in label order."""
    from cellspark.operators.reshape import index_matrix as index
    return index(stage_table(qc_counts(spark, root), "qc-counts"))


def fill_absent_zeros(spark: SparkSession, root: str) -> DataFrame:
    """Every cell crossed with the human marker genes, absent counts as zero."""
    from cellspark.operators.reshape import fill_absent_zeros as fill
    genes = load(spark, root, "markers").filter(F.col("species") == "human").select(
        F.col("symbol").alias("gene_id"))
    return fill(stage_table(qc_counts(spark, root), "qc-counts"), genes)


def attach_sample_labels(spark: SparkSession, root: str) -> DataFrame:
    """Cell metrics with the sample name and group of each sample."""
    metrics = cell_qc_metrics(spark, root).select(*CELL, "total_counts", "outlier")
    return sm.attach_sample_labels(metrics, load(spark, root, "sample_groups"))


# DuckDB statements over the input tables (views named after the tables) that
# state what the jobs above return; the tests compare both.

_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CLEAN_CELL_SQL = r"regexp_replace(cell_id, '\A([ACGTNacgtn]+)-[0-9]+\z', '\1')"
CLEAN_GENE_SQL = (r"regexp_replace(regexp_replace(gene_id, '[\x00-\x1F]', '', 'g'), "
                  rf"'\A{_WS}+|{_WS}+\z', '', 'g')")

QC_COUNTS_SQL = f"""
usable AS (
  SELECT sample_id, {CLEAN_CELL_SQL} AS cell_id, {CLEAN_GENE_SQL} AS gene_id, raw_count
  FROM long_counts
  WHERE sample_id IS DISTINCT FROM 'SampleId' AND gene_id IS NOT NULL
    AND raw_count IS NOT NULL AND NOT isnan(raw_count) AND raw_count > 0
),
counts AS (
  SELECT sample_id, cell_id, gene_id, max(raw_count) AS raw_count FROM usable GROUP BY ALL
)"""

CELL_VALUES_SQL = f"""{QC_COUNTS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, cell_id ORDER BY raw_count DESC) AS rk FROM counts
),
cells AS (
  SELECT sample_id, cell_id, sum(raw_count) AS total_counts,
         CAST(count_if(raw_count <> 0) AS BIGINT) AS n_genes_by_counts,
         sum(CASE WHEN starts_with(gene_id, 'MT-') THEN raw_count ELSE 0 END) AS mito,
         sum(CASE WHEN rk <= 20 THEN raw_count ELSE 0 END) AS top
  FROM ranked GROUP BY ALL
),
vals AS (
  SELECT sample_id, cell_id, total_counts, n_genes_by_counts,
         CASE WHEN total_counts = 0 THEN 0 ELSE mito * 100.0 / total_counts END AS pct_counts_mt,
         CASE WHEN total_counts = 0 THEN NULL ELSE n_genes_by_counts / total_counts END AS complexity,
         CASE WHEN total_counts = 0 THEN 0 ELSE top * 100.0 / total_counts END AS pct_counts_in_top_20_genes
  FROM cells
),
med AS (
  SELECT sample_id, quantile_cont(total_counts, 0.5) AS m1, quantile_cont(n_genes_by_counts::DOUBLE, 0.5) AS m2,
         quantile_cont(pct_counts_in_top_20_genes, 0.5) AS m3, quantile_cont(pct_counts_mt, 0.5) AS m4
  FROM vals GROUP BY ALL
),
mad AS (
  SELECT v.sample_id, quantile_cont(abs(total_counts - m1), 0.5) AS d1,
         quantile_cont(abs(n_genes_by_counts - m2), 0.5) AS d2,
         quantile_cont(abs(pct_counts_in_top_20_genes - m3), 0.5) AS d3,
         quantile_cont(abs(pct_counts_mt - m4), 0.5) AS d4
  FROM vals v JOIN med USING (sample_id) GROUP BY ALL
),
tests AS (
  SELECT v.*,
    CAST(coalesce(total_counts > m1 + 5 * d1 OR total_counts < m1 - 5 * d1, false) AS INT)
    + CAST(coalesce(n_genes_by_counts > m2 + 5 * d2 OR n_genes_by_counts < m2 - 5 * d2, false) AS INT)
    + CAST(coalesce(pct_counts_in_top_20_genes > m3 + 5 * d3 OR pct_counts_in_top_20_genes < m3 - 5 * d3, false) AS INT)
    + CAST(coalesce(pct_counts_mt > m4 + 3 * d4 OR pct_counts_mt < m4 - 3 * d4, false) AS INT) AS n_tests_fired
  FROM vals v JOIN med USING (sample_id) JOIN mad USING (sample_id)
),
metrics AS (
  SELECT sample_id, cell_id, total_counts, n_genes_by_counts, pct_counts_mt, complexity,
         pct_counts_in_top_20_genes, n_tests_fired = 4 AS outlier, n_tests_fired
  FROM tests
)"""

DEDUP_MAX_SQL = """
SELECT sample_id, cell_id, gene_id, max(raw_count) AS raw_count
FROM long_counts
WHERE sample_id IS DISTINCT FROM 'SampleId' AND gene_id IS NOT NULL
  AND raw_count IS NOT NULL AND NOT isnan(raw_count)
GROUP BY ALL"""

DUPLICATE_REPORT_SQL = f"""
WITH k AS ({DEDUP_MAX_SQL.replace('max(raw_count) AS raw_count', 'count(*) AS n')})
SELECT sample_id, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS n_in_duplicated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS n_removed, CAST(count(*) AS BIGINT) AS n_left
FROM k GROUP BY ALL"""

CELL_TOTALS_SQL = f"""WITH {QC_COUNTS_SQL}
SELECT sample_id, cell_id, sum(raw_count) AS total_counts,
       CAST(count_if(raw_count <> 0) AS BIGINT) AS n_genes_by_counts
FROM counts GROUP BY ALL"""

MITO_PERCENT_SQL = f"""WITH {QC_COUNTS_SQL}
SELECT sample_id, cell_id,
       CASE WHEN sum(raw_count) = 0 THEN 0
            ELSE sum(CASE WHEN starts_with(gene_id, 'MT-') THEN raw_count ELSE 0 END) * 100.0 / sum(raw_count)
       END AS pct_counts_mt
FROM counts GROUP BY ALL"""

CELL_COMPLEXITY_SQL = f"""WITH {QC_COUNTS_SQL}
SELECT sample_id, cell_id,
       CASE WHEN sum(raw_count) = 0 THEN NULL ELSE count_if(raw_count <> 0) / sum(raw_count) END AS complexity
FROM counts GROUP BY ALL"""

TOP_GENES_PERCENT_SQL = f"""WITH {CELL_VALUES_SQL}
SELECT sample_id, cell_id, pct_counts_in_top_20_genes FROM vals"""

CELL_QC_METRICS_SQL = f"""WITH {CELL_VALUES_SQL}
SELECT sample_id, cell_id, total_counts, n_genes_by_counts, pct_counts_mt, complexity,
       pct_counts_in_top_20_genes, outlier FROM metrics"""

CLASSIFY_OUTLIERS_ANY_SQL = f"""WITH {CELL_VALUES_SQL}
SELECT sample_id, cell_id, n_tests_fired, n_tests_fired >= 1 AS outlier FROM metrics"""

MAD_OUTLIERS_SQL = f"""WITH {CELL_VALUES_SQL}
SELECT sample_id, cell_id, total_counts, m1 AS median, d1 AS mad,
       coalesce(total_counts > m1 + 5 * d1 OR total_counts < m1 - 5 * d1, false) AS is_outlier
FROM vals JOIN med USING (sample_id) JOIN mad USING (sample_id)"""

FILTER_REPORT_SQL = f"""WITH {CELL_VALUES_SQL}
SELECT sample_id, CAST(count(*) AS BIGINT) AS n_before, CAST(count_if(outlier) AS BIGINT) AS n_flagged,
       CAST(count(*) - count_if(outlier) AS BIGINT) AS n_after
FROM metrics GROUP BY ALL"""

REMOVE_OUTLIER_CELLS_SQL = f"""WITH {CELL_VALUES_SQL}
SELECT c.sample_id, c.cell_id, c.gene_id, c.raw_count FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM metrics m WHERE m.outlier AND m.sample_id = c.sample_id AND m.cell_id = c.cell_id)"""

def round3_sql(x: str) -> str:
    """DuckDB expression: ``x`` rounded to 3 places by its binary value, ties to even."""
    p = f"({x} * 1000.0)"
    hi = f"(({x} * 134217729.0) - (({x} * 134217729.0) - {x}))"
    err = f"(({hi} * 1000.0 - {p}) + ({x} - {hi}) * 1000.0)"
    tie = f"(abs({p} - floor({p}) - 0.5) = 0)"
    return (f"(CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN {x} "
            f"WHEN {tie} AND {err} > 0 THEN (floor({p}) + 1) / 1000.0 "
            f"WHEN {tie} AND {err} < 0 THEN floor({p}) / 1000.0 "
            f"ELSE round_even({p}, 0) / 1000.0 END)")


ROUND_METRICS_SQL = f"""WITH {CELL_VALUES_SQL}
SELECT sample_id, cell_id, {round3_sql('total_counts')} AS total_counts, n_genes_by_counts,
       {round3_sql('pct_counts_mt')} AS pct_counts_mt, {round3_sql('complexity')} AS complexity,
       {round3_sql('pct_counts_in_top_20_genes')} AS pct_counts_in_top_20_genes, outlier
FROM metrics"""

SUMMARY_BODY_SQL = f"""
per_gene AS (
  SELECT sample_id, cell_id, gene_id, sum(raw_count) AS s, max(CASE WHEN raw_count > 0 THEN 1 END) AS pos
  FROM rows GROUP BY ALL
),
per_cell AS (
  SELECT sample_id, cell_id, sum(s) AS umis, count(pos) AS genes FROM per_gene GROUP BY ALL
),
genes AS (SELECT sample_id, count(DISTINCT gene_id) AS n_genes FROM per_gene GROUP BY ALL),
summary_raw AS (
  SELECT sample_id, CAST(count(*) AS BIGINT) AS n_cells, CAST(any_value(g.n_genes) AS BIGINT) AS n_genes,
         sum(umis) AS total_umis, avg(umis) AS mean_umis_per_cell,
         quantile_cont(umis, 0.5) AS median_umis_per_cell,
         avg(CASE WHEN genes > 0 THEN genes END) AS mean_genes_per_cell,
         quantile_cont(CASE WHEN genes > 0 THEN genes END, 0.5) AS median_genes_per_cell
  FROM per_cell JOIN genes g USING (sample_id) GROUP BY sample_id
),
summary AS (
  SELECT sample_id, n_cells, n_genes, {round3_sql('total_umis')} AS total_umis, {round3_sql('mean_umis_per_cell')} AS mean_umis_per_cell, {round3_sql('median_umis_per_cell')} AS median_umis_per_cell, {round3_sql('mean_genes_per_cell')} AS mean_genes_per_cell, {round3_sql('median_genes_per_cell')} AS median_genes_per_cell
  FROM summary_raw
)"""

SAMPLE_SUMMARY_SQL = f"""WITH rows AS (
  SELECT sample_id, {CLEAN_CELL_SQL} AS cell_id, {CLEAN_GENE_SQL} AS gene_id, raw_count
  FROM long_counts
  WHERE sample_id IS DISTINCT FROM 'SampleId' AND gene_id IS NOT NULL
    AND raw_count IS NOT NULL AND NOT isnan(raw_count)
), {SUMMARY_BODY_SQL}
SELECT * FROM summary"""

FIRST_SYMBOL_SQL = """
first_symbol AS (
  SELECT ensembl_id AS gene_id, first(gene_symbol ORDER BY row_pos) AS symbol
  FROM annotations WHERE species = 'human' AND ensembl_id IS NOT NULL GROUP BY ALL
)"""

COLLECT_RESULTS_SQL = f"""WITH {CELL_VALUES_SQL},
rows AS (
  SELECT c.sample_id, c.cell_id, c.gene_id, c.raw_count FROM counts c
  WHERE NOT EXISTS (SELECT 1 FROM metrics m WHERE m.outlier AND m.sample_id = c.sample_id
                    AND m.cell_id = c.cell_id)
), {SUMMARY_BODY_SQL}, {FIRST_SYMBOL_SQL},
labelled AS (
  SELECT sample_id, count(*) AS n FROM (SELECT DISTINCT sample_id, gene_id FROM rows) r
  JOIN first_symbol f USING (gene_id) WHERE f.symbol IS NOT NULL GROUP BY ALL
)
SELECT s.sample_id, n_cells, n_genes, total_umis, median_umis_per_cell,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_labelled_genes
FROM summary s LEFT JOIN labelled l USING (sample_id)"""

GENE_SYMBOL_LABELS_SQL = f"""WITH {FIRST_SYMBOL_SQL.strip()},
genes AS (SELECT DISTINCT gene_id FROM long_counts
          WHERE sample_id IS DISTINCT FROM 'SampleId' AND gene_id IS NOT NULL)
SELECT g.gene_id, coalesce(f.symbol, g.gene_id) AS gene_symbol
FROM genes g LEFT JOIN first_symbol f USING (gene_id)"""

READ_LONG_COUNTS_SQL = """
SELECT sample_id, cell_id, gene_id, raw_count FROM long_counts
WHERE sample_id IS DISTINCT FROM 'SampleId'"""

DROP_NONPOSITIVE_SQL = """
SELECT sample_id, cell_id, gene_id, raw_count FROM long_counts
WHERE raw_count IS NOT NULL AND NOT isnan(raw_count) AND raw_count > 0"""

CLEAN_BARCODE_SQL = f"""
SELECT cell_id, {CLEAN_CELL_SQL} AS clean_id FROM (SELECT DISTINCT cell_id FROM long_counts WHERE cell_id IS NOT NULL)"""

CLEAN_GENE_NAME_SQL = f"""
SELECT gene_id, {CLEAN_GENE_SQL} AS clean_id FROM (SELECT DISTINCT gene_id FROM long_counts WHERE gene_id IS NOT NULL)"""

DISTINCT_GENES_SQL = """
SELECT gene_id, CAST(count(DISTINCT sample_id) AS BIGINT) AS n_samples FROM long_counts
WHERE sample_id IS DISTINCT FROM 'SampleId' AND gene_id IS NOT NULL GROUP BY ALL"""

BARCODE_COLLISIONS_SQL = f"""
SELECT sample_id, clean_id, list_sort(list(cell_id)) AS raw_ids FROM (
  SELECT DISTINCT sample_id, cell_id, {CLEAN_CELL_SQL} AS clean_id FROM long_counts
  WHERE sample_id IS DISTINCT FROM 'SampleId')
GROUP BY ALL HAVING count(*) > 1"""

INDEX_MATRIX_SQL = f"""WITH {QC_COUNTS_SQL},
cells AS (SELECT sample_id, cell_id, row_number() OVER (PARTITION BY sample_id ORDER BY cell_id) - 1 AS cell_idx
          FROM (SELECT DISTINCT sample_id, cell_id FROM counts)),
genes AS (SELECT sample_id, gene_id, row_number() OVER (PARTITION BY sample_id ORDER BY gene_id) - 1 AS gene_idx
          FROM (SELECT DISTINCT sample_id, gene_id FROM counts))
SELECT sample_id, CAST(cell_idx AS BIGINT) AS cell_idx, CAST(gene_idx AS BIGINT) AS gene_idx, raw_count
FROM counts JOIN cells USING (sample_id, cell_id) JOIN genes USING (sample_id, gene_id)"""

ATTACH_SAMPLE_LABELS_SQL = f"""WITH {CELL_VALUES_SQL},
g AS (SELECT sample_id, any_value(sample_name) AS sample_name, any_value(group_id) AS group_id
      FROM sample_groups GROUP BY ALL)
SELECT m.sample_id, cell_id, total_counts, outlier, g.sample_name, g.group_id
FROM metrics m LEFT JOIN g USING (sample_id)"""

METRIC_DISTRIBUTION_SQL = f"""WITH {CELL_VALUES_SQL},
st AS (SELECT sample_id, min(total_counts) AS lo, max(total_counts) AS hi,
              quantile_cont(total_counts, 0.25) AS q1, quantile_cont(total_counts, 0.5) AS med,
              quantile_cont(total_counts, 0.75) AS q3 FROM vals GROUP BY ALL),
b AS (SELECT v.sample_id, CASE WHEN hi = lo THEN 1
             ELSE least(20, CAST(floor((total_counts - lo) / ((hi - lo) / 20.0)) AS INT) + 1) END AS bin
      FROM vals v JOIN st USING (sample_id)),
c AS (SELECT sample_id, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT sample_id, lo, hi, q1, med, q3, unnest(range(1, 21)) AS bin FROM st)
SELECT g.sample_id, CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * ((hi - lo) / 20.0) AS bin_low,
       CASE WHEN g.bin = 20 THEN hi ELSE lo + g.bin * ((hi - lo) / 20.0) END AS bin_high,
       CAST(coalesce(n, 0) AS BIGINT) AS n_cells, q1, med AS median, q3
FROM g LEFT JOIN c ON c.sample_id = g.sample_id AND c.bin = g.bin"""

FILL_ABSENT_ZEROS_SQL = f"""WITH {QC_COUNTS_SQL},
genes AS (SELECT DISTINCT symbol AS gene_id FROM markers WHERE species = 'human'),
cells AS (SELECT DISTINCT sample_id, cell_id FROM counts)
SELECT c.sample_id, c.cell_id, g.gene_id, coalesce(k.raw_count, 0) AS raw_count
FROM cells c CROSS JOIN genes g
LEFT JOIN counts k ON k.sample_id = c.sample_id AND k.cell_id = c.cell_id AND k.gene_id = g.gene_id"""

SYMBOLS_TO_IDS_SQL = f"""
WITH lookup AS (
  SELECT {CLEAN_GENE_SQL.replace("gene_id", "gene_symbol")} AS sym,
         arg_max({CLEAN_GENE_SQL.replace("gene_id", "ensembl_id")}, row_pos) AS mapped
  FROM annotations WHERE species = 'human' AND ensembl_id IS NOT NULL AND gene_symbol IS NOT NULL GROUP BY ALL),
r AS (SELECT sample_id, cell_id, {CLEAN_GENE_SQL} AS gene_id, raw_count FROM long_counts
      WHERE sample_id IS DISTINCT FROM 'SampleId' AND gene_id IS NOT NULL)
SELECT sample_id, cell_id, coalesce(mapped, gene_id) AS gene_id, raw_count, mapped IS NOT NULL AS mapped
FROM r LEFT JOIN lookup ON lookup.sym = r.gene_id"""
