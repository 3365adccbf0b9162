"""Long-count jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from cellspark.plans import long_counts as lc
from tests.conftest import assert_same, duck

CASES = [
    ("dedup_max", lc.DEDUP_MAX_SQL),
    ("duplicate_report", lc.DUPLICATE_REPORT_SQL),
    ("cell_totals", lc.CELL_TOTALS_SQL),
    ("mito_percent", lc.MITO_PERCENT_SQL),
    ("cell_complexity", lc.CELL_COMPLEXITY_SQL),
    ("top_genes_percent", lc.TOP_GENES_PERCENT_SQL),
    ("cell_qc_metrics", lc.CELL_QC_METRICS_SQL),
    ("classify_outliers_any", lc.CLASSIFY_OUTLIERS_ANY_SQL),
    ("mad_outliers", lc.MAD_OUTLIERS_SQL),
    ("filter_report", lc.FILTER_REPORT_SQL),
    ("remove_outlier_cells", lc.REMOVE_OUTLIER_CELLS_SQL),
    ("round_metrics", lc.ROUND_METRICS_SQL),
    ("sample_summary", lc.SAMPLE_SUMMARY_SQL),
    ("collect_results", lc.COLLECT_RESULTS_SQL),
    ("gene_symbol_labels", lc.GENE_SYMBOL_LABELS_SQL),
    ("read_long_counts", lc.READ_LONG_COUNTS_SQL),
    ("drop_nonpositive", lc.DROP_NONPOSITIVE_SQL),
    ("clean_barcode_table", lc.CLEAN_BARCODE_SQL),
    ("clean_gene_name_table", lc.CLEAN_GENE_NAME_SQL),
    ("distinct_genes", lc.DISTINCT_GENES_SQL),
    ("barcode_collisions", lc.BARCODE_COLLISIONS_SQL),
    ("index_matrix", lc.INDEX_MATRIX_SQL),
    ("attach_sample_labels", lc.ATTACH_SAMPLE_LABELS_SQL),
    ("metric_distribution", lc.METRIC_DISTRIBUTION_SQL),
    ("fill_absent_zeros", lc.FILL_ABSENT_ZEROS_SQL),
    ("symbols_to_ids", lc.SYMBOLS_TO_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same(getattr(lc, name)(spark, root), duck(root), sql)
