"""Format import jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from cellspark.plans import formats as fm
from tests.conftest import assert_same, duck

CASES = [
    ("expand_sparse", fm.EXPAND_SPARSE_SQL),
    ("normalize_total", fm.NORMALIZE_TOTAL_SQL),
    ("resolve_coordinates", fm.RESOLVE_COORDINATES_SQL),
    ("demultiplex_samples", fm.DEMULTIPLEX_SAMPLES_SQL),
    ("find_sample_column", fm.FIND_SAMPLE_COLUMN_SQL),
    ("import_h5_counts", fm.IMPORT_H5_COUNTS_SQL),
    ("import_h5ad_counts", fm.IMPORT_H5AD_COUNTS_SQL),
    ("read_barcodes", fm.READ_BARCODES_SQL),
    ("read_features", fm.READ_FEATURES_SQL),
    ("read_mtx", fm.READ_MTX_SQL),
    ("tag_sample", fm.TAG_SAMPLE_SQL),
    ("dedup_axis_first", fm.DEDUP_AXIS_FIRST_SQL),
    ("bundle_mtx_files", fm.BUNDLE_MTX_FILES_SQL),
    ("import_mtx_counts", fm.IMPORT_MTX_COUNTS_SQL),
    ("dedup_sum", fm.DEDUP_SUM_SQL),
    ("choose_normalized_layer", fm.CHOOSE_NORMALIZED_LAYER_SQL),
    ("import_seurat_layers", fm.IMPORT_SEURAT_LAYERS_SQL),
    ("select_sample", fm.SELECT_SAMPLE_SQL),
    ("union_samples", fm.UNION_SAMPLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same(getattr(fm, name)(spark, root), duck(root), sql)
