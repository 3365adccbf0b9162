"""Profiling and check jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from cellspark.plans import checks as ck
from cellspark.plans import profile as pr
from tests.conftest import assert_same, duck

CASES = [
    (pr, "identifier_kind", pr.IDENTIFIER_KIND_SQL),
    (pr, "infer_gene_format", pr.INFER_GENE_FORMAT_SQL),
    (pr, "score_ensembl", pr.SCORE_ENSEMBL_SQL),
    (pr, "score_entrez", pr.SCORE_ENTREZ_SQL),
    (pr, "score_symbol_patterns", pr.SCORE_SYMBOL_PATTERNS_SQL),
    (pr, "score_symbol_markers", pr.SCORE_SYMBOL_MARKERS_SQL),
    (pr, "species_attributes", pr.SPECIES_ATTRIBUTES_SQL),
    (pr, "sample_identifiers", pr.SAMPLE_IDENTIFIERS_SQL),
    (pr, "matrix_shape", pr.MATRIX_SHAPE_SQL),
    (pr, "infer_seurat_species", pr.INFER_SEURAT_SPECIES_SQL),
    (pr, "read_annotations", pr.READ_ANNOTATIONS_SQL),
    (ck, "classify_inputs", ck.CLASSIFY_INPUTS_SQL),
    (ck, "check_seurat_layers", ck.CHECK_SEURAT_LAYERS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, module, name, sql):
    root = request.getfixturevalue(folder)
    assert_same(getattr(module, name)(spark, root), duck(root), sql)
