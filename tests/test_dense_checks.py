"""Checks and orientation of small made-up dense files, with results worked out by hand."""

from __future__ import annotations

import pytest

from cellspark.plans import checks, formats
from tests.test_jobs import ensembl, write_tables

CELL_A, CELL_B = "AAACCCAAGAAACACT-1", "AAACCCAAGAAACACG-1"
FILES = {
    "rows": [f",{CELL_A},{CELL_B}", f"{ensembl('ENSG', 1)},3,0", f"{ensembl('ENSG', 2)},1,2", f"{ensembl('ENSG', 3)},1,2"],
    "wide": [f",{ensembl('ENSG', 1)},{ensembl('ENSG', 2)},{ensembl('ENSG', 3)}", f"{CELL_A},1,2,3", f"{CELL_B},1,2,3"],
    "text": [f",{CELL_A},{CELL_B}", f"{ensembl('ENSG', 1)},NA,", f"{ensembl('ENSG', 2)},1,abc", f"{ensembl('ENSG', 3)},x,2"],
    "prose": [",first unnamed column,second unnamed column", "first unnamed row,1,2", "second unnamed row,1,2"],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("dense") / "in",
        manifest=[(f"f-{s}", s, None, "counts", f"{s}.csv", "csv") for s in FILES],
        dense_lines=[(s, i, line) for s, lines in FILES.items() for i, line in enumerate(lines)])


def test_values_and_labels_that_fail(spark, root):
    assert [tuple(r) for r in checks.validate_values(spark, root).collect()] == [("text", "6", 2, "abc")]
    assert [tuple(r) for r in checks.validate_labels(spark, root).collect()] == [("prose", "4")]
    errors = checks.merge_error_logs(spark, root).select("code", "n_files").collect()
    assert {tuple(r) for r in errors} == {("4", 1), ("6", 1)}


def test_orientation_and_gene_identifiers(spark, root):
    shape = {r.sample_id: (r.n_row_numeric, r.n_col_numeric, r.genes_in_columns) for r in formats.orientation_by_shape(spark, root).collect()}
    assert shape["rows"] == (2, 3, False) and shape["wide"] == (3, 2, True)
    labels = {r.sample_id: (r.n_cell_like, r.n_gene_like, r.genes_in_columns) for r in formats.orientation_by_labels(spark, root).collect()}
    assert labels["rows"] == (0, 3, False) and labels["wide"] == (2, 0, True)
    genes = formats.extract_gene_identifiers(spark, root).filter("sample_id in ('rows', 'wide')").collect()
    assert sorted((r.sample_id, r.gene_id) for r in genes) == [(s, ensembl("ENSG", i)) for s in ("rows", "wide") for i in (1, 2, 3)]
