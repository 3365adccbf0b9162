"""Jobs over small tables written by the tests, with results worked out by hand."""

from __future__ import annotations

import pytest

from cellspark.catalog import table_path
from cellspark.plans import checks, long_counts

SCHEMAS = {
    "manifest": "file_id string, sample_id string, group_id string, role string, path string, format string",
    "long_counts": "sample_id string, cell_id string, gene_id string, raw_count double",
    "qc_counts": "sample_id string, cell_id string, gene_id string, raw_count double",
    "dense_lines": "sample_id string, line_no long, line string",
    "mtx_lines": "sample_id string, role string, line_no long, line string",
    "csr_blocks": "sample_id string, major_start long, indptr array<long>, indices array<long>, data array<double>",
    "cell_obs": "sample_id string, cell_pos long, cell_id string, sample_label string",
    "gene_var": "sample_id string, gene_pos long, gene_id string, gene_symbol string, feature_type string",
    "layer_entries": "sample_id string, layer string, gene_pos long, cell_pos long, value double",
    "sample_groups": "group_id string, sample_id string, sample_name string",
    "annotations": "species string, ensembl_id string, gene_symbol string, row_pos long",
    "markers": "species string, symbol string",
}


def write_tables(spark, folder, **rows) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(table_path(str(folder), name))
    return str(folder)


def ensembl(prefix: str, n: int) -> str:
    return f"{prefix}{n:011d}"


@pytest.mark.parametrize(("prefix", "species", "canonical", "mito"), [
    ("ENSG", "human", "homo-sapiens", "MT-ND1"), ("ENSMUSG", "mouse", "mus-musculus", "mt-Nd1")])
def test_damaged_cell_with_ensembl_ids_is_flagged(spark, tmp_path, prefix, species, canonical, mito):
    # Made-up counts: 12 healthy cells of 30 or 31 genes and one damaged cell, most of it mitochondrial.
    rows = [("s", f"cell{c}", ensembl(prefix, g), 10.0 + (c * g) % 3) for c in range(12) for g in range(1, 31 + c % 2)]
    rows += [("s", f"cell{c}", ensembl(prefix, 99), 5.0 + c % 2) for c in range(12)]
    rows += [("s", "cell99", ensembl(prefix, 99), 50.0), ("s", "cell99", ensembl(prefix, 1), 10.0)]
    annotations = [(species, ensembl(prefix, 99), mito, 0), (species, ensembl(prefix, 99), "OTHER", 1)]
    root = write_tables(spark, tmp_path / "in", qc_counts=rows, annotations=annotations)
    result = long_counts.qc_outlier_cells(spark, root, str(tmp_path / "out"))
    flagged = result.filter("outlier").select("cell_id", "species", "total_counts", "pct_counts_mt").collect()
    assert [tuple(r) for r in flagged] == [("cell99", canonical, 60.0, pytest.approx(100 * 50 / 60))]
    assert result.count() == 13
    kept = spark.read.parquet(str(tmp_path / "out" / "raw_counts"))
    assert kept.count() == len(rows) - 2 and kept.filter("cell_id = 'cell99'").isEmpty()
    assert spark.read.parquet(str(tmp_path / "out" / "cell_metrics")).count() == 13


def test_long_count_files_are_not_missing_dense_files(spark, tmp_path):
    manifest = [(f"f-{s}", s, None, "counts", f"{s}.csv", "csv") for s in ("long", "dense", "gone", "text")]
    lines = [("dense", 0, ",AAACCCAAGAAACACT-1"), ("dense", 1, "TP53,3"), ("text", 0, ",AAACCCAAGAAACACT-1"), ("text", 1, "TP53,abc")]
    root = write_tables(spark, tmp_path / "in", manifest=manifest, dense_lines=lines, long_counts=[("long", "c", "g", 1.0)])
    found = checks.check_dense_format(spark, root, str(tmp_path / "out")).select("sample_id", "code").collect()
    assert sorted(map(tuple, found)) == [("gone", "1"), ("text", "6")]
    assert [tuple(r) for r in checks.validate_files(spark, root).collect()] == [("f-gone", "gone", "1")]
    errors = spark.read.parquet(str(tmp_path / "out" / "errors"))
    assert sorted(tuple(r) for r in errors.select("code", "n_files").collect()) == [("1", 1), ("6", 1)]


@pytest.fixture
def mixed_dataset(spark, tmp_path):
    """One long, one Matrix Market and one dense mouse sample, and a file that is missing."""
    manifest = [("f1", "long", None, "counts", "a.parquet", "parquet"), ("f5", "mouse", None, "counts", "b.csv", "csv"),
                ("f6", "gone", None, "counts", "c.csv", "csv")]
    manifest += [(f"f-{role}", "mtx", None, role, f"{role}.gz", "mtx") for role in ("matrix", "barcodes", "features")]
    mtx = [("mtx", "matrix", i, line) for i, line in enumerate(
        ["%%MatrixMarket matrix coordinate integer general", "2 1 4", "1 1 6", "1 1 6", "2 1 8", "2 1 0"])]
    mtx += [("mtx", "barcodes", 0, "ACGT-1"), ("mtx", "features", 0, "ENSG00000000001\tA"), ("mtx", "features", 1, "ENSG00000000002\tB")]
    return write_tables(
        spark, tmp_path / "in", manifest=manifest, mtx_lines=mtx,
        long_counts=[("long", "c", ensembl("ENSG", 1), x) for x in (2.0, 5.0, float("nan"))],
        dense_lines=[("mouse", 0, ",AAACCCAAGAAACACT-1"), ("mouse", 1, "Actb,3"), ("mouse", 2, "mt-Nd1,1")],
        annotations=[("human", ensembl("ENSG", 1), "A", 0), ("human", ensembl("ENSG", 7), "Actb", 1),
                     ("mouse", ensembl("ENSMUSG", 1), "Actb", 0), ("mouse", ensembl("ENSMUSG", 2), "mt-Nd1", 1)],
        markers=[("mouse", "Actb"), ("human", "ACTB")])
