"""One small sample per format, imported under every choice, with results worked out by hand."""

from __future__ import annotations

import pytest

from cellspark.plans.formats import import_uniform_counts, write_counts
from tests.test_jobs import write_tables

A, B = "AAACCCAAGAAACACT", "AAACCCAAGAAACACG"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    manifest = [("f1", "dense", None, "counts", "d.csv", "csv"), ("f2", "rds", None, "counts", "r.rds", "rds"), ("f3", "h5", None, "counts", "h.h5", "h5"),
                ("f4", "h5ad", None, "counts", "a.h5ad", "h5ad"), *[(f"m{r}", "mtx", None, r, f"{r}.mtx", "mtx") for r in ("matrix", "barcodes", "features")]]
    mtx = {"matrix": ["%%MatrixMarket", "1 1 3", "1 1 2", "1 1 6", "1 1 0"], "barcodes": [f"{A}-1"], "features": ["G1\tg"]}
    return write_tables(
        spark, tmp_path_factory.mktemp("in") / "tables", manifest=manifest,
        long_counts=[("long", f"{A}-1", " G1", 1.0), ("long", f"{A}-1", "G2", 3.0), ("long", f"{A}-2", "G1", 5.0), ("long", f"{A}-1", "G3", -1.0),
                     ("long", f"{A}-1", None, 9.0), ("SampleId", "CellId", "GeneId", None)],
        dense_lines=[("dense", 0, f",{A}-1,{B}-1"), ("dense", 1, "Actb,1,0"), ("dense", 2, "X2,3,4")],
        mtx_lines=[("mtx", role, i, line) for role, lines in mtx.items() for i, line in enumerate(lines)],
        csr_blocks=[("h5", 0, [0, 2], [0, 1], [1.0, 1.0]), ("h5ad", 0, [0, 2], [0, 1], [2.0, -8.0])],
        cell_obs=[("h5", 0, "c", None), ("h5ad", 0, "c", "one"), ("rds", 0, f"{A}-1", None), ("rds", 1, f"{A}-2", None)],
        gene_var=[("h5", 0, "G1", "S1", None), ("h5", 1, "G2", "S2", "Antibody Capture"), ("h5ad", 0, "G1", None, None), ("h5ad", 1, "G2", None, None), ("rds", 0, "G1", None, None)],
        layer_entries=[("rds", "counts", 0, 0, 2.0), ("rds", "counts", 0, 1, 3.0), ("rds", "data", 0, 0, 0.5), ("rds", "data", 0, 1, 0.25)],
        sample_groups=[("h5ad", "inner", "one")],
        annotations=[("human", "ENSG1", "X2", 0), ("mouse", "ENSMUSG1", "Actb", 0)])


DEFAULT = {
    ("long", A, "G1", 5.0, 10000.0), ("long", A, "G2", 3.0, 7500.0), ("dense", A, "Actb", 1.0, 2500.0), ("dense", A, "ENSG1", 3.0, 7500.0),
    ("dense", B, "ENSG1", 4.0, 10000.0), ("mtx", A, "G1", 6.0, 7500.0), ("h5", "c", "S1", 1.0, 5000.0), ("inner", "c", "G1", 2.0, 0.0),
    ("rds", A, "G1", 3.0, 10000.0)}


@pytest.mark.parametrize(("choices", "gone", "new"), [
    ({}, set(), set()),
    ({"duplicates": "sum"}, {"mtx", "rds", "long"}, {("mtx", A, "G1", 8.0, 10000.0), ("rds", A, "G1", 5.0, 20000.0), ("long", A, "G1", 6.0, 12500.0), ("long", A, "G2", 3.0, 7500.0)}),
    ({"duplicates": "keep"}, {"mtx", "rds", "long"}, {
        ("mtx", A, "G1", 2.0, 2500.0), ("mtx", A, "G1", 6.0, 7500.0), ("rds", A, "G1", 2.0, 10000.0), ("rds", A, "G1", 3.0, 10000.0),
        ("long", A, "G1", 1.0, 2500.0), ("long", A, "G1", 5.0, 10000.0), ("long", A, "G2", 3.0, 7500.0)}),
    ({"normalisation": "stored"}, {"rds"}, {("rds", A, "G1", 3.0, 0.5)}),
    ({"species": "mouse", "orientation": "genes_in_columns"}, {"dense"}, {
        ("dense", "Actb", A, 1.0, 10000.0), ("dense", "X2", A, 3.0, 10000.0 * 3 / 7), ("dense", "X2", B, 4.0, 10000.0 * 4 / 7)}),
    ({"species": "mouse"}, {"dense"}, {("dense", A, "ENSMUSG1", 1.0, 2500.0), ("dense", A, "X2", 3.0, 7500.0), ("dense", B, "X2", 4.0, 10000.0)}),
])
def test_choices(spark, root, choices, gone, new):
    got = [tuple(r) for r in import_uniform_counts(spark, root, **choices).collect()]
    want = {r for r in DEFAULT if r[0] not in gone} | new
    rounded = lambda rows: sorted((*r[:4], round(r[4], 6)) for r in rows)
    clean = lambda rows: rounded((s, c.removesuffix("-1"), g.removesuffix("-1"), *v) for s, c, g, *v in rows)
    assert clean(got) == clean(want)


def test_unknown_choices_are_refused(spark, root):
    for choice in ({"duplicates": "min"}, {"normalisation": "log"}, {"orientation": "up"}):
        with pytest.raises(ValueError, match="unknown"):
            import_uniform_counts(spark, root, **choice)


def test_rows_of_a_cell_are_stored_side_by_side(spark, tmp_path):
    rows = spark.range(600).selectExpr("'S' as sample_id", "concat('c', id % 20) as cell_id", "concat('g', id) as gene_id",
                                       "1D as raw_count", "2D as normalized_count").coalesce(1)
    write_counts(rows, "counts", str(tmp_path))
    for table in ("raw_counts", "normalized_counts"):
        cells = [r.cell_id for r in spark.read.parquet(str(tmp_path / table)).collect()]
        assert sum(a != b for a, b in zip(cells, cells[1:])) == 19
