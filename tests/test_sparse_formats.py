"""Sparse blocks, layers and Matrix Market entries: results and number of scans on hand-made rows."""

from __future__ import annotations

from cellspark.operators import imports as im
from cellspark.operators.normalize import choose_normalized_layer
from tests.test_jobs import SCHEMAS, write_tables


def test_annotated_matrix_is_scanned_once(spark, tmp_path):
    root = write_tables(
        spark, tmp_path / "in", manifest=[("f", "g", "g", "counts", "g.h5ad", "h5ad")],
        csr_blocks=[("g", 0, [0, 2, 3], [0, 1, 1], [1.0, 3.0, 5.0])], cell_obs=[("g", 0, "ACGT-1", "a"), ("g", 1, "CCGT-1", "x")],
        gene_var=[("g", 0, "G1", None, None), ("g", 1, " G2", None, None)], sample_groups=[("g", "s1", "a")])
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    counts = im.import_h5ad(*map(table, ("manifest", "csr_blocks", "cell_obs", "gene_var", "sample_groups")))
    assert sorted(map(tuple, counts.collect())) == [("s1", "ACGT", "G1", 1.0, 2500.0), ("s1", "ACGT", "G2", 3.0, 7500.0)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "indptr" in line for line in plan.splitlines()) == 1


def test_stored_layer_is_used_where_it_differs(spark):
    rows = [("a", "counts", 0, 0, 1.0), ("a", "counts", 1, 0, 3.0), ("a", "data", 0, 0, 0.5),
            ("b", "counts", 0, 0, 1.0), ("b", "counts", 1, 0, 3.0), ("b", "data", 0, 0, 1.0), ("b", "data", 1, 0, 3.0), ("c", "counts", 0, 5, 2.0)]
    chosen = choose_normalized_layer(spark.createDataFrame(rows, SCHEMAS["layer_entries"]))
    assert sorted((r.sample_id, r.gene_pos, r.normalized_count, r.use_stored) for r in chosen.collect()) == [
        ("a", 0, 0.5, True), ("a", 1, 0.0, True), ("b", 0, 2500.0, False), ("b", 1, 7500.0, False), ("c", 0, 10000.0, False)]
