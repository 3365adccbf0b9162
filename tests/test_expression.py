"""Jobs after import: gene ranking, pseudobulk tables, matrix export and import by sample name."""

import gzip

import numpy as np
import pytest
from cellspark.plans import formats
from tests.test_jobs import write_tables

COUNTS = "sample_id string, cell_id string, gene_id string, raw_count double"


def test_sample_is_found_by_name_in_each_file(spark, tmp_path, caplog):
    files = [("f1", "one", None, "counts", "1.h5ad", "h5ad"), ("f2", "two", None, "counts", "2.h5ad", "h5ad"), ("f3", "none", None, "counts", "3.h5ad", "h5ad")]
    obs = [("one", 0, "ACGT-1", "lane2"), ("one", 1, "lane2", "other"), ("two", 0, "lane2", None), ("two", 1, "x", "lane2 "), ("none", 0, "y", None)]
    blocks = [(s, 0, [0, 2, 3], [0, 1, 0], [1.0, 3.0, 5.0]) for s in ("one", "two")] + [("none", 0, [0, 1], [0], [1.0])]
    genes = [(s, g, f"g{g}", None, None) for s in ("one", "two", "none") for g in range(2)]
    root = write_tables(spark, tmp_path / "in", manifest=files, cell_obs=obs, csr_blocks=blocks, gene_var=genes)
    assert sorted(map(tuple, formats.import_named_sample(spark, root).collect())) == [
        ("one", "sample_label", "ACGT", "g0", 1.0, 2500.0), ("one", "sample_label", "ACGT", "g1", 3.0, 7500.0),
        ("two", "cell_id", "lane2", "g0", 1.0, 2500.0), ("two", "cell_id", "lane2", "g1", 3.0, 7500.0)]
    assert [r.message for r in caplog.records if r.levelname == "WARNING"] == ["none: no metadata column holds sample 'lane2'"]
    with pytest.raises(ValueError, match="lane9"):
        formats.import_named_sample(spark, root, "lane9")
