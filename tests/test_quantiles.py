"""Exact percentiles and MADs against numpy on rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from cellspark.operators import qc
from cellspark.operators.quantiles import exact_percentiles

SCHEMA = "sample_id string, cell_id string, a double, b double"


def _rows():
    rng = np.random.default_rng(11)
    rows = []
    # A large group with many ties (a third of its values are zero), an even-sized
    # group, a one-row group, a group whose "b" is always null and a group of equal values.
    for i in range(301):
        rows.append(("big", f"c{i}", float(rng.integers(0, 40)) if i % 3 else 0.0,
                     float(rng.normal(5.0, 2.0)) if i % 7 else None))
    for i in range(10):
        rows.append(("even", f"c{i}", float(i * i), float(10 - i)))
    rows.append(("one", "c0", 3.5, -1.25))
    for i in range(4):
        rows.append(("nulls", f"c{i}", float(i), None))
    for i in range(50):
        rows.append(("same", f"c{i}", 2.0, 2.0))
    return rows


def _numpy_percentile(values, f):
    kept = [v for v in values if v is not None]
    return None if not kept else float(np.percentile(np.array(kept), f * 100.0, method="linear"))


def test_percentiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    fractions = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["sample_id"]: r for r in exact_percentiles(
        df, ["sample_id"], ["a", "b"], fractions).collect()}
    assert set(got) == {"big", "even", "one", "nulls", "same"}
    for sample in got:
        for col, idx in (("a", 2), ("b", 3)):
            values = [r[idx] for r in rows if r[0] == sample]
            for j, f in enumerate(fractions):
                want = _numpy_percentile(values, f)
                value = got[sample][f"_p{j}_{col}"]
                if want is None:
                    assert value is None, (sample, col, f)
                else:
                    assert value == pytest.approx(want, rel=1e-12, abs=1e-12), (sample, col, f)


def test_median_and_mad_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).fillna(0.0, ["b"])
    got = {r["sample_id"]: r for r in qc.median_and_mad(df, ["a", "b"]).collect()}
    for sample in got:
        for col, idx in (("a", 2), ("b", 3)):
            values = np.array([r[idx] if r[idx] is not None else 0.0 for r in rows if r[0] == sample])
            med = float(np.median(values))
            mad = float(np.median(np.abs(values - med)))
            assert got[sample][f"_med_{col}"] == pytest.approx(med, abs=1e-12)
            assert got[sample][f"_mad_{col}"] == pytest.approx(mad, abs=1e-12)


def test_sorted_path_over_many_partitions(spark):
    """With coalescing off, every group spans several sorted partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        test_percentiles_match_numpy(spark)
        test_median_and_mad_match_numpy(spark)
    finally:
        spark.conf.set(key, before)


def test_positions_in_groups_match_sorting(spark):
    """Positions over many partitions equal a plain per-group sort, nulls first."""
    from cellspark.operators.quantiles import positions_in_groups
    rows = [("big", f"c{i:04d}") for i in range(0, 900, 3)] + [("big", None), ("small", "x"), ("small", "a")]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.createDataFrame(rows, "sample_id string, label string")
        got = {(r[0], r[1]): r[2] for r in positions_in_groups(df, ["sample_id"], "label", "idx").collect()}
    finally:
        spark.conf.set(key, before)
    want = {}
    for sample in ("big", "small"):
        labels = sorted((lab for s, lab in rows if s == sample), key=lambda v: (v is not None, v or ""))
        want.update({(sample, lab): i for i, lab in enumerate(labels)})
    assert got == want
