"""QC metrics and outlier flags against a pandas brute force on rows built here."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cellspark.operators import counts as cnt
from cellspark.operators import qc

SCHEMA = "sample_id string, cell_id string, gene_id string, raw_count double"


def _barcode(i: int) -> str:
    return "".join("ACGT"[(i >> (2 * k)) & 3] for k in range(8))


def _rows():
    rng = np.random.default_rng(7)
    rows = []
    for sample in ("S1", "S2"):
        for c in range(25):
            cell = _barcode(c) + "-1"
            for g in range(40):
                rows.append((sample, cell, f"G{g}", float(rng.integers(1, 30))))
            rows.append((sample, cell, "MT-CO1", 1.0))
        # A damaged cell: few genes, most counts mitochondrial, huge total.
        rows += [(sample, "GATTACAA-1", "MT-CO1", 5000.0), (sample, "GATTACAA-1", "MT-ND1", 4000.0),
                 (sample, "GATTACAA-1", "G1", 1.0)]
    # Odd rows: a header line, null and NaN counts, zero and negative counts, a repeated key,
    # a barcode that merges with another after cleaning, a gene with padding.
    first, second = _barcode(0), _barcode(1)
    rows += [("SampleId", "CellId", "GeneId", None), ("S1", f"{first}-1", None, 3.0),
             ("S1", f"{first}-1", "G0", float("nan")), ("S1", f"{first}-1", "G0", 0.0),
             ("S1", f"{first}-1", "G0", -4.0), ("S1", f"{first}-1", "G0", 99.0),
             ("S1", f"{first}-2", "G5", 7.0), ("S2", f"{second}-1", " G3\t", 50.0)]
    return rows


def _brute(rows, combine="all"):
    df = pd.DataFrame(rows, columns=["sample_id", "cell_id", "gene_id", "raw_count"])
    df = df[(df.sample_id != "SampleId") & df.gene_id.notna() & df.raw_count.notna() & (df.raw_count > 0)].copy()
    df["cell_id"] = df.cell_id.str.replace(r"^([ACGTNacgtn]+)-[0-9]+$", r"\1", regex=True)
    df["gene_id"] = df.gene_id.str.strip()
    df = df.groupby(["sample_id", "cell_id", "gene_id"], as_index=False).raw_count.max()
    out = []
    for (s, c), g in df.groupby(["sample_id", "cell_id"]):
        v = np.sort(g.raw_count.to_numpy())[::-1]
        total = v.sum()
        out.append(dict(sample_id=s, cell_id=c, total_counts=total, n_genes_by_counts=len(v),
                        pct_counts_mt=100 * g[g.gene_id.str.startswith("MT-")].raw_count.sum() / total,
                        complexity=len(v) / total, pct_counts_in_top_20_genes=100 * v[:20].sum() / total))
    m = pd.DataFrame(out)
    fired = np.zeros(len(m), dtype=int)
    for col, f in qc.DEFAULT_FACTORS.items():
        med = m.groupby("sample_id")[col].transform("median")
        mad = (m[col] - med).abs().groupby(m.sample_id).transform("median")
        fired += ((m[col] > med + f * mad) | (m[col] < med - f * mad)).astype(int)
    m["outlier"] = fired == 4 if combine == "all" else fired >= 1
    return m


def _sorted(records):
    return sorted((r[0], r[1], round(r[2], 9), r[3], round(r[4], 9), round(r[5], 9), round(r[6], 9), r[7])
                  for r in records)


def test_cell_metrics_match_brute_force(spark):
    rows = _rows()
    got = qc.cell_metrics(cnt.qc_counts(spark.createDataFrame(rows, SCHEMA))).collect()
    want = _brute(rows)[list(qc.METRIC_COLUMNS)].itertuples(index=False)
    assert _sorted(got) == _sorted(want)
    flagged = {(r.sample_id, r.cell_id) for r in got if r.outlier}
    assert flagged == {("S1", "GATTACAA"), ("S2", "GATTACAA")}


def test_any_combination_and_partition_independence(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    any_1 = qc.classify_outliers(qc.cell_metric_values(cnt.qc_counts(df.repartition(1))), combine="any")
    any_7 = qc.classify_outliers(qc.cell_metric_values(cnt.qc_counts(df.repartition(7))), combine="any")
    a = sorted((r.sample_id, r.cell_id, r.outlier) for r in any_1.collect())
    b = sorted((r.sample_id, r.cell_id, r.outlier) for r in any_7.collect())
    assert a == b
    want = _brute(rows, "any")
    assert sorted(a) == sorted(zip(want.sample_id, want.cell_id, want.outlier))


def test_filter_keeps_other_samples_and_unflagged(spark):
    rows = _rows()
    counts = cnt.qc_counts(spark.createDataFrame(rows, SCHEMA))
    kept = qc.filter_outlier_cells(counts, qc.cell_metrics(counts))
    cells = {(r.sample_id, r.cell_id) for r in kept.select("sample_id", "cell_id").distinct().collect()}
    assert ("S1", "GATTACAA") not in cells and ("S2", _barcode(1)) in cells
    assert kept.count() == counts.count() - 6


def test_mad_zero_flags_every_other_value(spark):
    df = spark.createDataFrame([("S", f"c{i}", v) for i, v in enumerate([5.0, 5.0, 5.0, 6.0, 5.0])],
                               "sample_id string, cell_id string, total_counts double")
    out = {r.cell_id: (r.mad, r.is_outlier) for r in qc.mad_outliers(df, "total_counts").collect()}
    assert out["c3"] == (0.0, True) and out["c0"] == (0.0, False)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_are_shuffled_once(spark):
    counts = cnt.qc_counts(spark.createDataFrame(_rows(), SCHEMA))
    assert _plan(counts).count("Exchange hashpartitioning") == 1


def test_filter_shuffles_no_counts_for_few_flagged_cells(spark, tmp_path):
    """Metrics too large to broadcast, with one flagged cell."""
    spark.range(50_000).selectExpr("'S' as sample_id", "uuid() as cell_id", "id = 7 as outlier").write.parquet(str(tmp_path / "metrics"))
    metrics = spark.read.parquet(str(tmp_path / "metrics"))
    counts = metrics.selectExpr("sample_id", "cell_id", "'G' as gene_id", "1D as raw_count")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        kept = qc.filter_outlier_cells(counts, metrics)
        assert "Exchange hashpartitioning" not in _plan(kept) and kept.count() == 49_999
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_counts_are_shuffled_once_and_before_they_are_aggregated(spark):
    rows = spark.createDataFrame([("S1", "AC-1", "G1", 2.0), ("S1", "AC-1", "G1", 5.0), ("S1", "AC-1", "G2", 1.0), ("S2", "AC-1", "G1", 3.0)], SCHEMA)
    totals = qc.cell_totals(cnt.qc_counts(rows))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "Aggregate" not in plan.split("Exchange ")[1]
    assert sorted(map(tuple, totals.collect())) == [("S1", "AC", 6.0, 2), ("S2", "AC", 3.0, 1)]


def test_duplicate_report_shuffles_rows_before_it_counts_them(spark):
    rows = spark.createDataFrame([("S1", "a", "G1", 2.0), ("S1", "a", "G1", 5.0), ("S1", "a", "G2", 1.0)], SCHEMA)
    report = cnt.duplicate_report(rows)
    assert "Aggregate" not in report._jdf.queryExecution().executedPlan().toString().split("Exchange ")[-1]
    assert [tuple(row) for row in report.collect()] == [("S1", 3, 2, 1, 2)]
