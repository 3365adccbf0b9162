"""Thinning, batch effects, repeated samples and deliveries against plain Python on small made-up counts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellspark.operators import depth
from cellspark.operators.batches import batch_effects
from cellspark.operators.repeats import shared_cells
from cellspark.plans.comparison import deliver_long_counts
from cellspark.sources.deliveries import apply_delivery, read_current

COUNTS = "sample_id string, cell_id string, gene_id string, raw_count double"


def test_cells_are_thinned_to_the_median(spark):
    rng = random.Random(1)
    rows = [("ab"[c % 2], f"c{c}", f"g{g}", rng.randint(1, 40) * (c + 1) + 0.5 * (g % 2)) for c in range(21) for g in range(30)]
    rows.append(("a", "small", "g0", 0.5))
    totals: dict[tuple, int] = {}
    for s, c, _, x in rows:
        totals[s, c] = totals.get((s, c), 0) + int(x)
    target = int(np.median(list(totals.values())))
    table = spark.createDataFrame(rows, COUNTS)
    got = {tuple(r)[:4]: r.thinned_count for r in depth.equalise_depth(table).collect()}
    assert set(got) == set(rows) and all(0 <= n <= x for (*_, x), n in got.items())
    for cell, total in totals.items():
        assert sum(n for key, n in got.items() if key[:2] == cell) == min(total, target)
    # g0 to g9 of all thinned cells, against the expected number with its spread.
    deep = [r for r in rows if totals[r[:2]] > target]
    share = lambda r: target / totals[r[:2]]
    chosen = [r for r in deep if int(r[2][1:]) < 10]
    spread = sum(int(r[3]) * share(r) * (1 - share(r)) for r in chosen) ** 0.5
    assert abs(sum(got[r] for r in chosen) - sum(int(r[3]) * share(r) for r in chosen)) < 5 * spread
    shuffled = depth.equalise_depth(table.orderBy(F.rand(3)).repartition(5)).collect()
    assert {tuple(r)[:4]: r.thinned_count for r in shuffled} == got
    assert {tuple(r)[:4]: r.thinned_count for r in depth.equalise_depth(table, seed=8).collect()} != got
    assert depth.equalise_depth(table.limit(0)).count() == 0


def test_molecules_of_very_deep_cells():
    molecules = np.array([10 ** 9, 3 * 10 ** 9, 5])
    drawn = depth.draw_molecules(molecules, 40_000, np.random.default_rng(1))
    assert drawn.sum() == 40_000 and abs(drawn[0] - 10_000) < 500 and drawn[2] <= 5


def test_batch_effects_equal_all_pairs_of_cells(spark):
    rng = random.Random(2)
    cells = [("f", c, ["x", "y", "z", None][c % 4]) for c in range(23)] + [("one", 0, "x"), ("one", 1, "x")]
    entries = [("f", c, g, float(rng.choice([0, 1, 1, 2, 3]))) for c in range(22) for g in range(6) if rng.random() < 0.7]
    entries += [("f", 1, 2, 4.0), ("f", 1, 2, float("nan")), ("f", 99, 1, 5.0), ("f", 1, 99, 5.0), ("f", 4, 0, None), ("one", 0, 1, 1.0)]
    genes = [(f, g, f"gene{g}") for f in ("f", "one") for g in range(7)]
    got = batch_effects(spark.createDataFrame(entries, "sample_id string, cell_pos long, gene_pos long, raw_count double"),
                        spark.createDataFrame(cells, "sample_id string, cell_pos long, batch string"),
                        spark.createDataFrame(genes, "sample_id string, gene_pos long, gene_id string")).collect()
    values = np.zeros((23, 7))
    for f, c, g, x in entries:
        if f == "f" and c < 23 and g < 7 and x is not None and x > 0:
            values[c, g] += x
    totals = values.sum(axis=1, keepdims=True)
    values = np.divide(values, totals, out=np.zeros_like(values), where=totals > 0) * 10_000
    want = {}
    for batch in "xyz":
        inside = np.array([b == batch for f, _, b in cells if f == "f"])
        for g in np.flatnonzero(values.sum(axis=0)):
            a, b = values[inside, g], values[~inside, g]
            more = a[:, None] - b[None, :]
            want[batch, int(g)] = (a.mean(), b.mean(), (more > 1e-6).mean() + (abs(more) <= 1e-6).mean() / 2)
    assert {r.sample_id for r in got} == {"f"} and len(got) == len(want)
    for r in got:
        assert (r.mean_in, r.mean_out, r.auc) == pytest.approx(want[r.batch, r.gene_pos]) and r.gene_id == f"gene{r.gene_pos}"


def test_samples_with_the_same_cells(spark):
    cell = lambda sample, name, *genes: [(sample, name, g, x) for g, x in genes]
    one, two = [("g1", 1.0), ("g2", 2.0)], [("g1", 2.0), ("g2", 1.0)]
    rows = [*cell("a", "c1", *one), *cell("a", "c2", *two), *cell("a", "c3", *one),
            *cell("b", "c1", *one[::-1]), *cell("b", "c2", *one),
            *cell("c", "c1", *one), *cell("c", "c2", *two), *cell("c", "C3", *one), *cell("c", "c4", *one),
            *cell("d", "c1", one[0])]
    got = shared_cells(spark.createDataFrame(rows, COUNTS)).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 3, 2, 1, 0.5), ("a", "c", 3, 4, 2, 2 / 3), ("b", "c", 2, 4, 1, 0.5)]


def test_deliveries_replace_add_and_withdraw_samples(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = lambda **samples: spark.createDataFrame([(s, f"c{i}", "g", x) for s, xs in samples.items() for i, x in enumerate(xs)], COUNTS)
    changes = lambda **samples: spark.createDataFrame(list(samples.items()), "sample_id string, withdrawn boolean")
    held = lambda table: sorted((r.sample_id, r[2 if table == "cell_metrics" else 3]) for r in read_current(spark, store, table)[0].collect())
    deliver_long_counts(store, rows(old=[1.0], again=[1.0, 2.0], gone=[3.0], emptied=[4.0]),
                        changes(old=False, again=False, gone=False, emptied=False))
    before = read_current(spark, store, "raw_counts")[0]
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    for _ in range(2):  # the second time changes nothing
        deliver_long_counts(store, rows(again=[5.0], new=[6.0], unnamed=[7.0]), changes(again=False, new=False, gone=True, emptied=False))
        for table in ("raw_counts", "cell_metrics"):
            assert held(table) == [("again", 5.0), ("new", 6.0), ("old", 1.0)]
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    assert before.count() == 5  # a reader that started earlier still sees the earlier state


def test_a_delivery_that_stops_early_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    good = spark.createDataFrame([("s", "c", "g", 1.0)], COUNTS)
    changes = spark.createDataFrame([("s", False)], "sample_id string, withdrawn boolean")
    apply_delivery(store, {"raw_counts": good, "cell_metrics": good}, changes)
    broken = good.withColumn("raw_count", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        apply_delivery(store, {"raw_counts": good.withColumn("raw_count", F.lit(2.0)), "cell_metrics": broken}, changes)
    assert [[r.raw_count for r in t.collect()] for t in read_current(spark, store, "raw_counts", "cell_metrics")] == [[1.0], [1.0]]
