"""The mapping report against a Python count over the same names and annotation."""

from __future__ import annotations

import pytest

from cellspark.catalog import load
from cellspark.plans import formats


def _clean(name: str) -> str:
    return "".join(ch for ch in name if ord(ch) >= 32).strip()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mapping_report_matches_python(spark, folder, request):
    root = request.getfixturevalue(folder)
    names = {}
    for r in formats.orient_matrix(spark, root).select("sample_id", "gene_id").collect():
        if r["gene_id"] is not None:
            names.setdefault(r["sample_id"], set()).add(_clean(r["gene_id"]))
    annotated = {_clean(r["gene_symbol"]) for r in load(spark, root, "annotations").collect()
                 if r["species"] == "human" and r["ensembl_id"] is not None and r["gene_symbol"] is not None}
    got = {r["sample_id"]: (r["n_mapped"], r["n_unmapped"], list(r["first_unmapped"]))
           for r in formats.mapping_report(spark, root).collect()}
    want = {}
    for sample, found in names.items():
        unmapped = sorted(n for n in found if n not in annotated)
        want[sample] = (len(found) - len(unmapped), len(unmapped), unmapped[:10])
    assert got == want
