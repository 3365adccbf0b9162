"""Boilerplate of sites of every size, against plain Python over made-up pages."""

from __future__ import annotations

import random
from collections import Counter

from cellspark.llm.line_dedup import drop_boilerplate


def test_sites_of_1_to_100_pages(spark):
    rng = random.Random(6)
    rows = []
    for pages in (1, 2, 3, 5, 9, 10, 11, 19, 20, 21, 40, 100):
        for i in range(pages):
            lines = [f"own {i}", *(f" shared {k} " for k in range(1, 60) if rng.random() < 1 / k), "", "menu"]
            rows.append((len(rows), "\n".join(lines), f"site {pages}"))
    rows += [rows[5], rows[5], (None, "menu\nx", None), (900, "menu\ny", None), (901, None, None), (902, "", "site 1")]
    want = []
    for doc_id, text, site in rows:
        pages = {t for _, t, s in rows if s == site and t is not None}
        on = Counter(line for page in pages for line in {x.strip(" ") for x in page.split("\n")})
        drop = {line for line, n in on.items() if line and n > 1 and n > 0.1 * len(pages)}
        want.append((doc_id, None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in drop)))
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(want, key=str)
