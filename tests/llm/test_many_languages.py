"""Language identification with more labels than usual, on invented languages."""

from __future__ import annotations

import random

from cellspark.llm import language_id


def test_every_label_is_learned(spark):
    rng = random.Random(8)
    parts = [["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3)) for _ in range(6)] for _ in range(120)]
    rows = [(8 * k + i, " ".join(rng.choice(parts[k]) + rng.choice(parts[k]) for _ in range(40)), f"l{k:03}") for k in range(120) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.predict(docs, language_id.train(docs)).collect()
    assert len(got) == len(rows) and all(r.lang == r.lang_pred for r in got)
