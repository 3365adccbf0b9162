"""Files that reach a kept index late, with an old modification time."""

from __future__ import annotations

import os

from cellspark.llm.exact_dedup import exact_duplicates


def test_old_files_that_arrive_late_are_indexed(spark, tmp_path):
    folder, index = str(tmp_path / "documents"), str(tmp_path / "index")
    add = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(folder)
    add([(1, "a b"), (2, "c")])
    exact_duplicates(spark, folder, index)
    before = set(os.listdir(folder))
    add([(3, "ab"), (4, "new")])
    for name in set(os.listdir(folder)) - before:
        os.utime(os.path.join(folder, name), (1_500_000_000, 1_500_000_000))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(spark, folder, index).collect()}
    assert got == {1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 1)}
