"""CSV tables come back as they were written, and stored tables can be removed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellspark import session
from cellspark.sources import writers


def test_csv_round_trip_of_odd_texts(spark, tmp_path):
    texts = ["plain", " outer spaces ", 'a "quoted" one', "back\\slash", 'end\\', "two\nlines", "comma, tab\t", "", None, "\\N", "\\\\N", "\\"]
    rows = [(i, text, float(i)) for i, text in enumerate(texts)]
    schema = "n int, cell_id string, value double"
    path = writers.write_table_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"), rows_per_file=4)
    assert sorted(map(tuple, writers.read_table_csv(spark, path, schema).collect())) == rows


def test_published_tables_keep_their_types(spark, tmp_path):
    rows = [("007", "c", 1.5), ("8", "d", 2.0)]
    path = writers.publish_table(spark.createDataFrame(rows, "sample_id string, cell_id string, raw_count double"),
                                 str(tmp_path / "counts"), ["raw_count"], "human", False)
    back = writers.read_published(spark, path)
    assert sorted(map(tuple, back.select("sample_id", "cell_id", "raw_count").collect())) == rows
    assert back.schema["raw_count"].metadata == {"species": "human", "normalized": False}


def test_stored_tables_are_removed(spark):
    kept, dropped = (session.stage_table(spark.range(5), "numbers").inputFiles()[0] for _ in range(2))
    spared = [path for path in session.staged_paths(spark) if os.path.basename(path) in kept]
    session.remove_staged(spark, keep=[*spared, *session.staged_paths(spark)[:-2]])
    local = lambda file: file.removeprefix("file://")
    assert os.path.exists(local(kept)) and not os.path.exists(local(dropped))


def test_a_cluster_needs_a_shared_folder():
    class Context:
        applicationId, master = "made-up", "spark://host:7077"

    class Session:
        sparkContext, conf = Context, {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(Session)


def test_table_with_a_row_per_sample_is_written_by_many_tasks(spark, tmp_path):
    samples = spark.range(64).select(F.concat(F.lit("s"), "id").alias("sample_id"), F.lit(1.0).alias("total_umis"))
    path = writers.publish_table(samples, str(tmp_path / "summary"), ["total_umis"], "human", False)
    # Part files are numbered by the task that wrote them.
    tasks = {file.name.split("-")[1] for file in (tmp_path / "summary").glob("sample_id=*/part-*.parquet")}
    assert len(tasks) > 1
    assert writers.read_published(spark, path).count() == 64
