"""Values of a small made-up dense matrix and their labels."""

from cellspark.sources import dense


def test_labels_are_joined_to_lines_not_to_values(spark):
    lines = spark.createDataFrame([("s", 0, "gene,c1,c1"), ("s", 1, "A,1,2"), ("s", 2, "B,3,x")], "sample_id string, line_no long, line string")
    samples = spark.createDataFrame([("s", ",")], "sample_id string, delimiter string")
    matrix = dense.read_dense_matrix(dense.tokenized_lines(lines, samples))
    rows = matrix.orderBy("row_pos", "col_pos").select("row_label", "col_label", "value").collect()
    assert [tuple(r) for r in rows] == [("A", "c1", 1.0), ("A", "c1.1", 2.0), ("B", "c1", 3.0), ("B", "c1.1", None)]
    plan = matrix._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("posexplode(") < plan.index("Join")
