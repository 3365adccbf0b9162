"""Readers on small inputs built here, including malformed and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellspark.operators import imports as im
from cellspark.sources import dense, lines


def _dense(spark, text_by_sample: dict, fmt: dict):
    rows = [(s, i, line) for s, text in text_by_sample.items() for i, line in enumerate(text)]
    lines_df = spark.createDataFrame(rows, "sample_id string, line_no long, line string")
    manifest = spark.createDataFrame([(s, f) for s, f in fmt.items()], "sample_id string, format string")
    return dense.tokenized_lines(lines_df, dense.dense_samples(manifest))


def test_dense_quotes_short_header_repeats_and_missing(spark):
    # A small made-up matrix: quoted label with a comma, a header without corner label,
    # a repeated column label, a trailing CR, missing-value spellings and an empty last line.
    text = ['A-cell,B-cell,A-cell\r', '"ADE5,7",1,NA,3\r', 'TP53,,nan,2.5', '']
    tokens = _dense(spark, {"s1": text}, {"s1": "csv"})
    got = sorted(tuple(r) for r in dense.read_dense_matrix(tokens).collect())
    assert got == sorted([
        ("s1", 0, 0, "ADE5,7", "A-cell", "1", 1.0), ("s1", 0, 1, "ADE5,7", "B-cell", "NA", None),
        ("s1", 0, 2, "ADE5,7", "A-cell.1", "3", 3.0), ("s1", 1, 0, "TP53", "A-cell", "", None),
        ("s1", 1, 1, "TP53", "B-cell", "nan", None), ("s1", 1, 2, "TP53", "A-cell.1", "2.5", 2.5)])


def test_dense_tab_delimiter_and_corner_label(spark):
    tokens = _dense(spark, {"t": ["gene\tc1\tc2", "G1\t4\t5"]}, {"t": "tsv.gz"})
    got = sorted((r.col_label, r.value) for r in dense.read_dense_matrix(tokens).collect())
    assert got == [("c1", 4.0), ("c2", 5.0)]


def test_dense_orientation_transposed(spark):
    # Cells in rows, genes in the header: the import must swap the axes.
    header = "cell," + ",".join(f"GENE{i}" for i in range(4))
    body = [f"AAACCTGAGAAACC{i:02d}-1," + ",".join(str(i + j) for j in range(4)) for i in range(3)]
    tokens = _dense(spark, {"x": [header] + body}, {"x": "csv"})
    orientation = im.decide_orientation(im.orientation_inputs(tokens)).collect()
    assert orientation[0].genes_in_rows is False


def test_rank_kept_lines_across_blocks(spark):
    text = ["a", "", "b", "c", "", "", "d", "e", "", "f"]
    df = spark.createDataFrame([("s", i, t) for i, t in enumerate(text)] + [("s", 3, "c")],
                               "sample_id string, line_no long, line string")
    ranked = lines.rank_kept_lines(df, ["sample_id"], F.col("line") != "", "pos", block_size=3)
    got = sorted((r.pos, r.line) for r in ranked.collect())
    assert got == list(enumerate(["a", "b", "c", "d", "e", "f"]))


def test_unquoted_split_equals_quote_aware_pattern(spark):
    """Lines without quotes take a plain split; it must give the pattern's fields."""
    from pyspark.sql import functions as F
    from cellspark.sources import dense
    lines = [("a,,b,", ","), (",", ","), ("x", ","), (",,", ","), ("g1,1,2.5,NA,", ","),
             (",cell1,cell2", ","), ("a\t\tb\t", "\t"), ("\t", "\t"), ("g,1\t2", "\t"), ("g\t1,2", ",")]
    df = spark.createDataFrame(lines, "line string, delimiter string")
    with_delim = F.concat(F.col("delimiter"), F.col("line"))
    pattern = F.when(F.col("delimiter") == "\t", F.regexp_extract_all(with_delim, F.lit(dense._FIELD["\t"]), 1)) \
        .otherwise(F.regexp_extract_all(with_delim, F.lit(dense._FIELD[","]), 1))
    rows = df.select("line", "delimiter", dense.split_fields(F.col("line"), F.col("delimiter")).alias("got"),
                     pattern.alias("want")).collect()
    for r in rows:
        assert list(r["got"]) == list(r["want"]) == r["line"].split(r["delimiter"])


def test_quoted_line_with_empty_first_field(spark):
    """An empty corner label before quoted labels keeps every field."""
    from pyspark.sql import functions as F
    from cellspark.sources import dense
    df = spark.createDataFrame([(',"a,b",c,""""', ",")], "line string, delimiter string")
    got = df.select(dense.split_fields(F.col("line"), F.col("delimiter"))).first()[0]
    assert list(got) == ["", "a,b", "c", '"']
