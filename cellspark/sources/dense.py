"""Dense CSV/TSV count matrices, scanned as text lines.

Input is ``dense_lines(sample_id, line_no, line)`` - a positioned text scan of
each file - and the delimiter of each sample.  Lines are split with a
quote-aware pattern and exploded into one row per field, so a line with tens
of thousands of fields never becomes tens of thousands of Spark columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions.labels import token_value
from cellspark.session import stage_table
from cellspark.sources.lines import rank_kept_lines, strip_cr

DENSE_FORMATS = ("csv", "csv.gz", "tsv", "tsv.gz")

# One field per match: a double-quoted field (with "" as an escaped quote) or
# an unquoted run without the delimiter, each preceded by a delimiter.  The
# line is matched with one delimiter put in front, so every match consumes at
# least that delimiter (an empty first field cannot swallow the next one).
_FIELD = {",": r',("(?:[^"]|"")*"|[^,]*)', "\t": '\\t("(?:[^"]|"")*"|[^\\t]*)'}


def dense_samples(manifest: DataFrame) -> DataFrame:
    """``(sample_id, delimiter)`` of manifest files in a dense text format."""
    files = manifest.filter(F.col("format").isin(*DENSE_FORMATS))
    return files.groupBy("sample_id").agg(
        F.when(F.min("format").startswith("tsv"), F.lit("\t")).otherwise(F.lit(",")).alias("delimiter"))


def split_fields(line, delimiter) -> F.Column:
    """Quote-aware split; quotes around a field are removed and ``""`` becomes ``"``.

    A line without any quote character is split on the delimiter directly
    (empty fields kept, trailing ones too), which gives the same fields as the
    quote-aware pattern at a fraction of its cost on wide lines.
    """
    raw = F.when(delimiter == "\t", F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD["\t"]), 1)) \
        .otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD[","]), 1))
    quoted = F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))
    plain = F.when(delimiter == "\t", F.split(line, "\t", -1)).otherwise(F.split(line, ",", -1))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def tokenized_lines(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Non-empty lines of dense samples with their fields.

    Returns ``(sample_id, line_no, is_header, row_pos, n_fields, row_label,
    first_value, fields)``; ``row_pos`` numbers data lines from 0 and is null
    for the header (line 0).  The result is stored once (Parquet below the
    checkpoint folder): the widths, header labels, row labels, orientation and
    values all read it, and splitting wide lines is the costly step.  Headers
    are stored apart from data lines, and a line's first two fields in columns
    of their own, so reports on labels don't read the values.
    """
    text = lines.join(samples, "sample_id").select(
        "sample_id", "line_no", "delimiter", strip_cr(F.col("line")).alias("line"))
    kept = text.filter(F.col("line") != "")
    header = kept.filter(F.col("line_no") == 0).withColumn("row_pos", F.lit(None).cast("long"))
    data = rank_kept_lines(kept.filter(F.col("line_no") > 0), ["sample_id"], F.lit(True), "row_pos",
                           wide=True)
    stored = []
    for part, is_header in ((header, True), (data, False)):
        fields = part.select("sample_id", "line_no", "row_pos", split_fields(F.col("line"), F.col("delimiter")).alias("fields"))
        stored.append(stage_table(fields.select(
            "sample_id", "line_no", "row_pos", F.size("fields").alias("n_fields"), F.get("fields", F.lit(0)).alias("row_label"),
            F.get("fields", F.lit(1)).alias("first_value"), "fields"), "dense-tokens").withColumn("is_header", F.lit(is_header)))
    return stored[0].unionByName(stored[1])


def delimiters_by_content(lines: DataFrame) -> DataFrame:
    """``(sample_id, delimiter)`` of text files of unknown kind: comma or tab, whichever splits the header into more fields."""
    header = lines.filter(F.col("line_no") == 0).select("sample_id", strip_cr(F.col("line")).alias("line"))
    return header.select("sample_id", delimiter_of(F.col("line")).alias("delimiter"))


def delimiter_of(header: F.Column) -> F.Column:
    """Tab if it splits a header line into more fields than a comma does, else comma."""
    by_tab, by_comma = (F.size(split_fields(header, F.lit(c))) for c in ("\t", ","))
    return F.when(by_tab > by_comma, F.lit("\t")).otherwise(F.lit(","))


def header_labels(tokens: DataFrame) -> DataFrame:
    """``(sample_id, col_pos, raw_label, col_label)`` of the value columns.

    A header one field shorter than the widest data line has no corner label.
    Repeated labels become ``X``, ``X.1``, ``X.2`` in column order.
    """
    width = tokens.filter(~F.col("is_header")).groupBy("sample_id").agg(
        F.max("n_fields").alias("_width"))
    header = tokens.filter(F.col("is_header")).join(width, "sample_id", "left")
    shift = F.when(F.col("n_fields") == F.col("_width") - 1, F.lit(0)).otherwise(F.lit(1))
    labels = header.select("sample_id", shift.alias("_shift"),
                           F.posexplode("fields").alias("_pos", "raw_label")).filter(
        F.col("_pos") >= F.col("_shift")).select(
        "sample_id", (F.col("_pos") - F.col("_shift")).cast("long").alias("col_pos"), "raw_label")
    seen = Window.partitionBy("sample_id", "raw_label").orderBy("col_pos")
    k = F.row_number().over(seen) - 1
    return labels.withColumn("col_label", F.when(k == 0, F.col("raw_label")).otherwise(
        F.concat(F.col("raw_label"), F.lit("."), k.cast("string"))))


def header_fields(tokens: DataFrame) -> DataFrame:
    """All header fields, the corner included: ``(sample_id, pos, label)``."""
    return tokens.filter(F.col("is_header")).select(
        "sample_id", F.posexplode("fields").alias("pos", "label"))


def row_labels(tokens: DataFrame) -> DataFrame:
    """``(sample_id, row_pos, row_label)``: first field of every data line."""
    return tokens.filter(~F.col("is_header")).select(
        "sample_id", "row_pos", "row_label")


def value_tokens(tokens: DataFrame) -> DataFrame:
    """``(sample_id, row_pos, col_pos, row_label, token)`` for every value field."""
    data = tokens.filter(~F.col("is_header"))
    return data.select("sample_id", "row_pos", "row_label",
                       F.posexplode(F.slice("fields", 2, 1 << 30)).alias("col_pos", "token")
                       ).withColumn("col_pos", F.col("col_pos").cast("long"))


def read_dense_matrix(tokens: DataFrame) -> DataFrame:
    """Positioned entries with raw labels, in the file's own row/column layout.

    Column labels are joined to whole lines, as one array per sample, so that
    the values, far more than the lines, are never shuffled.
    """
    # A column has several labels if the header line is repeated.
    columns = header_labels(tokens).groupBy("sample_id", "col_pos").agg(F.collect_list("col_label").alias("labels"))
    labels = columns.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct("col_pos", "labels"))).alias("_columns"))
    values = tokens.filter(~F.col("is_header")).join(labels, "sample_id", "left").select(
        "sample_id", "row_pos", "row_label", "_columns", F.posexplode(F.slice("fields", 2, 1 << 30)).alias("col_pos", "token"))
    return values.select(
        "sample_id", "row_pos", F.col("col_pos").cast("long").alias("col_pos"), "row_label",
        F.explode_outer(F.get("_columns", F.col("col_pos"))["labels"]).alias("col_label"), "token").select(
        "*", token_value(F.col("token")).alias("value"))
