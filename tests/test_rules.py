"""Hand-built cases for the column rules, checked against plain Python."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal
from pyspark.sql import functions as F

from cellspark.functions.labels import (
    clean_barcode, clean_gene_name, identifier_kind, is_count_token, label_kind, token_value,
)


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_barcode(spark):
    cases = {"ACGT-1": "ACGT", "acgt-12": "acgt", "ACGT-1-2": "ACGT-1-2", "cell-1": "cell-1",
             "ACGT-": "ACGT-", "S1_ACGT-1": "S1_ACGT-1", "-1": "-1", "NNNN-7": "NNNN",
             "ACGT-1\n": "ACGT-1\n", "AC GT-1": "AC GT-1"}
    assert _apply(spark, list(cases), clean_barcode) == list(cases.values())


def test_clean_gene_name(spark):
    # Labels wrapped in control characters and Unicode spaces, made up for the test.
    cases = {" TP\t53\r\n": "TP53", " GAPDH　": "GAPDH", "A B": "A B", "\x00X\x1f": "X",
             "  ": "", "ok": "ok"}
    assert _apply(spark, list(cases), clean_gene_name) == list(cases.values())


def test_identifier_kind(spark):
    cases = {"ENSG00000000001": "ensembl", "ENSG00000000001.5": "symbol", "ENSMUSG00000000001": "ensembl",
             "FBgn0000001": "ensembl", "WBGene00000001": "ensembl", "AT1G01010": "ensembl",
             "YAL001C": "ensembl", "7157": "entrez", "TP53": "symbol", "ensg00000000001": "symbol",
             "ENSG00000000001\n": "symbol"}
    assert _apply(spark, list(cases), identifier_kind) == list(cases.values())


def test_label_kind(spark):
    cases = {"AAACCTGAGAAACCAT-1": "cell", "cell123": "cell", "Cell123": "gene", "TP53": "gene",
             "12345": "neither", "1.2-3": "neither", "AAACCTGAGAAACCATG": "neither", "": "gene"}
    assert _apply(spark, list(cases), label_kind) == list(cases.values())


def test_is_count_token_and_value(spark):
    cases = {"1": True, " 2.5 ": True, "-3e4": True, ".5": True, "NaN": True, "-inf": True,
             "Infinity": True, "NA": True, "n/a": True, "": True, "nan": True, "abc": False, "1d": False,
             "1f": False, "0x1p3": False, "N/a": False, "1,5": False}
    assert _apply(spark, list(cases), is_count_token) == list(cases.values())
    values = _apply(spark, ["1", "NA", "nan", "abc", " 4 ", "1d"], token_value)
    assert values == [1.0, None, None, None, 4.0, None]


def _exact_round(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN))


def test_plain_number_fast_path_agrees_with_full_rules(spark):
    """Tokens of digits and points give the same value and verdict as the patterns."""
    from pyspark.sql import functions as F
    from cellspark.functions import labels
    tokens = ["12", "1.5", "1.", ".5", ".", "..", "1.2.3", "007", "", "0", "00.00", "1e3", " 2 ", "NA", "abc",
              "nan", "-1", "+2.5", None]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    t = labels.strip_unicode_space(F.col("token"))
    full_ok = t.rlike(labels.NUMBER_PATTERN) | t.rlike(labels.SPECIAL_FLOAT_PATTERN) | t.isin(*labels.MISSING_TOKENS)
    full_v = F.when(t.rlike(labels.NUMBER_PATTERN) | t.rlike(labels.SPECIAL_FLOAT_PATTERN), t.try_cast("double"))
    full_v = F.when(~F.isnan(full_v), full_v)
    rows = df.select("token", labels.is_count_token("token").alias("ok"), full_ok.alias("want_ok"),
                     labels.token_value("token").alias("v"), full_v.alias("want_v")).collect()
    for r in rows:
        assert r["ok"] == r["want_ok"], r["token"]
        assert r["v"] == r["want_v"], r["token"]
