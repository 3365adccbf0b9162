"""Label cleaning and classification as native Spark column expressions.

All patterns use ``\\A`` and ``\\z`` so that a label ending in a line break is
never treated as a match (Java's ``$`` would also match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellspark.functions.species import ENSEMBL_ID_PATTERNS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters with the Unicode White_Space property: U+0009-U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_OUTER_SPACE = rf"\A{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+\z"

# A barcode of only A, C, G, T, N (either case), one dash and a numeric suffix.
_BARCODE_SUFFIX = r"\A([ACGTNacgtn]+)-[0-9]+\z"


def strip_unicode_space(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` only strips blanks)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def clean_barcode(c) -> Column:
    """Drop a ``-<digits>`` suffix from a pure ACGTN barcode with one dash.

    ``ACGT-1`` gives ``ACGT`` and ``acgt-12`` gives ``acgt``; ``ACGT-1-2``,
    ``cell-1``, ``ACGT-``, ``S1_ACGT-1`` and ``-1`` are unchanged.
    """
    return F.regexp_replace(_col(c), _BARCODE_SUFFIX, "$1")


def clean_gene_name(c) -> Column:
    """Remove code points below 32 anywhere, then outer Unicode white space.

    Done in one pass: a leading or trailing run of white space and control
    characters goes entirely (after removing the controls only white space
    would be left there), and control characters inside are removed.
    """
    edge_chars = r"[\x{0}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    edge = edge_chars + "+"
    c = _col(c)
    # Most labels hold none of these characters; for them the replacement is
    # the identity, and one character-class search is much cheaper.
    return F.when(c.rlike(edge_chars), F.regexp_replace(c, rf"\A{edge}|{edge}\z|[\x{{0}}-\x{{1f}}]", "")
                  ).otherwise(c)


ENSEMBL_ANY = r"\A(?:" + "|".join(ENSEMBL_ID_PATTERNS.values()) + r")\z"
ALL_DIGITS = r"\A[0-9]+\z"


def identifier_kind(c) -> Column:
    """``ensembl`` for a species ID pattern match, ``entrez`` for digits, else ``symbol``."""
    c = _col(c)
    return (F.when(c.rlike(ENSEMBL_ANY), F.lit("ensembl"))
            .when(c.rlike(ALL_DIGITS), F.lit("entrez"))
            .otherwise(F.lit("symbol")))


def is_cell_like(c) -> Column:
    """Longer than 15 with a dash and a digit, or lower-case ``cell<digits>``."""
    c = _col(c)
    long_barcode = (F.length(c) > 15) & c.contains("-") & c.rlike("[0-9]")
    return long_barcode | c.rlike(r"\Acell[0-9]+\z")


def is_gene_like(c) -> Column:
    """At most 15 long and not all digits once ``.`` and ``-`` are removed."""
    c = _col(c)
    return (F.length(c) <= 15) & ~F.translate(c, ".-", "").rlike(ALL_DIGITS)


def label_kind(c) -> Column:
    """``cell``, ``gene`` or ``neither`` for a matrix row or column label."""
    return (F.when(is_cell_like(c), F.lit("cell"))
            .when(is_gene_like(c), F.lit("gene"))
            .otherwise(F.lit("neither")))


# Decimal numbers with optional sign, point and exponent; nan, inf and infinity
# in any case with an optional sign; and the accepted missing-value spellings.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SPECIAL_FLOAT_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"
MISSING_TOKENS = ("NA", "Na", "na", "N/A", "n/a", "")


def _plain_number(c: Column) -> Column:
    """Digits with at most a decimal point that cast to a double (``12``, ``1.5``).

    Checked with ``translate`` instead of a pattern: by far most matrix tokens
    are of this form, and for them the full rules below give the cast value.
    """
    return (F.length(c) > 0) & (F.translate(c, "0123456789.", "") == "") & c.try_cast("double").isNotNull()


def is_count_token(c) -> Column:
    """True when the trimmed token is a number or an accepted missing-value spelling."""
    c = _col(c)
    t = strip_unicode_space(c)
    return F.when(_plain_number(c), F.lit(True)).otherwise(
        t.rlike(NUMBER_PATTERN) | t.rlike(SPECIAL_FLOAT_PATTERN) | t.isin(*MISSING_TOKENS))


def token_value(c) -> Column:
    """Numeric value of a matrix token; null for missing spellings, NaN and text."""
    c = _col(c)
    t = strip_unicode_space(c)
    v = F.when(t.rlike(NUMBER_PATTERN) | t.rlike(SPECIAL_FLOAT_PATTERN),
               t.try_cast("double"))
    return F.when(_plain_number(c), c.try_cast("double")).otherwise(F.when(~F.isnan(v), v))


def usable_count(c) -> Column:
    """A count that is present, not NaN and above zero (``NaN > 0`` is true in Spark)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)
