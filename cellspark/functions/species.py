"""Species rules used by profiling and QC.

These values define the results (species names, ID patterns, Entrez ranges,
mitochondrial prefixes, symbol patterns and tie order) and are stated here in
one place, in the natural species order.  Patterns are matched against the
whole identifier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIES = ("human", "mouse", "rat", "zebrafish", "fly", "worm", "arabidopsis",
           "chicken", "cow", "pig", "yeast")

# Canonical species names reported by profiling.
CANONICAL_NAMES = {
    "human": "homo-sapiens",
    "mouse": "mus-musculus",
    "rat": "rattus-norvegicus",
    "zebrafish": "danio-rerio",
    "fly": "drosophila-melanogaster",
    "worm": "caenorhabditis-elegans",
    "arabidopsis": "arabidopsis-thaliana",
    "chicken": "gallus-gallus",
    "cow": "bos-taurus",
    "pig": "sus-scrofa",
    "yeast": "saccharomyces-cerevisiae",
}

# Ensembl-style gene ID pattern of each species.
ENSEMBL_ID_PATTERNS = {
    "human": r"ENSG\d{11}",
    "mouse": r"ENSMUSG\d{11}",
    "rat": r"ENSRNOG\d{11}",
    "zebrafish": r"ENSDARG\d{11}",
    "fly": r"FBgn\d{7}",
    "worm": r"WBGene\d{8}",
    "arabidopsis": r"AT[1-5]G\d{5}",
    "chicken": r"ENSGALG\d{11}",
    "cow": r"ENSBTAG\d{11}",
    "pig": r"ENSSSCG\d{11}",
    "yeast": r"Y[A-P][LR]\d{3}[CW]?",
}

# Approximate Entrez ID range of each species, both ends inclusive.
ENTREZ_RANGES = {
    "human": (1, 100000),
    "mouse": (100000, 200000),
    "rat": (200000, 300000),
    "zebrafish": (300000, 400000),
    "fly": (400000, 500000),
    "worm": (500000, 600000),
    "arabidopsis": (600000, 700000),
    "chicken": (700000, 800000),
    "cow": (800000, 900000),
    "pig": (900000, 1000000),
    "yeast": (1000000, 1100000),
}

# Entrez scores used when no numeric ID falls in any range.
ENTREZ_FALLBACK_ALL_ZERO = {"human": 0.6, "mouse": 0.3, "rat": 0.1}
ENTREZ_FALLBACK_OTHER = {"zebrafish": 0.4, "fly": 0.3, "worm": 0.3}

# Mitochondrial gene prefix; any other species name uses "MT-".
MITO_PREFIXES = {
    "human": "MT-",
    "mouse": "mt-",
    "rat": "MT-",
    "zebrafish": "mt-",
    "fly": "mt-",
    "worm": "mt-",
    "arabidopsis": "ATMT-",
    "chicken": "MT-",
    "cow": "MT-",
    "pig": "MT-",
    "yeast": "MT-",
}
DEFAULT_MITO_PREFIX = "MT-"
_PREFIX_BY_ANY_NAME = MITO_PREFIXES | {CANONICAL_NAMES[s]: p for s, p in MITO_PREFIXES.items()}

# Gene symbol patterns of each species.
SYMBOL_PATTERNS = {
    "human": (r"[A-Z]{2,6}\d*",),
    "mouse": (r"[A-Z][a-z]+\d*", r"[A-Z]{2,4}\d*[a-z]*"),
    "rat": (r"[A-Z][a-z]+\d*", r"[A-Z]{2,4}\d*[a-z]*", r"RGD\d*"),
    "zebrafish": (r"[A-Z][a-z]+\d*[a-z]*", r"[A-Z]{2,4}\d*[a-z]*"),
    "fly": (r"[a-z]+(-[a-z]+)*", r"[A-Z][a-z]+"),
    "worm": (r"[a-z]+-\d+", r"[a-z]+-\d+\.\d+"),
    "arabidopsis": (r"AT[1-5]G\d{5}", r"[A-Z]{2,4}\d*"),
    "chicken": (r"[A-Z]{2,6}\d*",),
    "cow": (r"[A-Z]{2,6}\d*",),
    "pig": (r"[A-Z]{2,6}\d*",),
    "yeast": (r"Y[A-P][LR]\d{3}[CW]?(-[A-Z])?", r"[A-Z]{3,4}\d+"),
}
SYMBOL_PATTERN_WEIGHT = 1.1
SYMBOL_NO_MATCH_FALLBACK = {"human": 0.1}
MARKER_WEIGHT = 10.0

# Order that breaks equal scores: the first species listed wins.
TIE_ORDER = ("yeast", "worm", "arabidopsis", "fly", "zebrafish", "rat", "mouse",
             "chicken", "cow", "pig", "human")

# Species checked by the layered-matrix rule cascade, in its order.
CASCADE_ENSEMBL_SPECIES = ("human", "mouse", "rat", "zebrafish", "chicken", "cow", "pig")
CASCADE_FALLBACK_ORDER = ("rat", "zebrafish", "chicken", "cow", "pig")
CASCADE_ENTREZ_MEDIAN_LIMITS = (("human", 100000), ("mouse", 200000), ("rat", 300000))


def full_match(c: Column, pattern: str) -> Column:
    return c.rlike(r"\A(?:" + pattern + r")\z")


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def canonical_name(species) -> Column:
    s = F.col(species) if isinstance(species, str) else species
    return F.try_element_at(_literal_map(CANONICAL_NAMES), s)


def mito_prefix(species) -> Column:
    s = F.col(species) if isinstance(species, str) else species
    return F.coalesce(F.try_element_at(_literal_map(_PREFIX_BY_ANY_NAME), F.lower(s)),
                      F.lit(DEFAULT_MITO_PREFIX))


def mito_prefix_of(species: str) -> str:
    return _PREFIX_BY_ANY_NAME.get((species or "").lower(), DEFAULT_MITO_PREFIX)


def tie_rank(species) -> Column:
    """0 for the species that wins every tie, larger for later ones."""
    s = F.col(species) if isinstance(species, str) else species
    return F.try_element_at(_literal_map({sp: i for i, sp in enumerate(TIE_ORDER)}), s)
