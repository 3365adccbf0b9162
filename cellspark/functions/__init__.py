"""Column expressions used across the package (all JVM-side, no Python UDFs)."""

from cellspark.functions.labels import (
    clean_barcode, clean_gene_name, identifier_kind, is_count_token, label_kind,
    strip_unicode_space, usable_count,
)
