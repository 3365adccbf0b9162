"""Key column lists shared by the operators."""

CELL = ("sample_id", "cell_id")
KEY = ("sample_id", "cell_id", "gene_id")

# Literal sample value of a header line that was read as data.
HEADER_SAMPLE = "SampleId"
