"""cellspark: single-cell count import and quality control on Apache Spark.

The package turns single-cell count matrices (long count tables, dense CSV/TSV
text, Matrix Market triples, compressed sparse blocks of annotated matrices and
exported layered matrices) into one long table of samples, cells and genes, and
then normalises, quality-controls, filters, summarises and labels it.  Every
operator is a DataFrame-to-DataFrame function, so all samples of a dataset run
in one Spark plan.

Layout:

* ``functions``  - column expressions (label cleaning, identifier kinds,
  species rules, exact rounding).
* ``sources``    - readers that turn input tables and text lines into typed
  rows, and the Parquet/CSV writers.
* ``operators``  - the data work: deduplication, normalisation, QC metrics,
  outlier flags, summaries, gene labels, species profiling, validation.
* ``plans``      - ready-to-run jobs of ``(spark, tables_dir)`` that read the
  input tables by name and compose the operators.
* ``streaming``  - the restartable import over a growing manifest.
"""

__version__ = "0.1.0"
