"""Result writers: Parquet tables, CSV tables and tagged published tables.

No writer replaces a table that is already there; it stops with Spark's error instead.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellspark.session import delete_folder, hadoop_path, no_shuffle_files_left, scratch_dir

CSV_ROWS_PER_FILE = 500_000

# Every text comes back as it was: outer spaces, quotes, line breaks, and empty apart from null, which is \N.
# Text that starts with a backslash gets one more, so none can be taken for null.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quoteAll": True,
}


def write_result(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a result table to ``<out_dir>/<name>`` and return a scan of it.

    Without ``out_dir`` the table goes to a new folder below the shared folder.
    """
    path = f"{out_dir or scratch_dir(df.sparkSession, 'results')}/{name}"
    with no_shuffle_files_left(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counts_parquet(df: DataFrame, path: str, normalized: DataFrame | None = None) -> tuple[str, str | None]:
    """Write zstd Parquet; a normalised table goes to the sibling ``<path>_normalized``."""
    df.write.option("compression", "zstd").parquet(path)
    norm_path = None
    if normalized is not None:
        norm_path = f"{path.rstrip('/')}_normalized"
        normalized.write.option("compression", "zstd").parquet(norm_path)
    return path, norm_path


def write_table_csv(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> str:
    """CSV with a header line in every file, at most ``rows_per_file`` rows each."""
    text = {name for name, kind in df.dtypes if kind == "string"}
    escaped = df.select(*[F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
                          for c in df.columns])
    escaped.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)
    return path


def read_table_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table back by name with its declared types."""
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return rows.select(*[F.when(F.col(c).startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
                         for c, kind in rows.dtypes])


def tag_columns(df: DataFrame, columns, tags: dict) -> DataFrame:
    """Attach ``tags`` to the metadata of the named columns (kept by Parquet)."""
    return df.select(*[F.col(c).alias(c, metadata={**df.schema[c].metadata, **tags}) if c in columns
                       else F.col(c) for c in df.columns])


def publish_table(df: DataFrame, path: str, value_columns, species: str | None, normalized: bool,
                  partition_by: str | None = "sample_id", gathered: bool = False) -> str:
    """Typed Parquet, partitioned by sample, value columns tagged with species and normalisation.

    Rows are gathered by sample and cell first, unless they are ``gathered``
    already: a small sample gets one file, a large one several.
    """
    spark = df.sparkSession
    clustered = [c for c in (partition_by, "cell_id") if c in df.columns]
    if gathered:
        pass
    elif clustered == [partition_by]:
        # So few rows per sample would all go to one task, which then writes the files of all samples one by one.
        df = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), partition_by)
    elif partition_by in clustered:
        df = df.repartitionByRange(*clustered)
    tagged = tag_columns(df, value_columns, {"species": species or "", "normalized": normalized})
    writer = tagged.write.option("compression", "zstd")
    if partition_by and partition_by in df.columns:
        writer = writer.partitionBy(partition_by)
    with no_shuffle_files_left(spark):
        writer.parquet(path)
    # Folder names hold the partition values as text; the schema tells their type.
    spark.range(1).select(F.lit(tagged.schema.json()).alias("schema")).coalesce(1).write.text(f"{path}/_schema")
    return path


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``publish_table``, with the column types and tags that it was written with."""
    (stored,) = spark.read.text(f"{path}/_schema").collect()
    return spark.read.schema(StructType.fromJson(json.loads(stored.value))).parquet(path)


def write_text_files(lines: DataFrame, out_dir: str) -> list[str]:
    """Write ``lines(path, line_no, line)`` as one text file per ``path`` below ``out_dir``; returns the paths.

    Lines stand in the order of ``line_no`` and end in a line feed.  Files whose
    path ends in ``.gz`` are gzipped.  Each file is sorted (on disk where it
    must) and streamed by one task, as a single text file asks; the driver
    handles only the files' names.
    """
    spark = lines.sparkSession
    paths = sorted(row.path for row in lines.select("path").distinct().toLocalIterator())
    numbers = spark.createDataFrame([(path, i) for i, path in enumerate(paths)], "path string, file int")
    parts = scratch_dir(spark, "text-files")
    numbered = lines.join(numbers, "path")
    for codec, chosen in (("gzip", F.col("path").endswith(".gz")), ("none", ~F.col("path").endswith(".gz"))):
        (numbered.filter(chosen).repartition("file").sortWithinPartitions("file", "line_no")
         .select("file", F.col("line").alias("value"))
         .write.partitionBy("file").option("compression", codec).text(f"{parts}/{codec}"))
    for i, path in enumerate(paths):
        codec = "gzip" if path.endswith(".gz") else "none"
        system, folder = hadoop_path(spark, f"{parts}/{codec}/file={i}")
        (written,) = [s.getPath() for s in system.listStatus(folder) if s.getPath().getName().startswith("part-")]
        target = hadoop_path(spark, f"{out_dir}/{path.lstrip('/')}")[1]
        system.mkdirs(target.getParent())
        if system.exists(target) or not system.rename(written, target):
            raise FileExistsError(f"{target} can't be written")
    delete_folder(spark, parts)
    return paths
