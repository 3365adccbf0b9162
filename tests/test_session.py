"""What stored tables leave on disk."""

import glob
import os

from pyspark.sql import functions as F

from cellspark.session import SHUFFLE_CLEANUP, stage_table
from cellspark.sources.writers import write_result


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in glob.glob(os.path.join(folder, "*", "shuffle_*.data"))}


def test_stored_tables_leave_no_shuffle_files(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n"))
    counts.collect()
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    assert before
    stored = stage_table(counts, "counts")
    written = write_result(stored.groupBy("n").agg(F.count("*").alias("keys")), "keys")
    assert shuffle_files(spark) <= before
    assert [tuple(row) for row in written.collect()] == [(100, 100)]
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
