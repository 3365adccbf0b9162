"""Spark session helpers.

``build_session`` is what the command-line tools and tests use; on a cluster the
session normally comes from the platform and only ``checkpoint_dir`` is used.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the package relies on.  Adaptive execution re-plans
# joins and partition counts from runtime sizes, splits skewed join partitions
# and broadcasts a join side only when its measured size is under the threshold.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}

#: For streams of files: by default, files a week older than the newest one seen are skipped, although they arrive late.
ANY_AGE = {"maxFileAge": "36500d"}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By application: the private folder of a local session, and the folders that hold stored tables.
_private: dict[str, str] = {}
_staged: dict[str, list[str]] = {}
# Folder of each stored table, by the scan that ``stage_table`` returned.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cellspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stored intermediate tables and restart records.

    This is the folder named by ``spark.checkpoint.dir``, which every executor
    can reach.  Where the setting is absent, a local session gets a private
    folder; on a cluster the job stops, because executors would write to their
    own disks and later reads would miss rows.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or _private.get(context.applicationId)
    if not folder:
        if not context.master.split("[")[0] == "local":
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = _private[context.applicationId] = tempfile.mkdtemp(prefix="cellspark-")
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Path of a new, unique folder below the shared folder; Spark's writers create it."""
    return f"{checkpoint_dir(spark).rstrip('/')}/scratch/{name}-{uuid.uuid4().hex}"


@contextmanager
def no_shuffle_files_left(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each execution inside as soon as it ends.

    Spark otherwise keeps them until the driver's garbage collector finds their
    plan, so a job of many steps would hold the shuffles of all of them on disk.
    Meant for writes, whose rows are read from the written files from then on.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a scan of it.

    Used where one intermediate table feeds several later steps, or where a
    later step must see exactly the same rows (positions, sampled bounds):
    the lineage is cut, the rows are computed once, and a lost executor only
    costs re-reading files.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    with no_shuffle_files_left(spark):
        df.write.option("compression", "zstd").parquet(path)
    _staged.setdefault(spark.sparkContext.applicationId, []).append(path)
    table = spark.read.parquet(path)
    _folders[table] = path
    return table


def drop_staged(*tables: DataFrame) -> None:
    """Remove stored tables that a later one replaces; each is a scan as ``stage_table`` returned it."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        delete_folder(spark, path)
        _staged[spark.sparkContext.applicationId].remove(path)


def staged_paths(spark: SparkSession) -> list[str]:
    """Folders that ``stage_table`` has written in this application and that still exist."""
    return list(_staged.get(spark.sparkContext.applicationId, []))


def remove_staged(spark: SparkSession, keep: list[str] | None = None) -> None:
    """Remove the stored intermediate tables of this application.

    Call it once the results that read them are written.  Only folders that
    ``stage_table`` itself made are removed; ``keep`` lists those to spare.
    """
    application, spared = spark.sparkContext.applicationId, set(keep or [])
    for path in staged_paths(spark):
        if path not in spared:
            delete_folder(spark, path)
            _staged[application].remove(path)


def hadoop_path(spark: SparkSession, path: str):
    """``(file system, path)`` of Hadoop for a path on any storage that Spark reaches."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    system, target = hadoop_path(spark, path)
    system.delete(target, True)
