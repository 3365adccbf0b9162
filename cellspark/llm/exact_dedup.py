"""Exact deduplication as a stream with durable state.

New files are read as a stream.  Its state is one entry per digest of a text
without white space, kept on disk by RocksDB and never expired: the number of
documents, and of the one to keep its id and its locator (file and row).  A run
takes all files that arrived since the last one and stops; after a lost executor
or a crash it goes on from its checkpoint.

A digest that is met again is only a hit.  The full bytes of all texts under it
are then compared, and texts that differ in spite of equal digests are told
apart.  Only texts of such digests are read for this.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.session import ANY_AGE, scratch_dir, stage_table

#: State on disk.  A store may not reserve disk space ahead, as there is one for every shuffle partition.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
BLANKS = " \t\n\x0b\f\r"


def squeezed(text: Column) -> Column:
    """Text without spaces, tabs and line breaks; null counts as empty."""
    return F.coalesce(F.translate(text, BLANKS, ""), F.lit(""))


def digest_of(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _fingerprints(docs: DataFrame, digest) -> DataFrame:
    """Rows with locator and digest, and their claim to be kept: most code points, then smallest id, then first row."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        digest(squeezed(text)).alias("digest"),
        F.struct(F.length(text).alias("size"), (-F.col("doc_id")).alias("low"),
                 F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("locator")).alias("claim"))


def update_index(spark: SparkSession, documents: str, index: str, digest=digest_of, files_per_batch: int | None = None) -> None:
    """Take all new files of the Parquet table ``documents`` into the digest index in the folder ``index``.

    ``index`` must be shared by all executors.  Each micro-batch writes the
    entries it changed; a batch that is repeated after a crash adds the same
    entries again, which changes no result.
    """
    rows = spark.readStream.schema(spark.read.parquet(documents).schema).options(**ANY_AGE)
    if files_per_batch:
        rows = rows.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may be a single file or a folder; a plain path may only be a folder.
    entries = (_fingerprints(rows.parquet(f"{documents[:-1]}[{documents[-1]}]"), digest).groupBy("digest")
               .agg(F.max("claim").alias("best"), F.count("*").alias("group_size")))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{index}/entries/batch={batch}")

    with _state_on_disk(spark):
        (entries.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{index}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """``digest, best, group_size``: the latest entry of every digest."""
    latest = F.max(F.struct("batch", "best", "group_size"))
    return (spark.read.parquet(f"{index}/entries").groupBy("digest").agg(latest.alias("last"))
            .select("digest", "last.best", "last.group_size"))


def exact_duplicates(spark: SparkSession, documents: str, index: str | None = None, digest=digest_of,
                     files_per_batch: int | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, squeezed digest`` for every row of the Parquet table ``documents``.

    Texts are equal if they are identical without white space; a null text is
    empty.  Of equal texts the one with the most code points stays, then the one
    with the smallest ``doc_id``, then the first row, so that of repeated rows
    one stays.  A null ``doc_id`` comes last.  ``index`` keeps the state for
    later runs; without it a new one is made.
    """
    index = index or scratch_dir(spark, "digest-index")
    update_index(spark, documents, index, digest, files_per_batch)
    entries = stage_table(read_index(spark, index), "digests")
    docs = spark.read.parquet(documents)
    hits = entries.filter("group_size > 1").select("digest")
    texts = docs.select(digest(squeezed(F.col("text"))).alias("digest"), squeezed(F.col("text")).alias("bytes"))
    # All texts under a digest are the same exactly if the first and the last in byte order are.
    unequal = stage_table(texts.join(hits, "digest").groupBy("digest")
                          .agg(F.min("bytes").alias("low"), F.max("bytes").alias("high")).filter("low <> high").select("digest"), "unequal")
    rows = _fingerprints(docs, digest).select("*", F.lit(None).cast("string").alias("bytes"))
    if not unequal.isEmpty():
        told_apart = docs.select("*", "_metadata")
        split = (_fingerprints(told_apart, digest).select("digest", "claim", "claim.locator")
                 .join(unequal, "digest")
                 .join(docs.select(F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("locator"),
                                   squeezed(F.col("text")).alias("bytes")), "locator").select("digest", "claim", "bytes"))
        split = stage_table(split, "told-apart")
        own = split.groupBy("digest", "bytes").agg(F.max("claim").alias("best"), F.count("*").alias("group_size"))
        entries = entries.join(unequal, "digest", "left_anti").select("digest", F.lit(None).cast("string").alias("bytes"), "best", "group_size").unionByName(own)
        rows = rows.join(unequal, "digest", "left_anti").unionByName(split)
    else:
        entries = entries.withColumn("bytes", F.lit(None).cast("string"))
    entries = entries.select(F.col("digest").alias("of"), F.col("bytes").alias("of_bytes"), "best", "group_size")
    same = (F.col("digest") == F.col("of")) & F.col("bytes").eqNullSafe(F.col("of_bytes"))
    return rows.join(entries, same).select(
        (-F.col("claim.low")).alias("doc_id"), (-F.col("best.low")).alias("keep_id"), "group_size",
        (F.col("claim.locator") == F.col("best.locator")).alias("kept"), "digest")
