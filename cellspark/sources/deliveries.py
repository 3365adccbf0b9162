"""Published tables that are kept current as samples are delivered again, added or withdrawn.

Every delivery writes its rows to new folders, ``<store>/<table>/delivery=<name>``,
and then adds one file to ``<store>/record`` that says which delivery holds each
of its samples from now on.  That file is the only step a reader can see: it
switches all tables of the delivery's samples together, and a delivery that stops
before it leaves everything as it was.  Stored data of other samples is neither
read nor written.  One delivery is applied at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.session import hadoop_path

RECORD = "number long, sample_id string, delivery string"


def _record(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/record"
    system, target = hadoop_path(spark, path)
    return spark.read.schema(RECORD).parquet(path) if system.exists(target) else spark.createDataFrame([], RECORD)


def apply_delivery(store: str, tables: dict[str, DataFrame], changes: DataFrame) -> None:
    """Replace the samples of ``changes(sample_id, withdrawn)`` by their rows in ``tables``, by table name.

    A sample of ``changes`` without rows ends up empty, and a withdrawn one is
    gone whatever the tables hold.  Rows of samples that ``changes`` doesn't name
    are never shown.  Applying a delivery again changes nothing.
    """
    spark, name = changes.sparkSession, f"d-{uuid.uuid4().hex}"
    for table, rows in tables.items():
        # Clustered by sample, so that readers of one sample skip most of the files.
        rows.repartitionByRange("sample_id", "cell_id").write.parquet(f"{store}/{table}/delivery={name}")
    number = (_record(spark, store).agg(F.max("number")).first()[0] or 0) + 1
    holder = F.when(~F.col("withdrawn"), F.lit(name))
    (changes.groupBy("sample_id").agg(F.max("withdrawn").alias("withdrawn"))
     .select(F.lit(number).cast("long").alias("number"), "sample_id", holder.alias("delivery"))
     .coalesce(1).write.mode("append").parquet(f"{store}/record"))


def read_current(spark: SparkSession, store: str, *tables: str) -> list[DataFrame]:
    """The current rows of the named tables, all as of the same delivery."""
    record = _record(spark, store)
    current = (record.groupBy("sample_id").agg(F.max(F.struct("number", "delivery")).alias("last"))
               .select("sample_id", F.col("last.delivery").alias("delivery")).filter(F.col("delivery").isNotNull()))
    stored = [spark.read.parquet(f"{store}/{table}") for table in tables]
    return [rows.join(current, ["delivery", "sample_id"]).select(*[c for c in rows.columns if c != "delivery"]) for rows in stored]
