"""Prepare a corpus of documents for training: five stages, each stored before the next one starts.

Documents in no language go, lines that a source repeats on many pages go, of
near copies one document stays, sources are mixed to target weights, and the
mixed texts are encoded as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.catalog import table_path
from cellspark.llm import language_id, line_dedup, mixing, near_dedup, sentencepiece_bpe
from cellspark.session import stage_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing label is filled in."""
    model = language_id.train(docs.filter(~language_id.held_out(F.col("doc_id"))))
    judged = language_id.predict(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that much of their source repeats."""
    return line_dedup.drop_boilerplate(docs).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one_per_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every document in the mix."""
    return sentencepiece_bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("MinHash near-dedup", one_of_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), "corpus")
    return docs
