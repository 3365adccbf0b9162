"""Ready-to-run jobs over the tables of a folder, one per operator.

Each job takes a session and the folder that holds the tables as Parquet, and
returns one row per document (or per query's neighbour) over the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.catalog import table_path
from cellspark.llm import (byte_bpe, exact_dedup, language_id, line_dedup, mixing, near_dedup, neighbours, sentencepiece_bpe,
                           substring_dedup, target_weights, token_counts, vector_codes)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def _model(name: str = "piece_bpe_32k.model") -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The document kept of each group of equal texts, with the digest of the text without white space."""
    return exact_dedup.exact_duplicates(spark, table_path(root, "documents")).withColumn(
        "text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.near_duplicates(_documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is passages that occur elsewhere, and a digest of what is left."""
    return substring_dedup.remove_repeated_passages(_documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, by a model that has not seen the held-out quarter."""
    docs = _documents(spark, root)
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def lines_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that much of their source repeats."""
    return line_dedup.drop_boilerplate(_documents(spark, root)).select("doc_id", "source", "n_lines", "n_lines_removed", "text")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return sentencepiece_bpe.encode_and_decode(_documents(spark, root), _model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    return token_counts.over_limit(token_counts.count_tokens(_documents(spark, root), _model()))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = _documents(spark, root).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), "text")
    return mixing.planned_copies(docs).select("doc_id", "size", "source", "source_size", "target",
                                              (F.col("size") * F.col("n_copies")).alias("taken"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight bytes of code for each vector, its error and that of its label, with a digest of the codebooks."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """How much each document's words look like those of the benchmark, and the tenth drawn by it."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return target_weights.draw_like_target(_documents(spark, root), benchmark).drop("n_words")


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes decoded from them."""
    return byte_bpe.encode_and_decode(_documents(spark, root), _model("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
