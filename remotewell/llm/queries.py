"""The corpus operators applied to the stored tables.

Each function takes ``(spark, folder)`` and returns the full result for the whole
table.  Texts, spans and ids that an operator returns are reduced to checksums
here, as a report of them would be as large as the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remotewell.llm import (languages, licenses, mixing, neighbours, packing, sharding, simhash, source_divergence,
                            token_files, top_k, toxicity, vector_duplicates)
from remotewell.session import run_dir
from remotewell.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """The row's part in a fixed division of the keys, for holding rows out of training."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and read them back: position, length and checksum of each."""
    path = run_dir(spark, "token_files")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in 24 shards of near-equal size."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector id."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    examples = docs.select("doc_id", "text", F.length("text").alias("characters")).join(labels, "doc_id")
    scored = toxicity.score_toxicity(docs, examples.where(fold("doc_id", 5) != 0), characters="characters")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = languages.identify_languages(docs, docs.where(fold("doc_id", 4) != 2))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "shares")


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector id."""
    return top_k.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).drop("text", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the near-duplicate group of every vector among those of its label."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source of a language differs from the others, and the terms that mark it."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))
