"""Ready-to-run jobs over the text and embedding tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (archives, fingerprints, mixing, near_duplicates, neighbours, packing, quality_rules, repeats,
                          sharding, token_counts, toxicity)
from contrail.sources.tables import written


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.search(vectors, F.col("id") % 20 == 0)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random into eight shards whose row counts differ by one at most."""
    documents = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 8, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of whole documents and of their edited texts, and how many others are near."""
    found = written(fingerprints.fingerprint_documents(table(spark, data_dir, "documents")), "fingerprints")
    return fingerprints.with_near_counts(found)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return archives.archive_pages(table(spark, data_dir, "pages"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes from each document."""
    return mixing.taken_words(table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece model."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(table(spark, data_dir, "documents"), model)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents")).drop("text_key")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that repeat anywhere."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the decision of the current policy for every document."""
    return quality_rules.ledger(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("length-and-repetition-1")).alias("base_failed"),
        quality_rules.passes().alias("kept"), "n_lines", "failures")
