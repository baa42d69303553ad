"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgchron.llm import (chat, decontaminate, licenses, near_duplicates, neighbours, packing, personal_data, phrases, ranked_search,
                         sharding, substrings, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, close in source, language, length and age."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), 24, ("source", "lang", "n_chars", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and which items."""
    return decontaminate.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of a power of two, at most 1,024."""
    return packing.pack(table(spark, folder, "documents"), with_tokens=False)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations without their shorter snapshots, as ChatML text."""
    return chat.format_chats(table(spark, folder, "conversations"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as components."""
    found = near_duplicates.duplicate_components(table(spark, folder, "documents"), n=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return substrings.substring_report(table(spark, folder, "documents"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without windows of 13 words that an earlier document holds."""
    return phrases.phrase_report(table(spark, folder, "documents"))


def documents_like_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))
