"""Readers for the raw input tables of an edit-history folder.

A folder holds one Parquet file per table (``<name>.parquet``).  Columns are
selected by the operators, so Parquet column pruning and filter pushdown
reach the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def dump_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "dump_revisions")


def class_membership(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "class_membership").select("entity_id", "class_id")


def entity_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "entity_pagerank").select("entity_id", "pagerank")


def instance_triples(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "instance_triples").select("s", "p", "o")


def class_scores(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "class_scores").select("class_iri", "cr_score")


def term_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "term_labels").select("term_id", "lang", "label")


def fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "fetch_list").select("line")


def entity_ids(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct ids of an id-list: each line trimmed of spaces, tabs and line breaks."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return lines.select(trimmed.alias("entity_id")).filter(F.col("entity_id") != "").distinct()
