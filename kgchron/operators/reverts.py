"""Reverts: revisions that restore an earlier document and undo what lies between.

A revision is a revert when its document equals an earlier one of the same
entity, but not the one directly before it; it undoes the revisions after the
latest earlier equal one.  How many reverts span a revision is a running sum
over the starts and ends of those stretches, so no revert is ever joined with
the revisions it undoes, and a hot entity spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.operators.history import JSON_FORMAT, document_digest
from kgchron.operators.ordering import positions
from kgchron.session import cut_lineage


def document_digests(dump: DataFrame) -> DataFrame:
    """(entity_id, rev_id, username, digest) of every valid snapshot; equal documents share a digest."""
    text = F.when(F.col("content_format") == JSON_FORMAT, F.col("text"))
    return dump.select(
        F.col("title").alias("entity_id"), F.col("rev_id").cast("long").alias("rev_id"),
        F.coalesce("username", F.lit("")).alias("username"),
        document_digest(text).alias("digest")).filter(F.col("digest").isNotNull()).distinct()


def _earlier(revisions: DataFrame, keys: list, out: str) -> DataFrame:
    """Add ``out``: the latest earlier ``rev_id`` with the same ``keys``."""
    keyed = revisions.withColumn("_key", F.struct(*keys))
    found = positions(keyed, "_key", "rev_id", flag=F.lit(True))
    return found.select(*revisions.columns, F.col("prev_flagged").alias(out))


def _spanning(revisions: DataFrame, reverts: DataFrame, keys: list, out: str) -> DataFrame:
    """(entity_id, rev_id, ``out``): how many reverts with the same ``keys`` undo each revision.

    A stretch opens after the restored revision and closes after the one
    directly before the revert.
    """
    marks = (revisions.select(*keys, "rev_id", F.lit(0).alias("_w"), F.lit(True).alias("_own"))
             .unionByName(reverts.select(*keys, F.col("restored").alias("rev_id"), F.lit(1).alias("_w"),
                                         F.lit(False).alias("_own")))
             .unionByName(reverts.select(*keys, F.col("before").alias("rev_id"), F.lit(-1).alias("_w"),
                                         F.lit(False).alias("_own"))))
    steps = marks.groupBy(F.struct(*keys).alias("_key"), "rev_id").agg(
        F.sum("_w").alias("_w"), F.max("_own").alias("_own"))
    summed = positions(steps, "_key", "rev_id", weight="_w").filter("_own")
    return summed.select(F.col("_key.entity_id").alias("entity_id"), "rev_id", (F.col("seq") - 1).alias(out))


def editor_reverts(dump: DataFrame) -> DataFrame:
    """Per username: revisions, reverts, and how many of the revisions were undone (by others)."""
    revisions = cut_lineage(document_digests(dump))
    linked = _earlier(_earlier(revisions, ["entity_id"], "before"), ["entity_id", "digest"], "restored")
    linked = cut_lineage(linked.drop("digest").withColumn(
        "is_revert", F.coalesce(F.col("restored") < F.col("before"), F.lit(False))))
    reverts = linked.filter("is_revert")
    by_anyone = _spanning(linked, reverts, ["entity_id"], "_all")
    by_editor = _spanning(linked, reverts, ["entity_id", "username"], "_same")
    spans = linked.join(by_anyone, ["entity_id", "rev_id"]).join(by_editor, ["entity_id", "rev_id"])
    return spans.groupBy("username").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_if("is_revert").alias("reverts"),
        F.count_if(F.col("_all") > 0).alias("undone"),
        F.count_if(F.col("_all") > F.col("_same")).alias("undone_by_others"))
