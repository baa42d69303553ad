"""Which classes editors replace by which as the type of entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.functions import terms
from kgchron.operators import graph as G
from kgchron.operators import history as H
from kgchron.operators.selection import english_names, local_name


def _classes(triples: DataFrame) -> DataFrame:
    """The triples that give an entity a class, with the class id."""
    return triples.filter((F.col("p") == terms.WDT + "P31") & (F.col("o_kind") == "iri")
                          & F.col("o").startswith(terms.WD + "Q")).withColumn("class_id", local_name(F.col("o")))


def current_classes(dump: DataFrame, entities: DataFrame) -> DataFrame:
    """``entity_id, class_id`` at the last valid snapshot of each of ``entities``; only these documents are parsed."""
    narrow, texts = H.snapshot_parts(dump)
    last = narrow.filter(F.col("rev_id") == F.col("last_valid_rev")).join(entities, "entity_id", "left_semi")
    documents = last.join(texts, "rev_id").select("entity_id", H.canonical_json("text").alias("entity_json"))
    return _classes(G.entity_triples(documents)).select(local_name(F.col("s")).alias("entity_id"), "class_id").distinct()


def type_corrections(changes: DataFrame, dump: DataFrame, term_labels: DataFrame) -> DataFrame:
    """One row per pair of classes of which a revision removed the first and added the second.

    ``changes`` come from ``replay.triple_changes``.  ``holding`` counts the
    corrected entities that still have the second class and not the first.
    """
    typed = _classes(changes).select("entity_id", "rev_id", "op_type", "class_id").distinct()
    removed, added = (typed.filter(F.col("op_type") == op).select("entity_id", "rev_id", F.col("class_id").alias(name))
                      for op, name in (("remove", "from_class"), ("add", "to_class")))
    corrections = removed.join(added, ["entity_id", "rev_id"]).filter("from_class != to_class").groupBy(
        "entity_id", "from_class", "to_class").agg(F.count(F.lit(1)).alias("revisions"))
    now = current_classes(dump, corrections.select("entity_id").distinct())
    for name in ("from_class", "to_class"):
        marks = now.select("entity_id", F.col("class_id").alias(name), F.lit(True).alias(f"has_{name}"))
        corrections = corrections.join(marks, ["entity_id", name], "left")
    holds = F.col("has_to_class").isNotNull() & F.col("has_from_class").isNull()
    pairs = corrections.groupBy("from_class", "to_class").agg(
        F.sum("revisions").alias("revisions"), F.count(F.lit(1)).alias("entities"), F.sum(holds.cast("long")).alias("holding"))
    names = english_names(term_labels)
    for name in ("from", "to"):
        own = names.select(F.col("class_id").alias(f"{name}_class"), F.col("_en").alias(f"{name}_name"))
        pairs = pairs.join(own, f"{name}_class", "left").withColumn(f"{name}_name", F.coalesce(
            f"{name}_name", F.concat(F.lit("[No english label] ("), f"{name}_class", F.lit(")"))))
    return pairs.select("from_class", "to_class", "from_name", "to_name", "revisions", "entities", "holding")
