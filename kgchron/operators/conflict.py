"""Edit wars and per-entity, per-property and per-class conflict statistics.

A path of an entity is at war when one comparable value recurs among its
adds and replaces.  The test needs only ``count(value)`` against
``count(distinct value)`` per (entity, path), which Spark aggregates
partially; no per-entity operation list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.operators import analytics as A
from kgchron.operators.ranking import average_rank_percentile, top_k

COUNTERS = ["revisions", "ops", "additions", "removals", "replacements", "stgroups_added",
            "stgroups_removed", "statements_added", "statements_removed", "rank_changes",
            "edit_wars"]


def edit_wars(ops: DataFrame) -> DataFrame:
    """One row per warring (entity_id, path) in statements scope."""
    scoped = A.filter_scope(ops, "statements")
    valued = F.when(F.col("op").isin("add", "replace"), F.col("norm_value"))
    per_path = scoped.groupBy("entity_id", "path").agg(
        F.first("prop").alias("prop"),
        F.count(F.lit(1)).cast("long").alias("n_changes"),
        F.countDistinct("norm_value").cast("long").alias("n_values"),
        F.count(valued).alias("_valued"),
        F.countDistinct(valued).alias("_distinct_valued"),
    )
    return per_path.filter(F.col("_valued") > F.col("_distinct_valued")).drop("_valued", "_distinct_valued")


def entity_property_stats(ops: DataFrame) -> DataFrame:
    """The eleven counters per (entity_id, prop) in statements scope."""
    scoped = A.classify_ops(A.filter_scope(ops, "statements"))
    stats = scoped.groupBy("entity_id", "prop").agg(
        F.countDistinct("rev_id").cast("long").alias("revisions"),
        F.count(F.lit(1)).cast("long").alias("ops"),
        F.count_if(F.col("op") == "add").alias("additions"),
        F.count_if(F.col("op") == "remove").alias("removals"),
        F.count_if(F.col("op") == "replace").alias("replacements"),
        F.count_if((F.col("part") == 0) & (F.col("op") == "add")).alias("stgroups_added"),
        F.count_if((F.col("part") == 0) & (F.col("op") == "remove")).alias("stgroups_removed"),
        F.count_if((F.col("part") == 1) & (F.col("op") == "add")).alias("statements_added"),
        F.count_if((F.col("part") == 1) & (F.col("op") == "remove")).alias("statements_removed"),
        F.count_if(F.col("path").contains("/rank")).alias("rank_changes"),
    )
    wars = edit_wars(ops).groupBy("entity_id", "prop").agg(F.count(F.lit(1)).alias("edit_wars"))
    out = stats.join(wars, ["entity_id", "prop"], "left")
    out = out.withColumn("edit_wars", F.coalesce(F.col("edit_wars"), F.lit(0)).cast("long"))
    return out.select("entity_id", "prop", *[F.col(c).cast("long") for c in COUNTERS])


def entity_stats(ops: DataFrame, membership: DataFrame, prop_stats: DataFrame | None = None) -> DataFrame:
    """Summed counters per entity, fanned out to its classes (null class if none)."""
    if prop_stats is None:
        prop_stats = entity_property_stats(ops)
    summed = prop_stats.groupBy("entity_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS if c != "revisions"],
        F.count(F.lit(1)).cast("long").alias("all_props"),
        F.avg(F.when(F.col("replacements") + F.col("removals") < 5, 1.0).otherwise(0.0)).alias("stable_props"),
    )
    revisions = A.filter_scope(ops, "statements").groupBy("entity_id").agg(
        F.countDistinct("rev_id").cast("long").alias("revisions"))
    per_entity = summed.join(revisions, "entity_id")
    return per_entity.join(A.members(membership), "entity_id", "left")


def class_property_stats(prop_stats: DataFrame, membership: DataFrame) -> DataFrame:
    fanned = prop_stats.join(A.members(membership), "entity_id")
    return fanned.groupBy("class_id", "prop").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])


def entity_conflict(stats: DataFrame) -> DataFrame:
    per_entity = stats.select("entity_id", "edit_wars", "revisions").distinct()
    per_entity = per_entity.withColumn("mean_edit_wars", F.try_divide(F.col("edit_wars"), F.col("revisions")))
    return average_rank_percentile(per_entity, "edit_wars")


def property_conflict(class_prop_stats: DataFrame) -> DataFrame:
    per_prop = class_prop_stats.groupBy("prop").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("edit_wars", "revisions", "additions")])
    per_prop = per_prop.withColumn("mean_edit_wars", F.try_divide(F.col("edit_wars"), F.col("revisions")))
    return average_rank_percentile(per_prop, "mean_edit_wars")


def class_conflict(stats: DataFrame, membership: DataFrame) -> DataFrame:
    numeric = [c for c in COUNTERS if c != "revisions"] + ["revisions", "all_props"]
    per_class = stats.filter(F.col("class_id").isNotNull()).groupBy("class_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in numeric], F.sum("stable_props").alias("stable_props"))
    per_class = per_class.join(A.class_sizes(membership), "class_id")
    per_class = per_class.withColumn("mean_edit_wars", F.col("edit_wars") / F.col("num_instances"))
    return average_rank_percentile(per_class, "edit_wars")


def most_conflicted_classes(conflict: DataFrame, k: int = 15) -> DataFrame:
    return top_k(conflict, k, [F.col("mean_edit_wars").desc(), F.col("class_id").asc()])


def conflicted_properties_board(prop_conflict: DataFrame, k: int = 15, min_additions: int = 100) -> DataFrame:
    eligible = prop_conflict.filter(F.col("additions") > min_additions)
    most = top_k(eligible, k, [F.col("mean_edit_wars").desc(), F.col("prop").asc()]).withColumn(
        "side", F.lit("most"))
    least = top_k(eligible, k, [F.col("mean_edit_wars").asc(), F.col("prop").asc()]).withColumn(
        "side", F.lit("least"))
    return most.unionByName(least).select("side", "rank", "prop", "mean_edit_wars", "percentile")
