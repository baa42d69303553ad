"""Edit statistics over the operation log, for every class in one plan.

Every aggregate is reduced per entity (or per entity and property) first,
with Spark's partial aggregation, and only then fanned out to classes via
the distinct membership pairs.  An entity counts once in each of its
classes, and rates divide by the class's distinct member count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgchron.functions import paths
from kgchron.operators.ordering import positions

OPS = ("add", "remove", "replace")


def members(membership: DataFrame) -> DataFrame:
    """Distinct (entity_id, class_id) pairs."""
    return membership.select("entity_id", "class_id").distinct()


def class_sizes(membership: DataFrame) -> DataFrame:
    """Distinct member count per class (``num_instances``)."""
    return members(membership).groupBy("class_id").agg(
        F.count(F.lit(1)).cast("long").alias("num_instances"))


def entity_classes(membership: DataFrame) -> DataFrame:
    """Sorted distinct class list per entity."""
    return members(membership).groupBy("entity_id").agg(
        F.sort_array(F.collect_list("class_id")).alias("class_ids"))


def attach_classes(df: DataFrame, membership: DataFrame) -> DataFrame:
    """``df`` plus its entity's sorted class list, ``[]`` when it has none."""
    classes = entity_classes(membership)
    return df.join(classes, "entity_id", "left").withColumn(
        "class_ids", F.coalesce(F.col("class_ids"), F.array().cast("array<string>")))


def filter_scope(ops: DataFrame, scope: str = "any") -> DataFrame:
    """Operations whose path lies in ``scope``, with ``prop``."""
    return ops.filter(paths.scope_condition("path", scope)).withColumn("prop", paths.prop_of("path"))


def classify_ops(ops: DataFrame) -> DataFrame:
    """Adds ``part``, ``state_op`` and ``state`` (null for unknown paths)."""
    part = paths.part_of("path")
    state_op = paths.state_op_of("op", "path", "value")
    return (ops.withColumn("part", part)
            .withColumn("state_op", state_op.cast("int"))
            .withColumn("state", F.when(F.col("part").isNotNull(),
                                        F.col("part") * 3 + F.col("state_op")).cast("int")))


def ops_per_entity(ops: DataFrame) -> DataFrame:
    by_op = ops.groupBy("entity_id", "op").agg(F.count(F.lit(1)).alias("n"))
    total = by_op.groupBy("entity_id").agg(F.sum("n").alias("n")).withColumn("op", F.lit("all"))
    return by_op.unionByName(total).select("entity_id", "op", F.col("n").cast("long"))


def op_descriptives(ops: DataFrame, membership: DataFrame) -> DataFrame:
    per_entity = ops.groupBy("entity_id", "op").agg(F.count(F.lit(1)).cast("long").alias("n"))
    fanned = per_entity.join(members(membership), "entity_id")
    return fanned.groupBy("class_id", "op").agg(
        F.avg("n").alias("mean"), F.median("n").cast("double").alias("median"),
        F.stddev_pop("n").alias("std"), F.max("n").alias("max"), F.min("n").alias("min"))


def class_op_rates(ops: DataFrame, membership: DataFrame) -> DataFrame:
    """Operations per instance by type for every class with a member."""
    per_entity = ops.groupBy("entity_id").agg(
        *[F.count_if(F.col("op") == o).alias(o) for o in OPS])
    sizes = class_sizes(membership)
    summed = per_entity.join(members(membership), "entity_id").groupBy("class_id").agg(
        *[F.sum(o).alias(o) for o in OPS])
    out = sizes.join(summed, "class_id", "left")
    counts = [F.coalesce(F.col(o), F.lit(0)) for o in OPS]
    # Whole counts are added before the division, so that equal totals tie exactly.
    return out.select("class_id", "num_instances", *((n / F.col("num_instances")).alias(o) for n, o in zip(counts, OPS)),
                      (sum(counts[1:], counts[0]) / F.col("num_instances")).alias("total")).select(
        "class_id", "num_instances", "add", "remove", "replace", "total")


def property_prevalence(latest: DataFrame, membership: DataFrame) -> DataFrame:
    """Share of a class's instances whose latest state has each property."""
    keys = latest.select(
        "entity_id",
        F.explode(F.json_object_keys(F.get_json_object("entity_json", "$.claims"))).alias("prop"))
    holders = keys.distinct().join(members(membership), "entity_id")
    counts = holders.groupBy("class_id", "prop").agg(F.count(F.lit(1)).alias("holders"))
    return counts.join(class_sizes(membership), "class_id").select(
        "class_id", "prop", (F.col("holders") / F.col("num_instances")).alias("rate"))


def property_edit_rates(ops: DataFrame, membership: DataFrame, scope: str = "statements") -> DataFrame:
    scoped = filter_scope(ops, scope).filter(F.col("prop").isNotNull())
    per_entity = scoped.groupBy("entity_id", "prop", "op").agg(F.count(F.lit(1)).alias("n"))
    summed = per_entity.join(members(membership), "entity_id").groupBy("class_id", "prop", "op").agg(
        F.sum("n").alias("n"))
    return summed.join(class_sizes(membership), "class_id").select(
        "class_id", "prop", "op", (F.col("n") / F.col("num_instances")).alias("rate"), "n", "num_instances")


def property_edit_totals(ops: DataFrame, scope: str = "statements") -> DataFrame:
    scoped = filter_scope(ops, scope).filter(F.col("prop").isNotNull())
    return scoped.groupBy("prop", "op").agg(F.count(F.lit(1)).cast("long").alias("n"))


def top_properties(rates: DataFrame, k: int = 25, exclude: tuple = ("P31",)) -> DataFrame:
    """Top k properties per class by edits per instance; excluded ids drop after the cut.

    ``rates`` comes from ``property_edit_rates``; its whole counts are added
    before the division, so that equal rates tie exactly.
    """
    summed = rates.groupBy("class_id", "prop").agg((F.sum("n") / F.first("num_instances")).alias("rate"))
    w = Window.partitionBy("class_id").orderBy(F.col("rate").desc(), F.col("prop").asc())
    ranked = summed.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    if exclude:
        ranked = ranked.filter(~F.col("prop").isin(list(exclude)))
    return ranked.select("class_id", "rank", "prop", "rate")


def class_coverage(kept_entities: DataFrame, membership: DataFrame) -> DataFrame:
    """Expected members against members present in the history."""
    present = members(membership).join(kept_entities.select("entity_id").distinct(), "entity_id", "left_semi")
    indexed = present.groupBy("class_id").agg(F.count(F.lit(1)).cast("long").alias("indexed_instances"))
    return class_sizes(membership).join(indexed, "class_id", "left").select(
        "class_id", "num_instances",
        F.coalesce(F.col("indexed_instances"), F.lit(0).cast("long")).alias("indexed_instances"))


def attach_labels(ids: DataFrame, term_labels: DataFrame, on: str = "id") -> DataFrame:
    """English label, else a marker for a missing id or a missing English label."""
    labels = term_labels.select(F.col("term_id").alias(on), "lang", "label").distinct()
    english = labels.filter(F.col("lang") == "en").groupBy(on).agg(F.min("label").alias("_en"))
    known = labels.select(on).distinct().withColumn("_known", F.lit(True))
    out = ids.join(english, on, "left").join(known, on, "left")
    label = (F.when(F.col("_en").isNotNull(), F.col("_en"))
             .when(F.col("_known").isNull(), F.concat(F.lit("[deleted property] ("), F.col(on), F.lit(")")))
             .otherwise(F.concat(F.lit("[No english label] ("), F.col(on), F.lit(")"))))
    return out.withColumn("label", label).drop("_en", "_known")


def revision_deciles(snapshots: DataFrame) -> DataFrame:
    """Up to ten equal-frequency time buckets per entity, numbered from 0.

    rank is the 1-based rank by time where equal times share the lowest
    rank; ``decile = least(9, floor((rank - 1) / greatest(1, round_half_even(n / 10))))``.
    Ranks come from the hot-key-safe scan over distinct (entity, second).
    """
    revs = snapshots.select("entity_id", "rev_id", "ts").withColumn("_sec", F.unix_micros("ts"))
    per_ts = revs.groupBy("entity_id", "_sec").agg(F.count(F.lit(1)).alias("_c"))
    numbered = positions(per_ts, "entity_id", "_sec", weight="_c", bucket_bits=36)
    out = revs.join(numbered.select("entity_id", "_sec", F.col("seq").alias("_rank"),
                                    F.col("n_in_key").alias("_n")), ["entity_id", "_sec"])
    width = F.greatest(F.lit(1.0), F.bround(F.col("_n") / F.lit(10.0), 0))
    decile = F.least(F.lit(9), F.floor((F.col("_rank") - 1) / width).cast("int"))
    return out.select("entity_id", "rev_id", "ts", decile.alias("decile"))


def cumulative_decile_rates(ops: DataFrame, deciles: DataFrame, membership: DataFrame) -> DataFrame:
    scoped = filter_scope(ops, "statements").filter(F.col("prop").isNotNull())
    with_dec = scoped.join(deciles.select("rev_id", "decile"), "rev_id")
    per_entity = with_dec.groupBy("entity_id", "prop", "op", "decile").agg(F.count(F.lit(1)).alias("n"))
    per_class = per_entity.join(members(membership), "entity_id").groupBy(
        "class_id", "prop", "op", "decile").agg(F.sum("n").alias("n"))
    first = per_class.groupBy("class_id", "prop", "op").agg(F.min("decile").alias("_first"))
    grid = first.select("class_id", "prop", "op",
                        F.explode(F.sequence(F.col("_first"), F.lit(9))).alias("decile"))
    filled = grid.join(per_class, ["class_id", "prop", "op", "decile"], "left").fillna(0, ["n"])
    w = (Window.partitionBy("class_id", "prop", "op").orderBy("decile")
         .rowsBetween(Window.unboundedPreceding, 0))
    running = filled.withColumn("_cum", F.sum("n").over(w))
    return running.join(class_sizes(membership), "class_id").select(
        "class_id", F.col("decile").cast("int"), "prop", "op",
        (F.col("_cum") / F.col("num_instances")).alias("rate"))


def top_properties_by_decile(rates: DataFrame, term_labels: DataFrame, k: int = 26,
                             exclude: tuple = ("P31",)) -> DataFrame:
    """Top k properties per class, decile and operation type, with their names.

    ``rates`` comes from ``cumulative_decile_rates``: within a class all rates
    have one divisor, so equal edit counts tie exactly.  Excluded ids drop
    after the cut; the others keep their rank.
    """
    w = Window.partitionBy("class_id", "decile", "op").orderBy(F.col("rate").desc(), F.col("prop").asc())
    ranked = rates.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    if exclude:
        ranked = ranked.filter(~F.col("prop").isin(list(exclude)))
    return attach_labels(ranked, term_labels, on="prop").select(
        "class_id", "decile", "op", "rank", "prop", "label", "rate")


def state_transitions(ops: DataFrame, membership: DataFrame, once: bool = False) -> DataFrame:
    """Consecutive life-cycle state pairs per entity, weighted by its class count."""
    states = classify_ops(filter_scope(ops, "any")).filter(F.col("state").isNotNull())
    ordered = states.select(
        "entity_id", "state",
        (F.col("seq").cast("long") * F.lit(1 << 24) + F.col("op_idx")).alias("_order"))
    # 1024 revision positions to a bucket: a long history is ordered by many tasks.
    with_prev = positions(ordered, "entity_id", "_order", lag_cols=("state",), bucket_bits=34)
    pairs = with_prev.filter(F.col("prev_state").isNotNull()).groupBy(
        "entity_id", F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("_c"))
    weights = members(membership).groupBy("entity_id").agg(F.count(F.lit(1)).alias("_w"))
    if once:
        weights = weights.withColumn("_w", F.lit(1))
    weighted = pairs.join(weights, "entity_id").groupBy("from_state", "to_state").agg(
        F.sum(F.col("_c") * F.col("_w")).cast("long").alias("n"))
    return weighted.filter(F.col("n") > 0).select(
        (F.col("from_state") / 3).cast("int").alias("from_part"),
        (F.col("from_state") % 3).cast("int").alias("from_op"),
        (F.col("to_state") / 3).cast("int").alias("to_part"),
        (F.col("to_state") % 3).cast("int").alias("to_op"),
        "n")


# States hidden from the life-cycle graph by default: reference value replace and
# reference-value remove/add artefacts, qualifier value replace/remove and entity removal.
DEFAULT_EXCLUDED_STATES = (18, 20, 30, 32, 35)


def lifecycle_graph(transitions: DataFrame, threshold: float = 0.11,
                    exclude: tuple = DEFAULT_EXCLUDED_STATES, theta: float = 100.0) -> DataFrame:
    edges = transitions.select(
        (F.col("from_part") * 3 + F.col("from_op")).cast("int").alias("from_state"),
        (F.col("to_part") * 3 + F.col("to_op")).cast("int").alias("to_state"), "n")
    edges = edges.filter(~F.col("from_state").isin(list(exclude)) & ~F.col("to_state").isin(list(exclude))
                         & (F.col("from_state") != F.col("to_state")))
    out_w = Window.partitionBy("from_state")
    in_w = Window.partitionBy("to_state")
    shares = edges.withColumn("_out", F.sum("n").over(out_w)).withColumn("_in", F.sum("n").over(in_w))
    kept = shares.filter((F.col("n") / F.col("_out") > threshold) | (F.col("n") / F.col("_in") > threshold))
    everything = Window.partitionBy()
    scaled = (kept.withColumn("_min", F.min("n").over(everything))
              .withColumn("_max", F.max("n").over(everything)))
    weight = F.when(F.col("_max") == F.col("_min"), F.lit(1.0)).otherwise(
        F.log(float(theta), F.lit(1.0) + F.lit(theta - 1.0) * (F.col("n") - F.col("_min"))
              / (F.col("_max") - F.col("_min"))))
    return scaled.select("from_state", "to_state", F.col("n").cast("long"), weight.alias("weight"))


def correlation_matrix(df: DataFrame, cols: list) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``; null for constant columns or < 2 rows."""
    aggs = []
    names = []
    for x in cols:
        for y in cols:
            r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
            aggs.append(F.when(F.count(F.lit(1)) >= 2, r).alias(f"{x}|{y}"))
            names.append((x, y))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{x}', '{y}', `{x}|{y}`" for x, y in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (x, y, r)")


def ols_trend(df: DataFrame, xs: list, y: str) -> DataFrame:
    rows = []
    for x in xs:
        slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        enough = F.count(F.lit(1)) >= 2
        rows.append(df.agg(
            F.when(enough, slope).alias("slope"),
            F.when(enough, F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.when(enough, r * r).alias("r2")).select(F.lit(x).alias("x"), "*"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins 0..bins-1 from min to max; the last bin includes max.

    The bounds are scalar subqueries over ``values``, so the binning stays a
    narrow projection followed by one partial aggregate.
    """
    spark = values.sparkSession
    lo = values.agg(F.min(col).cast("double")).scalar()
    hi = values.agg(F.max(col).cast("double")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    binned = values.select(
        F.when(hi == lo, F.lit(0)).otherwise(
            F.least(F.lit(bins - 1), F.floor((F.col(col) - lo) / width).cast("int"))).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lo"),
        (lo + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))
