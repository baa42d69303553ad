"""Temporal train, validation and test splits of the edit history.

Each entity's replayed revisions are numbered 1..n (hot-key-safe dense
positions) and cut at ``round_half_even(n * train)`` and
``round_half_even(n * (train + val))``; entities with fewer than
``min_revisions`` replayed revisions are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.functions import terms
from kgchron.operators import analytics as A
from kgchron.operators import graph as G
from kgchron.operators import replay as R
from kgchron.operators.ordering import dense_positions


def replay_scope(ops: DataFrame) -> DataFrame:
    return A.filter_scope(ops, "replay")


def number_revisions(replay_ops: DataFrame, min_revisions: int = 10) -> DataFrame:
    """Replay-scope ops with ``pos`` (revision index) and ``n`` (revisions of the entity)."""
    numbered = dense_positions(replay_ops, "entity_id", "seq")
    return numbered.filter(F.col("n") >= min_revisions)


def cut_points(n, fraction: float):
    return F.bround(n.cast("double") * F.lit(float(fraction)), 0).cast("int")


def temporal_split(replay_ops: DataFrame, train: float = 0.7, val: float = 0.15,
                   min_revisions: int = 10) -> DataFrame:
    numbered = number_revisions(replay_ops, min_revisions)
    a = cut_points(F.col("n"), train)
    b = cut_points(F.col("n"), train + val)
    split = (F.when(F.col("pos") <= a, F.lit("train")).when(F.col("pos") <= b, F.lit("validation"))
             .otherwise(F.lit("test")))
    return numbered.withColumn("_a", a).withColumn("_b", b).withColumn("split", split)


def rebuild_entities(replay_ops: DataFrame, fractions=(0.7, 0.8, 0.85), min_revisions: int = 10) -> DataFrame:
    """Canonical JSON of each entity after the first round(n * f) replayed revisions, per f."""
    numbered = number_revisions(replay_ops, min_revisions)
    cuts = F.array(*[cut_points(F.col("n"), f) for f in fractions])
    states = R.states_at(numbered.withColumn("cuts", cuts))
    per_entity = numbered.select("entity_id", "n").distinct()
    fr = per_entity.select("entity_id", "n", F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction"))
    fr = fr.withColumn("cut", F.bround(F.col("n").cast("double") * F.col("fraction"), 0).cast("int"))
    return fr.join(states, ["entity_id", "cut"]).select("entity_id", "fraction", "entity_json")


def type_markers(entities: DataFrame, classes: DataFrame, uo: str = terms.DEFAULT_UO) -> DataFrame:
    """``class a uo:kg_class`` for every class and ``entity a uo:entity`` for every included entity."""
    def typed(ids, marker):
        return ids.select(F.concat(F.lit(terms.WD), F.col("id")).alias("s"),
                          F.lit(terms.RDF_TYPE).alias("p"), F.lit(uo + marker).alias("o"),
                          F.lit("iri").alias("o_kind"), F.lit(None).cast("string").alias("o_datatype"),
                          F.lit(None).cast("string").alias("o_lang"))
    return typed(classes.select(F.col("class_id").alias("id")).distinct(), "kg_class").unionByName(
        typed(entities.select(F.col("entity_id").alias("id")).distinct(), "entity"))


def _with_split(df: DataFrame, split: str) -> DataFrame:
    return df.withColumn("split", F.lit(split))


def cut_graphs(replay_ops: DataFrame, train: float = 0.7, val: float = 0.15,
               min_revisions: int = 10) -> tuple[DataFrame, DataFrame]:
    """The triples of the graphs at the end of the train period (G1), the validation period (G2) and the history (G3).

    Returns each triple once, with ``_g1``, ``_g2`` and ``_g3`` telling where it
    occurs, and the entities.  One replay emits all three states.
    """
    numbered = number_revisions(replay_ops, min_revisions)
    a, b, n = cut_points(F.col("n"), train), cut_points(F.col("n"), train + val), F.col("n").cast("int")
    states = R.states_at(numbered.withColumn("cuts", F.array(a, b, n)), as_triples=True)
    cuts = numbered.select("entity_id", a.alias("_a"), b.alias("_b"), n.alias("_n")).distinct()
    tagged = states.join(cuts, "entity_id")
    presence = tagged.groupBy(*G.TRIPLE_COLUMNS).agg(
        F.max(F.col("cut") == F.col("_a")).alias("_g1"),
        F.max(F.col("cut") == F.col("_b")).alias("_g2"),
        F.max(F.col("cut") == F.col("_n")).alias("_g3"))
    return presence, cuts.select("entity_id")


def static_splits(replay_ops: DataFrame, classes: DataFrame, train: float = 0.7, val: float = 0.15,
                  min_revisions: int = 10, uo: str = terms.DEFAULT_UO, strict: bool = False) -> DataFrame:
    """train = G1, validation = G2 - G1, test = G3 - G2 (``strict`` also subtracts G1), plus markers."""
    presence, entities = cut_graphs(replay_ops, train, val, min_revisions)
    test_cond = F.col("_g3") & ~F.col("_g2")
    if strict:
        test_cond = test_cond & ~F.col("_g1")
    split = (F.when(F.col("_g1"), F.array(F.lit("train")))
             .otherwise(F.array()).cast("array<string>"))
    split = F.concat(split,
                     F.when(F.col("_g2") & ~F.col("_g1"), F.array(F.lit("validation"))).otherwise(F.array()),
                     F.when(test_cond, F.array(F.lit("test"))).otherwise(F.array()))
    graphs = presence.select(*G.TRIPLE_COLUMNS, F.explode(split).alias("split"))
    markers = type_markers(entities, classes, uo)
    marked = markers.withColumn("split", F.explode(F.array(*[F.lit(x) for x in SPLITS])))
    return graphs.unionByName(marked).distinct()


SPLITS = ("train", "validation", "test")


def dynamic_splits(replay_ops: DataFrame, classes: DataFrame, train: float = 0.7, val: float = 0.15,
                   min_revisions: int = 10, uo: str = terms.DEFAULT_UO, serializer=None) -> DataFrame:
    """Reified triple changes of each period with type markers.

    ``serializer(changes, revisions)`` turns changes into triples and must
    carry the ``split`` column through; it defaults to
    ``graph.reify_changes``.  The replay runs once over the whole history, so
    entity state carries across periods.
    """
    serializer = serializer or (lambda ch, revs: G.reify_changes(ch, revs, uo, keep=("split",)))
    labelled = temporal_split(replay_ops, train, val, min_revisions)
    rev_split = labelled.select("rev_id", "ts", "split").distinct()
    changes = R.triple_changes(labelled.select(*replay_ops.columns)).join(
        rev_split.select("rev_id", "split"), "rev_id")
    graphs = serializer(changes, rev_split)
    markers = type_markers(labelled.select("entity_id"), classes, uo)
    marked = markers.withColumn("split", F.explode(F.array(*[F.lit(x) for x in SPLITS])))
    return graphs.unionByName(marked).distinct()
