"""Link-model jobs: training, tuning, evaluation with paired tests, and dataset export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgchron.operators import embeddings as EM
from kgchron.operators import evaluation as E
from kgchron.operators import graph as G
from kgchron.operators import linksearch as LS
from kgchron.operators import negatives as N
from kgchron.operators import selection as S
from kgchron.operators import splits as SP
from kgchron.plans import graphs
from kgchron.plans.catalog import output_folder
from kgchron.session import cut_lineage
from kgchron.sources import models as MF
from kgchron.sources import rdf
from kgchron.sources import tables as T

SAMPLERS = ("uniform", "history", "inverse")


class LinkData:
    """Encoded train, validation and test links with the vocabulary and history pools."""

    def __init__(self, spark: SparkSession, folder: str):
        static = graphs._static(spark, folder)
        train = G.link_triples(static.filter(F.col("split") == "train"))
        self.vocab = cut_lineage(G.vocabulary(train))
        self.train = cut_lineage(G.encode_triples(train, self.vocab))
        self.validation = cut_lineage(G.encode_triples(
            G.link_triples(static.filter(F.col("split") == "validation")), self.vocab))
        self.test = cut_lineage(G.encode_triples(G.link_triples(static.filter(F.col("split") == "test")), self.vocab))
        self.n_entities = N.entity_count(self.vocab)
        self._pools, self._changes = {}, lambda: graphs.split_changes(spark, folder).filter(F.col("split") == "train")

    def pool(self, keep: str) -> DataFrame:
        if not self._pools:
            self._changes = cut_lineage(self._changes())
        if keep not in self._pools:
            entities = self.vocab.filter(F.col("kind") == "entity").select("term")
            self._pools[keep] = cut_lineage(N.id_pools(G.removal_pools(self._changes, entities, keep), self.vocab))
        return self._pools[keep]

    def sampler(self, name: str, k: int = 5, seed: int = 42, ignore_edit_wars: bool = False):
        if name not in SAMPLERS:
            raise ValueError(f"unknown sampler {name!r}")

        def draw(positives, number):
            if name == "uniform":
                return N.uniform_negatives(positives, self.n_entities, k, seed + number)
            if name == "history":
                pool = self.pool("uncontested" if ignore_edit_wars else "all")
                return N.history_negatives(positives, pool, self.n_entities, k, seed + number)
            return N.inverse_negatives(positives, self.pool("readded" if ignore_edit_wars else "all"), self.n_entities, k, seed + number)
        return draw


def _fit(data: LinkData, model: str, sampler: str, dim: int, rounds: int, seed: int):
    return EM.train(data.train, data.vocab, data.sampler(sampler, seed=seed), model, dim, rounds, seed=seed,
                    validation=data.validation if rounds > 1 else None)


def train_link_model(spark: SparkSession, folder: str, model: str = "transe", sampler: str = "history",
                     dim: int = 32, rounds: int = 4, seed: int = 42) -> DataFrame:
    """Trained entity and relation vectors (model, sampler, kind, term, vec)."""
    data = LinkData(spark, folder)
    ents, rels, _ = _fit(data, model, sampler, dim, rounds, seed)
    return EM.vectors_table(ents, rels, data.vocab).select(
        F.lit(model).alias("model"), F.lit(sampler).alias("sampler"), "kind", "term", "vec")


def predict_with_trained_model(spark: SparkSession, folder: str, k: int = 10, dim: int = 32, rounds: int = 4,
                               seed: int = 42, out: str | None = None) -> DataFrame:
    """The best tails and heads for the test triples' queries, by reloaded models.

    ``known`` marks candidates that form a triple of the train graph.
    """
    data = LinkData(spark, folder)
    out = out or output_folder(spark, "link_models")
    results = []
    for name in EM.MODELS:
        ents, rels, _ = _fit(data, name, "uniform", dim, rounds, seed)
        terms = {kind: data.vocab.filter(F.col("kind") == kind).select("id", "term") for kind in ("entity", "relation")}
        MF.save_link_model(MF.LinkModel(name, ents.join(terms["entity"], "id"), rels.join(terms["relation"], "id")), f"{out}/{name}")
        loaded = MF.load_link_model(spark, f"{out}/{name}")
        for side, anchor, other in (("tail", "h", "t"), ("head", "t", "h")):
            queries = data.test.select(F.col(anchor).alias("anchor"), "r")
            best = LS.best_candidates(queries, loaded.entities, loaded.relations, loaded.name, side, k)
            known = data.train.select(F.col(anchor).alias("anchor"), "r", F.col(other).alias("candidate"), F.lit(True).alias("known"))
            results.append(_named(best.join(known, ["anchor", "r", "candidate"], "left"), loaded).select(
                F.lit(loaded.name).alias("model"), F.lit(side).alias("side"), "anchor", "p", "rank", "candidate", "score",
                F.coalesce("known", F.lit(False)).alias("known")))
    return _union(results)


def _named(found: DataFrame, model: MF.LinkModel) -> DataFrame:
    """Terms instead of ids in ``anchor``, ``r`` (then ``p``) and ``candidate``."""
    for column, table, name in (("anchor", model.entities, "anchor"), ("candidate", model.entities, "candidate"), ("r", model.relations, "p")):
        found = found.join(table.select(F.col("id").alias(column), F.col("term").alias("_term")), column).drop(column).withColumnRenamed("_term", name)
    return found


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def tune_models(spark: SparkSession, folder: str, models=EM.MODELS, samplers=SAMPLERS, dims=(16,),
                rounds: int = 1, seed: int = 42) -> DataFrame:
    """Grid over model, sampler and dimension; validation two-sided filtered MRR; best per model."""
    data = LinkData(spark, folder)
    results = []
    for model in models:
        for sampler in samplers:
            for dim in dims:
                ents, rels, history = _fit(data, model, sampler, dim, rounds, seed)
                ranks = _union([LS.entity_ranks(data.validation, ents, rels, model, side, data.train) for side in ("tail", "head")])
                loss = history[-1][1] if history else None
                results.append(ranks.agg(F.avg(1.0 / F.col("rank")).alias("mrr"), F.count(F.lit(1)).alias("n"))
                               .select(F.lit(model).alias("model"), F.lit(sampler).alias("sampler"),
                                       F.lit(dim).alias("dim"), F.lit(rounds).alias("rounds"),
                                       F.lit(loss).cast("double").alias("final_loss"), "mrr", "n"))
    out = cut_lineage(_union(results))
    best = out.groupBy("model").agg(F.max_by(F.struct("sampler", "dim"), "mrr").alias("_b"))
    return out.join(best, "model").select(
        "model", "sampler", "dim", "rounds", "final_loss", "mrr", "n",
        ((F.col("_b.sampler") == F.col("sampler")) & (F.col("_b.dim") == F.col("dim"))).alias("is_best"))


def train_evaluate_link_models(spark: SparkSession, folder: str, models=EM.MODELS, samplers=SAMPLERS,
                               dim: int = 32, rounds: int = 1, seed: int = 42) -> DataFrame:
    """Train every model with every sampler, rank test triples (filtered by train and validation),
    report metrics and a McNemar test of hits@1 against the uniform sampler of the same model."""
    data = LinkData(spark, folder)
    known = data.train.unionByName(data.validation).distinct()
    rank_tables = {}
    for model in models:
        for sampler in samplers:
            ents, rels, _ = _fit(data, model, sampler, dim, rounds, seed)
            rank_tables[(model, sampler)] = cut_lineage(LS.entity_ranks(data.test, ents, rels, model, "tail", known))
    rows = []
    for (model, sampler), ranks in rank_tables.items():
        metrics = E.rank_metrics(ranks.withColumn("p", F.col("r").cast("string")), "p").filter(
            F.col("p") == "all").drop("p")
        baseline = rank_tables[(model, "uniform")] if "uniform" in samplers else ranks
        test = E.mcnemar_test(E.hit_contingency(ranks, baseline, ["h", "r", "t"], k=1))
        rows.append(metrics.crossJoin(test).select(F.lit(model).alias("model"), F.lit(sampler).alias("sampler"), "*"))
    return _union(rows)


def build_link_datasets(spark: SparkSession, folder: str, n: int | None = 350, seed: int = 42,
                        out: str | None = None) -> DataFrame:
    """Sample entities per class, replay them, write static and dynamic split graphs as N-Triples.

    Returns the triples read back per graph and split.
    """
    membership = T.class_membership(spark, folder)
    sample = S.sample_per_class(membership, n, seed).select("entity_id").distinct()
    ops = graphs._replay_ops(spark, folder).join(sample, "entity_id", "left_semi")
    static = SP.static_splits(ops, membership)
    dynamic = SP.dynamic_splits(ops, membership)
    out = out or output_folder(spark, "link_datasets")
    counts = []
    for graph_name, graph in (("static", static), ("dynamic", dynamic)):
        for split in SP.SPLITS:
            path = os.path.join(out, graph_name, split)
            rdf.write_ntriples(graph.filter(F.col("split") == split), path)
            counts.append(rdf.read_ntriples(spark, path).agg(F.count(F.lit(1)).alias("triples"))
                          .select(F.lit(graph_name).alias("graph"), F.lit(split).alias("split"), "triples"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
