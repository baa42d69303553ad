"""Graph, replay, temporal-split and link-prediction jobs over a folder of history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgchron.functions import terms
from kgchron.operators import analytics as A
from kgchron.operators import corrections as TC
from kgchron.operators import evaluation as E
from kgchron.operators import graph as G
from kgchron.operators import history as H
from kgchron.operators import linkpred as L
from kgchron.operators import negatives as N
from kgchron.operators import replay as R
from kgchron.operators import splits as SP
from kgchron.operators import survival as SV
from kgchron.operators import validity as V
from kgchron.session import cut_lineage
from kgchron.sources import rdf
from kgchron.sources import tables as T
from kgchron.plans.catalog import output_folder


def _replay_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Replay-scope operations, checkpointed: every graph job folds them at least once."""
    ops = H.history_ops(T.dump_revisions(spark, folder), json_last_only=False)
    return cut_lineage(SP.replay_scope(ops))


def entity_triples_df(spark: SparkSession, folder: str) -> DataFrame:
    latest = H.latest_entities(*H.snapshot_parts(T.dump_revisions(spark, folder)))
    return G.entity_triples(latest)


def entity_triples(spark: SparkSession, folder: str) -> DataFrame:
    return entity_triples_df(spark, folder).select(*G.TRIPLE_COLUMNS)


def triple_validity(spark: SparkSession, folder: str) -> DataFrame:
    return V.triple_validity(T.dump_revisions(spark, folder))


def statement_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per property, how long statements last, up to the latest revision of the history."""
    dump = T.dump_revisions(spark, folder)
    return SV.statement_survival(V.triple_validity(dump), dump.agg(F.max(H.parse_ts("rev_ts"))).first()[0])


def type_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Classes that editors replace by others as the type of entities."""
    return TC.type_corrections(_changes(spark, folder), T.dump_revisions(spark, folder), T.term_labels(spark, folder))


def link_triples(spark: SparkSession, folder: str) -> DataFrame:
    return G.link_triples(entity_triples_df(spark, folder))


def export_rdf_graphs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the current static graph as N-Triples and read it back."""
    graph = entity_triples_df(spark, folder)
    out = out or output_folder(spark, "static_graph_nt")
    rdf.write_ntriples(graph, out)
    return rdf.read_ntriples(spark, out)


def replay_ops(spark: SparkSession, folder: str) -> DataFrame:
    return R.replay_ops(_replay_ops(spark, folder))


def rebuild_entities(spark: SparkSession, folder: str, fractions=(0.7, 0.8, 0.85)) -> DataFrame:
    return SP.rebuild_entities(_replay_ops(spark, folder), fractions)


def _changes_of(ops: DataFrame) -> DataFrame:
    return cut_lineage(R.triple_changes(ops))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(R.triple_changes(_replay_ops(spark, folder)))


def triple_changes(spark: SparkSession, folder: str) -> DataFrame:
    ch = G.change_objects(_changes(spark, folder))
    return ch.select("rev_id", "seq", "ts", "op_no", "op_type", "s", "p", "new_o", "prev_o")


def materialize_graph(spark: SparkSession, folder: str) -> DataFrame:
    return G.materialize_graph(_changes(spark, folder)).select("s", "p", "o").distinct()


def _reified(spark: SparkSession, folder: str, uo: str = terms.DEFAULT_UO) -> DataFrame:
    ops = _replay_ops(spark, folder)
    revisions = ops.select("rev_id", "ts").distinct()
    return G.reify_changes(_changes_of(ops), revisions, uo)


def reify_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _reified(spark, folder).select("s", "p", "o").distinct()


def changes_from_graph(spark: SparkSession, folder: str) -> DataFrame:
    return G.changes_from_graph(_reified(spark, folder)).select(
        "rev_id", "op_no", "ts", "op_type", "s", "p", "new_o", "prev_o")


def contested_triples(spark: SparkSession, folder: str) -> DataFrame:
    return G.contested_triples(_changes(spark, folder))


def temporal_split(spark: SparkSession, folder: str, train: float = 0.7, val: float = 0.15) -> DataFrame:
    return SP.temporal_split(_replay_ops(spark, folder), train, val).select("entity_id", "rev_id", "op_idx", "split")


def _static(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(SP.static_splits(_replay_ops(spark, folder), T.class_membership(spark, folder)))


def static_splits(spark: SparkSession, folder: str) -> DataFrame:
    return _static(spark, folder).select("split", "s", "p", "o").distinct()


def dynamic_splits(spark: SparkSession, folder: str) -> DataFrame:
    return SP.dynamic_splits(_replay_ops(spark, folder), T.class_membership(spark, folder)).select(
        "split", "s", "p", "o").distinct()


def merge_graphs(spark: SparkSession, folder: str) -> DataFrame:
    st = _static(spark, folder)
    return G.merge_graphs(st.filter(F.col("split") == "train").select("s", "p", "o"),
                          st.filter(F.col("split") == "validation").select("s", "p", "o"))


def _split_links(static: DataFrame, split: str) -> DataFrame:
    return G.link_triples(static.filter(F.col("split") == split))


def _train_links_from_replay(ops: DataFrame) -> DataFrame:
    """Link triples of the train state, needing only the history (no class markers)."""
    numbered = SP.number_revisions(ops)
    a = SP.cut_points(F.col("n"), 0.7)
    states = R.states_at(numbered.withColumn("cuts", F.array(a)), as_triples=True)
    return G.link_triples(states)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return G.vocabulary(_split_links(_static(spark, folder), "train"))


def encode_triples(spark: SparkSession, folder: str) -> DataFrame:
    st = _static(spark, folder)
    vocab = G.vocabulary(_split_links(st, "train"))
    return G.encode_triples(_split_links(st, "test"), vocab)


def removal_pools(spark: SparkSession, folder: str, keep: str = "all") -> DataFrame:
    ops = _replay_ops(spark, folder)
    vocab = G.vocabulary(_train_links_from_replay(ops))
    entities = vocab.filter(F.col("kind") == "entity").select("term")
    return G.removal_pools(_train_changes(ops), entities, keep)


def predicate_counts(spark: SparkSession, folder: str, props: list | None = None) -> DataFrame:
    st = _static(spark, folder)
    every = st.filter(F.col("o").startswith(terms.WD) | F.col("o").startswith(terms.WDT)).filter(
        F.col("o_kind") == "iri").select("split", "s", "p", "o").distinct()
    prop_id = F.substring_index(F.col("p"), "/", -1)
    if props is None:
        listed = every.select(prop_id.alias("p")).distinct()
    else:
        listed = spark.createDataFrame([(x,) for x in props], "p string")
    test = every.filter(F.col("split") == "test").groupBy(prop_id.alias("p")).agg(
        F.count(F.lit(1)).cast("long").alias("n"))
    return listed.join(test, "p", "left").select("p", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))


class LinkSetup:
    """Train, validation and test link triples with the popularity baseline."""

    def __init__(self, spark: SparkSession, folder: str):
        st = _static(spark, folder)
        self.static = st
        self.train = _split_links(st, "train")
        self.validation = _split_links(st, "validation")
        self.test = _split_links(st, "test")
        self.candidates = L.candidates(self.train)
        self.tail_scores = L.popularity_scores(self.train, "tail")
        self.head_scores = L.popularity_scores(self.train, "head")

    def tail_truth(self, links: DataFrame) -> DataFrame:
        return links.select(F.col("s").alias("anchor"), "p", F.col("o").alias("answer"))

    def head_truth(self, links: DataFrame) -> DataFrame:
        return links.select(F.col("o").alias("anchor"), "p", F.col("s").alias("answer"))

    def tail_known(self, links: DataFrame) -> DataFrame:
        return links.select(F.col("s").alias("anchor"), "p", F.col("o").alias("candidate"))

    def head_known(self, links: DataFrame) -> DataFrame:
        return links.select(F.col("o").alias("anchor"), "p", F.col("s").alias("candidate"))


def _as_spo(ranks: DataFrame) -> DataFrame:
    return ranks.select(F.col("anchor").alias("s"), "p", F.col("answer").alias("o"), "rank")


def predict_links(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ls = LinkSetup(spark, folder)
    queries = ls.test.select("s", "p").distinct()
    top = L.predict_links(queries, ls.tail_scores, ls.candidates, k)
    return top.select("s", "p", "candidate", "score", "rank")


def raw_ranks(spark: SparkSession, folder: str) -> DataFrame:
    ls = LinkSetup(spark, folder)
    return _as_spo(L.ranks(ls.tail_truth(ls.test), ls.tail_scores, ls.candidates))


def filtered_ranks(spark: SparkSession, folder: str) -> DataFrame:
    ls = LinkSetup(spark, folder)
    return _as_spo(L.ranks(ls.tail_truth(ls.test), ls.tail_scores, ls.candidates, ls.tail_known(ls.train)))


def rank_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.rank_metrics(filtered_ranks(spark, folder), "p")


def _contingency(spark: SparkSession, folder: str) -> DataFrame:
    ls = LinkSetup(spark, folder)
    truth = ls.tail_truth(ls.test)
    raw = L.ranks(truth, ls.tail_scores, ls.candidates)
    filtered = L.ranks(truth, ls.tail_scores, ls.candidates, ls.tail_known(ls.train))
    return E.hit_contingency(raw, filtered, ["anchor", "p", "answer"], k=1)


def hit_contingency(spark: SparkSession, folder: str) -> DataFrame:
    return _contingency(spark, folder)


def mcnemar_test(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    return E.mcnemar_test(_contingency(spark, folder), alpha)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    ls = LinkSetup(spark, folder)
    known = ls.train.unionByName(ls.validation).distinct()
    sides = []
    for side, truth, scores, known_side in (
            ("tail", ls.tail_truth(ls.test), ls.tail_scores, ls.tail_known(known)),
            ("head", ls.head_truth(ls.test), ls.head_scores, ls.head_known(known))):
        counts = L.tie_counts(truth, scores, ls.candidates, known_side)
        sides.append(counts.select(
            F.lit(side).alias("side"), (F.col("gt") + 1).cast("double").alias("optimistic"),
            (F.col("ge") + 1).cast("double").alias("pessimistic"),
            ((F.col("gt") + F.col("ge") + 2) / 2.0).alias("realistic")))
    return E.validation_report(sides[0].unionByName(sides[1])).select(
        "side", "tie_rule", "count", "mean_rank", "mrr", "geometric_mean_rank", "median_rank",
        "hits_1", "hits_3", "hits_5", "hits_10")


def chance_adjusted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """How much better than a random order the popularity scores rank heads and tails of test links."""
    ls = LinkSetup(spark, folder)
    terms = ls.candidates.select("term")
    seen = ls.test.join(ls.train.select("p").distinct(), "p", "left_semi")
    for end in ("s", "o"):
        seen = seen.join(terms.withColumnRenamed("term", end), end, "left_semi")
    seen = cut_lineage(seen)
    known = ls.train.unionByName(ls.validation).distinct()
    sides = [L.tie_counts(truth, scores, ls.candidates, known_side).select(
        "p", F.lit(side).alias("side"), (F.col("gt") + 1 + (F.col("ge") - F.col("gt")) / 2).alias("rank"), "n")
        for side, truth, scores, known_side in (("tail", ls.tail_truth(seen), ls.tail_scores, ls.tail_known(known)),
                                                ("head", ls.head_truth(seen), ls.head_scores, ls.head_known(known)))]
    return E.chance_adjusted_metrics(sides[0].unionByName(sides[1]))


def _encoded_train(spark: SparkSession, folder: str):
    st = _static(spark, folder)
    train = _split_links(st, "train")
    vocab = G.vocabulary(train)
    return G.encode_triples(train, vocab), vocab, st


def uniform_negatives(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    encoded, vocab, _ = _encoded_train(spark, folder)
    return N.uniform_negatives(encoded, N.entity_count(vocab), k, seed)


def _pools(spark: SparkSession, folder: str, vocab: DataFrame, keep: str) -> DataFrame:
    entities = vocab.filter(F.col("kind") == "entity").select("term")
    return N.id_pools(G.removal_pools(_train_changes(_replay_ops(spark, folder)), entities, keep), vocab)


def history_negatives(spark: SparkSession, folder: str, k: int = 5, seed: int = 42,
                      ignore_edit_wars: bool = False) -> DataFrame:
    encoded, vocab, _ = _encoded_train(spark, folder)
    pools = _pools(spark, folder, vocab, "uncontested" if ignore_edit_wars else "all")
    return N.history_negatives(encoded, pools, N.entity_count(vocab), k, seed)


def inverse_negatives(spark: SparkSession, folder: str, k: int = 5, seed: int = 42,
                      ignore_edit_wars: bool = False) -> DataFrame:
    encoded, vocab, _ = _encoded_train(spark, folder)
    pools = _pools(spark, folder, vocab, "readded" if ignore_edit_wars else "all")
    return N.inverse_negatives(encoded, pools, N.entity_count(vocab), k, seed)


def history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Triple changes of the whole history (s, p, o, op_type and the object's kind)."""
    return _changes(spark, folder)


def term_vectors_input(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct terms of the triple changes (s, p and o)."""
    ch = _changes(spark, folder)
    return (ch.select(F.col("s").alias("term")).unionByName(ch.select(F.col("p").alias("term")))
            .unionByName(ch.select(F.col("o").alias("term"))).distinct())


def _labelled_changes(ops: DataFrame, train: float = 0.7, val: float = 0.15) -> DataFrame:
    labels = SP.temporal_split(ops, train, val).select("rev_id", "split").distinct()
    return _changes_of(ops).join(labels, "rev_id")


def _train_changes(ops: DataFrame) -> DataFrame:
    """Triple changes of the train period: all that a model or its negatives may learn from."""
    return _labelled_changes(ops).filter(F.col("split") == "train")


def split_changes(spark: SparkSession, folder: str, train: float = 0.7, val: float = 0.15) -> DataFrame:
    """Triple changes of entities with enough history, labelled with their revision's split."""
    return _labelled_changes(_replay_ops(spark, folder), train, val)
