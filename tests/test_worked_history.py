"""A hand-worked ten-revision history run through every stage.

Entity Q1 (class Q900, which has a second member without history) gains
P31 = Q5, flips it Q6/Q5/Q6, adds, removes and re-adds P27 = Q30, changes a
rank and adds P27 = Q31.  The documents are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kgchron.functions import terms
from kgchron.operators import analytics as A
from kgchron.operators import conflict as C
from kgchron.operators import graph as G
from kgchron.operators import history as H
from kgchron.operators import replay as R
from kgchron.operators import splits as SP

WD, WDT = terms.WD, terms.WDT


def statement(prop, item, rank="normal"):
    return {"mainsnak": {"snaktype": "value", "property": prop,
                         "datavalue": {"type": "wikibase-entityid",
                                       "value": {"entity-type": "item", "numeric-id": item}}},
            "type": "statement", "rank": rank}


DOCS = [
    {"claims": []},
    {"claims": {"P31": [statement("P31", 5)]}},
    {"claims": {"P31": [statement("P31", 6)]}},
    {"claims": {"P31": [statement("P31", 5)]}},
    {"claims": {"P31": [statement("P31", 6)]}},
    {"claims": {"P31": [statement("P31", 6)], "P27": [statement("P27", 30)]}},
    {"claims": {"P31": [statement("P31", 6)]}},
    {"claims": {"P31": [statement("P31", 6)], "P27": [statement("P27", 30)]}},
    {"claims": {"P31": [statement("P31", 6, "preferred")], "P27": [statement("P27", 30)]}},
    {"claims": {"P31": [statement("P31", 6, "preferred")], "P27": [statement("P27", 30), statement("P27", 31)]}},
]


@pytest.fixture(scope="module")
def history(spark):
    rows = [(100 + i + 1, 7, "Q1", (100 + i) if i else None, f"2020-01-{i + 1:02d}T00:00:00Z", "Editor", None,
             "", "application/json", json.dumps(doc)) for i, doc in enumerate(DOCS)]
    dump = spark.createDataFrame(rows, "rev_id long, page_id long, title string, parent_id long, rev_ts string, "
                                       "username string, contributor_id long, comment string, "
                                       "content_format string, text string")
    membership = spark.createDataFrame([("Q1", "Q900"), ("Q2", "Q900")], "entity_id string, class_id string")
    ops = H.history_ops(dump).cache()
    return dump, membership, ops


def test_operations(history):
    _, _, ops = history
    got = [(r.rev_id, r.op, r.path) for r in ops.orderBy("rev_id", "op_idx").collect()]
    n = "/claims/P31/0/mainsnak/datavalue/value/numeric-id"
    assert got == [(101, "add", "/claims"), (102, "add", "/claims/P31"), (103, "replace", n),
                   (104, "replace", n), (105, "replace", n), (106, "add", "/claims/P27"),
                   (107, "remove", "/claims/P27"), (108, "add", "/claims/P27"),
                   (109, "replace", "/claims/P31/0/rank"), (110, "add", "/claims/P27/1")]


def test_class_op_rates(history):
    _, membership, ops = history
    row = A.class_op_rates(ops, membership).collect()[0]
    assert (row["add"], row["remove"], row["replace"], row["total"]) == (2.5, 0.5, 2.0, 5.0)


def test_edit_wars(history):
    _, _, ops = history
    paths = {r.path for r in C.edit_wars(ops).collect()}
    assert paths == {"/claims/P31/0/mainsnak/datavalue/value/numeric-id", "/claims/P27"}
    early = ops.filter(F.col("rev_id") <= 104)
    assert C.edit_wars(early).count() == 0


def test_entity_stats(history):
    _, membership, ops = history
    row = C.entity_stats(ops, membership).filter(F.col("entity_id") == "Q1").collect()[0]
    expected = dict(revisions=9, ops=9, additions=4, removals=1, replacements=4, stgroups_added=3,
                    stgroups_removed=1, statements_added=1, statements_removed=0, rank_changes=1,
                    edit_wars=2, stable_props=1.0, all_props=2)
    assert {k: row[k] for k in expected} == expected


def test_deciles_and_transitions(history):
    dump, membership, ops = history
    deciles = A.revision_deciles(H.annotated_snapshots(dump, with_text=False))
    assert sorted(r.decile for r in deciles.collect()) == list(range(10))
    trans = {(r.from_part * 3 + r.from_op, r.to_part * 3 + r.to_op): r.n
             for r in A.state_transitions(ops, membership).collect()}
    assert sum(trans.values()) == 9 and trans[(7, 7)] == 2


def test_splits_and_graphs(spark, history):
    _, membership, ops = history
    replay = SP.replay_scope(ops)
    cuts = SP.temporal_split(replay).select("rev_id", "split", "_a", "_b").distinct().collect()
    assert {(r._a, r._b) for r in cuts} == {(7, 8)}
    static = SP.static_splits(replay, membership)
    links = {(r.split, r.p, r.o) for r in G.link_triples(static.select(*G.TRIPLE_COLUMNS, "split"))
             .select("s", "p", "o").join(static, ["s", "p", "o"]).collect()}
    assert links == {("train", WDT + "P31", WD + "Q6"), ("validation", WDT + "P27", WD + "Q30"),
                     ("test", WDT + "P27", WD + "Q31")}
    markers = static.filter(F.col("p") == terms.RDF_TYPE).select("split", "s", "o").collect()
    assert {(r.s, r.o) for r in markers} == {(WD + "Q900", terms.DEFAULT_UO + "kg_class"),
                                             (WD + "Q1", terms.DEFAULT_UO + "entity")}


def test_triple_changes_and_pools(spark, history):
    _, _, ops = history
    replay = SP.replay_scope(ops)
    labels = SP.temporal_split(replay).select("rev_id", "split").distinct()
    changes = R.triple_changes(replay).join(labels, "rev_id").cache()
    n = {(r.rev_id, r.op_no): (r.op_type, r.o) for r in changes.collect()}
    assert n[(103, 1)] == ("add", WD + "Q6") and n[(103, 2)] == ("remove", WD + "Q5")
    assert not any(k[0] in (101, 109) for k in n)
    train = changes.filter(F.col("split") == "train")
    contested = {(r.o, r.new_count, r.prev_count) for r in G.contested_triples(train).collect()}
    assert contested == {(WD + "Q5", 2, 2), (WD + "Q6", 2, 1)}
    vocab = spark.createDataFrame([(WD + q,) for q in ("Q1", "Q5", "Q6", "Q30")], "term string")
    def pool(keep):
        return {(r.r, r.candidate) for r in G.removal_pools(train, vocab, keep).filter(
            F.col("side") == "tail").collect()}
    assert pool("all") == {(WDT + "P31", WD + "Q5"), (WDT + "P31", WD + "Q6"), (WDT + "P27", WD + "Q30")}
    assert pool("uncontested") == {(WDT + "P27", WD + "Q30")}
    assert pool("readded") == {(WDT + "P31", WD + "Q5"), (WDT + "P31", WD + "Q6")}


def test_materialised_graph_equals_last_state(history):
    dump, _, ops = history
    changes = R.triple_changes(SP.replay_scope(ops))
    final = {(r.p, r.o) for r in G.materialize_graph(changes).collect()}
    latest = G.entity_triples(H.latest_entities(*H.snapshot_parts(dump)))
    assert final == {(r.p, r.o) for r in latest.collect()}


def test_reified_changes_round_trip(history):
    _, _, ops = history
    replay = SP.replay_scope(ops)
    changes = R.triple_changes(replay)
    graph = G.reify_changes(changes, replay.select("rev_id", "ts").distinct())
    back = G.changes_from_graph(graph)
    expected = {(r.rev_id, r.op_no, r.op_type, r.o) for r in changes.collect()}
    got = {(r.rev_id, r.op_no, r.op_type, r.new_o or r.prev_o) for r in back.collect()}
    assert got == expected
    rev_nodes = graph.filter(F.col("p") == terms.DEFAULT_UO + "timestamp").count()
    assert rev_nodes == 10
