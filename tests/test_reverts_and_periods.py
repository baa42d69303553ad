"""Reverts, triple periods and single-entity logs against plain Python over the same rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from kgchron.operators import analytics as A
from kgchron.operators.reverts import editor_reverts
from kgchron.operators.validity import triple_validity
from kgchron.plans import analysis
from kgchron.sources import tables as T

DUMP = ("rev_id long, page_id long, title string, parent_id long, rev_ts string, username string, "
        "contributor_id long, comment string, content_format string, text string")


@pytest.fixture(scope="module")
def edits(spark):
    """Made-up histories: nested reverts, a repeated row, wiki text and broken JSON between."""
    def document(item):
        return json.dumps({"claims": {"P1": [{"mainsnak": {"snaktype": "value", "datavalue": {
            "type": "string", "value": item}}}]} if item else []})
    states = [("a", "ann"), ("b", "bob"), ("a", "ann"), ("a", None), ("c", "ann"), ("b", "cy"), ("", ""),
              ("a", "bob"), ("a", "bob"), ("c", "cy")]
    rows = [(10 * (i + 1), 1, title, None, "2020-01-01T00:00:00Z", user, None, None, "application/json", document(item))
            for title, base in (("Q1", 0), ("Q2", 100000)) for i, (item, user) in enumerate(states, base)]
    rows.append(rows[3])
    rows.append((15, 1, "Q1", None, "2020-01-01T00:00:00Z", "ann", None, None, "text/x-wiki", "wiki"))
    rows.append((25, 1, "Q1", None, "2020-01-01T00:00:00Z", "ann", None, None, "application/json", '{"claims": '))
    return spark.createDataFrame(rows, DUMP)


def test_empty_history(spark):
    empty = spark.createDataFrame([], DUMP)
    assert editor_reverts(empty).count() == 0 and triple_validity(empty).count() == 0


def test_log_of_one_entity_is_its_part_of_the_whole_log(spark, small):
    got = analysis.ops_of_entity(spark, small).collect()
    assert [(r.seq, r.op_idx) for r in got] == sorted((r.seq, r.op_idx) for r in got)
    whole = A.filter_scope(analysis.diff_revisions(spark, small), "replay").filter(F.col("entity_id") == got[0].entity_id)
    assert {(r.rev_id, r.op_idx, r.path, r.value) for r in got} == {
        (r.rev_id, r.op_idx, r.path, r.value) for r in whole.collect()}
    assert analysis.ops_of_entity(spark, small, got[0].entity_id.lower()).count() == 0


def test_top_properties_by_decile(spark):
    rates = spark.createDataFrame(
        [("Q9", 0, "P2", "add", 0.5), ("Q9", 0, "P10", "add", 0.5), ("Q9", 0, "P31", "add", 2.0),
         ("Q9", 0, "P4", "add", 0.1), ("Q9", 1, "P4", "add", 0.1)],
        "class_id string, decile int, prop string, op string, rate double")
    labels = spark.createDataFrame([("P10", "en", "height"), ("P2", "de", "Breite")], "term_id string, lang string, label string")
    got = {tuple(r) for r in A.top_properties_by_decile(rates, labels, k=3).collect()}
    assert got == {("Q9", 0, "add", 2, "P10", "height", 0.5),
                   ("Q9", 0, "add", 3, "P2", "[No english label] (P2)", 0.5),
                   ("Q9", 1, "add", 1, "P4", "[deleted property] (P4)", 0.1)}
