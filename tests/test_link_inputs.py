"""What link predictors may see: candidates of the train links and removals of the train period.

Both histories are made up for the test.  Q1's type changes in every revision,
the last three of them after the train period; Q2 keeps its type while its rank
changes.  Q900 occurs in type markers only.
"""

from __future__ import annotations

import json

import pytest

from kgchron.functions import terms
from kgchron.plans import graphs

WD, P31 = terms.WD, terms.WDT + "P31"
TYPES = [5, 6, 5, 6, 5, 6, 7, 8, 9, 10]


def document(item, rank):
    value = {"entity-type": "item", "numeric-id": item}
    snak = {"snaktype": "value", "property": "P31", "datavalue": {"type": "wikibase-entityid", "value": value}}
    return json.dumps({"claims": {"P31": [{"mainsnak": snak, "type": "statement", "rank": rank}]}})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("history"))
    rows = []
    for i, item in enumerate(TYPES):
        for page, (title, text) in enumerate([("Q1", document(item, "normal")),
                                              ("Q2", document(5, ("normal", "preferred")[i % 2]))]):
            rows.append((100 * page + i, page, title, None, f"2020-01-{i + 1:02d}T00:00:00Z", "Editor", None, "",
                         "application/json", text))
    spark.createDataFrame(rows, "rev_id long, page_id long, title string, parent_id long, rev_ts string, username string, "
                                "contributor_id long, comment string, content_format string, text string"
                          ).write.parquet(f"{place}/dump_revisions.parquet")
    spark.createDataFrame([("Q1", "Q900"), ("Q2", "Q900")], "entity_id string, class_id string"
                          ).write.parquet(f"{place}/class_membership.parquet")
    return place


def test_removals_after_the_train_period_do_not_show(spark, folder):
    pools = {(r.side, r.anchor, r.r, r.candidate) for r in graphs.removal_pools(spark, folder).collect()}
    assert pools == {("tail", WD + "Q1", P31, WD + "Q5"), ("head", WD + "Q5", P31, WD + "Q1"),
                     ("head", WD + "Q6", P31, WD + "Q1")}


def test_terms_of_markers_are_no_candidates(spark, folder):
    found = graphs.predict_links(spark, folder).collect()
    assert {r.candidate for r in found} == {r.term for r in graphs.vocabulary(spark, folder).collect()
                                            if r.kind == "entity"} == {WD + q for q in ("Q1", "Q2", "Q5", "Q7")}
    assert [(r.s, r.candidate, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [
        (WD + "Q1", WD + "Q5", 1.0), (WD + "Q1", WD + "Q7", 1.0), (WD + "Q1", WD + "Q1", 0.0), (WD + "Q1", WD + "Q2", 0.0)]
