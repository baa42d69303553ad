"""Joins with the documents of revisions: always by a shuffle, never by sending all documents to every task."""

from __future__ import annotations

from kgchron.operators import history as H
from kgchron.operators.ordering import positions


def _dump(spark):
    """Three revisions of one entity, made up for the test."""
    rows = [("1", "Q1", str(n), None, f"2020-01-0{n}T00:00:00Z", "a", "", "application/json", f'{{"n":{n}}}') for n in (1, 2, 3)]
    return spark.createDataFrame(
        rows, "page_id string, title string, rev_id string, parent_id string, rev_ts string, username string, "
              "comment string, content_format string, text string")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_never_broadcast(spark):
    dump = _dump(spark)
    for df in (H.annotated_snapshots(dump), H.history_ops(dump), H.latest_entities(*H.snapshot_parts(dump))):
        assert "text" in _plan(df)
        assert "BroadcastHashJoin [rev_id" not in _plan(df)
        assert "BroadcastHashJoin [last_valid_rev" not in _plan(df)
    assert [(r["rev_id"], r["op"], r["value"]) for r in H.history_ops(dump).orderBy("rev_id").collect()] == [
        (1, "add", "1"), (2, "replace", "2"), (3, "replace", "3")]


def test_rows_are_never_broadcast_to_find_their_positions(spark):
    rows = spark.sql("select * from values ('a', 1L), ('a', 70000L), ('b', 5L) t(k, n)")
    out = positions(rows, "k", "n")
    for df in (out, out.select("k", "n_in_key")):
        assert "SortMergeJoin" in _plan(df) and "Broadcast" not in _plan(df)
    assert sorted(tuple(r) for r in out.select("k", "n", "seq", "n_in_key").collect()) == [
        ("a", 1, 1, 2), ("a", 70_000, 2, 2), ("b", 5, 1, 1)]


def test_long_batches_are_worked_on_in_slices(spark):
    texts = ['{"b":1,  "a":[]}', "no json", None] * (H.SLICE_ROWS + 1)
    rows = spark.createDataFrame(enumerate(texts), "n int, text string").coalesce(1)
    out = rows.select("n", H.canonical_json("text").alias("c"), H.parses_as_object("text").alias("ok"),
                      H.document_digest("text").alias("d")).orderBy("n").collect()
    assert [(r["c"], r["ok"]) for r in out] == [('{"a":[],"b":1}', True), (None, False), (None, False)] * (H.SLICE_ROWS + 1)
    assert len({r["d"] for r in out}) == 2
