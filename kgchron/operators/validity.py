"""Periods in which the triples of the graph held.

Only the triples that a revision adds or drops leave the Python stage, so the
work follows the edits and not the document sizes times the revisions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.functions import jsondoc, terms
from kgchron.operators.history import annotated_snapshots, document_pairs, slices
from kgchron.operators.ordering import positions
from kgchron.session import cut_lineage

TURN_SCHEMA = "s string, p string, o string, rev_id long, ts timestamp, holds boolean"
_TURN_ARROW = pa.schema([("s", pa.string()), ("p", pa.string()), ("o", pa.string()), ("rev_id", pa.int64()),
                         ("ts", pa.timestamp("us", tz="UTC")), ("holds", pa.bool_())])


def _named_triples(text: str | None, entity_id: str) -> set:
    """(s, p, o) of a document's main snaks, without blank nodes."""
    doc = jsondoc.parse_object(text) or {}
    return {row[:3] for row in terms.document_triples(doc, entity_id) if row[3] != "bnode"}


def _turns(batches):
    for batch in slices(batches):
        rows = []
        for pair in batch.to_pylist():
            before = _named_triples(pair["prev_text"], pair["entity_id"])
            now = _named_triples(pair["text"], pair["entity_id"])
            for triple in before ^ now:
                rows.append((*triple, pair["rev_id"], pair["ts"], triple in now))
        columns = zip(*rows) if rows else [[]] * len(_TURN_ARROW)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(column), field.type) for column, field in zip(columns, _TURN_ARROW)], schema=_TURN_ARROW)


def triple_validity(dump: DataFrame) -> DataFrame:
    """One row per unbroken run of valid snapshots at which a triple holds.

    ``from_rev`` is the first snapshot with the triple, ``to_rev`` the first
    one without it again (null while it still holds).
    """
    turns = cut_lineage(document_pairs(annotated_snapshots(dump)).mapInArrow(_turns, TURN_SCHEMA))
    keyed = turns.withColumn("_triple", F.struct("s", "p", "o"))
    linked = positions(keyed, "_triple", "rev_id", lag_cols=("rev_id", "ts"))
    # Turns of a triple alternate: an end closes the period that the turn before it opened.
    closed = ~F.col("holds")
    return linked.filter(closed | (F.col("rev_id") == F.col("last_order"))).select(
        "s", "p", "o",
        F.when(closed, F.col("prev_rev_id")).otherwise(F.col("rev_id")).alias("from_rev"),
        F.when(closed, F.col("prev_ts")).otherwise(F.col("ts")).alias("from_ts"),
        F.when(closed, F.col("rev_id")).alias("to_rev"), F.when(closed, F.col("ts")).alias("to_ts"))
