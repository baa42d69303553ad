"""From raw revision snapshots to per-revision JSON patches.

The diff of a revision needs only two documents: its own snapshot and the
latest earlier *valid* snapshot of the same entity.  The id of that previous
snapshot comes from a hot-key-safe running scan (``ordering.positions``); its
text is then fetched with an equi-join on the unique ``rev_id``, which is
evenly spread whatever the entity sizes.  The diff itself runs per row pair
in Arrow batches, so a long history is diffed by many tasks at once.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from kgchron.functions import jsondoc
from kgchron.operators.ordering import positions
from kgchron.session import cut_lineage

JSON_FORMAT = "application/json"

SNAPSHOT_COLUMNS = ["page_id", "entity_id", "rev_id", "parent_id", "seq", "ts",
                    "username", "comment", "format", "text"]

OPS_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("rev_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("op_idx", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("norm_value", T.StringType()),
])


#: Documents of a batch that are held as Python objects at a time.
SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that a task's memory doesn't follow the size of its batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _each_document(texts: pa.Array, result: Callable, out: pa.DataType) -> pa.Array:
    """``result`` of every text's parsed document (None where it is no JSON object)."""
    parts = [pa.array([result(jsondoc.parse_object(text)) for text in texts.slice(start, SLICE_ROWS).to_pylist()], out)
             for start in range(0, len(texts), SLICE_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], out)


def parse_ts(col):
    return F.to_timestamp(col, "yyyy-MM-dd'T'HH:mm:ssX")


@arrow_udf(T.BooleanType())
def parses_as_object(texts: pa.Array) -> pa.Array:
    """Whether the diff can read each text: the same parser decides both, at any size."""
    return _each_document(texts, lambda doc: doc is not None, pa.bool_())


def is_json_object(text_col, format_col) -> "F.Column":
    """True when the revision is JSON and its text parses as a JSON object."""
    return F.coalesce(parses_as_object(F.when(format_col == F.lit(JSON_FORMAT), text_col)), F.lit(False))


def typed_revisions(dump: DataFrame) -> DataFrame:
    """Distinct revisions with typed columns and the ``diffable`` flag."""
    return dump.dropDuplicates(["rev_id"]).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("title").alias("entity_id"),
        F.col("rev_id").cast("long").alias("rev_id"),
        F.coalesce(F.col("parent_id").cast("long"), F.lit(0).cast("long")).alias("parent_id"),
        parse_ts(F.col("rev_ts")).alias("ts"),
        F.coalesce(F.col("username"), F.lit("")).alias("username"),
        F.coalesce(F.col("comment"), F.lit("")).alias("comment"),
        F.col("content_format").alias("format"),
        F.col("text"),
    ).withColumn("diffable", is_json_object(F.col("text"), F.col("format")))


def narrow_revisions(dump: DataFrame) -> DataFrame:
    """Distinct revisions with typed columns and ``diffable``, without the text.

    The JSON validity of each text is decided here, once, on the raw rows:
    copies of a revision are equal in every column, so a plain distinct over
    the narrow columns (a hash aggregate, no text carried) leaves one row per
    ``rev_id``.
    """
    return dump.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("title").alias("entity_id"),
        F.col("rev_id").cast("long").alias("rev_id"),
        F.coalesce(F.col("parent_id").cast("long"), F.lit(0).cast("long")).alias("parent_id"),
        parse_ts(F.col("rev_ts")).alias("ts"),
        F.coalesce(F.col("username"), F.lit("")).alias("username"),
        F.coalesce(F.col("comment"), F.lit("")).alias("comment"),
        F.col("content_format").alias("format"),
        is_json_object(F.col("text"), F.col("content_format")).alias("diffable"),
    ).distinct()


def shuffled(texts: DataFrame) -> DataFrame:
    """``texts``, to be joined by a shuffle.

    Successive documents of an entity compress to a small part of their size,
    so Spark takes a table of them for a small one and would gather it on the
    driver to send it to every task.
    """
    return texts.hint("merge")


def revision_texts(dump: DataFrame) -> DataFrame:
    """(rev_id, text), one row per revision."""
    return shuffled(dump.select(F.col("rev_id").cast("long").alias("rev_id"), "text").dropDuplicates(["rev_id"]))


def snapshot_parts(dump: DataFrame):
    """(narrow, texts): annotated revisions without text, and (rev_id, text).

    ``narrow`` has the snapshot columns except ``text`` plus ``diffable``,
    ``prev_valid_rev`` (the latest earlier diffable revision),
    ``n_revisions``, ``last_rev``, ``last_valid_rev``, ``last_format`` and
    ``last_diffable`` (of the entity's last revision).  The text is read once
    for the validity flags; the narrow rows are then cut from that scan with
    a reliable checkpoint, so the several branches of the ordering scan read
    a small table instead of re-parsing every document.  Texts are joined
    back by ``rev_id`` where needed.
    """
    typed = cut_lineage(narrow_revisions(dump))
    out = positions(typed, "entity_id", "rev_id", flag=F.col("diffable"),
                    last_cols=("format", "diffable"))
    narrow = (out.withColumnRenamed("prev_flagged", "prev_valid_rev")
              .withColumnRenamed("last_flagged", "last_valid_rev")
              .withColumnRenamed("n_in_key", "n_revisions")
              .withColumnRenamed("last_order", "last_rev"))
    return narrow, revision_texts(dump)


def annotated_snapshots(dump: DataFrame, with_text: bool = True) -> DataFrame:
    """Annotated revisions (see ``snapshot_parts``), with the text joined back when asked."""
    narrow, texts = snapshot_parts(dump)
    return narrow.join(texts, "rev_id") if with_text else narrow


@arrow_udf(T.StringType())
def canonical_json(texts: pa.Array) -> pa.Array:
    """Canonical JSON of each JSON-object text (null when it is not one)."""
    return _each_document(texts, lambda doc: None if doc is None else jsondoc.canonical(doc), pa.string())


@arrow_udf(T.StringType())
def document_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text's canonical JSON (null when it is no JSON object)."""
    return _each_document(texts, lambda doc: None if doc is None else hashlib.sha256(
        jsondoc.canonical(doc).encode()).hexdigest(), pa.string())


def read_revision_snapshots(dump: DataFrame) -> DataFrame:
    """Typed snapshots: one row per distinct revision with its 1-based ``seq``."""
    return annotated_snapshots(dump).select(*SNAPSHOT_COLUMNS)


def json_pages(snapshots: DataFrame) -> DataFrame:
    """Revisions of entities whose last revision is JSON, with ``diffable``."""
    return snapshots.filter(F.col("last_format") == F.lit(JSON_FORMAT))


def _diff_batches(batches):
    # The parser takes documents nested some thousand levels deep; the diff walks them by recursion.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 50_000))
    for batch in slices(batches):
        cols = batch.to_pydict()
        out = {name: [] for name in OPS_SCHEMA.fieldNames()}
        for entity_id, rev_id, seq, ts, prev_text, text in zip(
                cols["entity_id"], cols["rev_id"], cols["seq"], cols["ts"],
                cols["prev_text"], cols["text"]):
            current = jsondoc.parse_object(text, exact_numbers=True)
            if current is None:
                continue
            previous = jsondoc.parse_object(prev_text, exact_numbers=True) if prev_text is not None else {}
            if previous is None:
                previous = {}
            for idx, (op, path, value) in enumerate(
                    jsondoc.diff(previous, current, same=jsondoc.equality_for(prev_text, text))):
                out["entity_id"].append(entity_id)
                out["rev_id"].append(rev_id)
                out["seq"].append(seq)
                out["ts"].append(ts)
                out["op_idx"].append(idx)
                out["op"].append(op)
                out["path"].append(jsondoc.printable(path))
                if op == "remove":
                    out["value"].append(None)
                    out["norm_value"].append(None)
                else:
                    out["value"].append(jsondoc.canonical(value))
                    out["norm_value"].append(jsondoc.norm_value(value))
        yield pa.RecordBatch.from_pydict(out, schema=_OPS_ARROW)


_OPS_ARROW = pa.schema([
    ("entity_id", pa.string()), ("rev_id", pa.int64()), ("seq", pa.int32()),
    ("ts", pa.timestamp("us", tz="UTC")), ("op_idx", pa.int32()), ("op", pa.string()),
    ("path", pa.string()), ("value", pa.string()), ("norm_value", pa.string()),
])


def document_pairs(snapshots: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Every diffable revision with its text and the latest earlier valid one (``prev_text``, null if none).

    ``snapshots`` is ``annotated_snapshots`` output (optionally filtered to a
    set of entities).  ``texts`` (rev_id, text) supplies the earlier documents
    where ``snapshots`` lacks some, such as the last stored state of an entity
    when a new slice is appended.
    """
    valid = snapshots.filter(F.col("diffable"))
    # First revisions have no earlier one; a key of their own, below all ids, spreads them over the tasks.
    before = F.coalesce(F.col("prev_valid_rev"), F.lit(-1) - F.col("rev_id")).alias("prev_valid_rev")
    current = valid.select("entity_id", "rev_id", "seq", "ts", before, "text")
    previous = (valid if texts is None else texts).select(
        F.col("rev_id").alias("prev_valid_rev"), F.col("text").alias("prev_text"))
    # A shuffled merge join on the (unique) previous revision id: the pairs
    # that feed the Python diff are then partitioned by the size of the two
    # documents they carry, not by the size of the narrow ordering rows.
    return current.hint("merge").join(previous, "prev_valid_rev", "left").select(
        "entity_id", "rev_id", "seq", "ts", "prev_text", "text")


def diff_snapshots(snapshots: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """One row per JSON Patch operation of every diffable revision (inputs as in ``document_pairs``).

    Columns: entity_id, rev_id, seq, ts, op_idx, op, path, value (canonical
    JSON, null for removes) and norm_value (the comparable value of adds and
    replaces).
    """
    return document_pairs(snapshots, texts).mapInArrow(_diff_batches, OPS_SCHEMA)


def diff_revisions(dump: DataFrame) -> DataFrame:
    """Operations of all revisions of the dump (entity_id, rev_id, seq, op_idx, op, path, value)."""
    return diff_snapshots(annotated_snapshots(dump))


def history_ops(dump: DataFrame, json_last_only: bool = True) -> DataFrame:
    """The operation log used by the analyses.

    With ``json_last_only`` only entities whose last revision is JSON count.
    """
    snaps = annotated_snapshots(dump)
    if json_last_only:
        snaps = json_pages(snaps)
    return diff_snapshots(snaps)


def latest_entities(narrow: DataFrame, texts: DataFrame) -> DataFrame:
    """Last valid JSON document (canonical) of each entity whose last revision is JSON.

    Only the one winning revision per entity is joined with the texts.
    """
    kept = json_pages(narrow)
    heads = kept.filter(F.col("rev_id") == F.col("last_rev")).select(
        "entity_id", "page_id", F.col("n_revisions").cast("long").alias("n_revisions"), "last_valid_rev")
    winners = heads.join(texts.select(F.col("rev_id").alias("last_valid_rev"), "text"), "last_valid_rev", "left")
    return winners.select("entity_id", "page_id", canonical_json(F.col("text")).alias("entity_json"), "n_revisions")
