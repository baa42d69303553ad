"""Static and dynamic RDF graphs as triple tables.

A triple table has ``s, p, o, o_kind, o_datatype, o_lang``; kind is
``iri``, ``literal`` or ``bnode``.  Graphs have set semantics.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgchron.functions import jsondoc, terms
from kgchron.session import cut_lineage

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_datatype", "o_lang"]

TRIPLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIPLE_COLUMNS])
_TRIPLE_ARROW = pa.schema([(c, pa.string()) for c in TRIPLE_COLUMNS])

LINK_PREFIXES = (terms.WD, terms.WDT)


def _document_triple_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        out = {c: [] for c in TRIPLE_COLUMNS}
        for entity_id, text in zip(cols["entity_id"], cols["entity_json"]):
            doc = jsondoc.parse_object(text)
            if doc is None:
                continue
            for row in terms.document_triples(doc, entity_id):
                for c, v in zip(TRIPLE_COLUMNS, row):
                    out[c].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=_TRIPLE_ARROW)


def entity_triples(entities: DataFrame) -> DataFrame:
    """One distinct triple per main snak of each entity document."""
    return entities.select("entity_id", "entity_json").mapInArrow(
        _document_triple_batches, TRIPLE_SCHEMA).distinct()


def link_triples(triples: DataFrame) -> DataFrame:
    """Triples whose object is an entity or property IRI."""
    cond = F.col("o").startswith(LINK_PREFIXES[0]) | F.col("o").startswith(LINK_PREFIXES[1])
    if "o_kind" in triples.columns:
        cond = cond & (F.col("o_kind") == "iri")
    return triples.filter(cond).select("s", "p", "o").distinct()


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    out = graphs[0]
    for g in graphs[1:]:
        out = out.unionByName(g)
    return out.distinct()


def change_objects(changes: DataFrame) -> DataFrame:
    """Triple changes with the object split into ``new_o`` and ``prev_o``."""
    is_add = F.col("op_type") == "add"
    return changes.withColumn("new_o", F.when(is_add, F.col("o"))).withColumn(
        "prev_o", F.when(~is_add, F.col("o")))


def materialize_graph(changes: DataFrame) -> DataFrame:
    """Replay changes in time order; a triple stays when its last change adds it.

    ``max_by`` over (ts, rev_id, op_no) is a partial aggregate per triple.
    """
    last = changes.groupBy("s", "p", "o", "o_kind", "o_datatype", "o_lang").agg(
        F.max_by(F.col("op_type"), F.struct("ts", "rev_id", "op_no")).alias("_last"))
    return last.filter(F.col("_last") == "add").select(*TRIPLE_COLUMNS)


def _iri(value):
    return F.struct(value.alias("o"), F.lit("iri").alias("o_kind"),
                    F.lit(None).cast("string").alias("o_datatype"), F.lit(None).cast("string").alias("o_lang"))


def reify_changes(changes: DataFrame, revisions: DataFrame, uo: str = terms.DEFAULT_UO,
                  keep: tuple = ()) -> DataFrame:
    """Operation and revision nodes describing each triple change.

    ``revisions`` has (rev_id, ts) for every revision with a replayed
    operation, so revisions without triple changes still get a node.
    Columns named in ``keep`` (present on both inputs) are carried through.
    """
    keep = list(keep)
    node = F.concat(F.lit(uo + "op"), F.col("rev_id").cast("string"), F.lit("_"), F.col("op_no").cast("string"))
    rev = F.concat(F.lit(uo + "rev"), F.col("rev_id").cast("string"))
    obj = F.struct(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang"))
    object_pred = F.when(F.col("op_type") == "add", F.lit(uo + "newObject")).otherwise(F.lit(uo + "prevObject"))
    rows = F.array(
        F.struct(F.lit(terms.RDF_TYPE).alias("p"), _iri(F.lit(uo + "operation")).alias("t")),
        F.struct(F.lit(uo + "fromRevision").alias("p"), _iri(rev).alias("t")),
        F.struct(F.lit(uo + "opType").alias("p"), _iri(F.concat(F.lit(uo), F.col("op_type"))).alias("t")),
        F.struct(F.lit(uo + "revSubject").alias("p"), _iri(F.col("s")).alias("t")),
        F.struct(F.lit(uo + "revProp").alias("p"), _iri(F.col("p")).alias("t")),
        F.struct(object_pred.alias("p"), obj.alias("t")),
    )
    op_triples = changes.select(*keep, node.alias("s"), F.explode(rows).alias("_r")).select(
        *keep, "s", F.col("_r.p").alias("p"), F.col("_r.t.o").alias("o"), F.col("_r.t.o_kind").alias("o_kind"),
        F.col("_r.t.o_datatype").alias("o_datatype"), F.col("_r.t.o_lang").alias("o_lang"))
    stamp = F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rev_rows = F.array(
        F.struct(F.lit(terms.RDF_TYPE).alias("p"), _iri(F.lit(uo + "revision")).alias("t")),
        F.struct(F.lit(uo + "timestamp").alias("p"),
                 F.struct(stamp.alias("o"), F.lit("literal").alias("o_kind"),
                          F.lit(None).cast("string").alias("o_datatype"),
                          F.lit(None).cast("string").alias("o_lang")).alias("t")),
    )
    rev_triples = revisions.select(*keep, rev.alias("s"), F.explode(rev_rows).alias("_r")).select(
        *keep, "s", F.col("_r.p").alias("p"), F.col("_r.t.o").alias("o"), F.col("_r.t.o_kind").alias("o_kind"),
        F.col("_r.t.o_datatype").alias("o_datatype"), F.col("_r.t.o_lang").alias("o_lang"))
    return op_triples.unionByName(rev_triples).distinct()


def changes_from_graph(graph: DataFrame, uo: str = terms.DEFAULT_UO) -> DataFrame:
    """Inverse of ``reify_changes``: one row per operation node with its revision time."""
    ops = graph.filter(F.col("s").startswith(uo + "op"))
    def pick(pred):
        return F.max(F.when(F.col("p") == uo + pred, F.col("o")))
    def pick_kind(pred, field):
        return F.max(F.when(F.col("p") == uo + pred, F.col(field)))
    per_op = ops.groupBy("s").agg(
        pick("fromRevision").alias("_rev"), pick("opType").alias("_type"),
        pick("revSubject").alias("_subject"), pick("revProp").alias("_prop"),
        pick("newObject").alias("new_o"), pick("prevObject").alias("prev_o"),
        *[pick_kind("newObject", f).alias(f"_new_{f}") for f in ("o_kind", "o_datatype", "o_lang")],
        *[pick_kind("prevObject", f).alias(f"_prev_{f}") for f in ("o_kind", "o_datatype", "o_lang")],
    )
    stamps = graph.filter(F.col("p") == uo + "timestamp").select(
        F.col("s").alias("_rev"), F.to_timestamp(F.col("o"), "yyyy-MM-dd'T'HH:mm:ssX").alias("ts"))
    name = F.substring(F.col("s"), len(uo) + 3, 1 << 20)
    out = per_op.join(stamps, "_rev", "left")
    return out.select(
        F.substring_index(name, "_", 1).cast("long").alias("rev_id"),
        F.substring_index(name, "_", -1).cast("int").alias("op_no"),
        "ts",
        F.substring(F.col("_type"), len(uo) + 1, 1 << 20).alias("op_type"),
        F.col("_subject").alias("s"), F.col("_prop").alias("p"), "new_o", "prev_o",
        F.coalesce("_new_o_kind", "_prev_o_kind").alias("o_kind"),
        F.coalesce("_new_o_datatype", "_prev_o_datatype").alias("o_datatype"),
        F.coalesce("_new_o_lang", "_prev_o_lang").alias("o_lang"))


def contested_triples(changes: DataFrame) -> DataFrame:
    """IRI-valued triples added at least twice and removed at least once."""
    iri = changes.filter(F.col("o_kind") == "iri")
    per_rev = iri.groupBy("rev_id", "s", "p", "o").agg(
        F.count_if(F.col("op_type") == "add").alias("_a"), F.count_if(F.col("op_type") == "remove").alias("_r"))
    counted = per_rev.filter(~((F.col("_a") > 0) & (F.col("_r") > 0))).groupBy("s", "p", "o").agg(
        F.sum("_a").cast("long").alias("new_count"), F.sum("_r").cast("long").alias("prev_count"))
    return counted.filter((F.col("new_count") >= 2) & (F.col("prev_count") >= 1))


def readded_triples(changes: DataFrame) -> DataFrame:
    iri = changes.filter((F.col("o_kind") == "iri") & (F.col("op_type") == "add"))
    return iri.groupBy("s", "p", "o").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(
        "s", "p", "o")


def removal_pools(changes: DataFrame, entities: DataFrame, keep: str = "all") -> DataFrame:
    """Corruption candidates from removed IRI objects.

    tail: anchor s, relation p, candidate the removed o; head: anchor o,
    relation p, candidate s.  Candidates must be in ``entities`` (a
    ``term`` column).  ``keep``: all, uncontested or readded.
    """
    removed = changes.filter((F.col("o_kind") == "iri") & (F.col("op_type") == "remove")).select(
        "s", "p", "o").distinct()
    if keep == "uncontested":
        removed = removed.join(contested_triples(changes).select("s", "p", "o"), ["s", "p", "o"], "left_anti")
    elif keep == "readded":
        removed = removed.join(readded_triples(changes), ["s", "p", "o"], "left_semi")
    elif keep != "all":
        raise ValueError(f"unknown keep mode {keep!r}")
    vocab = entities.select(F.col("term").alias("candidate")).distinct()
    tail = removed.select(F.lit("tail").alias("side"), F.col("s").alias("anchor"), F.col("p").alias("r"),
                          F.col("o").alias("candidate"))
    head = removed.select(F.lit("head").alias("side"), F.col("o").alias("anchor"), F.col("p").alias("r"),
                          F.col("s").alias("candidate"))
    return tail.unionByName(head).join(vocab, "candidate", "left_semi").select(
        "side", "anchor", "r", "candidate").distinct()


def dense_ids(terms_df: DataFrame, col: str = "term") -> DataFrame:
    """Number distinct terms 0.. in ascending code-point order without a global window.

    Terms are range-partitioned and sorted; the partitioning is materialised
    with a reliable checkpoint so partition ids are stable, then each row
    gets its local position plus the sizes of the earlier partitions (a
    table of one row per partition, broadcast by construction).
    """
    spark = terms_df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = terms_df.select(col).distinct().repartitionByRange(n_parts, col).sortWithinPartitions(col)
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_pid").select(
        col, (F.col("_local") + F.col("_offset")).cast("long").alias("id"))


def vocabulary(links: DataFrame) -> DataFrame:
    """Dense ids of entities (subjects and objects) and relations of a link graph."""
    entities = links.select(F.col("s").alias("term")).unionByName(links.select(F.col("o").alias("term")))
    relations = links.select(F.col("p").alias("term"))
    return (dense_ids(entities).withColumn("kind", F.lit("entity"))
            .unionByName(dense_ids(relations).withColumn("kind", F.lit("relation")))
            .select("kind", "term", "id"))


def encode_triples(links: DataFrame, vocab: DataFrame) -> DataFrame:
    """Map (s, p, o) to (h, r, t) ids; triples with an unseen term are dropped."""
    ent = vocab.filter(F.col("kind") == "entity").select("term", "id")
    rel = vocab.filter(F.col("kind") == "relation").select("term", "id")
    return (links.join(ent.select(F.col("term").alias("s"), F.col("id").alias("h")), "s")
            .join(rel.select(F.col("term").alias("p"), F.col("id").alias("r")), "p")
            .join(ent.select(F.col("term").alias("o"), F.col("id").alias("t")), "o")
            .select("h", "r", "t").distinct())
