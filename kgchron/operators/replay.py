"""Ordered replay of each entity's patches, split by property.

JSON Patch operations are positional (array adds insert, removes shift), so
the state after an operation depends on every earlier one that touches the
same array and cannot be partially aggregated.  Replay-scope paths are
``/claims`` or lie under one ``/claims/P<n>`` key, and an operation under one
property never reads or writes another, so the unit of the sequential fold
is (entity, property) rather than the entity: a heavily edited entity is
spread over as many tasks as it has properties.

* Operations under ``/claims/P<n>`` go to that property's part; others (keys
  that are not property ids) go to the entity's residual part ``""``.
* An operation on ``/claims`` itself is sent to every part of its entity,
  its value projected on the part's keys by Spark (``from_json`` to a map,
  which keeps the key order), with the original position of each key.
* Each part is folded by one ``mapInArrow`` over partitions hash-partitioned
  by (entity, part) and sorted by (seq, op_idx); the fold holds one part of
  one document and carries it across Arrow batch boundaries.
* Each part remembers when each of its keys entered the ``claims`` object
  (seq, op_idx, position), which gives the key order of the whole document.
  Whole-document outputs are put back together by small Spark aggregations
  keyed by the operation, the revision or the state.

One fold serves three outputs:

* ``prev``    - the value each replace or remove overwrote;
* ``changes`` - per revision and touched property, the RDF objects added
  and removed (adds numbered first, then removes, each in key order);
* ``states``  - canonical JSON, or the main-snak triples, of the state
  after chosen revision counts (the temporal cuts).
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgchron.functions import jsondoc, terms

PREV_SCHEMA = T.StructType([
    T.StructField("rev_id", T.LongType()), T.StructField("op_idx", T.IntegerType()),
    T.StructField("op", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("prev_value", T.StringType()),
])

TERM_FIELDS = ["o", "o_kind", "o_datatype", "o_lang"]

CHANGE_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()), T.StructField("rev_id", T.LongType()),
    T.StructField("seq", T.IntegerType()), T.StructField("ts", T.TimestampType()),
    T.StructField("op_no", T.IntegerType()), T.StructField("op_type", T.StringType()),
    T.StructField("s", T.StringType()), T.StructField("p", T.StringType()),
] + [T.StructField(f, T.StringType()) for f in TERM_FIELDS])

STATE_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()), T.StructField("cut", T.IntegerType()),
    T.StructField("entity_json", T.StringType()),
])

STATE_TRIPLE_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()), T.StructField("cut", T.IntegerType()),
    T.StructField("s", T.StringType()), T.StructField("p", T.StringType()),
] + [T.StructField(f, T.StringType()) for f in TERM_FIELDS])


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
             T.TimestampType: pa.timestamp("us", tz="UTC")}
    return pa.schema([(f.name, kinds[type(f.dataType)]) for f in schema.fields])


def _empty_doc():
    return {"claims": {}}


def _main_objects(doc, entity_id, only):
    """The objects of each property's main snaks, or of the property ``only`` alone."""
    claims = _claims(doc)
    held = claims if isinstance(claims, dict) else ()
    return {prop: terms.property_terms(doc, entity_id, prop) for prop in held if only in (None, prop)}


def _object_changes(before, after):
    """(op_type, prop, object): objects that are new in ``after``, then those that only ``before`` has."""
    for op_type, state, other in (("add", after, before), ("remove", before, after)):
        for prop, objects in state.items():
            known = set(other.get(prop, ()))
            yield from ((op_type, prop, item) for item in objects if item not in known)


# Part-level rows the fold emits; whole-document values are assembled from them.
_KIND_FIELDS = [T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
                T.StructField("frag", T.StringType())]

_PREV_PARTS = T.StructType(PREV_SCHEMA.fields + _KIND_FIELDS)

_CHANGE_PARTS = T.StructType(
    [f for f in CHANGE_SCHEMA.fields if f.name != "op_no"]
    + [T.StructField(n, T.IntegerType()) for n in ("side", "st_seq", "st_idx", "st_pos", "n")])

_STATE_PARTS = T.StructType([T.StructField("entity_id", T.StringType()),
                             T.StructField("cut", T.IntegerType())] + _KIND_FIELDS)

_ABSENT = object()


def _claims(doc):
    return doc.get("claims", _ABSENT) if isinstance(doc, dict) else _ABSENT


def _part_rows(value):
    """(kind, key, frag) rows describing one part's share of a ``claims`` value."""
    if value is _ABSENT or value is None:
        return [("none", None, None)]
    if isinstance(value, dict):
        if not value:
            return [("dict", None, None)]
        return [("dict", k, jsondoc.canonical(k) + ":" + jsondoc.canonical(v)) for k, v in value.items()]
    return [("other", None, jsondoc.canonical(value))]


def _make_fold(mode: str):
    out_schema = {"prev": _PREV_PARTS, "changes": _CHANGE_PARTS, "states": _STATE_PARTS,
                  "state_triples": STATE_TRIPLE_SCHEMA}[mode]
    arrow_schema = _arrow(out_schema)
    names = out_schema.fieldNames()

    def fold(batches):
        out = {name: [] for name in names}
        group = None
        doc = None
        stamps = {}
        revision = None
        rev_ops = []
        rev_meta = None
        last_pos = None
        cuts = ()

        def emit(values):
            for name, value in zip(names, values):
                out[name].append(value)

        def apply(op, path, value, seq, op_idx, keypos):
            """Apply one operation and keep the entry stamps of the part's keys."""
            nonlocal doc
            parsed = None if value is None else json.loads(value)
            doc, previous = jsondoc.apply_op(doc, op, path, parsed, _ABSENT)
            claims = _claims(doc)
            if path == "/claims":
                stamps.clear()
                if isinstance(claims, dict):
                    for j, key in enumerate(claims):
                        stamps[key] = (seq, op_idx, keypos[j] if keypos and j < len(keypos) else j)
            elif isinstance(claims, dict):
                key = jsondoc.unescape_token(path.split("/")[2])
                if key in claims:
                    stamps.setdefault(key, (seq, op_idx, 0))
                else:
                    stamps.pop(key, None)
            else:
                stamps.clear()
            return previous

        def emit_state(upto):
            entity_id = group[0]
            for cut in cuts:
                if cut >= last_pos and (upto is None or cut < upto):
                    if mode == "states":
                        for kind, key, frag in _part_rows(_claims(doc)):
                            emit((entity_id, cut, kind, key, frag))
                    else:
                        for row in terms.document_triples(doc, entity_id):
                            emit((entity_id, cut) + row)

        def finish_revision():
            if rev_meta is None:
                return
            entity_id, part, rev_id, seq, ts = rev_meta
            everything = any(path == "/claims" for _, path, _, _, _ in rev_ops)
            only = None if everything else part
            before = _main_objects(doc, entity_id, only)
            before_stamps = dict(stamps)
            for op, path, value, op_idx, keypos in rev_ops:
                apply(op, path, value, seq, op_idx, keypos)
            after = _main_objects(doc, entity_id, only)
            subject = terms.WD + entity_id
            for n, (op_type, prop, term) in enumerate(_object_changes(before, after), 1):
                side, st = (0, stamps.get(prop)) if op_type == "add" else (1, before_stamps.get(prop))
                st = st or (0, 0, 0)
                emit((entity_id, rev_id, seq, ts, op_type, subject, terms.WDT + prop) + term
                     + (side,) + st + (n,))

        for batch in batches:
            cols = batch.to_pydict()
            n_rows = batch.num_rows
            positions = cols.get("pos", [None] * n_rows)
            cut_lists = cols.get("cuts", [None] * n_rows)
            for i in range(n_rows):
                key = (cols["entity_id"][i], cols["part"][i])
                rev_id = cols["rev_id"][i]
                if key != group:
                    if mode == "changes":
                        finish_revision()
                        rev_meta = None
                        rev_ops = []
                    elif mode in ("states", "state_triples") and group is not None:
                        emit_state(None)
                    group = key
                    doc = _empty_doc()
                    stamps.clear()
                    revision = None
                    last_pos = None
                    cuts = sorted(set(cut_lists[i] or ()))
                if mode == "changes" and rev_id != revision:
                    finish_revision()
                    rev_ops = []
                    rev_meta = (key[0], key[1], rev_id, cols["seq"][i], cols["ts"][i])
                revision = rev_id
                op, path, value = cols["op"][i], cols["path"][i], cols["value"][i]
                seq, op_idx, keypos = cols["seq"][i], cols["op_idx"][i], cols["keypos"][i]
                if mode == "changes":
                    rev_ops.append((op, path, value, op_idx, keypos))
                    continue
                if mode in ("states", "state_triples"):
                    pos = positions[i]
                    if last_pos is not None and pos != last_pos:
                        emit_state(pos)
                    last_pos = pos
                    apply(op, path, value, seq, op_idx, keypos)
                    continue
                previous = apply(op, path, value, seq, op_idx, keypos)
                if path == "/claims":
                    shares = [("none", None, None)] if op == "add" else _part_rows(previous)
                    for kind, k, frag in shares:
                        emit((rev_id, op_idx, op, path, None, kind, k, frag))
                else:
                    prev_text = None if (op == "add" or previous is _ABSENT) else jsondoc.canonical(previous)
                    emit((rev_id, op_idx, op, path, prev_text, None, None, None))
            if out[names[0]]:
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                out = {name: [] for name in names}
        if mode == "changes":
            finish_revision()
        elif mode in ("states", "state_triples") and group is not None:
            emit_state(None)
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return fold, out_schema


_PROPERTY_KEY = r"^P[0-9]+$"


def _json_key(key):
    return F.regexp_replace(F.to_json(F.array(key)), r"^\[|\]$", "")


def _parts(ops: DataFrame, extra: tuple = ()) -> DataFrame:
    """Operations routed to (entity_id, part), sorted for the fold.

    ``part`` is the property id of the path, or ``""`` for keys that are not
    property ids.  ``/claims`` operations are copied to every part of their
    entity with the value restricted to the part's keys; ``keypos`` holds
    each kept key's position in the original value.
    """
    cols = ["entity_id", "rev_id", "seq", "ts", "op_idx", "op", "path", "value", *extra]
    base = ops.select(*cols)
    whole = F.col("path") == "/claims"
    keyed = (base.filter(~whole)
             .withColumn("part", F.regexp_extract("path", r"^/claims/(P[0-9]+)(/|$)", 1))
             .withColumn("keypos", F.lit(None).cast("array<int>")))
    # The string map keeps nested JSON as written (numbers keep their type);
    # the variant map gives exact JSON for top-level scalar strings.
    claims_ops = (base.filter(whole)
                  .withColumn("_m", F.from_json("value", "map<string,string>"))
                  .withColumn("_mv", F.from_json("value", "map<string,variant>")))
    parts = (keyed.select("entity_id", "part")
             .unionByName(claims_ops.select("entity_id", F.explode(F.map_keys("_m")).alias("part"))
                          .filter(F.col("part").rlike(_PROPERTY_KEY)))
             .unionByName(claims_ops.select("entity_id", F.lit("").alias("part")))
             .distinct())
    m = F.col("_m")
    indexed = F.transform(F.map_keys(m), lambda k, i: F.struct(k.alias("k"), i.alias("i")))
    own = F.filter(indexed, lambda x: F.when(F.col("part") == "", ~x["k"].rlike(_PROPERTY_KEY))
                   .otherwise(x["k"] == F.col("part")))
    def sub_json(k):
        exact = F.to_json(F.col("_mv")[k])
        return (F.when(F.substring(exact, 1, 1) == '"', exact)
                .when(m[k].isNull(), F.lit("null")).otherwise(m[k]))

    frags = F.transform(own, lambda x: F.concat(_json_key(x["k"]), F.lit(":"), sub_json(x["k"])))
    projected = (F.when(F.col("value").isNull() | m.isNull(), F.col("value"))
                 .otherwise(F.concat(F.lit("{"), F.array_join(frags, ","), F.lit("}"))))
    spread = (claims_ops.join(parts, "entity_id")
              .withColumn("keypos", F.when(m.isNotNull(), F.transform(own, lambda x: x["i"])))
              .withColumn("value", projected)
              .drop("_m", "_mv"))
    routed = keyed.unionByName(spread)
    return (routed.repartition("entity_id", "part")
            .sortWithinPartitions("entity_id", "part", "seq", "op_idx"))


def _assembled(rows: DataFrame, keys: list) -> DataFrame:
    """Whole ``claims`` JSON from part rows grouped by ``keys``: (kind, key, frag) per part."""
    return rows.groupBy(*keys).agg(
        F.max((F.col("kind") == "dict").cast("int")).alias("_dict"),
        F.max(F.when(F.col("kind") == "other", F.col("frag"))).alias("_other"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "frag")))),
            lambda x: x["frag"]), ",").alias("_frags"))


def _claims_json(with_dict, other, frags):
    return (F.when(with_dict == 1, F.concat(F.lit("{"), frags, F.lit("}")))
            .when(other.isNotNull(), other))


def replay_ops(ops: DataFrame) -> DataFrame:
    """``ops`` (replay scope) plus the value each replace or remove overwrote."""
    fold, schema = _make_fold("prev")
    rows = _parts(ops).mapInArrow(fold, schema)
    single = rows.filter(F.col("kind").isNull()).select(*PREV_SCHEMA.fieldNames())
    whole = _assembled(rows.filter(F.col("kind").isNotNull()), ["rev_id", "op_idx", "op", "path"])
    whole = whole.select("rev_id", "op_idx", "op", "path", F.when(
        F.col("op") != "add", _claims_json(F.col("_dict"), F.col("_other"), F.col("_frags"))).alias("prev_value"))
    return single.unionByName(whole)


def triple_changes(ops: DataFrame) -> DataFrame:
    """Per revision, RDF objects added and removed on the touched properties.

    Columns: entity_id, rev_id, seq, ts, op_no, op_type, s, p and the changed
    object term (o, o_kind, o_datatype, o_lang).  ``op_no`` numbers the adds
    of a revision first, then its removes, each in the order of the keys of
    ``claims`` (after the revision for adds, before it for removes) and then
    of the statements; the numbering is a window over one revision.
    """
    fold, schema = _make_fold("changes")
    rows = _parts(ops).mapInArrow(fold, schema)
    order = Window.partitionBy("entity_id", "rev_id").orderBy("side", "st_seq", "st_idx", "st_pos", "p", "n")
    return rows.withColumn("op_no", F.row_number().over(order).cast("int")).select(*CHANGE_SCHEMA.fieldNames())


def states_at(ops_with_cuts: DataFrame, as_triples: bool = False) -> DataFrame:
    """States after chosen revision counts.

    ``ops_with_cuts`` carries ``pos`` (1-based index of the operation's
    revision among the entity's replayed revisions) and ``cuts`` (array of
    revision counts after which to emit).  Emits (entity_id, cut,
    entity_json) for every cut that is the ``pos`` of one of the entity's
    replayed revisions, or with ``as_triples`` the main-snak triples of each
    such state.  A part emits its state after all of its operations up to
    the cut; the cuts that name no revision are then dropped by a semi-join
    with the distinct (entity, pos) pairs.
    """
    reached = ops_with_cuts.select("entity_id", F.col("pos").alias("cut")).distinct()
    if as_triples:
        fold, schema = _make_fold("state_triples")
        rows = _parts(ops_with_cuts, ("pos", "cuts")).mapInArrow(fold, schema)
        return rows.join(reached, ["entity_id", "cut"], "left_semi")
    fold, schema = _make_fold("states")
    rows = _parts(ops_with_cuts, ("pos", "cuts")).mapInArrow(fold, schema)
    whole = _assembled(rows.join(reached, ["entity_id", "cut"], "left_semi"), ["entity_id", "cut"])
    claims = _claims_json(F.col("_dict"), F.col("_other"), F.col("_frags"))
    return whole.select("entity_id", "cut", F.when(claims.isNull(), F.lit("{}")).otherwise(
        F.concat(F.lit('{"claims":'), claims, F.lit("}"))).alias("entity_json"))
