"""Editing-behaviour jobs over a folder of history tables.

Each job takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected.  The diff of the whole history is the shared first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgchron.operators import analytics as A
from kgchron.operators import conflict as C
from kgchron.operators import history as H
from kgchron.operators import reverts as R
from kgchron.operators import selection as S
from kgchron.session import cut_lineage
from kgchron.sources import tables as T


def _ops(spark: SparkSession, folder: str, json_last_only: bool = False) -> DataFrame:
    """The diffed operation log, written once to the checkpoint folder.

    The diff is the costly Python stage and most jobs read its output more
    than once, so its lineage is cut with a reliable checkpoint.
    """
    return cut_lineage(H.history_ops(T.dump_revisions(spark, folder), json_last_only=json_last_only))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated revisions without their texts (positions, validity, entity facts)."""
    return H.annotated_snapshots(T.dump_revisions(spark, folder), with_text=False)


def diff_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return _ops(spark, folder).select("entity_id", "rev_id", "seq", "op_idx", "op", "path", "value")


def filter_scope(spark: SparkSession, folder: str, scope: str = "statements") -> DataFrame:
    return A.filter_scope(_ops(spark, folder), scope).select(
        "rev_id", "op_idx", "entity_id", "op", "path", "prop")


def classify_ops(spark: SparkSession, folder: str) -> DataFrame:
    return A.classify_ops(A.filter_scope(_ops(spark, folder), "any")).select(
        "rev_id", "op_idx", "path", "part", "state_op", "state")


def op_values(spark: SparkSession, folder: str) -> DataFrame:
    return _ops(spark, folder).filter(F.col("op").isin("add", "replace")).select(
        "rev_id", "op_idx", "op", "path", "norm_value")


def ops_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    return A.ops_per_entity(_ops(spark, folder))


def op_descriptives(spark: SparkSession, folder: str) -> DataFrame:
    return A.op_descriptives(_ops(spark, folder), T.class_membership(spark, folder))


def class_op_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.class_op_rates(_ops(spark, folder, json_last_only=True), T.class_membership(spark, folder))


def _class_rates_with_rank(spark: SparkSession, folder: str) -> DataFrame:
    rates = class_op_rates(spark, folder)
    typed = S.typed_entities(T.entity_pagerank(spark, folder), T.instance_triples(spark, folder))
    ranks = S.classrank(typed).select("class_id", "classrank")
    return rates.join(ranks, "class_id", "left")


def busiest_classes(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    from kgchron.operators.ranking import top_k
    best = top_k(_class_rates_with_rank(spark, folder), k, [F.col("total").desc(), F.col("class_id").asc()])
    return best.select("rank", "class_id", "add", "remove", "replace", "total", "classrank")


RATE_COLUMNS = ["add", "remove", "replace", "total", "classrank"]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rows = _class_rates_with_rank(spark, folder).filter(F.col("classrank").isNotNull())
    return A.correlation_matrix(rows, RATE_COLUMNS)


def ols_trend(spark: SparkSession, folder: str) -> DataFrame:
    rows = _class_rates_with_rank(spark, folder).filter(F.col("classrank").isNotNull())
    return A.ols_trend(rows, ["remove", "add"], "classrank")


def latest_entities(spark: SparkSession, folder: str) -> DataFrame:
    return H.latest_entities(*H.snapshot_parts(T.dump_revisions(spark, folder)))


def property_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return A.property_prevalence(latest_entities(spark, folder), T.class_membership(spark, folder))


def property_edit_rates(spark: SparkSession, folder: str, scope: str = "statements") -> DataFrame:
    rates = A.property_edit_rates(_ops(spark, folder), T.class_membership(spark, folder), scope)
    return rates.select("class_id", "prop", "op", "rate")


def property_edit_totals(spark: SparkSession, folder: str, scope: str = "statements") -> DataFrame:
    return A.property_edit_totals(_ops(spark, folder), scope)


def top_properties(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    return A.top_properties(A.property_edit_rates(_ops(spark, folder), T.class_membership(spark, folder)), k)


def edit_wars(spark: SparkSession, folder: str) -> DataFrame:
    return C.edit_wars(_ops(spark, folder)).select("entity_id", "path", "prop", "n_changes", "n_values")


def entity_property_stats(spark: SparkSession, folder: str) -> DataFrame:
    return C.entity_property_stats(_ops(spark, folder))


def _entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    return C.entity_stats(_ops(spark, folder), T.class_membership(spark, folder))


ENTITY_STATS_COLUMNS = ["entity_id", "class_id", "revisions", "ops", "additions", "removals",
                        "replacements", "rank_changes", "edit_wars", "stable_props", "all_props"]


def entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _entity_stats(spark, folder).select(*ENTITY_STATS_COLUMNS)


CLASS_PROPERTY_COLUMNS = ["class_id", "prop", "revisions", "ops", "additions", "removals",
                          "replacements", "rank_changes", "edit_wars"]


def class_property_stats(spark: SparkSession, folder: str) -> DataFrame:
    stats = C.class_property_stats(C.entity_property_stats(_ops(spark, folder)),
                                   T.class_membership(spark, folder))
    return stats.select(*CLASS_PROPERTY_COLUMNS)


def entity_conflict(spark: SparkSession, folder: str) -> DataFrame:
    return C.entity_conflict(_entity_stats(spark, folder)).select(
        "entity_id", "edit_wars", "revisions", "mean_edit_wars", "percentile")


def property_conflict(spark: SparkSession, folder: str) -> DataFrame:
    stats = C.class_property_stats(C.entity_property_stats(_ops(spark, folder)),
                                   T.class_membership(spark, folder))
    return C.property_conflict(stats).select(
        "prop", "edit_wars", "revisions", "additions", "mean_edit_wars", "percentile")


def _class_conflict(spark: SparkSession, folder: str) -> DataFrame:
    return C.class_conflict(_entity_stats(spark, folder), T.class_membership(spark, folder))


def class_conflict(spark: SparkSession, folder: str) -> DataFrame:
    return _class_conflict(spark, folder).select(
        "class_id", "edit_wars", "revisions", "ops", "num_instances", "mean_edit_wars", "percentile")


def most_conflicted_classes(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    return C.most_conflicted_classes(_class_conflict(spark, folder), k).select(
        "rank", "class_id", "edit_wars", "revisions", "ops", "num_instances", "mean_edit_wars", "percentile")


def conflicted_properties_board(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    stats = C.class_property_stats(C.entity_property_stats(_ops(spark, folder)),
                                   T.class_membership(spark, folder))
    return C.conflicted_properties_board(C.property_conflict(stats), k)


def mean_confidence(spark: SparkSession, folder: str, level: float = 0.95) -> DataFrame:
    from kgchron.operators.evaluation import mean_confidence as mc
    per_entity = C.entity_conflict(_entity_stats(spark, folder)).select("entity_id", "mean_edit_wars")
    grouped = per_entity.join(A.members(T.class_membership(spark, folder)), "entity_id")
    return mc(grouped, "class_id", "mean_edit_wars", level)


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    kept = H.json_pages(_snapshots(spark, folder))
    pagerank = T.entity_pagerank(spark, folder)
    typed = (T.instance_triples(spark, folder).filter(F.col("p").endswith("/P31"))
             .select(S.local_name(F.col("s")).alias("entity_id")).distinct()
             .join(pagerank.select("entity_id"), "entity_id", "left_semi"))
    parts = [
        kept.agg(F.countDistinct("entity_id").alias("n")).withColumn("name", F.lit("entities")),
        kept.agg(F.countDistinct("rev_id").alias("n")).withColumn("name", F.lit("revisions")),
        T.class_membership(spark, folder).distinct().agg(F.count(F.lit(1)).alias("n"))
        .withColumn("name", F.lit("memberships")),
        pagerank.agg(F.count(F.lit(1)).alias("n")).withColumn("name", F.lit("scored_entities")),
        typed.agg(F.count(F.lit(1)).alias("n")).withColumn("name", F.lit("typed_entities")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("name", F.col("n").cast("long"))


def class_coverage(spark: SparkSession, folder: str) -> DataFrame:
    kept = H.json_pages(_snapshots(spark, folder))
    return A.class_coverage(kept, T.class_membership(spark, folder))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    ids = A.filter_scope(_ops(spark, folder), "any").filter(F.col("prop").isNotNull()).select(
        F.col("prop").alias("id")).distinct()
    return A.attach_labels(ids, T.term_labels(spark, folder)).select("id", "label")


def attach_classes(spark: SparkSession, folder: str) -> DataFrame:
    titles = T.dump_revisions(spark, folder).select(F.col("title").alias("entity_id")).distinct()
    return A.attach_classes(titles, T.class_membership(spark, folder)).select("entity_id", "class_ids")


def revision_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return A.revision_deciles(H.json_pages(_snapshots(spark, folder)))


def cumulative_decile_rates(spark: SparkSession, folder: str) -> DataFrame:
    narrow, texts = H.snapshot_parts(T.dump_revisions(spark, folder))
    kept = H.json_pages(narrow)
    ops = cut_lineage(H.diff_snapshots(kept.join(texts, "rev_id")))
    return A.cumulative_decile_rates(ops, A.revision_deciles(kept), T.class_membership(spark, folder))


def top_properties_by_decile(spark: SparkSession, folder: str, k: int = 26) -> DataFrame:
    """Most edited properties of each class as its entities' histories went on."""
    return A.top_properties_by_decile(cumulative_decile_rates(spark, folder), T.term_labels(spark, folder), k)


def editor_reverts(spark: SparkSession, folder: str) -> DataFrame:
    return R.editor_reverts(T.dump_revisions(spark, folder))


def state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return A.state_transitions(_ops(spark, folder), T.class_membership(spark, folder))


def lifecycle_graph(spark: SparkSession, folder: str, threshold: float = 0.11) -> DataFrame:
    return A.lifecycle_graph(state_transitions(spark, folder), threshold)


def class_size_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    sizes = A.class_sizes(T.class_membership(spark, folder))
    return A.histogram(sizes, "num_instances", bins)


def ops_of_class(spark: SparkSession, folder: str, class_id: str | None = None,
                 scope: str = "statements") -> DataFrame:
    """Scoped operation log of one class (default: the class with most members)."""
    membership = T.class_membership(spark, folder)
    pairs = A.members(membership)
    if class_id is None:
        chosen = (A.class_sizes(membership).orderBy(F.col("num_instances").desc(), F.col("class_id").asc())
                  .limit(1).select("class_id"))
    else:
        chosen = spark.createDataFrame([(class_id,)], "class_id string")
    entities = pairs.join(F.broadcast(chosen), "class_id").select(F.col("entity_id").alias("title"))
    return _ops_of(spark, folder, entities, scope).select(
        "entity_id", "rev_id", "seq", "op_idx", "ts", "op", "path", "value").orderBy("entity_id", "seq", "op_idx")


def _ops_of(spark: SparkSession, folder: str, titles: DataFrame, scope: str) -> DataFrame:
    """Scoped operations of the entities in ``titles``; only their revisions are diffed."""
    revisions = T.dump_revisions(spark, folder).join(titles, "title", "left_semi")
    return A.filter_scope(H.history_ops(revisions, json_last_only=False), scope)


def ops_of_entity(spark: SparkSession, folder: str, entity_id: str | None = None,
                  scope: str = "replay") -> DataFrame:
    """Scoped operation log of one entity (default: the one with most revisions)."""
    if entity_id is None:
        revisions = T.dump_revisions(spark, folder).select("title", "rev_id").distinct()
        chosen = (revisions.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("n").desc(), F.col("title").asc()).limit(1).select("title"))
    else:
        chosen = spark.createDataFrame([(entity_id,)], "title string")
    return _ops_of(spark, folder, F.broadcast(chosen), scope).select(
        "rev_id", "entity_id", "seq", "op_idx", "ts", "op", "path", "prop", "value").orderBy("seq", "op_idx")


# Reference SQL (DuckDB): over the raw tables, or over the operation log registered as the
# view ``ops`` (columns of ``history.OPS_SCHEMA``), used by the tests as independent statements
# of what the jobs return.

ATTACH_CLASSES_SQL = """
WITH t AS (SELECT DISTINCT title AS entity_id FROM dump_revisions),
c AS (SELECT entity_id, list_sort(list(DISTINCT class_id)) AS class_ids FROM class_membership GROUP BY entity_id)
SELECT t.entity_id, coalesce(c.class_ids, []::VARCHAR[]) AS class_ids FROM t LEFT JOIN c USING (entity_id)
"""

CLASS_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT ON (rev_id) * FROM dump_revisions),
kept AS (SELECT title AS entity_id FROM d GROUP BY title HAVING arg_max(content_format, rev_id) = 'application/json'),
m AS (SELECT DISTINCT entity_id, class_id FROM class_membership)
SELECT class_id, count(*) AS num_instances,
       count(*) FILTER (WHERE entity_id IN (SELECT entity_id FROM kept)) AS indexed_instances
FROM m GROUP BY class_id
"""

DATASET_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (rev_id) * FROM dump_revisions),
kept AS (SELECT title FROM d GROUP BY title HAVING arg_max(content_format, rev_id) = 'application/json')
SELECT 'entities' AS name, count(*) AS n FROM kept
UNION ALL SELECT 'revisions', count(*) FROM d WHERE title IN (SELECT title FROM kept)
UNION ALL SELECT 'memberships', count(*) FROM (SELECT DISTINCT entity_id, class_id FROM class_membership)
UNION ALL SELECT 'scored_entities', count(*) FROM entity_pagerank
UNION ALL SELECT 'typed_entities', count(*) FROM (
  SELECT DISTINCT regexp_extract(s, '[^/]*$') AS entity_id FROM instance_triples WHERE ends_with(p, '/P31'))
  WHERE entity_id IN (SELECT entity_id FROM entity_pagerank)
"""

REVISION_DECILES_SQL = """
WITH d AS (SELECT DISTINCT ON (rev_id) * FROM dump_revisions),
kept AS (SELECT title FROM d GROUP BY title HAVING arg_max(content_format, rev_id) = 'application/json'),
r AS (SELECT title AS entity_id, rev_id, strptime(rev_ts, '%Y-%m-%dT%H:%M:%SZ') AS ts,
             rank() OVER (PARTITION BY title ORDER BY strptime(rev_ts, '%Y-%m-%dT%H:%M:%SZ')) AS rk,
             count(*) OVER (PARTITION BY title) AS n
      FROM d WHERE title IN (SELECT title FROM kept))
SELECT entity_id, rev_id, ts,
       CAST(least(9, floor((rk - 1) / greatest(1, round_even(n / 10.0, 0)))) AS INTEGER) AS decile
FROM r
"""

CLASS_SIZE_HISTOGRAM_SQL = """
WITH sizes AS (SELECT class_id, count(DISTINCT entity_id) AS size FROM class_membership GROUP BY class_id),
b AS (SELECT min(size)::DOUBLE AS lo, max(size)::DOUBLE AS hi FROM sizes),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE least(9, CAST(floor((size - b.lo) / ((b.hi - b.lo) / 10.0)) AS INTEGER)) END AS bin
  FROM sizes, b)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * (b.hi - b.lo) / 10.0 AS lo,
       b.lo + (g.bin + 1) * (b.hi - b.lo) / 10.0 AS hi,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS n
FROM range(10) g(bin), b
"""

CLASS_OP_RATES_SQL = """
WITH m AS (SELECT DISTINCT entity_id, class_id FROM class_membership),
sizes AS (SELECT class_id, count(*) AS num_instances FROM m GROUP BY class_id),
counted AS (
  SELECT m.class_id, count(*) FILTER (WHERE op = 'add') AS a, count(*) FILTER (WHERE op = 'remove') AS r,
         count(*) FILTER (WHERE op = 'replace') AS p
  FROM ops JOIN m USING (entity_id) GROUP BY m.class_id)
SELECT s.class_id, s.num_instances, coalesce(a, 0) / s.num_instances AS "add",
       coalesce(r, 0) / s.num_instances AS "remove", coalesce(p, 0) / s.num_instances AS "replace",
       (coalesce(a, 0) + coalesce(r, 0) + coalesce(p, 0)) / s.num_instances AS total
FROM sizes s LEFT JOIN counted USING (class_id)
"""

STATEMENT_SCOPE_SQL = """
SELECT rev_id, op_idx, entity_id, op, path, regexp_extract(path, 'P[0-9]+') AS prop
FROM ops
WHERE starts_with(path, '/claims/P') AND NOT regexp_matches(path, '/hash|[0-9]/id|/references|/qualifiers')
"""

EDIT_WARS_SQL = """
WITH s AS (
  SELECT entity_id, path, op, norm_value, regexp_extract(path, 'P[0-9]+') AS prop FROM ops
  WHERE starts_with(path, '/claims/P') AND NOT regexp_matches(path, '/hash|[0-9]/id|/references|/qualifiers'))
SELECT entity_id, path, first(prop) AS prop, count(*) AS n_changes, count(DISTINCT norm_value) AS n_values
FROM s GROUP BY entity_id, path
HAVING count(norm_value) FILTER (WHERE op IN ('add', 'replace'))
     > count(DISTINCT norm_value) FILTER (WHERE op IN ('add', 'replace'))
"""

OPS_PER_ENTITY_SQL = """
SELECT entity_id, op, count(*) AS n FROM ops GROUP BY entity_id, op
UNION ALL SELECT entity_id, 'all', count(*) FROM ops GROUP BY entity_id
"""
