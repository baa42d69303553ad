"""Ingest-side and class-selection jobs over a folder of raw tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgchron.operators import history as H
from kgchron.operators import selection as S
from kgchron.session import checkpoint_dir
from kgchron.sources import tables as T


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's files under the cluster's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "outputs", f"{name}-{uuid.uuid4().hex}")


def read_entity_list(spark: SparkSession, folder: str) -> DataFrame:
    return T.entity_ids(T.fetch_list(spark, folder))


def restrict_entities(snapshots: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Keep revisions of listed entities; with no list keep all."""
    if ids is None:
        return snapshots
    return snapshots.join(ids.select("entity_id").distinct(), "entity_id", "left_semi")


def restricted_revisions(spark: SparkSession, folder: str) -> DataFrame:
    revs = T.dump_revisions(spark, folder).select(F.col("rev_id").cast("long"), F.col("title").alias("entity_id"))
    return restrict_entities(revs, read_entity_list(spark, folder)).select("rev_id", "entity_id").distinct()


def read_revision_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return H.read_revision_snapshots(T.dump_revisions(spark, folder))


def json_pages(spark: SparkSession, folder: str) -> DataFrame:
    snaps = H.annotated_snapshots(T.dump_revisions(spark, folder), with_text=False)
    return H.json_pages(snaps).select("entity_id", "rev_id", "diffable")


def latest_entities(spark: SparkSession, folder: str) -> DataFrame:
    return H.latest_entities(*H.snapshot_parts(T.dump_revisions(spark, folder)))


def typed_entities(spark: SparkSession, folder: str) -> DataFrame:
    return S.typed_entities(T.entity_pagerank(spark, folder), T.instance_triples(spark, folder))


def classrank(spark: SparkSession, folder: str) -> DataFrame:
    return S.classrank(typed_entities(spark, folder))


def top_classes(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    scores = S.class_scores_from_iris(T.class_scores(spark, folder))
    return S.top_classes(scores, T.term_labels(spark, folder), n).select("rank", "class_id", "name", "cr_score")


def export_selection(classes: DataFrame, typed: DataFrame, path: str) -> None:
    """Write class scores (JSON Lines), the membership CSV and the entity id list."""
    classes.coalesce(1).write.mode("errorifexists").json(os.path.join(path, "class_scores"))
    chosen = S.class_members(classes, typed).select("entity_id", "class_id").distinct()
    chosen.write.mode("errorifexists").option("header", True).csv(os.path.join(path, "membership"))
    chosen.select("entity_id").distinct().write.mode("errorifexists").text(os.path.join(path, "entity_ids"))


def class_selection(spark: SparkSession, folder: str, n: int = 100, out: str | None = None) -> DataFrame:
    """Select the top classes by summed entity score and export the fetch inputs."""
    typed = typed_entities(spark, folder)
    classes = S.select_classes(typed, T.term_labels(spark, folder), n)
    out = out or output_folder(spark, "class_selection")
    export_selection(classes, typed, out)
    return spark.read.json(os.path.join(out, "class_scores"),
                           schema="class_id string, name string, classrank double, num_instances bigint")


def match_triples(spark: SparkSession, folder: str, s: str | None = None,
                  p: str | None = "http://www.wikidata.org/prop/direct/P31", o: str | None = None) -> DataFrame:
    return S.match_triples(T.instance_triples(spark, folder), s, p, o)


def sample_triples(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return S.sample_triples(T.instance_triples(spark, folder), fraction, seed)


def sample_per_class(spark: SparkSession, folder: str, n: int | None = 350, seed: int = 42) -> DataFrame:
    return S.sample_per_class(T.class_membership(spark, folder), n, seed)


# Reference SQL (DuckDB) over the raw tables, used by the tests as an independent statement
# of what each job returns.

ENTITY_LIST_SQL = """
SELECT DISTINCT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS entity_id
FROM fetch_list
WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
"""

RESTRICTED_REVISIONS_SQL = """
SELECT DISTINCT rev_id, title AS entity_id
FROM dump_revisions
WHERE title IN (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') FROM fetch_list)
"""

REVISION_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT ON (rev_id) * FROM dump_revisions)
SELECT page_id, title AS entity_id, rev_id, coalesce(parent_id, 0) AS parent_id,
       CAST(row_number() OVER (PARTITION BY title ORDER BY rev_id) AS INTEGER) AS seq,
       strptime(rev_ts, '%Y-%m-%dT%H:%M:%SZ') AS ts,
       coalesce(username, '') AS username, coalesce(comment, '') AS comment,
       content_format AS format, text
FROM d
"""

JSON_PAGES_SQL = """
WITH d AS (SELECT DISTINCT ON (rev_id) * FROM dump_revisions),
last AS (SELECT title, arg_max(content_format, rev_id) AS last_format FROM d GROUP BY title)
SELECT d.title AS entity_id, d.rev_id,
       coalesce(d.content_format = 'application/json'
                AND CASE WHEN json_valid(d.text) THEN json_type(d.text) = 'OBJECT' ELSE false END, false) AS diffable
FROM d JOIN last USING (title)
WHERE last.last_format = 'application/json'
"""

TYPED_ENTITIES_SQL = """
WITH e AS (
  SELECT DISTINCT regexp_extract(s, '[^/]*$') AS entity_id, regexp_extract(o, '[^/]*$') AS class_id
  FROM instance_triples WHERE ends_with(p, '/P31'))
SELECT e.entity_id, e.class_id, r.pagerank FROM e JOIN entity_pagerank r USING (entity_id)
"""

CLASSRANK_SQL = """
WITH e AS (
  SELECT DISTINCT regexp_extract(s, '[^/]*$') AS entity_id, regexp_extract(o, '[^/]*$') AS class_id
  FROM instance_triples WHERE ends_with(p, '/P31'))
SELECT e.class_id, sum(r.pagerank) AS classrank, count(*) AS num_instances
FROM e JOIN entity_pagerank r USING (entity_id) GROUP BY e.class_id
"""

TOP_CLASSES_SQL = """
WITH s AS (SELECT regexp_replace(class_iri, '^wd:', '') AS class_id, cr_score FROM class_scores),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY cr_score DESC, class_id) AS INTEGER) AS rank FROM s),
top AS (SELECT * FROM ranked WHERE rank <= 100),
en AS (SELECT term_id AS class_id, min(trim(label)) AS en FROM term_labels WHERE lang = 'en' GROUP BY term_id)
SELECT top.rank, top.class_id, coalesce(en.en, '[No english label] (' || top.class_id || ')') AS name, top.cr_score
FROM top LEFT JOIN en USING (class_id)
WHERE NOT coalesce(contains(lower(en.en), 'wiki'), false)
"""

MATCH_TRIPLES_SQL = """
SELECT DISTINCT s, p, o FROM instance_triples WHERE p = 'http://www.wikidata.org/prop/direct/P31'
"""

SAMPLE_TRIPLES_SQL = """
SELECT DISTINCT s, p, o FROM instance_triples
WHERE CAST(('0x' || substr(md5('42|' || s || '|' || p || '|' || o), 1, 8)) AS BIGINT) / 4294967296.0 < 0.1
"""

SAMPLE_PER_CLASS_SQL = """
WITH m AS (SELECT DISTINCT entity_id, class_id FROM class_membership),
h AS (SELECT *, CAST(('0x' || substr(md5('42|' || class_id || '|' || entity_id), 1, 8)) AS BIGINT) AS hv FROM m)
SELECT class_id, entity_id FROM (
  SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY hv, entity_id) AS r FROM h) WHERE r <= 350
"""
