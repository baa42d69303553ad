"""Jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import duck, rows, sql_rows
from kgchron.operators import analytics as A
from kgchron.operators import conflict as C
from kgchron.operators import history as H
from kgchron.plans import analysis, catalog
from kgchron.sources import tables as T

RAW_CASES = [
    (catalog.read_entity_list, catalog.ENTITY_LIST_SQL),
    (catalog.restricted_revisions, catalog.RESTRICTED_REVISIONS_SQL),
    (catalog.json_pages, catalog.JSON_PAGES_SQL),
    (catalog.typed_entities, catalog.TYPED_ENTITIES_SQL),
    (catalog.classrank, catalog.CLASSRANK_SQL),
    (catalog.top_classes, catalog.TOP_CLASSES_SQL),
    (catalog.match_triples, catalog.MATCH_TRIPLES_SQL),
    (catalog.sample_triples, catalog.SAMPLE_TRIPLES_SQL),
    (catalog.sample_per_class, catalog.SAMPLE_PER_CLASS_SQL),
    (analysis.attach_classes, analysis.ATTACH_CLASSES_SQL),
    (analysis.class_coverage, analysis.CLASS_COVERAGE_SQL),
    (analysis.dataset_counts, analysis.DATASET_COUNTS_SQL),
    (analysis.revision_deciles, analysis.REVISION_DECILES_SQL),
    (analysis.class_size_histogram, analysis.CLASS_SIZE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", RAW_CASES, ids=[c[0].__name__ for c in RAW_CASES])
@pytest.mark.parametrize("scale", ["small", "medium"])
def test_job_matches_reference_sql(spark, request, job, sql, scale):
    folder = request.getfixturevalue(scale)
    got = job(spark, folder)
    con = duck(folder)
    assert rows(got) == sql_rows(con, sql, got.columns)


def test_revision_snapshots_match_reference_sql(spark, medium):
    got = catalog.read_revision_snapshots(spark, medium)
    cols = [c for c in got.columns if c != "text"]
    con = duck(medium)
    assert rows(got, cols) == sql_rows(con, catalog.REVISION_SNAPSHOTS_SQL, cols)


def test_odd_tables(spark, data_root):
    """Nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    con = duck(folder)
    for job, sql in RAW_CASES:
        got = job(spark, folder)
        assert rows(got) == sql_rows(con, sql, got.columns), job.__name__


@pytest.fixture(scope="module")
def ops_case(spark, medium):
    ops = H.history_ops(T.dump_revisions(spark, medium), json_last_only=False).cache()
    frame = ops.toPandas()
    return ops, duck(medium, {"ops": frame})


def test_class_op_rates_match_sql(spark, medium, ops_case):
    ops, con = ops_case
    got = A.class_op_rates(ops, T.class_membership(spark, medium))
    assert rows(got) == sql_rows(con, analysis.CLASS_OP_RATES_SQL, got.columns)


def test_statement_scope_matches_sql(ops_case):
    ops, con = ops_case
    got = A.filter_scope(ops, "statements").select("rev_id", "op_idx", "entity_id", "op", "path", "prop")
    assert rows(got) == sql_rows(con, analysis.STATEMENT_SCOPE_SQL, got.columns)


def test_edit_wars_match_sql(ops_case):
    ops, con = ops_case
    got = C.edit_wars(ops).select("entity_id", "path", "prop", "n_changes", "n_values")
    expected = sql_rows(con, analysis.EDIT_WARS_SQL, got.columns)
    assert rows(got) == expected and expected


def test_ops_per_entity_match_sql(ops_case):
    ops, con = ops_case
    got = A.ops_per_entity(ops)
    assert rows(got) == sql_rows(con, analysis.OPS_PER_ENTITY_SQL, got.columns)
