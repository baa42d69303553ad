"""Survival of statements, type corrections and the stored exploration on small made-up histories."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kgchron.operators import replay as R
from kgchron.operators import splits as SP
from kgchron.operators import history as H
from kgchron.operators.corrections import type_corrections
from kgchron.operators.survival import statement_survival
from kgchron.plans import analysis, report

DUMP = ("rev_id long, page_id long, title string, parent_id long, rev_ts string, username string, "
        "contributor_id long, comment string, content_format string, text string")


def plain_survival(periods, until):
    """p -> (periods, ended, alive_30, alive_365, median_days) by the definition."""
    out = {}
    for p in {row[0] for row in periods}:
        own = [(max(0, ((end or until) - start).total_seconds()), end is not None) for q, start, end in periods if q == p]
        share, steps = 1.0, []
        for length in sorted({u for u, ended in own if ended}):
            share *= 1 - own.count((length, True)) / sum(u >= length for u, _ in own)
            steps.append((length / 86400, share))

        def alive(days):
            return min([1.0, *(s for u, s in steps if u <= days)])
        out[p] = (len(own), sum(e for _, e in own), alive(30), alive(365), next((u for u, s in steps if s <= 0.5 + 1e-9), None))
    return out


def test_survival_equals_its_definition(spark):
    start = datetime(2020, 1, 1)
    day = timedelta(days=1)
    rows = [("a", start + i * day, start + i * day + (i * 7 % 90) * day if i % 3 else None) for i in range(60)]
    # Ties, times that run backwards, one property without any end and one that always ends.
    rows += [("b", start, None)] * 3 + [("c", start, start + 30 * day), ("c", start + day, start)] + [("d", start, start + 400 * day)]
    until = start + 500 * day
    got = statement_survival(spark.createDataFrame(rows, "p string, from_ts timestamp, to_ts timestamp"), until).collect()
    assert len(got) == 4
    for p, expected in plain_survival(rows, until).items():
        row = next(r for r in got if r.p == p)
        assert tuple(row)[1:] == pytest.approx(expected, abs=1e-9)


def _revision(rev_id, title, classes):
    claims = {"P31": [{"mainsnak": {"snaktype": "value", "property": "P31", "datavalue": {
        "type": "wikibase-entityid", "value": {"entity-type": "item", "id": c, "numeric-id": int(c[1:])}}}} for c in classes]} if classes else []
    return (rev_id, 1, title, None, "2020-01-01T00:00:00Z", "ann", 1, None, "application/json", json.dumps({"claims": claims}))


def test_type_corrections(spark):
    # Made-up entities: Q1 is corrected twice and back, Q2 holds, Q3 changes in two revisions.
    rows = [_revision(1, "Q1", ["Q10"]), _revision(2, "Q1", ["Q20"]), _revision(3, "Q1", ["Q10"]), _revision(4, "Q1", ["Q20"]),
            _revision(5, "Q1", ["Q20", "Q10"]), _revision(11, "Q2", ["Q10"]), _revision(12, "Q2", ["Q20"]),
            _revision(21, "Q3", ["Q10"]), _revision(22, "Q3", []), _revision(23, "Q3", ["Q20"])]
    dump = spark.createDataFrame([*rows, rows[1]], DUMP)
    changes = R.triple_changes(SP.replay_scope(H.history_ops(dump, json_last_only=False)))
    labels = spark.createDataFrame([("Q10", "en", " town "), ("Q20", "de", "Stadt")], "term_id string, lang string, label string")
    assert {tuple(r) for r in type_corrections(changes, dump, labels).collect()} == {
        ("Q10", "Q20", "town", "[No english label] (Q20)", 3, 2, 1), ("Q20", "Q10", "[No english label] (Q20)", "town", 1, 1, 0)}


def test_report_holds_the_tables_of_the_single_jobs(spark, small, tmp_path):
    out = str(tmp_path)
    first = {tuple(r) for r in report.edit_history_report(spark, small, out).collect()}
    tables = report.read_report(spark, out)
    assert {name for name, _, _ in first} == set(tables)
    for name in ("class_op_rates", "property_prevalence", "cumulative_decile_rates", "class_property_stats"):
        expected = getattr(analysis, name)(spark, small)
        assert tables[name].columns == expected.columns
        rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in expected.dtypes]
        assert tables[name].select(rounded).exceptAll(expected.select(rounded)).count() == 0
        assert tables[name].count() == expected.count()
    again = {r.result: (r.n_rows, r.total) for r in report.edit_history_report(spark, small, out).collect()}
    assert all(again[name] == (n, pytest.approx(total)) for name, n, total in first)
