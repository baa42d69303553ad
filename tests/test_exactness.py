"""Odd documents, paths and literals that must keep their exact meaning.  All inputs are made up for the tests."""


import pytest

from kgchron.functions import paths
from kgchron.operators import analytics, history
from kgchron.sources.rdf import parse_ntriples, to_ntriples


def dump(spark, texts):
    rows = [(i + 1, 1, "Q1", None, f"2020-01-01T00:00:{i:02d}Z", None, None, None, "application/json", t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "rev_id long, page_id long, title string, parent_id long, rev_ts string, username string, "
              "contributor_id long, comment string, content_format string, text string")


def operations(spark, *texts):
    ops = history.diff_revisions(dump(spark, texts)).orderBy("rev_id", "op_idx").collect()
    return [(r.rev_id, r.op, r.path, r.value) for r in ops]


def test_text_after_the_object_makes_a_revision_invalid_for_all_steps(spark):
    assert operations(spark, '{"a":1}', '{"a":2} junk', '{"a":3}') == [(1, "add", "/a", "1"), (3, "replace", "/a", "3")]


def test_repeated_keys_are_valid_and_the_last_one_counts(spark):
    assert operations(spark, '{"a":1,"a":2}') == [(1, "add", "/a", "2")]


def test_lone_surrogates_stay_escaped(spark):
    assert operations(spark, '{"a":"\\ud800"}') == [(1, "add", "/a", '"\\ud800"')]


def test_true_and_one_differ_at_any_depth(spark):
    assert operations(spark, '{"a":{"b":[true]}}', '{"a":{"b":[1]}}')[1:] == [(2, "replace", "/a/b/0", "1")]


@pytest.mark.parametrize("scope, expected", [
    ("group", ["/claims/P1"]),
    ("statements", ["/claims/P1", "/claims/P1/0", "/claims/P1/0/rank"]),
    ("references", ["/claims/P1/0/references/0"]),
    ("qualifiers", ["/claims/P1/0/qualifiers/P2"]),
    ("any", ["/claims", "/claims/P1", "/claims/P1/0", "/claims/P1/0/qualifiers/P2", "/claims/P1/0/rank",
             "/claims/P1/0/references/0"]),
    ("replay", ["/claims", "/claims/P1", "/claims/P1/0", "/claims/P1/0/rank"]),
])
def test_scopes(spark, scope, expected):
    every = ["/claims", "/claims/P1", "/claims/P1/0", "/claims/P1/0/rank", "/claims/P1/0/id",
             "/claims/P1/0/references/0", "/claims/P1/0/references/0/hash", "/claims/P1/0/qualifiers/P2", "/labels/en"]
    df = spark.createDataFrame([(p,) for p in every], "path string")
    assert sorted(r.path for r in df.where(paths.scope_condition("path", scope)).collect()) == expected


@pytest.mark.parametrize("text, lang, datatype", [
    ("x" * 100_000, None, None), ('say "hi" \\ ', "en", None), ("5", None, "http://example.org/int"), ("", None, None)])
def test_literals_of_any_length_come_back(spark, text, lang, datatype):
    row = [("http://e/s", "http://e/p", text, "literal", datatype, lang)]
    triples = spark.createDataFrame(row, "s string, p string, o string, o_kind string, o_datatype string, o_lang string")
    back = parse_ntriples(to_ntriples(triples)).first()
    assert (back.o, back.o_lang, back.o_datatype) == (text, lang, datatype)


def test_equal_rates_tie_by_property(spark):
    # 1/10 + 2/10 and 3/10 are equal rates, but not equal sums of doubles.
    rates = spark.createDataFrame(
        [("C", "P2", "add", 0.1, 1, 10), ("C", "P2", "remove", 0.2, 2, 10), ("C", "P1", "add", 0.3, 3, 10)],
        "class_id string, prop string, op string, rate double, n long, num_instances long")
    assert [r.prop for r in analytics.top_properties(rates).orderBy("rank").collect()] == ["P1", "P2"]


def test_deeply_nested_documents_are_diffed(spark):
    texts = ['{"a":' * 3_000 + value + "}" * 3_000 for value in "12"]
    first, second = operations(spark, *texts)
    assert first[:3] == (1, "add", "/a") and second == (2, "replace", "/a" * 3_000, "2")
