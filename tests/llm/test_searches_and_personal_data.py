"""Hard negatives, ranked search and personal data against brute force on small rows, made up for the tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgchron.llm import hard_negatives, personal_data, ranked_search

VECTORS = "vec_id long, embedding array<double>, label int, score string"
TEXTS = "doc_id long, text string, n_email string, rank string"


def plain_negatives(rows, percent=80, k=5):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if label is not None and vector and len(vector) == 8 and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(256 * x) for x in vector], label)
    found = set()
    for anchor, (own, label) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, lab) for i, (v, lab) in usable.items() if i != anchor)
        for p_score, positive, _ in [r for r in scored if r[2] == label][:k]:
            fits = [r for r in scored if r[2] != label and -percent * p_score <= -100 * r[0] <= -100 * p_score][:k]
            found |= {(anchor, positive, n, i, -p_score, -s) for n, (s, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0, 2e5])
def test_hard_negatives_match_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (spread * (centres[i % 6] + 0.4 * rng.standard_normal(8))).tolist(), int(rng.integers(3)), "clash")
            for i in range(400)]
    # A third of the rows is one vector; some rows take no part.
    rows += [(i, rows[0][1], i % 4, "clash") for i in range(400, 600)]
    rows += [(600, None, 1, ""), (610, [1.0, None] * 4, 1, ""), (620, [math.nan] * 8, 1, ""), (630, [1.0] * 8, None, ""),
             (640, [1.0] * 3, 1, ""), (650, [], 1, ""), (660, [0.0] * 8, 1, ""), (10, rows[10][1], rows[10][2], "")]
    frame = spark.createDataFrame(rows, VECTORS).repartition(4)
    got = hard_negatives.hard_negatives(frame, F.col("id") % 10 == 0, sample_rows=150, fan_out=4, leaf_rows=60, block_rows=40)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)


def test_tree_leaves_out_far_leaves():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((8, 4)) * 1000, 50, axis=0) + rng.standard_normal((400, 4))
    tree = hard_negatives.Tree(vectors, np.zeros(400, int), np.arange(400), (vectors ** 2).sum(axis=1).max(), 400, 60, 4)
    leaves, ranges = tree.place(vectors)
    tree.set_ranges([(n, c, i, low[i], high[i]) for n, c, low, high in ranges for i in range(len(low))])
    score = np.array([[(vectors[0] ** 2).sum() * 0.999]])
    asked = {leaf for leaf, _ in tree.visits(vectors[:1], score, score * 1.002)}
    scores = vectors @ vectors[0]
    assert set(leaves[(scores >= score[0, 0]) & (scores <= score[0, 0] * 1.002)]) <= asked
    assert len(asked) < tree.leaves


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, F.col("id") % 10 == 0).collect() == []


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, k):
    docs = {}
    for doc, text in texts:
        docs.setdefault(doc, Counter()).update(words_of(text))
    docs = {d: c for d, c in docs.items() if c}
    n, total = len(docs), sum(c.total() for c in docs.values())
    df = Counter(w for c in docs.values() for w in c)
    found = set()
    for item, text in items:
        scored = []
        for doc, counts in docs.items():
            m = 75 + 25 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * counts[w] // (1000 * counts[w] + 12 * m))
                        for w in words_of(text) if counts[w])
            scored += [(-score, doc)] if score else []
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    vocabulary = ["The", "the", "É", "ñu", "x1", "20", *[f"w{i}" for i in range(200)]]
    chances = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 80), p=chances / chances.sum()))) for i in range(500)]
    texts += [(i, "w3 w4, w150!") for i in range(500, 620)] + [(700, None), (701, ""), (702, "..."), (703, "w5 " * 30_000), (7, "w9 w9")]
    items = [(i, texts[i * 9][1] + " w3 w3 w150") for i in range(20)] + [(50, None), (51, ""), (52, "unseen"), (53, "w5")]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts], TEXTS).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(texts, items, 7)
    for sent in (500_000, 0):
        monkeypatch.setattr(ranked_search, "SENT_TERMS", sent)
        got = [tuple(r) for r in ranked_search.ranked_search(docs, asked, k=7, block_documents=100).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    assert ranked_search.ranked_search(docs.limit(0), asked).collect() == []
    assert ranked_search.ranked_search(docs, asked.limit(0)).collect() == []


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    """The formats as plain patterns, without the care for speed."""
    def ok(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    formats = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(k, m.start(), m.end()) for k, p in formats.items() for m in re.finditer(p, text or "") if ok(k, m[0])]


# Invented identifiers; the card number is the usual one for tests.
PIECES = ["a.b@c.de", "x@y", "a@b.c_d@e.f", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "0001.02.3.255", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "+1 (017) 555-7713", "+49 30 123", "+1.......", "é", "\U0001f600", " ", "\n", "word", "-", "+", ".", "12", "_"]


def test_formats_match_plain_patterns(spark):
    rng = np.random.default_rng(11)
    texts = ["".join(rng.choice(PIECES, rng.integers(0, 12))) for _ in range(600)]
    texts += [None, "", "a" * 5_000, "1" * 5_000, "a.b@c.de " * 3_000, "1 " * 50_000, "+1" + "." * 50_000]
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    rows.append((3, texts[3], "", ""))
    got = personal_data.personal_data_report(spark.createDataFrame(rows, TEXTS).repartition(4)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for row in got:
        spans = plain_spans(texts[row.doc_id])
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), texts[row.doc_id][:200]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in spans) for kind in personal_data.KINDS]
        assert set(text.split(",")) - {""} <= set(row.spans.split(","))


def test_contexts_of_known_identifiers_find_others(spark):
    rng = np.random.default_rng(3)
    texts = [f"so he said: phone no. +1 ({i:03}) 555-77{i:02} and went" for i in range(20)]
    texts += [f"the year {n} had {n + 7} people" for n in rng.integers(100_000, 999_999, 40)]
    texts += ["é please phone no. (030) 555-1234, later", "the sum 555-9999 stays"]
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(spark.createDataFrame(rows, TEXTS)).collect()}
    found = {i: spans for i, spans in got.items() if i >= 20 and spans}
    place = texts[60].index("030")
    assert found == {60: f"phone:{place}:{place + len('030) 555-1234')}"}


def test_personal_data_of_nothing(spark):
    assert personal_data.personal_data_report(spark.createDataFrame([], TEXTS)).collect() == []
