"""Rank metrics against chance, compared with plain sums over every possible rank; the graph is made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from kgchron.operators import linkpred as L


def plain(rows):
    """Metrics of (rank, n) pairs, with means and variances from listing all ranks."""
    out = {}
    for name, f in (("mean_rank", float), ("mrr", lambda r: 1 / r), ("hits_10", lambda r: float(r <= 10))):
        chance = [[f(i) for i in range(1, n + 1)] for _, n in rows]
        out[name] = (np.mean([f(r) for r, _ in rows]), np.mean([np.mean(c) for c in chance]),
                     math.sqrt(sum(np.var(c) for c in chance)) / len(rows))
    (mr, e, sd), (rr, e1, sd1), (h, e2, sd2) = out.values()

    def ratio(a, b):
        return None if abs(b) < 1e-9 else a / b
    index = ratio(mr - 1, e - 1)
    return (len(rows), mr, None if index is None else 1 - index, ratio(rr - e1, 1 - e1), ratio(h - e2, 1 - e2),
            ratio(e - mr, sd), ratio(rr - e1, sd1), ratio(h - e2, sd2))


def test_counts_without_known_answers_match_brute_force(spark):
    rng = np.random.default_rng(4)
    names = [f"e{i:02}" for i in range(30)]
    links = {(names[a], "pq"[p], names[min(29, int(b))]) for a, p, b in zip(rng.integers(0, 30, 150), rng.integers(0, 2, 150), rng.exponential(6, 150), strict=True)}
    triples = "s string, p string, o string"
    graph = spark.createDataFrame(sorted(links), triples)
    cands = L.candidates(graph)
    scores = L.popularity_scores(graph)
    known = sorted(links)[::2] + [("e00", "p", "unseen")]
    truth = sorted(links)[::3] + [(s, p, "e29") for s, p, _ in sorted(links)[:20]]
    counts = L.tie_counts(spark.createDataFrame(truth, triples).toDF("anchor", "p", "answer"), scores, cands,
                          spark.createDataFrame(known, triples).toDF("anchor", "p", "candidate")).collect()
    everyone = {x for s, _, o in links for x in (s, o)}
    popular = {(p, c): sum((q, o) == (p, c) for _, q, o in links) for p in "pq" for c in everyone}
    assert {(r.anchor, r.p, r.answer) for r in counts} == {t for t in truth if t[2] in everyone}
    for r in counts:
        own = popular[r.p, r.answer]
        others = [(popular[r.p, c], c) for c in everyone if c != r.answer and (r.anchor, r.p, c) not in known]
        assert (r["gt"], r["ge"], r["lt_id"], r["n"]) == (
            sum(s > own for s, _ in others), sum(s >= own for s, _ in others),
            sum(s > own or (s == own and c < r.answer) for s, c in others), len(others) + 1)
