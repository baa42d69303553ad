"""Ranks, metrics, percentiles, cuts, negatives and walks on small made-up inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from kgchron.operators import graph as G
from kgchron.operators import linkpred as L
from kgchron.operators import ordering as O
from kgchron.operators import ranking as RK
from kgchron.operators import splits as SP


def test_raw_and_filtered_ranks(spark):
    # Made-up scores: a 0.9, b 0.8, c 0.7; c is the truth and (s, p, a) is a training triple.
    scores = spark.createDataFrame([("p", "a", 0.9), ("p", "b", 0.8), ("p", "c", 0.7)],
                                   "p string, candidate string, score double")
    cands = G.dense_ids(spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "term string"))
    truth = spark.createDataFrame([("s", "p", "c")], "anchor string, p string, answer string")
    known = spark.createDataFrame([("s", "p", "a")], "anchor string, p string, candidate string")
    assert L.ranks(truth, scores, cands).collect()[0]["rank"] == 3
    assert L.ranks(truth, scores, cands, known).collect()[0]["rank"] == 2


def test_ranks_match_brute_force_with_ties_and_zero_scores(spark):
    rng = random.Random(5)
    terms = [f"e{i:02d}" for i in range(30)]
    score_rows = [(p, c, float(rng.choice([1, 2, 3]))) for p in ("p1", "p2") for c in rng.sample(terms, 12)]
    truth_rows = [(f"s{i}", p, rng.choice(terms + ["missing"])) for i in range(15) for p in ("p1", "p2")]
    known_rows = [(a, p, rng.choice(terms)) for a, p, _ in truth_rows for _ in range(2)]
    scores = spark.createDataFrame(score_rows, "p string, candidate string, score double")
    cands = G.dense_ids(spark.createDataFrame([(t,) for t in terms], "term string"))
    truth = spark.createDataFrame(truth_rows, "anchor string, p string, answer string")
    known = spark.createDataFrame(known_rows, "anchor string, p string, candidate string")
    table = {(p, c): s for p, c, s in score_rows}

    def brute(anchor, p, answer, filtered):
        if answer not in terms:
            return None
        skip = {c for a, q, c in known_rows if a == anchor and q == p} if filtered else set()
        mine = table.get((p, answer), 0.0)
        better = 0
        for c in terms:
            if c == answer or c in skip:
                continue
            other = table.get((p, c), 0.0)
            if other > mine or (other == mine and c < answer):
                better += 1
        return better + 1

    for filtered in (False, True):
        got = {(r.anchor, r.p, r.answer): r["rank"] for r in
               L.ranks(truth, scores, cands, known if filtered else None).collect()}
        for a, p, ans in set(truth_rows):
            assert got[(a, p, ans)] == brute(a, p, ans, filtered), (a, p, ans, filtered)


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 5)], "k string, wars long")
    got = {r.k: r.percentile for r in RK.average_rank_percentile(df, "wars").collect()}
    assert got == {"a": 0.375, "b": 0.375, "c": 0.75, "d": 1.0}


def test_temporal_cuts_round_half_even(spark):
    df = spark.createDataFrame([(n,) for n in (10, 15, 20, 45)], "n long")
    got = [(r.a, r.b) for r in df.select(SP.cut_points(F.col("n"), 0.7).alias("a"),
                                         SP.cut_points(F.col("n"), 0.7 + 0.15).alias("b")).collect()]
    assert got == [(7, 8), (10, 13), (14, 17), (31, 38)]


def test_positions_match_a_plain_window(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.5 else f"k{rng.randint(0, 5)}", i * 7 + rng.randint(0, 6),
             rng.random() < 0.3) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, o long, f boolean")
    got = O.positions(df, "key", "o", flag=F.col("f"), lag_cols=("f",), bucket_bits=4).collect()
    by_key = {}
    for k, o, f in rows:
        by_key.setdefault(k, []).append((o, f))
    for r in got:
        seq = sorted(by_key[r.key])
        i = [o for o, _ in seq].index(r.o)
        assert r.seq == i + 1 and r.n_in_key == len(seq)
        earlier = [o for o, f in seq[:i] if f]
        assert r.prev_flagged == (max(earlier) if earlier else None)
        assert r.prev_f == (seq[i - 1][1] if i else None)


def test_running_sums_match_a_plain_scan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(500):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 4)}"
        rows.append((key, float(rng.randint(0, 40)) + i / 1000.0, rng.choice([0, 1, 2, 5, None])))
    df = spark.createDataFrame(rows, "key string, score double, w long")
    got = O.running_sums(df, [F.col("key"), F.col("score").desc()], "w", "before").collect()
    ordered = sorted(rows, key=lambda r: (r[0], -r[1]))
    expected, total = {}, 0
    for key, score, w in ordered:
        expected[(key, score)] = total
        total += w or 0
    assert len(got) == len(rows)
    assert {(r.key, r.score): r.before for r in got} == expected
