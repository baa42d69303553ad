"""Link prediction: candidate scoring, top-k prediction and rank computation.

Ranks are counts: the rank of a true answer is one plus the competitors
that beat it (higher score, or equal score and smaller id).  Scores are
sparse - only candidates with a positive score have rows - and every
candidate without a row scores zero; zero-score competitors are counted
from the candidate's position in the sorted candidate list instead of
being materialised, so no (query, candidate) product is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgchron.operators.graph import dense_ids
from kgchron.operators.ordering import positions, running_sums
from kgchron.operators.ranking import top_k_per_key_salted


def popularity_scores(train_links: DataFrame, side: str = "tail") -> DataFrame:
    """Relation-conditioned popularity baseline.

    tail: score(p, c) = train triples with predicate p and object c;
    head: score(p, c) = train triples with subject c and predicate p.
    """
    col = "o" if side == "tail" else "s"
    return train_links.groupBy("p", F.col(col).alias("candidate")).agg(
        F.count(F.lit(1)).cast("double").alias("score"))


def candidates(links: DataFrame) -> DataFrame:
    """Subjects and objects of link triples, numbered in code-point order (``id``): the vocabulary's entities."""
    return dense_ids(links.select(F.col("s").alias("term")).unionByName(links.select(F.col("o").alias("term"))))


def predict_links(queries: DataFrame, scores: DataFrame, cands: DataFrame, k: int = 10) -> DataFrame:
    """Top-k candidates per query (``p`` plus any anchor columns) by score, ties by candidate id.

    Scores depend only on (p, candidate), so the top k are found once per
    relation: its positive candidates plus the 2k smallest candidates (at
    most k - 1 of which can be positive when fewer than k are) as zero fill.
    """
    smallest = cands.orderBy("term").limit(2 * k).agg(F.collect_list("term")).scalar()
    relations = queries.select("p").distinct()
    fill = relations.select("p", F.explode(smallest).alias("candidate"), F.lit(0.0).alias("score"))
    pooled = scores.join(relations, "p", "left_semi").select("p", "candidate", "score").unionByName(fill)
    best = pooled.groupBy("p", "candidate").agg(F.max("score").alias("score"))
    salt = F.conv(F.substring(F.md5(F.col("candidate")), 1, 8), 16, 10).cast("long")
    top = top_k_per_key_salted(best, ["p"], [F.col("score").desc(), F.col("candidate").asc()], k, salt,
                               rank_col="rank").withColumn("rank", F.col("rank").cast("int"))
    return queries.join(top, "p")


def tie_counts(truth: DataFrame, scores: DataFrame, cands: DataFrame,
               known: DataFrame | None = None) -> DataFrame:
    """Competitor counts for each truth row (``anchor``, ``p``, ``answer``).

    Returns truth rows whose answer is a candidate with ``gt`` (strictly
    better), ``ge`` (better or equal, truth excluded) and ``lt_id`` (better
    under the id tie-break), and ``n``, the query's candidates.  ``known`` rows (anchor, p, candidate) are
    skipped as competitors (filtered setting).

    No truth row is paired with the candidates of its relation: positive
    competitors are counted from a per-relation score histogram and
    positions within equal-score groups, zero-score ones from global
    candidate positions and a hot-key-safe running count of positives.
    """
    ids = cands.select(F.col("term").alias("answer"), F.col("id").alias("_aid"))
    n_cands = cands.agg(F.count(F.lit(1))).scalar()
    t = truth.select("anchor", "p", "answer").distinct().join(ids, "answer")
    t = t.join(scores.select("p", F.col("candidate").alias("answer"), F.col("score").alias("_so")),
               ["p", "answer"], "left")
    pos = scores.select("p", "candidate", "score").join(
        cands.select(F.col("term").alias("candidate"), F.col("id").alias("_cid")), "candidate")

    hist = pos.groupBy("p", "score").agg(F.count(F.lit(1)).alias("_eq"))
    hist = running_sums(hist, [F.col("p"), F.col("score").desc()], "_eq", "_cum")
    starts = hist.groupBy("p").agg(F.min("_cum").alias("_start"))
    hist = hist.join(starts, "p").select("p", F.col("score").alias("_so"), "_eq",
                                         (F.col("_cum") - F.col("_start")).alias("_gt"))
    n_pos = pos.groupBy("p").agg(F.count(F.lit(1)).alias("_npos"))
    in_group = positions(pos.withColumn("_grp", F.concat_ws("|", "p", F.col("score").cast("string"))),
                         "_grp", "_cid").select("p", F.col("candidate").alias("answer"),
                                                (F.col("seq") - 1).alias("_eq_lt"))

    positive = t.filter(F.col("_so").isNotNull()).join(hist, ["p", "_so"]).join(in_group, ["p", "answer"])
    positive = positive.select("anchor", "p", "answer", "_so",
                               F.col("_gt").alias("gt"), (F.col("_gt") + F.col("_eq") - 1).alias("ge"),
                               (F.col("_gt") + F.col("_eq_lt")).alias("lt_id"))

    zero = t.filter(F.col("_so").isNull()).withColumn("_so", F.lit(0.0))
    marks = zero.select("p", (F.col("_aid") * 2).alias("_ord"), F.lit(0).alias("_w")).distinct().unionByName(
        pos.select("p", (F.col("_cid") * 2 + 1).alias("_ord"), F.lit(1).alias("_w")))
    below = positions(marks, "p", "_ord", weight="_w").filter(F.col("_w") == 0).select(
        "p", (F.col("_ord") / 2).cast("long").alias("_aid"), (F.col("seq") - 1).alias("_plt"))
    zero = zero.join(below, ["p", "_aid"]).join(n_pos, "p", "left").fillna(0, ["_npos"])
    zero = zero.select("anchor", "p", "answer", "_so",
                       F.col("_npos").alias("gt"),
                       (F.lit(n_cands) - 1).alias("ge"),
                       (F.col("_npos") + F.col("_aid") - F.col("_plt")).alias("lt_id"))
    out = positive.unionByName(zero)
    out = out.withColumn("n", F.lit(n_cands).cast("long"))
    if known is not None:
        out = _without_known(out, scores, cands, known)
    return out.select("anchor", "p", "answer", *[F.col(c).cast("long") for c in ("gt", "ge", "lt_id", "n")])


def _without_known(counts: DataFrame, scores: DataFrame, cands: DataFrame, known: DataFrame) -> DataFrame:
    """Take known answers of the same query out of the counts, without pairing them with the truth rows.

    Known answers and truth rows stand in one order per query: by score, then
    by id.  A running count of the known ones up to a truth row's places tells
    how many are better, at least as good, or better under the tie-break.
    """
    known = known.select("anchor", "p", "candidate").distinct().join(counts.select("anchor", "p").distinct(), ["anchor", "p"], "left_semi")
    known = known.join(cands.select(F.col("term").alias("candidate")), "candidate", "left_semi").join(
        scores.select("p", "candidate", "score"), ["p", "candidate"], "left").fillna(0.0, ["score"])
    order = ["anchor", "p", F.desc("score"), "place", "candidate", "known"]
    # Places among equal scores: before all (0), by id (1), after all (2).
    marks = counts.select("anchor", "p", F.col("answer").alias("candidate"), F.col("_so").alias("score"), F.lit(0).alias("known"),
                          F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("place"))
    marks = marks.unionByName(known.withColumn("known", F.lit(1)).withColumn("place", F.lit(1)))
    counted = running_sums(marks, order, "known", "before")
    queries = counted.groupBy("anchor", "p").agg(F.min("before").alias("_start"), F.sum("known").alias("_known"))
    per_truth = counted.groupBy("anchor", "p", F.col("candidate").alias("answer")).agg(
        *[F.max(F.when((F.col("known") == 0) & (F.col("place") == i), F.col("before"))).alias(f"_{name}")
          for i, name in enumerate(("gt", "lt_id", "ge"))], F.max("known").alias("_own"))
    out = counts.join(per_truth, ["anchor", "p", "answer"]).join(queries, ["anchor", "p"])
    # The truth row itself may be known; it is no competitor but stays a candidate.
    return (out.withColumn("gt", F.col("gt") - F.col("_gt") + F.col("_start"))
            .withColumn("lt_id", F.col("lt_id") - F.col("_lt_id") + F.col("_start"))
            .withColumn("ge", F.col("ge") - F.col("_ge") + F.col("_start") + F.col("_own"))
            .withColumn("n", F.col("n") - F.col("_known") + F.col("_own")))


def ranks(truth: DataFrame, scores: DataFrame, cands: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Rank with id tie-break; null for an answer that is not a candidate."""
    counts = tie_counts(truth, scores, cands, known)
    base = truth.select("anchor", "p", "answer").distinct()
    return base.join(counts, ["anchor", "p", "answer"], "left").select(
        "anchor", "p", "answer", (F.col("lt_id") + 1).cast("long").alias("rank"))


def triple_score(h: str, r: str, d: str, t: str, bh: str, bt: str, model: str) -> Column:
    """A model's score over columns of vectors (h, r, t), diagonals (d) and biases (bh, bt).

    transe: -||h + r - t||; rotate: -||h * exp(i r) - t|| with h, t complex
    (first half real, second imaginary) and r phases; mure:
    -||R h - (t + r)||^2 + b_h + b_t.
    """
    def each(a, b, f):
        return F.zip_with(a, b, f)

    def squares(vector):
        return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)

    if model == "transe":
        return -F.sqrt(squares(each(each(h, r, lambda a, b: a + b), t, lambda a, b: a - b)))
    if model == "mure":
        gap = each(each(d, h, lambda a, b: a * b), each(t, r, lambda a, b: a + b), lambda a, b: a - b)
        return -squares(gap) + F.col(bh) + F.col(bt)
    if model != "rotate":
        raise ValueError(f"unknown model {model!r}")
    half = (F.size(h) / 2).cast("int")
    (real, imaginary), (t_real, t_imaginary) = [(F.slice(v, 1, half), F.slice(v, half + 1, half)) for v in (h, t)]
    cos, sin = (F.transform(F.slice(r, 1, half), f) for f in (F.cos, F.sin))

    def turned(a, b, f):
        return each(each(real, a, lambda x, y: x * y), each(imaginary, b, lambda x, y: x * y), f)
    return -F.sqrt(squares(each(turned(cos, sin, lambda x, y: x - y), t_real, lambda x, y: x - y))
                   + squares(each(turned(sin, cos, lambda x, y: x + y), t_imaginary, lambda x, y: x - y)))


def score_triples(encoded: DataFrame, entity_params: DataFrame, relation_params: DataFrame,
                  model: str) -> DataFrame:
    """Score (h, r, t) with fixed parameters, natively with higher-order array functions.

    ``entity_params``: (id, vec array<double>, bias double); ``relation_params``:
    (id, vec array<double>, diag array<double>).
    """
    e = entity_params
    joined = (encoded.join(e.select(F.col("id").alias("h"), F.col("vec").alias("_h"), F.col("bias").alias("_bh")), "h")
              .join(relation_params.select(F.col("id").alias("r"), F.col("vec").alias("_r"),
                                           F.col("diag").alias("_d")), "r")
              .join(e.select(F.col("id").alias("t"), F.col("vec").alias("_t"), F.col("bias").alias("_bt")), "t"))
    return joined.select(F.lit(model).alias("model"), "h", "r", "t",
                         triple_score("_h", "_r", "_d", "_t", "_bh", "_bt", model).alias("score"))


def labelled_examples(changes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Added objects are 1, removed 0; features concatenate the term vectors of s, p and o."""
    examples = changes.select("s", "p", "o", F.when(F.col("op_type") == "add", 1).otherwise(0).alias("label"))
    v = vectors.select("term", "vec")
    return (examples.join(v.select(F.col("term").alias("s"), F.col("vec").alias("_vs")), "s")
            .join(v.select(F.col("term").alias("p"), F.col("vec").alias("_vp")), "p")
            .join(v.select(F.col("term").alias("o"), F.col("vec").alias("_vo")), "o")
            .select("s", "p", "o", F.concat("_vs", "_vp", "_vo").alias("features"), F.col("label").cast("int")))
