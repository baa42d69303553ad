"""Approximate nearest neighbours by a forest of hash strings.

Each tree of the forest turns a vector into a string of ``BITS`` signs (which
side of random planes it lies on) and keeps the vectors sorted by it.  A query
descends in every tree to the vectors that share the longest prefix with it,
then ascends in all trees together, one bit at a time, until the matched ranges
hold enough candidates.  Those are scored exactly.

How many candidates are enough is measured once on a bounded sample: the
smallest share of all rows with which the wanted share of true neighbours is
found.  Every row is indexed.  A tree's sorted array is dealt over tasks by a
short prefix, and ranges with many rows over several blocks, each with a sorted
array of its own; a query goes to every block of its range.

For inner products the vectors are first lifted to the unit sphere: one more
component makes all lengths equal, and a query has 0 there.

Defined results: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part; of many equal vectors only
the ``k + 1`` with the smallest ids can be near, and only those are indexed;
equal queries are searched once; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgchron.session import cut_lineage

BITS = 24

#: Longest prefix by which sorted arrays are dealt over tasks.
DEAL_BITS = 8


@dataclass
class Forest:
    """Planes of every tree, the longest vector, and sorted strings of a sample to judge depths by."""

    planes: np.ndarray
    longest: float
    sample: np.ndarray
    enough: float = 1.0

    @property
    def trees(self) -> int:
        return len(self.sample)

    def strings(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Hash strings as integers, one row per vector and one column per tree."""
        unit = vectors / self.longest
        norms = (unit ** 2).sum(axis=1)
        if queries:
            unit, last = unit / np.sqrt(norms)[:, None], np.zeros(len(unit))
        else:
            last = np.sqrt(np.maximum(0, 1 - norms))
        signs = np.column_stack([unit, last]) @ self.planes > 0
        return signs.reshape(len(unit), -1, BITS) @ (1 << np.arange(BITS)[::-1])

    def depths(self, strings: np.ndarray) -> np.ndarray:
        """Per query: the longest prefix at which all trees together hold enough candidates."""
        depth = np.zeros(len(strings), int)
        for bits in range(1, BITS + 1):
            held = np.zeros(len(strings))
            for tree, codes in enumerate(self.sample):
                low = strings[:, tree] >> (BITS - bits) << (BITS - bits)
                held += np.searchsorted(codes, low + (1 << (BITS - bits))) - np.searchsorted(codes, low)
            depth[held >= self.enough * self.sample.shape[1]] = bits
        return depth


def fit_forest(sample: np.ndarray, rows: int, longest: float, k: int, trees: int, recall: float, seed: int = 7) -> Forest:
    """Choose the share of rows that a query must look at, on a sample of ``rows`` vectors."""
    planes = np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, trees * BITS))
    forest = Forest(planes, longest, np.zeros((trees, 0), int))
    strings = forest.strings(sample, queries=False)
    forest.sample = np.sort(strings.T, axis=1)
    asked = slice(0, 1024)
    own = forest.strings(sample[asked], queries=True)
    scores = sample[asked] @ sample.T
    np.fill_diagonal(scores, -np.inf)
    # The k nearest of all rows correspond to proportionally fewer in the sample.
    near = np.argsort(-scores, axis=1)[:, :max(1, round(k * len(sample) / rows))]
    shared = np.zeros(near.shape, int)
    for tree in range(trees):
        apart = strings[near, tree] ^ own[:, tree, None]
        shared = np.maximum(shared, BITS - np.ceil(np.log2(apart + 1)).astype(int))
    for enough in 2.0 ** np.arange(-12, 6, 0.5):
        forest.enough = enough
        if (shared >= forest.depths(own)[:, None]).mean() >= recall:
            break
    return forest


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest values and of any that tie with them up to rounding."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, -k)[-k] - 1e-9)


def nearest(vectors: DataFrame, is_query, k: int = 20, trees: int = 16, recall: float = 0.96, sample_rows: int = 8_192,
            block_rows: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products found for each query.

    ``is_query`` is a condition on ``vec_id``; every other row is a candidate
    for a query, and so are the other queries.
    """
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
        "vec_id is not null and vector is not null and size(vector) > 0 and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], empty)
    usable = usable.where(F.size("vector") == lengths["n"]).withColumn("same", F.xxhash64("vector"))
    smallest = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    rows = cut_lineage(usable.withColumn("nth", smallest).where(F.col("nth") <= k + 1))
    asked = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "same").distinct()
    count, longest = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0).cast("double"), lambda a, x: a + x.cast("double") * x.cast("double"))))).first()
    drawn = rows.orderBy(F.xxhash64("same", "vec_id")).limit(sample_rows).select("vector").toPandas()
    forest = fit_forest(np.array(drawn["vector"].tolist(), float), count, longest * (1 + 1e-9), k, trees, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def deal(bits: int, queries: bool):
        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = shared.value
            for frame in frames:
                if not len(frame):
                    continue
                strings = own.strings(np.array(frame["vector"].tolist(), float), queries)
                depth = own.depths(strings) if queries else np.full(len(frame), BITS)
                for tree in range(own.trees):
                    code = strings[:, tree]
                    out = frame.assign(tree=tree, code=code, depth=depth, part=code >> (BITS - bits))
                    # A query whose range is wider than a part goes to all parts of it.
                    wide = np.maximum(0, bits - depth)
                    out["part"] = [range(p >> w << w, (p >> w << w) + (1 << w)) for p, w in zip(out["part"], wide, strict=True)]
                    yield out.explode("part").astype({"part": "int64"})
        return place

    typical = int(np.percentile(forest.depths(forest.strings(np.array(drawn["vector"].tolist(), float), True)), 5))
    bits = min(max(typical, 0), DEAL_BITS)
    schema = "tree int, part long, code long, depth int, vector array<float>, "
    indexed = rows.select("vec_id", F.col("vector").cast("array<float>")).mapInPandas(deal(bits, False), schema + "vec_id long")
    # A block holds about block_rows rows; the parts' sizes say how many blocks each needs.
    sizes = indexed.groupBy("tree", "part").count().select(
        "tree", "part", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    sizes = F.broadcast(cut_lineage(sizes))
    indexed = indexed.join(sizes, ["tree", "part"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    firsts = usable.where(is_query).groupBy("same").agg(F.first("vector").cast("array<float>").alias("vector"))
    queries = (firsts.mapInPandas(deal(bits, True), schema + "same long").join(sizes, ["tree", "part"])
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values(["code", "vec_id"], ignore_index=True)
            codes, ids = held["code"].to_numpy(), held["vec_id"].to_numpy()
            matrix = np.array(held["vector"].tolist(), float)
            span = 1 << (BITS - asked["depth"].to_numpy())
            low = asked["code"].to_numpy() // span * span
            for (first, width), own in asked.groupby([low, span]):
                a, b = np.searchsorted(codes, [first, first + width])
                for at in range(0, len(own) if b > a else 0, 256):
                    some = own.iloc[at:at + 256]
                    q = np.array(some["vector"].tolist(), float)
                    for same, vector, scores in zip(some["same"], q, q @ matrix[a:b].T, strict=True):
                        top = _best(scores, k + 1) + a
                        # Summed again in one order for all rows, so that equal vectors tie.
                        exact = (matrix[top] * vector).sum(axis=1)
                        best = np.lexsort([ids[top], -exact])[:k + 1]
                        found.append(pd.DataFrame({"same": same, "vec_id": ids[top][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"same": [], "vec_id": [], "score": []})

    key = ["tree", "part", "block"]
    found = (queries.groupBy(*key).cogroup(indexed.groupBy(*key))
             .applyInPandas(search, "same long, vec_id long, score double")
             .groupBy("same", "vec_id").agg(F.max("score").alias("score")))
    order = [F.desc("score"), F.asc("vec_id")]
    found = (found.withColumn("nth", F.row_number().over(Window.partitionBy("same").orderBy(*order)))
             .where(F.col("nth") <= k + 1))
    # Each query drops itself from the list of its vector.
    lists = found.groupBy("same").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k)
    return (asked.join(lists, "same").select("query_id", F.posexplode(others).alias("place", "hit"))
            .select(F.col("query_id").cast("long"), (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("hit.vec_id").cast("long").alias("vec_id"), F.col("hit.score").alias("score")))
