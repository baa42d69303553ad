"""Hard negatives of anchors, by a multiway hyperplane tree with distance ranges.

An anchor's positives are the rows of its label with the largest inner product.
For each of them, hard negatives are rows of other labels that are nearly as
near: their inner product lies in a window just below the positive's.

Vectors are lifted to a sphere (one more component makes all lengths equal), so
a window of inner products is a ring of distances around the anchor.  Each node
of the tree has some split points; a row belongs to the nearest, and the node
keeps, for every pair of split point and subtree, the range of their distances.
By the triangle inequality, a subtree whose range misses the ring of a window
can't hold a row of it.  What remains is scored exactly in the leaves.

The split points come from a sample of ``sample_rows``, the ranges from all
rows.  The sample also narrows the windows: rows beyond the wanted number that
it holds already needn't be looked for.  Results don't depend on it.

Components are compared as whole numbers, ``floor(scale * x)``, so scores are
exact.  Defined results: rows with a null id or label, and vectors that are
null, empty, of another length than most, hold null or non-finite components or
are too long for scores to fit a long take no part; rows that repeat an id count once
(the smallest by label and vector); ties go to the smaller id; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgchron.operators.blocks import matrix, meet
from kgchron.session import cut_lineage

FOUND = "anchor_id long, tag long, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Node:
    """Split points with one child each: a node or the number of a leaf; ``low`` and ``high`` are [point, child]."""

    number: int
    points: np.ndarray
    children: list = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


class Tree:
    """A tree over lifted vectors, with the sample that it was grown from."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, ids: np.ndarray, longest: float, rows: int,
                 leaf_rows: int, fan_out: int):
        self.longest, self.fan_out = longest, fan_out
        self.slack = 1e-6 * np.sqrt(longest) + 1e-9
        self.sample, self.labels, self.ids = sample, labels, ids
        self.nodes: list[Node] = []
        self.leaves = 0
        self._smallest = max(2 * fan_out, leaf_rows * len(sample) / rows)
        self.root = self._grow(self.lift(sample))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - (vectors ** 2).sum(axis=1)))])

    def _distances(self, lifted: np.ndarray, points: np.ndarray) -> np.ndarray:
        squares = (lifted ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * lifted @ points.T
        return np.sqrt(np.maximum(0, squares))

    def _grow(self, lifted: np.ndarray) -> Node | int:
        points = self._apart(lifted) if len(lifted) > self._smallest else []
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(len(self.nodes), points)
        self.nodes.append(node)
        nearest = self._distances(lifted, points).argmin(axis=1)
        node.children = [self._grow(lifted[nearest == j]) for j in range(len(points))]
        return node

    def _apart(self, lifted: np.ndarray) -> np.ndarray:
        """Up to ``fan_out`` points that lie far from each other, of some first ones."""
        some = lifted[:3 * self.fan_out]
        chosen, gaps = [0], self._distances(some, some[:1])[:, 0]
        while len(chosen) < self.fan_out and gaps.max() > self.slack:
            chosen.append(int(gaps.argmax()))
            gaps = np.minimum(gaps, self._distances(some, some[chosen[-1:]])[:, 0])
        return some[chosen]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """The leaf of every vector, and (node, child, least, greatest distances to the node's points) on the way."""
        leaves, ranges = np.zeros(len(vectors), np.int64), []
        todo = [(self.root, np.arange(len(vectors)))]
        lifted = self.lift(vectors)
        while todo:
            node, rows = todo.pop()
            if not isinstance(node, Node):
                leaves[rows] = node
                continue
            distances = self._distances(lifted[rows], node.points)
            nearest = distances.argmin(axis=1)
            for j, child in enumerate(node.children):
                own = nearest == j
                if own.any():
                    ranges.append((node.number, j, distances[own].min(axis=0), distances[own].max(axis=0)))
                    todo.append((child, rows[own]))
        return leaves, ranges

    def set_ranges(self, ranges) -> None:
        for node in self.nodes:
            size = len(node.points)
            node.low, node.high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for number, child, point, low, high in ranges:
            self.nodes[number].low[point, child], self.nodes[number].high[point, child] = low, high

    def visits(self, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, anchors that must ask it), for windows of scores [anchor, window]; NaN windows are none."""
        lengths = (anchors ** 2).sum(axis=1)[:, None] + self.longest
        inner = np.sqrt(np.maximum(0, lengths - 2 * highs)) - self.slack
        outer = np.sqrt(np.maximum(0, lengths - 2 * lows)) + self.slack
        lifted = np.column_stack([anchors, np.zeros(len(anchors))])
        todo = [(self.root, np.arange(len(anchors)))]
        while todo:
            node, own = todo.pop()
            if not isinstance(node, Node):
                yield node, own
                continue
            # Axes: anchor, window, split point, child.
            away = self._distances(lifted[own], node.points)[:, None, :, None]
            ring_low, ring_high = inner[own, :, None, None], outer[own, :, None, None]
            meets = ((node.low <= away + ring_high) & (node.high >= away - ring_high) & (node.high >= ring_low - away))
            alive = meets.all(axis=2).any(axis=1)
            todo += [(child, own[alive[:, j]]) for j, child in enumerate(node.children) if alive[:, j].any()]


def _best(scores: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores among those that fit, first come first on ties."""
    hits = np.flatnonzero(fits)
    if len(hits) > k:
        hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
    return hits[np.argsort(-scores[hits], kind="stable")][:k]


def _searcher(same_label: bool, k: int, dtype):
    """Score every query against its block; keep the k best rows per window."""
    def search(pairs):
        block = None
        for held, asked in pairs:
            if held is not block:
                block = held
                order = np.argsort(held["id"].to_numpy())
                ids, labels = held["id"].to_numpy()[order], held["label"].to_numpy()[order]
                vectors = matrix(held["vector"], dtype)[order].T
            out = []
            columns = [asked[name].to_pylist() for name in ("anchor_id", "anchor_label", "windows")]
            own = matrix(asked["anchor"], dtype)
            for at in range(0, len(own), 64):
                scores = own[at:at + 64] @ vectors
                for row, anchor, label, windows in zip(scores, *(c[at:at + 64] for c in columns), strict=True):
                    fits = ((labels == label) & (ids != anchor)) if same_label else labels != label
                    for window in windows:
                        best = _best(row, fits & (row >= window["low"]) & (row <= window["high"]), k)
                        out += [(anchor, window["tag"], int(ids[i]), int(row[i])) for i in best]
            names = ("anchor_id", "tag", "id", "score")
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names)
    return search


def _ask(rows: DataFrame, anchors: DataFrame, tree, blocks: DataFrame, same_label: bool, k: int, dtype) -> DataFrame:
    """The k best rows per anchor and window: send each anchor to the leaves that its windows meet."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tree.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = pa.table(batch.slice(at, 256))
                vectors, labels, ids = matrix(some["anchor"]), some["anchor_label"].to_numpy(), some["anchor_id"].to_numpy()
                windows = some["windows"].to_pylist()
                width = max((len(w) for w in windows), default=0)
                if not width:
                    continue
                lows, highs = np.full((len(ids), width), np.nan), np.full((len(ids), width), np.nan)
                scores = vectors @ own.sample.T
                for i, row in enumerate(scores):
                    fits = ((own.labels == labels[i]) & (own.ids != ids[i])) if same_label else own.labels != labels[i]
                    for j, window in enumerate(windows[i]):
                        inside = fits & (row >= window["low"]) & (row <= window["high"])
                        held = row[_best(row, inside, k)]
                        lows[i, j] = held[-1] if len(held) == k else window["low"]
                        highs[i, j] = window["high"]
                for leaf, asking in own.visits(vectors, lows, highs):
                    yield some.take(asking).append_column("leaf", pa.array(np.full(len(asking), leaf))).combine_chunks().to_batches()[0]

    shape = "anchor_id long, anchor_label int, anchor array<long>, windows array<struct<tag:long,low:long,high:long>>"
    routed = anchors.select("anchor_id", "anchor_label", "anchor", "windows").mapInArrow(route, shape + ", leaf long")
    routed = routed.join(blocks, "leaf").withColumn("block", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)))
    found = meet(rows, routed.drop("leaf", "first", "blocks"), "block", _searcher(same_label, k, dtype), FOUND)
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, percent: int = 80, positives: int = 5, negatives: int = 5,
                   scale: int = 256, sample_rows: int = 8_192, fan_out: int = 16, leaf_rows: int = 8_192,
                   block_rows: int = 32_768, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and positive, the best rows of other labels within ``percent`` to 100 per cent of its score.

    ``is_anchor`` is a condition on ``id``.  ``rank`` counts from 1 among the
    negatives returned for a positive.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector")).where(
        "id is not null and label is not null and size(vector) > 0 and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    usable = usable.withColumn("square", square).where(F.col("square") < 2.0 ** 62)
    once = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "square")).alias("row")).select("id", "row.*")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    rows = cut_lineage(once.where(F.size("vector") == lengths["n"]))
    count, longest = rows.agg(F.count(F.lit(1)), F.max("square")).first()
    # Products below 2**53 are exact as doubles; longer vectors are multiplied as integers.
    dtype = np.float64 if longest < 2.0 ** 52 else np.int64
    drawn = rows.orderBy(F.xxhash64("id")).limit(sample_rows).toPandas()
    grown = Tree(np.array(drawn["vector"].tolist(), float), drawn["label"].to_numpy(), drawn["id"].to_numpy(),
                 longest, count, leaf_rows, fan_out)
    tree = spark.sparkContext.broadcast(grown)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ranges = tree.value.place(matrix(pa.table(batch)["vector"]))[1]
                yield pa.RecordBatch.from_pylist([
                    {"node": node, "child": child, "point": i, "low": a, "high": b}
                    for node, child, low, high in ranges for i, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True))
                ], pa.schema([("node", pa.int32()), ("child", pa.int32()), ("point", pa.int32()),
                              ("low", pa.float64()), ("high", pa.float64())]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.value.place(matrix(pa.table(batch)["vector"]))[0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], [*batch.schema.names, "leaf"])

    # At most one row per pair of split points of a node: a few thousand, whatever the table's size.
    ranges = rows.select("vector").mapInArrow(measure, "node int, child int, point int, low double, high double")
    grown.set_ranges(ranges.groupBy("node", "child", "point").agg(F.min("low"), F.max("high")).collect())
    tree = spark.sparkContext.broadcast(grown)

    placed = rows.select("id", "label", "vector").mapInArrow(place, "id long, label int, vector array<long>, leaf long")
    sizes = {r["leaf"]: -(-r["count"] // block_rows) for r in placed.groupBy("leaf").count().collect()}
    firsts = np.cumsum([0, *sizes.values()]).tolist()
    blocks = F.broadcast(spark.createDataFrame(
        [(leaf, first, n) for (leaf, n), first in zip(sizes.items(), firsts, strict=False)], "leaf long, first long, blocks long"))
    placed = placed.join(blocks, "leaf").select(
        "id", "label", "vector", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks"))).alias("block"))

    anchors = rows.where(is_anchor).select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                           F.col("vector").alias("anchor"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("tag"), F.lit(-(2 ** 62)).alias("low"), F.lit(2 ** 62).alias("high")))
    near = _ask(placed, anchors.withColumn("windows", everything), tree, blocks, True, positives, dtype)
    near = cut_lineage(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")
    windows = near.groupBy("anchor_id").agg(F.collect_list(
        F.struct(F.col("positive_id").alias("tag"), least.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    far = _ask(placed, anchors.join(windows, "anchor_id"), tree, blocks, False, negatives, dtype)
    far = far.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                     F.col("score").alias("negative_score"))
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
