"""Connected components of an edge table, for graphs of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.session import cut_lineage

#: Edges that one task joins at a time.
TASK_EDGES = 500_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges ``(a, b)`` and the smallest node that it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, a, b = np.arange(len(nodes)), ends[:len(a)], ends[len(a):]
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return nodes, nodes[root]
        a, b = a[apart], b[apart]
        # Every tree hangs below the smallest of its smaller neighbours, then all are flattened.
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _join_up(task_edges: int, centres: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace ``task_edges`` edges at a time by stars; ``centres`` adds a row for each centre."""
    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, smallest = smallest_reached(*(np.concatenate([batch.column(c).to_numpy() for batch in held]) for c in (0, 1)))
        kept = slice(None) if centres else nodes != smallest
        return pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(smallest[kept])], ["u", "v"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if held and size + len(batch) > task_edges:
                yield stars(held)
                held, size = [], 0
            held.append(batch)
            size += len(batch)
        if held:
            yield stars(held)
    return join_up


def _nearer(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``m``, the smallest neighbour of ``u``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Each task first replaces the edges it has by stars.  If no more than
    ``task_edges`` are left, a last task joins them; rounds over all partitions
    would cost far more than such a graph is worth.

    Larger graphs alternate two steps until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then every node's smaller
    neighbours are.  Each step keeps the components and flattens them towards
    stars; no step gathers the neighbours of a node.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    stars = cut_lineage(pairs.mapInArrow(_join_up(task_edges, centres=False), "u long, v long"))
    if stars.count() <= task_edges:
        joined = stars.coalesce(1).mapInArrow(_join_up(task_edges, centres=True), "u long, v long")
        return cut_lineage(joined.select(F.col("u").alias("node"), F.col("v").alias("component")))
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("u", "v"), 24))).first()
        if state == before:
            return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionAll(stars.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
        before = state
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_nearer(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = _nearer(large)
        stars = cut_lineage(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionAll(small.select("u", F.col("m").alias("v"))).where("u > v").distinct())
