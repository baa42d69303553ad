"""Sharding with a k-d tree over document metadata.

The documents are points whose coordinates are metadata columns.  A tree node
that must hold several shards is split along its widest coordinate at the
weighted median (weights are bytes), until every leaf is one shard of the
target size.  Documents close in metadata therefore tend to share a shard.

The medians are found without sorting or gathering rows: each pass sums the
bytes of a fixed number of intervals per node and narrows the search to the
interval that holds the median.  Rows with equal coordinates are told apart by
a hash of their row number, so one source or language with a third of all rows
is split as evenly as any other.  The driver sees ``nodes x intervals`` sums.

Defined results: a null text has no bytes; null coordinates sort first;
repeated rows are separate rows; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgchron.session import cut_lineage

INTERVALS = 4096
LEVEL_BITS, TIE_BITS = 20, 28

#: Bytes counted for each row besides its text.
ROW_BYTES = 8


def coordinate(df: DataFrame, name: str) -> Column:
    """A column as a number that keeps its order (strings by their first six bytes)."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.NumericType):
        value = F.col(f"`{name}`").cast("double")
        value = F.when(F.isnan(value), F.lit(None)).otherwise(value)
    else:
        text = F.rpad(F.substring(F.col(f"`{name}`").cast("string").cast("binary"), 1, 6), 6, F.lit(b"\0"))
        value = F.conv(F.hex(text), 16, 10).cast("double")
    return F.coalesce(value, F.lit(float("-1e18") if isinstance(kind, T.NumericType) else -1.0))


def _place(points: DataFrame, nodes: list[tuple]) -> DataFrame:
    """Add each row's ``place`` along its node's chosen coordinate, ties spread by hash."""
    table = points.sparkSession.createDataFrame(
        nodes, "node int, axis int, low double, span double, lo long, hi long, right int")
    level = (F.element_at("at", F.col("axis")) - F.col("low")) / F.col("span") * ((1 << LEVEL_BITS) - 1)
    tie = F.pmod(F.xxhash64("row"), F.lit(1 << TIE_BITS))
    return points.join(F.broadcast(table), "node", "left").withColumn(
        "place", level.cast("long") * (1 << TIE_BITS) + tie)


def _medians(points: DataFrame, nodes: dict[int, dict], tolerance: float) -> None:
    """Set ``cut`` of each node: about ``left`` bytes of the node lie below it."""
    open_nodes = dict(nodes)
    while open_nodes:
        rows = [(n, v["axis"], v["low"], v["span"], v["lo"], v["hi"], 0) for n, v in open_nodes.items()]
        width = F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo")) / INTERVALS))
        inside = _place(points, rows).where("place >= lo and place < hi")
        sums = (inside.groupBy("node", F.floor((F.col("place") - F.col("lo")) / width).alias("i"))
                .agg(F.sum("size").alias("size")).collect())
        for n, v in list(open_nodes.items()):
            step = max(1, -(-(v["hi"] - v["lo"]) // INTERVALS))
            for i, size in sorted((r["i"], r["size"]) for r in sums if r["node"] == n):
                if v["below"] + size > v["left"]:
                    break
                v["below"] += size
            else:
                i, size = INTERVALS, 0
            low = v["lo"] + i * step
            if step == 1 or size <= tolerance:
                # The nearer edge of the last interval.
                v["cut"] = low + step * (v["left"] - v["below"] > size / 2)
                del open_nodes[n]
            else:
                v["lo"], v["hi"] = low, low + step


def assign_shards(documents: DataFrame, shards: int, axes: tuple[str, ...], id_col: str = "doc_id",
                  text_col: str = "text", tolerance: float = 0.0005) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``slot`` numbers the documents of a shard from 0.  Cuts are searched until
    they are within ``tolerance`` of a shard's target size, or one document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    points = cut_lineage(documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.array(*(coordinate(documents, a) for a in axes)).alias("at"),
        F.monotonically_increasing_id().alias("row"), F.lit(0).alias("node")))
    spread, target = None, 0.0
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        edges = [f(F.element_at("at", i + 1)).alias(f"{name}{i}") for i in range(len(axes))
                 for name, f in (("min", F.min), ("max", F.max))]
        found = points.groupBy("node").agg(F.sum("size").alias("size"), *edges).collect()
        if not found:
            break
        if spread is None:
            spread = [max(found[0][f"max{i}"] - found[0][f"min{i}"], 1e-9) for i in range(len(axes))]
            target = found[0]["size"] / shards
        nodes = {}
        for r in found:
            count = leaves[r["node"]]
            if count > 1:
                widths = [(r[f"max{i}"] - r[f"min{i}"]) / spread[i] for i in range(len(axes))]
                axis = widths.index(max(widths))
                nodes[r["node"]] = {
                    "axis": axis + 1, "low": r[f"min{axis}"], "span": max(r[f"max{axis}"] - r[f"min{axis}"], 1e-9),
                    "lo": 0, "hi": 1 << (LEVEL_BITS + TIE_BITS), "below": 0, "left": r["size"] * (count // 2) / count}
        _medians(points, nodes, target * tolerance)
        rows = [(n, v["axis"], v["low"], v["span"], v["cut"], 0, n + leaves[n] // 2) for n, v in nodes.items()]
        points = _place(points, rows).withColumn(
            "node", F.when(F.col("place") >= F.col("lo"), F.col("right")).otherwise(F.col("node"))
        ).select("doc_id", "size", "text_crc32", "at", "row", "node")
        leaves = {m: c for n, k in leaves.items()
                  for m, c in (((n, k // 2), (n + k // 2, k - k // 2)) if k > 1 else ((n, k),))}
    placed = points.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "row",
                           F.shiftright("row", 33).alias("part"))
    # Rows are numbered within each input partition; the partitions' counts give the offsets.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    local = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (placed.withColumn("local", local).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("local") - 1).alias("slot")))
