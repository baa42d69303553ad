"""Searches of stated queries against all rows, in blocks of bounded size.

Held rows and the queries that concern them share a key and meet in one task.
There the rows of a block are kept in memory once, and the queries stream past
them, so any number of queries can ask one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def meet(held: DataFrame, asked: DataFrame, key: str, search, schema: str) -> DataFrame:
    """Apply ``search`` to (block of held rows, some of its queries) pairs.

    ``held`` and ``asked`` share only the long column ``key``; every key is one
    block.  ``search`` takes an iterator of pairs of Arrow tables and yields
    record batches of ``schema``.  Queries of one block follow each other with
    the same held table object.
    """
    both = held.withColumn("is_query", F.lit(0)).unionByName(asked.withColumn("is_query", F.lit(1)), allowMissingColumns=True)
    # Empty lists instead of null ones: Spark's Arrow writer takes time with the square of a run of null lists.
    both = both.select(*[F.coalesce(field.name, F.array().cast(field.dataType)).alias(field.name)
                         if isinstance(field.dataType, ArrayType) else field.name for field in both.schema])
    ordered = both.repartition(key).sortWithinPartitions(key, "is_query")
    return ordered.mapInArrow(lambda batches: search(_pairs(batches, key)), schema)


def _pairs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, pa.Table]]:
    current, parts, block = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, asked = batch.column(key).to_numpy(), batch.column("is_query").to_numpy()
        changes = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asked) != 0)) + 1
        for first, last in zip([0, *changes], [*changes, len(keys)], strict=True):
            if keys[first] != current:
                current, parts, block = keys[first], [], None
            rows = pa.table(batch.slice(first, last - first))
            if not asked[first]:
                parts.append(rows)
            elif parts:
                if block is None:
                    block = pa.concat_tables(parts).combine_chunks()
                yield block, rows


def matrix(column: pa.ChunkedArray, dtype=float) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    values = column.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(values), len(flat) // max(1, len(values)))
