"""Exact substring deduplication by refining buckets of equal strings.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or earlier in the same document.  As in suffix
sorting by bucket pointers, positions start in buckets of equal short strings,
and a bucket is refined by sorting on the identifiers of what follows; buckets
that hold one string are finished and drop out (see :mod:`kgchron.llm.repeats`).

Defined results: a null text counts as empty; rows with a null id are kept
whole and cover nothing; rows that repeat an id count as the same document
there, so they do not cover each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.llm.repeats import Windows, covered_runs, covered_units, named_texts


def _cut(length: int) -> Windows:
    return Windows(length, max(1, length // 3), words=False)


def substring_report(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of each document."""
    cut = _cut(length)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, gone, _ in covered_units(cut, batch):
                if gone is None:
                    rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                else:
                    spans = np.count_nonzero(gone & ~np.append(False, gone[:-1]))
                    rows.append((len(data), np.count_nonzero(gone), spans, hashlib.sha256(data[~gone]).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    texts = named_texts(documents)
    unnamed = texts.where("doc_id is null").withColumn("covers", F.lit(None).cast("array<struct<run:long,from:long,to:long>>"))
    return covered_runs(texts.where("doc_id is not null"), cut, inner=True).unionAll(unnamed).mapInArrow(digest, schema)


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``documents`` with repeated strings cut out of their texts; characters cut in half stay whole."""
    cut = _cut(length)
    fields = documents.schema.fields
    rest = [f.name for f in fields if f.name not in ("doc_id", "text")]
    packed = documents.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in rest), F.lit(0).alias("_")).alias("rest"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for _, data, gone, _ in covered_units(cut, batch):
                if gone is not None:
                    # A character stays if any of its bytes does.
                    begins = np.flatnonzero((data & 0xC0) != 0x80)
                    whole = np.minimum.reduceat(gone, begins) if len(begins) else gone
                    data = data[~np.repeat(whole, np.diff(np.append(begins, len(data))))]
                texts.append(data.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("rest")],
                                             ["doc_id", "text", "rest"])

    cleaned = covered_runs(packed.where("doc_id is not null"), cut, inner=True).mapInArrow(clean, packed.schema)
    return cleaned.unionAll(packed.where("doc_id is null")).select(
        *(F.col(f.name) if f.name in ("doc_id", "text") else F.col("rest").getField(f.name).alias(f.name) for f in fields))
