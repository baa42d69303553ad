"""Removal of phrases that an earlier document already holds.

A word goes if it lies in a window of ``length`` consecutive words that also
starts in a document with a smaller id.  Repeats are confirmed over the whole
table first and then looked up in every document (see
:mod:`kgchron.llm.repeats`).

Defined results: a null text has no words; a repeated id counts as the same
document; rows with a null id are kept whole and cover nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.llm.repeats import Windows, covered_runs, covered_units, named_texts
from kgchron.llm.text import BLANKS

_SPACES = bytes(32 if i in BLANKS else i for i in range(256))


def phrase_report(documents: DataFrame, length: int = 13, with_text: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of each document, and with ``with_text`` the kept words."""
    cut = Windows(length, max(1, length // 2), words=True)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests, texts = [], [], [], []
            for _, data, gone, _ in covered_units(cut, batch):
                words = data.tobytes().translate(_SPACES).split()
                kept = words if gone is None else [words[i] for i in np.flatnonzero(~gone)]
                text = b" ".join(kept)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(text).hexdigest())
                texts.append(text.decode("utf-8", "replace") if with_text else None)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                       pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    texts = named_texts(documents)
    unnamed = texts.where("doc_id is null").withColumn("covers", F.lit(None).cast("array<struct<run:long,from:long,to:long>>"))
    out = covered_runs(texts.where("doc_id is not null"), cut, inner=False).unionAll(unnamed).mapInArrow(digest, schema)
    return out if with_text else out.drop("kept")
