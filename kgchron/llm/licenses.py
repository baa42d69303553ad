"""License scans by diagonal voting.

License phrases and notices are templates: lists of words.  The hashes of all
runs of ``k`` consecutive words of every document are joined with the
templates' runs.  A match at word ``i`` of a document and word ``j`` of a
template votes for the diagonal ``i - j``; a whole copy puts all its votes on
one diagonal, and inserted or left-out words move later votes to a neighbouring
one.  Votes are counted per diagonal, neighbouring diagonals are merged, and a
merged span is verified by the share of the template's runs that it covers.

Short phrases must be complete (every run on one diagonal); notices need
``coverage`` of their runs.  Defined results: a null or empty text has no words
and no labels; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgchron.llm.text import MARKS, Words, as_long, chunks, window_hashes, word_table

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of common license notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd-notice",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at":
        "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "this work is licensed under the gnu general public license version": "gpl-statement",
    "licensed under the apache license version 2 0": "apache-statement",
    "licensed under cc by nc 4 0": "cc-by-nc-statement",
    "released under the mit license": "mit-statement",
}

#: Words in a run: phrases of two words need pairs, notices are found by fours.
PHRASE_RUN, NOTICE_RUN = 2, 4

#: Diagonals this close belong to one copy with a few words put in or left out.
NEAR = 4


def _run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    return window_hashes(words + np.uint64(k), k)


def _templates() -> list[tuple]:
    """(hash, template, kind, word position, runs in the template) of every run of every template."""
    rows = []
    for kind, k, texts in (("phrase", PHRASE_RUN, PHRASES), ("notice", NOTICE_RUN, NOTICES)):
        for text in texts:
            _, _, data, offsets = next(chunks(pa.array([text])))
            hashes = as_long(_run_hashes(Words(data, offsets, word_table(MARKS, lower=True)).hashes, k)).tolist()
            rows += [(h, text, kind, j, len(hashes)) for j, h in enumerate(hashes)]
    return rows


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: number of words, and the hash at every word for each length of run."""
    table = word_table(MARKS, lower=True)
    for batch in batches:
        for first, last, data, offsets in chunks(batch.column("text")):
            words = Words(data, offsets, table)
            counts = np.diff(words.first)
            ids = batch.select(["doc_id", "text_hash"]).slice(first, last - first)
            for k in (PHRASE_RUN, NOTICE_RUN):
                hashes = _run_hashes(words.hashes, k)
                # Runs that reach into the next text are cut off.
                own = np.maximum(counts - k + 1, 0)
                keep = np.arange(len(words.hashes)) < np.repeat(words.first[:-1] + own, counts)
                ends = np.concatenate([[0], np.cumsum(own)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(as_long(hashes[keep[:len(hashes)]])))
                yield pa.RecordBatch.from_arrays([*ids.columns, lists], ["doc_id", "text_hash", "runs"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = word_table(MARKS, lower=True)
    for batch in batches:
        counts = [np.diff(Words(data, offsets, table).first) for _, _, data, offsets in chunks(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.concatenate(counts or [[]]), pa.int64())],
            ["doc_id", "text_hash", "n_words"])


def license_spans(documents: DataFrame, coverage: float = 0.6) -> DataFrame:
    """``doc_id, text_hash, label, kind, first_word, score``: one row per verified place.

    ``documents`` has ``doc_id, text, text_hash``.  ``score`` is the covered
    share of the template.
    """
    spark = documents.sparkSession
    labels = PHRASES | NOTICES
    templates = spark.createDataFrame(
        [(h, labels[text], kind, j, n) for h, text, kind, j, n in _templates()],
        "run long, label string, kind string, at int, runs int")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    places = (documents.mapInArrow(_runs, f"doc_id {id_type}, text_hash long, runs array<long>")
              .select("doc_id", "text_hash", F.posexplode("runs").alias("word", "run"))
              .join(F.broadcast(templates), "run"))
    votes = (places.groupBy("doc_id", "text_hash", "label", "kind", "runs", (F.col("word") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("at")))
    # A diagonal far from the one before it starts a new span; phrases never merge.
    order = Window.partitionBy("doc_id", "text_hash", "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR, F.lit(True)) | (F.col("kind") == "phrase")
    spans = (votes.withColumn("span", F.sum(apart.cast("int")).over(order))
             .groupBy("doc_id", "text_hash", "label", "kind", "runs", "span")
             .agg(F.min("diagonal").alias("first_word"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("covered")))
    needed = F.when(F.col("kind") == "phrase", F.col("runs")).otherwise(F.ceil(F.col("runs") * coverage))
    return spans.where(F.col("covered") >= needed).select(
        "doc_id", "text_hash", "label", "kind", F.greatest("first_word", F.lit(0)).cast("long").alias("first_word"),
        (F.col("covered") / F.col("runs")).alias("score"))


def license_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, places of license phrases, their first and last word, labels and best score."""
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                             F.xxhash64(F.col(text_col)).alias("text_hash"))
    base = F.col("kind") == "phrase"
    found = license_spans(texts).groupBy("doc_id", "text_hash").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(_count_words, f"doc_id {id_type}, text_hash long, n_words long").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    return counted.join(found.alias("f"), same, "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
