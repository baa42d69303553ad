"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents are certain examples; everything else is
unlabelled text that holds toxic documents at a rate of ``prior``.  The risk

    prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)])

corrects for them, and its second part is kept from going negative, which
stops the classifier from memorising the toxic examples.  Several linear
classifiers are trained side by side, each in a task of its own on its own
sample, and their mean scores every document in one pass without a shuffle.

Features are the words of the whole text and the beginnings of longer words,
lower-cased and hashed; each counts once per document.

Defined results: a null text counts as empty; an empty text gets the score of
the intercept; repeated label rows count once, toxic if any of them is;
documents without an id are scored but never trained on; without any toxic
example every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgchron.llm.text import MARKS, Words, chunks, word_table

FEATURE_BITS = 20

#: Word beginnings used as features, in bytes.
PREFIXES = (4, 5, 6, 7)


@dataclass
class Model:
    """A linear classifier over hashed features: the non-zero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, feature ids) for whole words and each length of beginning."""
    shift = np.uint64(64 - FEATURE_BITS)
    yield np.arange(len(words.starts)), (words.hashes >> shift).astype(np.int32)
    for n in PREFIXES:
        long = np.flatnonzero(words.ends - words.starts > n)
        begins = words.starts[long]
        hashes = words.range_hashes(begins, begins + n) * np.uint64(2 * n + 1)
        yield long, (hashes >> shift).astype(np.int32)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its distinct feature ids."""
    table = word_table(MARKS, lower=True)
    for batch in batches:
        for first, last, data, offsets in chunks(batch.column("text")):
            words = Words(data, offsets, table)
            rows = np.repeat(np.arange(last - first), np.diff(words.first))
            pairs = np.unique(np.concatenate(
                [rows[w].astype(np.int64) << FEATURE_BITS | f for w, f in _features(words)]))
            ends = np.searchsorted(pairs >> FEATURE_BITS, np.arange(last - first + 1)).astype(np.int32)
            ids = pa.array((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), batch.column("toxic").slice(first, last - first),
                 pa.ListArray.from_arrays(pa.array(ends), ids)], ["doc_id", "toxic", "features"])


def fit_classifier(features: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05,
                   sparsity: float = 3e-4, least: int = 2) -> Model:
    """Minimise the non-negative risk by Adam with soft thresholding.

    Features that fewer than ``least`` toxic examples hold get no weight; those
    typical of clean texts can count in a document's favour.
    """
    seen = np.zeros(1 << FEATURE_BITS, np.int32)
    for number in np.flatnonzero(toxic):
        seen[features[number]] += 1
    telling = seen >= least
    used = np.flatnonzero(telling)
    column = np.cumsum(telling, dtype=np.int32) - 1
    features = [column[own[telling[own]]] for own in features]
    rows = np.repeat(np.arange(len(features), dtype=np.int32), [len(own) for own in features])
    columns = np.concatenate(features)
    unlabelled = ~toxic
    n_toxic, n_unlabelled = max(1, toxic.sum()), max(1, unlabelled.sum())
    weights = np.zeros(len(used) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = weights[-1] + np.bincount(rows, weights[columns], len(features))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        negative = as_clean[unlabelled].sum() / n_unlabelled - prior * as_clean[toxic].sum() / n_toxic
        slope = np.where(toxic, -prior / n_toxic * p, p / n_unlabelled)
        slope = np.where(toxic, prior / n_toxic * (p - 1), 0) + slope if negative >= 0 else -slope
        gradient = np.append(np.bincount(columns, slope[rows], len(used)), slope.sum())
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        size = rate / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weights -= size * first / (1 - 0.9 ** step)
        shrink = size[:-1] * sparsity
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - shrink, 0)
    kept = weights[:-1] != 0
    return Model(used[kept].astype(np.int32), weights[:-1][kept], float(weights[-1]))


def train(documents: DataFrame, labels: DataFrame, max_models: int = 4, toxic_per_model: int = 2_000,
          unlabelled_per_model: int = 8_000) -> Model | None:
    """Train on ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``; None without toxic examples.

    One classifier is trained for every ``toxic_per_model`` toxic examples, up
    to ``max_models``; examples beyond that are left out by a hash of their ids.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = labels.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not counts["toxic"]:
        return None
    prior = min(max(counts["toxic"] / counts["n"], 1e-4), 0.9)
    models = min(max_models, -(-counts["toxic"] // toxic_per_model))

    def chosen(most: int, total: int):
        return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / max(1, total)))

    confirmed = labels.where("toxic = 1").where(chosen(models * toxic_per_model, counts["toxic"])).select("doc_id")
    toxic = documents.join(F.broadcast(confirmed), "doc_id").select("doc_id", "text", F.lit(True).alias("toxic"))
    rest = (documents.where("doc_id is not null").where(chosen(models * unlabelled_per_model, documents.count()))
            .select("doc_id", "text", F.lit(False).alias("toxic")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    examples = (toxic.unionAll(rest).mapInArrow(_extract, f"doc_id {id_type}, toxic boolean, features array<int>")
                .dropDuplicates(["doc_id", "toxic"])
                .withColumn("model", F.pmod(F.xxhash64("doc_id"), F.lit(models))))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        marks = group["toxic"].to_numpy(bool)
        if not marks.any():
            return pd.DataFrame({"features": [], "weights": [], "intercept": []})
        own = fit_classifier(list(group["features"]), marks, prior)
        return pd.DataFrame({"features": [own.features], "weights": [own.weights], "intercept": [own.intercept]})

    fitted = examples.groupBy("model").applyInPandas(fit, "features array<int>, weights array<double>, intercept double").collect()
    if not fitted:
        return None
    dense = np.zeros(1 << FEATURE_BITS)
    for row in fitted:
        dense[np.array(row["features"], int)] += np.array(row["weights"]) / len(fitted)
    features = np.flatnonzero(dense)
    return Model(features.astype(np.int32), dense[features], float(np.mean([r["intercept"] for r in fitted])))


def score(documents: DataFrame, model: Model | None, text_col: str = "text", into: str = "score") -> DataFrame:
    """``documents`` with a toxicity score from 0 to 1 in column ``into``."""
    if model is None:
        return documents.withColumn(into, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in documents.schema.fields if f.name != into]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(MARKS, lower=True)
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[shared.value.features] = shared.value.weights
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, last, data, offsets in chunks(batch.column(text_col)):
                words = Words(data, offsets, table)
                rows = np.repeat(np.arange(last - first), np.diff(words.first))
                pairs = [np.zeros(0, np.int64)]
                for w, f in _features(words):
                    weighty = np.flatnonzero(weights[f])
                    pairs.append(rows[w[weighty]].astype(np.int64) << FEATURE_BITS | f[weighty])
                pairs = np.unique(np.concatenate(pairs))
                z = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], last - first)
                scores[first:last] = 1 / (1 + np.exp(-np.clip(z + shared.value.intercept, -700, 700)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(scores)],
                                             [*(f.name for f in kept), into])

    schema = T.StructType([*kept, T.StructField(into, T.DoubleType())])
    return documents.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(rate, schema)


def held_out(id_col: str = "doc_id"):
    """A fifth of the documents, told by a checksum of the id, whose labels are never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    texts = documents.select("doc_id", "text")
    model = train(texts.where(~held_out()), labels.where(~held_out()))
    return score(texts, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold``, with their columns."""
    model = train(documents.select("doc_id", "text"), labels)
    name = "score"
    while name in documents.columns:
        name = f"_{name}"
    return score(documents, model, into=name).where(F.col(name) < threshold).drop(name)
