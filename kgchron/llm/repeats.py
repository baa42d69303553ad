"""Repeated passages: which windows of ``length`` units also occur in an earlier document.

Units are bytes or words.  Every window is covered exactly, without a row for
every position:

1. In each window the shorter string (``seed`` units) with the smallest hash is
   its seed.  Neighbouring windows mostly agree on it, so a document falls into
   few runs of windows with one seed each.  A run is told by the hash of all its
   units.  Equal windows have equal seeds, so seeds form buckets in which all
   repeats meet.
2. Each bucket is sorted by run and document.  A run that an earlier document
   holds as well is covered as a whole.  Buckets whose runs are all equal are
   done; these are nearly all.
3. Only the other buckets are refined to single windows: the first holders of
   their runs send the hashes of their windows, and these are sorted again.

Before the first sort every task keeps, of many documents with the same run,
only the earliest; the rest are covered already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgchron.llm.text import BASE, BLANKS, BYTE_CODES, INVERSE, Words, as_long, chunks, mix, powers, word_table

#: Runs collected by a task before it keeps the earliest holders.
HELD_RUNS = 1 << 20

#: Stands for "repeats itself" among the runs of a document.
INNER = 0

_PLACE = np.uint64(31)
_WHOLE = (1 << 31) - 1


class Runs(NamedTuple):
    """Runs of windows with one seed: hashes, first and last window, and the text they are in."""

    seed: np.ndarray
    run: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray


@dataclass(frozen=True)
class Windows:
    """How texts are cut: ``length`` units a window, ``seed`` units a seed, units are words or bytes."""

    length: int
    seed: int
    words: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words | None]:
        """Unit codes, the offsets of each text's units, and the words if units are words."""
        if not self.words:
            return BYTE_CODES[data], offsets, None
        words = Words(data, offsets, word_table(BLANKS, lower=False))
        return words.hashes, words.first, words

    def hashes(self, sums: np.ndarray, at: np.ndarray, length) -> np.ndarray:
        return (sums[at + length] - sums[at]) * powers(INVERSE, len(sums))[at]

    def runs(self, sums: np.ndarray, offsets: np.ndarray) -> Runs:
        """The runs of all texts whose units have the running sums ``sums``."""
        n = len(sums) - self.length
        if n <= 0:
            return Runs(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))
        m = len(sums) - self.seed
        seeds = (sums[self.seed:] - sums[:-self.seed]) * powers(INVERSE, m)
        lowest = seeds * np.uint64(0xD6E8FEB86659FD93) >> _PLACE << _PLACE
        lowest |= np.arange(m, dtype=np.uint64)
        # The smallest of w values from each position on, by doubling.
        w, size = self.length - self.seed + 1, 1
        while 2 * size <= w:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        if size < w:
            lowest = np.minimum(lowest[:n], lowest[w - size:w - size + n])
        seed_at = (lowest[:n] & np.uint64(_WHOLE)).astype(np.int64)
        inside = np.zeros(n + 1, np.int8)
        ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        long = ends > offsets[:-1]
        inside[offsets[:-1][long]] += 1
        np.subtract.at(inside, ends[long], 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        change = np.append(True, seed_at[1:] != seed_at[:-1])
        change[offsets[:-1][long]] = True
        first = np.flatnonzero(inside & change)
        stop = np.append(change[1:] | ~inside[1:], True)
        last = np.flatnonzero(inside & stop)
        run = mix(self.hashes(sums, first, last - first + self.length) + (last - first).astype(np.uint64))
        return Runs(mix(seeds[seed_at[first]]), run, first, last, np.searchsorted(offsets, first, "right") - 1)


def running_sums(units: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(BASE, len(units)), out=sums[1:])
    return sums


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(as_long(c) if c.dtype == np.uint64 else c) for c in map(np.ascontiguousarray, columns)], names)


def _scan(cut: Windows, inner: bool) -> Callable:
    """(bucket, run, doc_id, covered) of every text; covered rows only pass through the sort."""
    names = ["bucket", "run", "doc_id", "covered"]

    def earliest(held: list[tuple]) -> pa.RecordBatch:
        seed, run, doc = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.lexsort([doc, run])
        seed, run, doc = seed[order], run[order], doc[order]
        new = np.append(True, run[1:] != run[:-1])[:len(run)]
        first = np.repeat(doc[new], np.diff(np.append(np.flatnonzero(new), len(run))))
        keep = new | (doc != first) & np.append(True, (doc[1:] != doc[:-1]) | new[1:])[:len(run)]
        covered = (doc != first)[keep]
        bucket = np.where(covered, mix(run[keep] + doc[keep].view(np.uint64)), seed[keep])
        return _batch(names, bucket, run[keep], doc[keep], covered)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in chunks(batch.column("text")):
                units, offsets, _ = cut.units(data, offsets)
                runs = cut.runs(running_sums(units), offsets)
                own = docs[first:last][runs.text]
                held.append((runs.seed, runs.run, own))
                size += len(own)
                if inner:
                    order = np.lexsort([runs.text, runs.seed])
                    a, b = order[1:], order[:-1]
                    twice = np.unique(runs.text[a[(runs.seed[a] == runs.seed[b]) & (runs.text[a] == runs.text[b])]])
                    marked = docs[first:last][twice]
                    yield _batch(names, mix(marked.view(np.uint64)), np.full(len(marked), INNER, np.int64), marked,
                                 np.ones(len(marked), bool))
                if size >= HELD_RUNS:
                    yield earliest(held)
                    held, size = [], 0
        if size:
            yield earliest(held)
    return scan


def _whole_buckets(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that the rows of one bucket stay together."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        done = int(np.searchsorted(keys, keys[-1]))
        if done:
            yield table.slice(0, done)
        rest = table.slice(done)
    if rest is not None:
        yield rest


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, run, unsure) of covered runs, and of first runs in buckets that hold others too."""
    for table in _whole_buckets(batches, "bucket"):
        bucket, run, doc, covered = (table.column(c).to_numpy() for c in ("bucket", "run", "doc_id", "covered"))
        new_bucket = np.append(True, bucket[1:] != bucket[:-1])
        new_run = new_bucket | np.append(True, run[1:] != run[:-1])
        first = np.maximum.accumulate(np.where(new_run, np.arange(len(run)), 0))
        covered = covered | (doc != doc[first])
        begins = np.flatnonzero(new_bucket)
        sizes = np.diff(np.append(begins, len(run)))
        mixed = np.repeat((np.add.reduceat(new_run.astype(int), begins) > 1)
                          & (np.minimum.reduceat(doc, begins) != np.maximum.reduceat(doc, begins)), sizes)
        unsure = mixed & new_run & ~covered
        keep = covered | unsure
        yield _batch(["doc_id", "run", "unsure"], doc[keep], run[keep], unsure[keep])


def _expand(cut: Windows) -> Callable:
    """(seed, doc_id, run, windows) of the runs that each document was asked about."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("runs").is_valid())
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, end, data, offsets in chunks(batch.column("text")):
                units, offsets, _ = cut.units(data, offsets)
                sums = running_sums(units)
                runs = cut.runs(sums, offsets)
                asked = batch.column("runs").slice(start, end - start)
                of = np.repeat(np.arange(end - start), asked.value_lengths().to_numpy(zero_copy_only=False))
                wanted = np.unique(mix(asked.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) + of.astype(np.uint64))
                _, own = np.unique(np.column_stack([as_long(runs.run), runs.text]), axis=0, return_index=True)
                own = own[np.isin(mix(runs.run[own]) + runs.text[own].astype(np.uint64), wanted)]
                counts = runs.last[own] - runs.first[own] + 1
                ends = np.append(0, np.cumsum(counts))
                at = np.arange(ends[-1]) + np.repeat(runs.first[own] - ends[:-1], counts)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(as_long(mix(cut.hashes(sums, at, cut.length)))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(runs.seed[own])), pa.array(docs[start:end][runs.text[own]]), pa.array(as_long(runs.run[own])),
                     lists], ["seed", "doc_id", "run", "windows"])
    return expand


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, run, from, to): windows of a run that an earlier document holds."""
    for table in _whole_buckets(batches, "seed"):
        lists = table.column("windows").combine_chunks()
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        windows = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        doc = table.column("doc_id").to_numpy()[row]
        order = np.lexsort([doc, windows])
        new = np.append(True, windows[order][1:] != windows[order][:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        covered = np.zeros(len(row), bool)
        covered[order] = doc[order] != doc[order][first]
        before = np.append(False, covered[:-1]) & (place > 0)
        after = np.append(covered[1:], False) & np.append(place[1:] > 0, False)
        begin, end = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after)
        yield _batch(["doc_id", "run", "from", "to"], doc[begin], table.column("run").to_numpy()[row[begin]],
                     place[begin].astype(np.int64), place[end].astype(np.int64))


def named_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` as a long and ``text``, with null texts empty.

    A column that is a long already stays as it is: an alias would keep Spark
    from using one exchange of the texts for both joins of :func:`covered_runs`.
    """
    wide = documents.schema["doc_id"].dataType.simpleString() == "bigint"
    return documents.select("doc_id" if wide else F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text"))


def covered_runs(documents: DataFrame, cut: Windows, inner: bool) -> DataFrame:
    """``documents`` with ``covers``: the parts of each document's runs that earlier documents hold.

    ``documents`` has ``doc_id`` (a long, not null), ``text`` and any others.  ``covers`` is
    null where nothing repeats.  With ``inner``, documents in which a seed
    occurs twice have an entry for run ``INNER``.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (documents.select("doc_id", "text").mapInArrow(_scan(cut, inner), "bucket long, run long, doc_id long, covered boolean")
                .repartition(partitions, "bucket").sortWithinPartitions("bucket", "run", "doc_id")
                .mapInArrow(_compare_runs, "doc_id long, run long, unsure boolean"))
    asked = compared.where("unsure").groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    refined = (documents.join(asked, "doc_id", "left")
               .mapInArrow(_expand(cut), "seed long, doc_id long, run long, windows array<long>")
               .repartition(partitions, "seed").sortWithinPartitions("seed", "doc_id")
               .mapInArrow(_compare_windows, "doc_id long, run long, `from` long, `to` long"))
    whole = compared.where("not unsure").select(
        "doc_id", "run", F.lit(0).cast("long").alias("from"), F.lit(_WHOLE).cast("long").alias("to"))
    covers = whole.unionAll(refined).groupBy("doc_id").agg(F.collect_list(F.struct("run", "from", "to")).alias("covers"))
    return documents.join(covers, "doc_id", "left")


def covered_units(cut: Windows, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, Words | None]]:
    """For each row of :func:`covered_runs`: row, its bytes, which of its units are covered (None: none), its words."""
    rows = ((start + i, data[offsets[i]:offsets[i + 1]]) for start, end, data, offsets in chunks(batch.column("text"))
            for i in range(end - start))
    for row, data in rows:
        covers = batch.column("covers")[row]
        units, ends, words = cut.units(data, np.array([0, len(data)]))
        if not covers.is_valid:
            yield row, data, None, words
            continue
        entries = covers.values
        run, first, last = (entries.field(c).to_numpy(zero_copy_only=False) for c in range(3))
        sums = running_sums(units)
        own = cut.runs(sums, ends)
        order = np.argsort(as_long(own.run), kind="stable")
        sorted_runs = as_long(own.run)[order]
        low, high = np.searchsorted(sorted_runs, run, "left"), np.searchsorted(sorted_runs, run, "right")
        counts = high - low
        entry = np.repeat(np.arange(len(run)), counts)
        place = order[np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts) + low[entry]]
        begin = own.first[place] + first[entry]
        stop = np.minimum(own.first[place] + last[entry], own.last[place]) + cut.length
        edges = np.zeros(len(units) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.subtract.at(edges, stop, 1)
        if (run == INNER).any():
            windows = cut.hashes(sums, np.arange(len(units) - cut.length + 1), cut.length)
            order = np.argsort(windows, kind="stable")
            again = order[1:][windows[order][1:] == windows[order][:-1]]
            np.add.at(edges, again, 1)
            np.subtract.at(edges, again + cut.length, 1)
        yield row, data, np.cumsum(edges[:-1]) > 0, words
