"""Ranked search of many texts, by quadtrees of term impacts with maxima.

A table of impacts says how much a term adds to a document's score.  Per block
of documents it is a grid of terms and documents, kept as a compressed
quadtree: only cells that hold something exist, each with a bitmap of its four
quarters and the largest impact below it.  A query descends from the whole
block with all its terms at once.  Each range of documents has an upper bound,
the sum of its terms' cells, and the ranges with the highest bounds are halved
first, until no bound reaches the wanted number of results.

Terms stand in order of their weight, so that neighbours in the grid have like
impacts and bounds are close.

Defined results: a null or empty text has no terms and is never found; rows that
repeat an ``id`` are parts of one document or one query; ties go to the smaller
id; if either table is empty, so is the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgchron.llm.text import MARKS, Words, as_long, chunks, word_table
from kgchron.operators.blocks import meet
from kgchron.session import cut_lineage

#: A table of at most so many terms is sent to all tasks (8 bytes each), a larger one joined by a shuffle.
SENT_TERMS = 500_000

#: Ranges of documents that are halved together.
TOGETHER = 256

RESULT = "item_id long, rank int, doc_id long, score long"


def term_counts(texts: DataFrame, known: Broadcast | None = None) -> DataFrame:
    """``id, term, count`` of every term of each row of ``id, text``; term 0 counts all of the row's terms.

    Terms are runs of ASCII digits, ASCII letters and non-ASCII characters, with
    A to Z lower-cased.  They are given by their hashes.  With ``known``, a
    sorted array of terms, others are left out.
    """
    table = word_table(MARKS, lower=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, last, data, offsets in chunks(batch.column("text")):
                words = Words(data, offsets, table)
                lengths = np.diff(words.first)
                rows, found = np.repeat(np.arange(first, last), lengths), as_long(words.hashes)
                if known is not None:
                    at = np.minimum(np.searchsorted(known.value, found), len(known.value) - 1)
                    rows, found = (x[known.value[at] == found] for x in (rows, found))
                order = np.lexsort([found, rows])
                rows, found = rows[order], found[order]
                new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(found, prepend=0) != 0))
                counts = np.diff(new, append=len(rows))
                filled = np.flatnonzero(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids[rows[new]], ids[first + filled]])),
                    pa.array(np.concatenate([found[new], np.zeros(len(filled), np.int64)])),
                    pa.array(np.concatenate([counts, lengths[filled]]))], ["id", "term", "count"])
    counted = texts.where("id is not null").mapInArrow(count, "id long, term long, count long")
    return counted.groupBy("id", "term").agg(F.sum("count").alias("count"))


class Grid:
    """Impacts of terms (rows) in documents (columns), as a quadtree with maxima.

    ``levels[0]`` holds the single cells and the last level the whole grid.  A
    cell knows its quarters by a bitmap and the place of the first of them.
    Index -1 of every level is an empty cell.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = _interleave(rows) << 1 | _interleave(columns)
        order = np.argsort(codes)
        codes, top = codes[order], impacts[order]
        self.levels = [(None, None, np.append(top, 0))]
        for _ in range(self.depth):
            first = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            quarters = np.bitwise_or.reduceat(1 << (codes & 3), first)
            top = np.maximum.reduceat(top, first)
            codes = codes[first] >> 2
            self.levels.append((np.append(quarters, 0), np.append(first, 0), np.append(top, 0)))

    def best(self, rows: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k columns with the largest sums of impacts times counts above 0, and these sums."""
        found, sums, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        cells = np.zeros((1, len(rows)), np.int64)
        bounds = self.levels[self.depth][2][cells] @ counts
        waiting, number = [(-int(bounds[0]), 0, self.depth, np.zeros(1, np.int64), cells, bounds)], 0
        while waiting and -waiting[0][0] >= least:
            _, _, level, ranges, cells, bounds = heapq.heappop(waiting)
            order = np.argsort(-bounds, kind="stable")
            order = order[bounds[order] >= least]
            for part in (order[:TOGETHER], order[TOGETHER:]):
                if not len(part):
                    continue
                number += 1
                if part[0] != order[0]:
                    heapq.heappush(waiting, (-int(bounds[part[0]]), number, level, ranges[part], cells[part], bounds[part]))
                    continue
                halves, cells_below, sums_below = self._halve(level, rows, counts, ranges[part], cells[part])
                good = sums_below >= least
                halves, cells_below, sums_below = halves[good], cells_below[good], sums_below[good]
                if level > 1:
                    if len(halves):
                        heapq.heappush(waiting, (-int(sums_below.max()), number, level - 1, halves, cells_below, sums_below))
                    continue
                found, sums = np.append(found, halves), np.append(sums, sums_below)
                order_found = np.lexsort([found, -sums])[:k]
                found, sums = found[order_found], sums[order_found]
                if len(found) == k:
                    least = max(1, int(sums[-1]))
        return found, sums

    def _halve(self, level: int, rows: np.ndarray, counts: np.ndarray, ranges: np.ndarray, cells: np.ndarray):
        """Both halves of some ranges of columns, the cells of all rows there and the bounds."""
        quarters, first, _ = self.levels[level]
        bitmap, start = quarters[cells], first[cells]
        below = []
        for half in (0, 1):
            quarter = (rows >> (level - 1) & 1) * 2 + half
            place = start + ONES[bitmap & ((1 << quarter) - 1)]
            below.append(np.where(bitmap >> quarter & 1, place, -1))
        below = np.concatenate(below)
        return np.concatenate([ranges * 2, ranges * 2 + 1]), below, self.levels[level - 1][2][below] @ counts


#: How many bits are set in each bitmap.
ONES = np.array([bin(i).count("1") for i in range(16)])


def _interleave(values: np.ndarray) -> np.ndarray:
    """Put a 0 bit before every bit of numbers below 2**31."""
    spread = values.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread = (spread | spread << shift) & mask
    return spread


def _searcher(documents: int, words: int, k: int):
    def grid(block: pa.Table):
        """The block's grid, its terms in ascending order with their rows, and its document ids."""
        doc, term, count, weight = (block[name].to_numpy() for name in ("doc_id", "term", "count", "weight"))
        ids, columns = np.unique(doc, return_inverse=True)
        # Term 0 carries the length of the document.
        lengths = np.zeros(len(ids), np.int64)
        lengths[columns[term == 0]] = count[term == 0]
        real = term != 0
        term, count, weight, columns = term[real], count[real], weight[real], columns[real]
        if not len(term):
            return None
        own, first, places = np.unique(term, return_index=True, return_inverse=True)
        row_of = np.empty(len(own), np.int64)
        row_of[np.argsort(-weight[first], kind="stable")] = np.arange(len(own))
        measure = 75 + 25 * lengths[columns] * documents // words
        impacts = weight * (1_000_000_000 * count // (1000 * count + 12 * measure))
        return Grid(row_of[places], columns, impacts), own, row_of, ids

    def search(pairs):
        block = made = None
        for held, asked in pairs:
            if held is not block:
                block, made = held, grid(held)
            out = []
            for item, wanted, counts in zip(*(asked[c].to_pylist() for c in ("item_id", "terms", "counts")), strict=True):
                if made is None:
                    break
                impacts, own, row_of, ids = made
                wanted, counts = np.array(wanted), np.array(counts)
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                here = own[at] == wanted
                if here.any():
                    found, sums = impacts.best(row_of[at[here]], counts[here], k)
                    out += zip([item] * len(found), ids[found].tolist(), sums.tolist(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)],
                                             ["item_id", "doc_id", "score"])
    return search


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 20, block_documents: int = 8_192,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents with the highest scores above 0 for each item.

    A rare term weighs more than a common one, a repeated one counts less and
    less, and long documents need more of it.  All sums are whole numbers.
    """
    spark = documents.sparkSession
    asked = cut_lineage(term_counts(items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")))
                        .where("term != 0").withColumnRenamed("id", "item_id"))
    vocabulary = asked.select("term").distinct()
    size = vocabulary.count()
    if not size:
        return spark.createDataFrame([], RESULT)
    few = size <= SENT_TERMS
    known = spark.sparkContext.broadcast(np.sort(vocabulary.toPandas()["term"].to_numpy())) if few else None
    counted = term_counts(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), known)
    if not few:
        counted = counted.join(vocabulary.unionByName(spark.createDataFrame([(0,)], "term long")), "term", "left_semi")
    counted = cut_lineage(counted.withColumnRenamed("id", "doc_id"))
    total = counted.where("term = 0").agg(F.count(F.lit(1)), F.sum("count")).first()
    if not total[0]:
        return spark.createDataFrame([], RESULT)
    weight = F.floor(1000 * F.log((2.0 * total[0] + 2) / (2 * F.col("n") + 1))).alias("weight")
    weights = counted.groupBy("term").agg(F.count(F.lit(1)).alias("n")).select("term", weight)

    blocks = -(-total[0] // block_documents)
    grid = counted.join(F.broadcast(weights) if few else weights, "term")
    grid = grid.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    queries = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("count").alias("counts"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = meet(grid, queries, "block", _searcher(total[0], total[1], k), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
