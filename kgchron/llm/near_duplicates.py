"""Near-duplicate documents by a grouped prefix join on word n-gram sets.

Two documents link when the Jaccard similarity of their n-gram sets is at least
``percent`` per cent.  The result is exact up to 64-bit hash collisions.

* **Prefixes.**  Similar sets differ in at most ``d`` n-grams, a bound that
  follows from their sizes.  Each set is dealt by hash into a few more than
  ``d + 1`` parts, and each part's content is one token; similar sets then
  disagree in at most ``d`` tokens, so they share one among their first
  ``d + 1`` tokens in any common order.  Fuller parts come first, as they are
  rarer: an n-gram that a third of all documents hold makes no long list.
* **Groups.**  Sets with equal prefixes and size form one group, and groups are
  compared instead of documents.  Groups that share a prefix token are chained
  to the smallest of them, first within each partition, then overall.
* **Signatures.**  A set's signature has one bit or two for each of its n-grams:
  whether an even or odd number of them falls on the bit.  Signatures never
  differ in more bits than the sets do in n-grams, so chained groups that merely
  share a passage are told apart by them, before any whole set is shuffled.
* **Members.**  What is still together is expanded, and its sets verified.
* **Blocks.**  Both comparisons run in blocks of bounded size.  Within a block a
  set is compared only with those not yet reached, so a large group of copies
  costs one comparison each rather than one for every pair.  The links found
  connect the same documents as all links do.

Defined results: documents with fewer words than ``n`` have their whole word
sequence as the only n-gram; documents without words or text link with nothing;
equal documents always link; rows with a null id belong to their component but
never name it while another row can.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgchron.llm.components import components
from kgchron.llm.text import BLANKS, Words, as_long, chunks, mix, window_hashes, word_table
from kgchron.session import cut_lineage

#: Sets are compared within classes of sizes; these are the classes' largest sizes.
CLASS_LIMITS = np.unique((1.5 ** np.arange(60)).astype(np.int64))

#: N-grams of all sets of a block together, and bytes of all its signatures.
BLOCK_GRAMS = 1_000_000
BLOCK_BYTES = 500_000

#: Up to so many documents in question are sent to the texts; more are joined by a shuffle.
SENT_ROWS = 250_000


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    table = word_table(BLANKS, lower=True)
    for _, _, data, offsets in chunks(texts):
        words = Words(data, offsets, table)
        grams = window_hashes(words.hashes, n)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            else:
                yield window_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a) if b > a else grams[:0]


def set_key(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))])).view(np.int64)[0])


def prefix(grams: np.ndarray, percent: int) -> np.ndarray:
    """The prefix tokens of a set, for every size class from its own to that of its largest partner."""
    size = len(grams)
    own, partner = np.searchsorted(CLASS_LIMITS, [size, size * 100 // percent])
    tokens = []
    for number in range(int(own), int(partner) + 1) if size else ():
        # |A ^ B| <= (1 - t) / (1 + t) * (|A| + |B|)
        differ = int((100 - percent) * 2 * CLASS_LIMITS[number] // (100 + percent))
        parts = differ + 2 + differ // 8
        edges = np.searchsorted(grams >> np.uint64(32), -(-(np.arange(parts + 1) << 32) // parts).astype(np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D))))
        content = mix(sums[edges[1:]] - sums[edges[:-1]] + np.uint64(number << 32) + np.arange(parts, dtype=np.uint64))
        tokens.append(content[np.lexsort([content, edges[:-1] - edges[1:]])[:differ + 1]])
    return np.concatenate(tokens) if tokens else grams


def signature(grams: np.ndarray) -> bytes:
    """The parities of how many n-grams fall on each bit; a power of two of bits, 64 at least."""
    bits = 1 << max(6, (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _forest(keys: np.ndarray, sizes: np.ndarray, percent: int,
            near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs do for which ``near(one, others)`` holds."""
    open_, links = np.ones(len(keys), bool), []
    for root in np.argsort(-sizes, kind="stable"):
        if not open_[root]:
            continue
        open_[root], waiting = False, [root]
        while waiting:
            at = waiting.pop()
            rest = np.flatnonzero(open_ & (sizes * 100 >= sizes[at] * percent) & (sizes[at] * 100 >= sizes * percent))
            if not len(rest):
                continue
            found = rest[near(at, rest)]
            open_[found] = False
            waiting += found.tolist()
            links += [(int(keys[at]), int(keys[other])) for other in found]
    return links


def link_forest(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of at least ``percent`` per cent do."""
    sizes = np.array([len(s) for s in sets])
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(grams.max() + 1, np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes)])

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        own = grams[starts[at]:starts[at + 1]]
        marked[own] = 1
        begins = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        index = np.repeat(starts[rest] - begins, sizes[rest])
        both = np.add.reduceat(marked[grams[index + np.arange(len(index))]], begins)
        marked[own] = 0
        return 100 * both >= percent * (sizes[at] + sizes[rest] - both)

    return _forest(keys, sizes, percent, near)


def possible_links(keys: np.ndarray, sizes: np.ndarray, signatures: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect at least the sets that :func:`link_forest` would, told by their signatures."""
    width = min(map(len, signatures)) // 8
    rows = []
    for packed in signatures:
        words = np.frombuffer(packed, np.uint64)
        while len(words) > width:
            words = words[:len(words) // 2] ^ words[len(words) // 2:]
        rows.append(words)
    table = np.array(rows)

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(table[rest] ^ table[at]).sum(axis=1, dtype=np.int64)
        return differ * (100 + percent) <= (100 - percent) * (sizes[at] + sizes[rest])

    return _forest(keys, sizes, percent, near)


def _sketches(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, size, key, group, signature, tokens`` of each document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, groups, signatures, tokens = [], [], [], [], []
            for grams in gram_sets(batch.column("text"), n):
                first = as_long(prefix(grams, percent))
                sizes.append(len(grams))
                keys.append(set_key(grams))
                groups.append(set_key(np.append(first.view(np.uint64), np.uint64(len(grams)))))
                signatures.append(signature(grams))
                tokens.append(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(x, pa.int64()) for x in (sizes, keys, groups)),
                 pa.array(signatures, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "size", "key", "group", "signature", "tokens"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        sketch, f"doc_id {id_type}, text_hash long, size long, key long, group long, signature binary, tokens array<long>")


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the groups of each token within a partition; the first of them stands for the rest outside.

    Rows with a token are (token, first group); rows without are links.
    """
    names = ["token", "a", "b"]
    for batch in batches:
        lists = batch.column("tokens")
        tokens = lists.flatten().to_numpy(zero_copy_only=False)
        groups = np.repeat(batch.column("group").to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False))
        order = np.lexsort([groups, tokens])
        tokens, groups = tokens[order], groups[order]
        new = np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)]
        first = groups[new]
        yield pa.RecordBatch.from_arrays([pa.array(tokens[new]), pa.array(first), pa.array(first)], names)
        # Most tokens stand alone; only the others have a group to be chained to the first one.
        again = np.flatnonzero(~new)
        pairs = np.unique(np.column_stack([first[(np.cumsum(new) - 1)[again]], groups[again]]), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(pairs[:, 0].copy()),
                                          pa.array(pairs[:, 1].copy())], names)


def _blocks(sets: DataFrame, percent: int, weight: Column, limit: int, whole: int) -> DataFrame:
    """``sets`` with ``band, blocks, block``: where each set meets the others of its cluster.

    Clusters heavier than ``whole`` fall into overlapping bands of sizes; sets in
    no common band are too unequal to link.  Blocks weigh about ``limit``.
    """
    # A little wider than the allowed ratio, so that rounding cannot part two sets at its edge.
    band = F.floor(F.log("size") / (math.log(100 / percent) + 1e-9)).cast("long")
    clusters = (sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets"), F.sum(weight).alias("weight"))
                .where("sets > 1").select("cluster", (F.col("weight") > whole).alias("large")))
    placed = sets.join(clusters, "cluster").withColumn(
        "band", F.explode(F.when(F.col("large"), F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))))
    bands = (placed.groupBy("cluster", "band").agg(F.count(F.lit(1)).alias("sets"), F.sum(weight).alias("weight"))
             .where("sets > 1").select("cluster", "band", F.ceil(F.col("weight") / limit).alias("blocks")))
    return placed.drop("large").join(bands, ["cluster", "band"]).withColumn("block", F.pmod("key", "blocks"))


def _meet(placed: DataFrame, link: Callable[[pd.DataFrame], list[tuple[int, int]]]) -> DataFrame:
    """The links ``(a, b)`` that ``link`` finds where every two blocks of a band meet in one task."""
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("block")))
    meeting = (placed.withColumn("other", F.explode(others))
               .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
               .drop("blocks", "block", "other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(link(group.drop_duplicates("key")), columns=["a", "b"], dtype="int64")

    return meeting.groupBy("cluster", "band", "i", "j").applyInPandas(compare, "a long, b long")


def duplicate_components(documents: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, text_hash, component`` of each document.

    ``component_id`` is the smallest id that links reach from the document;
    ``component`` tells components apart even where all ids are null.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                             F.xxhash64(F.col(text_col)).alias("text_hash"))
    sketches = cut_lineage(_sketches(texts, n, percent))

    chained = sketches.select("group", "tokens").mapInArrow(_chain, "token long, a long, b long")
    overall = (chained.where("token is not null").select("token", "a")
               .withColumn("b", F.min("a").over(Window.partitionBy("token"))).where("a != b"))
    shared = components(chained.where("token is null").select("a", "b").unionAll(overall.select("a", "b")))

    # One document stands for all with the same set.
    sets = sketches.where("size > 0").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("doc"), F.first("size").alias("size"), F.first("group").alias("group"),
        F.first("signature").alias("signature"))
    sets = cut_lineage(sets.join(shared.withColumnRenamed("node", "group"), "group", "left").select(
        "key", "doc", "size", "signature", F.coalesce("component", "group").alias("cluster")))

    # Comparing short signatures takes time as well, hence the constant.
    signed = _blocks(sets.drop("doc"), percent, F.length("signature") + 64, BLOCK_BYTES, whole=0)
    possible = components(_meet(
        signed.select("cluster", "band", "blocks", "block", "key", "size", "signature"),
        lambda g: possible_links(g["key"].to_numpy(), g["size"].to_numpy(), list(g["signature"]), percent)))
    near = sets.select("key", "doc", "size").join(possible.select(F.col("node").alias("key"), F.col("component").alias("cluster")), "key")
    unsure = cut_lineage(_blocks(near, percent, F.col("size"), BLOCK_GRAMS, whole=BLOCK_GRAMS).groupBy("key", "cluster", "doc")
                         .agg(F.collect_list(F.struct("band", "blocks", "block")).alias("places"))
                         .select("key", "cluster", "places", "doc.doc_id", "doc.text_hash"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [as_long(g) for g in gram_sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "cluster", "places")), pa.array(found, pa.list_(pa.int64()))],
                ["key", "cluster", "places", "grams"])

    sent = F.broadcast(unsure) if unsure.count() <= SENT_ROWS else unsure
    same = F.col("t.doc_id").eqNullSafe(F.col("u.doc_id")) & (F.col("t.text_hash") == F.col("u.text_hash"))
    members = (texts.alias("t").join(sent.alias("u"), same).select("key", "cluster", "places", "text")
               .mapInArrow(expand, "key long, cluster long, places array<struct<band:long,blocks:long,block:long>>, "
                                   "grams array<long>"))
    links = _meet(members.select("key", "cluster", "grams", F.inline("places")),
                  lambda g: link_forest(g["key"].to_numpy(), [x.view(np.uint64) for x in g["grams"]], percent))
    linked = components(links).withColumnRenamed("node", "key")
    placed = sketches.select("doc_id", "size", "key", "text_hash").join(linked, "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    names = placed.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash", "component")


def drop_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each component, the one with the smallest id.

    Documents without words link with nothing, so all of them stay.
    """
    found = duplicate_components(documents, n, percent).withColumn("wordless", F.col("n_shingles") == 0)
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    chosen = (found.where("not wordless").groupBy("component").agg(F.min(row).alias("row"))
              .select("row.doc_id", "row.text_hash", F.lit(False).alias("wordless"))
              .unionAll(found.where("wordless").select("doc_id", "text_hash", "wordless").distinct()))
    # One key for the join and the numbering, so that the documents are shuffled once.
    named = (F.col("doc_id").isNull(), F.col("doc_id"))
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
                            F.xxhash64(*named, F.xxhash64("text")).alias("same"))
    chosen = chosen.select(F.xxhash64(*named, F.col("text_hash")).alias("same"), "wordless")
    again = F.row_number().over(Window.partitionBy("same").orderBy(F.lit(0)))
    return rows.join(chosen, "same").withColumn("nth", again).where("nth = 1 or wordless").select("row.*")
