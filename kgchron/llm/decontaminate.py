"""Benchmark decontamination: find test questions and answers inside documents.

Every benchmark item is lower-cased and cut into windows of ``window``
consecutive words (an item with fewer words is one window).  All windows go
into one Aho-Corasick automaton, and each document is scanned once; matches
are mapped back to the words and characters of the original text.

The windows are counted first.  Up to ``windows_per_automaton`` of them are
broadcast as one automaton; a larger benchmark is dealt into several automata
by a hash of the window, and the documents pass through one after another.

Defined results: a null or empty text has no words and no hits; an item
without words is never found; an item with a null id still marks words but is
not named; repeated rows give repeated results; an empty benchmark hits nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgchron.llm.text import MARKS
from kgchron.session import cut_lineage

_SPACED = bytes(32 if i in MARKS else i + 32 if 65 <= i <= 90 else i for i in range(256))

FOUND = T.ArrayType(T.StructType([
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType()))]))

_automata: dict[str, ahocorasick.Automaton] = {}


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()


def item_windows(benchmark: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window: ``phrase`` (its words, spaced), ``length`` in words, ``items``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = _words(text)
                n = min(window, len(words))
                rows += {(b" ".join(words[i:i + n]), n, item) for i in range(len(words) - n + 1) if n}
            cols = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols[0], pa.binary()), pa.array(cols[1], pa.int32()), pa.array(cols[2], pa.string())],
                ["phrase", "length", "item"])

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return (items.mapInArrow(cut, "phrase binary, length int, item string")
            .groupBy("phrase", "length").agg(F.collect_set("item").alias("items")))


def _automaton(name: str, shared: Broadcast) -> ahocorasick.Automaton:
    """The automaton of a broadcast list of windows, built once in each Python worker."""
    if name not in _automata:
        built = ahocorasick.Automaton()
        for phrase, length, items in shared.value:
            built.add_word(f" {phrase.decode('latin-1')} ", (length, items))
        if len(built):
            built.make_automaton()
        _automata.clear()
        _automata[name] = built
    return _automata[name]


def _find(automaton: ahocorasick.Automaton, text: str, words: list[bytes]) -> list[dict]:
    """All windows in one text, each with its words and its place in the original characters."""
    line = b" " + b" ".join(words) + b" "
    matches = list(automaton.iter(line.decode("latin-1"))) if words and len(automaton) else []
    if not matches:
        return []
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ~np.isin(raw, np.frombuffer(MARKS, np.uint8)), [False]])
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    starts, ends = (chars[np.flatnonzero(x)] for x in (inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]))
    found = []
    for end, (length, items) in matches:
        last = int(np.searchsorted(gaps, end)) - 1
        found.append({"first_word": last - length + 1, "last_word": last,
                      "start": int(starts[last - length + 1]), "end": int(ends[last]), "items": items})
    return found


def find_items(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
               windows_per_automaton: int = 50_000) -> DataFrame:
    """``documents`` with ``n_words`` and ``found``: each occurrence of a benchmark window.

    An occurrence has its first and last word, its character range in the
    original text, and the items that hold the window.  Columns of
    ``documents`` with these two names are replaced.
    """
    spark = documents.sparkSession
    windows = cut_lineage(item_windows(benchmark, window))
    shards = max(1, -(-windows.count() // windows_per_automaton))
    kept = [f for f in documents.schema.fields if f.name not in ("n_words", "found")]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("found", FOUND)])
    out = documents.select(*(F.col(f"`{f.name}`") for f in kept),
                           F.lit(0).cast("long").alias("n_words"), F.array().cast(FOUND).alias("found"))
    for shard in range(shards):
        own = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(shards)) == shard)
        shared = spark.sparkContext.broadcast([(bytes(r.phrase), r.length, r["items"]) for r in own.collect()])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, name=uuid.uuid4().hex) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(name, shared)
            for batch in batches:
                counts, found = [], []
                before = batch.column("found").to_pylist() if shards > 1 else [[]] * len(batch)
                for text, had in zip(batch.column(text_col), before, strict=True):
                    text = text.as_py()
                    words = _words(text)
                    counts.append(len(words))
                    found.append(had + _find(automaton, text, words))
                arrays = [batch.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(counts, pa.int64()), pa.array(found, batch.schema.field("found").type)],
                    batch.schema.names)

        out = out.mapInArrow(scan, schema)
        if shard + 1 < shards:
            out = cut_lineage(out)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns."""
    marked = find_items(documents, benchmark, window, text_col)
    return marked.where(F.size("found") == 0).select(*(F.col(f"`{c}`") for c in documents.columns))


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per document: words, words inside any occurrence, and the items found (as a count and a digest)."""
    marked = find_items(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), benchmark, window)
    ranges = F.transform("found", lambda x: F.struct(x.first_word.alias("a"), x.last_word.alias("b")))
    # Sorted by first word, each range adds the words after the last one counted.
    total = F.aggregate(
        F.array_sort(F.array_distinct(ranges)),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("to")),
        lambda acc, x: F.struct((acc.n + F.greatest(F.lit(0), x.b - F.greatest(x.a - 1, acc.to))).alias("n"),
                                F.greatest(acc.to, x.b).alias("to")),
        lambda acc: acc.n)
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda x: x["items"]))))
    return (marked.select("doc_id", "n_words", total.alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
