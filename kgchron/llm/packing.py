"""Packing by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two,
at most ``max_length``: as many pieces of the largest length as fit, then the
binary digits of the rest from large to small.  A piece is a sequence of its
own, so no sequence crosses documents and none needs padding; training takes
batches from one bucket of equal lengths at a time.

One pass over the documents, without a shuffle.  Defined results: a null text
counts as empty and gives the closing token alone; repeated rows are packed
once each; sequence ids are unique, not consecutive.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Longer runs of white space go to the slower encoder: the fast one fails on about a million characters.
LONG_BLANK = 100_000

_vocabularies: dict[str, Vocabulary] = {}


class Vocabulary:
    """Token ids as the tokenizer file defines them, by a faster encoder wherever it gives the same ids."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._file = os.path.join(folder, TOKENIZER_FILE)
        with open(self._file, encoding="utf-8") as file:
            self._added = [token["content"] for token in json.load(file)["added_tokens"]]
        self._whole: Tokenizer | None = None

    def ids(self, text: str) -> list[int]:
        if not (any(token in text for token in self._added) or _has_long_blank(text)):
            return self._fast.encode_ordinary(text)
        if self._whole is None:
            self._whole = Tokenizer.from_file(self._file)
        return self._whole.encode(text, add_special_tokens=False).ids


def _has_long_blank(text: str) -> bool:
    return len(text) > LONG_BLANK and any(m.end() - m.start() > LONG_BLANK for m in re.finditer(r"\s+", text))


def vocabulary(folder: str) -> Vocabulary:
    """The byte-level BPE vocabulary of a folder, loaded once in each Python worker."""
    if folder not in _vocabularies:
        _vocabularies[folder] = Vocabulary(folder)
    return _vocabularies[folder]


def piece_lengths(n: int, max_length: int) -> list[int]:
    """Powers of two that add up to ``n``, largest first, none above ``max_length``."""
    whole, rest = divmod(n, max_length)
    return [max_length] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, max_length: int = 1024, end_token: int = 0, id_col: str = "doc_id",
         text_col: str = "text", tokenizer_dir: str | None = None, with_tokens: bool = True) -> DataFrame:
    """One row per piece: document, place in it, bucket (log2 of the length), sequence and token ids.

    ``max_length`` is a power of two.  ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR of the Python worker.  Without
    ``with_tokens`` the rows carry only a CRC-32 of the ids.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows, starts, lengths, crcs, totals, pieces = [], [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    ids = np.array([*own.ids(text.as_py() or ""), end_token], "<u4")
                    at = 0
                    for length in piece_lengths(len(ids), max_length):
                        piece = ids[at:at + length]
                        rows.append(row)
                        starts.append(at)
                        lengths.append(length)
                        crcs.append(zlib.crc32(piece))
                        totals.append(len(ids))
                        if with_tokens:
                            pieces.append(piece.astype(np.int32))
                        at += length
                columns = [part.column(0).take(pa.array(rows, pa.int64())),
                           *(pa.array(x, pa.int64()) for x in (starts, lengths, crcs, totals))]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_tokens:
                    columns.append(pa.array(pieces, pa.list_(pa.int32())))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens array<int>" * with_tokens
    pieces = documents.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long"))
            .withColumn("bucket", F.log2("length").cast("int")))


def write_sequences(documents: DataFrame, path: str, **options) -> None:
    """Write the packed sequences as Parquet, one folder per bucket of equal lengths."""
    pack(documents, **options).write.partitionBy("bucket").parquet(path)
