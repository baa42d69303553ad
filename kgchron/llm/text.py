"""Vectorised word and byte helpers over Arrow batches of texts.

All functions work on the UTF-8 bytes of many texts at once.  Word and window
identities are 64-bit polynomial hashes: equal content always gives equal
hashes, and different content collides with probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Bytes of texts worked on together, few enough for the processor's cache; one longer text is worked on alone.
CHUNK_BYTES = 1 << 18

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n (kept for the worker's life)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 64 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits (an invertible finaliser)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def as_long(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into runs of rows of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, n + 1 offsets into them);
    null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_table(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to a word, and its code (upper case folded to lower)."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    codes = BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    return inside, codes


#: Words are runs of bytes other than white space.
BLANKS = bytes([32, *range(9, 14)])
#: Words are runs of ASCII digits, ASCII letters and non-ASCII characters.
MARKS = bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])


class Words:
    """The words of a run of texts: byte ranges, hashes, and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: tuple[np.ndarray, np.ndarray]):
        inside_byte, codes = table
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = inside_byte[data]
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (breaks | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (breaks | ~inside[1:]))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(BASE, len(data)), out=sums[1:])
        self._sums = sums
        self.hashes = self.range_hashes(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, offsets)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * powers(INVERSE, len(self._sums))[starts])


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` units from each position on (by doubling); the last positions have none.

    A window of 2n units is hashed from the hashes of its two halves.
    """
    n = len(units) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    done, part, size, have = 0, units, 1, None
    while True:
        if length & size:
            piece = part[done:done + n]
            have = piece if have is None else mix(have * np.uint64(BASE) + piece)
            done += size
        size *= 2
        if size > length:
            return have
        part = mix(part[:-(size // 2)] * np.uint64(INVERSE) + part[size // 2:])
