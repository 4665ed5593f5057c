"""Words of many texts at once, as NumPy arrays: spans, 64-bit hashes and window hashes.

A batch's texts lie end to end in one byte buffer, so every step works on whole
arrays and no Python loop runs per word.  Words are runs of bytes outside ASCII
white space (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Odd multipliers of the polynomial hashes, arithmetic modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """Words of a batch in text order: byte spans into `data`, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column laid end to end, and where each text begins (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if len(column) == 0:
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of every text; `lower` turns A-Z into a-z first."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = _IS_WORD[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    bounds = offsets[:-1][offsets[:-1] < len(data)]
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[bounds[bounds > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(base, 1 << max(10, int(n - 1).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hash_words(words: Words) -> np.ndarray:
    """One 64-bit hash per word, depending on its bytes alone."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    total = int(lengths.sum())
    begin = np.cumsum(lengths) - lengths
    within = np.arange(total) - np.repeat(begin, lengths)
    values = words.data[_IS_WORD[words.data]].astype(np.uint64) + np.uint64(1)
    values *= powers(_BYTE_BASE, int(lengths.max()))[within]
    return mix(np.add.reduceat(values, begin))


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words; entry i starts at word i.

    Runs that cross from one text into the next are included; callers leave them out.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_WORD_BASE, len(hashes)), out=sums[1:])
    inverse = powers(pow(_WORD_BASE, -1, _MASK + 1), n)
    return mix((sums[length:] - sums[:n]) * inverse)


def slices(table: pa.Table, text: str = "text", max_bytes: int = 1 << 20):
    """Runs of whole rows with about `max_bytes` of text each, so work arrays stay small."""
    table = table.combine_chunks()
    _, offsets = utf8(table.column(text))
    begin = 0
    while begin < table.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1
        end = min(max(end, begin + 1), table.num_rows)
        yield table.slice(begin, end - begin)
        begin = end


class Lookup:
    """Finds 64-bit hashes among sorted, distinct keys; a bit table turns most misses away early."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        bits = min(24, max(10, int(len(keys)).bit_length() + 3))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[(keys >> self.shift).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash in the keys as given, -1 where it is absent."""
        found = np.full(len(hashes), -1, np.int64)
        if len(self.keys):
            maybe = np.flatnonzero(self.seen[(hashes >> self.shift).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
            hit = self.keys[at] == hashes[maybe]
            found[maybe[hit]] = self.order[at[hit]]
        return found
