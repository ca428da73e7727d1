"""Vectorised word splitting and hashing over the bytes of Arrow string columns.

A word is a run of bytes other than white space (space and tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
_powers: dict[int, np.ndarray] = {}


class Chunk(NamedTuple):
    """Some consecutive texts: rows ``first`` to ``first + len(offsets) - 2`` of a batch."""

    first: int
    data: np.ndarray      # uint8, the texts one after another
    offsets: np.ndarray   # int64, where each text starts, and the end


class Words(NamedTuple):
    starts: np.ndarray    # byte position of each word
    ends: np.ndarray
    hashes: np.ndarray    # uint64, equal for equal words
    bounds: np.ndarray    # index of the first word of each text, and the number of words


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole texts of about ``chunk_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield Chunk(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole range (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def split_words(chunk: Chunk, fold: np.ndarray | None = None) -> Words:
    """Find and hash all words of a chunk; ``fold`` maps bytes first, such as ``LOWER_ASCII``."""
    data, offsets = chunk.data, chunk.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = _IS_WORD[data]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[text_starts] = False
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[text_starts[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(((data if fold is None else fold[data]).astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, n)[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))
