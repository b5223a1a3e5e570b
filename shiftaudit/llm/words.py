"""Hashes of words and word sequences, computed on whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All functions work on the UTF-8 bytes of a batch
with numpy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer document is still handled whole.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE = scramble(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            inverse = np.uint64(pow(int(self.base), -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)]), dtype=np.uint64)
                                  for b in (self.base, inverse))
        return self.up[:n], self.down[:n]


_byte_powers, _gram_powers = _Powers(_BASE), _Powers(_GRAM_BASE)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the n + 1 offsets of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``size`` bytes; a longer document is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and per document the index of its first word (n + 1 values).

    ``offsets`` are relative to ``data``; words never run across two documents.
    """
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = solid.copy()
    start[1:] &= ~solid[:-1] | edge[1:-1]
    end = solid
    end[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each range of documents: its first row, the hash of every word, the index of each document's first word.

    ``lower`` folds A-Z to a-z and leaves all other characters alone.
    """
    data, offsets = text_buffers(column)
    codes = _LOWER_BYTE if lower else _BYTE
    for first, last in chunks(offsets):
        part, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, ends, heads = word_bounds(part, own) if len(part) else (own[:0], own[:0], np.zeros(last - first + 1, np.int64))
        up, down = _byte_powers.upto(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:-1], out=total[1:])
        yield first, scramble((total[ends] - total[starts]) * down[starts]), heads


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position; runs may cross documents."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    up, down = _gram_powers.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return scramble((total[length:] - total[:-length]) * down[:len(words) - length + 1] + np.uint64(length))


def hash_spans(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of the ``lengths[i]`` words from ``starts[i]`` on."""
    up, down = _gram_powers.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return scramble((total[starts + lengths] - total[starts]) * down[starts] + lengths.astype(np.uint64))
