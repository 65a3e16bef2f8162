"""Words and word hashes of a text column, computed for whole Arrow batches at once.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Positions are byte offsets in UTF-8; all
separators are single ASCII bytes, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 22
#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 512

IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SEED = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Block(NamedTuple):
    """Some consecutive texts of a column: rows first..stop-1, their bytes, and where each begins."""

    first: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order; the words of text ``i`` are ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``block_bytes``; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        low, high = offsets[first], offsets[stop]
        yield Block(first, stop, data[low:high], offsets[first : stop + 1] - low)
        first = stop


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


def _hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    h = scramble(lengths.astype(np.uint64) * _SEED ^ (eight[starts] & _LOW_BYTES[np.minimum(lengths, 8)]))
    rest, done = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD)), 8
    while rest.size:
        left = lengths[rest] - done
        h[rest] = scramble(h[rest] * _SEED ^ (eight[starts[rest] + done] & _LOW_BYTES[np.minimum(left, 8)]))
        rest, done = rest[left > 8], done + 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        h[i] = int.from_bytes(blake2b(data[starts[i] : starts[i] + lengths[i]].tobytes(), digest_size=8).digest(), "little")
    return h


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of a block's texts."""
    inside = ~IS_SEPARATOR[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(starts, stops, np.searchsorted(starts, offsets), _hash_spans(data, starts, stops - starts))


def rolling_hash(values: np.ndarray, width: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values; equal runs have equal hashes wherever they stand."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power = lambda n: np.uint64(pow(seed, n, 1 << 64))
    total, run, size, done = np.zeros(count, np.uint64), values, 1, 0
    while size <= width:
        if width & size:
            total = total * power(size) + run[done : done + count]
            done += size
        run = run[:-size] * power(size) + run[size:] if 2 * size <= width else run
        size *= 2
    return scramble(total + np.uint64(width))


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over ready UTF-8 bytes."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
