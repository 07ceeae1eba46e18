"""Counting and hashing words straight on the UTF-8 bytes of Arrow text columns.

Whole batches go through a few numpy passes, so the cost per word does not
depend on Python objects. Words are runs of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

BLOCK_BYTES = 1 << 18
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; a null
    text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def _word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    row_start = np.zeros(len(data) + 1, dtype=bool)
    row_start[offsets] = True
    starts, ends = inside.copy(), inside
    starts[1:] &= ~inside[:-1] | row_start[1:-1]
    last = np.ones(len(data), dtype=bool)
    last[:-1] = ~inside[1:] | row_start[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends & last) + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def row_blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``block_bytes``, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def count_words(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = text_buffers(texts)
    counts = np.zeros(len(offsets) - 1, np.int64)
    for first, last in row_blocks(offsets):
        at = offsets[first:last + 1] - offsets[first]
        starts, _ = _word_edges(data[offsets[first]:offsets[last]], at)
        counts[first:last] = np.diff(np.searchsorted(starts, at))
    return counts


def count_letters(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and bytes of each text; a byte outside ASCII counts as a letter."""
    data, offsets = text_buffers(texts)
    counts = np.zeros(len(offsets) - 1, np.int64)
    for first, last in row_blocks(offsets):
        part = data[offsets[first]:offsets[last]]
        letters = np.zeros(len(part) + 1, np.int32)
        np.cumsum((part >= 128) | ((part | 32) - 97 < 26), out=letters[1:])
        counts[first:last] = np.diff(letters[offsets[first:last + 1] - offsets[first]])
    return counts, np.diff(offsets)


def shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its ``size``-word
    shingles, A-Z lower-cased. A text with fewer words gives one hash of its
    whole word sequence; a text without words gives none."""
    data, offsets = text_buffers(texts)
    for first, last in row_blocks(offsets):
        lo, hi = offsets[first], offsets[last]
        part, at = data[lo:hi], offsets[first:last + 1] - lo
        bits = max(len(part), BLOCK_BYTES).bit_length()
        up, down = _powers(_BASE, bits), _powers(_BASE_INVERSE, bits)
        if not len(part):
            yield from (np.zeros(0, np.uint64) for _ in range(last - first))
            continue
        starts, ends = _word_edges(part, at)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[part]] * up[:len(part)], out=total[1:])
        words = mix((total[ends] - total[starts]) * down[starts])
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            joined += words[i:i + len(joined)] * _PLACE[i]
        joined = mix(joined)
        row_words = np.searchsorted(starts, at)
        for a, b in zip(row_words[:-1], row_words[1:]):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                whole = (words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
