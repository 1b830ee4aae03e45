"""Words and word shingles of whole Arrow text columns, as 64-bit hashes in numpy arrays.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8 that occur in no other character,
so all work is done on the column's bytes, many texts at a time and without Python strings.
Null texts count as empty. Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 4 << 20

_RNG = np.random.default_rng(20_240_611)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """The words of several texts. ``first[i]:first[i + 1]`` are the words of text i;
    ``start`` and ``end`` are byte positions in ``data``, where text i begins at ``at[i]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    at: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins, with the end of the last one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def row_slices(at: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts with at most ``most`` bytes together; a longer text is a run of its own."""
    low, rows = 0, len(at) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, side="right")) - 1)
        yield low, high
        low = high


def _powers(longest: int) -> np.ndarray:
    out = np.full(longest, 0x9E3779B97F4A7C15, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray,
              codes: np.ndarray | None = None) -> np.ndarray:
    """A hash of the values in each run ``start:end``, which depends on their order.

    ``codes`` replaces small values by 64-bit ones first. No run may be empty. Values are taken
    a few megabytes at a time, so memory does not grow with the text."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    powers, out = _powers(int(length.max())), np.empty(len(start), np.uint64)
    total = np.concatenate([[0], np.cumsum(length)])
    for low, high in row_slices(total):
        size = length[low:high]
        begins = total[low:high] - total[low]
        within = np.arange(total[high] - total[low]) - np.repeat(begins, size)
        taken = values[np.repeat(start[low:high], size) + within]
        out[low:high] = np.add.reduceat((taken if codes is None else codes[taken]) * powers[within],
                                        begins)
    return mix(out + length.astype(np.uint64))


def words(texts: pa.Array, lower: bool = True) -> Words:
    """Hash every word of every text; ``lower`` treats A-Z as a-z."""
    data, at = utf8(texts)
    solid = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    inner = at[1:-1]
    touching = inner[solid[inner] & solid[inner + 1]]  # the next text goes on without a space
    begins[touching] = ends[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(hash_runs(data, start, end, _LOWER_CODES if lower else _BYTE_CODES),
                 np.searchsorted(start, at), start, end, data, at)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` successive words."""
    rows = max(0, len(hashes) - size + 1)
    out = np.zeros(rows, np.uint64)
    for k in range(size if rows else 0):
        out += hashes[k:k + rows] * np.uint64(pow(_STEP, k, 1 << 64))
    return mix(out)


def shingle_sets(found: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text with fewer than ``size`` words has its whole sequence as one shingle; a text
    without words has none."""
    all_windows = windows(found.hashes, size)
    for low, high in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if high - low >= size:
            yield np.unique(all_windows[low:high - size + 1])
        elif high > low:
            yield windows(found.hashes[low:high], high - low)
        else:
            yield np.zeros(0, np.uint64)
