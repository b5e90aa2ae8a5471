"""Texts of an Arrow batch as NumPy byte arrays: slices, words and hashes.

Inside ``mapInArrow`` the texts of a batch already lie behind one another in one buffer.  The helpers
here work on slices of that buffer, about a megabyte of whole texts at a time, so memory stays
bounded by the slice and the longest single text rather than by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes that separate words: tab to carriage return, and space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, bounds of each text in the bytes); a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        with np.errstate(over="ignore"):
            _powers = np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _BASE, np.uint64)]).cumprod(dtype=np.uint64)
            back = np.uint64(pow(_BASE, -1, 1 << 64))
            _inverses = np.concatenate([np.ones(1, np.uint64), np.full(size - 1, back, np.uint64)]).cumprod(dtype=np.uint64)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values, equal for equal spans wherever they stand."""
    _grow(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same of each span of bytes."""
    return sequence_hashes(_BYTE_VALUES[data], starts, ends)


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` values, the place of the least, the leftmost of equals."""
    place, reach = np.arange(len(values)), 1
    while reach < width:  # place[i] covers the ``reach`` values from i on
        step = min(reach, width - reach)
        a, b = place[:-step], place[step:]
        place = np.where(values[b] < values[a], b, a)
        reach += step
    return place


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and how many words stand before each text's bound."""
    solid = ~SPACE[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:len(data)] = ~solid[:-1]
    begins[bounds] = True
    starts = np.flatnonzero(solid & begins[:-1])
    ends = np.flatnonzero(solid & _closes(solid, bounds)) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def _closes(solid: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    closes = np.ones(len(solid), bool)
    closes[:-1] = ~solid[1:]
    inner = bounds[(bounds > 0)]
    closes[inner - 1] = True
    return closes


def runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the consecutive runs of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose rows take ``counts`` values each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


#: Byte classes of word outlines: letters and bytes of non-ASCII signs fold to one value per case, digits to one.
_OUTLINE = np.arange(256, dtype=np.uint8)
_OUTLINE[ord("0"):ord("9") + 1] = ord("0")
_OUTLINE[ord("a"):ord("z") + 1] = ord("a")
_OUTLINE[ord("A"):ord("Z") + 1] = ord("A")
_OUTLINE[128:] = ord("a")


def outline_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of word shapes such as ``Aa.`` or ``0-0``: runs of one class count once."""
    folded = _OUTLINE[data]
    keep = np.ones(len(data) + 1, bool)
    keep[1:len(data)] = folded[1:] != folded[:-1]
    keep[starts] = True
    before = np.concatenate([[0], np.cumsum(keep[:-1])])
    return span_hashes(folded[keep[:-1]], before[starts], before[ends])


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` consecutive word hashes from each position on; the last ones wrap nothing in."""
    found = words
    for k in range(1, size):
        found = mix(found[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[k:])
    return found
