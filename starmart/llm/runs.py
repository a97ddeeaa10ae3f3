"""Vectorised hashes of words and other runs of characters in Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Byte classes: runs of one class other than 0 form a unit.
SPACES = (0x20, *range(0x09, 0x0E))
WORDS = np.ones(256, np.uint8)
WORDS[list(SPACES)] = 0
WORDS_AND_MARKS = WORDS.copy()
for _b in range(0x21, 0x7F):
    if not chr(_b).isalnum():
        WORDS_AND_MARKS[_b] = 2

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, n of each at least."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers, by sorting: ``np.unique`` would build a large hash table of them."""
    values = np.sort(values)
    return values[np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and the offsets of its texts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column of about ``size`` bytes, each with the number of its first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield at, texts.slice(at, stop - at)
        at = stop


class SpanHash:
    """64-bit hashes of any spans of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = _VALUES
        if lower:
            values = values.copy()
            values[65:91] = values[97:123]
        self.power, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self.power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def pieces(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about PIECE_BYTES that end where a text or a gap between units does."""
    at, end = 0, len(data)
    while at < end:
        stop = min(end, at + PIECE_BYTES)
        if stop < end:
            last = offsets[np.searchsorted(offsets, stop, "right") - 1]
            if last > at:
                stop = int(last)
            else:
                following = int(offsets[np.searchsorted(offsets, stop, "left")])
                while stop < following:
                    gap = np.flatnonzero(kinds[data[stop : min(following, stop + PIECE_BYTES)]] == 0)
                    if len(gap):
                        stop += int(gap[0])
                        break
                    stop = min(following, stop + PIECE_BYTES)
        yield at, stop
        at = stop


def unit_hashes(texts: pa.Array, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all units (A-Z lower-cased) of a column in order, and the number of each one's text."""
    data, offsets = utf8(texts)
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, stop in pieces(data, offsets, kinds):
        part = data[at:stop]
        kind = kinds[part]
        edge = np.ones(len(part) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[offsets[(offsets >= at) & (offsets <= stop)] - at] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        real = kind[starts] > 0
        starts, ends = starts[real], ends[real]
        hashes.append(SpanHash(part, lower=True).of(starts, ends))
        owners.append(np.searchsorted(offsets, starts + at, "right") - 1)
    return np.concatenate(hashes), np.concatenate(owners)
