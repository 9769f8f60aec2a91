"""Vectorised words and word hashes of many texts at once, on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2 ** 64)
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; grown to the longest input seen."""
    if base not in _powers or len(_powers[base]) < count:
        row = np.full(max(count, 1 << 16), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the row it lies in.

    Words are runs of bytes that are not ASCII white space; ``ends`` are the
    offsets of the rows, and no word crosses them.
    """
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = WHITE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[ends] = True
    inside = ~gap
    before = np.concatenate([[True], gap[:-1]])
    starts = np.flatnonzero(inside & (before | fresh))
    stops = np.flatnonzero(~before & (gap | fresh))
    return starts, stops, np.searchsorted(ends, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, equal wherever equal bytes lie."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(data)), out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * _powers_of(INVERSE, len(data) + 1)[starts]
                 + (stops - starts).astype(np.uint64))


def shingle_hashes(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words and their rows, in the order of the text.

    A-Z count as lower case.  A row with fewer words gives one hash of all it
    has, a row without words none.
    """
    lower = LOWER[data]
    starts, stops, rows = word_spans(lower, ends)
    each = span_hashes(lower, starts, stops)
    counts = np.bincount(rows, minlength=len(ends) - 1)
    found, where = [], []
    for size in sorted({min(int(n), words) for n in np.unique(counts)} - {0}):
        run = len(each) - size + 1
        value = np.full(run, size, np.uint64)
        for k in range(size):
            value = (value + each[k:k + run]) * np.uint64(BASE + 2 * k)
            value ^= value >> np.uint64(32)
        first = rows[:run]
        fits = (first == rows[size - 1:]) & (counts[first] == size if size < words else counts[first] >= size)
        found.append(mixed(value[fits]))
        where.append(first[fits])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, places = np.concatenate(found), np.concatenate(where)
    order = np.argsort(places, kind="stable")
    return hashes[order], places[order]
