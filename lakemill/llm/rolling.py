"""Hashes of all words or k-grams of a text at once, as numpy arrays."""

from __future__ import annotations

import re

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
PIECE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(max(n, PIECE), base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its bits spread, so that each part of it can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, hashes)`` of all words between ASCII white space; offsets in bytes."""
    out, at = [], 0
    while at < len(data) or not out:
        cut = SPACE.search(data, at + PIECE)  # long texts go piece by piece, cut between words
        stop = cut.start() if cut else len(data)
        a = np.frombuffer(data, dtype=np.uint8, offset=at, count=stop - at) if stop > at else np.zeros(0, np.uint8)
        inside = np.zeros(len(a) + 2, dtype=np.int8)
        inside[1:-1] = (a != 32) & ((a < 9) | (a > 13))
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _power_tables(len(a) + 1)
        total = np.zeros(len(a) + 1, dtype=np.uint64)
        np.cumsum((a + np.uint64(1)) * power[:-1], out=total[1:])
        out.append((starts + at, ends + at, mixed((total[ends] - total[starts]) * inverse[starts])))
        at = stop + 1
    return tuple(np.concatenate(x) for x in zip(*out))


def grams(codes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive codes, each twice as long as the last until it spans ``k``."""
    h, n = mixed(codes.astype(np.uint64) + np.uint64(1)), 1
    while n < k and len(h):
        step = min(n, k - n)  # two overlapping runs cover the last length
        h = mixed(h[: len(h) - step] * np.uint64(BASE) + h[step:])
        n += step
    return h


def sliding_min(a: np.ndarray, window: int) -> np.ndarray:
    """The least of each ``window`` consecutive values."""
    n = 1
    while n < window:
        step = min(n, window - n)
        a, n = np.minimum(a[:-step], a[step:]), n + step
    return a
