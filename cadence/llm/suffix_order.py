"""Suffixes in order by two-stage sorting.

Only the suffixes that are smaller than their successors are sorted directly. Each of the
others follows from its successor: reading the order bucket by bucket of first bytes, the
suffix that starts one byte earlier takes the next free place in the bucket of its byte.
"""

from __future__ import annotations

import numpy as np

#: Bytes by which suffixes are sorted directly, so that order holds to this depth at least.
DEPTH = 56


def suffix_order(data: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The marked positions of ``data`` in the order of their suffixes, to :data:`DEPTH` bytes."""
    n = len(data)
    if not wanted.any():
        return np.zeros(0, np.int64)
    change = np.zeros(n, np.int8)
    change[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    change[-1] = -1  # the end of the data is smaller than any byte
    places = np.arange(n)
    turn = np.minimum.accumulate(np.where(change != 0, places, n)[::-1])[::-1]
    rising = change[turn] > 0  # smaller than its successor
    # A falling suffix needs its successor in the order too, down to the next rising one.
    root = np.minimum.accumulate(np.where(rising, places, n)[::-1])[::-1]
    at = np.flatnonzero(wanted)
    edges = np.bincount(at, minlength=n + 2) - np.bincount(np.minimum(root[at], n) + 1, minlength=n + 2)
    needed = np.cumsum(edges)[:n] > 0
    falling = needed & ~rising

    padded = np.concatenate([data, np.zeros(DEPTH, np.uint8)])
    direct = np.flatnonzero(needed & rising)
    heads = np.ndarray((n,), f"S{DEPTH}", padded, strides=(1,))[direct]
    direct = direct[np.argsort(heads, kind="stable")]
    direct_ends = np.searchsorted(data[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(order: np.ndarray, byte: int) -> np.ndarray:
        """Hand the predecessors of ``order`` to their buckets; those of the same bucket come back."""
        before = order - 1
        before = before[(before >= 0) & falling[before]]
        first = data[before]
        rest = before[first != byte]
        by = np.argsort(first[first != byte], kind="stable")
        rest = rest[by]
        for part in np.split(rest, np.flatnonzero(np.diff(data[rest])) + 1) if len(rest) else ():
            buckets[data[part[0]]].append(part)
        return before[first == byte]

    induce(np.array([n]), -1)
    for byte in range(256):
        wave = np.concatenate(buckets[byte]) if buckets[byte] else np.zeros(0, np.int64)
        while len(wave):
            out.append(wave)
            wave = induce(wave, byte)
        rising_ones = direct[direct_ends[byte]:direct_ends[byte + 1]]
        if len(rising_ones):
            out.append(rising_ones)
            induce(rising_ones, byte)
    order = np.concatenate(out)
    return order[wanted[order]]


def same_start(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix of ``order`` but the first, whether it shares ``length`` bytes (8 to
    :data:`DEPTH`) with the one before it. All of them lie in the data."""
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    same = np.ones(max(len(order) - 1, 0), bool)
    for at in {*range(0, length - 7, 8), length - 8}:
        same &= words[order[1:] + at] == words[order[:-1] + at]
    return same
