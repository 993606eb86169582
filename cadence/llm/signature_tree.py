"""Links between sets that overlap enough, found with a tree of signatures.

Each set has a bitmap of its hashed members. Leaves hold some sets each, and every node
above holds the OR of the bitmaps below it with the range of their sizes. The tree is
walked against itself: two nodes part as soon as the bits they share cannot hold the
overlap that a link needs, or when everything below them is already linked together.
"""

from __future__ import annotations

import numpy as np

_BITS = 4096
_LEAF, _FAN = 64, 8


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of the sets' members, as rows of 64-bit words."""
    bits = np.zeros((len(sets), _BITS), bool)
    for row, members in zip(bits, sets, strict=True):
        row[(members & np.uint64(_BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class SignatureTree:
    """Levels of nodes over sets in a fixed order, the sets themselves first."""

    def __init__(self, sets: list[np.ndarray]):
        bitmaps = signatures(sets)
        sizes = np.array([len(s) for s in sets])
        # Members that share a bit with another one of their set: at most so many are hidden.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1).astype(np.int64)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        fan = _LEAF
        while len(self.levels[-1][1]) > 1 or len(self.levels) == 1:
            bitmaps, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), fan)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))
            fan = _FAN

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """For every pair of nodes of ``a`` and ``b``, whether any sets below them can link."""
        bitmaps, low, high, hidden = self.levels[level]
        shared = np.bitwise_count(bitmaps[a][:, None] & bitmaps[b]).sum(axis=2, dtype=np.int64)
        most = np.minimum(shared + np.minimum(hidden[a][:, None], hidden[b]), np.minimum(high[a][:, None], high[b]))
        return (100 + percent) * most >= percent * (low[a][:, None] + low[b])


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that tie together exactly the sets that any chain of links connects.

    sets: sorted arrays of distinct 64-bit hashes. Pairs that others already connect are
    not tested, so a large group of near copies takes about one test for each member.
    """
    order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:2].tolist()))  # near copies side by side
    sets = [sets[i] for i in order]
    tree, group, found = SignatureTree(sets), np.arange(len(sets)), []

    def below(level: int, node: int) -> np.ndarray:
        fan = _LEAF if level == 1 else _FAN
        return np.arange(node * fan, min((node + 1) * fan, len(tree.levels[level - 1][1])))

    def span(level: int, node: int) -> slice:
        width = _LEAF * _FAN ** (level - 1)
        return slice(node * width, (node + 1) * width)

    pairs = [(len(tree.levels) - 1, 0, 0)]
    while pairs:
        level, x, y = pairs.pop()
        groups = np.concatenate([group[span(level, x)], group[span(level, y)]])
        if (groups == groups[0]).all():
            continue
        a, b = below(level, x), below(level, y)
        open_pairs = tree.may_link(level - 1, a, b, percent)
        if level > 1:
            # The stack gives neighbours first, which links near copies before wider comparisons.
            found_pairs = [(a[i], b[j]) for i, j in np.argwhere(open_pairs) if a[i] <= b[j]]
            pairs += [(level - 1, int(i), int(j)) for i, j in sorted(found_pairs, key=lambda p: p[0] - p[1])]
            continue
        open_pairs &= group[a][:, None] != group[b]
        for i, j in np.argwhere(open_pairs):
            i, j = int(a[i]), int(b[j])
            if i != j and group[i] != group[j] and linked(sets[i], sets[j], percent):
                found.append((order[i], order[j]))
                group[group == group[j]] = group[i]
    return found
