"""A packed R-tree over the group counts of token sets, and its similarity self-join."""

from __future__ import annotations

import numpy as np

LEAF = 32


def group_counts(sets: list[np.ndarray]) -> np.ndarray:
    """One point per set: how many of its hashes fall into each group of the hash range."""
    largest = max(len(s) for s in sets)
    groups = 1 << int(np.clip(np.ceil(np.log2(max(largest, 1) / 3)), 4, 10))
    shift = np.uint64(64 - int(np.log2(groups)))
    return np.stack([np.bincount((s >> shift).astype(np.int64), minlength=groups) for s in sets]).astype(np.int32)


class Links:
    """Union-find over the positions of the sets, keeping the links that joined two parts."""

    def __init__(self, count: int) -> None:
        self.parent = list(range(count))
        self.joined: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        self.joined.append((x, y))
        self.parent[self.root(x)] = self.root(y)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``100 * |intersection| >= percent * |union|``."""
    small, large = (one, other) if len(one) <= len(other) else (other, one)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int(np.count_nonzero(large[at] == small))
    return 100 * common >= percent * (len(one) + len(other) - common)


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough of them to connect all that any links connect.

    The tree is packed from the points in order of set size.  Two nodes can hold a
    similar pair only if the summed minima of their boxes' upper corners reach the
    overlap that their smallest sets need; the same bound then prunes single points.
    What survives is compared exactly unless earlier links already connect it.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    counts = group_counts(sets)
    order = np.lexsort((*counts[:, :2].T, sizes))
    sizes, counts = sizes[order], counts[order]
    links = Links(len(sets))

    starts = np.arange(0, len(sets), LEAF)
    levels = [(np.maximum.reduceat(counts, starts), np.minimum.reduceat(sizes, starts))]
    while len(levels[-1][0]) > 1:
        upper, least = levels[-1]
        starts = np.arange(0, len(upper), LEAF)
        levels.append((np.maximum.reduceat(upper, starts), np.minimum.reduceat(least, starts)))

    def bound(ours: np.ndarray, theirs: np.ndarray, our_sizes: np.ndarray, their_sizes: np.ndarray) -> np.ndarray:
        """Which pairs may overlap enough: (100 + p) * overlap >= p * (size + size)."""
        overlap = np.stack([np.minimum(row, theirs).sum(axis=1) for row in ours])
        return (100 + percent) * overlap >= percent * (our_sizes[:, None] + their_sizes[None, :])

    todo = [(len(levels) - 1, 0, 0)]
    while todo:
        level, x, y = todo.pop()
        xs, ys = slice(x * LEAF, (x + 1) * LEAF), slice(y * LEAF, (y + 1) * LEAF)
        if level:
            upper, least = levels[level - 1]
            near = bound(upper[xs], upper[ys], least[xs], least[ys])
            todo += [(level - 1, x * LEAF + i, y * LEAF + j) for i, j in np.argwhere(near).tolist()
                     if x != y or i <= j]
            continue
        near = bound(counts[xs], counts[ys], sizes[xs], sizes[ys])
        for i, j in np.argwhere(near).tolist():
            p, q = int(order[x * LEAF + i]), int(order[y * LEAF + j])
            if (x != y or i < j) and links.root(p) != links.root(q) and similar(sets[p], sets[q], percent):
                links.join(p, q)
    return links.joined
