"""Similarity join of token sets over a prefix tree."""

from __future__ import annotations

import numpy as np


def similar(overlap, left, right, percent: int):
    """Whether the overlap is at least ``percent`` per cent of the union."""
    return 100 * overlap >= percent * (left + right - overlap)


def trie_links(sets: list[np.ndarray], percent: int = 75) -> list[tuple[int, int]]:
    """All pairs of sets whose Jaccard similarity reaches ``percent`` per cent.

    Each set is an ascending array, so all follow one global order. In sorted
    order the sets are the leaves of a prefix tree, and neighbours share the
    path down to their common prefix. The walk keeps, for each node on the
    current path, how many of the path's tokens every other set has; a leaf
    only adds its own tail. A set is dropped below a node once even a full
    match of the longest tail could not reach the bound.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    paths = [sets[i] for i in order]
    sizes = np.array([len(path) for path in paths])
    if len(paths) < 2:
        return []
    _, columns, uses = np.unique(np.concatenate(paths), return_inverse=True, return_counts=True)
    # Row 0 stands for all tokens that only one set has: no other set matches them.
    rows = np.where(uses > 1, np.cumsum(uses > 1), 0)
    columns = np.split(columns, np.cumsum(sizes)[:-1])
    has = np.zeros((int(rows.max()) + 1, len(paths)), dtype=bool)
    for leaf, column in enumerate(columns):
        has[rows[column], leaf] = True
    has[0] = False
    longest = int(sizes.max())

    def descend(alive, counts, column, start, stop):
        """Counts of the sets still in play after the path's tokens from start to stop."""
        counts = counts + has[rows[column[start:stop]]][:, alive].sum(axis=0)
        # The best case is a leaf that matches all its remaining tokens until the other set is used up.
        best = np.minimum(longest, sizes[alive] - counts + stop)
        keep = similar(counts + best - stop, best, sizes[alive], percent)
        return alive[keep], counts[keep]

    found = []
    path = [(0, np.arange(len(paths)), np.zeros(len(paths), dtype=np.int64))]
    for leaf, column in enumerate(columns):
        shared = 0
        if leaf + 1 < len(columns):
            length = min(len(column), len(columns[leaf + 1]))
            differ = np.flatnonzero(column[:length] != columns[leaf + 1][:length])
            shared = int(differ[0]) if len(differ) else length
        depth, alive, counts = path[-1]
        if shared > depth:
            alive, counts = descend(alive, counts, column, depth, shared)
            path.append((shared, alive, counts))
            depth = shared
        later = alive > leaf
        others, counts = alive[later], counts[later]
        possible = similar(np.minimum(counts + len(column) - depth, sizes[others]), len(column), sizes[others], percent)
        others, counts = others[possible], counts[possible]
        if len(others):
            counts = counts + has[rows[column[depth:]]][:, others].sum(axis=0)
            hits = others[similar(counts, len(column), sizes[others], percent)]
            found.extend((order[leaf], order[other]) for other in hits.tolist())
        while path[-1][0] > shared:
            path.pop()
    return found
