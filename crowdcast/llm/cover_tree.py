"""A cover tree that finds the largest inner products within given windows.

All rows get one more component that brings them to the same norm.  The inner
product of a query with any row of a node then differs from that with the
node's centre by at most the query's norm times the node's radius.

A node's radius is at most half its parent's, and the centres of its children
lie more than half its radius apart.  A node becomes a leaf when it holds few
rows, or when these lie so far apart that smaller balls would hold hardly more
than one each; its rows are then compared one by one, exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 64  # rows
NONE = np.iinfo(np.int64).min


class Rows(NamedTuple):
    ids: np.ndarray      # int64
    labels: np.ndarray   # int64
    vectors: np.ndarray  # whole numbers as float64, so that inner products are exact below 2**53


class Queries(NamedTuple):
    rows: Rows
    low: np.ndarray   # (query, window): least inner product wanted
    high: np.ndarray  # (query, window): largest
    same: bool        # whether rows of the query's own label are wanted, or all others
    k: int            # rows wanted for each window


class Tree(NamedTuple):
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # centre rows, radius and parent (within the level above) of each node
    leaves: list[tuple[int, int, np.ndarray]]                # level, node within it, and rows by ascending id


def augmented(vectors: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with a component that brings each to ``norm``."""
    return np.c_[vectors, np.sqrt(np.maximum(norm ** 2 - (vectors ** 2).sum(axis=1), 0))]


def _cover(points: np.ndarray, gap: np.ndarray) -> tuple[list[int], np.ndarray] | None:
    """Centres more than half the radius apart, each within that of its own points; None if a leaf is better."""
    reach, centres, owner = gap.max() / 2, [int(gap.argmin())], np.zeros(len(points), int)
    while gap.max() > reach:
        if (len(centres) + 1) * LEAF > len(points):
            return None
        centres.append(int(gap.argmax()))
        new = np.linalg.norm(points - points[centres[-1]], axis=1)
        closer = new < gap
        owner[closer], gap = len(centres) - 1, np.where(closer, new, gap)
    return centres, owner


def build(rows: Rows, norm: float) -> Tree:
    points, levels, leaves = augmented(rows.vectors, norm), [], []
    level = [(np.argsort(rows.ids, kind="stable"), 0, 0)]  # rows, centre, parent
    while level:
        below, radius = [], []
        for i, (own, centre, _) in enumerate(level):
            gap = np.linalg.norm(points[own] - points[centre], axis=1)
            radius.append(gap.max())
            parts = _cover(points[own], gap) if len(own) > LEAF and radius[-1] > 0 else None
            if parts:
                below += [(own[parts[1] == j], own[c], i) for j, c in enumerate(parts[0])]
            else:
                leaves.append((len(levels), i, own))
        levels.append((np.array([c for _, c, _ in level]), np.array(radius), np.array([p for _, _, p in level])))
        level = below
    return Tree(levels, leaves)


def bounds(queries: Rows, centres: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each query with any row within ``radius`` of each centre."""
    near, reach = queries.vectors @ centres.T, np.linalg.norm(queries.vectors, axis=1)[:, None] * radius
    slack = 1e-9 * (np.abs(near) + reach) + 1e-6  # for rounding
    return near - reach - slack, near + reach + slack


def in_reach(queries: Queries, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether each node can hold rows for any window of each query."""
    return ((most[:, :, None] >= queries.low[:, None]) & (least[:, :, None] <= queries.high[:, None])).any(axis=2)


def nothing(queries: Queries) -> tuple[np.ndarray, np.ndarray]:
    shape = (*queries.low.shape, queries.k)
    return np.full(shape, NONE), np.zeros(shape, np.int64)


def compare(queries: Queries, at: np.ndarray, rows: Rows, found: tuple[np.ndarray, np.ndarray]) -> None:
    """Update the best (score, id) per window of the queries ``at`` with ``rows``, which come by ascending id."""
    own, n, k = queries.rows, len(rows.ids), queries.k
    scores = (own.vectors[at] @ rows.vectors.T).astype(np.int64)
    fits = ((own.labels[at, None] == rows.labels) == queries.same) & (own.ids[at, None] != rows.ids)
    for w in range(queries.low.shape[1]):
        ok = fits & (scores >= queries.low[at, w, None]) & (scores <= queries.high[at, w, None])
        # equal scores rank by id, as rows do
        rank = np.where(ok, scores * n + np.arange(n - 1, -1, -1), NONE)
        top = np.argpartition(rank, n - k, axis=1)[:, n - k:] if n > k else np.tile(np.arange(n), (len(at), 1))
        new = np.where(np.take_along_axis(ok, top, 1), np.take_along_axis(scores, top, 1), NONE)
        score, ids = np.c_[found[0][at, w], new], np.c_[found[1][at, w], rows.ids[top]]
        best = np.lexsort((ids, -np.maximum(score, NONE + 1)))[:, :k]
        found[0][at, w], found[1][at, w] = np.take_along_axis(score, best, 1), np.take_along_axis(ids, best, 1)


def search(tree: Tree, rows: Rows, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
    """Scores (``NONE`` where there are too few rows) and ids: the best ``k`` for each query and window.

    Nodes outside all windows are left out level by level.  The leaves of a
    query are visited from the most promising on, until none can hold a better row.
    """
    most, alive = [], []
    for centre, radius, parent in tree.levels:
        least, upper = bounds(queries.rows, rows.vectors[centre], radius)
        alive.append(in_reach(queries, least, upper) & (alive[-1][:, parent] if alive else True))
        most.append(upper)
    upper = np.stack([np.where(alive[level][:, i], most[level][:, i], -np.inf) for level, i, _ in tree.leaves], axis=1)
    order, found = np.argsort(-upper, axis=1, kind="stable"), nothing(queries)
    for turn in range(len(tree.leaves)):
        leaf = order[:, turn]
        hope = np.take_along_axis(upper, leaf[:, None], 1)
        open_ = ((hope >= found[0][:, :, -1]) & (hope >= queries.low) & (queries.low <= queries.high)).any(axis=1)
        if not open_.any():
            break
        for i in np.unique(leaf[open_]):
            own = tree.leaves[i][2]
            compare(queries, np.flatnonzero(open_ & (leaf == i)), Rows(*(c[own] for c in rows)), found)
    return found
