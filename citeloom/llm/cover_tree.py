"""Exact top-k maximum inner product search using two cover trees (Curtin and Ram, "Dual-tree fast exact
max-kernel search", 2014).

For a query node with centre p and radius a, and a data node with centre r and radius b, every inner product between
their points is at most <p, r> + a |r| + b |p| + a b. The node pair is pruned when this upper bound is below the
lowest current k-th best score among the node's queries.
"""

import math
from collections.abc import Iterator

import numpy as np

from citeloom.llm.arrays import lengths_to_offsets, concat_ranges

BASE = 1.3
LEAF_POINTS = 16
NO_SCORE = -np.iinfo(np.int64).max

# Unpruned leaves are scored in batches of up to this many query and data points.
_QUERY_BATCH_SIZE = 256
_DATA_BATCH_SIZE = 1024
# Relative tolerance added to the bounds so that rounding errors cannot prune a true result.
_ROUNDING_TOLERANCE = 1e-6


class CoverTree:
    """A cover tree over integer vectors. A node's children are stored contiguously, as are its points in ``order``.

    A node's first child shares its centre. Child centres are separated by more than the next lower power of
    `BASE`, and each child's points lie within that distance of its centre.
    """

    def __init__(self, vectors: np.ndarray, leaf_points: int = LEAF_POINTS):
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        nodes = [
            (
                0,
                len(vectors),
                np.linalg.norm(self.points - self.points[0], axis=1).max(),
            )
        ]
        n_children = []
        for start, size, radius in nodes:
            children = (
                list(self._cover(start, size, radius))
                if size > leaf_points and radius > 0
                else []
            )
            n_children.append(len(children) if len(children) > 1 else 0)
            nodes.extend(children[: n_children[-1]])
        self.starts, self.sizes, self.radii = map(np.array, zip(*nodes))
        self.n_children = np.array(n_children)
        self._first_child = 1 + lengths_to_offsets(self.n_children)
        self.centres = self.points[self.order[self.starts]]
        self.norms = np.linalg.norm(self.centres, axis=1)

    def _cover(
        self, start: int, size: int, radius: float
    ) -> Iterator[tuple[int, int, float]]:
        """Reorder a node's points by child, centre first, and yield each child's ``(start, size, radius)``."""
        members = self.order[start : start + size].copy()
        points = self.points[members] - self.points[members[0]]
        sq_norms = np.einsum("ij,ij->i", points, points)
        cover_radius = BASE ** (
            math.ceil(math.log(radius, BASE) - _ROUNDING_TOLERANCE) - 1
        )
        uncovered = np.ones(size, dtype=bool)
        for centre in range(size):
            if uncovered[centre]:
                sq_distances = (
                    sq_norms + sq_norms[centre] - 2 * (points @ points[centre])
                )
                sq_distances[centre] = 0
                covered = np.flatnonzero(
                    uncovered & (sq_distances <= cover_radius * cover_radius)
                )
                uncovered[covered] = False
                self.order[start : start + len(covered)] = members[covered]
                yield start, len(covered), math.sqrt(sq_distances[covered].max())
                start += len(covered)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Replace each internal node with its children, keeping leaves unchanged."""
        n_children = self.n_children[nodes]
        return concat_ranges(
            np.where(n_children, self._first_child[nodes], nodes),
            np.maximum(n_children, 1),
        )

    def excess(self, nodes: np.ndarray, batch_size: int) -> float:
        """Return the nodes' point count divided by ``batch_size``, or 0 for a single leaf, which cannot be split."""
        return (
            self.sizes[nodes].sum() / batch_size
            if len(nodes) > 1 or self.n_children[nodes[0]]
            else 0
        )

    def divide(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Split the nodes into two groups with similar point counts, or expand a single node into its children."""
        if len(nodes) == 1:
            return [self.descend(nodes)]
        ends = np.cumsum(self.sizes[nodes])
        return np.split(nodes, [max(1, np.searchsorted(ends, ends[-1] / 2))])


class DualTreeSearch:
    """Find the top ``k`` ``scores`` and their data ``rows`` for each query, breaking ties by lowest row index.

    Unfilled slots hold `NO_SCORE`. ``n_scored`` counts the inner products computed after pruning. ``min_scores``
    holds each query's k-th best score from other data; results below it may be omitted.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        min_scores: np.ndarray | int = NO_SCORE,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = np.broadcast_to(min_scores, len(queries.points))
        self.scores = np.full((len(queries.points), k), NO_SCORE)
        self.rows = np.zeros((len(queries.points), k), dtype=np.int64)
        self.n_scored = 0
        self._fits_double = (queries.norms[0] + queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        ) < 2**52
        root = np.zeros(1, dtype=np.int64)
        stack = [(root, root)]
        while stack:
            query_nodes, data_nodes = self._prune(*stack.pop())
            if len(query_nodes):
                stack.extend(reversed(self._visit(query_nodes, data_nodes)))

    def _prune(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and data nodes in at least one unpruned pair, most promising data nodes first."""
        queries, data = self._queries, self._data
        query_rows = queries.members(query_nodes)
        thresholds = np.maximum(self.scores[query_rows, -1], self._floors[query_rows])
        node_thresholds = np.minimum.reduceat(
            thresholds, lengths_to_offsets(queries.sizes[query_nodes])[:-1]
        )
        a, b = (
            tree.radii[nodes] + _ROUNDING_TOLERANCE * (tree.norms[0] + tree.radii[0])
            for tree, nodes in ((queries, query_nodes), (data, data_nodes))
        )
        query_terms = np.column_stack(
            [queries.centres[query_nodes], a, queries.norms[query_nodes]]
        )
        bounds = (
            query_terms
            @ np.column_stack(
                [data.centres[data_nodes], data.norms[data_nodes] + b, b]
            ).T
        )
        unpruned = bounds >= node_thresholds[:, None]
        query_nodes, data_nodes = (
            query_nodes[unpruned.any(axis=1)],
            data_nodes[unpruned.any(axis=0)],
        )
        priority = data.centres[data_nodes] @ queries.centres[query_nodes].sum(axis=0)
        return query_nodes, data_nodes[np.argsort(-priority)]

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        queries, data = self._queries, self._data
        query_load = queries.excess(query_nodes, _QUERY_BATCH_SIZE)
        data_load = data.excess(data_nodes, _DATA_BATCH_SIZE)
        if query_load > 1 and query_load >= data_load:
            return [(part, data_nodes) for part in queries.divide(query_nodes)]
        if data_load > 1:
            return [(query_nodes, part) for part in data.divide(data_nodes)]
        if queries.n_children[query_nodes].any() or data.n_children[data_nodes].any():
            return [(queries.descend(query_nodes), data.descend(data_nodes))]
        self._score(queries.members(query_nodes), data.members(data_nodes))
        return []

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        if self._fits_double:
            scores = (
                self._queries.points[query_rows] @ self._data.points[data_rows].T
            ).astype(np.int64)
        else:
            scores = self._queries.vectors[query_rows] @ self._data.vectors[data_rows].T
        self.n_scored += scores.size
        k = self._k
        scores = np.hstack([self.scores[query_rows], scores])
        query, col = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
        row = np.where(
            col < k,
            self.rows[query_rows[query], np.minimum(col, k - 1)],
            data_rows[np.maximum(col - k, 0)],
        )
        score = scores[query, col]
        top_k = np.lexsort((row, -score, query))[
            np.searchsorted(query, np.arange(len(query_rows)))[:, None] + np.arange(k)
        ]
        self.scores[query_rows], self.rows[query_rows] = score[top_k], row[top_k]
