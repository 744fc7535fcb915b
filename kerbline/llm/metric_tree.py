"""An M-tree index over one partition of the vectors (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one component that equalizes
the norms, and each query with a zero. A higher inner product then means a smaller Euclidean
distance (Bachrach et al., 2014). The tree is built and pruned on those distances, but results are
ranked by exact integer inner products, so rounding can weaken pruning but never loses a result.
"""

import math
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Distance tolerance relative to the vector norms. Rounding error is far smaller than this.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. ``targets`` holds vector ids in a leaf and child page numbers otherwise.

    Each entry has a vector, its augmented component (``lifts``), its distance to this page's
    routing vector, and the covering radius of its subtree.
    """

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Build the tree's pages, root first, assigning each vector to its nearest sampled pivot."""
    squared_norms = _squares(vectors)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, lifts])
    rng = np.random.default_rng(0)
    pages = []
    queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while queue:
        members, parent_distances = queue.popleft()
        if len(members) <= page_size:
            radii = np.zeros(len(members))
            entries = (
                ids[members],
                vectors[members],
                lifts[members],
                parent_distances,
                radii,
            )
            pages.append(Page(True, *entries))
            continue
        fanout = min(page_size, 2 * len(members) // page_size)
        sampled = rng.choice(len(members), fanout, replace=False)
        pivots = members[sampled]
        distances = _euclidean_distances(points[members], points[pivots])
        # Break ties between pivots randomly, so that even duplicate vectors are split up.
        is_nearest = distances <= distances.min(axis=1, keepdims=True)
        nearest = (is_nearest + rng.random(distances.shape)).argmax(axis=1)
        nearest[sampled] = np.arange(fanout)
        children = [
            (members[nearest == i], distances[nearest == i, i]) for i in range(fanout)
        ]
        page_numbers = len(pages) + 1 + len(queue) + np.arange(fanout)
        radii = np.array([child_distances.max() for _, child_distances in children])
        entries = (
            page_numbers,
            vectors[pivots],
            lifts[pivots],
            parent_distances[sampled],
            radii,
        )
        pages.append(Page(False, *entries))
        queue.extend(children)
    return pages


class BestFirstSearch:
    """Batched top-``k`` inner product search over one tree, excluding each query's own id.

    Each query has a priority queue of pages, ordered by a lower bound on their distance. Each pass
    pops twice as many pages as the previous one, and queries that pop the same page are processed
    as a batch. A query finishes when no remaining page can improve on its kth result.
    """

    def __init__(
        self, pages: Sequence[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self._pages = pages
        self._query_ids = query_ids
        self._queries = queries
        root = pages[0]
        self._squares = (
            _squares(queries) + _squares(root.vectors)[0] + root.lifts[0] ** 2
        )
        self._slack = _TOLERANCE * np.sqrt(self._squares)
        self._reach = np.full(len(queries), np.finfo(float).max)
        self._queued = np.full((len(queries), len(pages)), np.inf)
        self._to_router = np.zeros_like(self._queued)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products_computed = 0

    def run(self) -> "BestFirstSearch":
        """Populate ``scores`` and ``ids``, best first. Unfilled positions score ``NO_SCORE``."""
        self._queued[:, 0], pages_per_pass = 0, 1
        while True:
            best_pages = np.argpartition(self._queued, pages_per_pass - 1, axis=1)[
                :, :pages_per_pass
            ]
            in_radius = (
                np.take_along_axis(self._queued, best_pages, axis=1)
                <= self._reach[:, None]
            )
            if not in_radius.any():
                return self
            rows = np.nonzero(in_radius)[0]
            page_numbers = best_pages[in_radius]
            self._queued[rows, page_numbers] = np.inf
            for page_number in np.unique(page_numbers):
                self._open(page_number, rows[page_numbers == page_number])
            pages_per_pass = min(2 * pages_per_pass, len(self._pages))

    def _open(self, page_number: int, rows: np.ndarray) -> None:
        page = self._pages[page_number]
        # Prune entries before scoring them, using the triangle inequality on the pivot distances.
        lower_bounds = np.abs(
            self._to_router[rows, page_number, None] - page.parent_distances
        )
        is_candidate = lower_bounds - page.radii <= self._reach[rows, None]
        rows = rows[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        targets = page.targets[entry_mask]
        scores = _exact_inner_products(self._queries[rows], page.vectors[entry_mask])
        self.products_computed += scores.size
        if page.leaf:
            scores[self._query_ids[rows, None] == targets] = NO_SCORE
            improved = (scores >= self.scores[rows, -1:]).any(axis=1)
            self._admit(rows[improved], scores[improved], targets)
        else:
            distances = self._distances(rows, scores)
            cells = np.ix_(rows, targets)
            self._to_router[cells], self._queued[cells] = (
                distances,
                distances - page.radii[entry_mask],
            )

    def _admit(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.ids[rows] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[rows] = np.take_along_axis(scores, top_k, axis=1)
        full_rows = rows[self.scores[rows, -1] > NO_SCORE]
        self._reach[full_rows] = (
            self._distances(full_rows, self.scores[full_rows, -1:])[:, 0]
            + self._slack[full_rows]
        )

    def _distances(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[rows, None] - 2.0 * scores, 0))


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _euclidean_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(_squares(a)[:, None] + _squares(b) - 2 * a @ b.T, 0))


def _exact_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued doubles, using ints if a sum could round."""
    if (
        math.prod(np.abs(matrix).max(initial=0) for matrix in (a, b)) * a.shape[1]
        < 2**53
    ):
        return (a @ b.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (to_int(a) @ to_int(b).T).astype(np.int64)
