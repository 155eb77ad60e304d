"""An M-tree for exact maximum inner product search (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one component that places it on
a sphere (Bachrach et al., 2014). A larger inner product with a query then means a smaller distance.

Each page entry stores a vector and its distance to the page's routing vector. Internal entries also
store a child page and a covering radius for its subtree. By the triangle inequality, these values
allow entries to be pruned before any distance to them is computed.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

from tripmart.llm.arrays import find_runs

_NO_ID = np.iinfo(np.int64).max
# Relative tolerance on distance bounds, so that rounding error never prunes a tie.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. ``refs`` holds vector ids in a leaf and child page indices otherwise."""

    is_leaf: bool
    refs: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Build a balanced tree with at most ``capacity`` entries per page. The root page is last."""
    squared_norms = np.square(vectors).sum(axis=1)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages: list[Page] = []

    def build_subtree(
        members: np.ndarray, vectors_per_entry: int
    ) -> tuple[int, int, float]:
        """Append a subtree and return its page index, routing vector index and covering radius."""
        points = augmented[members]
        routing_index = members[_distances(points, points.mean(axis=0)).argmin()]
        if vectors_per_entry == 1:
            refs = ids[members]
            entries = members
            radii = np.zeros(len(members))
        else:
            groups = _split_balanced(
                augmented, members, ceil(len(members) / vectors_per_entry)
            )
            children = [
                build_subtree(group, vectors_per_entry // capacity) for group in groups
            ]
            refs, entries, radii = map(np.array, zip(*children))
        parent_distances = _distances(augmented[entries], augmented[routing_index])
        pages.append(
            Page(
                vectors_per_entry == 1,
                refs,
                augmented[entries],
                parent_distances,
                radii,
            )
        )
        return (
            len(pages) - 1,
            routing_index,
            _distances(points, augmented[routing_index]).max(),
        )

    vectors_per_root_entry = 1
    while vectors_per_root_entry * capacity < len(ids):
        vectors_per_root_entry *= capacity
    build_subtree(np.arange(len(ids)), vectors_per_root_entry)
    return pages


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries.

    Each query has a priority queue of pages, ordered by lower-bound distance, and stops when the
    nearest page is farther than its k-th best result. The number of pages popped per query doubles
    each iteration, and queries that pop the same page are evaluated together.
    """

    def __init__(
        self,
        pages: list[Page],
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
    ):
        """``excluded_ids`` holds one id per query to exclude from that query's results."""
        self.products_computed = 0
        self._pages, self._barred = pages, excluded_ids
        root_vectors = pages[-1].vectors
        self._queries = np.zeros((len(queries), root_vectors.shape[1]))
        shared_dims = min(queries.shape[1], root_vectors.shape[1] - 1)
        self._queries[:, :shared_dims] = queries[:, :shared_dims]
        self._squares = (
            np.square(self._queries).sum(axis=1) + np.square(root_vectors[0]).sum()
        )

        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.full((len(queries), k), _NO_ID)
        self._queued = np.full((len(queries), len(pages)), np.inf)
        self._to_router = np.full((len(queries), len(pages)), np.nan)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each top-k result. Ties go to smaller ids."""
        all_queries = np.arange(len(self._queries))
        self._read(len(self._pages) - 1, all_queries)
        pages_per_query = 1
        while True:
            self._queued[self._queued > self._reach(all_queries)[:, None]] = np.inf
            nearest_pages = np.argsort(self._queued, axis=1)[:, :pages_per_query]
            query_indices, ranks = np.nonzero(
                np.take_along_axis(self._queued, nearest_pages, 1) < np.inf
            )
            if not len(query_indices):
                break
            page_indices = nearest_pages[query_indices, ranks]
            self._queued[query_indices, page_indices] = np.inf
            page_order = np.argsort(page_indices)
            for page_index, start, end in find_runs(page_indices[page_order]):
                self._read(page_index, query_indices[page_order[start:end]])
            pages_per_query *= 2
        query_indices, ranks = np.nonzero(self._scores > -np.inf)
        return (
            query_indices,
            self._ids[query_indices, ranks],
            self._scores[query_indices, ranks],
        )

    def _distance(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_indices, None] - 2 * scores, 0))

    def _reach(self, query_indices: np.ndarray) -> np.ndarray:
        kth_distance = self._distance(query_indices, self._scores[query_indices, -1:])[
            :, 0
        ]
        return kth_distance + _ROUNDING_TOLERANCE * np.sqrt(
            self._squares[query_indices]
        )

    def _read(self, page_index: int, query_indices: np.ndarray) -> None:
        page = self._pages[page_index]
        lower_bounds = (
            np.abs(
                self._to_router[query_indices, page_index, None] - page.parent_distances
            )
            - page.radii
        )
        is_candidate = ~(lower_bounds > self._reach(query_indices)[:, None])
        query_indices = query_indices[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        scores = self._queries[query_indices] @ page.vectors[entry_mask].T
        self.products_computed += scores.size
        if page.is_leaf:
            self._keep_best(query_indices, page.refs[entry_mask], scores)
        else:
            distances = self._distance(query_indices, scores)
            queue_indices = np.ix_(query_indices, page.refs[entry_mask])
            self._to_router[queue_indices] = distances
            self._queued[queue_indices] = distances - page.radii[entry_mask]

    def _keep_best(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._barred is not None:
            scores[self._barred[query_indices, None] == ids] = -np.inf
        may_improve = (scores >= self._scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[may_improve]
        scores = scores[may_improve]
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        top_k = np.lexsort((ids, -scores))[:, : self._ids.shape[1]]
        self._ids[query_indices] = np.take_along_axis(ids, top_k, 1)
        self._scores[query_indices] = np.take_along_axis(scores, top_k, 1)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _split_balanced(
    vectors: np.ndarray, members: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Split into balanced groups by recursive bisection along the axis between two distant pivots.

    Splitting by rank keeps the groups balanced even with duplicate vectors.
    """
    if num_groups == 1:
        return [members]
    points = vectors[members]
    pivot_a = points[_distances(points, points[0]).argmax()]
    pivot_b = points[_distances(points, pivot_a).argmax()]
    members = members[np.argsort(points @ (pivot_a - pivot_b), kind="stable")]
    num_left_groups = num_groups // 2
    split_index = len(members) * num_left_groups // num_groups
    return _split_balanced(
        vectors, members[:split_index], num_left_groups
    ) + _split_balanced(vectors, members[split_index:], num_groups - num_left_groups)
