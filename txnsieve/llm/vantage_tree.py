"""A vantage-point tree (Yianilos, SODA 1993) for batched k-NN search over one shard of vectors.

The tree is stored implicitly in the row order. Each node is a range: its first row is the vantage point,
the first half of the remaining rows lie within its radius, and the second half at or beyond it.
"""

import numpy as np

from txnsieve.llm.batches import concat_ranges

LEAF_SIZE = 64

# Bounds are loosened by this relative amount, so that rounding never prunes a true neighbour or a tie.
_ROUNDING_TOLERANCE = 1e-10
_CELLS_PER_BATCH = 2**20
_SENTINEL_ID = np.iinfo(np.int64).max


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def build_vp_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row permutation that encodes the tree and the radius at each position (0 within leaves).

    Each node's vantage point is the row farthest from its centroid, since peripheral points split best.
    """
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    stack = [(0, len(vectors))]
    while stack:
        start, end = stack.pop()
        if end - start > LEAF_SIZE:
            points = vectors[order[start:end]]
            distances = _l2_norms(
                points - points[_l2_norms(points - points.mean(axis=0)).argmax()]
            )
            sorted_idx = np.argsort(distances, kind="stable")
            inner, outer = _child_ranges(start, end)
            order[start:end], radii[start] = (
                order[start:end][sorted_idx],
                distances[sorted_idx[outer[0] - start]],
            )
            stack += [inner, outer]
    return order, radii


class KnnSearch:
    """Find the ``k`` nearest neighbours of each query in one tree, excluding self-matches by id.

    A node's far subtree is pruned when ``relaxation`` times the triangle inequality's lower bound
    exceeds the current k-th distance. At 1 the search is exact; otherwise each reported distance is
    within that factor of the true distance at the same rank.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._ids = ids
        self._vectors = vectors
        self._radii = radii
        self._squares = np.square(vectors).sum(axis=1)
        self._k, self._relaxation = k, relaxation

    def run(self, query_ids: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
        """Return query ids, neighbour ids and distances. Ties go to the smaller id."""
        self._query_ids, self._queries = query_ids, queries
        self._query_squares = np.square(queries).sum(axis=1)
        self._best = np.full((len(queries), self._k), np.inf)
        self._best_ids = np.full((len(queries), self._k), _SENTINEL_ID)
        self._visit(0, len(self._ids), np.arange(len(queries)))
        is_found = np.isfinite(self._best) | (self._best_ids != _SENTINEL_ID)
        return [
            query_ids[np.nonzero(is_found)[0]],
            self._best_ids[is_found],
            self._best[is_found],
        ]

    def _visit(self, start: int, end: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if end - start <= LEAF_SIZE:
            self._scan(start, end, active)
            return
        self._scan(start, start + 1, active)
        distances = _l2_norms(self._queries[active] - self._vectors[start])
        radius = self._radii[start]
        lower_bounds = (
            np.abs(distances - radius) - _ROUNDING_TOLERANCE * (distances + radius)
        ) * self._relaxation
        is_inside = distances < radius
        inner, outer = _child_ranges(start, end)
        self._visit(*inner, active[is_inside])
        self._visit(
            *outer, active[~is_inside | ~(lower_bounds > self._best[active, -1])]
        )
        self._visit(
            *inner, active[~is_inside & ~(lower_bounds > self._best[active, -1])]
        )

    def _scan(self, start: int, end: int, active: np.ndarray) -> None:
        """Prefilter a range of rows with one matrix product, then compute exact distances for the candidates."""
        squared_norms = (
            self._query_squares[active, None] + self._squares[start:end]
        ) * (1 - _ROUNDING_TOLERANCE)
        squared_lower_bounds = (
            squared_norms - 2 * self._queries[active] @ self._vectors[start:end].T
        )
        is_self_match = self._query_ids[active, None] == self._ids[start:end]
        query_idx, row_idx = np.nonzero(
            ~(
                is_self_match
                | (squared_lower_bounds > np.square(self._best[active, -1:]))
            )
        )
        batch_size = _CELLS_PER_BATCH // self._vectors.shape[1] + 1
        for offset in range(0, len(row_idx), batch_size):
            self._offer(
                active[query_idx[offset : offset + batch_size]],
                start + row_idx[offset : offset + batch_size],
            )

    def _offer(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        unique_queries = np.unique(query_idx)
        query_keys = np.concatenate([np.repeat(unique_queries, self._k), query_idx])
        distances = np.append(
            self._best[unique_queries],
            _l2_norms(self._queries[query_idx] - self._vectors[row_idx]),
        )
        ids = np.append(self._best_ids[unique_queries], self._ids[row_idx])
        order = np.lexsort((ids, distances, query_keys))
        top_k = order[
            concat_ranges(
                np.searchsorted(query_keys[order], unique_queries),
                np.full(len(unique_queries), self._k),
            )
        ]
        self._best[unique_queries] = distances[top_k].reshape(-1, self._k)
        self._best_ids[unique_queries] = ids[top_k].reshape(-1, self._k)
