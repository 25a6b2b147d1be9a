"""The array kernels that run inside tasks: grow isolation trees, and find rows' leaves.

Trees follow Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). The module is pickled by value,
so executors need NumPy and PyArrow but not this package.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

# Path lengths are summed as integers in this unit, so equal paths tie exactly in any order.
PATH_UNIT = 2.0**-44

_BITS_PER_WORD = 64
# Rows searched at a time; their masks then stay in the processor's cache.
_CHUNK_ROWS = 128


def average_path(rows: int) -> float:
    """The expected number of further splits needed to isolate one of ``rows`` rows."""
    if rows <= 2:
        return float(rows == 2)
    return 2 * (math.log(rows - 1) + EULER_GAMMA) - 2 * (rows - 1) / rows


def grow_tree(
    sample: np.ndarray, names: Sequence[str], seed: int, tree_id: int
) -> list[dict]:
    """The nodes of one tree, breadth first. The order of the sample's rows plays no part."""
    random = np.random.default_rng([seed, tree_id])
    depth_limit = (max(len(sample), 2) - 1).bit_length()
    waiting, nodes = [(sample, 0)], []
    for node_id, (rows, depth) in enumerate(waiting):
        node = {
            "tree_id": tree_id,
            "node_id": node_id,
            "depth": depth,
            "row_count": len(rows),
        }
        nodes.append(node)
        low, high = rows.min(axis=0), rows.max(axis=0)
        varying = np.flatnonzero(low < high)
        if depth == depth_limit or not len(varying):
            node["path_length"] = depth + average_path(len(rows))
            continue
        axis = varying[random.integers(len(varying))]
        threshold = min(
            random.uniform(low[axis], high[axis]), math.nextafter(high[axis], -math.inf)
        )
        goes_left = rows[:, axis] <= threshold
        node.update(
            feature=names[axis],
            threshold=threshold,
            left_id=len(waiting),
            right_id=len(waiting) + 1,
        )
        waiting += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
    return nodes


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and each row's place among them. ``np.unique`` takes several times as long over few rows."""
    order = np.lexsort(rows.T)
    ordered = rows[order]
    is_new = np.ones(len(rows), bool)
    places = np.empty(len(rows), np.int64)
    is_new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    places[order] = is_new.cumsum() - 1
    return ordered[is_new], places


def _choose_splits(
    columns: np.ndarray, node_of: np.ndarray, axis_lots: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the varying axis with the highest lot, and a threshold at the node's share of that axis's range."""
    cells = (node_of * len(columns) + np.arange(len(columns))[:, None]).ravel()
    low = np.full(axis_lots.size, np.inf)
    high = np.full(axis_lots.size, -np.inf)
    np.minimum.at(low, cells, columns.ravel())
    np.maximum.at(high, cells, columns.ravel())
    axes = (axis_lots - (low == high).reshape(axis_lots.shape)).argmax(axis=1)
    chosen = np.arange(0, len(low), len(columns)) + axes
    low, high = low[chosen], high[chosen]
    return axes, np.minimum(low + (high - low) * shares, np.nextafter(high, -np.inf))


def _grow_trees_vectorized(
    points: np.ndarray, samples: np.ndarray, random: np.random.Generator
) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """Grow one tree per sample, all at once. Returns each level's axes, thresholds and left children, and leaf paths.

    A sample lists places among the distinct ``points``. Its copies of a point move as one, until they reach a leaf.
    A leaf has an infinite threshold and is its own left child on the next level, so all paths are equally long.
    """
    trees, size = samples.shape
    members, copies = np.unique(
        samples + np.arange(trees)[:, None] * len(points), return_counts=True
    )
    node_of, members = np.divmod(members, len(points))
    columns, counts, depths, levels = (
        np.ascontiguousarray(points.T),
        np.full(trees, size),
        np.zeros(trees),
        [],
    )
    for _ in range((max(size, 2) - 1).bit_length()):
        nodes = len(counts)
        splits = np.bincount(node_of, minlength=nodes) > 1
        parents = splits.nonzero()[0]
        moving = splits[node_of].nonzero()[0]
        if not len(parents):
            break
        node_of = node_of[moving]
        members = members[moving]
        copies = copies[moving]
        earlier_splits = splits.cumsum() - splits
        axes = np.zeros(nodes, np.int64)
        thresholds = np.full(nodes, np.inf)
        lots = (
            random.random((nodes, len(columns))).take(parents, axis=0),
            random.random(nodes)[parents],
        )
        axes[parents], thresholds[parents] = _choose_splits(
            columns.take(members, 1), earlier_splits[node_of], *lots
        )
        lefts = np.arange(nodes) + earlier_splits
        levels.append((axes, thresholds, lefts))
        node_of = lefts[node_of] + (
            points.take(members * len(columns) + axes[node_of]) > thresholds[node_of]
        )
        parent_of = np.arange(nodes).repeat(1 + splits)
        depths = (depths + splits)[parent_of]
        counts = (counts * ~splits)[parent_of] + np.bincount(
            node_of, copies, len(parent_of)
        ).astype(np.int64)
    return (
        levels,
        depths
        + np.array([average_path(count) for count in range(counts.max() + 1)])[counts],
    )


def fit_and_score_local(
    pool: np.ndarray, rows: np.ndarray, n_trees: int, max_samples: int, seed: int
) -> np.ndarray:
    """The raw scores of ``rows`` under a forest grown on ``pool``, both standardized by the pool's moments.

    This serves the many small forests of separate uploads, where growing node by node would dominate.
    """
    random = np.random.default_rng(seed)
    size = min(max_samples, len(pool))
    extent = np.abs(pool).max(axis=0).clip(min=1)
    mean = (pool / extent).mean(axis=0)
    sd = (pool / extent).std(axis=0)
    pool, rows = (
        (values / extent - mean) / np.where(sd > 0, sd, np.inf)
        for values in (pool, rows)
    )
    (points, point_of), (rows, row_of) = _distinct_rows(pool), _distinct_rows(rows)
    if size < len(pool):
        samples = point_of[
            [random.choice(len(pool), size, False) for _ in range(n_trees)]
        ]
    else:
        samples = np.broadcast_to(point_of, (n_trees, size))
    levels, paths = _grow_trees_vectorized(points, samples, random)
    path_units = np.rint(paths / PATH_UNIT).astype(np.int64)
    totals = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _CHUNK_ROWS):
        chunk = rows[start : start + _CHUNK_ROWS]
        row_starts = np.arange(0, chunk.size, chunk.shape[1])[:, None]
        reached = np.tile(np.arange(n_trees), (len(chunk), 1))
        for axes, thresholds, lefts in levels:
            reached = lefts[reached] + (
                chunk.take(row_starts + axes[reached]) > thresholds[reached]
            )
        totals[start : start + _CHUNK_ROWS] = path_units[reached].sum(axis=1)
    return np.exp2(-totals[row_of] * PATH_UNIT / n_trees / (average_path(size) or 1.0))


class LeafBoxes:
    """The leaves of some trees as boxes: a row is in a leaf if ``low < value <= high`` on every axis.

    Each leaf has a slot in a bit mask. A tree starts a new 64-bit word, so no word can hold two
    leaves of the same row.
    """

    def __init__(self, trees: Sequence[Sequence[dict]], names: Sequence[str]):
        leaves, slot = [], 0
        for nodes in trees:
            boxes = {0: ([-math.inf] * len(names), [math.inf] * len(names))}
            for node in nodes:
                low, high = boxes[node["node_id"]]
                if node["feature"] is None:
                    leaves.append(
                        (slot, low, high, round(node["path_length"] / PATH_UNIT))
                    )
                    slot += 1
                    continue
                axis = names.index(node["feature"])
                cut = [node["threshold"]]
                boxes[node["left_id"]] = low, high[:axis] + cut + high[axis + 1 :]
                boxes[node["right_id"]] = low[:axis] + cut + low[axis + 1 :], high
            slot += -slot % _BITS_PER_WORD
        self.words = slot // _BITS_PER_WORD
        self.slots, self.low, self.high, self.path_units = map(np.array, zip(*leaves))


class LeafFinder:
    """Finds a row's leaf in all trees at once, after Lucchese et al., "QuickScorer" (SIGIR 2015).

    The thresholds cut each axis into intervals, and each interval has a mask of the leaves that
    span it. One binary search per axis and an AND of the masks leave one bit per tree.
    """

    def __init__(self, boxes: LeafBoxes):
        word, bit = np.divmod(boxes.slots, _BITS_PER_WORD)
        leaf_bit = np.uint64(1) << bit.astype(np.uint64)
        self.axes = []
        for low, high in zip(boxes.low.T, boxes.high.T):
            edges = np.unique(np.concatenate([low, high]))
            toggles = np.zeros((len(edges), boxes.words), np.uint64)
            for bound in (low, high):
                np.bitwise_xor.at(
                    toggles, (np.searchsorted(edges, bound), word), leaf_bit
                )
            self.axes.append((edges[1:-1], np.bitwise_xor.accumulate(toggles)))
        self.word_starts = np.arange(boxes.words) * (_BITS_PER_WORD + 1)
        self.path_units = np.zeros(boxes.words * (_BITS_PER_WORD + 1), np.int64)
        self.path_units[self.word_starts[word] + bit] = boxes.path_units

    def total_units(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Each row's path lengths, summed over the trees, in units of ``PATH_UNIT``."""
        intervals = [
            np.searchsorted(thresholds, values)
            for (thresholds, _), values in zip(self.axes, columns)
        ]
        totals = np.empty(len(columns[0]), np.int64)
        for start in range(0, len(totals), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            spanning = (
                masks.take(interval[chunk], axis=0)
                for (_, masks), interval in zip(self.axes, intervals)
            )
            reached = next(spanning)
            for mask in spanning:
                reached &= mask
            # An empty word wraps around to 64 set bits, and that place holds no path length.
            bit = np.bitwise_count(reached - np.uint64(1))
            totals[chunk] = self.path_units.take(self.word_starts + bit).sum(axis=1)
        return totals
