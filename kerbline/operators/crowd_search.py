"""Count the open targets near each probe in a tile, using few pairwise comparisons.

Both sides are recursively split in space until two subsets are entirely within the radius of each
other or entirely outside it. In the first case only time matters, and prefix sums give the counts.
Brute-force comparison is limited to the small subsets that straddle the radius.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many pairs, brute-force comparison is cheaper than splitting further.
_MAX_BRUTE_FORCE_PAIRS = 1 << 15


def count_open_nearby(
    probe_coords: np.ndarray,
    at: np.ndarray,
    target_coords: np.ndarray,
    spans: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Count the targets within ``radius`` of each probe that are open at its timestamp.

    Return the total matching weight per probe, the index of each probe's first match, and the
    number of pairs compared.

    The three rows of ``spans`` hold each target's first and last open timestamps and its positive
    weight. Targets must be sorted by first open timestamp, descending.
    """
    counts = np.zeros(len(at), np.int64)
    first_match = np.full(len(at), len(target_coords))
    stack = [(np.arange(len(at)), np.flatnonzero(spans[0] <= spans[1]))]
    comparisons = 0
    while stack:
        probe_idx, target_idx = stack.pop()
        if not len(probe_idx) or not len(target_idx):
            continue
        p, q = probe_coords[probe_idx], target_coords[target_idx]
        gaps = np.stack([p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)])
        if np.linalg.norm(np.maximum(gaps.max(axis=0), 0)) > radius:
            continue
        if np.linalg.norm(gaps.min(axis=0)) <= radius:
            weights, local_first = _count_open_by_time(
                at[probe_idx], *spans[:, target_idx]
            )
        elif len(p) * len(q) <= _MAX_BRUTE_FORCE_PAIRS:
            weights, local_first = _count_open_brute_force(
                p, at[probe_idx], q, spans[:, target_idx], radius
            )
            comparisons += len(p) * len(q)
        elif np.ptp(p, axis=0).max() >= np.ptp(q, axis=0).max():
            stack += [(half, target_idx) for half in _split_at_median(probe_idx, p)]
            continue
        else:
            stack += [(probe_idx, half) for half in _split_at_median(target_idx, q)]
            continue
        counts[probe_idx] += weights
        np.minimum.at(
            first_match, probe_idx[weights > 0], target_idx[local_first[weights > 0]]
        )
    return counts, first_match, comparisons


def _split_at_median(indices: np.ndarray, coords: np.ndarray) -> list[np.ndarray]:
    axis_values = coords[:, np.ptp(coords, axis=0).argmax()]
    mid = len(indices) // 2
    return [
        np.sort(half)
        for half in np.split(indices[np.argpartition(axis_values, mid)], [mid])
    ]


def _count_open_by_time(
    at: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_match = np.searchsorted(-starts, -at)
    end_order = np.argsort(ends)
    unopened_weight = np.r_[0, np.cumsum(weights)][first_match]
    closed_weight = np.r_[0, np.cumsum(weights[end_order])][
        np.searchsorted(ends[end_order], at)
    ]

    # Sparse table: level n holds the latest end among 2 ** n consecutive targets, so closed
    # targets can be skipped in power-of-two strides.
    levels = [np.r_[ends, np.iinfo(np.int64).max]]
    while (stride := 1 << len(levels) - 1) < len(ends):
        previous = levels[-1]
        levels.append(
            np.r_[np.maximum(previous[:-stride], previous[stride:]), previous[-stride:]]
        )
    for level in reversed(range(len(levels))):
        first_match = first_match + (levels[level][first_match] < at) * (1 << level)
    return weights.sum() - unopened_weight - closed_weight, first_match


def _count_open_brute_force(
    p: np.ndarray, at: np.ndarray, q: np.ndarray, spans: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    # Using one of the points as the origin keeps the terms of |p - q|^2 small, for precision.
    p, q, (starts, ends, weights) = p - p[0], q - p[0], spans
    matches = (q**2).sum(axis=1) - 2 * p @ q.T <= radius**2 - (p**2).sum(axis=1)[
        :, None
    ]
    matches &= (starts <= at[:, None]) & (at[:, None] <= ends)
    return matches @ weights, matches.argmax(axis=1)
