"""Compute the geometric median of each state's accidents as an outlier-robust map point.

Each pass over the positions evaluates several candidate points per state. The mean distance is
convex, so its subgradient at any candidate also gives a lower bound on the minimum. A state has
converged when its best candidate is provably within tolerance of that minimum.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr

from kerbline.functions.accident import has_valid_location
from kerbline.operators.centroids import collect_centroids
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.scratch import staged

_COLUMNS = {"state": "string", "count": "bigint", "lat": "double", "lon": "double"}

# Positions within this many degrees of a candidate are treated as coincident with it.
_COINCIDENCE_TOLERANCE = 1e-6

# Damping factors, ranging from a conservative Weiszfeld-like step to a nearly full Newton step.
_DAMPINGS = (1 / 4, 1 / 16, 1 / 128, 1 / 2048)

_MAX_PASSES = 200


@dataclass
class _MedianSearch:
    """The progress of the geometric median search for one state."""

    count: int
    mean: np.ndarray
    trials: list[np.ndarray]
    best: Row | None = None
    floor: float = 0.0

    def consider(self, candidate: Row) -> None:
        if self.best is None or candidate.distance < self.best.distance:
            self.best = candidate
        gradient = _min_norm_subgradient(candidate)
        offset = np.array([candidate.y, candidate.x]) - self.mean
        lower_bound = (
            candidate.distance - 2 * _COINCIDENCE_TOLERANCE - gradient @ offset
        ) / (1 + math.hypot(*gradient))
        self.floor = max(self.floor, lower_bound)

    def plan_trials(self, tolerance: float) -> None:
        best = self.best
        if best.distance <= self.floor * (1 + tolerance) + 5 * _COINCIDENCE_TOLERANCE:
            self.trials = []
            return
        # The Hessian's trace is the mean inverse distance, the denominator of the Weiszfeld step.
        hessian = np.array([[best.yy, best.yx], [best.yx, best.xx]])
        weiszfeld = np.trace(hessian) * np.eye(2)
        metrics = [weiszfeld, *[hessian + damping * weiszfeld for damping in _DAMPINGS]]
        point = np.array([best.y, best.x])
        self.trials = [
            point - np.linalg.solve(metric, _min_norm_subgradient(best))
            for metric in metrics
        ]
        self.trials.append(np.array([best.nearest_y, best.nearest_x]))


def state_median_points(
    accidents: DataFrame, centroids: DataFrame, tolerance: float = 0.0009
) -> DataFrame:
    """Return the ``count`` and geometric median of valid accident locations per known state.

    States with no valid locations are omitted. The mean distance to the returned point is within a
    relative ``tolerance`` of the minimum. Degrees are treated as planar coordinates.
    """
    states = [point.state for point in collect_centroids(centroids)]
    valid = accidents.filter(has_valid_location() & col("state").isin(states))
    with staged(
        valid.selectExpr("state", "start_lat AS lat", "start_lng AS lng")
    ) as positions:
        means = (
            positions.groupBy("state")
            .agg(F.count("*"), avg("lat"), avg("lng"))
            .collect()
        )
        searches = {
            state: _MedianSearch(count, np.array(mean), [np.array(mean)])
            for state, count, *mean in means
        }
        for _ in range(_MAX_PASSES):
            candidates = {
                (state, *point.tolist())
                for state, s in searches.items()
                for point in s.trials
            }
            if not candidates:
                break
            for candidate in _evaluate_candidates(positions, candidates):
                searches[candidate.state].consider(candidate)
            for search in searches.values():
                search.plan_trials(tolerance)
        else:
            raise RuntimeError(f"the medians did not settle in {_MAX_PASSES} passes")
    rows = [
        (state, s.count, s.best.y, s.best.x) for state, s in sorted(searches.items())
    ]
    return create_local_dataframe(accidents.sparkSession, rows, _COLUMNS)


def _evaluate_candidates(
    positions: DataFrame, candidates: set[tuple[str, float, float]]
) -> list[Row]:
    """Compute each candidate's mean distance to its state's positions, with its derivatives."""
    points = create_local_dataframe(
        positions.sparkSession,
        candidates,
        {"state": "string", "y": "double", "x": "double"},
    )
    aggregations = [
        "avg(distance) AS distance",
        "avg(IF(inverse = 0, 1D, 0D)) AS touching",
        "avg(dy * inverse) AS pull_y",
        "avg(dx * inverse) AS pull_x",
        "avg(dx * dx * inverse * inverse * inverse) AS yy",
        "avg(-dy * dx * inverse * inverse * inverse) AS yx",
        "avg(dy * dy * inverse * inverse * inverse) AS xx",
        "min_by(lat, distance) AS nearest_y",
        "min_by(lng, distance) AS nearest_x",
    ]
    return (
        positions.join(broadcast(points), "state")
        .selectExpr("*", "y - lat AS dy", "x - lng AS dx")
        .selectExpr("*", "sqrt(dy * dy + dx * dx) AS distance")
        .selectExpr(
            "*", f"IF(distance > {_COINCIDENCE_TOLERANCE}D, 1 / distance, 0) AS inverse"
        )
        .groupBy("state", "y", "x")
        .agg(*map(expr, aggregations))
        .collect()
    )


def _min_norm_subgradient(candidate: Row) -> np.ndarray:
    """Return the minimum-norm subgradient; coincident positions shrink it towards zero."""
    gradient = np.array([candidate.pull_y, candidate.pull_x])
    norm = math.hypot(*gradient)
    return (
        gradient * (1 - candidate.touching / norm)
        if norm > candidate.touching
        else np.zeros(2)
    )
