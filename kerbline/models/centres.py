"""Cluster accident locations to produce the heat map's points.

Uses Lloyd's k-means, initialised from the state centroids so that the result is never worse than
that baseline. MLlib's k-means does not accept initial centres.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, expr, floor

from kerbline.functions.accident import has_valid_location
from kerbline.operators.centroids import collect_centroids
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.scratch import staged

Point = tuple[float, float]

_COLUMNS = {"cluster": "bigint", "lat": "double", "lon": "double", "count": "bigint"}

_CELLS_PER_DEGREE = 32


def heatmap_clusters(
    accidents: DataFrame, centroids: DataFrame, tolerance: float = 0.09
) -> DataFrame:
    """Return at most one cluster centre per centroid, with the ``count`` of its accidents.

    Each centre lies within ``tolerance`` degrees of the mean of its accidents. K-means first runs
    on counts aggregated to a fine grid, whose size does not grow with the record count. It then
    usually converges in one or two passes over the full data.
    """
    seeds = [(point.lat, point.lon) for point in collect_centroids(centroids)]
    if not seeds:
        return create_local_dataframe(accidents.sparkSession, [], _COLUMNS)
    points = accidents.filter(has_valid_location()).selectExpr(
        "start_lat y", "start_lng x", "1L count"
    )
    cells = points.groupBy(
        *[floor(col(axis) * _CELLS_PER_DEGREE) for axis in "yx"]
    ).agg(avg("y").alias("y"), avg("x").alias("x"), count("*").alias("count"))
    with staged(cells.select("y", "x", "count")) as cells:
        baseline = _assign_clusters(cells, seeds)
        centres, _ = _run_kmeans(cells, _update_centres(seeds, baseline), tolerance)
    centres, clusters = _run_kmeans(points, centres, tolerance)

    # Grid aggregation moves each point by less than a cell diagonal, so the approximation can only
    # have made the result worse if the improvement over the seeds is smaller than that.
    needs_check = (
        _rms_distance(clusters)
        > _rms_distance(baseline) - math.sqrt(2) / _CELLS_PER_DEGREE
    )
    if needs_check and _rms_distance(clusters) > _rms_distance(
        _assign_clusters(points, seeds)
    ):
        centres, clusters = _run_kmeans(points, seeds, tolerance)
    rows = [
        (cluster.number, *centres[cluster.number], cluster.size) for cluster in clusters
    ]
    return create_local_dataframe(accidents.sparkSession, sorted(rows), _COLUMNS)


def _run_kmeans(
    points: DataFrame, centres: list[Point], tolerance: float
) -> tuple[list[Point], list[Row]]:
    """Run Lloyd iterations until every centre is within ``tolerance`` of its cluster mean."""
    while True:
        clusters = _assign_clusters(points, centres)
        means = _update_centres(centres, clusters)
        if max(map(math.dist, centres, means)) <= tolerance:
            return centres, clusters
        centres = means


def _update_centres(centres: list[Point], clusters: list[Row]) -> list[Point]:
    means = {cluster.number: (cluster.y, cluster.x) for cluster in clusters}
    return [means.get(cluster_id, centre) for cluster_id, centre in enumerate(centres)]


def _assign_clusters(points: DataFrame, centres: list[Point]) -> list[Row]:
    """Assign points to the nearest centre; return each non-empty cluster's size, mean and cost."""
    squared_distances = ", ".join(
        f"pow(y - {y!r}D, 2) + pow(x - {x!r}D, 2)" for y, x in centres
    )
    # Non-nullable coordinates keep the generated code small enough to compile.
    return (
        points.selectExpr("coalesce(y, 0) AS y", "coalesce(x, 0) AS x", "count")
        .selectExpr("*", f"array({squared_distances}) AS squares")
        .selectExpr("*", "array_min(squares) AS least")
        .groupBy(expr("array_position(squares, least) - 1 AS number"))
        .agg(
            expr("sum(count) AS size"),
            expr("sum(count * y) / sum(count) AS y"),
            expr("sum(count * x) / sum(count) AS x"),
            expr("sum(count * least) AS cost"),
        )
        .collect()
    )


def _rms_distance(clusters: list[Row]) -> float:
    """Return the root mean square distance from the points to their cluster centres."""
    n_points = sum(cluster.size for cluster in clusters)
    return math.sqrt(sum(cluster.cost for cluster in clusters) / max(n_points, 1))
