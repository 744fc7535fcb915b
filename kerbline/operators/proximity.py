"""Exact spatiotemporal proximity joins, built on the index in ``grid``."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from kerbline.functions.geo import EARTH_RADIUS_KM, great_circle_km
from kerbline.operators.crowd_search import count_open_nearby
from kerbline.operators.grid import AXES, SearchRange, grid_join

# A grid cell with more targets than this is considered dense.
DENSE_CELL_THRESHOLD = 256

_TARGET_COLUMNS = ["other_number", "other_at", "other_lat", "other_lng"]


def find_nearby_pairs(
    probes: DataFrame,
    targets: DataFrame,
    bounds: SearchRange,
    unlike: Sequence[str] = (),
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Pair each probe with every target in its search range and add their ``distance_km``.

    Target columns are prefixed with ``other_``. The probe and target must differ in every
    ``unlike`` column. A probe skips any dense group that shares one of those values without reading
    its rows, so a large set of duplicates costs no comparisons beyond the pairs it produces.
    """
    candidates, dense_cells = grid_join(
        probes, targets, bounds, unlike, dense_threshold
    )
    if dense_cells:
        tiles = dense_cells.tiled(8 * dense_threshold)
        dense_pairs = tiles.visitors.join(tiles.members.hint("merge"), tiles.key)
        candidates = candidates.union(dense_pairs.select(candidates.columns))
    return _filter_in_range(candidates, bounds).select("*", _distance_km())


def find_latest_open_nearby(
    probes: DataFrame,
    targets: DataFrame,
    bounds: SearchRange,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """For each distinct probe, aggregate the targets in range whose ``until`` is after its ``at``.

    Each row of ``targets`` has a ``number`` and represents ``count`` targets. The result has the
    total ``count``, and the ``other_at``, ``other_number`` and ``distance_km`` of the latest match.
    Ties go to the lowest number. Pairs in dense cells are never materialized as rows.
    """
    candidates, dense_cells = grid_join(
        probes.select(AXES).distinct(), targets, bounds, (), dense_threshold
    )
    open_pairs = _filter_in_range(candidates.filter("other_until > at"), bounds)
    matches = open_pairs.select(*AXES, *_TARGET_COLUMNS, "other_count")
    if dense_cells:
        tiles = dense_cells.tiled(256 * dense_threshold)
        cogrouped = tiles.visitors.groupBy(tiles.key).cogroup(
            tiles.members.groupBy(tiles.key)
        )
        matches = matches.union(
            cogrouped.applyInArrow(_make_tile_search(bounds), matches.schema)
        )
    latest = F.min(struct(-col("other_at"), *_TARGET_COLUMNS))
    return (
        matches.groupBy(AXES)
        .agg(F.sum("other_count").alias("count"), latest.alias("latest"))
        .select(*AXES, "count", "latest.*")
        .select(*AXES, "count", "other_at", "other_number", _distance_km())
    )


def _distance_km() -> Column:
    coords = map(col, ("lat", "lng", "other_lat", "other_lng"))
    return great_circle_km(*coords).alias("distance_km")


def _filter_in_range(candidates: DataFrame, bounds: SearchRange) -> DataFrame:
    in_time_range = (col("other_at") - col("at")).between(
        bounds.earliest, bounds.latest
    )
    in_lat_range = F.abs(col("other_lat") - col("lat")) <= bounds.degrees
    return candidates.filter(
        in_time_range & in_lat_range & (_distance_km() <= bounds.radius_km)
    )


def _make_tile_search(bounds: SearchRange) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that returns each probe's latest open target and match count in a tile.

    The function is pickled by value, so executors do not need this package installed.
    """
    max_chord_length = 2 * math.sin(bounds.radius_km / EARTH_RADIUS_KM / 2)
    earliest, latest = bounds.earliest, bounds.latest

    def to_unit_vectors(lat: pa.ChunkedArray, lng: pa.ChunkedArray) -> np.ndarray:
        lat = np.radians(lat.to_numpy())
        lng = np.radians(lng.to_numpy())
        return np.column_stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        )

    def search_tile(probes: pa.Table, targets: pa.Table) -> pa.Table:
        probes = probes.select(AXES)
        targets = targets.sort_by(
            [("other_at", "descending"), ("other_number", "ascending")]
        )
        start, end, weights = (
            targets[f"other_{n}"].to_numpy() for n in ("at", "until", "count")
        )
        counts, latest_idx, _ = count_open_nearby(
            to_unit_vectors(probes["lat"], probes["lng"]),
            probes["at"].to_numpy(),
            to_unit_vectors(targets["other_lat"], targets["other_lng"]),
            np.stack([start - latest, np.minimum(start - earliest, end - 1), weights]),
            max_chord_length,
        )
        matched = np.flatnonzero(counts)
        columns = [
            *probes.take(matched),
            *targets.select(_TARGET_COLUMNS).take(latest_idx[matched]),
        ]
        return pa.table(
            [*columns, counts[matched]], [*AXES, *_TARGET_COLUMNS, "other_count"]
        )

    return search_tile
