"""A spatiotemporal grid index that generates candidate pairs of nearby events.

Events have ``lat`` and ``lng`` in degrees and ``at`` in microseconds. Each target belongs to one
cell, and each probe is exploded to the few cells that its search range overlaps, so candidates
come from an equi-join on the cell key, ``box``.

Dense cells, which hold many targets, are handled separately as ``Crowds``. A probe skips a dense
cell that is entirely out of range. The remaining probes and the cell's targets are split into
tiles of bounded size, which are distributed across tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    radians,
    sequence,
    xxhash64,
)

from kerbline.functions.clock import floor_divide
from kerbline.functions.geo import EARTH_RADIUS_KM, great_circle_km
from kerbline.operators.aggregates import count_by_key
from kerbline.session import get_target_parallelism
from kerbline.sources.scratch import materialize

AXES = ["lat", "lng", "at"]


@dataclass(frozen=True)
class SearchRange:
    """A target's allowed distance from a probe in kilometres, and time after it in microseconds.

    A search range may cross the antimeridian, but must not touch a pole.
    """

    radius_km: float
    earliest: int
    latest: int

    @property
    def degrees(self) -> float:
        """The radius as an angle, with a margin for floating-point error."""
        return math.degrees(self.radius_km / EARTH_RADIUS_KM) * 1.000001

    @property
    def columns(self) -> int:
        """The number of cells per row. They fit exactly, so the grid wraps at the antimeridian."""
        return int(360 / (4 * self.degrees))

    def band(self, degrees: Column) -> Column:
        """Return the grid row or column that contains a coordinate."""
        return floor(degrees * (self.columns / 360))

    def slot(self, at: Column) -> Column:
        """Return the grid time slot that contains a timestamp."""
        return floor_divide(at, 2 * (self.latest - self.earliest) + 1)

    def box(self, row: Column, column: Column, slot: Column) -> Column:
        """Return the join key of a grid cell."""
        return xxhash64(row, pmod(column, lit(self.columns)), slot)


@dataclass(frozen=True)
class Crowds:
    """The candidate probes (``visitors``) and targets (``members``) of dense cells, by ``key``."""

    key: list[str]
    visitors: DataFrame
    members: DataFrame

    def tiled(self, tile_size: int) -> "Crowds":
        """Split cells into tiles of about ``tile_size`` rows per side, preserving all pairs."""
        rows = self.visitors.groupBy(self.key).agg(
            ceil(count("*") / tile_size).alias("rows")
        )
        columns = self.members.groupBy(self.key).agg(
            ceil(count("*") / tile_size).alias("columns")
        )
        tile_counts = materialize(rows.join(columns, self.key))
        tile_key = [*self.key, "row", "column"]

        def assign_tiles(
            events: DataFrame, salt_axis: str, copy_axis: str
        ) -> DataFrame:
            return (
                events.join(tile_counts, self.key)
                .withColumn(
                    salt_axis, pmod(xxhash64(*events.columns), col(f"{salt_axis}s"))
                )
                .withColumn(
                    copy_axis, explode(sequence(lit(0), col(f"{copy_axis}s") - 1))
                )
                .drop("rows", "columns")
                # Tiles are compute-heavy for their size, so partitions must not be coalesced.
                .repartition(get_target_parallelism(events.sparkSession), *tile_key)
            )

        probes = assign_tiles(self.visitors, salt_axis="row", copy_axis="column")
        return Crowds(
            tile_key,
            probes,
            assign_tiles(self.members, salt_axis="column", copy_axis="row"),
        )


def grid_join(
    probes: DataFrame,
    targets: DataFrame,
    bounds: SearchRange,
    unlike: Sequence[str],
    dense_threshold: int,
) -> tuple[DataFrame, Crowds | None]:
    """Return the candidate pairs from sparse cells, and any dense cells as ``Crowds``.

    Target columns are prefixed with ``other_``. A probe only matches targets that differ from it
    in every ``unlike`` column. Density is measured per cell and combination of ``unlike`` values:
    a group with more than ``dense_threshold`` targets is dense.
    """
    probe_cells = _explode_probe_cells(probes, bounds)
    cell = bounds.box(
        bounds.band(col("lat")), bounds.band(col("lng")), bounds.slot(col("at"))
    )
    prefixed_columns = [col(name).alias(f"other_{name}") for name in targets.columns]
    target_cells = targets.select(cell.alias("box"), *prefixed_columns)
    all_differ = expr(
        " AND ".join([f"{name} != other_{name}" for name in unlike] or ["true"])
    )

    key = ["box", *[f"other_{name}" for name in unlike]]
    dense_keys = materialize(
        count_by_key(target_cells, *key).filter(col("count") > dense_threshold)
    )
    dense_cells = None
    if not dense_keys.isEmpty():
        dense_targets = materialize(target_cells.join(dense_keys, key, "left_semi"))
        dense_probes = _filter_near_dense_cells(
            probe_cells, dense_targets, key, bounds
        ).filter(all_differ)
        dense_cells = Crowds(
            key, materialize(dense_probes.select(*key, *probes.columns)), dense_targets
        )
        target_cells = target_cells.join(dense_keys, key, "left_anti")
    # Prevent a broadcast join: Spark's size estimate ignores the rows added by exploding probes.
    return (
        probe_cells.join(target_cells.hint("merge"), "box")
        .filter(all_differ)
        .drop("box"),
        dense_cells,
    )


def _explode_probe_cells(probes: DataFrame, bounds: SearchRange) -> DataFrame:
    lat, lng, at = map(col, AXES)
    half_width = F.degrees(
        asin(math.sin(math.radians(bounds.degrees)) / cos(radians(lat)))
    )
    rows = sequence(
        bounds.band(lat - bounds.degrees), bounds.band(lat + bounds.degrees)
    )
    columns = sequence(bounds.band(lng - half_width), bounds.band(lng + half_width))
    slots = sequence(bounds.slot(at + bounds.earliest), bounds.slot(at + bounds.latest))
    return (
        probes.withColumn("column", explode(columns))
        .withColumn("row", explode(rows))
        .withColumn("slot", explode(slots))
        .withColumn("box", bounds.box(col("row"), col("column"), col("slot")))
        .drop("row", "column", "slot")
    )


def _filter_near_dense_cells(
    probe_cells: DataFrame,
    dense_targets: DataFrame,
    key: list[str],
    bounds: SearchRange,
) -> DataFrame:
    extents = dense_targets.groupBy(key).agg(
        *[F.min(f"other_{axis}").alias(f"min_{axis}") for axis in AXES],
        *[F.max(f"other_{axis}").alias(f"max_{axis}") for axis in AXES],
    )
    # A target's distance from the bounding box corner is at most the box's height plus its width.
    corner_distance_km = great_circle_km(
        *map(col, ("lat", "lng", "min_lat", "min_lng"))
    )
    half_perimeter = expr("max_lat - min_lat + max_lng - min_lng")
    is_near = (
        corner_distance_km <= radians(half_perimeter + bounds.degrees) * EARTH_RADIUS_KM
    )
    in_time_range = col("at").between(
        col("min_at") - bounds.latest, col("max_at") - bounds.earliest
    )
    return probe_cells.join(materialize(extents), "box").filter(in_time_range & is_near)
