"""Map layers built from accident coordinates. Records without valid coordinates are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from kerbline.functions.accident import has_valid_location
from kerbline.functions.clock import event_year
from kerbline.functions.geo import grid_cell, web_tile
from kerbline.operators.aggregates import (
    count_by_key,
    scalar_aggregate,
    sum_counts,
    top_per_group,
)
from kerbline.operators.filters import filter_not_null
from kerbline.operators.graphs import connected_components
from kerbline.sources.scratch import materialize

# Cells of 1/128 degree are under a kilometre across.
CELLS_PER_DEGREE = 128

# Binomial kernel: maps each offset along one axis to its weight in sixteenths.
_SMOOTHING_KERNEL = {-2: 1, -1: 4, 0: 6, 1: 4, 2: 1}


def filter_valid_position_and_time(accidents: DataFrame) -> DataFrame:
    """Keep records with valid coordinates and a non-null start time."""
    return filter_not_null(accidents, "start_time").filter(has_valid_location())


def heatmap_tiles(
    accidents: DataFrame, min_zoom: int = 3, max_zoom: int = 12
) -> DataFrame:
    """Count accidents per year and web map tile, rolling up lower zoom levels from ``max_zoom``."""
    tile_counts = count_by_key(
        filter_valid_position_and_time(accidents), event_year(), *web_tile(max_zoom)
    )
    exploded = tile_counts.withColumn(
        "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
    )
    parent_coords = [
        expr(f"{axis} >> ({max_zoom} - zoom) AS {axis}")
        for axis in ("tile_x", "tile_y")
    ]
    return sum_counts(
        exploded, "year", col("zoom").cast("bigint").alias("zoom"), *parent_coords
    )


def heatmap_density(accidents: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Count accidents per year and grid cell, with ``density`` smoothed by a 5x5 kernel."""
    cells = count_by_key(
        filter_valid_position_and_time(accidents),
        event_year(),
        *grid_cell(cells_per_degree),
    )
    kernel = create_map(
        *[lit(value) for entry in _SMOOTHING_KERNEL.items() for value in entry]
    )
    return (
        cells.select("*", explode(kernel).alias("dy", "weight_y"))
        .select("*", explode(kernel).alias("dx", "weight_x"))
        .groupBy("year", expr("cell_y + dy AS cell_y"), expr("cell_x + dx AS cell_x"))
        .agg(
            expr("sum(IF(dy = 0 AND dx = 0, count, 0)) AS count"),
            expr(
                f"sum(count * weight_y * weight_x) / {sum(_SMOOTHING_KERNEL.values()) ** 2} AS density"
            ),
        )
    )


def map_point_sample(accidents: DataFrame, size: int = 10, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` points per year and state, with inverse probability weights.

    Selecting the lowest hashes makes the sample deterministic across row orders and retries.
    """
    points = filter_valid_position_and_time(accidents).select(
        "record_id", event_year(), "state", "start_lat", "start_lng"
    )
    hashed = points.withColumn("lot", xxhash64(lit(seed), "record_id"))
    sampled = top_per_group(hashed, ["year", "state"], ["lot", "record_id"], size)
    group_counts = count_by_key(points, "year", "state").toDF(
        "group_year", "group_state", "count"
    )
    weight = col("count") / least("count", lit(size))
    return sampled.join(
        group_counts, expr("year = group_year AND state <=> group_state")
    ).select(*points.columns, weight.alias("weight"))


def hotspot_regions(accidents: DataFrame, times_mean: int = 2) -> DataFrame:
    """Cluster adjacent cells whose accident counts are at least ``times_mean`` times the mean.

    Each region is keyed by its lowest cell and has a cell count, accident count and mean position.
    """
    cells = materialize(
        accidents.filter(has_valid_location())
        .groupBy(*grid_cell(CELLS_PER_DEGREE))
        .agg(
            count("*").alias("count"),
            F.sum("start_lat").alias("lat_sum"),
            F.sum("start_lng").alias("lng_sum"),
        )
    )
    threshold = expr(
        f"({times_mean} * sum(count) + count(*) - 1) div nullif(count(*), 0)"
    )
    dense_cells = materialize(
        cells.filter(col("count") >= scalar_aggregate(cells, threshold))
    )

    # All cells in a 2x2 block are adjacent, so the graph needs only one node per block.
    cell_y, cell_x = col("cell_y"), col("cell_x")
    dense_cells = dense_cells.withColumn("node", _block_id(cell_y, cell_x))
    forward_offsets = expr("inline(array((0, 1), (1, -1), (1, 0), (1, 1))) AS (dy, dx)")
    neighbours = dense_cells.select("*", forward_offsets).selectExpr(
        "cell_y + dy AS cell_y", "cell_x + dx AS cell_x", "node AS a"
    )
    edges = neighbours.join(dense_cells, ["cell_y", "cell_x"]).selectExpr(
        "a", "node AS b"
    )

    return (
        dense_cells.join(connected_components(edges.filter("a != b")), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct(cell_y, cell_x)).alias("lowest"),
            count("*").alias("cells"),
            F.sum("count").alias("count"),
            (F.sum("lat_sum") / F.sum("count")).alias("lat"),
            (F.sum("lng_sum") / F.sum("count")).alias("lon"),
        )
        .select("lowest.*", "cells", "count", "lat", "lon")
    )


def _block_id(cell_y: Column, cell_x: Column) -> Column:
    return shiftright(cell_y, 1) * (360 * CELLS_PER_DEGREE) + shiftright(cell_x, 1)
