"""Map layers built from individual accident coordinates."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs.derived import store_tiles
from kerbline.plans import maps
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input
from kerbline.sources.warehouse import create_scratch_warehouse


def heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write heatmap tile counts by year and zoom level."""
    return store_tiles(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "accidents")
    )


HEATMAP_TILES_SQL = f"""
    SELECT year(start_time) AS year, zoom,
        least(floor(pow(2, zoom) * (start_lng + 180) / 360), pow(2, zoom) - 1)::BIGINT AS tile_x,
        floor(pow(2, zoom) * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2)::BIGINT AS tile_y,
        count(*) AS count
    FROM (SELECT start_time, start_lng, radians(start_lat) AS p, unnest(range(3, 13)) AS zoom
        FROM {sql.DATED_ACCIDENTS} WHERE {sql.HAS_VALID_POSITION})
    GROUP BY ALL
"""


def heatmap_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed accident density grid for each year."""
    return maps.heatmap_density(read_input(spark, data_dir, "accidents"))


HEATMAP_DENSITY_SQL = f"""
    SELECT year(start_time) AS year, floor(start_lat * 8)::BIGINT + spot // 5 - 2 AS cell_y,
        floor(start_lng * 8)::BIGINT + spot % 5 - 2 AS cell_x, count(*) FILTER (spot = 12) AS count,
        sum([1, 4, 6, 4, 1][spot // 5 + 1] * [1, 4, 6, 4, 1][spot % 5 + 1] / 256) AS density
    FROM (SELECT start_time, start_lat, start_lng, unnest(range(25)) AS spot
        FROM {sql.DATED_ACCIDENTS} WHERE {sql.HAS_VALID_POSITION})
    GROUP BY ALL
"""


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of points per year and state, small enough to render."""
    return maps.map_point_sample(read_input(spark, data_dir, "accidents"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high accident counts into hotspot regions."""
    return maps.hotspot_regions(read_input(spark, data_dir, "accidents"))


HOTSPOT_REGIONS_SQL = f"""
    WITH RECURSIVE points AS (
        SELECT floor(start_lat * 128)::BIGINT AS y, floor(start_lng * 128)::BIGINT AS x,
            start_lat, start_lng
        FROM accidents WHERE {sql.HAS_VALID_POSITION}
    ),
    dense AS (
        SELECT y, x FROM points GROUP BY y, x
        QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
    ),
    touching AS MATERIALIZED (
        SELECT * FROM (
            SELECT y, x, y + step // 3 - 1 AS next_y, x + step % 3 - 1 AS next_x
            FROM (SELECT y, x, unnest(range(9)) AS step FROM dense)
        ) SEMI JOIN dense ON dense.y = next_y AND dense.x = next_x
    ),
    reached(y, x, origin) AS (
        SELECT y, x, [y, x] FROM dense
        UNION SELECT next_y, next_x, origin FROM reached JOIN touching USING (y, x)
        WHERE origin < [next_y, next_x]
    )
    SELECT lowest[1] AS cell_y, lowest[2] AS cell_x, count(DISTINCT [y, x]) AS cells,
        count(*) AS count, avg(start_lat) AS lat, avg(start_lng) AS lon
    FROM (SELECT y, x, min(origin) AS lowest FROM reached GROUP BY y, x) JOIN points USING (y, x)
    GROUP BY lowest
"""
