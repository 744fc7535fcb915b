"""Drill-down tables derived from the accidents. Each job overwrites and returns its table."""

from pyspark.sql import DataFrame

from kerbline.plans.corrections import dedupe_accidents
from kerbline.plans.estimates import street_sketches
from kerbline.plans.maps import heatmap_tiles
from kerbline.plans.quality import enrich_accidents
from kerbline.sources.inputs import INPUT_COLUMNS
from kerbline.sources.warehouse import Table, Warehouse, TableWrite

ENRICHED_ACCIDENTS = Table(
    "enriched_accidents",
    {
        "record_id": "bigint",
        "year": "bigint",
        "lat": "double",
        "lon": "double",
        "conditions": "array<string>",
        "locations": "array<string>",
    },
    partition_by=("year",),
)

LATEST_ACCIDENTS = Table(
    "latest_accidents", {**INPUT_COLUMNS["accidents"], "versions": "bigint"}
)

HEATMAP_TILES = Table(
    "heatmap_tiles",
    dict.fromkeys(("year", "zoom", "tile_x", "tile_y", "count"), "bigint"),
    partition_by=("year", "zoom"),
    sort_by=("tile_x", "tile_y"),
)

STREET_SKETCHES = Table(
    "street_sketches",
    {"state": "string", "month": "date", "records": "bigint", "sketch": "binary"},
)


def _rebuild_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    warehouse.publish([TableWrite(table, df, "replace")])
    return warehouse.read(table)


def store_enriched(
    warehouse: Warehouse, accidents: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Write each record's aggregation keys, partitioned by year."""
    return _rebuild_table(
        warehouse, ENRICHED_ACCIDENTS, enrich_accidents(accidents, centroids)
    )


def store_latest(warehouse: Warehouse, accidents: DataFrame) -> DataFrame:
    """Write the most recently loaded record for each accident ID."""
    return _rebuild_table(warehouse, LATEST_ACCIDENTS, dedupe_accidents(accidents))


def store_tiles(warehouse: Warehouse, accidents: DataFrame) -> DataFrame:
    """Write the heatmap tiles, partitioned by year and zoom level."""
    return _rebuild_table(warehouse, HEATMAP_TILES, heatmap_tiles(accidents))


def store_street_sketches(warehouse: Warehouse, accidents: DataFrame) -> DataFrame:
    """Write street sketches per state and month, which can be merged over any range of months."""
    return _rebuild_table(warehouse, STREET_SKETCHES, street_sketches(accidents))
