"""End-to-end pipeline from the CSV export to the dashboard datasets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbline.functions.weather import BENIGN_WEATHER_LABELS
from kerbline.jobs.load import load_export
from kerbline.jobs.summaries import refresh_summaries
from kerbline.plans import dashboard
from kerbline.plans.summaries import STACKED_COLUMNS, union_summaries
from kerbline.records import INCOMPLETE_YEAR
from kerbline.sources.tables import LOCATION, STATES, TOTALS, WEATHER
from kerbline.sources.warehouse import Table, Warehouse, TableWrite

DATASETS = (
    "totals_trend",
    "weather_trend",
    "location_trend",
    "heatmap_points",
    "available_years",
)

DASHBOARD = Table(
    "dashboard",
    {"dataset": "string", **STACKED_COLUMNS},
    cluster_by=("dataset",),
    sort_by=("dataset", "year", "label"),
)


def build_dashboard_datasets(
    warehouse: Warehouse,
    year: int | None = INCOMPLETE_YEAR,
    excluded_years: Collection[int] = dashboard.EXCLUDED_YEARS,
    excluded_labels: Collection[str] = BENIGN_WEATHER_LABELS,
) -> dict[str, DataFrame]:
    """Build the five dashboard datasets from the stored summaries, keyed by name.

    ``year`` filters the heatmap only. Pass None to include points for all years.
    """
    states_df = warehouse.read(STATES)
    weather_df = warehouse.read(WEATHER)
    points_df = states_df
    if year is not None:
        points_df = dashboard.heatmap_points(states_df, year).withColumn(
            "year", expr(f"{year}L")
        )
    return {
        "totals_trend": dashboard.totals_trend(warehouse.read(TOTALS), excluded_years),
        "weather_trend": dashboard.weather_trend(
            weather_df, excluded_years, excluded_labels
        ),
        "location_trend": dashboard.location_trend(
            warehouse.read(LOCATION), excluded_years
        ),
        "heatmap_points": points_df,
        "available_years": dashboard.available_years(states_df),
    }


def publish_dashboard(warehouse: Warehouse, **choices) -> DataFrame:
    """Publish and return the union of ``build_dashboard_datasets``, tagged by ``dataset``."""
    combined_df = union_summaries(
        build_dashboard_datasets(warehouse, **choices), "dataset"
    )
    warehouse.publish([TableWrite(DASHBOARD, combined_df, "replace")])
    return warehouse.read(DASHBOARD)


def csv_to_dashboard(
    warehouse: Warehouse, source: str, centroids: DataFrame, **load_options
) -> DataFrame:
    """Load the export, rebuild the summaries, then publish and return the dashboard table.

    Safe to rerun after an interruption: a completed load of the same files is reused.
    ``load_options`` are passed to ``load_export``.
    """
    accidents_df = load_export(warehouse, source, resume=True, **load_options)
    refresh_summaries(warehouse, accidents_df, centroids)
    return publish_dashboard(warehouse)
