"""Datasets for the dashboard's charts and map, built as views of the summaries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from kerbline.functions.weather import BENIGN_WEATHER_LABELS
from kerbline.operators.aggregates import distinct_values
from kerbline.operators.filters import (
    exclude_conditions,
    exclude_years,
    filter_year,
    sort_by_year,
)
from kerbline.records import INCOMPLETE_YEAR

EXCLUDED_YEARS = (INCOMPLETE_YEAR,)


def totals_trend(
    totals: DataFrame, excluded_years: Iterable[int] = EXCLUDED_YEARS
) -> DataFrame:
    """Return yearly accident counts, sorted by year."""
    return sort_by_year(exclude_years(totals, excluded_years))


def weather_trend(
    weather: DataFrame,
    excluded_years: Iterable[int] = EXCLUDED_YEARS,
    excluded_labels: Iterable[str] = BENIGN_WEATHER_LABELS,
) -> DataFrame:
    """Return counts and shares of non-excluded weather labels. Shares are not renormalized."""
    filtered = exclude_conditions(
        exclude_years(weather, excluded_years), excluded_labels
    )
    return sort_by_year(filtered, "condition")


def location_trend(
    location: DataFrame, excluded_years: Iterable[int] = EXCLUDED_YEARS
) -> DataFrame:
    """Return road feature counts and shares, sorted by year."""
    return sort_by_year(exclude_years(location, excluded_years), "location")


def heatmap_points(states: DataFrame, year: int = INCOMPLETE_YEAR) -> DataFrame:
    """Return state centroids weighted by accident count for the given year."""
    return filter_year(states, year).select("lat", "lon", "count")


def available_years(states: DataFrame) -> DataFrame:
    """Return the sorted, distinct years available for the heatmap."""
    return sort_by_year(distinct_values(states, "year"))
