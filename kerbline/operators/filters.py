"""Row filters and ordering for reports. Every filter can be pushed down to a Parquet scan."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from kerbline.functions.text import is_non_empty
from kerbline.functions.weather import BENIGN_WEATHER_LABELS
from kerbline.records import INCOMPLETE_YEAR


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in the given columns. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_non_empty(df: DataFrame, column: str = "weather_condition") -> DataFrame:
    """Keep rows where ``column`` is neither null nor ``''``."""
    return df.filter(is_non_empty(col(column)))


def exclude_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows where ``column`` is in ``values``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(isnull(column) | ~col(column).isin(list(values)))


def exclude_years(
    df: DataFrame, years: Iterable[int] = (INCOMPLETE_YEAR,)
) -> DataFrame:
    """Drop the given years, by default the incomplete one."""
    return exclude_values(df, "year", years)


def exclude_conditions(
    df: DataFrame, labels: Iterable[str] = BENIGN_WEATHER_LABELS
) -> DataFrame:
    """Drop the given weather labels, by default the benign ones."""
    return exclude_values(df, "condition", labels)


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Keep rows from the given year."""
    return df.filter(col("year") == year)


def sort_by_year(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Order by ascending year."""
    return df.orderBy("year", *tie_breakers)
