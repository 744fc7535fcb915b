"""Approximate queries. These have no exact reference SQL, so tests check error bounds instead."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs.derived import store_street_sketches
from kerbline.plans import estimates
from kerbline.sources.inputs import read_input
from kerbline.sources.warehouse import create_scratch_warehouse


def approx_distinct_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accidents per year and state."""
    return estimates.approx_distinct_accidents(read_input(spark, data_dir, "accidents"))


def approx_rolling_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct streets with accidents per state over a rolling 12-month window."""
    accidents = read_input(spark, data_dir, "accidents")
    return estimates.estimate_rolling_streets(
        store_street_sketches(create_scratch_warehouse(spark), accidents)
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, visibility, wind and precipitation quantiles per weather label."""
    return estimates.approx_weather_quantiles(read_input(spark, data_dir, "accidents"))


def approx_frequent_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: small areas with a significant share of all accidents."""
    return estimates.approx_frequent_spots(read_input(spark, data_dir, "accidents"))
