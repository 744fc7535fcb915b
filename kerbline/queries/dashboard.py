"""Dashboard datasets. Each query writes the summary table it needs and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs import summaries as jobs
from kerbline.plans import dashboard
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input
from kerbline.sources.tables import LOCATION, STATES, TOTALS, WEATHER
from kerbline.sources.warehouse import create_scratch_warehouse


def totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly accident counts, excluding the incomplete year."""
    warehouse = create_scratch_warehouse(spark)
    jobs.append_totals(warehouse, read_input(spark, data_dir, "accidents"))
    return dashboard.totals_trend(warehouse.read(TOTALS))


TOTALS_TREND_SQL = f"SELECT * FROM ({sql.totals_summary('accidents')}) WHERE year <> 2023 ORDER BY year"


def weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly weather counts and shares, excluding hidden labels and the incomplete year."""
    warehouse = create_scratch_warehouse(spark)
    jobs.append_weather(warehouse, read_input(spark, data_dir, "accidents"))
    return dashboard.weather_trend(warehouse.read(WEATHER))


WEATHER_TREND_SQL = f"""
    SELECT * FROM ({sql.weather_summary("accidents")})
    WHERE year <> 2023 AND condition NOT IN {sql.HIDDEN_LABELS} ORDER BY year, condition
"""


def location_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts and shares per road feature, excluding the incomplete year."""
    warehouse = create_scratch_warehouse(spark)
    jobs.append_locations(warehouse, read_input(spark, data_dir, "accidents"))
    return dashboard.location_trend(warehouse.read(LOCATION))


LOCATION_TREND_SQL = f"""
    SELECT * FROM ({sql.location_summary("accidents")}) WHERE year <> 2023 ORDER BY year, location
"""


def _write_and_read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    accidents = read_input(spark, data_dir, "accidents")
    jobs.append_states(
        warehouse, accidents, read_input(spark, data_dir, "state_centroids")
    )
    return warehouse.read(STATES)


def heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state centroids weighted by accident count for the latest year's heatmap."""
    return dashboard.heatmap_points(_write_and_read_states(spark, data_dir))


HEATMAP_POINTS_SQL = (
    f"SELECT lat, lon, count FROM ({sql.states_summary('accidents')}) WHERE year = 2023"
)


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years available in the heatmap's year selector."""
    return dashboard.available_years(_write_and_read_states(spark, data_dir))


AVAILABLE_YEARS_SQL = f"""
    SELECT DISTINCT year(start_time) AS year FROM {sql.DATED_ACCIDENTS} ORDER BY year
"""
