"""Queries that write warehouse tables and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbline.functions.clock import event_year
from kerbline.jobs.accidents import find_accidents, store_accidents
from kerbline.jobs.summaries import append_weather
from kerbline.operators.filters import (
    exclude_conditions,
    exclude_years,
    filter_not_null,
)
from kerbline.plans.summaries import yearly_totals
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input
from kerbline.sources.tables import TOTALS, WEATHER
from kerbline.sources.warehouse import Mode, Table, TableWrite, create_scratch_warehouse

_LOOKUP_RESULT_COLUMNS = (
    "record_id",
    "id",
    "start_time",
    "state",
    "city",
    "severity",
    "weather_condition",
)


def clustered_lookup(
    spark: SparkSession,
    data_dir: str,
    state: str = "CO",
    weather_condition: str = "Heavy Rain",
) -> DataFrame:
    """Write a clustered accidents table, then query it by state and by weather condition."""
    warehouse = create_scratch_warehouse(spark)
    store_accidents(warehouse, read_input(spark, data_dir, "accidents"))
    by_state = find_accidents(warehouse, state=state)
    by_weather = find_accidents(warehouse, weather_condition=weather_condition)
    return by_state.select(lit("state").alias("lookup"), *_LOOKUP_RESULT_COLUMNS).union(
        by_weather.select(lit("weather"), *_LOOKUP_RESULT_COLUMNS)
    )


CLUSTERED_LOOKUP_SQL = f"""
    SELECT 'state' AS lookup, {", ".join(_LOOKUP_RESULT_COLUMNS)} FROM accidents WHERE state = 'CO'
    UNION ALL
    SELECT 'weather', {", ".join(_LOOKUP_RESULT_COLUMNS)} FROM accidents WHERE weather_condition = 'Heavy Rain'
"""


def clustered_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record's lookup keys, partitioned by year and sorted, and read them back."""
    lookup_table = Table(
        "lookup_keys",
        {
            "record_id": "bigint",
            "year": "bigint",
            "state": "string",
            "weather_condition": "string",
        },
        partition_by=("year",),
        sort_by=("state", "weather_condition"),
    )
    warehouse = create_scratch_warehouse(spark)
    accidents = read_input(spark, data_dir, "accidents").withColumn(
        "year", event_year()
    )
    warehouse.publish([TableWrite(lookup_table, accidents, "replace")])
    return warehouse.read(lookup_table)


CLUSTERED_SINK_SQL = """
    SELECT record_id, year(start_time) AS year, state, weather_condition FROM accidents
"""


def filtered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored weather summary with predicate pushdown on year and label."""
    warehouse = create_scratch_warehouse(spark)
    append_weather(warehouse, read_input(spark, data_dir, "accidents"))
    return exclude_conditions(exclude_years(warehouse.read(WEATHER)))


FILTERED_SCAN_SQL = f"""
    SELECT * FROM ({sql.weather_summary("accidents")})
    WHERE year <> 2023 AND condition NOT IN {sql.HIDDEN_LABELS}
"""


def _totals_after_two_writes(
    spark: SparkSession, data_dir: str, mode: Mode
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    for input_name in ("accident_updates", "accidents"):
        dated_records = filter_not_null(
            read_input(spark, data_dir, input_name), "start_time"
        )
        warehouse.publish([TableWrite(TOTALS, yearly_totals(dated_records), mode)])
    return warehouse.read(TOTALS)


def replace_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's yearly totals, overwrite with the accident totals, and read the table."""
    return _totals_after_two_writes(spark, data_dir, "replace")


REPLACE_SINK_SQL = sql.totals_summary(sql.DATED_ACCIDENTS)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's yearly totals, append the accident totals, and read the table."""
    return _totals_after_two_writes(spark, data_dir, "append")


APPEND_SINK_SQL = f"""
    SELECT * FROM ({sql.totals_summary("accident_updates")} UNION ALL {sql.totals_summary("accidents")})
    WHERE year IS NOT NULL
"""
