"""Individual loader and summary transformations, each applied in isolation to a full table.

Inspecting the output of a single step helps to debug an unexpected label or count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from kerbline.functions import cells, clock, text, weather
from kerbline.operators import aggregates, centroids, filters, reshape
from kerbline.plans.summaries import yearly_totals
from kerbline.queries import sql_parts as sql
from kerbline.records import FIELDS, INCOMPLETE_YEAR
from kerbline.sources.csv_export import filter_data_lines, with_cells
from kerbline.sources.inputs import read_input


def _read_accidents_with_year(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    accidents = read_input(spark, data_dir, "accidents")
    return accidents.select("record_id", clock.event_year(), *columns)


def event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each record."""
    return _read_accidents_with_year(spark, data_dir)


EVENT_YEAR_SQL = "SELECT record_id, year(start_time) AS year FROM accidents"


def filter_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Return the records for the given year."""
    is_in_year = clock.in_year(col("start_time"), year)
    accidents = read_input(spark, data_dir, "accidents")
    return accidents.filter(is_in_year).select("record_id", clock.event_year())


FILTER_YEAR_SQL = f"{EVENT_YEAR_SQL} WHERE year = 2023"


def exclude_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the incomplete year, keeping records with a null ``start_time``."""
    is_included = isnull("start_time") | ~clock.in_year(
        col("start_time"), INCOMPLETE_YEAR
    )
    accidents = read_input(spark, data_dir, "accidents")
    return accidents.filter(is_included).select("record_id", clock.event_year())


EXCLUDE_YEARS_SQL = f"{EVENT_YEAR_SQL} WHERE year IS DISTINCT FROM 2023"


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-empty weather condition."""
    return filters.filter_non_empty(
        _read_accidents_with_year(spark, data_dir, "weather_condition")
    )


FILTER_NON_EMPTY_SQL = """
    SELECT record_id, year(start_time) AS year, weather_condition
    FROM accidents WHERE weather_condition <> ''
"""


def explode_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per weather label."""
    return reshape.explode_conditions(
        _read_accidents_with_year(spark, data_dir, "weather_condition")
    )


EXPLODE_CONDITIONS_SQL = f"""
    SELECT record_id, year(start_time) AS year, unnest({sql.LABELS}) AS condition FROM accidents
"""


def exclude_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per weather label and filter out the excluded labels."""
    return filters.exclude_conditions(explode_conditions(spark, data_dir))


EXCLUDE_CONDITIONS_SQL = f"""
    SELECT * FROM ({EXPLODE_CONDITIONS_SQL}) WHERE condition NOT IN {sql.HIDDEN_LABELS}
"""


def unpivot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record into one row per road-feature flag that is true."""
    accidents = read_input(spark, data_dir, "accidents").withColumn(
        "year", clock.event_year()
    )
    return reshape.unpivot_flags(accidents, ["record_id", "year"])


UNPIVOT_FLAGS_SQL = f"""
    SELECT record_id, year(start_time) AS year, unnest({sql.TRUE_FEATURES}) AS location
    FROM accidents
"""


def state_centroid_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the centroid of each record's state."""
    state_centroids = read_input(spark, data_dir, "state_centroids")
    joined = centroids.state_centroid_lookup(
        read_input(spark, data_dir, "accidents"), state_centroids
    )
    return joined.select("record_id", "state", "lat", "lon")


STATE_CENTROID_LOOKUP_SQL = """
    SELECT record_id, state, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon
    FROM accidents LEFT JOIN state_centroids USING (state)
"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per year and raw state value."""
    return aggregates.count_by_key(
        _read_accidents_with_year(spark, data_dir, "state"), "year", "state"
    )


COUNT_BY_KEY_SQL = """
    SELECT year(start_time) AS year, state, count(*) AS count FROM accidents GROUP BY ALL
"""


def flatten_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by a nested struct key of year and area, then flatten it into columns."""
    key = struct("year", struct("state", "county").alias("area")).alias("key")
    counts = aggregates.count_by_key(
        _read_accidents_with_year(spark, data_dir, "state", "county"), key
    )
    return reshape.flatten_keys(counts)


FLATTEN_KEYS_SQL = """
    SELECT year(start_time) AS year, state, county, count(*) AS count FROM accidents GROUP BY ALL
"""


def share_of_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of accidents per year."""
    return aggregates.share_of_partition(count_by_key(spark, data_dir))


SHARE_OF_PARTITION_SQL = f"""
    SELECT *, count / sum(count) OVER (PARTITION BY year) AS perc FROM ({COUNT_BY_KEY_SQL})
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw weather conditions."""
    return aggregates.distinct_values(
        read_input(spark, data_dir, "accidents"), "weather_condition"
    )


DISTINCT_VALUES_SQL = "SELECT DISTINCT weather_condition FROM accidents"


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly totals sorted by year."""
    return filters.sort_by_year(yearly_totals(read_input(spark, data_dir, "accidents")))


SORT_BY_YEAR_SQL = f"{sql.totals_summary('accidents')} ORDER BY year NULLS FIRST"


def _transform_weather_text(
    spark: SparkSession, data_dir: str, transform: Callable[[Column], Column]
) -> DataFrame:
    result = transform(col("weather_condition")).alias("result")
    return read_input(spark, data_dir, "accidents").select(
        "record_id", "weather_condition", result
    )


def _weather_text_sql(result_expr: str) -> str:
    return (
        f"SELECT record_id, weather_condition, {result_expr} AS result FROM accidents"
    )


def split_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each weather condition on its conjunction."""
    return _transform_weather_text(spark, data_dir, weather.split_conjunction)


SPLIT_CONJUNCTION_SQL = _weather_text_sql(sql.WEATHER_PARTS)


def remove_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove intensity modifiers from each weather condition."""
    return _transform_weather_text(spark, data_dir, weather.remove_intensity)


REMOVE_INTENSITY_SQL = _weather_text_sql(
    "replace(replace(weather_condition, 'Light', ''), 'Heavy', '')"
)


def before_slash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the substring before the first slash in each weather condition."""
    return _transform_weather_text(spark, data_dir, weather.before_slash)


BEFORE_SLASH_SQL = _weather_text_sql("string_split(weather_condition, '/')[1]")


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each weather condition."""
    return _transform_weather_text(spark, data_dir, text.strip_whitespace)


STRIP_WHITESPACE_SQL = _weather_text_sql(sql.stripped("weather_condition"))


def map_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map weather conditions that are thunderstorm synonyms to ``Thunderstorm``."""
    return _transform_weather_text(spark, data_dir, weather.map_synonyms)


MAP_SYNONYMS_SQL = _weather_text_sql(sql.with_synonyms("weather_condition"))


def normalize_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each weather condition without splitting it on conjunctions."""
    return _transform_weather_text(spark, data_dir, weather.normalize_condition)


NORMALIZE_CONDITION_SQL = _weather_text_sql(sql.label("weather_condition"))


def _parsed_cells(spark: SparkSession, data_dir: str, column_type: str) -> DataFrame:
    lines = with_cells(filter_data_lines(read_input(spark, data_dir, "accident_lines")))
    parsed_columns = [
        cells.CELL_PARSERS[column_type](col("cells")[index]).alias(field.name)
        for index, field in enumerate(FIELDS)
        if field.type == column_type
    ]
    return lines.select("line_id", *parsed_columns)


def _parsed_cells_sql(column_type: str) -> str:
    parsed_columns = [
        f"{sql.parsed_cell(f'cells[{position}]', column_type)} AS {field.name}"
        for position, field in enumerate(FIELDS, start=1)
        if field.type == column_type
    ]
    return f"SELECT line_id, {', '.join(parsed_columns)} FROM {sql.SPLIT_LINES}"


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the string columns of the CSV export; empty values become null."""
    return _parsed_cells(spark, data_dir, "string")


BLANK_TO_NULL_SQL = _parsed_cells_sql("string")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three timestamp columns of the CSV export; invalid values become null."""
    return _parsed_cells(spark, data_dir, "timestamp_ntz")


PARSE_TIMESTAMP_SQL = _parsed_cells_sql("timestamp_ntz")


def parse_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the boolean columns of the CSV export; invalid values become null."""
    return _parsed_cells(spark, data_dir, "boolean")


PARSE_BOOLEAN_SQL = _parsed_cells_sql("boolean")
