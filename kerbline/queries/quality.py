"""Data quality reports for accident records."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs.derived import store_enriched
from kerbline.plans import quality
from kerbline.queries import sql_parts as sql
from kerbline.records import RECORD_COLUMNS
from kerbline.sources.inputs import read_input
from kerbline.sources.warehouse import create_scratch_warehouse


def _read_accidents_and_centroids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "accidents"), read_input(
        spark, data_dir, "state_centroids"
    )


def enrich_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record with its summary keys: year, centroid, weather labels and road features."""
    return store_enriched(
        create_scratch_warehouse(spark), *_read_accidents_and_centroids(spark, data_dir)
    )


ENRICH_ACCIDENTS_SQL = f"""
    SELECT record_id, year(start_time) AS year, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon,
        {sql.LABELS} AS conditions, {sql.TRUE_FEATURES} AS locations
    FROM accidents LEFT JOIN state_centroids USING (state)
"""


def summary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per year that the summaries mislocate, omit, hide or count more than once."""
    return quality.summary_coverage(*_read_accidents_and_centroids(spark, data_dir))


SUMMARY_COVERAGE_SQL = f"""
    SELECT year(start_time) AS year, count(*) AS accidents,
        count(*) FILTER (lat IS NULL) AS unknown_state,
        count(*) FILTER (coalesce(weather_condition, '') = '') AS no_weather,
        sum(len({sql.LABELS}))::BIGINT AS mentions,
        sum(len([l FOR l IN {sql.LABELS} IF l IN {sql.HIDDEN_LABELS}]))::BIGINT AS hidden_mentions,
        sum(len({sql.TRUE_FEATURES}))::BIGINT AS hits,
        count(*) FILTER (len({sql.TRUE_FEATURES}) = 0) AS no_feature
    FROM accidents LEFT JOIN state_centroids USING (state)
    GROUP BY ALL
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null rate and cardinality of each column by year."""
    return quality.column_profile(read_input(spark, data_dir, "accidents"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT year(start_time) AS year, '{name}' AS column_name, count(*) AS records,
        records - count({name}) AS nulls, (records - count({name})) / records AS null_share,
        count(DISTINCT {name}) AS distinct_values
    FROM accidents GROUP BY year
    """ for name in RECORD_COLUMNS)


def record_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List record-level rule violations that would break or distort the summaries and maps."""
    return quality.record_quality_audit(*_read_accidents_and_centroids(spark, data_dir))


RECORD_QUALITY_AUDIT_SQL = f"""
    SELECT record_id, id, 'no_start_time' AS rule FROM accidents WHERE start_time IS NULL
    UNION ALL SELECT record_id, id, 'ends_before_start' FROM accidents WHERE end_time < start_time
    UNION ALL SELECT record_id, id, 'unknown_state'
    FROM accidents ANTI JOIN state_centroids USING (state)
    UNION ALL SELECT record_id, id, 'no_weather'
    FROM accidents WHERE coalesce(weather_condition, '') = ''
    UNION ALL SELECT record_id, id, 'bad_position' FROM accidents WHERE {sql.HAS_VALID_POSITION} IS NOT TRUE
    UNION ALL SELECT record_id, id, 'repeated_id' FROM accidents WHERE id IS NOT NULL
    QUALIFY record_id > min(record_id) OVER (PARTITION BY id)
"""


def nearest_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a state for accidents with no matching centroid, which the heatmap puts at (0, 0)."""
    return quality.nearest_state_repair(*_read_accidents_and_centroids(spark, data_dir))


NEAREST_STATE_REPAIR_SQL = f"""
    SELECT record_id, state, coalesce(by_code, by_position) AS suggested_state,
        CASE WHEN by_code NOT NULL THEN 'code' WHEN by_position NOT NULL THEN 'nearest'
            ELSE 'none' END AS basis
    FROM (
        SELECT record_id, a.state,
            (SELECT c.state FROM state_centroids c
                WHERE c.state = {sql.upper("trim(a.state, ' ')")}) AS by_code,
            (SELECT c.state FROM state_centroids c WHERE {sql.HAS_VALID_POSITION}
                ORDER BY {sql.distance_km("start_lat", "start_lng", "lat", "lon")}, c.state
                LIMIT 1) AS by_position
        FROM accidents a ANTI JOIN state_centroids USING (state)
    )
"""
