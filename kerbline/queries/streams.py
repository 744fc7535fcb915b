"""Streaming jobs. Each processes all available input as a stream and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs.offers import offer_outcomes
from kerbline.queries import sql_parts as sql
from kerbline.queries.offers import CHECKED_OFFERS_SQL
from kerbline.sources.inputs import read_input, stream_input
from kerbline.sources.tables import LOCATION, STATES, WEATHER
from kerbline.sources.warehouse import create_scratch_warehouse
from kerbline.streaming import activity, feed, offers, summaries


def stream_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the states summary from the accident stream."""
    warehouse = create_scratch_warehouse(spark)
    accidents = stream_input(spark, data_dir, "accidents")
    centroids = read_input(spark, data_dir, "state_centroids")
    summaries.stream_state_counts(warehouse, accidents, centroids).awaitTermination()
    return warehouse.refresh().read(STATES)


STREAM_STATE_COUNTS_SQL = sql.states_summary(sql.DATED_ACCIDENTS)


def stream_weather_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weather summary and its shares from the accident stream."""
    warehouse = create_scratch_warehouse(spark)
    accidents = stream_input(spark, data_dir, "accidents")
    summaries.stream_weather_shares(warehouse, accidents).awaitTermination()
    return warehouse.refresh().read(WEATHER)


STREAM_WEATHER_SHARES_SQL = sql.weather_summary(sql.DATED_ACCIDENTS)


def stream_corrected_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update road-feature shares from the feed, retracting counts superseded by corrections."""
    warehouse = create_scratch_warehouse(spark)
    messages = stream_input(spark, data_dir, "accident_updates")
    feed.stream_corrected_locations(warehouse, messages).awaitTermination()
    return warehouse.refresh().read(LOCATION)


STREAM_CORRECTED_LOCATIONS_SQL = f"""
    SELECT * FROM ({sql.location_summary(sql.LATEST_MESSAGES)}) WHERE year IS NOT NULL
"""


def stream_dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed into a log with each message's arrival delay."""
    warehouse = create_scratch_warehouse(spark)
    messages = stream_input(spark, data_dir, "accident_updates")
    feed.stream_dedupe_updates(warehouse, messages).awaitTermination()
    message_log = warehouse.refresh().read(feed.MESSAGE_LOG)
    return message_log.select(
        "update_id", "id", "received_at", "start_time", "delay_seconds", "reopens_year"
    )


STREAM_DEDUPE_UPDATES_SQL = f"""
    SELECT DISTINCT update_id, id, received_at, start_time,
        {sql.whole_seconds("start_time", "received_at")} AS delay_seconds,
        year(start_time) < year(received_at) AS reopens_year
    FROM accident_updates
"""


def stream_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed accidents per state over a seven-day sliding window."""
    warehouse = create_scratch_warehouse(spark)
    accidents = stream_input(spark, data_dir, "accidents")
    activity.stream_weekly_counts(warehouse, accidents).awaitTermination()
    return warehouse.refresh().read(activity.WEEKLY_COUNTS)


STREAM_WEEKLY_COUNTS_SQL = f"""
    SELECT state, start_time::DATE - back::INTEGER AS first_day, count(*) AS count,
        count(*) FILTER (severity IN (3, 4)) AS severe
    FROM (SELECT state, start_time, severity, unnest(range(7)) AS back FROM {sql.DATED_ACCIDENTS})
    GROUP BY ALL
"""


def stream_county_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the accident stream by county to detect bursts of accidents."""
    warehouse = create_scratch_warehouse(spark)
    accidents = stream_input(spark, data_dir, "accidents")
    activity.stream_county_runs(warehouse, accidents).awaitTermination()
    return activity.county_bursts(warehouse.refresh())


STREAM_COUNTY_BURSTS_SQL = f"""
    WITH gaps AS (
        SELECT state, county, start_time, severity, start_time - lag(start_time)
            OVER (PARTITION BY state, county ORDER BY start_time) AS gap
        FROM {sql.DATED_ACCIDENTS} WHERE state IS NOT NULL AND county IS NOT NULL
    ),
    runs AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY state, county ORDER BY start_time) AS run
        FROM gaps
    )
    SELECT state, county, min(start_time) AS first_start, max(start_time) AS last_start,
        count(*) AS count, max(severity) AS max_severity
    FROM runs GROUP BY state, county, run HAVING count(*) >= 3
"""


def stream_validated_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming summary document to its table or to quarantine, and count both."""
    warehouse = create_scratch_warehouse(spark)
    documents = stream_input(spark, data_dir, "summary_offers")
    offers.stream_validated_sink(warehouse, documents).awaitTermination()
    return offer_outcomes(warehouse.refresh())


STREAM_VALIDATED_SINK_SQL = f"""
    SELECT target_name, count(*) FILTER (valid) AS stored,
        count(*) FILTER (NOT valid) AS quarantined
    FROM ({CHECKED_OFFERS_SQL}) GROUP BY target_name
"""
