"""Jobs that deduplicate accidents and apply the feed of new and corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.jobs import corrections as jobs
from kerbline.jobs import summaries
from kerbline.jobs.accidents import store_accidents
from kerbline.jobs.dashboard import publish_dashboard
from kerbline.jobs.derived import store_latest
from kerbline.queries import sql_parts as sql
from kerbline.records import INCOMPLETE_YEAR
from kerbline.sources.inputs import read_input
from kerbline.sources.warehouse import Warehouse, create_scratch_warehouse


def dedupe_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by accident id and write the most recently loaded record for each."""
    return store_latest(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "accidents")
    )


DEDUPE_ACCIDENTS_SQL = """
    SELECT *, CASE WHEN id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY id) END AS versions
    FROM accidents
    QUALIFY id IS NULL OR record_id = max(record_id) OVER (PARTITION BY id)
"""


def upsert_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accidents table, then upsert the update feed into it."""
    warehouse = create_scratch_warehouse(spark)
    store_accidents(warehouse, read_input(spark, data_dir, "accidents"))
    return jobs.upsert_accidents(
        warehouse, read_input(spark, data_dir, "accident_updates")
    )


UPSERT_ACCIDENTS_SQL = f"""
    SELECT record_id, NULL::BIGINT AS update_id, * EXCLUDE (record_id)
    FROM accidents ANTI JOIN accident_updates USING (id)
    UNION ALL
    SELECT NULL, * EXCLUDE (received_at) FROM {sql.LATEST_MESSAGES}
"""


def merge_weather_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather summary, then incrementally update it with count deltas from the feed."""
    warehouse = create_scratch_warehouse(spark)
    accidents = read_input(spark, data_dir, "accidents")
    summaries.append_weather(warehouse, accidents)
    feed = read_input(spark, data_dir, "accident_updates")
    return jobs.merge_weather_shares(warehouse, accidents, feed)


MERGE_WEATHER_SHARES_SQL = f"""
    WITH corrected AS ({UPSERT_ACCIDENTS_SQL})
    SELECT * FROM ({sql.weather_summary("corrected")}) WHERE year IS NOT NULL
"""


def backfill_state_counts(
    spark: SparkSession, data_dir: str, year: int = INCOMPLETE_YEAR
) -> DataFrame:
    """Write the states summary, then backfill one year from corrected records."""
    warehouse = create_scratch_warehouse(spark)
    accidents = read_input(spark, data_dir, "accidents")
    centroids = read_input(spark, data_dir, "state_centroids")
    summaries.append_states(warehouse, accidents, centroids)
    feed = read_input(spark, data_dir, "accident_updates")
    return jobs.backfill_state_counts(warehouse, accidents, feed, centroids, year)


BACKFILL_STATE_COUNTS_SQL = f"""
    WITH corrected AS ({UPSERT_ACCIDENTS_SQL})
    SELECT * FROM ({sql.states_summary("accidents")}) WHERE year <> 2023
    UNION ALL
    SELECT * FROM ({sql.states_summary("corrected")}) WHERE year = 2023
"""


def _build_warehouse_with_summaries(
    spark: SparkSession, data_dir: str, centroids: DataFrame
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    store_accidents(warehouse, read_input(spark, data_dir, "accidents"))
    summaries.refresh_from_store(warehouse, centroids)
    return warehouse


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three feed batches, with a full refresh and a replay, then publish the dashboard."""
    centroids = read_input(spark, data_dir, "state_centroids")
    warehouse = _build_warehouse_with_summaries(spark, data_dir, centroids)
    feed = read_input(spark, data_dir, "accident_updates")
    hour = F.hour("received_at")
    night_batch, day_batch, evening_batch = (
        feed.filter(hour.between(start, start + 7)) for start in (0, 8, 16)
    )
    jobs.apply_feed_batch(warehouse, evening_batch, centroids)
    summaries.refresh_from_store(warehouse, centroids)
    for batch in (day_batch, day_batch, night_batch):
        jobs.apply_feed_batch(warehouse, batch, centroids)
    return publish_dashboard(warehouse, year=None)


_CORRECTED_CTE = (
    f"corrected AS (FROM ({UPSERT_ACCIDENTS_SQL}) WHERE start_time IS NOT NULL)"
)

FEED_TO_DASHBOARD_SQL = (
    f"WITH {_CORRECTED_CTE} {sql.dashboard_datasets('corrected', 'true')}"
)


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect summary drift after appending duplicate totals and upserting the feed."""
    centroids = read_input(spark, data_dir, "state_centroids")
    warehouse = _build_warehouse_with_summaries(spark, data_dir, centroids)
    summaries.append_totals(warehouse, read_input(spark, data_dir, "accidents"))
    jobs.upsert_accidents(warehouse, read_input(spark, data_dir, "accident_updates"))
    return summaries.detect_summary_drift(warehouse, centroids)


SUMMARY_DRIFT_SQL = f"""
    WITH {_CORRECTED_CTE}, compared AS (
        SELECT coalesce(s.summary, e.summary) AS summary, coalesce(s.year, e.year) AS year,
            coalesce(s.label, e.label) AS label, coalesce(s.lat, e.lat) AS lat,
            coalesce(s.lon, e.lon) AS lon,
            CASE WHEN s.count IS NULL THEN 'missing' WHEN e.count IS NULL THEN 'leftover'
                WHEN s.summary = 'totals' THEN 'doubled' WHEN s.count <> e.count THEN 'wrong_count'
                WHEN abs(s.perc - e.perc) > 1e-9 * e.perc THEN 'wrong_share' END AS problem,
            (CASE WHEN s.count IS NULL THEN 0 WHEN s.summary = 'totals' THEN 2 ELSE 1 END)::BIGINT
                AS copies,
            copies * coalesce(s.count, 0) AS stored_count, coalesce(e.count, 0) AS expected_count
        FROM ({sql.all_summaries(sql.DATED_ACCIDENTS)}) s
        FULL JOIN ({sql.all_summaries("corrected")}) e
            ON s.summary = e.summary AND s.year = e.year AND s.label IS NOT DISTINCT FROM e.label
            AND s.lat IS NOT DISTINCT FROM e.lat AND s.lon IS NOT DISTINCT FROM e.lon
    )
    FROM compared WHERE problem IS NOT NULL
"""
