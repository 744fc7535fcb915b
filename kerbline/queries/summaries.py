"""Jobs that compute and store the yearly summaries."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs import export
from kerbline.jobs import summaries as jobs
from kerbline.plans.corrections import dedupe_accidents
from kerbline.plans.summaries import STACKED_COLUMNS, union_summaries
from kerbline.queries import sql_parts as sql
from kerbline.queries.corrections import DEDUPE_ACCIDENTS_SQL
from kerbline.sources.documents import parse_accident_documents
from kerbline.sources.inputs import read_input
from kerbline.sources.scratch import create_scratch_folder
from kerbline.sources.tables import SUMMARIES
from kerbline.sources.warehouse import create_scratch_warehouse


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per year and append them to the totals table."""
    return jobs.append_totals(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "accidents")
    )


YEARLY_TOTALS_SQL = sql.totals_summary("accidents")


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per year and state centroid and append them to the states table."""
    accidents = read_input(spark, data_dir, "accidents")
    centroids = read_input(spark, data_dir, "state_centroids")
    return jobs.append_states(create_scratch_warehouse(spark), accidents, centroids)


STATE_COUNTS_SQL = sql.states_summary("accidents")


def weather_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather labels per year, with their shares, and append them to the weather table."""
    return jobs.append_weather(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "accidents")
    )


WEATHER_SHARES_SQL = sql.weather_summary("accidents")


def location_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count road features per year, with their shares, and append them to the location table."""
    return jobs.append_locations(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "accidents")
    )


LOCATION_SHARES_SQL = sql.location_summary("accidents")


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four summaries in one run and return the stored rows."""
    warehouse = create_scratch_warehouse(spark)
    accidents = read_input(spark, data_dir, "accidents")
    jobs.refresh_summaries(
        warehouse, accidents, read_input(spark, data_dir, "state_centroids")
    )
    return jobs.read_stored_summaries(warehouse)


REFRESH_SUMMARIES_SQL = sql.all_summaries(sql.DATED_ACCIDENTS)


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summaries, re-export after deduplicating by ID, and read the Parquet directly."""
    warehouse = create_scratch_warehouse(spark)
    export_dir = create_scratch_folder(spark, "export").path
    accidents = read_input(spark, data_dir, "accidents")
    for records in (accidents, dedupe_accidents(accidents)):
        jobs.refresh_summaries(
            warehouse, records, read_input(spark, data_dir, "state_centroids")
        )
        export.export_summaries(warehouse, export_dir)
    summary_dfs = {
        table.name: spark.read.parquet(f"{export_dir}/{table.name}")
        for table in SUMMARIES
    }
    return union_summaries(summary_dfs, "summary").select("summary", *STACKED_COLUMNS)


EXPORT_SUMMARIES_SQL = f"""
    WITH latest AS (FROM ({DEDUPE_ACCIDENTS_SQL}) WHERE start_time IS NOT NULL)
    {sql.all_summaries("latest")}
"""


def append_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append totals from the accidents table and the document dump, then sum them per year."""
    warehouse = create_scratch_warehouse(spark)
    docs = read_input(spark, data_dir, "accident_docs")
    jobs.append_totals(warehouse, read_input(spark, data_dir, "accidents"))
    jobs.append_totals(warehouse, parse_accident_documents(docs, ["start_time"]))
    return jobs.aggregate_yearly_totals(warehouse)


APPEND_DELIVERY_TOTALS_SQL = f"""
    WITH dumped AS (
        SELECT {sql.json_time("Start_Time")} AS start_time FROM {sql.documents("accident_docs")}
    )
    SELECT year, count(*) AS stored_rows, sum(count)::BIGINT AS count
    FROM ({sql.totals_summary("accidents")} UNION ALL {sql.totals_summary("dumped")})
    WHERE year IS NOT NULL GROUP BY year
"""
