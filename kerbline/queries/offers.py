"""Validation checks and sinks for offers (documents submitted to the summary tables)."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs import offers as jobs
from kerbline.plans import offers
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input
from kerbline.sources.warehouse import create_scratch_warehouse

_OFFERS = sql.documents("summary_offers")

_DECLARED_FIELDS = """(VALUES
    ('totals', 'year', 'long', true), ('totals', 'count', 'long', true),
    ('states', 'year', 'long', true), ('states', 'lat', 'double', true),
    ('states', 'lon', 'double', true), ('states', 'count', 'long', true),
    ('weather', 'year', 'long', true), ('weather', 'condition', 'string', true),
    ('weather', 'count', 'long', true), ('weather', 'perc', 'double', true),
    ('location', 'year', 'long', true), ('location', 'location', 'string', true),
    ('location', 'count', 'long', true), ('location', 'perc', 'double', false)
) AS declared(target_name, field, expected, required)"""


def _field_kind_sql(field: str) -> str:
    return sql.kind(f"body -> '/{field}'")


CHECKED_OFFERS_SQL = f"""
    SELECT offer_id, batch_id, target_name, body,
        {_field_kind_sql("year")} = 'long' AND {_field_kind_sql("count")} = 'long' AND CASE target_name
            WHEN 'totals' THEN true
            WHEN 'states' THEN {_field_kind_sql("lat")} = 'double' AND {_field_kind_sql("lon")} = 'double'
            WHEN 'weather' THEN {_field_kind_sql("condition")} = 'string' AND {_field_kind_sql("perc")} = 'double'
            WHEN 'location' THEN {_field_kind_sql("perc")} IN ('double', 'null')
                AND list_contains({sql.FEATURES}, coalesce(body ->> '/location', ''))
            ELSE false
        END AS valid
    FROM {_OFFERS}
"""

_VALUE_COLUMNS = """
    (body ->> '/year')::BIGINT AS year,
    CASE target_name WHEN 'weather' THEN body ->> '/condition'
        WHEN 'location' THEN body ->> '/location' END AS label,
    CASE WHEN target_name = 'states' THEN (body ->> '/lat')::DOUBLE END AS lat,
    CASE WHEN target_name = 'states' THEN (body ->> '/lon')::DOUBLE END AS lon,
    (body ->> '/count')::BIGINT AS count,
    CASE WHEN target_name IN ('weather', 'location') THEN (body ->> '/perc')::DOUBLE END AS perc
"""


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers missing each required field, per summary table."""
    return offers.missing_fields(read_input(spark, data_dir, "summary_offers"))


CHECK_REQUIRED_SQL = f"""
    SELECT target_name, field, count(offer_id) AS offers,
        count(offer_id) FILTER ({sql.kind("body -> ('/' || field)")} = 'null') AS violations
    FROM {_DECLARED_FIELDS} LEFT JOIN {_OFFERS} USING (target_name)
    WHERE required GROUP BY ALL
"""


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offer fields whose type does not match the target schema."""
    return offers.mistyped_fields(read_input(spark, data_dir, "summary_offers"))


CHECK_TYPES_SQL = f"""
    SELECT offer_id, target_name, field, expected, {sql.kind("body -> ('/' || field)")} AS found
    FROM {_DECLARED_FIELDS} JOIN {_OFFERS} USING (target_name)
    WHERE found NOT IN ('null', expected)
"""


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road feature names in offers that the location table does not allow."""
    return offers.unknown_locations(read_input(spark, data_dir, "summary_offers"))


CHECK_ENUM_SQL = f"""
    SELECT body ->> '/location' AS location, count(*) AS violations,
        count(DISTINCT batch_id) AS batches, min(offer_id) AS first_offer_id
    FROM {_OFFERS}
    WHERE target_name = 'location' AND {_field_kind_sql("location")} = 'string'
        AND NOT list_contains({sql.FEATURES}, location)
    GROUP BY ALL
"""


def validated_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only batches in which every offer is valid, and return the stored rows."""
    warehouse = create_scratch_warehouse(spark)
    jobs.accept_batches(warehouse, read_input(spark, data_dir, "summary_offers"))
    return jobs.read_stored_offers(warehouse).select(
        "offer_id",
        "batch_id",
        "target_name",
        "year",
        "label",
        "lat",
        "lon",
        "count",
        "perc",
    )


VALIDATED_SINK_SQL = f"""
    SELECT offer_id, batch_id, target_name, {_VALUE_COLUMNS}
    FROM (SELECT * FROM ({CHECKED_OFFERS_SQL}) QUALIFY bool_and(valid) OVER (PARTITION BY batch_id))
"""


def compact_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid offer, then compact the tables to the latest row for each key."""
    warehouse = create_scratch_warehouse(spark)
    jobs.accept_offers(warehouse, read_input(spark, data_dir, "summary_offers"))
    jobs.compact_summaries(warehouse)
    return jobs.read_stored_offers(warehouse).select(
        "target_name",
        "year",
        "label",
        "lat",
        "lon",
        "offer_id",
        "count",
        "perc",
        "copies",
    )


COMPACT_SUMMARIES_SQL = f"""
    SELECT target_name, year, label, lat, lon, offer_id, count, perc, count(*) OVER same AS copies
    FROM (SELECT offer_id, target_name, {_VALUE_COLUMNS} FROM ({CHECKED_OFFERS_SQL}) WHERE valid)
    WINDOW same AS (PARTITION BY target_name, year, label, lat, lon)
    QUALIFY offer_id = max(offer_id) OVER same
"""
