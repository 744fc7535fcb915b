"""Detection of duplicate reports and secondary accidents."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import incidents
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input

# Self-join records with valid coordinates that start on the same or adjacent days.
_CANDIDATE_PAIRS_JOIN = f"""(SELECT * FROM accidents WHERE {sql.HAS_VALID_POSITION}) a JOIN (
    SELECT *, start_time::DATE + unnest([-1, 0, 1]) AS day FROM accidents WHERE {sql.HAS_VALID_POSITION}
) b ON a.start_time::DATE = b.day"""
_DISTANCE_KM = sql.distance_km(
    "a.start_lat", "a.start_lng", "b.start_lat", "b.start_lng"
)
_GAP_SECONDS = "abs(epoch_us(a.start_time) - epoch_us(b.start_time)) // 1000000"


def duplicate_report_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of records from different providers that likely report the same accident."""
    return incidents.duplicate_report_pairs(read_input(spark, data_dir, "accidents"))


DUPLICATE_REPORT_PAIRS_SQL = f"""
    SELECT a.record_id AS first_record_id, b.record_id AS second_record_id,
        {_GAP_SECONDS} AS gap_seconds, {_DISTANCE_KM} AS distance_km
    FROM {_CANDIDATE_PAIRS_JOIN}
    WHERE a.record_id < b.record_id AND a.source <> b.source AND distance_km <= 0.2
        AND b.start_time >= a.start_time - INTERVAL 10 MINUTE
        AND b.start_time <= a.start_time + INTERVAL 10 MINUTE
"""


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records linked by a shared id or a duplicate report into incidents."""
    return incidents.incident_groups(read_input(spark, data_dir, "accidents"))


INCIDENT_GROUPS_SQL = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({DUPLICATE_REPORT_PAIRS_SQL}),
    links(record_id, other) AS MATERIALIZED (
        SELECT first_record_id, second_record_id FROM pairs
        UNION ALL SELECT second_record_id, first_record_id FROM pairs
        UNION ALL SELECT a.record_id, b.record_id FROM accidents a JOIN accidents b USING (id)
    ),
    reached(record_id, origin) AS (
        SELECT record_id, record_id FROM accidents
        UNION SELECT other, origin FROM reached JOIN links USING (record_id) WHERE origin < other
    )
    SELECT record_id, min(origin) AS incident_id,
        count(*) OVER (PARTITION BY min(origin)) AS reports
    FROM reached GROUP BY record_id
"""


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that occurred near an earlier accident that was still open."""
    return incidents.secondary_accidents(read_input(spark, data_dir, "accidents"))


SECONDARY_ACCIDENTS_SQL = f"""
    SELECT a.record_id, b.record_id AS primary_record_id, {_GAP_SECONDS} AS gap_seconds,
        {_DISTANCE_KM} AS distance_km, count(*) OVER (PARTITION BY a.record_id) AS candidates
    FROM {_CANDIDATE_PAIRS_JOIN}
    WHERE b.end_time > a.start_time AND distance_km <= 1
        AND b.start_time >= a.start_time - INTERVAL 60 MINUTE
        AND b.start_time < a.start_time - INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY b.start_time DESC, b.record_id) = 1
"""


def secondary_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each secondary accident to the root accident of its chain."""
    return incidents.secondary_chains(read_input(spark, data_dir, "accidents"))


SECONDARY_CHAINS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED ({SECONDARY_ACCIDENTS_SQL}),
    chains(record_id, root_record_id, depth) AS (
        SELECT record_id, primary_record_id, 1::BIGINT FROM links
        WHERE primary_record_id NOT IN (SELECT record_id FROM links)
        UNION ALL
        SELECT links.record_id, root_record_id, depth + 1
        FROM chains JOIN links ON links.primary_record_id = chains.record_id
    )
    SELECT *, 1 + count(*) OVER (PARTITION BY root_record_id) AS chain_size FROM chains
"""
