"""Record linkage for duplicate reports and secondary accidents."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, floor, least, lit

from kerbline.functions.clock import MINUTE, SECOND, clock_micros, floor_divide
from kerbline.operators.aggregates import count_by_key
from kerbline.operators.filters import filter_not_null
from kerbline.operators.graphs import connected_components, find_tree_roots
from kerbline.operators.grid import AXES, SearchRange
from kerbline.operators.proximity import find_latest_open_nearby, find_nearby_pairs
from kerbline.operators.skew import salted_join
from kerbline.plans.corrections import find_duplicate_records
from kerbline.plans.maps import filter_valid_position_and_time
from kerbline.sources.scratch import materialize

# Radius and time window for matching reports of the same accident across sources.
DUPLICATE_REPORT_RANGE = SearchRange(
    radius_km=0.2, earliest=-10 * MINUTE, latest=10 * MINUTE
)

# Radius and start time window for matching a secondary accident to its primary.
SECONDARY_ACCIDENT_RANGE = SearchRange(
    radius_km=1.0, earliest=-60 * MINUTE, latest=-10 * MINUTE - 1
)

# Space-time buckets with at least this many reports from one source link through a representative.
_DENSE_REPORT_THRESHOLD = 8


def _select_events(accidents: DataFrame, *columns: str) -> DataFrame:
    return filter_valid_position_and_time(accidents).select(
        "record_id",
        col("start_lat").alias("lat"),
        col("start_lng").alias("lng"),
        clock_micros(col("start_time")).alias("at"),
        *columns,
    )


def duplicate_report_pairs(
    accidents: DataFrame, reach: SearchRange = DUPLICATE_REPORT_RANGE
) -> DataFrame:
    """Return all record pairs from different sources that likely describe the same accident."""
    reports = _select_events(filter_not_null(accidents, "source"), "source")
    # Searching only forward in time yields each pair once, unless the start times are equal.
    pairs = find_nearby_pairs(
        reports, reports, replace(reach, earliest=0), unlike=["source"]
    )
    return pairs.filter("at < other_at OR record_id < other_record_id").selectExpr(
        "least(record_id, other_record_id) AS first_record_id",
        "greatest(record_id, other_record_id) AS second_record_id",
        f"abs(other_at - at) div {SECOND} AS gap_seconds",
        "distance_km",
    )


def incident_groups(
    accidents: DataFrame, reach: SearchRange = DUPLICATE_REPORT_RANGE
) -> DataFrame:
    """Assign each record to an incident: a connected component of shared ids and duplicate reports.

    ``incident_id`` is the incident's lowest record id and ``reports`` is its record count.
    """
    edges = _build_duplicate_id_edges(accidents).union(
        _build_duplicate_report_edges(accidents, reach)
    )
    components = connected_components(edges)
    incidents = components.groupBy("component").agg(
        F.min("node").alias("incident_id"), count("*").alias("reports")
    )
    assignments = salted_join(
        components, materialize(incidents), "component", "reports", "node"
    )
    return accidents.join(assignments, col("record_id") == col("node"), "left").select(
        "record_id",
        coalesce("incident_id", "record_id").alias("incident_id"),
        coalesce("reports", lit(1)).alias("reports"),
    )


def _build_duplicate_id_edges(accidents: DataFrame) -> DataFrame:
    """Build an edge between each duplicate and the first record with the same id."""
    return find_duplicate_records(accidents).selectExpr("first AS a", "record_id AS b")


def _build_duplicate_report_edges(
    accidents: DataFrame, reach: SearchRange
) -> DataFrame:
    """Build a sparse edge list with the same connectivity as all duplicate report pairs.

    The pair count grows quadratically in dense areas, so each dense bucket gets one
    representative. Matching against representatives merges most of the area into a few components.
    Only reports in different components then need to be compared to keep the result exact.
    """
    reports = materialize(
        _select_events(filter_not_null(accidents, "source"), "source")
    )
    buckets = reports.groupBy(
        floor(col("lat") / (reach.degrees / 2)),
        floor(col("lng") / (reach.degrees / 2)),
        floor_divide(col("at"), reach.latest + 1),
        "source",
    ).agg(F.min("record_id").alias("record_id"), count("*").alias("count"))
    representatives = materialize(
        buckets.filter(col("count") >= _DENSE_REPORT_THRESHOLD).select("record_id")
    )

    edge_exprs = ["record_id AS a", "other_record_id AS b"]
    if representatives.isEmpty():
        return (
            find_nearby_pairs(reports, reports, reach, ["source"])
            .selectExpr(*edge_exprs)
            .filter("a < b")
        )

    seed_pairs = find_nearby_pairs(
        reports, reports.join(representatives, "record_id"), reach, ["source"]
    )
    components = connected_components(seed_pairs.selectExpr(*edge_exprs)).toDF(
        "record_id", "group"
    )
    # Skip pairs with the same "party" value: they are already connected or share a source.
    group_columns = {
        "party": coalesce(col("group").cast("string"), concat(lit("from "), "source")),
        "group": coalesce("group", "record_id"),
    }
    labeled = materialize(
        reports.join(components, "record_id", "left").withColumns(group_columns)
    )
    cross_group_pairs = find_nearby_pairs(labeled, labeled, reach, ["source", "party"])
    intra_group_edges = labeled.selectExpr("group AS a", "record_id AS b").filter(
        "a != b"
    )
    return intra_group_edges.union(
        cross_group_pairs.select("group", "other_group").filter("group < other_group")
    )


def secondary_accidents(
    accidents: DataFrame, reach: SearchRange = SECONDARY_ACCIDENT_RANGE
) -> DataFrame:
    """Return accidents that started near an earlier accident that had not yet been cleared.

    The primary accident is the one among those ``candidates`` with the latest start time. Records
    with identical coordinates and start time share a single lookup.
    """
    events = _select_events(accidents, "end_time")
    # Capping end times at the search window groups more records without changing the result.
    capped_end = least(clock_micros(col("end_time")), col("at") - reach.earliest + 1)
    candidates = materialize(
        filter_not_null(events, "end_time")
        .withColumn("until", capped_end)
        .filter(col("until") > col("at") - reach.latest)
        .groupBy(*AXES, "until")
        .agg(F.min("record_id").alias("number"), count("*").alias("count"))
    )
    return events.join(
        materialize(find_latest_open_nearby(events, candidates, reach)), AXES
    ).selectExpr(
        "record_id",
        "other_number AS primary_record_id",
        f"(at - other_at) div {SECOND} AS gap_seconds",
        "distance_km",
        "count AS candidates",
    )


def secondary_chains(
    accidents: DataFrame, reach: SearchRange = SECONDARY_ACCIDENT_RANGE
) -> DataFrame:
    """Return the root accident, depth and chain size for each secondary accident."""
    edges = secondary_accidents(accidents, reach).selectExpr(
        "record_id AS node", "primary_record_id AS parent"
    )
    roots = find_tree_roots(edges)
    chain_counts = materialize(count_by_key(roots, "root"))
    return salted_join(
        roots, chain_counts, "root", size="count", spread_by="node"
    ).selectExpr(
        "node AS record_id",
        "root AS root_record_id",
        "depth",
        "count + 1 AS chain_size",
    )
