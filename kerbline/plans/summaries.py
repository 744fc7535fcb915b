"""The four yearly summaries: totals, states, weather and road features.

Records are not deduplicated. Records without a start time are counted under a null year, which
the summary tables later reject, so nothing is dropped silently.

Each summary aggregates raw values before transforming them. Weather string normalization and
state lookups therefore run once per distinct value and year rather than once per record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from kerbline.functions.clock import event_year
from kerbline.operators.aggregates import count_by_key, share_of_partition, sum_counts
from kerbline.operators.centroids import state_centroid_lookup
from kerbline.operators.reshape import explode_conditions, union_all
from kerbline.records import FEATURE_BY_FLAG, ROAD_FEATURES

STACKED_COLUMNS = {
    "year": "bigint",
    "label": "string",
    "lat": "double",
    "lon": "double",
    "count": "bigint",
    "perc": "double",
}


def yearly_totals(accidents: DataFrame) -> DataFrame:
    """Count accidents per year."""
    return count_by_key(accidents, event_year())


def state_counts(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count accidents per year and state centroid. All unknown states map to (0, 0)."""
    return states_of_tally(count_by_key(accidents, event_year(), "state"), centroids)


def weather_shares(accidents: DataFrame) -> DataFrame:
    """Count occurrences of each weather label per year, with their share of the yearly total."""
    return weather_of_tally(count_by_key(accidents, event_year(), "weather_condition"))


def location_shares(accidents: DataFrame) -> DataFrame:
    """Count occurrences of each road feature per year, with their share of the yearly total."""
    return location_shares_from_counts(tally(accidents, event_year()))


def tally(accidents: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate by ``keys`` into a record ``count`` and one count column per road feature."""
    feature_counts = [
        expr(f"count_if({flag}) AS {name}") for flag, name in FEATURE_BY_FLAG.items()
    ]
    return accidents.groupBy(*keys).agg(F.count("*").alias("count"), *feature_counts)


def states_of_tally(counts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build the states summary from counts grouped by at least year and state."""
    return sum_counts(state_centroid_lookup(counts, centroids), "year", "lat", "lon")


def weather_of_tally(counts: DataFrame) -> DataFrame:
    """Build the weather summary from counts grouped by at least year and raw weather string."""
    return share_of_partition(count_weather_labels(counts, ["year"]))


def location_shares_from_counts(counts: DataFrame) -> DataFrame:
    """Build the road feature summary from ``tally`` output grouped by at least year."""
    return share_of_partition(count_road_features(counts, ["year"]))


def count_weather_labels(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode raw weather strings into labels and sum ``count`` by ``keys`` and ``condition``."""
    return sum_counts(explode_conditions(counts), *keys, "condition")


def count_road_features(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot ``tally`` output and sum ``count`` by ``keys`` and ``location``, skipping zeros."""
    feature_counts = counts.unpivot(
        list(keys), list(ROAD_FEATURES), "location", "count"
    )
    return sum_counts(feature_counts.filter("count != 0"), *keys, "location")


def signed_tally(changes: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate like ``tally``, weighting each record by its ``count`` of 1 or -1."""
    feature_deltas = [
        expr(f"sum(IF({flag}, count, 0)) AS {name}")
        for flag, name in FEATURE_BY_FLAG.items()
    ]
    return changes.groupBy(*keys).agg(F.sum("count").alias("count"), *feature_deltas)


def apply_deltas(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Add signed counts to a summary, drop the rows that reach 0 and recompute any shares.

    Retracting more than a row's count is an error: the summary cannot have counted those records.
    """
    keys = [name for name in summary.columns if name not in ("count", "perc")]
    combined = union_all([summary, changes.withColumn("change", col("count"))])
    error_sql = (
        "raise_error('a change takes back more than the summary holds; refresh it')"
    )
    count = expr(
        f"IF(sum(count) < 0 AND sum(change) < 0, {error_sql}, sum(count)) AS count"
    )
    merged = combined.groupBy(*keys).agg(count).filter("count != 0")
    return share_of_partition(merged) if "perc" in summary.columns else merged


def diff_summaries(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two unions of summaries and return each mismatched key with its first ``problem``."""
    keys = ["summary", "year", "label", "lat", "lon"]
    expected_renamed = expected.withColumnsRenamed(
        {"count": "due_count", "perc": "due_perc"}
    )
    compared = (
        union_all([stored, expected_renamed])
        .groupBy(*keys)
        .agg(
            expr("count(count) AS copies"),
            expr("coalesce(sum(count), 0) AS stored_count"),
            expr("coalesce(sum(due_count), 0) AS expected_count"),
            expr(
                "abs(max(perc) - max(due_perc)) > 1e-9 * max(due_perc) AS share_is_off"
            ),
        )
    )
    problem = (
        when(col("copies") == 0, "missing")
        .when(col("expected_count") == 0, "leftover")
        .when(col("copies") > 1, "doubled")
        .when(col("stored_count") != col("expected_count"), "wrong_count")
        .when(col("share_is_off"), "wrong_share")
    )
    count_columns = "copies", "stored_count", "expected_count"
    return compared.select(*keys, problem.alias("problem"), *count_columns).filter(
        "problem IS NOT NULL"
    )


def union_summaries(summaries: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union summaries or their views, recording each one's name in ``name_column``.

    Weather labels and road features share the column ``label``.
    """
    column_renames = {"condition": "label", "location": "label"}
    return union_all(
        [
            df.withColumnsRenamed(column_renames).withColumn(name_column, lit(name))
            for name, df in summaries.items()
        ]
    )
