"""Data quality reports on record completeness and validity, and their impact on the summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    size,
    struct,
    trim,
    when,
)

from kerbline.functions.accident import has_valid_location, road_features
from kerbline.functions.clock import event_year
from kerbline.functions.text import ascii_upper, is_non_empty
from kerbline.functions.weather import BENIGN_WEATHER_LABELS, weather_labels
from kerbline.operators.aggregates import count_by_key, scalar_aggregate
from kerbline.operators.centroids import (
    collect_centroids,
    nearest_state,
    state_centroid_lookup,
    with_known_state,
)
from kerbline.operators.reshape import union_all
from kerbline.operators.validation import failed_checks
from kerbline.plans.corrections import find_duplicate_records
from kerbline.records import FEATURE_BY_FLAG, RECORD_COLUMNS


def enrich_accidents(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each record's summary dimensions: year, centroid, weather labels and road features."""
    return state_centroid_lookup(accidents, centroids).select(
        "record_id",
        event_year(),
        "lat",
        "lon",
        weather_labels(col("weather_condition")).alias("conditions"),
        road_features().alias("locations"),
    )


def summary_coverage(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count accidents per year that the summaries mislocate, omit, hide or count more than once."""
    feature_count = F.expr(" + ".join(f"IF({flag}, 1, 0)" for flag in FEATURE_BY_FLAG))
    counts = count_by_key(
        accidents,
        event_year(),
        "state",
        "weather_condition",
        feature_count.alias("features"),
    )
    labels = col("labels")
    metrics = {
        "accidents": lit(1),
        "unknown_state": ~col("known_state"),
        "no_weather": size(labels) == 0,
        "mentions": size(labels),
        "hidden_mentions": size(
            F.filter(labels, lambda label: label.isin(*BENIGN_WEATHER_LABELS))
        ),
        "hits": col("features"),
        "no_feature": col("features") == 0,
    }
    sums = [
        F.sum(expr.cast("bigint") * col("count")).alias(name)
        for name, expr in metrics.items()
    ]
    return (
        with_known_state(counts, centroids)
        .withColumn("labels", weather_labels(col("weather_condition")))
        .groupBy("year")
        .agg(*sums)
    )


def column_profile(accidents: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per year and record column.

    Columns of the same type are unpivoted together, which avoids casting values to strings
    while still reading each column only once.
    """
    with_year = accidents.withColumn("year", event_year())
    null_count = F.sum(when(isnull("value"), col("count")).otherwise(0))
    metrics = [
        F.sum("count").alias("records"),
        null_count.alias("nulls"),
        (null_count / F.sum("count")).alias("null_share"),
        count("value").alias("distinct_values"),
    ]
    profiles = []
    for column_type in dict.fromkeys(RECORD_COLUMNS.values()):
        columns = [
            name for name, dtype in RECORD_COLUMNS.items() if dtype == column_type
        ]
        unpivoted = with_year.unpivot("year", columns, "column_name", "value")
        value_counts = count_by_key(unpivoted, "year", "column_name", "value")
        profiles.append(value_counts.groupBy("year", "column_name").agg(*metrics))
    return union_all(profiles)


def record_quality_audit(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return one row per record and failed ``rule``, for issues that affect a summary or map."""
    rules = {
        "no_start_time": isnull("start_time"),
        "ends_before_start": col("end_time") < col("start_time"),
        "unknown_state": ~col("known_state"),
        "no_weather": ~is_non_empty(col("weather_condition")),
        "bad_position": ~has_valid_location(),
    }
    violations = with_known_state(accidents, centroids).select(
        "record_id", "id", explode(failed_checks(rules)).alias("rule")
    )
    duplicates = find_duplicate_records(accidents).selectExpr(
        "record_id", "id", "'repeated_id' AS rule"
    )
    return violations.unionByName(duplicates)


def nearest_state_repair(accidents: DataFrame, centroids: DataFrame) -> DataFrame:
    """Suggest a state for each record with an unknown state code.

    The ``basis`` is ``code`` if the normalized code matches a known state, ``nearest`` if the
    nearest centroid is used, and ``none`` otherwise.
    """
    known_states = [centroid.state for centroid in collect_centroids(centroids)]
    centroid_array = scalar_aggregate(
        centroids, collect_list(struct("state", "lat", "lon"))
    )
    code = ascii_upper(trim("state"))
    basis = (
        when(code.isin(known_states), "code")
        .when(has_valid_location(), "nearest")
        .otherwise("none")
    )
    nearest = nearest_state(col("start_lat"), col("start_lng"), col("points"))
    suggestion = when(col("basis") == "code", code).when(
        col("basis") == "nearest", nearest
    )
    return (
        accidents.join(centroids, "state", "left_anti")
        .withColumns({"basis": basis, "points": centroid_array})
        .select("record_id", "state", suggestion.alias("suggested_state"), "basis")
    )
