"""Analyses of weather conditions in accident records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    col,
    concat,
    count,
    count_if,
    desc,
    length,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from kerbline.functions.accident import is_night, has_valid_severity, is_severe
from kerbline.functions.clock import HOUR, clock_micros, event_year
from kerbline.functions.text import is_non_empty
from kerbline.functions.weather import weather_labels
from kerbline.operators.aggregates import (
    count_by_key,
    scalar_aggregate,
    share_of_partition,
    sum_counts,
    top_per_group,
)
from kerbline.operators.asof import asof_join_nearest
from kerbline.operators.filters import (
    exclude_conditions,
    filter_non_empty,
    filter_not_null,
)
from kerbline.operators.itemsets import find_frequent_itemsets
from kerbline.operators.reshape import explode_conditions
from kerbline.operators.spelling import suggest_spellings
from kerbline.plans.summaries import count_road_features, count_weather_labels, tally
from kerbline.records import FEATURE_BY_FLAG
from kerbline.sources.scratch import checkpoint


def top_conditions_by_state(accidents: DataFrame, size: int = 3) -> DataFrame:
    """Return the top non-hidden weather labels per state and year, with share of all mentions."""
    filtered = filter_not_null(accidents, "start_time", "state")
    group_cols = ["state", "year"]
    label_counts = count_weather_labels(
        count_by_key(filtered, "state", event_year(), "weather_condition"), group_cols
    )
    visible_labels = exclude_conditions(share_of_partition(label_counts, group_cols))
    top_labels = top_per_group(
        visible_labels, group_cols, [desc("count"), "condition"], size
    )
    return top_labels.select("state", "year", "rank", "condition", "count", "perc")


def severity_by_weather(accidents: DataFrame) -> DataFrame:
    """Compute the accident share and severe accident rate by year and weather label."""
    weather_counts = checkpoint(
        filter_not_null(accidents, "start_time")
        .groupBy(event_year(), "weather_condition")
        .agg(
            count("*").alias("count"),
            count_if(has_valid_severity()).alias("rated"),
            count_if(is_severe()).alias("severe"),
        )
    )
    label_counts = (
        explode_conditions(weather_counts, distinct=True)
        .groupBy("year", "condition")
        .agg(
            F.sum("count").alias("accidents"),
            F.sum("rated").alias("rated"),
            F.sum("severe").alias("severe"),
        )
    )
    return label_counts.join(sum_counts(weather_counts, "year"), "year").select(
        "year",
        "condition",
        "accidents",
        try_divide("accidents", "count").alias("accident_share"),
        "rated",
        "severe",
        try_divide("severe", "rated").alias("severe_share"),
    )


def weather_location_lift(accidents: DataFrame) -> DataFrame:
    """Compute lift (observed / expected co-occurrence) for each weather label and road feature."""
    weather_counts = checkpoint(tally(filter_non_empty(accidents), "weather_condition"))
    exploded = explode_conditions(weather_counts, distinct=True)
    label_counts = sum_counts(exploded, "condition").withColumnRenamed(
        "count", "with_label"
    )
    feature_counts = count_road_features(weather_counts, []).withColumnRenamed(
        "count", "with_feature"
    )
    expected_count = col("with_label") * (
        col("with_feature") / scalar_aggregate(weather_counts, F.sum("count"))
    )
    return (
        count_road_features(exploded, ["condition"])
        .join(label_counts, "condition")
        .join(feature_counts, "location")
        .select(
            "condition",
            "location",
            "count",
            (col("count") / expected_count).alias("lift"),
        )
    )


def weather_label_typos(
    accidents: DataFrame, factor: int = 10, min_length: int = 3
) -> DataFrame:
    """Find rare labels within edit distance 1 of a label that is ``factor`` times as frequent."""
    label_counts = checkpoint(
        count_weather_labels(count_by_key(accidents, "weather_condition"), [])
    )
    word_counts = label_counts.filter(length("condition") >= min_length).toDF(
        "word", "count"
    )
    return suggest_spellings(word_counts, factor).toDF(
        "condition", "mentions", "suggestion", "suggestion_mentions", "edits"
    )


def weather_gap_fill(accidents: DataFrame, tolerance: int = 3 * HOUR) -> DataFrame:
    """Impute missing weather from the same station's nearest observation using an as-of join."""
    missing_weather = accidents.filter(~is_non_empty(col("weather_condition"))).select(
        "record_id", "airport_code", clock_micros(col("start_time")).alias("at")
    )
    observations = filter_non_empty(accidents).select(
        "airport_code",
        clock_micros(col("weather_timestamp")).alias("at"),
        struct(
            col("record_id").alias("donor_record_id"),
            "weather_timestamp",
            "weather_condition",
        ).alias("value"),
    )
    return asof_join_nearest(
        missing_weather, observations, "airport_code", tolerance
    ).select("record_id", "value.*")


def frequent_factor_sets(accidents: DataFrame, one_in: int = 200) -> DataFrame:
    """Find frequent itemsets of weather labels, road features and the night flag.

    Minimum support is ``1 / one_in``. The input is scanned once to count each distinct
    combination of raw values.
    """
    feature_items = [when(col(flag), flag) for flag in FEATURE_BY_FLAG]
    flag_items = array_compact(array(*feature_items, when(col("night"), "night")))
    weather_items = transform(
        weather_labels(col("weather_condition")),
        lambda label: concat(lit("weather="), label),
    )
    items = sort_array(array_union(flag_items, weather_items)).alias("items")
    raw_counts = count_by_key(
        accidents, *FEATURE_BY_FLAG, is_night().alias("night"), "weather_condition"
    )
    baskets = checkpoint(raw_counts.select(items, "count"))

    total = baskets.select(F.sum("count")).first()[0] or 1
    return find_frequent_itemsets(baskets, min_count=-(-total // one_in)).select(
        array_join("itemset", "/").alias("items"),
        F.size("itemset").cast("bigint").alias("size"),
        "count",
        (col("count") / total).alias("support"),
    )
