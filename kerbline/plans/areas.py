"""Accident aggregations by state, county, city and street."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)

from kerbline.functions.accident import is_severe
from kerbline.functions.clock import event_year
from kerbline.functions.text import place_key
from kerbline.operators.aggregates import (
    count_by_key,
    share_of_partition,
    sum_counts,
    top_per_group,
)
from kerbline.operators.filters import filter_not_null
from kerbline.plans.summaries import count_road_features, tally
from kerbline.sources.scratch import checkpoint


def state_location_quotients(accidents: DataFrame) -> DataFrame:
    """Compute the yearly ratio of each road feature's state share to its national share."""
    counts = tally(filter_not_null(accidents, "start_time"), event_year(), "state")
    shares = share_of_partition(
        count_road_features(counts, ["year", "state"]), ["year", "state"]
    )
    year_total = F.sum("count").over(Window.partitionBy("year"))
    feature_total = F.sum("count").over(Window.partitionBy("year", "location"))
    return shares.withColumn("national_perc", feature_total / year_total).withColumn(
        "quotient", col("perc") / col("national_perc")
    )


def area_rollup(accidents: DataFrame) -> DataFrame:
    """Roll up yearly counts by city, county, state and nation, with shares of the parent area."""
    dated = filter_not_null(accidents, "start_time")
    city_counts = count_by_key(dated, event_year(), "state", "county", "city")
    # Roll up pre-aggregated city counts to avoid exploding every record.
    levels = array(*map(lit, ("nation", "state", "county", "city")))
    depth = col("depth")
    hierarchy = list(enumerate(("state", "county", "city"), start=1))
    area_counts = sum_counts(
        city_counts.select("*", posexplode(levels).alias("depth", "level")),
        "year",
        "level",
        "depth",
        *[when(depth >= level, col(name)).alias(name) for level, name in hierarchy],
    )
    parent_window = Window.partitionBy(
        "year",
        "depth",
        *[when(depth > level, col(name)) for level, name in hierarchy[:-1]],
    )
    parent_share = when(depth > 0, col("count") / F.sum("count").over(parent_window))
    return area_counts.withColumn("parent_share", parent_share).drop("depth")


def normalize_street_records(accidents: DataFrame) -> DataFrame:
    """Keep records with a non-empty state, city and street, and normalize city and street names."""
    valid = accidents.filter("state != '' AND trim(city) != '' AND trim(street) != ''")
    return valid.withColumns(
        {name: place_key(col(name)) for name in ("city", "street")}
    )


def top_streets_by_state(accidents: DataFrame, size: int = 10) -> DataFrame:
    """Return each state's top streets by accident count, with their share of the state total."""
    street_counts = checkpoint(
        normalize_street_records(accidents)
        .groupBy("state", "city", "street")
        .agg(count("*").alias("count"), count_if(is_severe()).alias("severe"))
    )
    top_streets = top_per_group(
        street_counts, ["state"], [desc("count"), "city", "street"], size
    )
    state_totals = sum_counts(street_counts, "state").withColumnRenamed(
        "count", "total"
    )
    perc = (col("count") / col("total")).alias("perc")
    ranked = top_streets.join(state_totals, "state")
    return ranked.select("state", "rank", "city", "street", "count", "severe", perc)
