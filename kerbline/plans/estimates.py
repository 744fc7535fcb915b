"""Approximate aggregations using sketches, whose size does not grow with the row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    month,
    when,
    xxhash64,
    year,
)

from kerbline.functions.accident import has_valid_location
from kerbline.functions.clock import event_year, month_of
from kerbline.functions.geo import grid_cell
from kerbline.operators.aggregates import count_by_key, scalar_aggregate
from kerbline.operators.filters import filter_non_empty, filter_not_null
from kerbline.operators.reshape import explode_conditions
from kerbline.plans.areas import normalize_street_records
from kerbline.plans.maps import CELLS_PER_DEGREE
from kerbline.sources.scratch import checkpoint

MEASURES = ("temperature_f", "visibility_mi", "wind_speed_mph", "precipitation_in")

# 2 ** 13 HyperLogLog registers give a standard error of about 1.1%.
_REGISTER_BITS = 13

# A KLL sketch of this size has a rank error of about 0.3%.
_QUANTILE_SIZE = 1000


def approx_distinct_accidents(accidents: DataFrame) -> DataFrame:
    """Count records exactly and estimate distinct ids per year, by state and nationally."""
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), _REGISTER_BITS)
    states = (
        filter_not_null(accidents, "start_time", "id")
        .groupBy(event_year(), "state")
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )
    levels = states.withColumn("level", explode(array(lit("state"), lit("nation"))))
    state = when(col("level") == "state", col("state")).alias("state")
    return levels.groupBy("year", "level", state).agg(
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ids"),
    )


def street_sketches(accidents: DataFrame) -> DataFrame:
    """Count ``records`` on named streets and build an HLL street ``sketch`` per state and month."""
    street_hash = xxhash64(length("city"), "city", "street")
    return (
        normalize_street_records(filter_not_null(accidents, "start_time"))
        .groupBy("state", month_of())
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(street_hash, _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_rolling_streets(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Compute rolling record counts and distinct street estimates from ``street_sketches``."""
    month_index = year("month") * 12 + month("month")
    window = (
        Window.partitionBy("state").orderBy(month_index).rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "state",
        "month",
        F.sum("records").over(window).alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("streets"),
    )


def approx_weather_quantiles(accidents: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 per weather label and measure, with an exact ``readings`` count.

    Sketches are built per raw weather string, then merged per label. KLL sketches are
    randomized, so results may vary between runs within the error bound.
    """
    sketch_aggs = [
        kll_sketch_agg_double(name, _QUANTILE_SIZE).alias(name) for name in MEASURES
    ]
    sketches = (
        filter_non_empty(accidents).groupBy("weather_condition").agg(*sketch_aggs)
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items()
    ]
    return (
        explode_conditions(sketches, distinct=True)
        .unpivot("condition", list(MEASURES), "measure", "sketch")
        .groupBy("condition", "measure")
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SIZE).alias("sketch"))
        .withColumn("readings", kll_sketch_get_n_double("sketch"))
        .filter("readings > 0")
        .select("condition", "measure", "readings", *quantiles)
    )


def approx_frequent_spots(accidents: DataFrame, one_in: int = 4000) -> DataFrame:
    """Return grid cells containing at least ``1 / one_in`` of accidents with valid coordinates.

    The counts are exact. The grid bounds the key cardinality, so counting every cell in one scan
    is cheaper than merging a sketch from every task.
    """
    counts = checkpoint(
        count_by_key(
            accidents.filter(has_valid_location()), *grid_cell(CELLS_PER_DEGREE)
        )
    )
    return counts.filter(
        col("count") * one_in >= scalar_aggregate(counts, F.sum("count"))
    )
