"""Time-based accident analyses by year, month, day, hour and duration.

Window functions run over counts pre-aggregated by calendar unit, so window size depends on the
date range rather than the number of records.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    convert_timezone,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    hour,
    lit,
    month,
    rank,
    row_number,
    size,
    struct,
    to_date,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from kerbline.functions.accident import is_night, is_severe
from kerbline.functions.clock import event_year, hour_start, month_of, seconds_between
from kerbline.functions.text import is_non_empty
from kerbline.operators.aggregates import (
    count_by_key,
    scalar_aggregate,
    share_of_partition,
    sum_counts,
)
from kerbline.operators.filters import exclude_years, filter_not_null
from kerbline.operators.intervals import compute_peak_overlap
from kerbline.operators.quantiles import compute_exact_percentiles
from kerbline.records import INCOMPLETE_YEAR
from kerbline.sources.scratch import checkpoint

TIME_ZONES = ("US/Eastern", "US/Central", "US/Mountain", "US/Pacific")

# All TIME_ZONES have had whole-hour UTC offsets since this year.
_STANDARD_TIME_SINCE = 1884


def year_to_date_totals(accidents: DataFrame) -> DataFrame:
    """Return yearly totals, completeness and year-to-date counts as of the data's last day."""
    filtered = filter_not_null(accidents, "start_time")
    daily_counts = checkpoint(
        count_by_key(filtered, to_date("start_time").alias("day"))
    )
    in_ytd_period = expr("month(day) * 100 + day(day) <= month(last) * 100 + day(last)")
    yearly_counts = (
        daily_counts.withColumn("last", scalar_aggregate(daily_counts, F.max("day")))
        .groupBy(event_year("day"))
        .agg(
            F.sum("count").alias("count"),
            size(collect_set(month("day"))).cast("bigint").alias("months"),
            F.sum(when(in_ytd_period, col("count")).otherwise(0)).alias(
                "to_date_count"
            ),
        )
    )
    previous_year = yearly_counts.selectExpr(
        "year + 1 AS year", "to_date_count AS before"
    )
    return yearly_counts.join(previous_year, "year", "left").select(
        "year",
        "count",
        "months",
        (col("months") == 12).alias("complete"),
        "to_date_count",
        try_divide("to_date_count", "before").alias("to_date_ratio"),
    )


def state_yearly_growth(
    accidents: DataFrame,
    centroids: DataFrame,
    excluded_years: Iterable[int] = (INCOMPLETE_YEAR,),
) -> DataFrame:
    """Return the yearly count, year-over-year growth and rank by count for each known state."""
    counts = count_by_key(
        filter_not_null(accidents, "start_time"), "state", event_year()
    )
    counts = checkpoint(exclude_years(counts, excluded_years))
    grid = centroids.select(
        "state", scalar_aggregate(counts, collect_set("year")).alias("years")
    )
    previous_year_window = (
        Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("year").orderBy(desc("count"))
    return (
        grid.select("state", explode("years").alias("year"))
        .join(counts, ["state", "year"], "left")
        .fillna(0, ["count"])
        .withColumn("previous_count", F.max("count").over(previous_year_window))
        .withColumn(
            "growth", expr("try_divide(count - previous_count, previous_count)")
        )
        .withColumn("rank", rank().over(rank_window).cast("bigint"))
    )


def monthly_state_series(accidents: DataFrame) -> DataFrame:
    """Return monthly counts per state with a trailing 12-month mean and year-to-date total."""
    filtered = filter_not_null(accidents, "start_time", "state")
    counts = checkpoint(count_by_key(filtered, "state", month_of()))
    months = scalar_aggregate(
        counts, expr("sequence(min(month), max(month), INTERVAL 1 MONTH)")
    )
    grid = counts.select("state").distinct().withColumn("months", months)

    state_window = Window.partitionBy("state").orderBy("month")
    trailing_sum = F.sum("count").over(state_window.rowsBetween(-11, 0))
    ytd_window = Window.partitionBy("state", year("month")).orderBy("month")
    return (
        grid.select("state", explode("months").alias("month"))
        .join(counts, ["state", "month"], "left")
        .fillna(0, ["count"])
        .withColumn(
            "trailing_mean",
            when(row_number().over(state_window) > 11, trailing_sum / 12),
        )
        .withColumn("year_to_date", F.sum("count").over(ytd_window))
    )


def hour_weekday_profile(accidents: DataFrame) -> DataFrame:
    """Count accidents by year, weekday (1 is Monday) and local hour, with share of yearly total."""
    hourly_counts = (
        filter_not_null(accidents, "start_time")
        .groupBy(
            event_year(),
            (weekday("start_time") + 1).cast("bigint").alias("weekday"),
            hour("start_time").cast("bigint").alias("hour"),
        )
        .agg(
            F.count("*").alias("count"),
            count_if(is_severe()).alias("severe"),
            count_if(is_night()).alias("night"),
        )
    )
    shares = share_of_partition(hourly_counts)
    return shares.select("year", "weekday", "hour", "count", "perc", "severe", "night")


def utc_hourly_counts(accidents: DataFrame) -> DataFrame:
    """Count accidents per UTC hour, grouping missing times and unknown time zones under null.

    Nonexistent or ambiguous local times at a DST transition use the pre-transition offset.
    Counts are pre-aggregated so conversion runs once per zone and local hour, not once per record.
    """
    start = col("start_time")
    zone = when(col("timezone").isin(*TIME_ZONES), col("timezone"))
    local_time = when(year(start) >= _STANDARD_TIME_SINCE, hour_start(start)).otherwise(
        start
    )
    local_counts = count_by_key(
        accidents, zone.alias("zone"), local_time.alias("local")
    )
    utc_counts = local_counts.withColumn(
        "utc", convert_timezone(col("zone"), lit("UTC"), "local")
    )
    return sum_counts(utc_counts, hour_start(col("utc")).alias("utc_hour"))


def daily_spikes(
    accidents: DataFrame, baseline_days: int = 28, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Find days when a state's count exceeds ``factor`` times its trailing daily mean.

    Each row includes the most frequent weather condition for that state and day.
    """
    filtered = filter_not_null(accidents, "start_time", "state")
    weather_counts = count_by_key(
        filtered, "state", to_date("start_time").alias("day"), "weather_condition"
    )
    weather = col("weather_condition")
    most_frequent = F.min(when(is_non_empty(weather), struct(-col("count"), weather)))
    daily_counts = checkpoint(
        weather_counts.groupBy("state", "day").agg(
            F.sum("count").alias("count"),
            most_frequent["weather_condition"].alias("top_weather"),
        )
    )

    state_window = Window.partitionBy("state").orderBy(unix_date("day"))
    baseline_window = state_window.rangeBetween(-baseline_days, -1)
    count = col("count")
    baseline_sum = col("before")
    return (
        daily_counts.withColumn(
            "before", coalesce(F.sum("count").over(baseline_window), lit(0))
        )
        .filter((count >= min_count) & (count * baseline_days > baseline_sum * factor))
        .filter(
            datediff("day", scalar_aggregate(daily_counts, F.min("day")))
            >= baseline_days
        )
        .select(
            "state",
            "day",
            "count",
            (baseline_sum / baseline_days).alias("baseline"),
            "top_weather",
        )
    )


def duration_percentiles(accidents: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of duration in seconds by year and severity."""
    seconds = seconds_between(col("start_time"), col("end_time"))
    durations = accidents.filter("end_time >= start_time").select(
        event_year(), "severity", seconds.alias("seconds")
    )
    percentiles = compute_exact_percentiles(
        durations, ["year", "severity"], "seconds", [50, 90, 99]
    )
    column_renames = {name: f"{name}_seconds" for name in ("mean", "p50", "p90", "p99")}
    return percentiles.withColumnsRenamed({"size": "accidents", **column_renames})


def peak_open_accidents(accidents: DataFrame) -> DataFrame:
    """Return each state's peak number of concurrently open accidents and when it first occurred."""
    filtered = filter_not_null(accidents, "state").filter("end_time > start_time")
    peaks = compute_peak_overlap(filtered, "state", "start_time", "end_time")
    return peaks.withColumnsRenamed({"intervals": "accidents", "peak": "peak_open"})
