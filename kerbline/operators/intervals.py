"""Sweep-line aggregation of time intervals that avoids sorting all of a key's rows in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    to_date,
)


def compute_peak_overlap(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return each key's number of ``intervals``, ``peak`` concurrency and ``peak_time``.

    Intervals are half-open: ``[start, end)``. Ties go to the earliest peak.

    Each day is swept independently, starting from zero at midnight. A second sweep over the daily
    aggregates adds the open intervals carried over from earlier days.
    """
    endpoints = array(
        struct(col(start).alias("time"), lit(1).alias("change")),
        struct(col(end).alias("time"), lit(-1).alias("change")),
    )
    net_changes = (
        intervals.select(key, inline(endpoints))
        .groupBy(key, "time")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
        .withColumn("day", to_date("time"))
    )
    peak_order = struct(-col("level"), "time")

    day_window = Window.partitionBy(key, "day").orderBy("time")
    daily_stats = (
        net_changes.withColumn("level", F.sum("change").over(day_window))
        .groupBy(key, "day")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.max("level").alias("level"),
            min_by("time", peak_order).alias("time"),
        )
    )

    carryover = F.sum("change").over(Window.partitionBy(key).orderBy("day")) - col(
        "change"
    )
    return (
        daily_stats.withColumn("level", col("level") + carryover)
        .groupBy(key)
        .agg(
            F.sum("starts").alias("intervals"),
            F.max("level").alias("peak"),
            min_by("time", peak_order).alias("peak_time"),
        )
    )
