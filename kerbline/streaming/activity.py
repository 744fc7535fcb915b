"""Streaming accident activity: rolling weekly counts per state, and bursts per county."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.accident import is_severe
from kerbline.functions.clock import clock_micros, floor_divide
from kerbline.operators.filters import filter_not_null
from kerbline.operators.reshape import union_all
from kerbline.sources.warehouse import Table, Warehouse, TableWrite
from kerbline.streaming.runner import Batch, start

WEEKLY_COUNTS = Table(
    "weekly_counts",
    {"state": "string", "first_day": "date", "count": "bigint", "severe": "bigint"},
)

# Per-batch runs (sessions), even of a single accident, since late records may extend or merge any.
COUNTY_RUNS = Table(
    "county_runs",
    {
        "state": "string",
        "county": "string",
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
        "count": "bigint",
        "max_severity": "bigint",
    },
    sort_by=("state", "county", "first_start"),
)

RUN_GAP = timedelta(minutes=30)

# Commit marker for the session gap, in microseconds, used to build the stored runs.
_GAP_MARKER = "county_run_gap"


def stream_weekly_counts(
    warehouse: Warehouse, accidents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain accident counts per state over sliding seven-day windows.

    The stored table is the only streaming state and is bounded by the date range, so no watermark
    is needed. Each batch is pre-aggregated by day, so only the daily counts are exploded into
    seven windows.
    """
    dated_df = filter_not_null(accidents, "start_time").select(
        "state", to_date("start_time").alias("day"), is_severe().alias("severe")
    )
    return start(warehouse, WEEKLY_COUNTS.name, dated_df, _update_weekly_counts, every)


def _update_weekly_counts(batch: Batch) -> None:
    deltas_df = (
        batch.rows.groupBy("state", "day")
        .agg(count("*").alias("count"), count_if("severe").alias("severe"))
        .withColumn("back", explode(sequence(lit(0), lit(6))))
        .withColumn("first_day", date_sub("day", "back"))
    )
    weekly_df = (
        union_all([batch.warehouse.read(WEEKLY_COUNTS), deltas_df])
        .groupBy("state", "first_day")
        .agg(F.sum("count").alias("count"), F.sum("severe").alias("severe"))
    )
    batch.publish([TableWrite(WEEKLY_COUNTS, weekly_df, "replace")])


def stream_county_runs(
    warehouse: Warehouse,
    accidents: DataFrame,
    every: str | None = None,
    gap: timedelta = RUN_GAP,
) -> StreamingQuery:
    """Sessionize each county's accidents into runs with at most ``gap`` between consecutive starts.

    Spark's session windows must drop late records to emit results. Here each batch appends its own
    runs without reading stored data, however late its records are. Runs from different batches that
    are within ``gap`` of each other are merged on read, and permanently by ``fold_runs``.
    """

    def process_batch(batch: Batch) -> None:
        markers = {_GAP_MARKER: gap // timedelta(microseconds=1)}
        batch.publish(
            [TableWrite(COUNTY_RUNS, _sessionize(batch.rows, gap), "append")], markers
        )

    singleton_runs_df = filter_not_null(
        accidents, "start_time", "state", "county"
    ).selectExpr(
        "state",
        "county",
        "start_time AS first_start",
        "start_time AS last_start",
        "1 AS count",
        "severity AS max_severity",
    )
    return start(warehouse, COUNTY_RUNS.name, singleton_runs_df, process_batch, every)


def county_bursts(warehouse: Warehouse, min_count: int = 3) -> DataFrame:
    """Return the merged runs with at least ``min_count`` accidents."""
    return _read_merged_runs(warehouse).filter(col("count") >= min_count)


def fold_runs(warehouse: Warehouse) -> None:
    """Compact the table by replacing the per-batch partial runs with the merged runs."""
    warehouse.publish(
        [TableWrite(COUNTY_RUNS, _read_merged_runs(warehouse), "replace")],
        same_rows=True,
    )


def _read_merged_runs(warehouse: Warehouse) -> DataFrame:
    gap = timedelta(microseconds=warehouse.mark(_GAP_MARKER) or 0) or RUN_GAP
    return _sessionize(warehouse.read(COUNTY_RUNS), gap)


def _merge_by_time_slot(runs_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate partial runs that start in the same time slot of length ``gap``.

    They always belong to the same run. This limits skew, leaving at most one row per county and
    slot.
    """
    slot = floor_divide(
        clock_micros(col("first_start")), gap // timedelta(microseconds=1)
    )
    return _aggregate_runs(runs_df.withColumn("run", slot))


def _sessionize(runs_df: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("state", "county").orderBy("first_start")
    previous_end = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = _merge_by_time_slot(runs_df, gap).withColumn(
        "breaks", col("first_start") - previous_end > lit(gap)
    )
    return _aggregate_runs(
        flagged_df.withColumn("run", count_if("breaks").over(window))
    ).drop("run")


def _aggregate_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.groupBy("state", "county", "run").agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("count").alias("count"),
        F.max("max_severity").alias("max_severity"),
    )
