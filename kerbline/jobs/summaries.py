"""Compute, validate and write the yearly summaries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kerbline.functions.clock import event_year
from kerbline.jobs.accidents import find_accidents
from kerbline.operators.aggregates import sum_counts
from kerbline.operators.filters import filter_not_null
from kerbline.operators.validation import split_valid
from kerbline.plans import summaries
from kerbline.sources.scratch import checkpoint
from kerbline.sources.tables import (
    LOCATION,
    STATES,
    SUMMARIES,
    TOTALS,
    WEATHER,
    Summary,
)
from kerbline.sources.warehouse import CommitMarkers, Mode, Warehouse, TableWrite

# Commit marker for the last release in which all four summaries matched the stored accidents.
SUMMARIES_IN_SYNC = "summaries_in_step"


class InvalidRowsError(ValueError):
    """Raised when a strict write encounters a row that fails its table's validation rules."""


def build_validated_writes(
    summary: Summary,
    df: DataFrame,
    mode: Mode,
    year: int | None = None,
    keep_rejects: bool = False,
) -> tuple[TableWrite, TableWrite]:
    """Build the writes that store valid rows and quarantine the rest with their rule violations.

    If ``year`` is given, only that year is overwritten. Jobs that update a summary incrementally
    pass ``keep_rejects`` to preserve the rows quarantined by earlier runs.
    """
    valid_df, invalid_df = split_valid(df, summary.rules)
    return (
        TableWrite(summary, valid_df, mode, None if year is None else f"year={year}"),
        TableWrite(summary.rejects, invalid_df, "append" if keep_rejects else mode),
    )


def store_summaries(
    warehouse: Warehouse,
    summary_dfs: Mapping[Summary, DataFrame],
    mode: Mode,
    strict: bool = False,
    run_id: str | None = None,
    marks: CommitMarkers | None = None,
) -> None:
    """Validate the summaries and write them atomically.

    With ``strict``, an invalid row fails the write instead of being quarantined. An already
    committed ``run_id`` is skipped, so a scheduler can retry an append without duplicating rows.
    """
    writes, marks = [], dict(marks or {})
    for summary, df in summary_dfs.items():
        if run_id is not None:
            if warehouse.mark(run_marker := f"run:{summary.name}:{run_id}"):
                continue
            marks[run_marker] = mode
        valid_write, rejects_write = build_validated_writes(summary, df, mode)
        if strict and (invalid := rejects_write.rows.first()):
            raise InvalidRowsError(
                f"{summary.name} refuses {invalid.row}: {invalid.broken_rules}"
            )
        writes += [valid_write, rejects_write]
        if mode == "replace" or not warehouse.holds(summary):
            marks[build_mark(summary)] = warehouse.release + 1
    if writes:
        warehouse.publish(writes, marks)


def build_mark(summary: Summary) -> str:
    """Return the commit marker key that records the release of the summary's last full rebuild."""
    return f"build:{summary.name}"


def _append(
    warehouse: Warehouse, summary: Summary, df: DataFrame, **options
) -> DataFrame:
    df = checkpoint(df)
    store_summaries(warehouse, {summary: df}, "append", **options)
    return df


def append_totals(warehouse: Warehouse, accidents: DataFrame, **options) -> DataFrame:
    """Append the yearly totals and return all computed rows, including quarantined ones.

    As in the other three append jobs, ``options`` are passed to ``store_summaries``.
    """
    return _append(warehouse, TOTALS, summaries.yearly_totals(accidents), **options)


def append_states(
    warehouse: Warehouse, accidents: DataFrame, centroids: DataFrame, **options
) -> DataFrame:
    """Append the counts per year and state centroid, and return all computed rows."""
    return _append(
        warehouse, STATES, summaries.state_counts(accidents, centroids), **options
    )


def append_weather(warehouse: Warehouse, accidents: DataFrame, **options) -> DataFrame:
    """Append the counts and shares per weather label, and return all computed rows."""
    return _append(warehouse, WEATHER, summaries.weather_shares(accidents), **options)


def append_locations(
    warehouse: Warehouse, accidents: DataFrame, **options
) -> DataFrame:
    """Append the counts and shares per road feature, and return all computed rows."""
    return _append(warehouse, LOCATION, summaries.location_shares(accidents), **options)


def refresh_summaries(
    warehouse: Warehouse,
    accidents: DataFrame,
    centroids: DataFrame,
    mode: Mode = "replace",
    **options,
) -> None:
    """Build all four summaries from one scan of the accidents and publish them together."""
    store_summaries(
        warehouse, compute_all_summaries(accidents, centroids), mode, **options
    )


def refresh_from_store(warehouse: Warehouse, centroids: DataFrame, **options) -> None:
    """Rebuild the summaries from the stored accidents and mark them as in sync."""
    marks = {SUMMARIES_IN_SYNC: warehouse.release + 1}
    refresh_summaries(
        warehouse, find_accidents(warehouse), centroids, marks=marks, **options
    )


def compute_all_summaries(
    accidents: DataFrame, centroids: DataFrame, count_fn: Callable = summaries.tally
) -> dict[Summary, DataFrame]:
    """Compute the four summaries from a single ``count_fn`` aggregation of the accidents."""
    counts_df = checkpoint(
        count_fn(accidents, event_year(), "state", "weather_condition")
    )
    return {
        TOTALS: sum_counts(counts_df, "year"),
        STATES: summaries.states_of_tally(counts_df, centroids),
        WEATHER: summaries.weather_of_tally(counts_df),
        LOCATION: summaries.location_shares_from_counts(counts_df),
    }


def detect_summary_drift(warehouse: Warehouse, centroids: DataFrame) -> DataFrame:
    """Return the keys where stored summaries differ from those recomputed from stored accidents."""
    dfs = compute_all_summaries(
        filter_not_null(find_accidents(warehouse), "start_time"), centroids
    )
    expected_df = summaries.union_summaries(
        {summary.name: df for summary, df in dfs.items()}, "summary"
    )
    return summaries.diff_summaries(read_stored_summaries(warehouse), expected_df)


def read_stored_summaries(warehouse: Warehouse) -> DataFrame:
    """Return the union of the four stored summaries, tagged by the ``summary`` column."""
    tables = {summary.name: warehouse.read(summary) for summary in SUMMARIES}
    return summaries.union_summaries(tables, "summary").select(
        "summary", *summaries.STACKED_COLUMNS
    )


def aggregate_yearly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the number of rows appended to the totals table and their summed count, per year."""
    by_year = warehouse.read(TOTALS).groupBy("year")
    return by_year.agg(count("*").alias("stored_rows"), F.sum("count").alias("count"))
