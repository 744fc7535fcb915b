"""Apply the change feed of new and corrected records to warehouse tables.

Each job is idempotent and publishes once, at the end. ``apply_feed_batch`` updates the accidents
and all summaries. The other jobs each update one table and can run in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kerbline.functions.clock import event_year, in_year
from kerbline.jobs.accidents import (
    SummaryOutOfSyncError,
    read_accidents_as_of,
    find_accidents,
)
from kerbline.jobs.summaries import (
    SUMMARIES_IN_SYNC,
    compute_all_summaries,
    build_mark,
    build_validated_writes,
)
from kerbline.operators.aggregates import sum_counts
from kerbline.operators.filters import filter_not_null
from kerbline.plans.corrections import (
    upsert_messages,
    filter_new_messages,
    get_latest_messages,
    build_signed_deltas,
    get_superseded_rows,
    get_unapplied_messages,
)
from kerbline.plans.summaries import (
    apply_deltas,
    count_weather_labels,
    signed_tally,
    state_counts,
)
from kerbline.sources.inputs import INPUT_COLUMNS
from kerbline.sources.scratch import checkpoint, staged
from kerbline.sources.tables import ACCIDENTS, CORRECTIONS, STATES, SUMMARIES, WEATHER
from kerbline.sources.warehouse import Table, Warehouse, TableWrite

MESSAGES_WITHOUT_ID = Table("messages_without_id", INPUT_COLUMNS["accident_updates"])

# Messages applied to the weather summary since its last rebuild.
WEATHER_LEDGER = Table(
    "weather_ledger",
    {
        "id": "string",
        "update_id": "bigint",
        "start_time": "timestamp_ntz",
        "weather_condition": "string",
    },
)


def upsert_accidents(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the stored accidents and return the current records.

    Only the latest message per id is written, and messages without an id are quarantined. A message
    older than one already applied is ignored, so feeds can arrive out of order.
    """
    warehouse.publish(
        _build_correction_writes(
            warehouse, feed, _get_messages_to_apply(warehouse, feed)
        )
    )
    return find_accidents(warehouse)


def apply_feed_batch(
    warehouse: Warehouse, feed: DataFrame, centroids: DataFrame
) -> None:
    """Atomically apply a feed batch to the stored accidents and all four summaries.

    Summaries are updated incrementally from the added and superseded records. If another job left
    them out of sync with the accidents, they are fully rebuilt to restore consistency.
    """
    tables = (ACCIDENTS, CORRECTIONS, *SUMMARIES)
    in_sync = warehouse.mark(SUMMARIES_IN_SYNC) == max(
        warehouse.changed_at(t.name) for t in tables
    )
    with staged(_get_messages_to_apply(warehouse, feed)) as messages:
        records = find_accidents(warehouse)
        if in_sync:
            changes = build_signed_deltas(
                messages, [records.join(messages, "id", "left_semi")]
            )
            deltas = compute_all_summaries(
                filter_not_null(changes, "start_time"), centroids, signed_tally
            )
            summary_dfs = {
                s: apply_deltas(warehouse.read(s), deltas[s]) for s in SUMMARIES
            }
        else:
            summary_dfs = compute_all_summaries(
                upsert_messages(records, messages), centroids
            )
        writes = _build_correction_writes(warehouse, feed, messages)
        for summary, df in summary_dfs.items():
            writes += build_validated_writes(
                summary, df, "replace", keep_rejects=in_sync
            )
        marks = dict.fromkeys(
            [SUMMARIES_IN_SYNC, *map(build_mark, SUMMARIES)], warehouse.release + 1
        )
        warehouse.publish(writes, marks)


def _get_messages_to_apply(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    applied = warehouse.read(ACCIDENTS).union(warehouse.read(CORRECTIONS))
    return get_unapplied_messages(feed, applied).withColumn(
        "record_id", lit(None).cast("bigint")
    )


def _build_correction_writes(
    warehouse: Warehouse, feed: DataFrame, messages: DataFrame
) -> list[TableWrite]:
    messages_without_id = (
        feed.filter("id IS NULL")
        .dropDuplicates(["update_id"])
        .join(warehouse.read(MESSAGES_WITHOUT_ID), "update_id", "left_anti")
    )
    return [
        TableWrite(CORRECTIONS, messages, "append"),
        TableWrite(MESSAGES_WITHOUT_ID, messages_without_id, "append"),
    ]


def merge_weather_shares(
    warehouse: Warehouse, accidents: DataFrame | None, feed: DataFrame
) -> DataFrame:
    """Apply the feed's additions and retractions to the stored weather summary and return it.

    ``accidents`` holds the records the summary was built from. Pass None to use the warehouse's
    snapshot as of that build, ignoring later upserts. Only records superseded by the feed are
    re-aggregated.
    """
    build_release = warehouse.mark(build_mark(WEATHER)) or 0
    if accidents is None:
        accidents = read_accidents_as_of(warehouse, build_release)
        feed = get_unapplied_messages(feed.select(*WEATHER_LEDGER.columns), accidents)
    elif warehouse.changed_at(CORRECTIONS.name) > warehouse.changed_at(ACCIDENTS.name):
        raise SummaryOutOfSyncError(
            "the stored accidents have been corrected; merge against those"
        )
    was_rebuilt = warehouse.mark(WEATHER_LEDGER.name) != build_release
    ledger = warehouse.read(WEATHER_LEDGER)
    with staged(
        filter_new_messages(feed, ledger.limit(0) if was_rebuilt else ledger)
    ) as updates:
        columns = ["start_time", "weather_condition"]
        replaced = accidents.join(updates.filter("previous IS NULL"), "id", "left_semi")
        changes = build_signed_deltas(
            updates.select(columns),
            [replaced.select(columns), get_superseded_rows(updates).select(columns)],
        )
        dated_changes = filter_not_null(changes, "start_time")
        deltas = sum_counts(dated_changes, event_year(), "weather_condition")
        merged = checkpoint(
            apply_deltas(
                warehouse.read(WEATHER), count_weather_labels(deltas, ["year"])
            )
        )
        warehouse.publish(
            [
                *build_validated_writes(WEATHER, merged, "replace", keep_rejects=True),
                TableWrite(
                    WEATHER_LEDGER, updates, "replace" if was_rebuilt else "append"
                ),
            ],
            {WEATHER_LEDGER.name: build_release},
        )
    return warehouse.read(WEATHER)


def backfill_state_counts(
    warehouse: Warehouse,
    accidents: DataFrame,
    feed: DataFrame,
    centroids: DataFrame,
    year: int,
) -> DataFrame:
    """Recompute one year of the states summary from corrected records and return the summary.

    Only that year's partition is overwritten.
    """
    columns = ["id", "start_time", "state"]
    with staged(
        get_latest_messages(feed.select("update_id", *columns))
    ) as latest_messages:
        corrected = upsert_messages(accidents.select(columns), latest_messages)
        year_records = corrected.filter(in_year(col("start_time"), year))
        counts = checkpoint(state_counts(year_records, centroids))
    warehouse.publish(
        build_validated_writes(STATES, counts, "replace", year, keep_rejects=True)
    )
    return warehouse.read(STATES)
