"""Incrementally update the states and weather summaries from a stream of accidents.

Each batch is aggregated independently and merged into the stored summary, which is the only
streaming state. No watermark is needed, so records are counted however late they arrive.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.clock import event_year
from kerbline.operators.aggregates import count_by_key
from kerbline.operators.filters import filter_not_null
from kerbline.plans.summaries import apply_deltas, states_of_tally, weather_of_tally
from kerbline.sources.scratch import staged
from kerbline.sources.tables import STATES, WEATHER, Summary
from kerbline.sources.warehouse import Table, Warehouse, TableWrite
from kerbline.streaming.runner import Batch, start

# Records excluded from a summary because their start time is null.
UNDATED_STATES = Table("states_undated", {"record_id": "bigint", "state": "string"})
UNDATED_WEATHER = Table(
    "weather_undated", {"record_id": "bigint", "weather_condition": "string"}
)


def stream_state_counts(
    warehouse: Warehouse,
    accidents: DataFrame,
    centroids: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of accidents into the stored states summary."""
    summarise = partial(states_of_tally, centroids=centroids)
    return _start_incremental_summary(
        warehouse, accidents, STATES, UNDATED_STATES, summarise, every
    )


def stream_weather_shares(
    warehouse: Warehouse, accidents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of accidents into the stored weather summary and recompute its shares."""
    return _start_incremental_summary(
        warehouse, accidents, WEATHER, UNDATED_WEATHER, weather_of_tally, every
    )


def _start_incremental_summary(
    warehouse: Warehouse,
    accidents: DataFrame,
    summary: Summary,
    undated_table: Table,
    summarise: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch: Batch) -> None:
        with staged(count_by_key(batch.rows, *batch.rows.columns)) as counts_df:
            deltas_df = summarise(filter_not_null(counts_df, "year"))
            batch.publish(
                [
                    TableWrite(
                        summary,
                        apply_deltas(batch.warehouse.read(summary), deltas_df),
                        "replace",
                    ),
                    TableWrite(
                        undated_table, counts_df.filter("year IS NULL"), "append"
                    ),
                ]
            )

    # Only undated records keep their id, so a single aggregation per batch feeds both tables.
    keys_df = accidents.select(event_year(), *undated_table.columns).withColumn(
        "record_id", when(isnull("year"), col("record_id"))
    )
    return start(warehouse, summary.name, keys_df, process_batch, every)
