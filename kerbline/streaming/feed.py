"""Streaming jobs for the change feed of new and corrected records.

A message may be redelivered or corrected years later, so no watermark could safely evict state.
Keyed state is kept on disk, so each batch reads and writes only its own keys.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, from_json, struct, to_json, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from kerbline.functions.accident import road_features
from kerbline.functions.clock import event_year, seconds_between
from kerbline.jobs.accidents import SummaryOutOfSyncError
from kerbline.jobs.corrections import apply_feed_batch
from kerbline.operators.aggregates import sum_counts
from kerbline.operators.filters import filter_not_null
from kerbline.plans.summaries import apply_deltas
from kerbline.sources.inputs import INPUT_COLUMNS
from kerbline.sources.tables import LOCATION
from kerbline.sources.warehouse import Table, Warehouse, TableWrite
from kerbline.streaming.runner import Batch, start

MESSAGE_LOG = Table(
    "message_log",
    {
        **INPUT_COLUMNS["accident_updates"],
        "delay_seconds": "bigint",
        "reopens_year": "boolean",
    },
    sort_by=("update_id",),
)


def stream_dedupe_updates(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages by ``update_id`` and append them to the log with their arrival delay."""
    lateness_columns = {
        "delay_seconds": seconds_between(col("start_time"), col("received_at")),
        "reopens_year": year("start_time") < year("received_at"),
    }
    deduped_df = feed.dropDuplicates(["update_id"]).withColumns(lateness_columns)
    return start(warehouse, MESSAGE_LOG.name, deduped_df, _log_batch, every)


def _log_batch(batch: Batch) -> None:
    batch.publish([TableWrite(MESSAGE_LOG, batch.rows, "append")])


def stream_deliveries(
    warehouse: Warehouse,
    feed: DataFrame,
    centroids: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each batch idempotently to the accidents table and all four summaries."""

    def process_batch(batch: Batch) -> None:
        apply_feed_batch(batch.warehouse, batch.rows, centroids)

    return start(warehouse, "deliveries", feed, process_batch, every)


def stream_corrected_locations(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the road-feature summary from the latest message for each accident id.

    The stream can retract only the counts it added, so it fails if another job writes to the
    summary. If the summary also counts stored accidents, use ``stream_deliveries``.
    """
    hits = to_json(struct(event_year(), road_features().alias("features"))).alias(
        "hits"
    )
    messages_df = filter_not_null(feed, "id").select("id", "update_id", hits)
    return start(
        warehouse,
        LOCATION.name,
        _compute_hit_deltas(messages_df),
        _apply_corrections,
        every,
    )


def _compute_hit_deltas(messages_df: DataFrame) -> DataFrame:
    """Emit new ``hits`` with ``count`` 1, and old with -1, when an id's latest message changes."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def deduplicate_locally(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            yield pdf.sort_values("update_id").drop_duplicates("id", keep="last")

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(max(zip(pdf["update_id"].tolist(), pdf["hits"])) for pdf in pdfs)
        if not state.exists or state.get[0] < latest[0]:
            retractions = [(state.get[1], -1)] if state.exists else []
            state.update(latest)
            yield pd.DataFrame(
                [(latest[1], 1), *retractions], columns=["hits", "count"]
            )

    # Deduplicate before the shuffle to limit skew from ids with many versions.
    grouped_by_id = messages_df.mapInPandas(
        deduplicate_locally, messages_df.schema
    ).groupBy("id")
    output_schema = "hits string, count bigint"
    state_schema = "update_id bigint, hits string"
    return grouped_by_id.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", "NoTimeout"
    )


def _apply_corrections(batch: Batch) -> None:
    if not batch.is_sole_writer(LOCATION):
        raise SummaryOutOfSyncError("another job has written the location summary")
    parsed_hits = from_json("hits", "year bigint, features array<string>")
    net_counts_df = sum_counts(batch.rows, "hits").withColumn("hits", parsed_hits)
    deltas_df = net_counts_df.select(
        "hits.year", explode("hits.features").alias("location"), "count"
    )
    merged_df = apply_deltas(
        batch.warehouse.read(LOCATION), filter_not_null(deltas_df, "year")
    )
    batch.publish([TableWrite(LOCATION, merged_df, "replace")])
