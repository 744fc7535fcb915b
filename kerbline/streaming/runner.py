"""Write a stream to a warehouse with exactly-once semantics.

On restart, Spark replays the in-flight micro-batch. Each batch commits its writes and its batch id
in one release, so a replay is either skipped as already committed or processed from scratch.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.sources.files import Folder
from kerbline.sources.warehouse import CommitMarkers, Table, Warehouse, TableWrite


@dataclass(frozen=True)
class Batch:
    """A micro-batch's rows and commit markers, with a warehouse snapshot taken at its start."""

    rows: DataFrame
    warehouse: Warehouse
    receipt: CommitMarkers

    def publish(
        self, writes: Sequence[TableWrite], markers: CommitMarkers | None = None
    ) -> None:
        """Commit all of the batch's writes and markers. Call only once per batch."""
        self.warehouse.publish(writes, {**(markers or {}), **self.receipt})

    def is_sole_writer(self, table: Table) -> bool:
        """Return whether no other job has changed the table since this stream's last commit.

        Before the first commit, any earlier change to the table counts.
        """
        last_batch_release = max(map(self.warehouse.changed_at, self.receipt))
        return self.warehouse.changed_at(table.name) <= last_batch_release


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, whose checkpoint is stored in the warehouse.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the query
    processes all available input and stops.
    """
    batch_id_marker = f"stream:{name}"
    query_id_marker = f"stream_id:{name}"
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/_streams/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Warehouse(warehouse.spark, warehouse.root)
        last_batch_id = snapshot.mark(batch_id_marker)
        # A new checkpoint has a new query id, so its batch 0 cannot be mistaken for a replay.
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        if last_batch_id is not None and (
            batch_id < last_batch_id or query_id != snapshot.mark(query_id_marker)
        ):
            raise RuntimeError(
                f"the checkpoint of {name} is lost, or older than the tables"
            )
        if batch_id == last_batch_id:
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_handler(
                Batch(
                    batch_df,
                    snapshot,
                    {batch_id_marker: batch_id, query_id_marker: query_id},
                )
            )

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
