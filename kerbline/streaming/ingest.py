"""Load CSV export files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.jobs.accidents import LAST_RECORD_ID, last_record_id
from kerbline.jobs.load import ParsedExport, parsed_export
from kerbline.operators.reshape import union_all
from kerbline.sources.tables import ACCIDENTS, QUARANTINED_LINES
from kerbline.sources.warehouse import Table, Warehouse, TableWrite
from kerbline.streaming.runner import Batch, start

LOAD_REPORT = Table(
    "load_report",
    {
        "file_name": "string",
        "loaded": "bigint",
        "quarantined": "bigint",
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
    },
)


def stream_csv_ingest(
    warehouse: Warehouse,
    lines: DataFrame,
    every: str | None = None,
    multiline: bool = False,
) -> StreamingQuery:
    """Append valid ``stream_export`` records to the accidents table and quarantine the rest."""
    return start(
        warehouse, "csv_ingest", lines, partial(_load_batch, multiline=multiline), every
    )


def _load_batch(batch: Batch, multiline: bool) -> None:
    with parsed_export(
        batch.rows, last_record_id(batch.warehouse), multiline
    ) as export:
        batch.publish(
            [
                TableWrite(ACCIDENTS, export.records, "append"),
                TableWrite(QUARANTINED_LINES, export.refused, "append"),
                TableWrite(LOAD_REPORT, _build_load_report(export), "append"),
            ],
            {LAST_RECORD_ID: export.last_record_id},
        )


def _build_load_report(export: ParsedExport) -> DataFrame:
    start_exprs = ["start_time AS first_start", "start_time AS last_start"]
    loaded_df = export.records.selectExpr(
        "file_name", "1 AS loaded", "0 AS quarantined", *start_exprs
    )
    quarantined_df = export.refused.selectExpr(
        "file_name", "0 AS loaded", "1 AS quarantined"
    )
    return _aggregate_by_file(union_all([loaded_df, quarantined_df]))


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's loaded and quarantined counts and its range of accident start times."""
    return _aggregate_by_file(warehouse.read(LOAD_REPORT))


def _aggregate_by_file(report_df: DataFrame) -> DataFrame:
    return report_df.groupBy("file_name").agg(
        F.sum("loaded").alias("loaded"),
        F.sum("quarantined").alias("quarantined"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    )
