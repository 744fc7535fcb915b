"""Builders for small test tables. All records are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbline.records import FIELDS, RECORD_COLUMNS
from kerbline.sources.inputs import INPUT_COLUMNS, to_ddl, input_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

CENTROIDS = [
    {"state": "CA", "lat": 37.0, "lon": -119.5},
    {"state": "CO", "lat": 39.0, "lon": -105.5},
    {"state": "DC", "lat": 38.9, "lon": -77.0},
    {"state": "TX", "lat": 31.5, "lon": -99.3},
    {"state": "VT", "lat": 44.0, "lon": -72.7},
]

HEADER = ",".join(field.export_name for field in FIELDS)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def make_record(start: str | None = None, flags: str = "", **values) -> dict:
    """Build a record from a start time, flags to set true and other values; the rest are null."""
    return {
        "start_time": start and at(start),
        **dict.fromkeys(flags.split(), True),
        **values,
    }


def message(update_id: int, accident_id: str | None, *args, **values) -> dict:
    """Build a feed message for an accident id. Other arguments are passed to ``make_record``."""
    envelope = {
        "update_id": update_id,
        "received_at": at("2023-04-01"),
        "id": accident_id,
    }
    return {**envelope, **make_record(*args, **values)}


def make_csv_line(**cells: str) -> str:
    """Build a CSV export line from the given raw cells; the rest are empty."""
    return ",".join(cells.get(name, "") for name in RECORD_COLUMNS)


def write_csv(path: Path, lines: Iterable[str], header: str = HEADER) -> str:
    """Write a CSV export file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)))
    return str(path.parent)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow format. The first column defaults to the 1-based row number."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in INPUT_COLUMNS[table_name].items()
        ]
    )
    numbered_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build an input table as a DataFrame; see ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUT_COLUMNS[table_name])
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty, except the centroids."""
    tables.setdefault("state_centroids", CENTROIDS)
    for name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            input_path(str(data_dir), name),
        )
    return str(data_dir)
