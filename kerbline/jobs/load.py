"""Load CSV exports and document dumps into typed tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode_outer, expr

from kerbline.jobs.accidents import (
    LAST_RECORD_ID,
    LOADED_EXPORT,
    find_accidents,
    store_accidents,
)
from kerbline.plans.inspection import infer_narrowest_types
from kerbline.records import FIELDS, RECORD_COLUMNS, Field
from kerbline.sources.broken_lines import merge_multiline_records
from kerbline.sources.csv_export import (
    export_fingerprint,
    make_line_parser,
    read_export,
    filter_data_lines,
    prevalidate_lines,
    compute_split_offsets,
    filter_by_parse_status,
    with_sequence,
)
from kerbline.sources.documents import parse_accident_documents
from kerbline.sources.scratch import staged
from kerbline.sources.tables import ACCIDENTS, CORRECTIONS, QUARANTINED_LINES
from kerbline.sources.warehouse import Table, Warehouse, TableWrite

# Maps the type names in a user-supplied schema to Spark types. ``auto`` is inferred from the data.
SCHEMA_TYPE_ALIASES = {
    "string": "string",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "flag": "boolean",
    "auto": None,
}

# Offsets take 40 bytes per split. At 128 MB per split, this limit covers a 250 TB export.
_MAX_BROADCAST_SPLITS = 2_000_000


class RejectedLinesError(ValueError):
    """Raised when a strict load encounters a line that cannot be loaded."""


class ParsedExport(NamedTuple):
    """An export's typed records and rejected lines, both with ``file_name`` and ``line_no``."""

    records: DataFrame
    refused: DataFrame
    last_record_id: int


@contextmanager
def parsed_export(
    lines: DataFrame,
    after_record_id: int = 0,
    multiline: bool = False,
    fields: Sequence[Field] = FIELDS,
) -> Iterator[ParsedExport]:
    """Parse the output of ``read_export`` using ``fields``, for use inside the ``with`` block.

    An initial narrow pass counts the lines in each split and stages only potentially malformed
    ones. Records then flow directly from the source files to their table. Headers and empty lines
    are skipped, and record IDs increase in export order. Quoted values may contain line breaks
    only if ``multiline`` is set, which requires extra passes over the text.
    """
    lines = with_sequence(lines)
    if multiline:
        lines = merge_multiline_records(lines, len(fields))
    parse = make_line_parser(fields)
    with staged(prevalidate_lines(lines, fields)) as prevalidated_df:
        offsets_df = compute_split_offsets(prevalidated_df)
        num_splits, num_lines = offsets_df.selectExpr(
            "count(*)", "coalesce(sum(lines), 0)"
        ).first()
        if num_splits <= _MAX_BROADCAST_SPLITS:
            offsets_df = broadcast(offsets_df)

        def number_and_parse(df: DataFrame) -> DataFrame:
            numbered_df = df.join(offsets_df, "split", "left").selectExpr(
                "file_name",
                "line",
                "IF(last - sequence BETWEEN 0 AND lines - 1, sequence + file_offset, "
                "raise_error('the export changed while it was read')) AS line_no",
                f"sequence + export_offset + {after_record_id} AS record_id",
                "bigint(NULL) AS update_id",
            )
            return parse(filter_data_lines(numbered_df))

        yield ParsedExport(
            filter_by_parse_status(number_and_parse(lines), loadable=True),
            filter_by_parse_status(
                number_and_parse(prevalidated_df.drop("lines")), loadable=False
            ),
            after_record_id + num_lines,
        )


def load_export(
    warehouse: Warehouse,
    source: str,
    strict: bool = False,
    resume: bool = False,
    multiline: bool = False,
    file_name: Column | None = None,
) -> DataFrame:
    """Overwrite the accident table with the CSV files at ``source`` and return it.

    Existing corrections are cleared, and the quarantine table is overwritten with the rejected
    lines and their errors. With ``strict``, any rejected line fails the load and leaves the tables
    unchanged. With ``resume``, a completed load of identical files is reused.
    """
    fingerprint = f"{export_fingerprint(warehouse.spark, source)}:{multiline=}"
    if resume and warehouse.mark(LOADED_EXPORT) == fingerprint:
        if strict:
            _raise_if_rejected(warehouse.read(QUARANTINED_LINES))
        return find_accidents(warehouse)
    lines = read_export(warehouse.spark, source, file_name, multiline)
    with parsed_export(lines, multiline=multiline) as export:
        if strict:
            _raise_if_rejected(export.refused)
        warehouse.publish(
            [
                TableWrite(ACCIDENTS, export.records, "replace"),
                TableWrite(QUARANTINED_LINES, export.refused, "replace"),
            ],
            {LOADED_EXPORT: fingerprint, LAST_RECORD_ID: export.last_record_id},
            emptied=[CORRECTIONS],
        )
    return find_accidents(warehouse)


def load_table(
    warehouse: Warehouse,
    source: str,
    name: str,
    schema: Sequence[tuple[str, str]],
    multiline: bool = False,
    file_name: Column | None = None,
) -> DataFrame:
    """Overwrite the table ``loaded_NAME`` with a CSV export of any schema and return it.

    ``schema`` lists each column's name and type (from ``SCHEMA_TYPE_ALIASES``) in file order. An
    ``auto`` field gets the narrowest type that fits all its values across the export. Rows also
    include ``file_name`` and ``line_no``. Rejected lines overwrite the table ``refused_NAME``.
    """
    columns = ["file_name", "line_no", *[field_name for field_name, _ in schema]]
    if len({column.lower() for column in [*columns, "write"]}) <= len(columns):
        raise ValueError(
            "field names must differ, also from file_name, line_no and write"
        )
    if unknown := {type_name for _, type_name in schema} - set(SCHEMA_TYPE_ALIASES):
        raise ValueError(
            f"unknown field types {sorted(unknown)}; use {list(SCHEMA_TYPE_ALIASES)}"
        )

    # Use positional column names until the write, so that arbitrary field names are supported.
    temp_names = [f"field_{index}" for index in range(len(schema))]
    types = [SCHEMA_TYPE_ALIASES[type_name] for _, type_name in schema]
    lines = read_export(warehouse.spark, source, file_name, multiline)
    if None in types:
        string_fields = [
            Field(temp_name, temp_name, "string") for temp_name in temp_names
        ]
        with parsed_export(lines, multiline=multiline, fields=string_fields) as export:
            inferred_types = infer_narrowest_types(export.records.select(temp_names))
        types = [
            declared or inferred for declared, inferred in zip(types, inferred_types)
        ]
    fields = list(map(Field, temp_names, temp_names, types))
    with parsed_export(lines, multiline=multiline, fields=fields) as export:
        df = export.records.select("file_name", "line_no", *temp_names).toDF(*columns)
        table = Table(f"loaded_{name}", dict(df.dtypes))
        rejects_table = Table(f"refused_{name}", QUARANTINED_LINES.columns)
        warehouse.publish(
            [
                TableWrite(table, df, "replace"),
                TableWrite(rejects_table, export.refused, "replace"),
            ]
        )
    return warehouse.read(table)


def load_documents(warehouse: Warehouse, docs_df: DataFrame) -> None:
    """Overwrite the accident table with the output of ``read_collection``.

    If the input is non-empty but no document has an accident field (for example, when another
    format is read as JSON Lines), the load fails and the table is left unchanged.
    """
    df = parse_accident_documents(docs_df).withColumnRenamed("doc_id", "record_id")
    has_data = expr(" OR ".join(f"{name} IS NOT NULL" for name in RECORD_COLUMNS))
    # Explode to block predicate pushdown, which would repeat the parsing for every field.
    populated_df = df.select(explode_outer(array(has_data)).alias("filled")).filter(
        "filled"
    )
    if populated_df.isEmpty() and not docs_df.isEmpty():
        raise ValueError(
            "no document holds a field of an accident; is the format right?"
        )
    store_accidents(warehouse, df)


def _raise_if_rejected(rejected_df: DataFrame) -> None:
    count, first = rejected_df.selectExpr(
        "count(*)", "min(struct(file_name, line_no, faults))"
    ).first()
    if count:
        error = first.faults[0]
        raise RejectedLinesError(
            f"{count} lines cannot be loaded; the first is line {first.line_no} of "
            f"{first.file_name} ({error.reason} at position {error.position})"
        )
