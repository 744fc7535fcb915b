"""Validation and schema inference for the raw CSV export and the document dump."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import inspection
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input


def ingest_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed cells and lines in the CSV export that would fail a strict load."""
    return inspection.ingest_bad_cells(read_input(spark, data_dir, "accident_lines"))


INGEST_BAD_CELLS_SQL = f"""
    WITH cells AS (
        SELECT file_name, line_no, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
        FROM {sql.SPLIT_LINES}
    )
    SELECT file_name, line_no, position, CASE
            WHEN type = 'bigint' AND {sql.parsed_cell("cell", "bigint")} IS NULL THEN 'integer'
            WHEN type = 'double' AND {sql.parsed_cell("cell", "double")} IS NULL THEN 'number'
            WHEN type = 'boolean' AND {sql.parsed_cell("cell", "boolean")} IS NULL THEN 'boolean'
            WHEN type = 'timestamp_ntz' AND {sql.parsed_cell("cell", "timestamp_ntz")} IS NULL
                THEN 'timestamp'
        END AS reason, cell
    FROM cells JOIN {sql.LAYOUT} USING (position)
    WHERE cell <> '' AND reason IS NOT NULL
    UNION ALL
    SELECT file_name, line_no, 0, 'cell_count', NULL FROM {sql.SPLIT_LINES} WHERE cells IS NULL
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bigint, double or string for each export column without a declared type."""
    return inspection.infer_column_types(read_input(spark, data_dir, "accident_lines"))


INFER_COLUMN_TYPES_SQL = f"""
    WITH cells AS (
        SELECT generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
        FROM {sql.SPLIT_LINES}
    )
    SELECT position, column_name,
        count(*) FILTER (cell = '') AS blanks,
        count({sql.parsed_cell("cell", "bigint")}) AS integers,
        count({sql.parsed_cell("cell", "double")}) - integers AS decimals,
        count(cell) - blanks - integers - decimals AS texts,
        CASE WHEN texts > 0 OR blanks = count(cell) THEN 'string'
            WHEN decimals > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
    FROM {sql.LAYOUT} LEFT JOIN cells USING (position)
    WHERE type NOT IN ('timestamp_ntz', 'boolean')
    GROUP BY position, column_name
"""


def document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the document dump with their value types and frequencies."""
    return inspection.document_schema(read_input(spark, data_dir, "accident_docs"))


DOCUMENT_SCHEMA_SQL = f"""
    SELECT key AS field,
        CASE WHEN json_exists(value, '/$date') THEN 'date' ELSE {sql.kind("value")} END AS kind,
        count(*) AS docs, count(*) / (SELECT count(*) FROM accident_docs) AS share
    FROM {sql.documents("accident_docs")}, json_each(body)
    GROUP BY field, kind
"""
