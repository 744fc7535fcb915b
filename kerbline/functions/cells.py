"""Strict parsers for CSV cells. Each returns null for input that is invalid for its type.

Spark's casts are too lenient for ingestion: they trim whitespace and accept ``yes`` as a boolean,
a bare date as a timestamp and ``NaN`` as a number. Each cast is therefore guarded by a regex.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIMESTAMP = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
CSV_LINE_PATTERN = rf"{_CELL}(?:,{_CELL})*+"

# Fast-path patterns match common values that always parse. Leap days and exponents are excluded.
_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30))"
_FAST_PATH_PATTERNS = {
    "string": _CELL,
    "bigint": r"(?:-?\d{1,18}+)?+",
    "double": r"(?:-?\d{1,18}+(?:\.\d++)?+)?+",
    "timestamp_ntz": rf"(?:[12]\d{{3}}-{_DAY} (?:[01]\d|2[0-3])(?::[0-5]\d){{2}}(?:\.\d++)?+)?+",
    "boolean": "(?i:true|false|[01])?+",
}


def passes_fast_validation(line: Column, data_types: Iterable[str]) -> Column:
    """Validate a line with one cheap regex that accepts most valid lines and no invalid ones."""
    patterns = (_FAST_PATH_PATTERNS[data_type] for data_type in data_types)
    line_pattern = ",".join(
        cell if cell == _CELL else f'(?>"{cell}"|{cell})' for cell in patterns
    )
    return line.rlike(rf"\A{line_pattern}\z")


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null for a stray or unclosed quote."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{CSV_LINE_PATTERN}\z"), transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def blank_to_null(cell: Column) -> Column:
    """Convert an empty string to null."""
    return when(cell != "", cell)


def parse_integer(cell: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(cell.rlike(_INTEGER), cell.try_cast("bigint"))


def parse_double(cell: Column) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    number = cell.try_cast("double")
    return when(cell.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_timestamp(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` local timestamp, truncating any fraction to microseconds."""
    return when(cell.rlike(_TIMESTAMP), cell.try_cast("timestamp_ntz"))


def parse_boolean(cell: Column) -> Column:
    """Parse ``true``/``false`` (case-insensitive) or ``1``/``0`` as a boolean."""
    is_false = cell.isin("0", *_case_variants("false"))
    is_true = cell.isin("1", *_case_variants("true"))
    return when(is_false, False).when(is_true, True)


def _case_variants(word: str) -> list[str]:
    # A lookup against all case variants is cheaper than normalizing the case of every cell.
    return ["".join(letters) for letters in product(*zip(word, word.upper()))]


CELL_PARSERS = {
    "string": blank_to_null,
    "bigint": parse_integer,
    "double": parse_double,
    "timestamp_ntz": parse_timestamp,
    "boolean": parse_boolean,
}
