"""Read the CSV export line by line, so every rejected line can be traced and quarantined.

Spark's CSV reader repairs stray quotes, drops blank lines and does not report a row's source
line. The export is therefore read as text, which is equally splittable.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    size,
    struct,
    url_decode,
    when,
    xxhash64,
)

from kerbline.functions.cells import CELL_PARSERS, passes_fast_validation, split_cells
from kerbline.operators.reshape import make_column_converter
from kerbline.records import FIELDS, Field
from kerbline.sources.files import Folder
from kerbline.sources.inputs import create_read_session, stream_files

_SPLIT_COLUMNS = ["split", "file_path", "split_start"]

# The error reason reported for an unparseable cell, by column type.
ERROR_REASON_BY_TYPE = {
    "bigint": "integer",
    "double": "number",
    "timestamp_ntz": "timestamp",
    "boolean": "boolean",
}


def read_export(
    spark: SparkSession,
    source: str,
    file_name: Column | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the files at ``source`` as lines with file and split metadata.

    ``file_name`` identifies the file in reports and defaults to its path relative to ``source``.
    With ``multiline``, LF is the only line separator, which preserves carriage returns in cells.
    """
    text_df = create_read_session(spark).read.text(source, **_text_options(multiline))
    return _with_file_metadata(text_df, source, file_name)


def stream_export(
    spark: SparkSession,
    source: str,
    file_name: Column | None = None,
    multiline: bool = False,
    **options: str | int,
) -> DataFrame:
    """Streaming version of ``read_export``. ``options`` are passed to the file source."""
    columns = {"value": "string"}
    text_df = stream_files(
        spark, source, "text", columns, **_text_options(multiline), **options
    )
    return _with_file_metadata(text_df, source, file_name)


def _text_options(multiline: bool) -> dict[str, str]:
    return {"recursiveFileLookup": "true", **({"lineSep": "\n"} if multiline else {})}


def _with_file_metadata(
    text_df: DataFrame, source: str, file_name: Column | None
) -> DataFrame:
    if file_name is None:
        depth = Folder(text_df.sparkSession, source).depth()
        relative_path_pattern = f"^[^/]*(?://[^/]*)?+(?:/[^/]++){{{depth}}}/(.+)"
        encoded = regexp_extract("_metadata.file_path", relative_path_pattern, 1)
        encoded = when(encoded != "", encoded).otherwise(col("_metadata.file_name"))
        file_name = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        file_name.alias("file_name"),
        col("value").alias("line"),
    )


def export_fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the files' paths, sizes and modification times without opening them."""
    files = spark.read.load(source, format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.select(concat_ws(":", count("*"), F.hex(digest))).first()[0]


def with_sequence(lines: DataFrame) -> DataFrame:
    """Add a ``split`` key and a ``sequence`` number that is consecutive within each split.

    Must be applied directly after the read, before any filter or shuffle.
    """
    split_key = xxhash64("file_path", "split_start")
    return lines.withColumns(
        {"split": split_key, "sequence": monotonically_increasing_id()}
    )


def prevalidate_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Keep potentially invalid lines and aggregate the rest into a ``lines`` count per split.

    Each aggregate row takes the ``sequence`` of its last line.
    """
    line = col("line")
    is_suspect = (line != "") & ~passes_fast_validation(
        line, [field.type for field in fields]
    )
    suspect_line = when(is_suspect, struct("file_name", "sequence", "line")).alias(
        "kept"
    )
    counts = lines.groupBy(*_SPLIT_COLUMNS, suspect_line).agg(
        count("*").alias("lines"), F.max("sequence").alias("sequence")
    )
    return counts.select(
        *_SPLIT_COLUMNS, "lines", "sequence", "kept.file_name", "kept.line"
    )


def compute_split_offsets(prevalidated: DataFrame) -> DataFrame:
    """Return each split's ``lines`` count, ``last`` sequence number and line number offsets.

    Adding ``file_offset`` to a ``sequence`` gives the 1-based line number within its file.
    ``export_offset`` does the same across all files, ordered by path. Only one row per split
    is sorted.
    """
    splits = prevalidated.groupBy(*_SPLIT_COLUMNS).agg(
        F.sum("lines").alias("lines"), F.max("sequence").alias("last")
    )
    export_window = Window.orderBy("file_path", "split_start")
    file_running_total = F.sum("lines").over(export_window.partitionBy("file_path"))
    return splits.select(
        "split",
        "lines",
        "last",
        (F.sum("lines").over(export_window) - col("last")).alias("export_offset"),
        (file_running_total - col("last")).alias("file_offset"),
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines. Requires the ``line_no`` column."""
    return lines.filter((col("line_no") != 1) & (col("line") != ""))


def with_cells(lines: DataFrame, width: int = len(FIELDS)) -> DataFrame:
    """Add ``cells``, which is null unless the line has exactly ``width`` well-formed cells."""
    cells = col("cells")
    tokenized = lines.withColumn("cells", split_cells(col("line")))
    return tokenized.withColumn("cells", when(size(cells) == width, cells))


def parse_lines(lines: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Add the typed record columns and ``faults``, an array of (position, reason, cell) errors.

    A line is loadable if the array is empty. Position 0 indicates a line-level error.
    """
    return make_line_parser(fields)(lines)


def make_line_parser(fields: Sequence[Field]) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``parse_lines`` for one schema, building its expressions only once."""
    convert = make_column_converter(
        {
            f.name: (f"cells[{index}]", CELL_PARSERS[f.type])
            for index, f in enumerate(fields)
        }
    )
    cell_errors = ", ".join(
        f"IF({field.name} IS NULL AND cells[{index}] != '', "
        f"{_parse_error_sql(index + 1, ERROR_REASON_BY_TYPE[field.type], f'cells[{index}]')}, NULL)"
        for index, field in enumerate(fields)
        if field.type in ERROR_REASON_BY_TYPE
    )
    line_error = _parse_error_sql(0, "cell_count", "CAST(NULL AS STRING)")
    errors = expr(
        f"IF(cells IS NULL, array({line_error}), array_compact(array({cell_errors})))"
    )

    def parse(lines: DataFrame) -> DataFrame:
        return (
            convert(with_cells(lines, len(fields)))
            .withColumn("faults", errors)
            .drop("cells")
        )

    return parse


def filter_by_parse_status(parsed: DataFrame, loadable: bool) -> DataFrame:
    """Filter ``parse_lines`` output to valid lines if ``loadable``, otherwise to invalid ones."""
    # A plain filter would be pushed down below the parsing and repeat it for every cell.
    match_flag = when((size("faults") == 0) == loadable, array(lit(True)))
    return (
        parsed.withColumn("wanted", explode_outer(match_flag))
        .filter("wanted")
        .drop("wanted")
    )


def _parse_error_sql(position: int, reason: str, cell: str) -> str:
    return (
        f"named_struct('position', {position}L, 'reason', '{reason}', 'cell', {cell})"
    )
