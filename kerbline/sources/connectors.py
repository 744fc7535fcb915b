"""Read from and write to external systems through Spark connectors.

The format and options are passed through to Spark, so a database is accessed the same way as a
folder of ORC files. The connector must be on the session's classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.functions.cells import CELL_PARSERS
from kerbline.operators.reshape import with_converted_columns
from kerbline.records import FIELDS, RECORD_COLUMNS

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def read_records(
    spark: SparkSession,
    source_format: str,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    id_column: str | None = None,
) -> DataFrame:
    """Read accidents from a self-describing source and conform them to the record schema.

    Columns are matched by column name or export name, and missing columns are null. Strings are
    parsed as in a CSV export, and numbers are cast only if the cast is lossless. Values that fail
    to convert become null and are counted in the row's ``bad_cells``. ``record_id`` comes from
    ``id_column``, falling back to an existing ``record_id`` column and then to generated IDs.
    """
    df = spark.read.format(source_format).options(**(options or {})).load(path)
    # Alias columns by position, since Spark treats ``ID`` and ``id`` as the same name.
    aliases = {
        name: (f"given_{index}", dtype) for index, (name, dtype) in enumerate(df.dtypes)
    }
    matched = {
        f: source
        for f in FIELDS
        if (source := aliases.get(f.name) or aliases.get(f.export_name))
    }
    if not matched:
        raise ValueError(
            f"the source has none of the record columns, only {df.columns}"
        )
    if id_column is not None and id_column not in aliases:
        raise ValueError(f"the source has no column {id_column}")
    id_expr, _ = aliases.get(
        id_column or "record_id", ("monotonically_increasing_id()", "bigint")
    )

    casts = {
        f.name: expr(f"CAST(NULL AS {f.type})") for f in FIELDS if f not in matched
    }
    parsers, error_exprs = {}, ["0L"]
    for field, (column, dtype) in matched.items():
        if dtype == "string" != field.type:
            parsers[field.name] = column, CELL_PARSERS[field.type]
            error_exprs.append(f"IF({field.name} IS NULL AND {column} != '', 1, 0)")
        else:
            casts[field.name] = expr(_lossless_cast_sql(column, dtype, field.type))
            if dtype != field.type:
                error_exprs.append(
                    f"IF({field.name} IS NULL AND {column} IS NOT NULL, 1, 0)"
                )
    renamed = df.toDF(*[f"given_{index}" for index in range(len(df.columns))])
    return with_converted_columns(renamed.withColumns(casts), parsers).selectExpr(
        f"bigint({id_expr}) AS record_id",
        *RECORD_COLUMNS,
        f"{' + '.join(error_exprs)} AS bad_cells",
    )


def _lossless_cast_sql(column: str, from_type: str, to_type: str) -> str:
    """Build SQL that casts a column to ``to_type``, giving null unless the cast is lossless."""
    if from_type == to_type:
        return column
    if (from_type, to_type) == ("timestamp", "timestamp_ntz"):
        # Stores without a timezone-naive type save the wall-clock time as if it were UTC.
        epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        return f"{epoch} + INTERVAL 1 MICROSECOND * unix_micros({column})"
    is_numeric = from_type in (
        *_INTEGER_TYPES,
        "float",
        "double",
    ) or from_type.startswith("decimal")
    if not is_numeric or to_type == "timestamp_ntz":
        return f"CAST(NULL AS {to_type})"
    converted = f"try_cast({column} AS {to_type})"
    # The maximum bigint and 2 ** 63 cast to each other, so a round-trip check misses the loss.
    limit = (
        f"{2**63}D" if {from_type, to_type} == {"bigint", "double"} else "double('inf')"
    )
    is_lossless = f"try_cast({converted} AS {from_type}) = {column} AND abs(double({column})) < {limit}"
    return f"IF({is_lossless}, {converted}, NULL)"


def append_rows(
    df: DataFrame,
    sink_format: str,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append rows to an external table or collection."""
    df.write.format(sink_format).options(**(options or {})).mode("append").save(path)
