"""Transformations that explode, unpivot, flatten, convert and union DataFrames."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, transform
from pyspark.sql.types import DataType, StructType

from kerbline.functions.weather import (
    normalize_condition,
    split_conjunction,
    weather_labels,
)
from kerbline.operators.filters import filter_non_empty
from kerbline.records import FEATURE_BY_FLAG

Conversions = Mapping[str, tuple[str, Callable[[Column], Column]]]


def explode_conditions(
    df: DataFrame, column: str = "weather_condition", distinct: bool = False
) -> DataFrame:
    """Replace the weather text with ``condition``, exploded to one row per label.

    If ``distinct`` is true, labels are deduplicated per row. Rows without text are dropped.
    """
    df = filter_non_empty(df, column)
    text = col(column)
    if distinct:
        labelled = df.withColumn(
            "condition", explode(array_distinct(weather_labels(text)))
        )
    else:
        exploded = df.withColumn("condition", explode(split_conjunction(text)))
        labelled = exploded.withColumn(
            "condition", normalize_condition(col("condition"))
        )
    return labelled.drop(column)


def unpivot_flags(
    df: DataFrame, id_columns: Sequence[str], flags: Mapping[str, str] = FEATURE_BY_FLAG
) -> DataFrame:
    """Return one row with ``id_columns`` and ``location`` for each flag that is true.

    ``flags`` maps each flag column to its name in the result.
    """
    wide = df.select(
        *id_columns, *[col(flag).alias(name) for flag, name in flags.items()]
    )
    return (
        wide.unpivot(list(id_columns), None, "location", "is_set")
        .filter("is_set")
        .drop("is_set")
    )


def flatten_keys(df: DataFrame) -> DataFrame:
    """Recursively replace every struct column with its leaf fields."""

    def flatten(column: Column, name: str, data_type: DataType) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [column.alias(name)]
        return [
            leaf
            for f in data_type
            for leaf in flatten(column[f.name], f.name, f.dataType)
        ]

    return df.select(
        *[
            leaf
            for f in df.schema
            for leaf in flatten(col(f"`{f.name}`"), f.name, f.dataType)
        ]
    )


def with_converted_columns(df: DataFrame, conversions: Conversions) -> DataFrame:
    """Add columns, each defined by an SQL expression and a function that converts its value."""
    return make_column_converter(conversions)(df)


def make_column_converter(conversions: Conversions) -> Callable[[DataFrame], DataFrame]:
    """Build the transformation that ``with_converted_columns`` applies.

    Values that share a function are converted in one loop over an array. Inlining the conversion
    for each of dozens of columns makes the generated method too large for the JVM to compile.
    """
    names_by_function: dict[Callable, list[str]] = {}
    for name, (_, convert) in conversions.items():
        names_by_function.setdefault(convert, []).append(name)
    arrays, elements = {}, {}
    for convert, names in names_by_function.items():
        array_name = f"converted_{len(arrays)}"
        values = ", ".join(conversions[name][0] for name in names)
        arrays[array_name] = transform(expr(f"array({values})"), convert)
        elements |= {
            name: f"{array_name}[{index}] AS `{name}`"
            for index, name in enumerate(names)
        }
    select_exprs = [elements[name] for name in conversions]
    return (
        lambda df: df.withColumns(arrays).selectExpr("*", *select_exprs).drop(*arrays)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined, *rest = dfs
    for df in rest:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined
