"""Profile raw CSV exports and JSON document dumps before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    inline_outer,
    isnotnull,
    posexplode,
    posexplode_outer,
    when,
)

from kerbline.functions.cells import parse_double, parse_integer
from kerbline.functions.json_values import is_json_date, json_kind
from kerbline.operators.aggregates import count_by_key, scalar_aggregate
from kerbline.records import FIELDS
from kerbline.sources.csv_export import parse_lines, filter_data_lines, with_cells
from kerbline.sources.documents import with_fields
from kerbline.sources.inputs import create_local_dataframe

# The export schema declares only timestamps and booleans. The reader must infer the other types.
UNDECLARED_FIELDS = {
    position: field.name
    for position, field in enumerate(FIELDS, start=1)
    if field.type not in ("timestamp_ntz", "boolean")
}


def ingest_bad_cells(lines: DataFrame) -> DataFrame:
    """Return file, line, position, reason and cell for each error that would fail a strict load."""
    parsed = parse_lines(filter_data_lines(lines))
    # A plain inline makes Spark add a filter that parses every line a second time.
    exploded = parsed.select("file_name", "line_no", inline_outer("faults"))
    return exploded.filter(isnotnull("position"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count cells by class and infer the narrowest compatible type for each undeclared field."""
    cells = (
        with_cells(filter_data_lines(lines))
        .select(posexplode_outer("cells").alias("index", "cell"))
        .select((col("index") + 1).cast("bigint").alias("position"), "cell")
        .filter(col("position").isin(list(UNDECLARED_FIELDS)))
    )
    fields = create_local_dataframe(
        lines.sparkSession,
        UNDECLARED_FIELDS.items(),
        {"position": "bigint", "column_name": "string"},
    )
    field_stats = fields.join(_count_cell_classes(cells), "position", "left").fillna(0)
    return field_stats.withColumn("inferred_type", _narrowest_type())


def infer_narrowest_types(df: DataFrame) -> list[str]:
    """Infer the narrowest type that fits all non-null values of each string column."""
    cells = df.select(posexplode(array(df.columns)).alias("position", "cell")).dropna()
    inferred_types = dict(
        _count_cell_classes(cells).select("position", _narrowest_type()).collect()
    )
    return [
        inferred_types.get(position, "string") for position in range(len(df.columns))
    ]


def _count_cell_classes(cells: DataFrame) -> DataFrame:
    cell = col("cell")
    cell_class = (
        when(cell == "", "blanks")
        .when(parse_integer(cell).isNotNull(), "integers")
        .when(parse_double(cell).isNotNull(), "decimals")
        .otherwise("texts")
    )
    class_counts = [
        count_if(col("class") == name).alias(name)
        for name in ("blanks", "integers", "decimals", "texts")
    ]
    return cells.withColumn("class", cell_class).groupBy("position").agg(*class_counts)


def _narrowest_type() -> Column:
    return (
        when(expr("texts > 0 OR integers + decimals = 0"), "string")
        .when(col("decimals") > 0, "double")
        .otherwise("bigint")
    )


def document_schema(docs: DataFrame) -> DataFrame:
    """Return the count and share of documents for each top-level field and JSON type."""
    values = with_fields(docs).select(explode_outer("fields").alias("field", "value"))
    value = col("value")
    base_type = col("plain_kind")
    values = values.filter(isnotnull("field")).withColumn(
        "plain_kind", json_kind(value)
    )
    json_type = when((base_type == "object") & is_json_date(value), "date").otherwise(
        base_type
    )
    counts = count_by_key(values, "field", json_type.alias("kind"))
    share = col("count") / scalar_aggregate(docs, count("*"))
    return counts.select(
        "field", "kind", col("count").alias("docs"), share.alias("share")
    )
