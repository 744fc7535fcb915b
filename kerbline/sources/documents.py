"""Read schemaless JSON collections, where a field's type can vary between documents."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    get_json_object,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    try_parse_json,
    try_variant_get,
    when,
)

from kerbline.functions.cells import parse_integer
from kerbline.functions.json_values import (
    json_boolean,
    json_long,
    json_number,
    json_text,
    json_timestamp,
)
from kerbline.operators.reshape import with_converted_columns
from kerbline.records import FIELDS, RECORD_COLUMNS
from kerbline.sources.inputs import INPUT_COLUMNS, to_ddl

# Parsers by target column type. Each takes a struct of a field's value and JSON path.
_READERS = {
    "string": lambda field: json_text(
        field.value, call_function("get_json_object", "doc", field.path)
    ),
    "bigint": lambda field: json_long(field.value),
    "double": lambda field: json_number(field.value),
    "boolean": lambda field: json_boolean(field.value),
    "timestamp_ntz": lambda field: json_timestamp(field.value),
}

_END_SENTINEL = "end of document"


def read_collection(
    spark: SparkSession,
    location: str,
    name: str,
    source_format: str = "json",
    options: Mapping[str, str] | None = None,
    id_field: str | None = None,
) -> DataFrame:
    """Read the collection ``name`` under ``location`` as ``doc_id`` and the JSON string ``doc``.

    The ``json`` and ``text`` formats read a JSON Lines dump. Integer IDs are extracted from
    ``id_field``, with a regex fallback for malformed documents. If ``id_field`` is not set, unique
    IDs are generated. Any other Spark format must provide ``doc_id`` and ``doc`` columns.
    """
    reader = spark.read.options(**(options or {}))
    path = f"{location}/{name}"
    if source_format not in ("json", "text"):
        df = reader.load(path, source_format)
        columns = INPUT_COLUMNS["accident_docs"]
        if not columns.items() <= set(df.dtypes):
            raise ValueError(f"{path} does not hold the columns {to_ddl(columns)}")
        return df.select(*columns)
    docs = reader.text(path).filter("value != ''").selectExpr("value AS doc")
    if id_field is None:
        return docs.select(monotonically_increasing_id().alias("doc_id"), "doc")
    json_id = get_json_object("doc", f"$['{id_field}']")
    fallback_id = regexp_extract("doc", rf'"\Q{id_field}\E"\s*:\s*(-?\d+)', 1)
    return docs.select(
        parse_integer(coalesce(json_id, fallback_id)).alias("doc_id"), "doc"
    )


def with_fields(docs: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Parse ``doc`` once and add a ``fields`` column with its top-level values as variants.

    The column is a struct of ``names`` if given, otherwise a map of all fields. It is null if the
    text is not exactly one JSON object.
    """
    schema = "map<string, variant>"
    if names is not None:
        schema = f"struct<{to_ddl(dict.fromkeys(names, 'variant'))}>"
    # Spark stops parsing after the first value, so append a sentinel to detect trailing text.
    wrapped = try_parse_json(concat(lit("["), "doc", lit(f',"{_END_SENTINEL}"]')))
    is_single_value = try_variant_get("marked", "$[1]", "string") == _END_SENTINEL
    is_single_value &= try_variant_get("marked", "$[2]", "variant").isNull()
    fields = when(is_single_value, try_variant_get("marked", "$[0]", schema))
    return (
        docs.withColumn("marked", wrapped).withColumn("fields", fields).drop("marked")
    )


def parse_accident_documents(
    docs: DataFrame, columns: Iterable[str] = RECORD_COLUMNS
) -> DataFrame:
    """Parse each document into a row of ``doc_id`` and the record ``columns`` (all by default).

    A missing or mistyped field becomes null without affecting the other columns.
    """
    selected_columns = set(columns)
    fields = [field for field in FIELDS if field.name in selected_columns]
    parsed = with_fields(docs, [field.export_name for field in fields])
    parsers = {
        f.name: (_field_struct_sql(f.export_name), _READERS[f.type]) for f in fields
    }
    return with_converted_columns(parsed, parsers).selectExpr("doc_id", *parsers)


def _field_struct_sql(name: str) -> str:
    return f"named_struct('value', fields.`{name}`, 'path', '$.{name}')"
