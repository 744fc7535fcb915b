"""Typed accessors for JSON values stored as variants, without implicit type coercion.

Each accessor returns null for a missing value, a JSON null or a type mismatch. For example, neither
``"2020"`` nor ``2020.0`` is read as an integer.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_substr,
    schema_of_variant,
    try_element_at,
    try_variant_get,
    when,
)

# Variant type -> JSON type. The first three letters uniquely identify each variant type.
_KIND_OF_TYPE = {
    "BIGINT": "long",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
_KINDS = ", ".join(f"'{name[:3]}', '{kind}'" for name, kind in _KIND_OF_TYPE.items())

_DATE_MEMBER = '$["$date"]'
_DATE = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def json_kind(value: Column) -> Column:
    """Return the JSON type name. A ``long`` fits in 64 bits and has no fraction or exponent."""
    return try_element_at(expr(f"map({_KINDS})"), schema_of_variant(value).substr(1, 3))


def is_json_date(value: Column) -> Column:
    """Return whether the value is an object with a ``$date`` field, regardless of its content."""
    return try_variant_get(value, _DATE_MEMBER, "variant").isNotNull()


def json_long(value: Column) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Extract any JSON number as a double."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_text(value: Column, raw_json: Column) -> Column:
    """Extract a string, or an integer (such as a zip code) as a string.

    Variants do not distinguish integers wider than 64 bits from decimals. ``raw_json`` is the
    value's original JSON text and is only evaluated for those numbers.
    """
    variant_type = schema_of_variant(value)
    return when(variant_type.isin("STRING", "BIGINT"), value.try_cast("string")).when(
        variant_type.rlike("^(DECIMAL|DOUBLE)"),
        regexp_substr(raw_json, lit(r"\A-?\d+\z")),
    )


def json_timestamp(value: Column) -> Column:
    """Parse ``{"$date": "yyyy-MM-ddTHH:mm:ssZ"}``. The timestamp is local despite the Z suffix."""
    text = try_variant_get(value, _DATE_MEMBER, "string")
    return when(text.rlike(_DATE), text.substr(1, 19).try_cast("timestamp_ntz"))
