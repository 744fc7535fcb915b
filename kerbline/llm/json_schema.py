"""Validate JSON values against the subset of JSON Schema used for tool arguments."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    concat,
    flatten,
    lit,
    map_keys,
    nvl,
    to_json,
    transform,
    try_variant_get,
    when,
)

from kerbline.functions.json_values import json_kind, json_number

# Maps each JSON Schema type to the ``json_kind`` values that it accepts.
_KINDS = {
    "string": ["string"],
    "integer": ["long"],
    "number": ["long", "double"],
    "boolean": ["boolean"],
    "array": ["array"],
    "object": ["object"],
    "null": ["null"],
}
_ASSERTIONS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"title", "description", "default", "examples"}


def violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """What is wrong with a variant, as a list of texts such as ``wrong_type:$.days``.

    A SQL null stands for an absent value and breaks nothing. An integer is written without a
    fraction. A keyword that is not checked here is refused, so that none is silently ignored.
    """
    if unsupported := set(schema) - _ASSERTIONS - _ANNOTATIONS:
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")
    error_conditions = {}
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        error_conditions["wrong_type"] = ~json_kind(value).isin(
            [k for name in types for k in _KINDS[name]]
        )
    if "enum" in schema:
        options = [to_json(lit(option).cast("variant")) for option in schema["enum"]]
        error_conditions["not_in_enum"] = ~to_json(value).isin(
            [nvl(o, lit("null")) for o in options]
        )
    if "minimum" in schema:
        error_conditions["below_minimum"] = json_number(value) < schema["minimum"]
    if "maximum" in schema:
        error_conditions["above_maximum"] = json_number(value) > schema["maximum"]
    errors = [
        _error_array_if(condition, f"{name}:{path}")
        for name, condition in error_conditions.items()
    ]
    errors += _validate_properties(
        try_variant_get(value, "$", "map<string, variant>"), schema, path
    )
    if "items" in schema:
        items = try_variant_get(value, "$", "array<variant>")
        item_errors = transform(
            items, lambda item: violations(item, schema["items"], f"{path}[]")
        )
        errors.append(array_distinct(flatten(item_errors)))
    return flatten(array_compact(array(*errors).cast("array<array<string>>")))


def _validate_properties(
    properties: Column, schema: Mapping, path: str
) -> list[Column]:
    declared = schema.get("properties", {})
    names = map_keys(properties)
    errors = [
        _error_array_if(~array_contains(names, name), f"missing:{path}.{name}")
        for name in schema.get("required", [])
    ]
    errors += [
        violations(properties[name], declared[name], f"{path}.{name}")
        for name in declared
    ]
    allow_additional = schema.get("additionalProperties", True)
    if not isinstance(allow_additional, bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")
    if not allow_additional:
        undeclared = array_except(names, lit(list(declared)).cast("array<string>"))
        errors.append(
            transform(undeclared, lambda n: concat(lit(f"unexpected:{path}."), n))
        )
    return errors


def _error_array_if(condition: Column, message: str) -> Column:
    return when(condition, array(lit(message)))
