"""Validate rows against a table's rules before they are written."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)


@dataclass(frozen=True)
class ValidationRules:
    """The exact type of each field, the optional fields, and any allowed values.

    Undeclared fields are not validated.
    """

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The fields that must be present and not null."""
        return [name for name in self.types if name not in self.optional]


def check_required(df: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    """Build checks that flag nulls in required columns. A missing column fails every row."""
    return {
        f"required:{name}": isnull(name) if name in df.columns else lit(True)
        for name in columns
    }


def check_types(df: DataFrame, expected_types: Mapping[str, str]) -> dict[str, Column]:
    """Build checks that flag non-null values in columns that do not have their declared type."""
    return {
        f"type:{name}": isnotnull(name)
        for name, actual_type in df.dtypes
        if expected_types.get(name, actual_type) != actual_type
    }


def check_enum(
    df: DataFrame, allowed: Mapping[str, Iterable[str]]
) -> dict[str, Column]:
    """Build checks that flag values outside a string column's allowed set."""
    return {
        f"enum:{name}": ~col(name).isin(*values)
        for name, values in allowed.items()
        if (name, "string") in df.dtypes
    }


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return an array with the names of the checks whose failure condition is true."""
    return array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )


def split_valid(df: DataFrame, rules: ValidationRules) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with the declared columns, and rejects as ``row`` and ``broken_rules``."""
    checks = {
        **check_required(df, rules.required),
        **check_types(df, rules.types),
        **check_enum(df, rules.allowed),
    }
    violations = failed_checks(checks)
    # In a valid row, any column that is missing or has the wrong type is optional and null.
    declared_columns = [
        (
            name
            if (name, data_type) in df.dtypes
            else lit(None).cast(data_type).alias(name)
        )
        for name, data_type in rules.types.items()
    ]
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return (
        df.filter(size(violations) == 0).select(*declared_columns),
        df.filter(size(violations) > 0).select(
            row_json.alias("row"), violations.alias("broken_rules")
        ),
    )
