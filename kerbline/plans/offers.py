"""Validate offers: JSON documents that external writers submit to the summary tables.

Offers are checked against the target table's constraints. JSON values are typed individually, so
a type mismatch invalidates a single row rather than a whole column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from kerbline.functions.json_values import json_kind
from kerbline.operators.aggregates import latest_per_key
from kerbline.operators.validation import failed_checks
from kerbline.sources.documents import with_fields
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.tables import LOCATION, SUMMARIES, Summary

KIND_BY_TYPE = {"bigint": "long", "double": "double", "string": "string"}

# A field has the same type in every summary that declares it.
FIELD_TYPES = {
    name: dtype for summary in SUMMARIES for name, dtype in summary.columns.items()
}


def with_typed_fields(offers: DataFrame) -> DataFrame:
    """Add value and JSON type columns for each declared field, such as ``year`` and ``year_kind``.

    A missing field has JSON type ``null``. The value is null unless its type matches the schema.
    """
    parsed = with_fields(offers, FIELD_TYPES).withColumns(
        {
            f"{name}_kind": coalesce(json_kind(col(f"fields.{name}")), lit("null"))
            for name in FIELD_TYPES
        }
    )
    cast_exprs = [
        f"IF({name}_kind = '{KIND_BY_TYPE[dtype]}', try_cast(fields.{name} AS {dtype}), NULL) {name}"
        for name, dtype in FIELD_TYPES.items()
    ]
    return parsed.selectExpr("*", *cast_exprs).drop("fields")


def check_offers(offers: DataFrame) -> DataFrame:
    """Add the document's typed values and ``broken_rules``, which is empty for a valid offer."""
    target = col("target_name")
    checks = {"target": ~target.isin([summary.name for summary in SUMMARIES])}
    for name, declared_type in FIELD_TYPES.items():
        json_type = col(f"{name}_kind")
        is_required = target.isin(
            [s.name for s in SUMMARIES if name in s.rules.required]
        )
        is_declared = target.isin([s.name for s in SUMMARIES if name in s.columns])
        checks[f"required:{name}"] = is_required & (json_type == "null")
        checks[f"type:{name}"] = is_declared & ~json_type.isin(
            "null", KIND_BY_TYPE[declared_type]
        )
    for summary in SUMMARIES:
        for name, allowed in summary.allowed.items():
            checks[f"enum:{name}"] = (target == summary.name) & ~col(name).isin(
                *allowed
            )
    violations = failed_checks(checks).alias("broken_rules")
    return with_typed_fields(offers).select(*offers.columns, *FIELD_TYPES, violations)


def missing_fields(offers: DataFrame) -> DataFrame:
    """Count total ``offers`` and missing-value ``violations`` per table and required field."""
    null_counts = [
        count_if(col(f"{name}_kind") == "null").alias(name) for name in FIELD_TYPES
    ]
    counts = (
        with_typed_fields(offers)
        .groupBy("target_name")
        .agg(count("*").alias("offers"), *null_counts)
        .unpivot(["target_name", "offers"], list(FIELD_TYPES), "field", "violations")
    )
    required_fields = create_local_dataframe(
        offers.sparkSession,
        [
            (summary.name, name)
            for summary in SUMMARIES
            for name in summary.rules.required
        ],
        {"target_name": "string", "field": "string"},
    )
    return required_fields.join(counts, ["target_name", "field"], "left").fillna(0)


def mistyped_fields(offers: DataFrame) -> DataFrame:
    """Return each offer's declared fields whose ``found`` JSON type differs from ``expected``."""
    fields = [
        struct(
            lit(name).alias("field"),
            lit(KIND_BY_TYPE[declared_type]).alias("expected"),
            col(f"{name}_kind").alias("found"),
            col("target_name")
            .isin([summary.name for summary in SUMMARIES if name in summary.columns])
            .alias("declared"),
        )
        for name, declared_type in FIELD_TYPES.items()
    ]
    return (
        with_typed_fields(offers)
        .select("offer_id", "target_name", inline(array(*fields)))
        .filter("declared AND found NOT IN ('null', expected)")
        .drop("declared")
    )


def unknown_locations(offers: DataFrame) -> DataFrame:
    """Return the violation count, batch count and first offer id per invalid road feature name."""
    location_offers = with_typed_fields(
        offers.filter(col("target_name") == LOCATION.name)
    )
    is_unknown = ~col("location").isin(*LOCATION.allowed["location"])
    invalid_batch_id = when(is_unknown, col("batch_id"))
    # Filter after the first aggregation so Spark does not parse each document once per predicate.
    batch_counts = (
        location_offers.groupBy("location", invalid_batch_id)
        .agg(
            count(invalid_batch_id).alias("violations"),
            F.min("offer_id").alias("first_offer_id"),
        )
        .filter("violations > 0")
    )
    return batch_counts.groupBy("location").agg(
        F.sum("violations").alias("violations"),
        count("*").alias("batches"),
        F.min("first_offer_id").alias("first_offer_id"),
    )


def compact(stored: DataFrame, summary: Summary) -> DataFrame:
    """Deduplicate a summary to the latest stored row per key, summing ``copies``.

    Between two offers, the higher id takes precedence regardless of write order. In all other
    cases the most recent write takes precedence.
    """

    def deduplicate(df: DataFrame, keys: list, *order_by: str) -> DataFrame:
        total_copies = F.sum(coalesce("copies", lit(1))).alias("all_copies")
        latest = latest_per_key(
            df.withColumn("age", struct(*order_by)), keys, "age", total_copies
        )
        return latest.drop("age", "copies").withColumnRenamed("all_copies", "copies")

    latest_by_source = deduplicate(
        stored, [*summary.keys, isnull("offer_id")], "offer_id", "written"
    )
    return deduplicate(latest_by_source, summary.keys, "written", "offer_id")
