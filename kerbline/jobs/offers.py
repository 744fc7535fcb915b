"""Ingest summary documents from external writers ("offers") and deduplicate appended rows.

Offers are written to the same four tables that the summary jobs write and the dashboard reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from kerbline.operators.reshape import union_all
from kerbline.operators.skew import salted_join
from kerbline.plans.offers import compact, check_offers
from kerbline.plans.summaries import union_summaries
from kerbline.sources.inputs import INPUT_COLUMNS
from kerbline.sources.scratch import staged
from kerbline.sources.tables import SUMMARIES
from kerbline.sources.warehouse import Table, Warehouse, TableWrite

QUARANTINED_OFFERS = Table(
    "quarantined_offers",
    {**INPUT_COLUMNS["summary_offers"], "broken_rules": "array<string>"},
)


def route_offers(checked_df: DataFrame) -> list[TableWrite]:
    """Build appends that route valid offers to their tables and invalid ones to quarantine."""
    valid_df = checked_df.filter("size(broken_rules) = 0")
    return [
        TableWrite(
            QUARANTINED_OFFERS, checked_df.filter("size(broken_rules) > 0"), "append"
        ),
        *[
            TableWrite(
                summary, valid_df.filter(col("target_name") == summary.name), "append"
            )
            for summary in SUMMARIES
        ],
    ]


def accept_offers(warehouse: Warehouse, offers: DataFrame) -> None:
    """Append every valid offer, regardless of its batch, and quarantine the rest."""
    with staged(check_offers(offers)) as checked_df:
        warehouse.publish(route_offers(checked_df))


def accept_batches(warehouse: Warehouse, offers: DataFrame) -> None:
    """Append batches whose offers are all valid, and quarantine the other batches in full.

    A valid offer in a rejected batch is quarantined under the rule ``batch``.
    """
    with staged(check_offers(offers)) as checked_df:
        batch_status_df = checked_df.groupBy("batch_id").agg(
            count("*").alias("offers"),
            expr("bool_or(size(broken_rules) > 0) AS refused"),
        )
        with staged(batch_status_df) as batches_df:
            df = salted_join(
                checked_df, batches_df, "batch_id", "offers", "offer_id", how="left"
            )
            rules = expr(
                "IF(refused AND size(broken_rules) = 0, array('batch'), broken_rules)"
            )
            warehouse.publish(route_offers(df.withColumn("broken_rules", rules)))


def compact_summaries(warehouse: Warehouse) -> None:
    """Deduplicate the four summary tables, keeping the latest row per key. Idempotent."""
    warehouse.publish(
        [
            TableWrite(
                summary,
                compact(warehouse.read_with_provenance(summary), summary),
                "replace",
            )
            for summary in SUMMARIES
        ]
    )


def read_stored_offers(warehouse: Warehouse) -> DataFrame:
    """Return the union of the offers stored in the four tables, tagged by ``target_name``."""
    tables = {
        summary.name: warehouse.read_with_provenance(summary) for summary in SUMMARIES
    }
    offers_df = (
        union_summaries(tables, "target_name")
        .filter("offer_id IS NOT NULL")
        .drop("written")
    )
    return offers_df.fillna({"copies": 1})


def offer_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count the ``stored`` and ``quarantined`` offers for each target table."""
    outcomes_df = union_all(
        [
            read_stored_offers(warehouse).select("target_name", "copies"),
            warehouse.read(QUARANTINED_OFFERS).select("target_name"),
        ]
    )
    return outcomes_df.groupBy("target_name").agg(
        coalesce(F.sum("copies"), lit(0)).alias("stored"),
        count_if(isnull("copies")).alias("quarantined"),
    )
