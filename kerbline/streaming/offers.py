"""Validate offers (submitted summary documents) as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.jobs.offers import route_offers
from kerbline.plans.offers import check_offers
from kerbline.sources.scratch import staged
from kerbline.sources.warehouse import Warehouse
from kerbline.streaming.runner import Batch, start


def stream_validated_sink(
    warehouse: Warehouse, offers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route valid offers to their target tables and quarantine the rest with their violations."""
    return start(warehouse, "offers", check_offers(offers), _route_batch, every)


def _route_batch(batch: Batch) -> None:
    with staged(batch.rows) as validated_df:
        batch.publish(route_offers(validated_df))
