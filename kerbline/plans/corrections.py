"""Deduplicate records and apply inserts and updates from the change feed.

Each feed message contains a full record. For each id, the message with the highest ``update_id``
takes precedence, regardless of arrival order. Messages with a null id cannot be applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, lit, struct, when

from kerbline.operators.aggregates import latest_per_key
from kerbline.operators.filters import filter_not_null
from kerbline.operators.reshape import union_all
from kerbline.operators.skew import salted_join
from kerbline.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20


def find_duplicate_ids(accidents: DataFrame) -> DataFrame:
    """Return duplicate ids with their ``versions`` count and ``first`` and ``last`` record ids."""
    grouped = filter_not_null(accidents, "id").groupBy("id")
    id_stats = grouped.agg(
        count("*").alias("versions"),
        F.min("record_id").alias("first"),
        F.max("record_id").alias("last"),
    )
    return materialize(id_stats.filter("versions > 1"))


def find_duplicate_records(accidents: DataFrame) -> DataFrame:
    """Return each duplicate's ``record_id`` and ``id``, with that id's ``first`` record id."""
    records = accidents.select("record_id", "id")
    duplicate_ids = find_duplicate_ids(accidents)
    joined = salted_join(
        records, duplicate_ids, "id", size="versions", spread_by="record_id"
    )
    return joined.filter("record_id > first").select("record_id", "id", "first")


def dedupe_accidents(
    accidents: DataFrame, max_broadcast: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the most recently loaded record for each id, with its ``versions`` count.

    All records with a null id are kept. If the duplicate ids fit in ``max_broadcast`` bytes, they
    are broadcast to avoid shuffling the wide records. Otherwise records are aggregated by id.
    """
    duplicate_ids = find_duplicate_ids(accidents)
    estimated_bytes = duplicate_ids.selectExpr(
        "coalesce(sum(octet_length(id) + 32), 0)"
    ).first()[0]
    if estimated_bytes <= max_broadcast:
        joined = accidents.join(broadcast(duplicate_ids), "id", "left")
        latest = joined.filter("last IS NULL OR record_id = last")
        return latest.selectExpr(
            *accidents.columns, "coalesce(versions, 1) AS versions"
        )
    fallback_key = when(isnull("id"), col("record_id"))
    return latest_per_key(
        accidents, ["id", fallback_key], "record_id", count("*").alias("versions")
    )


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the message with the highest ``update_id`` for each non-null id."""
    return latest_per_key(filter_not_null(feed, "id"), ["id"], "update_id")


def get_unapplied_messages(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest message per id, unless it or a newer one has already been applied."""
    applied = records.selectExpr("id AS applied_id", "update_id AS applied")
    is_stale = expr("id = applied_id AND update_id <= applied")
    return get_latest_messages(feed).join(applied, is_stale, "left_anti")


def upsert_messages(accidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``accidents``, replacing all records with a matching id."""
    return union_all([accidents.join(updates.select("id"), "id", "left_anti"), updates])


def filter_new_messages(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest message per id if it is newer than every message applied to that id.

    ``ledger`` holds the applied messages, with ``id``, ``update_id`` and any other columns the
    caller needs. The result has the same columns, plus a ``previous`` struct containing the
    superseded ledger row, if any.
    """
    latest = get_latest_messages(feed.select(*ledger.columns))
    matched_ledger = ledger.join(latest.select("id"), "id", "left_semi")
    previous = get_latest_messages(matched_ledger).select(
        "id", struct("*").alias("previous")
    )
    return latest.join(previous, "id", "left").filter(
        "previous IS NULL OR previous.update_id < update_id"
    )


def build_signed_deltas(added: DataFrame, removed: Sequence[DataFrame]) -> DataFrame:
    """Union added and removed rows, with a ``count`` of 1 and -1 respectively."""
    retractions = [df.withColumn("count", lit(-1)) for df in removed]
    return union_all([added.withColumn("count", lit(1)), *retractions])


def get_superseded_rows(new_messages: DataFrame) -> DataFrame:
    """Extract the superseded ledger rows from the output of ``filter_new_messages``."""
    return filter_not_null(new_messages, "previous").select("previous.*")
