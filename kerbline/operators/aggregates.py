"""Counts, shares and rankings. Each transformation reduces groups before shuffling them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, struct, try_divide


def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row ``count`` for each distinct key."""
    return df.groupBy(*keys).count()


def sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up a ``count`` column to coarser keys."""
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def distinct_values(df: DataFrame, column: Column | str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another DataFrame."""
    return df.select(aggregate).scalar()


def share_of_partition(
    counts: DataFrame,
    partition_by: Sequence[str] = ("year",),
    output_column: str = "perc",
) -> DataFrame:
    """Add each row's fraction of the total ``count`` of its window partition.

    Each partition is processed by a single task, so apply this to counts, never to raw records.
    """
    total = F.sum("count").over(Window.partitionBy(*partition_by))
    return counts.withColumn(output_column, try_divide("count", total))


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``rank``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only the top
    ``limit`` rows per group in each task before the shuffle, so groups may be of any size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("rank", rank).filter(col("rank") <= limit)
    return top_rows.withColumn("rank", col("rank").cast("bigint"))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    version_column: str,
    *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the highest ``version_column`` per key, plus any ``extra_aggs``.

    Using an aggregate instead of a window shuffles only one row per key from each task.
    """
    latest = max_by(struct("*"), version_column).alias("latest")
    aggregated = df.groupBy(*keys).agg(latest, *extra_aggs)
    return aggregated.select("latest.*", *aggregated.columns[len(keys) + 1 :])
