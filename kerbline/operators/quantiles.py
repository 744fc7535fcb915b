"""Exact percentiles of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, shiftright, struct, when

from kerbline.operators.aggregates import count_by_key
from kerbline.sources.scratch import materialize


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    block_bits: int = 14,
) -> DataFrame:
    """Return each group's ``size``, ``mean`` and one column per percentile, such as ``p90``.

    ``column`` must contain non-null integers. Percentiles use the nearest-rank method: the
    smallest value that is greater than or equal to at least that percentage of the rows.

    Spark's ``percentile`` holds all of a group's values in memory. This function instead counts
    each distinct value, uses a histogram of value blocks to locate each percentile, and sorts only
    the blocks that contain one.
    """
    # Wrap the key in a struct to make the join null-safe.
    counts = count_by_key(df, *keys, column).select(
        struct(*keys).alias("group"),
        shiftright(column, block_bits).alias("block"),
        col(column).alias("value"),
        "count",
    )
    counts = materialize(counts)

    group_window = Window.partitionBy("group")
    weighted_value = col("value").cast("decimal(19, 0)") * col("count")
    histogram = (
        counts.groupBy("group", "block")
        .agg(F.sum("count").alias("rows"), F.sum(weighted_value).alias("amount"))
        .withColumns(
            {
                "size": F.sum("rows").over(group_window),
                "total": F.sum("amount").over(group_window),
                "below": F.sum("rows").over(group_window.orderBy("block"))
                - col("rows"),
            }
        )
    )
    ranks = {
        f"p{p}": expr(f"greatest((size * {p} + 99) div 100, 1)") for p in percentiles
    }
    contains_percentile = exists(
        array(*ranks.values()),
        lambda rank: (rank - col("below")).between(1, col("rows")),
    )

    block_window = Window.partitionBy("group", "block").orderBy("value")
    return (
        counts.join(histogram.filter(contains_percentile), ["group", "block"])
        .withColumn("reached", col("below") + F.sum("count").over(block_window))
        .groupBy(
            "group", "size", (col("total").cast("double") / col("size")).alias("mean")
        )
        .agg(
            *[
                F.min(when(col("reached") >= rank, col("value"))).alias(name)
                for name, rank in ranks.items()
            ]
        )
        .select("group.*", "size", "mean", *ranks)
    )
