"""As-of join to the nearest row in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from kerbline.functions.clock import floor_divide
from kerbline.operators.filters import filter_not_null
from kerbline.operators.reshape import union_all


def asof_join_nearest(
    left: DataFrame, right: DataFrame, key: str, tolerance: int
) -> DataFrame:
    """Add to each left row the ``value`` of the right row with the same key and nearest ``at``.

    Only right rows within ``tolerance`` match; the value is null if there are none. Ties go to
    the earlier row, then to the lowest value.

    Candidate pairs are never generated. Both sides are deduplicated by key and timestamp, then
    sorted together in time buckets a few tolerances wide, which spreads a hot key across tasks.
    """
    width = max(8 * tolerance, 1)
    at = col("at")
    left_times = filter_not_null(left, key, "at").select(key, "at").distinct()
    lookup = (
        filter_not_null(right, key, "at")
        .groupBy(key, "at")
        .agg(F.min("value").alias("value"))
    )
    buckets = sequence(
        floor_divide(at - tolerance, width), floor_divide(at + tolerance, width)
    )
    candidate = struct("at", "value").alias("donor")
    timeline = union_all(
        [
            lookup.select(key, "at", explode(buckets).alias("stretch"), candidate),
            left_times.withColumn("stretch", floor_divide(at, width)),
        ]
    )

    # Both directions use a growing window frame, which takes one pass; a shrinking frame would not.
    window = Window.partitionBy(key, "stretch").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_candidate = last("donor", ignorenulls=True)
    neighbours = timeline.withColumns(
        {
            "before": last_candidate.over(window.orderBy(at, isnull("donor"))),
            "after": last_candidate.over(window.orderBy(at.desc())),
        }
    ).filter(isnull("donor"))

    gap_before = at - col("before.at")
    gap_after = col("after.at") - at
    nearest = when(
        gap_before <= least(gap_after, lit(tolerance)), col("before.value")
    ).when(gap_after <= tolerance, col("after.value"))
    return left.join(
        neighbours.select(key, "at", nearest.alias("value")), [key, "at"], "left"
    )
