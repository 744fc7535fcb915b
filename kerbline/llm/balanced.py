"""Skew-resistant lookup join and global ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from kerbline.session import get_target_parallelism
from kerbline.sources.scratch import materialize


def salted_left_join(
    df: DataFrame, table: DataFrame, key: str, salt_cols: list[str]
) -> DataFrame:
    """Left-join ``df`` to a lookup ``table`` that is unique on ``key``, salting to split hot keys.

    The salt is a hash of ``salt_cols`` and spreads each key's rows across tasks. Lookup rows are
    replicated only for the salts that occur, so rare keys avoid the fan-out. ``df`` is read twice.
    """
    salt = pmod(xxhash64(*salt_cols), lit(get_target_parallelism(df.sparkSession)))
    salted_df = df.withColumn("salt", salt)
    replicated_df = salted_df.select(key, "salt").distinct().join(table, key)
    return salted_df.join(materialize(replicated_df), [key, "salt"], "left").drop(
        "salt"
    )


def with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``rank``, a 1-based global row number in the given order.

    Each task sorts and numbers one range partition. Only the partition sizes, one row per task,
    go to a single partition. The ranges are materialized so that executor loss cannot change them.
    """
    ranged_df = df.repartitionByRange(
        get_target_parallelism(df.sparkSession), *order_by
    )
    id_cols = {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    numbered_df = materialize(
        ranged_df.sortWithinPartitions(*order_by).withColumns(id_cols)
    )
    sizes_df = numbered_df.groupBy("range").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range")) - col("last")
    joined_df = numbered_df.join(
        broadcast(sizes_df.select("range", offset.alias("shift"))), "range"
    )
    return joined_df.select(*df.columns, (col("place") + col("shift")).alias("rank"))
