"""Join rows to their per-key aggregates, salting hot keys to handle data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, xxhash64

from kerbline.session import get_target_parallelism

# A single task handles a key with fewer rows quickly, regardless of its share of the table.
MIN_ROWS_PER_SALT = 100_000


def salted_join(
    df: DataFrame,
    key_stats: DataFrame,
    key: str,
    size: str,
    spread_by: str,
    how: str = "inner",
    min_share_rows: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join ``df`` to a materialized table that has one row per ``key``.

    The ``size`` column of ``key_stats`` holds each key's row count. A key with more than one
    task's share of the rows is salted by the hash of ``spread_by``, and its ``key_stats`` row is
    replicated for each salt. This does not require adaptive query execution and reads ``df`` once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    total_rows, max_key_rows = (
        key_stats.select(F.sum(size), F.max(size)).fillna(0).first()
    )
    rows_per_salt = max(
        total_rows // get_target_parallelism(df.sparkSession) + 1, min_share_rows
    )
    if max_key_rows <= rows_per_salt:
        return df.join(key_stats, key, how)

    # Safe to broadcast: there are fewer hot keys than tasks, and each takes 16 bytes.
    hot_keys = broadcast(
        key_stats.filter(col(size) > rows_per_salt)
        .groupBy(xxhash64(key).alias("hot_hash"))
        .agg(ceil(F.max(size) / rows_per_salt).alias("shares"))
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(hot_keys, xxhash64(key) == col("hot_hash"), "left").fillna(
            {"shares": 1}
        )
        return joined.select(*side.columns, expr(salt_expr).alias("share"))

    salted = add_salt(df, f"pmod(xxhash64({spread_by}), shares)")
    replicated = add_salt(key_stats, "explode(sequence(0L, shares - 1))")
    return salted.join(replicated, [key, "share"], how).drop("share")
