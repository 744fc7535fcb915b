"""Frequent itemset mining over pre-aggregated baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from kerbline.operators.aggregates import sum_counts
from kerbline.operators.reshape import union_all
from kerbline.sources.scratch import materialize


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every ``itemset`` found in at least ``min_count`` baskets, with its support ``count``.

    Each row of ``baskets`` has a sorted array of distinct ``items`` and the ``count`` of such
    baskets. MLlib's FP-growth does not accept counts and would scan every record several times.
    Each iteration extends only the frequent itemsets, by one item.
    """
    frequent_by_size = []
    prefixes = baskets.select(F.slice("items", 1, 0).alias("itemset"), "items", "count")
    while True:
        candidates = prefixes.select(
            "*", posexplode("items").alias("index", "item")
        ).select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("items", col("index") + 2, size("items")).alias("items"),
            "count",
        )
        frequent = materialize(
            sum_counts(candidates, "itemset").filter(col("count") >= min_count)
        )
        frequent_by_size.append(frequent)
        if frequent.isEmpty():
            return union_all(frequent_by_size)
        prefixes = candidates.join(frequent, "itemset", "left_semi")
