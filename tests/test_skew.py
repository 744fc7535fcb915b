"""Tests that a salted join matches an unsalted join and spreads hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbline.operators.aggregates import count_by_key
from kerbline.operators.skew import salted_join
from kerbline.sources.scratch import materialize
from tests.comparison import collect_sorted

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame and row counts for all but one of its non-null keys.

    A third of the rows share one hot key, and a few have a null key.
    """
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 10 THEN string(id div 2) END AS key"
    )
    df = spark.range(NUM_ROWS).selectExpr("id", key_expr)
    return df, materialize(count_by_key(df.filter("key != '100'"), "key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, key_counts = skewed
    actual = salted_join(df, key_counts, "key", "count", "id", how, min_share_rows=1)
    expected = df.join(key_counts, "key", how)
    assert actual.dtypes == expected.dtypes and collect_sorted(
        actual
    ) == collect_sorted(expected)


def test_hot_key_is_spread_across_partitions_without_aqe(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "60",
        }
    )
    joined = salted_join(*skewed, "key", "count", "id", min_share_rows=1)
    partition_sizes = [
        row_count
        for _, row_count in count_by_key(joined, spark_partition_id()).collect()
    ]
    assert max(partition_sizes) < NUM_ROWS / 10


def test_left_join_with_empty_right_side_keeps_all_rows(skewed):
    df, key_counts = skewed
    assert (
        salted_join(df, key_counts.limit(0), "key", "count", "id", "left").count()
        == NUM_ROWS
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="inner"):
        salted_join(*skewed, "key", "count", "id", "full")
