"""Match rare words to common ones within an edit distance of one, without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    md5,
    sequence,
    struct,
    substr,
    when,
)

from kerbline.functions.text import ascii_lower
from kerbline.operators.reshape import union_all


def suggest_spellings(words: DataFrame, factor: int) -> DataFrame:
    """Return ``suggestion``, ``suggestion_count`` and ``edits`` for each ``word`` with a match.

    A suggestion has at least ``factor`` times the word's ``count`` and, ignoring ASCII case, is at
    most one edit away. Candidates rank by fewest edits, then highest count, then code point order.

    Two strings are within one edit if and only if splitting both at one position and dropping at
    most the character there leaves the same prefix and suffix. Words are therefore joined on
    prefix and suffix, and only the most common word per join key needs to be kept.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1, or every word would suggest itself")
    words = _filter_matchable_lengths(words, factor).withColumn(
        "folded", ascii_lower(col("word"))
    )
    splits = words.withColumn("cut", explode(sequence(lit(0), length("folded"))))
    keyed = union_all(
        [
            words.withColumn("key", md5("folded")),
            splits.withColumn(
                "key", explode(array(_hash_prefix_suffix(0), _hash_prefix_suffix(1)))
            ).drop("cut"),
        ]
    )
    most_common = F.min(struct((-col("count")).alias("rarity"), "word", "folded"))
    candidates = (
        keyed.filter(col("count") >= factor)
        .groupBy("key")
        .agg(most_common.alias("best"))
    )

    edit_distance = (
        when(col("folded") == col("best.folded"), 0).otherwise(1).cast("bigint")
    )
    return (
        keyed.join(candidates, "key")
        .filter(-col("best.rarity") >= col("count") * factor)
        .groupBy("word", "count")
        .agg(F.min(struct(edit_distance.alias("edits"), "best")).alias("match"))
        .select(
            "word",
            "count",
            col("match.best.word").alias("suggestion"),
            (-col("match.best.rarity")).alias("suggestion_count"),
            "match.edits",
        )
    )


def _filter_matchable_lengths(words: DataFrame, factor: int) -> DataFrame:
    """Drop words where counts at similar lengths are too close to match, such as long outliers."""
    nearby_lengths = explode(sequence(length("word") - 1, length("word") + 1)).alias(
        "length"
    )
    meets_ratio = (F.max("count") >= F.min("count") * factor).alias("uneven")
    lengths = (
        words.select(nearby_lengths, "count")
        .groupBy("length")
        .agg(meets_ratio)
        .filter("uneven")
    )
    return words.join(lengths, length("word") == col("length"), "left_semi")


def _hash_prefix_suffix(num_dropped: int) -> Column:
    """Build a join key from the split position and a hash of the remaining prefix and suffix."""
    position = col("cut")
    prefix = left("folded", position)
    suffix = substr("folded", position + 1 + num_dropped)
    return concat_ws(":", position, md5(concat(prefix, suffix)))
