"""Calibrate the score threshold that separates positive from negative examples."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, lit, pmod, xxhash64

# One in FOLDS examples is held out from training to measure how the model scores unseen data.
FOLDS = 5

# Scores are mean log ratios of at most a few dozen nats, so this width gives a few thousand bins.
_BIN_NATS = 0.01


def is_held_out(key: Column | str) -> Column:
    """Return whether the key is in the calibration holdout set. Equal keys get the same split."""
    return pmod(xxhash64(key), lit(FOLDS)) == 0


def find_best_threshold(examples_df: DataFrame, pos_weight: int = 1) -> float:
    """Return the ``score`` acceptance threshold that minimizes errors against the label ``good``.

    False negatives are weighted by ``pos_weight``. The threshold is the midpoint between adjacent
    scores, and ties go to the lowest threshold. Unless both classes are present, there is no basis
    for rejecting anything and the threshold is negative infinity.
    """
    bins_df = examples_df.groupBy(floor(col("score") / _BIN_NATS).alias("bin")).agg(
        count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    )
    bin_window = Window.orderBy("bin")
    accepted_window = bin_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    false_negatives = F.sum("good").over(bin_window) - col("good")
    thresholds_df = bins_df.select(
        (pos_weight * false_negatives + F.sum("bad").over(accepted_window)).alias(
            "errors"
        ),
        ((lag("bin").over(bin_window) + 1 + col("bin")) / 2 * _BIN_NATS).alias("cut"),
        F.sum("good").over(accepted_window).alias("good_accepted"),
    )
    best = thresholds_df.filter("good_accepted > 0").orderBy("errors", "cut").first()
    return -math.inf if best is None or best.cut is None else best.cut
