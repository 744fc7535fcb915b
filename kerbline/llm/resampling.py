"""Select documents by importance resampling: Gumbel top-k on their n-gram likelihood ratios.

Adding Gumbel noise to log weights and taking the k largest sums samples k documents without
replacement, in proportion to their weights (Kool, van Hoof and Welling, "Stochastic beams and
where to find them", 2019). The noise comes from a document hash, so sampling is deterministic.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, struct, xxhash64

from kerbline.llm.balanced import with_global_rank
from kerbline.llm.batches import make_text_udf
from kerbline.llm.calibration import FOLDS, find_best_threshold, is_held_out
from kerbline.llm.corpus import text_hash, sanitize_text
from kerbline.llm.ngram_ratio import NgramRatio, fit_ratio
from kerbline.sources.scratch import materialize

# Normalise weights to a fixed passage length to avoid a bias towards long documents.
PASSAGE_NGRAMS = 256

# Cost of a false reject relative to a false accept, which a downstream filter can still remove.
_FALSE_REJECT_COST = 4


def resample_documents(
    docs: DataFrame, examples: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Rank documents by importance resampling and flag the selected ones.

    Returns ``doc_id``, ``text_hash``, ``score``, ``log_weight``, ``rank`` and ``kept`` for each
    document.

    ``examples`` holds the ``doc_id`` and ``good`` label of some documents. The good examples form
    the target distribution, except for a 20% holdout. The top ``size`` ranks are kept. ``size``
    defaults to the number of documents at or above the score threshold that best separates the
    held-out good examples from the bad ones, or to all documents if either class is missing.

    Null or empty text gets the neutral weight 1. All rows are included, even those with a null or
    duplicate ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    _, ranked = _fit_and_sample(docs, examples, size, seed)
    return ranked


def filter_resampled(
    docs: DataFrame, examples: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the input rows that ``resample_documents`` keeps, plus any with the same id and text.

    A row's sort key depends only on that row, so it is recomputed map-side and compared with the
    key of the last selected row. This avoids shuffling the text.
    """
    ratio, ranked = _fit_and_sample(docs, examples, size, seed)
    sort_key = _gumbel_sort_key(col("log_weight"), col("text_hash"), seed)
    (last,) = ranked.filter("kept").select(F.max(sort_key)).first()
    if last is None:
        return docs.limit(0)
    cutoff = struct(
        lit(last.key).alias("key"), lit(last.doc_id).cast("bigint").alias("doc_id")
    )
    return docs.filter(
        _gumbel_sort_key(_score(ratio) * PASSAGE_NGRAMS, text_hash(), seed) <= cutoff
    )


def importance_weights(docs: DataFrame, ratio: NgramRatio) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score`` (mean n-gram log ratio) and ``log_weight``."""
    scored = docs.select(
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        _score(ratio).alias("score"),
    )
    return scored.withColumn("log_weight", col("score") * PASSAGE_NGRAMS)


def gumbel_top_k(weighted: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Add ``rank`` to the output of ``importance_weights`` and flag the top ``size`` as ``kept``.

    The ranking is distributed, so ``size`` may be most of the corpus. Ties go to the lower id.
    """
    key = _gumbel_sort_key(col("log_weight"), col("text_hash"), seed)["key"]
    ranked = with_global_rank(weighted.withColumn("key", key), "key", "doc_id").drop(
        "key"
    )
    return ranked.withColumn("kept", col("rank") <= size)


def _fit_and_sample(
    docs: DataFrame, examples: DataFrame, size: int | None, seed: int
) -> tuple[NgramRatio, DataFrame]:
    is_train = col("good") & ~is_held_out("doc_id")
    ratio = fit_ratio(docs, examples.filter(is_train))
    weighted = materialize(importance_weights(docs, ratio))
    if size is None:
        holdout = weighted.join(
            examples.filter(~is_train).select("doc_id", "good"), "doc_id"
        )
        size = weighted.filter(
            col("score") >= find_best_threshold(holdout, FOLDS * _FALSE_REJECT_COST)
        ).count()
    return ratio, gumbel_top_k(weighted, size, seed)


def _score(ratio: NgramRatio) -> Column:
    return make_text_udf(lambda texts: pa.array(ratio.mean_log_ratio(texts)), "double")(
        sanitize_text()
    )


def _gumbel_sort_key(log_weight: Column, hashed_text: Column, seed: int) -> Column:
    """Build a ``(key, doc_id)`` struct whose ascending order is the sampling order."""
    doc_id = col("doc_id").cast("bigint")
    random_bits = shiftrightunsigned(xxhash64(lit(seed), doc_id, hashed_text), 12)
    noise = -log(-log((random_bits + 0.5) / 2.0**52))
    return struct((-(log_weight + noise)).alias("key"), doc_id.alias("doc_id"))
