"""Evaluate document quality with fixed thresholds on text counts and n-gram log-likelihood ratio."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kerbline.llm.batches import (
    CONTINUATION_BYTES,
    SPACE_BYTES,
    to_byte_strings,
    make_text_udf,
)
from kerbline.llm.corpus import sanitize_text
from kerbline.llm.ngram_ratio import NgramRatio

# Characters that are common in markup and spam, and rare in prose.
_SYMBOLS = b"#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_FIELDS = {
    **dict.fromkeys(_COUNTS, "bigint"),
    "base_failed": "boolean",
    "kept": "boolean",
    "score": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated windows of ``window_words`` words. Otherwise its
    log ratio per n-gram must be at least ``min_score``. This is a fixed threshold rather than a
    quantile, so nothing is dropped from a clean corpus. The default rejects texts whose typical
    n-gram is less than about 75% as frequent in the target as in the raw corpus.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.3


def evaluate_documents(
    docs: DataFrame, model: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``kept`` and ``score``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. A null or empty text has
    zero counts and fails. The score threshold is inclusive. The result depends only on the text, so
    duplicates get the same result regardless of ``doc_id``. Other columns are ignored. Requires no
    shuffle.
    """
    metrics = docs.select(
        "doc_id", _compute_quality_metrics(model, rules).alias("findings")
    )
    return metrics.select("doc_id", "findings.*")


def filter_by_quality(
    docs: DataFrame, model: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, unchanged. Requires no shuffle."""
    return docs.filter(_compute_quality_metrics(model, rules)["kept"])


def _compute_quality_metrics(model: NgramRatio, rules: QualityRules) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [
                _compute_text_counts(text, rules.window_words)
                for text in to_byte_strings(texts)
            ]
        ).T
        n_words, *_, n_repeated = counts
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        score = model.mean_log_ratio(texts)
        passed = ~base_failed & (score >= rules.min_score)
        return pa.StructArray.from_arrays(
            [*counts, base_failed, passed, score], list(_QUALITY_FIELDS)
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _QUALITY_FIELDS.items()
    )
    return make_text_udf(evaluate_batch, schema)(sanitize_text())


def _compute_text_counts(
    text: bytes, window_words: int
) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACE_BYTES + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words, window_words),
    )


def _count_words_in_repeated_windows(words: list[bytes], window_size: int) -> int:
    windows = list(zip(*(words[shift:] for shift in range(window_size))))
    if len(set(windows)) == len(windows):
        return 0
    window_counts = Counter(windows)
    starts = [
        start for start, window in enumerate(windows) if window_counts[window] > 1
    ]
    return window_size + int(np.minimum(np.diff(starts), window_size).sum())
