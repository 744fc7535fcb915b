"""Score texts by their hashed n-gram likelihood ratio between trusted documents and the corpus.

Both are modelled as multinomials over hash buckets of token unigrams and bigrams (Xie et al.,
"Data selection for language models via importance resampling", 2023). A token is a run of letters
and digits, or a run of ASCII punctuation. Case is preserved, because all caps signals low quality.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull, lit

from kerbline.llm.batches import (
    SPACE_BYTES,
    build_byte_mask,
    flatten_bytes,
    iter_slices,
)
from kerbline.llm.corpus import select_id_and_text
from kerbline.sources.scratch import materialize

BUCKET_BITS = 18

# Broadcasting this many ids takes about 100 MB per executor, including the hash table.
_MAX_BROADCAST_IDS = 2_000_000

# Byte categories: 0 for whitespace, 1 for word characters and 2 for punctuation.
_BYTE_CATEGORY = (
    1 - build_byte_mask(SPACE_BYTES) + build_byte_mask(string.punctuation.encode())
).astype(np.uint8)

# Odd 64-bit multipliers: the base of the polynomial token hash, and a bit-mixing constant.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True, eq=False)
class NgramRatio:
    """Per-bucket log ratio of the target probability to the raw corpus probability."""

    log_ratio: np.ndarray

    def mean_log_ratio(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio per n-gram in nats, or 0 if it has no tokens."""
        rows, buckets = hash_ngrams(texts, len(self.log_ratio).bit_length() - 1)
        total = np.bincount(rows, self.log_ratio[buckets], len(texts))
        return total / np.maximum(np.bincount(rows, minlength=len(texts)), 1)


def fit_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    pseudo_count: float = 4.0,
) -> NgramRatio:
    """Fit the raw model on all ``docs``, and the target on those with a ``doc_id`` in ``trusted``.

    Both are counted in a single scan, and each task emits at most one row per bucket. Raw counts
    are scaled to the target's size before ``pseudo_count`` is added to both, so an n-gram too rare
    to be expected in the target gets a neutral score. Without trusted text, every ratio is 1.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, 1 << bucket_bits), np.int64)
        for batch in batches:
            for batch_slice in iter_slices(batch["text"]):
                rows, buckets = hash_ngrams(batch["text"][batch_slice], bucket_bits)
                is_trusted = batch["trusted"][batch_slice].to_numpy(
                    zero_copy_only=False
                )
                raw_counts += np.bincount(buckets, minlength=len(raw_counts))
                target_counts += np.bincount(
                    buckets[is_trusted[rows]], minlength=len(raw_counts)
                )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    trusted_ids = materialize(
        trusted.select("doc_id", lit(True).alias("listed")).distinct()
    )
    if trusted_ids.count() <= _MAX_BROADCAST_IDS:
        trusted_ids = broadcast(trusted_ids)
    flagged_docs = select_id_and_text(docs).join(trusted_ids, "doc_id", "left")
    bucket_counts = (
        flagged_docs.select("text", isnotnull("listed").alias("trusted"))
        .mapInArrow(count_ngrams, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    raw_counts, target_counts = np.zeros((2, 1 << bucket_bits))
    buckets, *sums = (column.to_numpy() for column in bucket_counts.toArrow().columns)
    raw_counts[buckets], target_counts[buckets] = sums
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return NgramRatio(
        np.log((target_counts + pseudo_count) / (expected_counts + pseudo_count))
    )


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram, with unigrams before bigrams."""
    data, offsets = flatten_bytes(texts)
    categories = _BYTE_CATEGORY[data]
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = categories[1:] != categories[:-1]
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start[:-1])

    # Sum byte * base ** position over each run, then divide by the power at its start to make the
    # hash position-independent. All arithmetic is modulo 2 ** 64, where the base is invertible.
    sums = np.add.reduceat(_powers(_HASH_BASE, len(data)) * data, starts)
    is_token = categories[starts] > 0
    starts = starts[is_token]
    unigrams = _mix_hashes(
        sums[is_token] * _powers(pow(_HASH_BASE, -1, 1 << 64), len(data))[starts]
    )

    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    is_same_row = rows[:-1] == rows[1:]
    bigrams = _mix_hashes(unigrams[:-1] * np.uint64(_HASH_BASE) + unigrams[1:])[
        is_same_row
    ]
    buckets = np.concatenate([unigrams, bigrams]) >> 64 - bucket_bits
    return np.concatenate([rows, rows[1:][is_same_row]]), buckets.view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 31) * _MIX_MULTIPLIER
