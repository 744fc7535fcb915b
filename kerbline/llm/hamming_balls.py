"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Each fingerprint emits all variants within half the maximum distance, rounded up. Any two
fingerprints within that maximum then share a variant, so grouping by variant finds every edge.

A distance of 3 gives 2,081 variants per fingerprint, too many to shuffle individually. They are
bucketed by prefix instead: all of a fingerprint's variants with the same prefix are shuffled as one
row, which the receiving task expands. With a 12-bit prefix, 79 rows represent the 2,081 variants.
Oversized buckets are repartitioned on a longer prefix, up to all 64 bits, where a bucket holds at
most one Hamming ball. This bounds the work per task regardless of corpus size or skew.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)

from kerbline.operators.reshape import union_all
from kerbline.session import get_target_parallelism
from kerbline.sources.scratch import materialize

VARIANTS_PER_BUCKET = 1 << 20

_BITS = 64
_MIN_PREFIX_BITS = 10
_EXTRA_PREFIX_BITS = 16


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return verified edges (``a``, ``b``, ``distance``) between distinct ``fingerprint`` values.

    The result has the same connected components as all pairs within ``max_distance``, with fewer
    edges: fingerprints that share a variant link only to the one nearest to that variant.
    """
    radius = math.ceil(max_distance / 2)
    num_partitions = get_target_parallelism(fingerprints_df.sparkSession)
    target_buckets = (
        2
        * fingerprints_df.count()
        * _hamming_ball_size(_BITS, radius)
        // variants_per_bucket
    )
    expanded_bits = 0
    prefix_bits = max(target_buckets.bit_length(), _MIN_PREFIX_BITS)
    df = fingerprints_df.repartition(num_partitions, "fingerprint").withColumn(
        "variant", col("fingerprint")
    )
    collisions = []
    while True:
        df = _expand_prefix_variants(df, expanded_bits, prefix_bits, radius)
        oversized_df = materialize(
            _find_oversized_buckets(df, prefix_bits, radius, above=variants_per_bucket)
        )
        if prefix_bits == _BITS or oversized_df.isEmpty():
            collisions.append(_find_bucket_collisions(df, prefix_bits, max_distance))
            break
        collisions.append(
            _find_bucket_collisions(
                df.join(oversized_df, "bucket", "anti"), prefix_bits, max_distance
            )
        )
        df = materialize(df.join(oversized_df, "bucket", "semi").drop("bucket"))
        expanded_bits = prefix_bits
        prefix_bits = min(prefix_bits + _EXTRA_PREFIX_BITS, _BITS)
    pairs_df = union_all(collisions).distinct()
    distances_df = pairs_df.withColumn(
        "distance", bit_count(col("a").bitwiseXOR(col("b")))
    )
    return distances_df.filter(col("distance") <= max_distance)


def _expand_prefix_variants(
    df: DataFrame, expanded_bits: int, prefix_bits: int, radius: int
) -> DataFrame:
    """Enumerate flips of the unexpanded prefix bits within ``radius``, and bucket by prefix."""
    masks = _hamming_ball_masks(
        range(_BITS - prefix_bits, _BITS - expanded_bits), radius
    )
    flips = explode(expr(f"array({', '.join(f'{mask}L' for mask in masks)})"))
    variants_df = df.withColumn("flips", flips).selectExpr(
        "fingerprint", "variant ^ flips AS variant"
    )
    in_radius_df = variants_df.filter(
        expr("bit_count(fingerprint ^ variant)") <= radius
    )
    return in_radius_df.withColumn(
        "bucket", shiftrightunsigned("variant", _BITS - prefix_bits)
    )


def _find_oversized_buckets(
    df: DataFrame, prefix_bits: int, radius: int, above: int
) -> DataFrame:
    ball_sizes = [
        lit(_hamming_ball_size(_BITS - prefix_bits, radius - flips))
        for flips in range(radius + 1)
    ]
    size = F.sum(array(*ball_sizes)[expr("bit_count(fingerprint ^ variant)")])
    return df.groupBy("bucket").agg(size.alias("size")).filter(col("size") > above)


def _find_bucket_collisions(
    df: DataFrame, prefix_bits: int, max_distance: int
) -> DataFrame:
    """Repartition by bucket, expand the variants, and pair the fingerprints that share one."""
    radius = math.ceil(max_distance / 2)
    suffix_bits = _BITS - prefix_bits
    suffix_masks = [
        _hamming_ball_masks(range(suffix_bits), radius - flips)
        for flips in range(radius + 1)
    ]

    def find_candidate_pairs(bucket: pa.Table) -> pa.Table:
        fingerprints = bucket["fingerprint"].to_numpy()
        bases = (
            bucket["bucket"].to_numpy() << suffix_bits
            | fingerprints & (1 << suffix_bits) - 1
        )
        prefix_flips = _hamming_distance(fingerprints, bases)
        expansions = [
            (prefix_flips == flips, masks) for flips, masks in enumerate(suffix_masks)
        ]
        variants = np.hstack(
            [(bases[rows, None] ^ masks).ravel() for rows, masks in expansions]
        )
        sources = np.hstack(
            [fingerprints[rows].repeat(len(masks)) for rows, masks in expansions]
        )
        a, b = np.unique(
            _build_star_edges(variants, sources, max_distance // 2), axis=1
        )
        return pa.table({"a": a, "b": b})

    num_partitions = get_target_parallelism(df.sparkSession)
    shuffled_df = df.select("bucket", "fingerprint").repartition(
        num_partitions, "bucket"
    )
    return shuffled_df.groupBy("bucket").applyInArrow(
        find_candidate_pairs, "a bigint, b bigint"
    )


def _build_star_edges(
    variants: np.ndarray, sources: np.ndarray, inner_radius: int
) -> np.ndarray:
    """Return a 2 x N array linking each shared variant's source fingerprints to its nearest source.

    Any two fingerprints within the maximum distance share a variant within ``inner_radius`` of one
    of them. That variant's nearest source is within the maximum distance of all its other sources,
    so these edges connect the two.
    """
    sorted_variants = np.sort(variants)
    shared = np.unique(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
    if not len(shared):
        return np.empty((2, 0), np.int64)
    is_shared = shared.take(np.searchsorted(shared, variants), mode="clip") == variants
    variants = variants[is_shared]
    sources = sources[is_shared]
    sort_order = np.lexsort((sources, _hamming_distance(variants, sources), variants))
    variants = variants[sort_order]
    sources = sources[sort_order]
    hubs = sources[np.searchsorted(variants, variants)]
    is_edge = (hubs != sources) & (_hamming_distance(variants, hubs) <= inner_radius)
    return np.sort([hubs[is_edge], sources[is_edge]], axis=0)


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _hamming_ball_masks(bit_positions: range, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the given bits set, as signed integers."""
    subsets = (
        flips
        for count in range(radius + 1)
        for flips in combinations(bit_positions, count)
    )
    return np.array(
        [sum(1 << bit for bit in flips) for flips in subsets], np.uint64
    ).view(np.int64)


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, count) for count in range(radius + 1))
