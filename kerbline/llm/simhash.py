"""Group near-duplicate documents by their 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from kerbline.llm.balanced import salted_left_join
from kerbline.llm.batches import to_byte_strings, make_text_udf
from kerbline.llm.corpus import semi_join_documents, text_hash, sanitize_text
from kerbline.llm.hamming_balls import find_hamming_edges
from kerbline.operators.graphs import connected_components
from kerbline.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of non-null text: the strict bitwise majority of XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count every time. Text
    shorter than one shingle is treated as a single shingle, and text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bits = [_majority_bits(text, shingle_words) for text in to_byte_strings(texts)]
        return pa.array(np.packbits(bits).view(np.int64))

    return make_text_udf(fingerprint_batch, "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated before the search. Null and empty texts have fingerprint 0 and are matched as
    usual. Duplicate rows are preserved. ``component_id`` is null only if every ``doc_id`` in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints, groups = _fingerprint_and_group(docs, shingle_words, max_distance)
    component_ids = groups.groupBy("component").agg(
        F.min("first").doc_id.alias("component_id")
    )
    lookup = salted_left_join(
        groups.drop("first"), component_ids, "component", ["fingerprint"]
    )
    members = fingerprints.select("doc_id", "fingerprint")
    joined = salted_left_join(
        members, lookup.drop("component"), "fingerprint", ["doc_id"]
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one input row per ``near_duplicate_groups`` group, by smallest ``doc_id``."""
    _, groups = _fingerprint_and_group(docs, shingle_words, max_distance)
    canonical = (
        groups.groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    )
    return semi_join_documents(docs, canonical, once=True)


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return document fingerprints, and each fingerprint's ``component`` and ``first`` document."""
    fingerprints = materialize(
        docs.select(
            col("doc_id").cast("bigint"),
            text_hash().alias("text_hash"),
            fingerprint(sanitize_text(), shingle_words).alias("fingerprint"),
        )
    )
    first_doc = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash"))
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc.alias("first"))
    )
    edges = find_hamming_edges(deduplicated.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    groups = deduplicated.join(components, "fingerprint", "left")
    component = coalesce("component", "fingerprint")
    return fingerprints, materialize(groups.withColumn("component", component))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return bit_counts > len(hashes) // 2
