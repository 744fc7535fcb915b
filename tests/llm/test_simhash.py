"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kerbline.llm.hamming_balls import find_hamming_edges
from kerbline.llm.queries import near_duplicates
from kerbline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from kerbline.sources.inputs import create_local_dataframe
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_prose,
    read_table_rows,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    candidates = np.array(list(fingerprints), np.uint64)
    return [
        (a, int(b))
        for a in fingerprints
        for b in candidates[np.bitwise_count(candidates ^ a) <= max_distance]
    ]


def find_connected_components(fingerprints, edges) -> dict[int, frozenset]:
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def expected_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(set(fingerprints), 3)
    )
    group_ids = {}
    for doc_id, fp in sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ):
        group_ids.setdefault(components[fp], doc_id)
    return sort_rows(
        (row[0], fp, group_ids.get(components[fp]))
        for row, fp in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    ("distance", "variants_per_bucket"),
    [(0, 10**6), (1, 10**6), (2, 10**6), (4, 10**6), (3, 3000)],
)
def test_hamming_edge_components_match_brute_force(
    spark, distance, variants_per_bucket
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(58))]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, 1 + n % 5) for n, centre in enumerate(centres)),
    }
    fingerprints |= {
        flip_random_bits(centres[5], rng.randrange(1, 6)) for _ in range(300)
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, zip(signed), {"fingerprint": "bigint"}
    )
    edges = find_hamming_edges(fingerprints_df, distance, variants_per_bucket).collect()
    pairs = [(a % 2**64, b % 2**64) for a, b, _ in edges]
    assert len(set(pairs)) == len(pairs)
    assert [edge.distance for edge in edges] == [(a ^ b).bit_count() for a, b in pairs]
    assert find_connected_components(fingerprints, pairs) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_groups_edge_case_and_heavily_duplicated_documents(spark):
    long_text = generate_prose(1, 1500)
    rows = make_edge_case_documents() + [
        (100 + n, "The Same Three Words") for n in range(200)
    ]
    rows += [(400 + n, f"{long_text} edit {n}") for n in range(30)] + [
        (None, long_text.upper())
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == expected_groups(rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (4, "A B C"),
        (None, "a b c"),
        (None, "x"),
        (None, "y"),
    ]
    rows += [(7, None), (6, ""), (3, "another text"), (6, "a b c")]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert "Exchange" not in get_executed_plan(deduplicated).partition("Join")[0]
    expected = [(None, "x"), (None, "y"), (3, "a b c"), (3, "another text"), (6, "")]
    assert collect_sorted(deduplicated.select("doc_id", "text")) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, large_dir):
    expected = expected_groups(
        read_table_rows(large_dir, "documents", "doc_id", "text")
    )
    assert len({group_id for *_, group_id in expected}) < len(
        {fp for _, fp, _ in expected}
    )
    expected_hex = [
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    ]
    assert collect_sorted(near_duplicates(spark, large_dir)) == expected_hex
