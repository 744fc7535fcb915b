"""Tests comparing M-tree search with brute-force search."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.metric_tree import NO_SCORE, BestFirstSearch, bulk_load
from kerbline.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from kerbline.llm.vector_search import (
    build_index,
    quantise_embeddings,
    top_k_inner_products,
)
from kerbline.sources.inputs import input_path, create_local_dataframe
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import with_conflicting_columns


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, n + 1, v, -score)
            for n, (score, v) in enumerate(sorted(scored)[:k])
        ]
    return sorted(results)


def build_tree_searcher(vectors: np.ndarray, step: int, k: int, page_size: int):
    ids = np.arange(len(vectors))[::-1]
    pages = bulk_load(ids, vectors * 1.0, page_size)
    search = BestFirstSearch(pages, ids[::step], vectors[::step] * 1.0, k)
    search.run()
    actual = [
        (ids[::step][row], rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, rank in np.argwhere(search.scores > NO_SCORE)
    ]
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert sorted(actual) == brute_force_top_k(rows[::step], rows, k)
    return search


def embeddings(spark, rows):
    df = create_local_dataframe(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )
    return quantise_embeddings(with_conflicting_columns(df))


@settings(deadline=None)
@given(
    st.integers(1, 150),
    st.integers(1, 5),
    st.sampled_from([0, 1, 300, 10**9]),
    st.integers(2, 9),
)
def test_tree_search_matches_brute_force(num_vectors, dim, max_abs, page_size):
    vectors = np.random.default_rng(num_vectors).integers(
        -max_abs, max_abs + 1, (num_vectors, dim)
    )
    build_tree_searcher(vectors, step=7, k=4, page_size=page_size)


def test_prunes_most_inner_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-250, 250, (40, 16))
    vectors = centroids[rng.integers(40, size=6000)] + rng.integers(-9, 10, (6000, 16))
    assert (
        build_tree_searcher(vectors, step=150, k=5, page_size=64).products_computed
        < 0.25 * 40 * 6000
    )


def test_duplicate_vectors_produce_shallow_tree():
    pages = bulk_load(np.arange(5000), np.ones((5000, 3)), page_size=16)
    assert max(len(page.targets) for page in pages) <= 16
    assert len(pages) < 2000
    assert sorted(np.hstack([page.targets for page in pages if page.leaf])) == list(
        range(5000)
    )


def test_search_handles_edge_case_vectors_across_trees_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_rows = [
        (n, rng.normal(size=4).tolist() if n % 3 else [0.5] * 4)
        for n in range(-20, 280)
    ]
    valid_rows += [
        (300, []),
        (310, [-0.001]),
        (320, [0.1] * 7),
        (321, [9.0] * 4),
        (321, [9.0] * 4),
    ]
    invalid_rows = [
        (330, None),
        (340, [None, 1.0]),
        (350, [math.nan]),
        (360, [-math.inf]),
    ]
    invalid_rows += [(None, [9.0])]
    vectors_df = embeddings(spark, valid_rows + invalid_rows)
    index = build_index(vectors_df, tree_size=60, page_size=4)
    result_df = top_k_inner_products(
        index, vectors_df.filter("vec_id % 10 = 0"), k=5, block_size=9
    )
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert collect_sorted(result_df) == brute_force_top_k(
        [row for row in quantised if row[0] % 10 == 0], quantised, 5
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors_df = embeddings(spark, [(n, [1.0]) for n in range(count)] + [(9, None)])
    assert top_k_inner_products(
        build_index(vectors_df), vectors_df, k=5
    ).count() == count * (count - 1)


def test_sample_nearest_neighbours_match_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("embeddings", pq.read_table(input_path(sample_dir, "embeddings")))
        expected = sort_rows(conn.sql(NEAREST_VECTORS_SQL).fetchall())
    assert expected and collect_sorted(nearest_vectors(spark, sample_dir)) == expected
