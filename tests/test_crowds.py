"""Tests on dense clusters too large for pairwise comparison (200,000 records, 40 billion pairs)."""

import numpy as np
import pytest

from kerbline.operators.crowd_search import count_open_nearby
from kerbline.plans import incidents
from tests.comparison import collect_sorted

NUM_ROWS = 200_000


@pytest.fixture
def pile(spark):
    """Return a factory for accident DataFrames built from SQL expressions over a zero-based ``id``."""

    def make_accidents(source="'FeedA'", seconds="0", lat="39D"):
        start_expr = (
            f"TIMESTAMP_NTZ '2020-01-01 12:00:00' + INTERVAL 1 SECOND * ({seconds})"
        )
        return spark.range(NUM_ROWS).selectExpr(
            "id AS record_id",
            f"{source} AS source",
            f"{start_expr} AS start_time",
            f"{start_expr} + INTERVAL 1 HOUR AS end_time",
            f"{lat} AS start_lat",
            "-105D AS start_lng",
            "string(NULL) AS id",
        )

    return make_accidents


def test_same_source_duplicates_pair_only_with_other_source(pile):
    accidents_df = pile(source="IF(id = 0, 'FeedB', 'FeedA')")
    pairs_df = incidents.duplicate_report_pairs(accidents_df)
    assert collect_sorted(pairs_df.groupBy("first_record_id").count()) == [
        (0, NUM_ROWS - 1)
    ]


def test_clusters_just_outside_match_radius_yield_singleton_incidents(pile):
    accidents_df = pile(source="string(id % 2)", lat="39D + id % 2 * 0.0018D")
    assert incidents.duplicate_report_pairs(accidents_df).isEmpty()
    assert collect_sorted(
        incidents.incident_groups(accidents_df).groupBy("reports").count()
    ) == [(1, NUM_ROWS)]


def test_dense_cluster_of_distinct_reports_forms_one_incident(pile):
    accidents_df = pile(
        source="string(id % 3)", seconds="id % 1801", lat="39D + id * 3e-8"
    )
    groups_df = (
        incidents.incident_groups(accidents_df)
        .groupBy("incident_id", "reports")
        .count()
    )
    assert collect_sorted(groups_df) == [(0, NUM_ROWS, NUM_ROWS)]


def test_later_cluster_is_secondary_to_earlier_cluster(pile):
    accidents_df = pile(seconds="id % 2 * 1200")
    grouped = incidents.secondary_accidents(accidents_df).groupBy(
        "primary_record_id", "candidates"
    )
    assert collect_sorted(grouped.count()) == [(0, NUM_ROWS // 2, NUM_ROWS // 2)]


def test_candidate_counts_are_exact_in_dense_cluster(pile):
    result_df = incidents.secondary_accidents(
        pile(seconds="id / 10", lat="39D + id * 1e-8")
    )
    # Ten accidents start per second. Candidates started over 600 and under 3,600 seconds earlier.
    expected = "primary_record_id = record_id - 6001 AND candidates = least(record_id, 35999) - 6000"
    assert collect_sorted(
        result_df.selectExpr("count(*)", f"bool_and({expected})")
    ) == [(NUM_ROWS - 6001, True)]


@pytest.mark.parametrize("width, share_compared", [(0.5, 0), (3, 0.6)])
def test_compares_only_pairs_near_radius_boundary(width, share_compared):
    rng, size = np.random.default_rng(0), 4096
    points = rng.uniform(0, width, (size, 2))
    query_times = rng.integers(-50, 3000, size)
    starts = np.sort(rng.integers(0, 2500, size))[::-1]
    ends = starts + rng.integers(-5, 30, size)
    weights = rng.integers(1, 4, size)
    intervals = np.stack([starts, ends, weights])
    counts, first_match, num_comparisons = count_open_nearby(
        points, query_times, points, intervals, radius=1
    )
    matches = (starts <= query_times[:, None]) & (query_times[:, None] <= ends)
    matches &= np.hypot(*(axis[:, None] - axis for axis in points.T)) <= 1
    assert (counts == matches @ weights).all() and (
        first_match == matches.argmax(axis=1)
    )[counts > 0].all()
    assert num_comparisons <= share_compared * size**2
