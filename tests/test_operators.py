"""Tests for operators, using handwritten cases and brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from kerbline.operators import aggregates, centroids, filters, reshape
from kerbline.operators.asof import asof_join_nearest
from kerbline.operators.graphs import connected_components, find_tree_roots
from kerbline.operators.grid import SearchRange
from kerbline.operators.intervals import compute_peak_overlap
from kerbline.operators.itemsets import find_frequent_itemsets
from kerbline.operators.proximity import find_latest_open_nearby, find_nearby_pairs
from kerbline.operators.quantiles import compute_exact_percentiles
from kerbline.operators.spelling import suggest_spellings
from kerbline.sources.inputs import create_local_dataframe
from tests.builders import at
from tests.comparison import assert_same_rows, sort_rows, collect_sorted


def make_bigint_df(spark, rows, *columns):
    return create_local_dataframe(spark, rows, dict.fromkeys(columns, "bigint"))


def test_exclude_years_keeps_nulls(spark):
    years = make_bigint_df(spark, [(2022,), (2023,), (None,)], "year")
    assert collect_sorted(filters.exclude_years(years)) == [(None,), (2022,)]
    assert filters.exclude_years(years, []).count() == 3


def test_flatten_keys_flattens_nested_structs(spark):
    nested = spark.sql(
        "SELECT struct(2020 year, struct(1D lat, 2D lon) point) key, 5 `a.b`"
    )
    flat = reshape.flatten_keys(nested)
    assert flat.first().asDict() == {"year": 2020, "lat": 1.0, "lon": 2.0, "a.b": 5}


def test_latest_per_key_returns_entire_latest_row(spark):
    df = make_bigint_df(
        spark, [(1, 1, 10), (1, 2, None), (None, 3, 30)], "key", "version", "value"
    )
    latest = aggregates.latest_per_key(
        df, ["key"], "version", F.count("*").alias("versions")
    )
    assert collect_sorted(latest) == [(None, 3, 30, 1), (1, 2, None, 2)]


def test_collect_centroids_rejects_oversized_table(spark):
    oversized_df = spark.range(5000).selectExpr("string(id) state", "0D lat", "0D lon")
    with pytest.raises(ValueError, match="one centroid per state"):
        centroids.collect_centroids(oversized_df)


def test_asof_join_matches_nearest_row_within_tolerance(spark):
    rng = random.Random(1)
    left_rows = [
        (rng.choice([1, 2, None]), rng.randrange(-300, 300)) for _ in range(400)
    ]
    right_rows = [
        (rng.choice([1, 1, None]), rng.randrange(-300, 300), n) for n in range(120)
    ]

    def find_nearest_value(key, timestamp):
        candidates = [
            (abs(t - timestamp), t, v) for k, t, v in right_rows if key and k == key
        ]
        return min(candidates)[2] if candidates and min(candidates)[0] <= 5 else None

    actual = asof_join_nearest(
        make_bigint_df(spark, left_rows, "key", "at"),
        make_bigint_df(spark, right_rows, "key", "at", "value"),
        "key",
        5,
    )
    assert collect_sorted(actual) == sort_rows(
        (*row, find_nearest_value(*row)) for row in left_rows
    )


def test_peak_overlap_carries_open_intervals_across_days(spark):
    spans = [
        ("2020-01-01 10:00", "2020-03-01 00:00"),
        ("2020-01-05 10:00", "2020-01-05 11:00"),
        ("2020-01-05 11:00", "2020-01-05 12:00"),
        ("2020-02-01 23:00", "2020-02-02 01:00"),
        ("2020-02-02 00:00", "2020-02-02 00:30"),
        ("2020-02-02 00:45", "2020-02-02 00:50"),
    ]
    columns = {"key": "string", "start": "timestamp_ntz", "end": "timestamp_ntz"}
    intervals = create_local_dataframe(
        spark, [("a", at(start), at(end)) for start, end in spans], columns
    )
    peaks = compute_peak_overlap(intervals, "key", "start", "end")
    assert collect_sorted(peaks) == [("a", 6, 3, at("2020-02-02"))]


def test_exact_percentiles_across_blocks(spark):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(-99, 99) for _ in range(n)]
        for key, n in [(None, 301), (1, 10)]
    }
    groups[2] = [2**62, 2**62, 2**62]
    df = make_bigint_df(
        spark, [(key, v) for key, values in groups.items() for v in values], "key", "v"
    )
    percentiles = [0, 10, 50, 99, 100]

    def compute_expected_stats(values):
        ranks = [
            max(-(-len(values) * percentile // 100), 1) for percentile in percentiles
        ]
        return (
            len(values),
            sum(values) / len(values),
            *[sorted(values)[r - 1] for r in ranks],
        )

    actual = compute_exact_percentiles(df, ["key"], "v", percentiles, block_bits=3)
    assert_same_rows(
        actual.collect(),
        [(key, *compute_expected_stats(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("edges_per_task", [25, 1000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, edges_per_task):
    path = list(pairwise(random.Random(0).sample(range(301), 301)))
    star = [(1000, 1000 + n) for n in range(1, 200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    nodes_by_component = {}
    edges = make_bigint_df(spark, [*path, *star, *cycle, (7000, 7000)], "a", "b")
    for node, component in connected_components(edges, edges_per_task).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-3, -2, -1], list(range(301)), list(range(1000, 1200)), [7000]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_find_tree_roots_returns_root_and_depth(spark):
    rng = random.Random(3)
    parents = {n: n - rng.choice([1, 1, 2]) for n in range(2, 80)} | {500: 400}

    def find_root(node, depth=0):
        return find_root(parents[node], depth + 1) if node in parents else (node, depth)

    actual = find_tree_roots(make_bigint_df(spark, parents.items(), "node", "parent"))
    assert collect_sorted(actual) == [(node, *find_root(node)) for node in parents]


def great_circle_km(a, b):
    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def make_scattered_events(spark):
    """Generate events near the origin and on both sides of the antimeridian, far north and south."""
    rng = random.Random(4)
    events = []
    for n in range(900):
        lat, lng, lng_jitter = rng.choice(
            [(0, 0, 0.02), (84.9, 180, 0.2), (-45, -180, 0.02)]
        )
        lng = (lng + rng.uniform(-lng_jitter, lng_jitter) + 180) % 360 - 180
        events.append(
            (n, lat + rng.uniform(-0.02, 0.02), lng, rng.randrange(-30, 30), n % 3)
        )
    columns = {
        "n": "bigint",
        "lat": "double",
        "lng": "double",
        "at": "bigint",
        "source": "bigint",
    }
    return events, create_local_dataframe(spark, events, columns)


@pytest.mark.parametrize("crowd_size", [1, 20, 1000])
def test_latest_open_nearby_matches_brute_force(spark, crowd_size):
    events, events_df = make_scattered_events(spark)
    targets = events_df.selectExpr(
        "lat", "lng", "at", "at + n % 17 until", "n number", "n + 1 count"
    )
    expected = []
    for _, lat, lng, timestamp, _ in events:
        matches = [
            (-start, n, great_circle_km((lat, lng), coords))
            for n, *coords, start, _ in events
            if -12 <= start - timestamp <= -3 and start + n % 17 > timestamp
            if great_circle_km((lat, lng), coords) <= 1.5
        ]
        if matches:
            negated_start, target_id, distance = min(matches)
            count = sum(n + 1 for _, n, _ in matches)
            expected.append(
                (lat, lng, timestamp, count, -negated_start, target_id, distance)
            )
    actual = find_latest_open_nearby(
        events_df, targets, SearchRange(1.5, -12, -3), crowd_size
    )
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("crowd_size", [3, 1000])
@pytest.mark.parametrize("unlike", [[], ["source"]])
def test_nearby_pairs_finds_each_pair_once(spark, crowd_size, unlike):
    events, events_df = make_scattered_events(spark)
    expected = [
        (a[0], b[0])
        for a in events
        for b in events
        if -12 <= b[3] - a[3] <= 5 and great_circle_km(a[1:3], b[1:3]) <= 1.5
        if not (unlike and a[4] == b[4])
    ]
    actual = find_nearby_pairs(
        events_df, events_df, SearchRange(1.5, -12, 5), unlike, crowd_size
    )
    assert collect_sorted(actual.select("n", "other_n")) == expected


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [
        (sorted(rng.sample("abcdefg", rng.randrange(6))), n % 4 + 1) for n in range(60)
    ]
    support_counts = Counter()
    for items, count in baskets:
        for size in range(1, len(items) + 1):
            support_counts.update(dict.fromkeys(combinations(items, size), count))
    baskets_df = create_local_dataframe(
        spark, baskets, {"items": "array<string>", "count": "bigint"}
    )
    expected = [
        (list(items), count) for items, count in support_counts.items() if count >= 8
    ]
    assert collect_sorted(find_frequent_itemsets(baskets_df, 8)) == sorted(expected)


def test_suggest_spellings(spark):
    counts = {
        "Rain": 1000,
        "Pain": 2000,
        "rain": 100,
        "RAIN": 10,
        "Rian": 1,
        "Rainy": 100,
    }
    counts |= {
        "Ran": 101,
        "Né": 1,
        "Ne": 10,
        "Na": 10,
        "a very long text " * 50_000: 10,
    }
    words = create_local_dataframe(
        spark, counts.items(), {"word": "string", "count": "bigint"}
    )
    assert collect_sorted(
        suggest_spellings(words, 10).select("word", "suggestion", "edits")
    ) == [
        ("Né", "Na", 1),
        ("RAIN", "Rain", 0),
        ("Rainy", "Rain", 1),
        ("Rian", "Ran", 1),
        ("rain", "Rain", 0),
    ]
