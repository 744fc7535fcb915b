"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math

import pytest

from kerbline.plans import maps
from kerbline.queries import estimates
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input
from tests.comparison import fetch_sql_rows, collect_sorted


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    errors = [
        (abs(approx[-1] - exact[-1]), exact[-1])
        for approx, exact in zip(actual, expected)
    ]
    assert all(error <= max(0.05 * exact_count, 2) for error, exact_count in errors)


def test_distinct_accidents(spark, data_dir):
    reference_sql = f"""
        SELECT year(start_time) AS year, ['state', 'nation'][grouping(state) + 1], state,
            count(*), count(DISTINCT id)
        FROM {sql.DATED_ACCIDENTS} WHERE id IS NOT NULL GROUP BY year, ROLLUP (state)
    """
    actual = collect_sorted(estimates.approx_distinct_accidents(spark, data_dir))
    assert_distinct_counts_are_close(actual, fetch_sql_rows(reference_sql, data_dir))


def test_rolling_streets(spark, data_dir):
    reference_sql = f"""
        WITH used AS (
            SELECT state, date_trunc('month', start_time)::DATE AS month,
                [{sql.lower("trim(city, ' ')")}, {sql.lower("trim(street, ' ')")}] AS place
            FROM {sql.DATED_ACCIDENTS} WHERE state <> '' AND place[1] <> '' AND place[2] <> ''
        )
        SELECT a.state, a.month, count(*), count(DISTINCT place)
        FROM (SELECT DISTINCT state, month FROM used) a JOIN used b
            ON a.state = b.state AND date_diff('month', b.month, a.month) BETWEEN 0 AND 11
        GROUP BY ALL
    """
    actual = collect_sorted(estimates.approx_rolling_streets(spark, data_dir))
    assert_distinct_counts_are_close(actual, fetch_sql_rows(reference_sql, data_dir))


def test_weather_quantiles(spark, data_dir):
    reference_sql = f"""
        SELECT condition, measure, list(value)
        FROM (SELECT unnest(list_distinct({sql.LABELS})) AS condition, * FROM accidents)
        UNPIVOT (value FOR measure IN (
            temperature_f, visibility_mi, wind_speed_mph, precipitation_in))
        GROUP BY ALL
    """
    expected = fetch_sql_rows(reference_sql, data_dir)
    actual = collect_sorted(estimates.approx_weather_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for *key, values in expected
    ]
    for row, (*_, values) in zip(actual, expected):
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_frequent_spots(spark, data_dir):
    reference_sql = f"""
        SELECT floor(start_lat * 128)::BIGINT AS y, floor(start_lng * 128)::BIGINT AS x, count(*)
        FROM accidents WHERE {sql.HAS_VALID_POSITION} GROUP BY y, x
        QUALIFY count(*) * 4000 >= sum(count(*)) OVER ()
    """
    actual = collect_sorted(estimates.approx_frequent_spots(spark, data_dir))
    assert actual == fetch_sql_rows(reference_sql, data_dir)


def test_point_sample_is_uniform_and_deterministic(spark, data_dir):
    reference_sql = f"""
        SELECT year(start_time), state, count(*), median(record_id)
        FROM {sql.DATED_ACCIDENTS} WHERE {sql.HAS_VALID_POSITION} GROUP BY ALL
    """
    strata = {
        (year, state): stats
        for year, state, *stats in fetch_sql_rows(reference_sql, data_dir)
    }
    accidents_df = read_input(spark, data_dir, "accidents")
    sample = collect_sorted(maps.map_point_sample(accidents_df))
    assert sample == collect_sorted(maps.map_point_sample(accidents_df.repartition(7)))

    sampled_ids, below_median = {}, []
    for record_id, year, state, _, _, weight in sample:
        size, median = strata[year, state]
        sampled_ids.setdefault((year, state), set()).add(record_id)
        assert weight == size / min(size, 10)
        if size > 10:
            below_median.append(record_id < median)
    assert {key: len(ids) for key, ids in sampled_ids.items()} == {
        key: min(size, 10) for key, (size, _) in strata.items()
    }
    assert abs(sum(below_median) - len(below_median) / 2) <= 2 * math.sqrt(
        len(below_median)
    )
