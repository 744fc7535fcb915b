"""Tests for the four summary tables and the dashboard, using hand-computed expected results."""

import json

import pytest
from pyspark.sql.functions import col

from kerbline.jobs import summaries as jobs
from kerbline.jobs.dashboard import DATASETS, build_dashboard_datasets
from kerbline.operators.validation import split_valid
from kerbline.plans import summaries
from kerbline.sources.inputs import read_input
from kerbline.sources.tables import LOCATION, STATES, SUMMARIES, TOTALS, WEATHER
from kerbline.sources.warehouse import Warehouse
from tests.builders import CENTROIDS, make_dataframe, make_record
from tests.comparison import collect_sorted

RECORDS = [
    make_record(
        "2021-01-01",
        "crossing traffic_signal",
        state="CA",
        weather_condition="Light Rain",
    ),
    make_record(
        "2021-06-15",
        "crossing",
        state="CA",
        weather_condition="Heavy Rain with Thunder",
    ),
    make_record(
        "2021-12-31 23:59:59",
        "junction amenity",
        state="TX",
        weather_condition="Fair / Windy",
    ),
    make_record(
        "2022-01-01 00:00", "bump", state="ZZ", weather_condition="N/A Precipitation"
    ),
    make_record("2022-03-13 02:30"),
    make_record("2022-07-04 08:00", "stop", state="TX", weather_condition="Heavy Snow"),
    make_record("2023-03-31 18:00", "railway", state="DC", weather_condition="T-Storm"),
    make_record(None, "stop", state="TX", weather_condition="Fog"),
]

EXPECTED_SUMMARIES = {
    TOTALS: [(2021, 3), (2022, 3), (2023, 1)],
    STATES: [
        (2021, 31.5, -99.3, 1),
        (2021, 37.0, -119.5, 2),
        (2022, 0.0, 0.0, 2),
        (2022, 31.5, -99.3, 1),
        (2023, 38.9, -77.0, 1),
    ],
    WEATHER: [
        (2021, "Fair", 1, 0.25),
        (2021, "Rain", 2, 0.5),
        (2021, "Thunderstorm", 1, 0.25),
        (2022, "N", 1, 0.5),
        (2022, "Snow", 1, 0.5),
        (2023, "Thunderstorm", 1, 1.0),
    ],
    LOCATION: [
        (2021, "Crossing", 2, 0.5),
        (2021, "Junction", 1, 0.25),
        (2021, "Traffic_Signal", 1, 0.25),
        (2022, "Stop", 1, 1.0),
        (2023, "Railway", 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def accidents(spark):
    return make_dataframe(spark, "accidents", RECORDS)


@pytest.fixture(scope="module")
def centroids(spark):
    return make_dataframe(spark, "state_centroids", CENTROIDS)


@pytest.fixture(scope="module")
def refreshed_twice(spark, tmp_path_factory, accidents, centroids):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("summaries")))
    for _ in range(2):
        jobs.refresh_summaries(warehouse, accidents, centroids)
    return warehouse


@pytest.mark.parametrize("summary", SUMMARIES, ids=lambda summary: summary.name)
def test_refresh_is_idempotent_and_quarantines_null_years(refreshed_twice, summary):
    assert collect_sorted(refreshed_twice.read(summary)) == EXPECTED_SUMMARIES[summary]
    [(row_json, broken_rules)] = refreshed_twice.read(summary.rejects).collect()
    assert broken_rules == ["required:year"]
    assert json.loads(row_json).items() >= {"year": None, "count": 1}.items()


def test_individual_jobs_match_append_mode_refresh(warehouse, accidents, centroids):
    assert collect_sorted(jobs.append_totals(warehouse, accidents)) == [
        (None, 1),
        *EXPECTED_SUMMARIES[TOTALS],
    ]
    jobs.append_states(warehouse, accidents, centroids)
    jobs.append_weather(warehouse, accidents)
    jobs.append_locations(warehouse, accidents)
    jobs.refresh_summaries(warehouse, accidents, centroids, mode="append")
    for summary, expected_rows in EXPECTED_SUMMARIES.items():
        assert collect_sorted(warehouse.read(summary)) == sorted(expected_rows * 2)


def test_append_is_idempotent_per_run_id(warehouse, accidents):
    for run_id in ("monday", "monday", "tuesday"):
        jobs.append_totals(warehouse, accidents, run_id=run_id)
    assert collect_sorted(jobs.aggregate_yearly_totals(warehouse)) == [
        (2021, 2, 6),
        (2022, 2, 6),
        (2023, 2, 2),
    ]


def test_strict_refresh_publishes_nothing_on_invalid_row(
    warehouse, accidents, centroids
):
    with pytest.raises(jobs.InvalidRowsError, match="required:year"):
        jobs.refresh_summaries(warehouse, accidents, centroids, strict=True)
    assert not any(map(warehouse.refresh().holds, SUMMARIES))


def test_dashboard_datasets_are_sorted_by_year(refreshed_twice):
    datasets = build_dashboard_datasets(refreshed_twice)
    assert tuple(datasets) == DATASETS
    assert {name: list(map(tuple, df.collect())) for name, df in datasets.items()} == {
        "totals_trend": [(2021, 3), (2022, 3)],
        "weather_trend": [EXPECTED_SUMMARIES[WEATHER][index] for index in (1, 2, 4)],
        "location_trend": EXPECTED_SUMMARIES[LOCATION][:-1],
        "heatmap_points": [(38.9, -77.0, 1, 2023)],
        "available_years": [(2021,), (2022,), (2023,)],
    }


def test_dashboard_applies_custom_filters(refreshed_twice):
    datasets = build_dashboard_datasets(refreshed_twice, 1999, [2021], ["Snow"])
    assert datasets["heatmap_points"].isEmpty()
    assert [row.condition for row in datasets["weather_trend"].collect()] == [
        "N",
        "Thunderstorm",
    ]


def test_duplicated_input_doubles_counts_and_preserves_shares(spark, awkward_dir):
    accidents_df = read_input(spark, awkward_dir, "accidents")
    duplicated_df = accidents_df.union(accidents_df).repartition(5)
    for summarise in (summaries.weather_shares, summaries.location_shares):
        expected_df = summarise(accidents_df).withColumn("count", col("count") * 2)
        assert collect_sorted(summarise(duplicated_df)) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    "summary, row, broken",
    [
        (TOTALS, "2020L year, -5L count, 'x' extra", []),
        (TOTALS, "bigint(NULL) year, 1L count", ["required:year"]),
        (TOTALS, "2020 year", ["required:count", "type:year"]),
        (STATES, "2020L year, 0L lat, 0D lon, 1L count", ["type:lat"]),
        (WEATHER, "2020L year, '' condition, 1L count, 1D perc", []),
        (WEATHER, "2020L year, 'Rain' condition, 1L count", ["required:perc"]),
        (LOCATION, "2020L year, 'Stop' location, 1L count", []),
        (LOCATION, "2020L year, 'Stop' location, 1L count, '1' perc", ["type:perc"]),
        (LOCATION, "2020L year, 'Bump' location, 1L count", ["enum:location"]),
        (LOCATION, "2020L year, 'crossing' location, 1L count", ["enum:location"]),
        (LOCATION, "2020L year, 7 location, 1L count", ["type:location"]),
    ],
)
def test_summary_validation_rules(spark, summary, row, broken):
    valid_df, invalid_df = split_valid(spark.sql(f"SELECT {row}"), summary.rules)
    assert valid_df.dtypes == list(summary.columns.items())
    assert valid_df.count() == (0 if broken else 1)
    assert [row.broken_rules for row in invalid_df.collect()] == (
        [broken] if broken else []
    )
