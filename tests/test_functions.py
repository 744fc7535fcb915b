"""Tests for column functions against hand-computed values. Malformed inputs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from kerbline.functions import cells, clock, geo, text, weather
from kerbline.sources.inputs import create_local_dataframe
from tests.builders import at


def apply(spark, column_fn, values, column_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], {"value": column_type}
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def check(spark, column_fn, cases, column_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, column_type))) == cases


def test_weather_labels(spark):
    cases = {
        None: [],
        "": [],
        "Clear": ["Clear"],
        "Heavy Freezing Rain": ["Freezing Rain"],
        "light rain": ["light rain"],
        "Lightning": ["ning"],
        "HeLightavy Rain": ["Rain"],
        "Fair / Windy": ["Fair"],
        "\tFog ": ["Fog"],
        "Heavy T-Storm / Windy": ["Thunderstorm"],
        "Light Thunderstorms and Rain": ["Thunderstorm", "Rain"],
        "Light Rain with Thunder": ["Rain", "Thunderstorm"],
        "Rain and Snow and Hail": ["Rain", "Snow", "Hail"],
        "Rain and Snow with Thunder": ["Rain", "Snow with Thunder"],
        "Sand / Dust and Hail": ["Sand", "Hail"],
        "Light Rain and Heavy Rain": ["Rain", "Rain"],
        "Light": [""],
        " ": [""],
        "Rain and ": ["Rain", ""],
        "N/A Precipitation": ["N"],
        "Thunder in the Vicinity": ["Thunder in the Vicinity"],
        "Freezing Light Rain": ["Freezing  Rain"],
    }
    check(spark, weather.weather_labels, cases)


def test_strip_whitespace_matches_python_strip(spark):
    padded = [f"{c}a{c}b{c}" for c in map(chr, [*range(0x3100), 0xFEFF, 0x1F327])]
    assert apply(spark, text.strip_whitespace, padded) == [
        value.strip() for value in padded
    ]


def test_place_key_lowercases_only_ascii_and_trims_only_spaces(spark):
    check(
        spark,
        text.place_key,
        {" MAIN St ": "main st", "ÉCOLE": "École", "\tElm": "\telm"},
    )


def test_parse_timestamp(spark):
    cases = {
        "2016-02-08 05:46:00": at("2016-02-08 05:46"),
        "2016-02-08 05:46:00.000000000": at("2016-02-08 05:46"),
        "2022-12-31 23:59:59.999999999": at("2022-12-31 23:59:59.999999"),
        "2022-03-13 02:30:00.25": at("2022-03-13 02:30:00.25"),
        "2016-02-08": None,
        "2021-02-30 00:00:00": None,
        "2021-02-03 24:00:00": None,
        "2021-02-03 23:59:60": None,
        "2016-02-08 05:46:00.": None,
        "2016-02-08 05:46:00Z": None,
        "2016-02-08 05:46:00\n": None,
    }
    check(spark, cells.parse_timestamp, cases)


def test_parse_boolean(spark):
    cases = {"True": True, "tRUE": True, "1": True, "FALSE": False, "0": False}
    check(
        spark,
        cells.parse_boolean,
        cases | dict.fromkeys(["yes", "t", "01", " 1", "falſe", ""]),
    )


def test_parse_numbers(spark):
    integers = {
        "+3": 3,
        "007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    }
    check(
        spark,
        cells.parse_integer,
        integers | dict.fromkeys(["1.0", "1e3", " 1", "٣", "-"]),
    )
    doubles = {"-.5": -0.5, "5.": 5.0, "+1E-3": 0.001, "12": 12.0}
    check(
        spark,
        cells.parse_double,
        doubles | dict.fromkeys(["NaN", "inf", "1e999", "1d", "."]),
    )


def test_split_cells(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"x, ""y""",""': ['x, "y"', ""],
        '"""",\\," \\"': ['"', "\\", " \\"],
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",b': None,
        'a,"open': None,
    }
    check(spark, cells.split_cells, cases)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é🚧', max_size=6), min_size=1), min_size=1, max_size=30
    )
)
def test_split_cells_round_trips_quoted_fields(spark, rows):
    def quote_cell(cell):
        return '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"a') else cell

    assert (
        apply(
            spark, cells.split_cells, [",".join(map(quote_cell, row)) for row in rows]
        )
        == rows
    )


def test_clock_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = at("2022-03-13 02:30:00.5")
    pre_epoch_ts = at("1969-12-31 23:59:59.999999")
    micros = {dst_gap_ts: 1_647_138_600_500_000, pre_epoch_ts: -1}
    check(spark, clock.clock_micros, micros, "timestamp_ntz")
    hours = {dst_gap_ts: at("2022-03-13 02:00"), pre_epoch_ts: at("1969-12-31 23:00")}
    check(spark, clock.hour_start, hours, "timestamp_ntz")


def test_floor_divide_is_exact(spark):
    cases = {value: value // 10 for value in (-11, -10, -1, 0, 9, 2**62 + 9)}
    check(spark, lambda value: clock.floor_divide(value, 10), cases, "bigint")


@pytest.mark.parametrize(
    "points, kilometres",
    [
        ((0, 0, 1, 0), 111.195),
        ((60, 179.5, 60, -179.5), 55.597),
        ((12, 34, 12, 34), 0),
        ((-12.0, -94.0, 12.0, 86.0), 20015.087),
    ],
)
def test_great_circle_distance(spark, points, kilometres):
    distance = spark.range(1).select(geo.great_circle_km(*map(lit, points))).first()[0]
    assert distance == pytest.approx(kilometres, abs=0.001)
