"""Tests for models, using held-out years or an independently computed optimum."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from kerbline.models import duration, medians, odds, severity, weather_labels
from kerbline.models.features import split_by_year
from kerbline.models.forecast import monthly_forecast
from kerbline.queries import sql_parts as sql
from kerbline.sources.inputs import read_input
from tests.builders import CENTROIDS, at, make_dataframe, make_record
from tests.comparison import collect_sorted

RECENT_ACCIDENTS_SQL = "accidents WHERE year(start_time) >= 2022"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "model, known_later",
    [
        (severity, "severity end_time end_lat end_lng distance_mi description id"),
        (duration, "end_time description id"),
        (weather_labels, "weather_condition"),
    ],
    ids=["severity", "duration", "weather"],
)
def test_predictions_have_no_target_leakage(
    spark, tmp_path, awkward_dir, model, known_later
):
    train_df, test_df = split_by_year(read_input(spark, awkward_dir, "accidents"))
    test_df = test_df.union(
        make_dataframe(spark, "accidents", [make_record(record_id=0)])
    )
    masked_df = test_df.withColumns(
        {name: when(lit(False), col(name)) for name in known_later.split()}
    )
    model_path = str(tmp_path / "model")
    model.train(train_df, model_path)
    predictions = [row[-1] for row in collect_sorted(model.score(test_df, model_path))]
    assert predictions == [
        row[-1] for row in collect_sorted(model.score(masked_df, model_path))
    ]
    assert None not in predictions and len(predictions) == test_df.count()


def test_models_return_defaults_for_empty_training_set(spark, tmp_path):
    empty_df = make_dataframe(spark, "accidents", [])
    single_row_df = make_dataframe(spark, "accidents", [make_record()])
    for model, expected in [(severity, 0.5), (duration, 45)]:
        model_path = str(tmp_path / model.__name__)
        model.train(empty_df, model_path)
        assert model.score(single_row_df, model_path).first()[-1] == pytest.approx(
            expected
        )
    weather_labels.train(empty_df, str(tmp_path / "weather"))
    assert (
        weather_labels.score(single_row_df, str(tmp_path / "weather")).first()[-1]
        is None
    )


def test_rarest_label_is_predicted_when_its_features_are_distinct(spark, tmp_path):
    common = [
        make_record("2020-01-01", weather_condition=f"Kind {n % 50}")
        for n in range(1000)
    ]
    rare = make_record("2020-01-01", weather_condition="Dust", visibility_mi=0.5)
    weather_labels.train(
        make_dataframe(spark, "accidents", common + [rare] * 10),
        str(tmp_path / "model"),
    )
    scored = weather_labels.score(
        make_dataframe(spark, "accidents", [rare]), str(tmp_path / "model")
    )
    assert scored.first().predicted_condition == "Dust"


def test_multi_day_durations_are_not_clipped(spark, tmp_path):
    closures = make_dataframe(
        spark, "accidents", [make_record("2020-01-01", end_time=at("2020-01-04"))] * 500
    )
    duration.train(closures, str(tmp_path / "model"))
    scored = duration.score(closures, str(tmp_path / "model")).first()
    assert scored.predicted_minutes == pytest.approx(3 * 24 * 60, rel=0.05)


def test_forecast_includes_old_history(spark):
    records = [make_record(f"2015-{n % 12 + 1:02}-01", state="CA") for n in range(600)]
    inputs = make_dataframe(spark, "accidents", records), make_dataframe(
        spark, "state_centroids", CENTROIDS
    )
    rows = monthly_forecast(*inputs).where("state = 'CA'").collect()
    assert all(0 < row.forecast < 50 for row in rows)


@pytest.mark.parametrize("severities", [[], [3, 4, 9]])
def test_odds_ratios_are_null_unless_both_outcomes_occur(spark, severities):
    accidents = make_dataframe(
        spark, "accidents", [make_record(severity=value) for value in severities]
    )
    rows = odds.severity_odds_ratios(accidents).collect()
    assert [(row.coefficient, row.odds_ratio) for row in rows] == [(None, None)] * 13


def find_min_mean_distance(points):
    """Return the minimum mean distance to the points using nested ternary search.

    The search is slow, but guaranteed to converge because the objective is convex.
    """

    def ternary_search_min(objective, low, high):
        for _ in range(45):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    y, x = points.T

    def minimize_over_lng(lat):
        return ternary_search_min(
            lambda lng: np.hypot(y - lat, x - lng).mean(), x.min(), x.max()
        )

    return ternary_search_min(minimize_over_lng, y.min(), y.max())


def test_geometric_median_is_near_optimal_for_edge_cases(spark):
    rng = np.random.default_rng(0)
    point_sets = {
        "one": [[1, 2]],
        "coinciding": [[3.3, 4.4]] * 5,
        "two": [[1, 1], [2, 5]],
        "narrow majority": [[10, 10]] * 101 + [[20, 30]] * 100,
        "line": np.outer(rng.exponential(size=201), [1, 2]) + 5,
        "two towns": np.r_[
            rng.normal(30, 0.01, (90, 2)), rng.normal(35, 0.01, (80, 2))
        ],
        "strays": np.r_[rng.normal(40, 0.0001, (200, 2)), rng.uniform(-80, 80, (3, 2))],
        "corner": [[5, 5]] * 29 + [[5, 6]] * 20 + [[6, 5]] * 20,
        "nearly a corner": [[5, 5]] * 28 + [[5, 6]] * 20 + [[6, 5]] * 20,
    }
    point_sets = {
        name: np.array(points, dtype=float) for name, points in point_sets.items()
    }
    records = [
        make_record(state=name, start_lat=lat, start_lng=lng)
        for name, points in [
            *point_sets.items(),
            ("unknown", [(1.0, 1.0)]),
            ("one", [(0.0, 0.0)]),
        ]
        for lat, lng in points
    ]
    states = [
        {"state": name, "lat": 0.0, "lon": 0.0}
        for name in [*point_sets, "no accidents"]
    ]
    actual = medians.state_median_points(
        make_dataframe(spark, "accidents", records),
        make_dataframe(spark, "state_centroids", states),
    ).collect()
    assert {row.state: row["count"] for row in actual} == {
        n: len(p) for n, p in point_sets.items()
    }
    for state, _, *median in actual:
        mean_distance = np.linalg.norm(point_sets[state] - median, axis=1).mean()
        assert (
            mean_distance <= find_min_mean_distance(point_sets[state]) * 1.001 + 1e-5
        ), state
