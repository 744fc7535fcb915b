"""Forecast monthly accident counts for each state.

State-level counts are too noisy to estimate trend or seasonality, so both are fitted to national
totals. The national forecast is then allocated by each state's slowly drifting share.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from kerbline.models.features import FIRST_SCORED_YEAR
from kerbline.operators.aggregates import count_by_key, sum_counts
from kerbline.operators.filters import filter_not_null
from kerbline.sources.scratch import checkpoint

# Half-life of the exponentially decaying weights on past months.
_HALF_LIFE_MONTHS = 30

# Damping factor for a state's drift, and the weighted record count at which it is further halved.
_DAMPING = 0.5
_CREDIBILITY_RECORDS = 300

# Months of data at which the trend and seasonality fit gets the same weight as the mean.
_CREDIBILITY_MONTHS = 9


def monthly_forecast(
    accidents: DataFrame,
    centroids: DataFrame,
    first_year: int = FIRST_SCORED_YEAR,
    months: int = 24,
    observed_months: int = 15,
) -> DataFrame:
    """Return each state's ``forecast`` for ``months`` months from January of ``first_year``.

    Only earlier records are used for fitting. ``actual`` is populated for the ``observed_months``
    that the data covers, so that the forecast can be evaluated.
    """
    step = expr(
        f"(year(start_time) - {first_year}) * 12 + month(start_time) - 1 AS step"
    )
    counts = count_by_key(filter_not_null(accidents, "start_time"), "state", step)
    counts = checkpoint(counts.join(centroids.select("state"), "state"))
    history = counts.filter(col("step") < 0)
    national_counts = dict(sum_counts(history, "step").collect())

    forecast = posexplode(lit(_national_forecast(national_counts, months))).alias(
        "step", "national"
    )
    return (
        centroids.join(_state_shares(history, national_counts), "state", "left")
        .select("state", "share", "drift", forecast)
        .join(counts, ["state", "step"], "left")
        .selectExpr(
            "state",
            f"add_months(make_date({first_year}, 1, 1), step) AS month",
            f"IF(step < {observed_months}, coalesce(count, 0), NULL) AS actual",
            "greatest(share + drift * step, 0) * national AS forecast",
        )
    )


def _state_shares(history: DataFrame, national_counts: dict[int, int]) -> DataFrame:
    """Estimate each state's ``share`` of the national total at step 0 and its monthly ``drift``."""
    weights = {
        step: n * 2 ** (step / _HALF_LIFE_MONTHS) for step, n in national_counts.items()
    }
    total = sum(weights.values()) or 1.0
    mean_step = sum(weight * step for step, weight in weights.items()) / total
    sum_squares = total + sum(
        weight * (step - mean_step) ** 2 for step, weight in weights.items()
    )

    weight = col("count") * F.pow(2.0, col("step") / _HALF_LIFE_MONTHS)
    shrinkage = _DAMPING * F.sum(weight) / (F.sum(weight) + _CREDIBILITY_RECORDS)
    drift = shrinkage * F.sum(weight * (col("step") - mean_step)) / sum_squares
    share = F.sum(weight) / total - drift * mean_step
    return history.groupBy("state").agg(share.alias("share"), drift.alias("drift"))


def _national_forecast(history: dict[int, int], months: int) -> list[float]:
    """Forecast with a linear trend and multiplicative monthly seasonality fitted to steps below 0.

    The fewer months have data, the more the forecast is shrunk towards the historical mean.
    """
    steps = np.arange(min(history, default=-1), 0)
    counts = np.array([history.get(step, 0) for step in steps], dtype=float)
    mean = partial(np.average, weights=2.0 ** (steps / _HALF_LIFE_MONTHS))
    mean_step, seasonality = mean(steps), np.ones(12)
    for _ in range(3):
        adjusted = counts / seasonality[steps % 12]
        slope = mean((steps - mean_step) * adjusted) / (
            mean((steps - mean_step) ** 2) + 1
        )
        trend = [slope, mean(adjusted) - slope * mean_step]
        fitted = np.maximum(np.polyval(trend, steps), 0)
        actual, expected = (
            np.bincount(steps % 12, values, 12) + 1 for values in (counts, fitted)
        )
        seasonality = actual / expected
    future_steps = np.arange(months)
    forecast = (
        np.maximum(np.polyval(trend, future_steps), 0) * seasonality[future_steps % 12]
    )
    credibility = len(history) ** 2 / (len(history) ** 2 + _CREDIBILITY_MONTHS**2)
    return (credibility * forecast + (1 - credibility) * mean(counts)).tolist()
