"""Estimate how night-time and each road feature affect the odds that an accident is severe."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from kerbline.functions.accident import is_night, has_valid_severity, is_severe
from kerbline.records import FEATURE_BY_FLAG, ROAD_FEATURES
from kerbline.sources.inputs import create_local_dataframe

TERMS = ("intercept", "Night", *ROAD_FEATURES)

_COLUMNS = {
    "term": "string",
    "records": "bigint",
    "coefficient": "double",
    "odds_ratio": "double",
}


def severity_odds_ratios(accidents: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge logistic regression; return each term's record count, coefficient and odds ratio.

    The twelve binary terms form at most 4,096 patterns, whose counts are sufficient statistics, so
    a single aggregation replaces the many passes of an iterative solver. The coefficients are null
    if only one class is present.
    """
    conditions = [lit(True), is_night(), *map(col, FEATURE_BY_FLAG)]
    bitmask = sum(
        when(cond, 1 << bit).otherwise(0) for bit, cond in enumerate(conditions)
    )
    counts = (
        accidents.filter(has_valid_severity())
        .groupBy(bitmask.alias("pattern"))
        .agg(count("*"), count_if(is_severe()))
        .collect()
    )
    patterns, n_records, n_severe = np.array(counts, dtype=np.int64).reshape(-1, 3).T
    design = (patterns[:, None] >> np.arange(len(TERMS))) & 1

    estimates = [(None, None)] * len(TERMS)
    if 0 < n_severe.sum() < n_records.sum():
        coefficients = _fit_logistic(design, n_records, n_severe, penalty).tolist()
        estimates = [
            (coefficient, math.exp(coefficient)) for coefficient in coefficients
        ]
    rows = [
        (term, int(n), *fit)
        for term, n, fit in zip(TERMS, n_records @ design, estimates)
    ]
    return create_local_dataframe(accidents.sparkSession, rows, _COLUMNS)


def _fit_logistic(
    design: np.ndarray, n_records: np.ndarray, n_severe: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the coefficients with Newton's method, halving any step that does not lower the loss."""
    ridge = np.array([0.0] + [penalty] * (design.shape[1] - 1))

    def loss(coefficients: np.ndarray) -> float:
        margin = design @ coefficients
        return (
            n_records @ np.logaddexp(0, margin)
            - n_severe @ margin
            + ridge @ coefficients**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = design.T @ (n_records * probs - n_severe) + ridge * coefficients
        hessian = (design.T * (n_records * probs * (1 - probs))) @ design + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        while not loss(coefficients - step) < loss(coefficients):
            step /= 2
            if not np.abs(step).max() > 1e-9:
                return coefficients
        coefficients = coefficients - step
