"""Estimate the meter tariff for each monthly file using Huber regression."""

import math
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from fareweather.frames import (
    broadcast_if_small,
    extend,
    create_local_dataframe,
    named,
    temporary_table,
)
from fareweather.functions.trips import minutes

STANDARD_RATE_CODE = 1
RATES = {"base_fare": "1D", "per_mile": "miles", "per_minute": "minutes"}

# Weight of the outliers in each trial step's Hessian. 0 gives the Newton step, which is exact near
# the minimum; 1 gives the reweighted least squares step, which is slow but never increases loss.
_OUTLIER_CURVATURES = (0.0, *(0.25**power for power in range(8, -1, -1)))
_STEP_TOLERANCE = 1e-10
_LOSS_TOLERANCE = 1e-11

# Column names for each trial's rates.
_TRIALS = [
    [f"{rate}_{trial}" for rate in RATES] for trial in range(len(_OUTLIER_CURVATURES))
]
_TRIAL_COLUMNS = [column for trial in _TRIALS for column in trial]
# The Newton and reweighted least squares steps are usually best, so their derivatives are computed
# in the same pass. They are preferred when within this fraction of the best trial's loss reduction.
_LIKELY_BEST_TRIALS = (0, len(_TRIALS) - 1)
_GAIN_MARGIN = 0.05


def robust_fare_tariff(clean: DataFrame) -> DataFrame:
    """Fit base fare, rate per mile and rate per minute to each file's standard-rate trips.

    The rates minimise the Huber loss with a threshold of one dollar, making them robust to bad
    fares and distances. The four required columns are materialized without a shuffle. Each pass
    computes, for all months at once, the loss of several trial steps and the derivatives for two
    of them. If a different trial is selected, the next pass computes its derivatives. Convergence
    takes about five passes.
    """
    spark, best_fits = clean.sparkSession, {}
    columns = named(
        miles="trip_distance", minutes=minutes("duration_seconds"), fare="fare_amount"
    )
    standard_df = clean.filter(f"ratecodeid = {STANDARD_RATE_CODE}").select(
        "file_month", *columns
    )
    with temporary_table(standard_df) as train_df:
        trial_rates = defaultdict(lambda: np.zeros((len(_TRIALS), len(RATES))))
        results = _evaluate_trials(
            extend(train_df, **dict.fromkeys(_TRIAL_COLUMNS, "0D"))
        )
        while trial_rates := _propose_next_trials(results, trial_rates, best_fits):
            trials_df = create_local_dataframe(
                spark,
                [
                    (month, *rates.ravel().tolist())
                    for month, rates in trial_rates.items()
                ],
                {"file_month": "string", **dict.fromkeys(_TRIAL_COLUMNS, "double")},
            )
            trials_df = broadcast_if_small(trials_df, len(trial_rates))
            results = _evaluate_trials(train_df.join(trials_df, "file_month"))
    return create_local_dataframe(
        spark,
        [
            (month, fit.trips, *fit.rates.tolist())
            for month, fit in sorted(best_fits.items())
        ],
        {"file_month": "string", "trips": "bigint", **dict.fromkeys(RATES, "double")},
    )


class _Fit(NamedTuple):
    """The best fit found so far for one month."""

    trips: int
    rates: np.ndarray
    loss: float


def _propose_next_trials(
    results: list[Row], trial_rates: dict[str, np.ndarray], best_fits: dict[str, _Fit]
) -> dict[str, np.ndarray]:
    """Update ``best_fits`` in place and return the next trial rates for unconverged months."""
    next_rates = {}
    for result in results:
        month = result.file_month
        min_loss = min(result.losses) * (1 + _LOSS_TOLERANCE)
        gain = best_fits[month].loss - min_loss if month in best_fits else math.inf
        loss_threshold = min_loss + _GAIN_MARGIN * max(gain, 0)
        trial_order = (*_LIKELY_BEST_TRIALS, *range(len(_TRIALS)))
        selected = next(
            trial for trial in trial_order if result.losses[trial] <= loss_threshold
        )
        rates = trial_rates[month][selected]
        if selected not in _LIKELY_BEST_TRIALS:
            next_rates[month] = np.tile(rates, (len(_TRIALS), 1))
            continue
        best_fits[month] = _Fit(result.trips, rates, result.losses[selected])
        steps = _propose_steps(*result[f"derivatives_{selected}"])
        if gain > 0 and np.abs(steps).max() > _STEP_TOLERANCE:
            next_rates[month] = rates + steps
    return next_rates


def _propose_steps(
    neg_gradient: list[float], inlier_terms: list[float], outlier_terms: list[float]
) -> np.ndarray:
    """Return the next trial steps, ordered from most aggressive to most conservative."""

    def to_symmetric(upper_triangle: list[float]) -> np.ndarray:
        matrix = np.zeros((len(RATES), len(RATES)))
        matrix[np.triu_indices(len(RATES))] = upper_triangle
        return matrix + np.triu(matrix, 1).T

    inlier_matrix = to_symmetric(inlier_terms)
    outlier_matrix = to_symmetric(outlier_terms)
    hessians = (
        inlier_matrix + weight * outlier_matrix for weight in _OUTLIER_CURVATURES
    )
    return np.array(
        [np.linalg.lstsq(hess, neg_gradient, rcond=1e-13)[0] for hess in hessians]
    )


def _evaluate_trials(trip_trials_df: DataFrame) -> list[Row]:
    """Aggregate by month the loss of every trial and the derivatives of the likely best trials."""
    residuals = {
        f"r{trial}": f"fare - ({' + '.join(map('{} * {}'.format, columns, RATES.values()))})"
        for trial, columns in enumerate(_TRIALS)
    }
    losses = [f"if(abs({r}) <= 1, {r} * {r} / 2, abs({r}) - 0.5D)" for r in residuals]
    products = [
        f"{a} * {b}" for a, b in combinations_with_replacement(RATES.values(), 2)
    ]

    def build_weighted_sums(weight: str, terms: Iterable[str]) -> str:
        return f"array({', '.join(f'sum({weight} * {term})' for term in terms)})"

    def build_derivatives(r: str) -> str:
        neg_gradient = build_weighted_sums(
            f"least(greatest({r}, -1), 1)", RATES.values()
        )
        inlier_terms = build_weighted_sums(f"if(abs({r}) <= 1, 1D, 0D)", products)
        outlier_terms = build_weighted_sums(
            f"if(abs({r}) <= 1, 0D, 1 / abs({r}))", products
        )
        return f"array({neg_gradient}, {inlier_terms}, {outlier_terms})"

    derivatives = {
        f"derivatives_{trial}": build_derivatives(f"r{trial}")
        for trial in _LIKELY_BEST_TRIALS
    }
    aggregates = named(
        trips="count(*)", losses=build_weighted_sums("1D", losses), **derivatives
    )
    return (
        extend(trip_trials_df, **residuals)
        .groupBy("file_month")
        .agg(*aggregates)
        .collect()
    )
