"""Causal effect of bad weather by zone and hour, controlling for calendar and temperature."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from fareweather.frames import extend, create_local_dataframe, materialize, named
from fareweather.functions.clock import day_of_week, is_holiday
from fareweather.functions.literals import double
from fareweather.functions.numeric import percentage
from fareweather.operators.staging import aggregate_weather_by_date
from fareweather.schemas import ZONE

_ZONE_HOUR_KEYS = (ZONE, "pickup_hour")
_OUTCOMES = ("trips", "revenue")
_EFFECT_METRICS = ("effect", "std_error", "pooled_effect", "effect_pct", "caused")
_EPSILON = 1e-9


class _DesignMatrix(NamedTuple):
    """Orthonormalised regressors for all study days; see ``_compute_orthonormal_basis``."""

    by_date: DataFrame
    axes: list[str]
    days: int
    bad_days: int
    weather_norm: float


def weather_causal_effect(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate the effect of a bad-weather day on trips and revenue per pickup zone and hour.

    Fits a separate least-squares regression for each zone and hour over all study days, treating
    days without trips as 0. The controls are weekday, month of the year, a trend, holidays and
    temperature. A causal interpretation assumes no unobserved confounders of weather and demand.

    The result has these columns for both trips and revenue:

    ``*_effect``         the effect of one bad-weather day
    ``*_std_error``      its ordinary least-squares standard error
    ``*_pooled_effect``  the effect shrunk towards the hour's citywide one; use for low-volume zones
    ``*_effect_pct``     the effect as a percentage of the fair-weather counterfactual
    ``*_caused``         the total effect over all ``bad_days``

    All are null if the controls leave no residual variation in the weather, for example when there
    are no bad-weather days.

    All regressions share a design matrix with one row per day. It is orthonormalised once, so each
    fit reduces to a few sums over the days with trips (Frisch-Waugh-Lovell theorem).
    """
    hourly_totals = materialize(
        clean_trips.groupBy(*_ZONE_HOUR_KEYS, "pickup_date").agg(
            *named(trips="double(count(*))", revenue="sum(total_amount)")
        )
    )
    design = _build_design_matrix(
        hourly_totals.select("pickup_date").distinct(), weather
    )
    agg_exprs = {name: sql for y in _OUTCOMES for name, sql in _sums(y, design).items()}
    zone_hours = (
        hourly_totals.join(design.by_date, "pickup_date")
        .groupBy(*_ZONE_HOUR_KEYS)
        .agg(*named(**agg_exprs))
    )
    for outcome in _OUTCOMES:
        zone_hours = _with_pooled_effect(
            extend(zone_hours, **_build_estimate_exprs(outcome, design)), outcome
        )
    return zone_hours.select(
        *_ZONE_HOUR_KEYS,
        *named(days=f"{design.days}L", bad_days=f"{design.bad_days}L"),
        *(f"{outcome}_{metric}" for outcome in _OUTCOMES for metric in _EFFECT_METRICS),
    )


def _sums(y: str, design: _DesignMatrix) -> dict[str, str]:
    """Return aggregate expressions for the sufficient statistics of outcome ``y``."""
    return {
        **{f"{y}_on_{axis}": f"sum({y} * {axis})" for axis in design.axes},
        f"{y}_in_all": f"sum({y})",
        f"{y}_squares": f"sum({y} * {y})",
        f"{y}_if_bad": f"sum(if(is_bad, {y}, 0))",
    }


def _build_estimate_exprs(y: str, design: _DesignMatrix) -> dict[str, str]:
    """Return SQL expressions that compute the regression estimates for ``y`` from its ``_sums``."""
    explained_sum_squares = " + ".join(f"pow({y}_on_{axis}, 2)" for axis in design.axes)
    degrees_of_freedom = max(design.days - len(design.axes), 0)
    residual_std = f"sqrt(try_divide(greatest({y}_squares - ({explained_sum_squares}), 0), {degrees_of_freedom}))"
    effect = f"try_divide({y}_on_{design.axes[0]}, {double(design.weather_norm)})"
    total_effect = f"{effect} * {design.bad_days}"
    counterfactual = f"{y}_if_bad - {total_effect}"
    return {
        f"{y}_effect": effect,
        f"{y}_std_error": f"try_divide({residual_std}, {double(design.weather_norm)})",
        f"{y}_effect_pct": f"if({counterfactual} > {_EPSILON}, {percentage(total_effect, counterfactual)}, NULL)",
        f"{y}_caused": total_effect,
    }


def _with_pooled_effect(zone_hours: DataFrame, y: str) -> DataFrame:
    """Shrink each effect towards the zone's share of the citywide effect (empirical Bayes).

    The weight on a zone's own estimate grows with the between-zone variance in excess of the
    sampling variance.
    """
    hour_window = "OVER (PARTITION BY pickup_hour)"
    volume = f"{y}_in_all"
    effect = f"{y}_effect"
    sampling_variance = f"pow({y}_std_error, 2)"
    zone_hours = extend(
        zone_hours,
        share=f"{volume} * sum({effect}) {hour_window} / sum({volume}) {hour_window}",
    )
    excess_variance = f"greatest(sum(pow({effect} - share, 2) - {sampling_variance}) {hour_window}, 0)"
    zone_hours = extend(
        zone_hours,
        signal=f"{excess_variance} * pow({volume}, 2) / sum(pow({volume}, 2)) {hour_window}",
    )
    pooled_effect = f"share + ({effect} - share) * coalesce(try_divide(signal, signal + {sampling_variance}), 0)"
    return extend(zone_hours, **{f"{y}_pooled_effect": pooled_effect}).drop(
        "share", "signal"
    )


def _build_design_matrix(dates: DataFrame, weather: DataFrame) -> _DesignMatrix:
    """Build the design matrix, with one row for each of ``dates`` that has weather data."""
    days = extend(
        aggregate_weather_by_date(weather).join(dates, "pickup_date"),
        weekday=day_of_week("pickup_date"),
        is_holiday=is_holiday("pickup_date"),
    ).collect()
    days.sort(key=lambda day: day.pickup_date)
    is_bad_weather = np.array([day.is_bad_weather_day for day in days], dtype=float)
    basis, weather_norm = _compute_orthonormal_basis(
        _build_controls(days), is_bad_weather
    )
    basis_columns = [f"axis_{i}" for i in range(basis.shape[1])]
    design_df = create_local_dataframe(
        dates.sparkSession,
        [
            (day.pickup_date, day.is_bad_weather_day, *row)
            for day, row in zip(days, basis.tolist())
        ],
        {
            "pickup_date": "date",
            "is_bad": "boolean",
            **dict.fromkeys(basis_columns, "double"),
        },
    )
    return _DesignMatrix(
        design_df, basis_columns, len(days), int(is_bad_weather.sum()), weather_norm
    )


def _build_controls(days: list[Row]) -> np.ndarray:
    """Return one row of control variables per day, including a missing-temperature indicator."""
    rows = [
        [
            *(day.weekday == weekday for weekday in range(7)),
            *(day.pickup_date.month == month for month in range(1, 13)),
            (day.pickup_date - days[0].pickup_date).days / 365,
            day.is_holiday,
            day.temp_avg_c is None,
            (day.temp_avg_c or 0) / 10,
            ((day.temp_avg_c or 0) / 10) ** 2,
        ]
        for day in days
    ]
    return np.array(rows, dtype=float) if rows else np.zeros((0, 0))


def _compute_orthonormal_basis(
    controls: np.ndarray, is_bad_weather: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return an orthonormal basis whose first column is the weather residualised on the controls.

    Also returns the norm of that residual, or 0 if the controls fully explain the weather.
    """
    basis, singular_values, _ = np.linalg.svd(controls, full_matrices=False)
    basis = basis[:, singular_values > _EPSILON * singular_values.max(initial=0)]
    residual = is_bad_weather - basis @ (basis.T @ is_bad_weather)
    norm = float(np.linalg.norm(residual))
    if norm < _EPSILON:
        return np.column_stack([np.zeros_like(is_bad_weather), basis]), 0.0
    return np.column_stack([residual / norm, basis]), norm
