"""Poisson log-linear model of daily demand with multiplicative calendar and weather factors."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from fareweather.frames import extend, materialize, named
from fareweather.functions.clock import day_of_week, is_holiday, is_weekend, month_key
from fareweather.functions.literals import double, text
from fareweather.functions.numeric import total
from fareweather.models import DEFAULT_CUTOFF
from fareweather.operators.weather_effects import study_days
from fareweather.schemas import ZONE

# Prior strength: above this many trips, a zone's own pattern outweighs the citywide pattern.
ZONE_PRIOR_TRIPS = 100

_MAX_NEWTON_STEPS = 200

_IS_NON_WORKING_DAY = f"{is_weekend('pickup_date')} OR {is_holiday('pickup_date')}"
_DAY_TYPE = f"2 * int({_IS_NON_WORKING_DAY}) + int(is_bad_weather_day)"
_DAY_TYPES = range(4)


@dataclass(frozen=True)
class DemandFactors:
    """Baseline daily trip count and a multiplicative factor for each level of each feature."""

    base: float
    factors: Mapping[str, Mapping[str, float]]

    def factor(self, column: str) -> str:
        """Return SQL for a column's factor; 1 for the reference (lowest) and unseen levels."""
        entries = [
            f"{text(level)}, {double(factor)}"
            for level, factor in self.factors[column].items()
        ]
        lookup = f"try_element_at(map({', '.join(entries)}), string({column}))"
        return f"coalesce({lookup}, 1D)" if entries else "1D"

    def expected_trips(self) -> str:
        """Return SQL for the product of the baseline and all factors."""
        return " * ".join([double(self.base), *map(self.factor, self.factors)])


def fit_demand_factors(daily_df: DataFrame, columns: Sequence[str]) -> DemandFactors:
    """Fit factors so that fitted and observed ``trips`` totals match for each level of each column.

    Only one aggregate row per combination of levels is collected, so the size of the collected
    data is bounded by the calendar.
    """
    groups = (
        daily_df.groupBy(*named(**{column: f"string({column})" for column in columns}))
        .agg(*named(days="count(*)", trips="sum(trips)"))
        .collect()
    )
    factors = {column: {} for column in columns}
    if not groups:
        return DemandFactors(0, factors)
    levels = {column: sorted({row[column] for row in groups}) for column in columns}
    terms = [(column, level) for column in columns for level in levels[column]]
    design = np.array(
        [[row[c] == level for c, level in terms] for row in groups], dtype=float
    )
    exposure, trips = np.array([(row.days, row.trips) for row in groups], dtype=float).T
    effects = dict(
        zip(
            terms, np.exp(_fit_poisson_regression(design, exposure, trips)), strict=True
        )
    )
    reference_effects = {
        column: effects[column, levels[column][0]] for column in columns
    }
    for (column, level), effect in effects.items():
        factors[column][level] = effect / reference_effects[column]
    return DemandFactors(math.prod(reference_effects.values()), factors)


def demand_factor_fit(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate each study day's fair-weather demand, controlling for weekday and month."""
    daily_df = materialize(
        extend(
            study_days(clean, weather),
            weekday=day_of_week("pickup_date"),
            month=month_key("pickup_date"),
        )
    )
    model = fit_demand_factors(daily_df, ["weekday", "month", "is_bad_weather_day"])
    fitted_df = daily_df.select(
        "pickup_date",
        "trips",
        *named(
            fitted_trips=model.expected_trips(),
            weather_factor=model.factor("is_bad_weather_day"),
        ),
    )
    return extend(fitted_df, fair_weather_trips="trips / weather_factor")


def zone_demand_forecast(
    clean: DataFrame, weather: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast trips per zone for study days on or after ``cutoff``, training on earlier days.

    Citywide demand is modelled from weekday, holiday and weather, then allocated by each zone's
    share for the day type (working or non-working, fair or bad weather). Shares based on few
    trips are shrunk towards the zone's overall share.
    """
    zone_daily_df = materialize(study_days(clean, weather, by=[ZONE]))
    is_training = f"pickup_date < DATE '{cutoff}'"
    daily_df = extend(
        zone_daily_df.groupBy("pickup_date", "is_bad_weather_day", "is_snowy_day").agg(
            *named(trips="sum(trips)")
        ),
        weekday=day_of_week("pickup_date"),
        is_holiday=is_holiday("pickup_date"),
        kind=_DAY_TYPE,
    )
    city_model = fit_demand_factors(
        daily_df.filter(is_training),
        ["weekday", "is_holiday", "is_bad_weather_day", "is_snowy_day"],
    )
    city_forecast_df = daily_df.filter(f"NOT {is_training}").select(
        "pickup_date", "kind", *named(city_trips=city_model.expected_trips())
    )
    return (
        _estimate_zone_shares(zone_daily_df.filter(is_training))
        .join(city_forecast_df, "kind")
        .join(
            zone_daily_df.select(ZONE, "pickup_date", "trips"),
            [ZONE, "pickup_date"],
            "left",
        )
        .select(
            ZONE,
            "pickup_date",
            *named(trips="coalesce(trips, 0)", predicted_trips="share * city_trips"),
        )
    )


def _estimate_zone_shares(zone_daily_df: DataFrame) -> DataFrame:
    """Estimate each non-null zone's share of citywide trips for every day type."""
    day_type_totals = ", ".join(
        total("trips", f"kind = {day_type}") for day_type in _DAY_TYPES
    )
    zone_totals_df = (
        extend(zone_daily_df, kind=_DAY_TYPE)
        .groupBy(ZONE)
        .agg(*named(zone_trips="sum(trips)", by_kind=f"array({day_type_totals})"))
        .selectExpr(ZONE, "zone_trips", "posexplode(by_kind) AS (kind, trips)")
    )
    shares_df = extend(
        zone_totals_df,
        overall_share="zone_trips / sum(zone_trips) OVER (PARTITION BY kind)",
        kind_trips="sum(trips) OVER (PARTITION BY kind)",
    )
    lift = f"(trips + {ZONE_PRIOR_TRIPS}) / (overall_share * kind_trips + {ZONE_PRIOR_TRIPS})"
    return shares_df.dropna(subset=ZONE).select(
        ZONE, "kind", *named(share=f"overall_share * {lift}")
    )


def _fit_poisson_regression(
    design: np.ndarray, exposure: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood log rates by Newton's method. All counts must be positive."""

    def solve_least_squares(target: np.ndarray, weights: np.ndarray) -> np.ndarray:
        # Scale columns so that a month with one trip is as well conditioned as one with billions.
        scale = 1 / np.sqrt(design.T @ weights)
        weighted = (design * scale).T * weights
        return (
            scale
            * np.linalg.lstsq(weighted @ design * scale, weighted @ target, 1e-13)[0]
        )

    coefficients = solve_least_squares(np.log(counts / exposure), counts)
    for _ in range(_MAX_NEWTON_STEPS):
        fitted = exposure * np.exp(design @ coefficients)
        step = solve_least_squares(counts / fitted - 1, fitted)
        coefficients += step / max(np.abs(design @ step).max(), 1)
        if np.allclose(design.T @ fitted, design.T @ counts, rtol=1e-11, atol=0):
            return coefficients
    raise ArithmeticError("The demand factors did not converge")
