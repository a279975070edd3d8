"""Trip-level models that predict duration and the probability of a generous tip.

Both are L2-regularized (ridge) Spark ML models. Trips with identical features are pre-aggregated
into one weighted row, so training scans the trips once and the remaining cost levels off as the
trip count grows. The fitted coefficients are joined by category value, so scoring does not need
feature vectors.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from fareweather.frames import (
    broadcast_if_small,
    extend,
    create_local_dataframe,
    materialize,
    named,
    temporary_table,
)
from fareweather.functions.clock import is_weekend
from fareweather.functions.literals import double
from fareweather.functions.trips import DAYPARTS, PAID_BY_CARD, minutes
from fareweather.models import DEFAULT_CUTOFF
from fareweather.operators.staging import STAGED_TIP_PCT, aggregate_weather_by_date
from fareweather.schemas import PICKUP, ROUTE, ZONE

GENEROUS_TIP_PCT = 20

# The ridge penalty is roughly equivalent to this many trips. It shrinks low-volume zones towards
# the citywide average and has little effect on high-volume zones.
PRIOR_TRIPS = 8

# Reaching this iteration limit is treated as a convergence failure.
_MAX_SOLVER_STEPS = 5000


@dataclass(frozen=True)
class _TripModel:
    """SQL expressions for a model's target and features.

    Numeric features (``numbers``) are binned so that trips can be pre-aggregated. Each level of
    the ``categories``, including null, gets its own coefficient. A binary target is fitted by
    logistic regression.
    """

    target: str
    is_binary: bool
    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    untrained_score: float

    def score_later(
        self, clean: DataFrame, weather: DataFrame, cutoff: date
    ) -> DataFrame:
        """Train on trips before ``cutoff`` and return the rest with their linear ``score``."""
        daily_df = materialize(aggregate_weather_by_date(weather))
        joined_df = clean.join(
            broadcast_if_small(daily_df, daily_df.count()), "pickup_date", "left"
        )
        category_exprs = {
            name: f"coalesce(string({sql}), 'null')"
            for name, sql in self.categories.items()
        }
        features_df = extend(joined_df, **self.numbers, **category_exprs)
        is_training = f"pickup_date < DATE '{cutoff}'"
        outcome_keys = named(outcome=self.target) if self.is_binary else []
        aggregated_df = (
            features_df.filter(is_training)
            .groupBy(*self.numbers, *self.categories, *outcome_keys)
            .agg(*named(label=f"avg({self.target})", trips="count(*)"))
        )
        with temporary_table(aggregated_df) as train_df:
            return self._scored(features_df.filter(f"NOT {is_training}"), train_df)

    def _scored(self, test_df: DataFrame, train_df: DataFrame) -> DataFrame:
        """Fit on ``train_df`` and score ``test_df``. Unseen category levels contribute 0."""
        trip_count, min_label, max_label = train_df.selectExpr(
            "sum(trips)", "min(label)", "max(label)"
        ).first()
        if not trip_count:
            return extend(test_df, score=double(self.untrained_score))
        if self.is_binary and min_label == max_label:
            odds = (min_label * trip_count + 0.5) / ((1 - min_label) * trip_count + 0.5)
            return extend(test_df, score=double(math.log(odds)))

        indexer, *_, model = (
            self._pipeline(PRIOR_TRIPS / trip_count).fit(train_df).stages
        )
        if model.summary.totalIterations >= _MAX_SOLVER_STEPS:
            raise RuntimeError(
                f"The trip model did not converge in {_MAX_SOLVER_STEPS} steps"
            )
        coefficients = iter(model.coefficients.toArray().tolist())
        terms = [
            f"{double(next(coefficients))} * {feature}" for feature in self.numbers
        ]
        for category, levels in zip(self.categories, indexer.labelsArray, strict=True):
            schema = {category: "string", f"{category}_effect": "double"}
            effects_df = create_local_dataframe(
                test_df.sparkSession, zip(levels, coefficients), schema
            )
            test_df = test_df.join(
                broadcast_if_small(effects_df, len(levels)), category, "left"
            )
            terms.append(f"coalesce({category}_effect, 0D)")
        return extend(test_df, score=" + ".join([double(model.intercept), *terms]))

    def _pipeline(self, penalty: float) -> Pipeline:
        category_cols = list(self.categories)
        index_cols = [f"{name}_index" for name in category_cols]
        one_hot_cols = [f"{name}_flags" for name in category_cols]
        linear_regression = partial(LinearRegression, solver="l-bfgs")
        estimator = (LogisticRegression if self.is_binary else linear_regression)(
            weightCol="trips",
            regParam=penalty,
            standardization=False,
            maxIter=_MAX_SOLVER_STEPS,
        )
        return Pipeline(
            stages=[
                # The encoder drops the last index, which "keep" reserves for unseen levels.
                StringIndexer(
                    inputCols=category_cols, outputCols=index_cols, handleInvalid="keep"
                ),
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
                VectorAssembler(
                    inputCols=[*self.numbers, *one_hot_cols], outputCol="features"
                ),
                estimator,
            ]
        )


def _log_bin(value: str) -> str:
    """Return SQL for the log-scale bin index of a positive value. Bins are about 28% apart."""
    return f"int(rint(ln({value}) * 4))"


_WEATHER_CATEGORY = (
    "CASE WHEN is_snowy_day THEN 2 WHEN is_bad_weather_day THEN 1 ELSE 0 END"
)
_DAYPART = " + ".join(
    f"int(pickup_hour >= {start_hour})" for start_hour, _ in DAYPARTS.values()
)

_DURATION = _TripModel(
    target=f"ln({minutes('duration_seconds')} / trip_distance)",
    is_binary=False,
    numbers={
        "log_miles": f"{_log_bin('trip_distance')} / 4",
        "log_miles_squared": f"pow({_log_bin('trip_distance')} / 4, 2)",
    },
    categories={
        "hour": "pickup_hour",
        "weekend_daypart": f"if({is_weekend('pickup_date')}, 1 + {_DAYPART}, 0)",
        "conditions": _WEATHER_CATEGORY,
        "origin": "pulocationid",
        "destination": "dolocationid",
    },
    untrained_score=math.log(6),
)

_IS_GENEROUS = f"{STAGED_TIP_PCT} >= {GENEROUS_TIP_PCT}"

_GENEROSITY = _TripModel(
    target=f"double({_IS_GENEROUS})",
    is_binary=True,
    numbers={"log_fare": f"{_log_bin('fare_amount')} / 4"},
    categories={
        "fare_band": _log_bin("fare_amount"),
        "daypart": _DAYPART,
        "weekend": f"int({is_weekend('pickup_date')})",
        "conditions": _WEATHER_CATEGORY,
        "origin": "pulocationid",
    },
    untrained_score=0,
)


def trip_duration_model(
    clean: DataFrame, weather: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict duration in minutes for trips on or after ``cutoff``, training on earlier trips.

    The model regresses log minutes per mile on distance, zones, hour and weather. With no
    training data, it falls back to six minutes per mile.
    """
    return _DURATION.score_later(clean, weather, cutoff).select(
        *named(pickup_at=PICKUP),
        *ROUTE,
        "trip_distance",
        *named(
            duration_minutes=minutes("duration_seconds"),
            predicted_minutes="trip_distance * exp(score)",
        ),
    )


def generous_tip_model(
    clean: DataFrame, weather: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a generous tip for card trips on or after ``cutoff``.

    Uses logistic regression. Cash trips are excluded because the meter does not record their
    tips. With no training data, every probability is 0.5.
    """
    card_trips_df = clean.filter(f"{PAID_BY_CARD} AND tip_amount IS NOT NULL")
    return _GENEROSITY.score_later(card_trips_df, weather, cutoff).select(
        *named(pickup_at=PICKUP),
        ZONE,
        "fare_amount",
        *named(is_generous=_IS_GENEROUS, probability="1 / (1 + exp(-score))"),
    )
