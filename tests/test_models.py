"""Test models against their defining equations, ordinary least squares and holdout data."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from fareweather.frames import create_local_dataframe, named
from fareweather.models import DEFAULT_CUTOFF
from fareweather.models.anomalies import trip_anomaly_scores
from fareweather.models.causal_effect import weather_causal_effect
from fareweather.models.demand_factors import (
    demand_factor_fit,
    fit_demand_factors,
    zone_demand_forecast,
)
from fareweather.models.segments import trip_segments
from fareweather.models.tariff import RATES, robust_fare_tariff
from fareweather.models.trip_outcomes import generous_tip_model, trip_duration_model
from fareweather.operators.weather_effects import study_days
from fareweather.plans.inputs import Inputs
from fareweather.schemas import DROPOFF, PICKUP, ZONE
from tests import builders
from tests.builders import random_trips, trip, weather_day
from tests.compare import assert_same_rows, collect_rows

AUTUMN_DATES = [date(2023, 9, 1) + timedelta(offset) for offset in range(60)]
AUTUMN_WEATHER = [
    weather_day(day, precipitation=9.0 * (day.day % 4 == 0)) for day in AUTUMN_DATES
]
HOLDOUT_FILTER = f"pickup_date >= '{DEFAULT_CUTOFF}'"


def parametrize_data_dir(*names):
    return pytest.mark.parametrize("data_dir", names, indirect=True)


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_balanced_factors(clean_df, weather):
    days = to_pandas(study_days(clean_df, weather))
    fit = to_pandas(demand_factor_fit(clean_df, weather)).merge(
        days, on=["pickup_date", "trips"]
    )
    assert len(fit) == len(days)
    dates = pd.to_datetime(fit.pickup_date).dt
    group_keys = [dates.weekday, dates.strftime("%Y-%m"), fit.is_bad_weather_day]
    for key in group_keys:
        totals = fit.groupby(key)[["trips", "fitted_trips"]].sum()
        np.testing.assert_allclose(totals.fitted_trips, totals.trips, rtol=1e-9)
    calendar_dummies = np.hstack(
        [pd.get_dummies(key, dtype=float) for key in group_keys[:2]]
    )
    log_baseline = np.log(fit.fitted_trips / fit.weather_factor)
    projection = (
        calendar_dummies
        @ np.linalg.lstsq(calendar_dummies, log_baseline, rcond=None)[0]
    )
    np.testing.assert_allclose(projection, log_baseline, atol=1e-9)
    assert set(fit.weather_factor[~fit.is_bad_weather_day]) <= {1}
    assert fit.weather_factor[fit.is_bad_weather_day].nunique() <= 1
    np.testing.assert_allclose(fit.fair_weather_trips * fit.weather_factor, fit.trips)


@parametrize_data_dir("odd", "medium")
def test_demand_factors_match_marginal_totals(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    assert_balanced_factors(inputs.clean, inputs.weather)


@pytest.mark.parametrize("bad_months", [(), (9,), (9, 10)])
def test_demand_factors_handle_weather_collinear_with_month(spark, bad_months):
    days = [
        weather_day(day, precipitation=9.0 * (day.month in bad_months))
        for day in AUTUMN_DATES
    ]
    assert_balanced_factors(
        builders.clean(spark, random_trips(200)), builders.weather(spark, days)
    )


def test_demand_factors_handle_extremely_skewed_trip_counts(spark):
    rng = random.Random(8)
    busy_days = [
        (n // 30 + 1, n % 7, n % 5 == 0, rng.randrange(10**10, 10**11))
        for n in range(360)
    ]
    schema = {"month": "int", "weekday": "int", "is_bad": "boolean", "trips": "bigint"}
    daily_df = create_local_dataframe(spark, [(0, 0, False, 1), *busy_days], schema)
    fitted_expr = fit_demand_factors(
        daily_df, ["month", "weekday", "is_bad"]
    ).expected_trips()
    for column in ("month", "weekday", "is_bad"):
        ratios_df = daily_df.groupBy(column).agg(
            *named(ratio=f"sum({fitted_expr}) / sum(trips)")
        )
        np.testing.assert_allclose(to_pandas(ratios_df).ratio, 1, rtol=1e-10)


@pytest.mark.parametrize(
    ("data_dir", "limit"),
    [("small", 1.05), ("medium", 1.0), ("large", 0.95)],
    indirect=["data_dir"],
)
def test_forecast_error_relative_to_zone_mean_baseline(spark, data_dir, limit):
    inputs = Inputs(spark, data_dir)
    zone_days = to_pandas(study_days(inputs.clean, inputs.weather, by=[ZONE]))
    train = zone_days[zone_days.pickup_date < DEFAULT_CUTOFF]
    holdout = zone_days[zone_days.pickup_date >= DEFAULT_CUTOFF]
    zone_means = train.groupby(ZONE).trips.sum() / train.pickup_date.nunique()

    forecast = to_pandas(zone_demand_forecast(inputs.clean, inputs.weather))
    assert len(forecast) == len(zone_means) * holdout.pickup_date.nunique()
    assert (
        forecast.trips.sum()
        == holdout[holdout[ZONE].isin(zone_means.index)].trips.sum()
    )
    assert (forecast.predicted_trips >= 0).all()
    error = np.linalg.norm(forecast.predicted_trips - forecast.trips)
    assert error <= limit * np.linalg.norm(
        forecast[ZONE].map(zone_means) - forecast.trips
    )


@parametrize_data_dir("small", "medium")
def test_duration_model_halves_median_baseline_mae(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    median = (
        inputs.clean.where(f"NOT {HOLDOUT_FILTER}")
        .selectExpr("median(duration_seconds)")
        .first()[0]
    )
    predictions = to_pandas(trip_duration_model(inputs.clean, inputs.weather))
    mae = (predictions.predicted_minutes - predictions.duration_minutes).abs().mean()
    assert mae <= 0.5 * (median / 60 - predictions.duration_minutes).abs().mean()


@parametrize_data_dir("small", "medium")
def test_tip_model_meets_minimum_roc_auc(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    predictions = to_pandas(generous_tip_model(inputs.clean, inputs.weather))
    n_pos = predictions.is_generous.sum()
    n_neg = (~predictions.is_generous).sum()
    auc = (
        predictions.probability.rank()[predictions.is_generous].mean() - (n_pos + 1) / 2
    ) / n_neg
    assert auc >= 0.65


def test_trip_models_score_each_holdout_trip_once(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    holdout_df = inputs.clean.where(HOLDOUT_FILTER)
    minutes = to_pandas(
        trip_duration_model(inputs.clean, inputs.weather)
    ).predicted_minutes
    assert minutes.between(0.01, 10_000).sum() == len(minutes) == holdout_df.count()
    probabilities = to_pandas(
        generous_tip_model(inputs.clean, inputs.weather)
    ).probability
    eligible_df = holdout_df.where("payment_type = 1 AND tip_amount IS NOT NULL")
    assert (
        probabilities.between(0, 1).sum() == len(probabilities) == eligible_df.count()
    )


@pytest.mark.parametrize("known", [0, 1, 3])
def test_trip_models_handle_empty_or_tiny_training_sets(spark, known):
    train = [
        trip("2023-09-01", fare_amount=10.0 - 3 * n, pulocationid=n)
        for n in range(known)
    ]
    clean_df = builders.clean(
        spark, [*train, trip("2023-10-01 05:00:00", pulocationid=77)]
    )
    weather_df = builders.weather(spark, [])
    assert 0 < trip_duration_model(clean_df, weather_df).first().predicted_minutes < 240
    assert 0 <= generous_tip_model(clean_df, weather_df).first().probability <= 1


def test_trip_models_distinguish_zones_at_high_cardinality(spark):
    def make_trip(day, zone, minutes=15, tip=1.0):
        return trip(
            day, 60 * minutes, pulocationid=zone, dolocationid=zone, tip_amount=tip
        )

    train = [
        make_trip("2023-09-01", zone, tip=float(zone % 4)) for zone in range(2000, 5000)
    ]
    train += [
        make_trip("2023-09-01", 5, 5, tip=3.0),
        make_trip("2023-09-01", 1029, 50),
    ] * 300
    clean_df = builders.clean(
        spark, [*train, make_trip("2023-10-06", 5), make_trip("2023-10-06", 1029)]
    )
    weather_df = builders.weather(spark, [])
    minutes = dict(
        collect_rows(
            trip_duration_model(clean_df, weather_df).select(ZONE, "predicted_minutes")
        )
    )
    assert minutes == pytest.approx({5: 5, 1029: 50}, rel=0.1)
    probabilities = dict(
        collect_rows(
            generous_tip_model(clean_df, weather_df).select(ZONE, "probability")
        )
    )
    assert probabilities[5] > 0.9 and probabilities[1029] < 0.1


@pytest.mark.parametrize(
    "limit", ["trip_outcomes._MAX_SOLVER_STEPS", "segments._MAX_LLOYD_STEPS"]
)
def test_fit_raises_on_non_convergence(spark, monkeypatch, limit):
    monkeypatch.setattr(f"fareweather.models.{limit}", 1)
    clean_df = builders.clean(spark, random_trips(300))
    weather_df = builders.weather(spark, [])
    with pytest.raises(RuntimeError, match="did not converge"):
        (
            trip_segments(clean_df)
            if "segments" in limit
            else generous_tip_model(clean_df, weather_df)
        )


def test_predictions_have_no_target_leakage(spark):
    trips = random_trips(600)
    weather_df = builders.weather(spark, AUTUMN_WEATHER)
    train = [row for row in trips if row[PICKUP].month == 9]
    holdout = [row for row in trips if row[PICKUP].month == 10]
    perturbed = [
        {**t, DROPOFF: t[PICKUP] + timedelta(hours=2), "tip_amount": 0.0}
        for t in holdout
    ]
    original_df = builders.clean(spark, trips)
    perturbed_df = builders.clean(spark, train + perturbed)
    for model, label_col in (
        (trip_duration_model, "duration_minutes"),
        (generous_tip_model, "is_generous"),
    ):
        assert_same_rows(
            model(perturbed_df, weather_df).drop(label_col),
            model(original_df, weather_df).drop(label_col),
        )
    assert_same_rows(
        zone_demand_forecast(builders.clean(spark, trips + holdout), weather_df).drop(
            "trips"
        ),
        zone_demand_forecast(original_df, weather_df).drop("trips"),
    )


def assert_minimises_huber_loss(clean_df):
    """Assert a zero gradient at the fitted rates, which implies a minimum as the loss is convex."""
    trips_by_month = to_pandas(clean_df.where("ratecodeid = 1")).groupby("file_month")
    tariffs = collect_rows(robust_fare_tariff(clean_df))
    assert [row[:2] for row in tariffs] == list(trips_by_month.size().items())
    for month, n_trips, *rates in tariffs:
        rows = trips_by_month.get_group(month)
        design = np.column_stack(
            [np.ones(n_trips), rows.trip_distance, rows.duration_seconds / 60]
        )
        gradient = design.T @ np.clip(rows.fare_amount - design @ rates, -1, 1)
        np.testing.assert_allclose(gradient / n_trips, 0, atol=1e-8, err_msg=month)


@parametrize_data_dir("odd", "small", "medium")
def test_tariffs_minimise_huber_loss(spark, data_dir):
    assert_minimises_huber_loss(Inputs(spark, data_dir).clean)


@pytest.mark.parametrize("size", [40, 5000])
def test_tariff_fit_handles_tiny_collinear_and_noisy_months(spark, size):
    rng = random.Random(2)
    noisy = [{**row, "fare_amount": rng.uniform(3, 400)} for row in random_trips(size)]
    collinear = [
        trip("2023-02-01", 300 * n, trip_distance=n, fare_amount=n * n)
        for n in (2, 3, 9)
    ]
    assert_minimises_huber_loss(builders.clean(spark, [trip(), *collinear, *noisy]))


def test_tariff_fit_is_robust_to_fare_outliers(spark):
    trips = random_trips(1000, days=20)
    trips[:30] = [{**row, "fare_amount": 450.0} for row in trips[:30]]
    tariff = robust_fare_tariff(builders.clean(spark, trips)).select(*RATES).first()
    assert tuple(tariff) == pytest.approx((3, 2.5, 0.4), abs=0.1)


def assert_nearest_centroid_assignment(clean_df, centres):
    """Check cluster order and sizes, and return the fraction of unexplained variance."""
    feature_exprs = ("trip_distance", "duration_seconds / 60", "fare_amount")
    points = np.log(collect_rows(clean_df.selectExpr(*feature_exprs)))
    segments = collect_rows(trip_segments(clean_df))
    assert [row[0] for row in segments] == list(range(1, centres + 1))
    assert [row[2:] for row in segments] == sorted({row[2:] for row in segments})
    sq_distances = ((points[:, None] - np.log([row[2:] for row in segments])) ** 2).sum(
        axis=2
    )
    cluster_sizes = np.bincount(sq_distances.argmin(axis=1)).tolist()
    assert [row[1] for row in segments] == cluster_sizes and min(cluster_sizes) >= 1
    return sq_distances.min(axis=1).mean() / points.var(axis=0).sum()


@parametrize_data_dir("odd", "small", "medium")
def test_segments_explain_most_of_the_variance(spark, data_dir):
    assert (
        assert_nearest_centroid_assignment(Inputs(spark, data_dir).clean, centres=6)
        <= 0.15
    )


@pytest.mark.parametrize(
    ("fares", "centres"),
    [([10.0, 10.0, 50.0], 2), ([10 + n / 1000 for n in range(9)], 6)],
)
def test_segments_handle_few_or_near_duplicate_trips(spark, fares, centres):
    assert_nearest_centroid_assignment(
        builders.clean(spark, [trip(fare_amount=f) for f in fares]), centres
    )


def test_injected_anomalies_score_highest_with_correct_reasons(spark):
    defaults = {"trip_distance": 2.0, "fare_amount": 12.0, "vendorid": 99}
    anomalies = {
        "dear for its distance and duration": trip(**defaults | {"fare_amount": 90.0}),
        "slow for its distance and hour": trip(seconds=12_000, **defaults),
        "fast for its distance and hour": trip(seconds=61, **defaults),
        "high tip for its payment method": trip(tip_amount=200.0, **defaults),
    }
    scores_df = trip_anomaly_scores(
        builders.clean(spark, [*random_trips(6000), *anomalies.values()])
    )
    top_df = scores_df.orderBy("score", ascending=False).limit(len(anomalies))
    assert_same_rows(
        top_df.select("vendorid", "main_reason"), [(99, reason) for reason in anomalies]
    )


def test_overcharges_are_detected_regardless_of_rate_code(spark, medium_dir):
    defaults = {
        "trip_distance": 1.0,
        "vendorid": 99,
        "tip_amount": 0.0,
        "payment_type": 2,
    }
    injected_trips = [
        trip(seconds=400, fare_amount=fare, ratecodeid=code, **defaults)
        for fare, code in ((7.9, 1), (70.0, 2), (480.0, 6))
    ]
    clean_df = Inputs(spark, medium_dir).clean.unionByName(
        builders.clean(spark, injected_trips)
    )
    scores = to_pandas(trip_anomaly_scores(clean_df))
    ranks = scores.assign(rank=scores.score.rank(pct=True)).query("vendorid == 99")
    normal_rank, *overcharge_ranks = ranks.sort_values("fare_amount")["rank"]
    assert normal_rank < 0.95 and min(overcharge_ranks) > 0.99


@parametrize_data_dir("odd", "medium")
def test_each_clean_trip_has_one_finite_score_and_median_is_low(spark, data_dir):
    clean_df = Inputs(spark, data_dir).clean
    scores = to_pandas(trip_anomaly_scores(clean_df)).score
    assert np.isfinite(scores).sum() == len(scores) == clean_df.count()
    assert scores.median() < 2.5


def test_extreme_tips_of_either_sign_get_high_finite_scores(spark):
    outliers = [trip(tip_amount=tip, vendorid=99) for tip in (-1e12, 1e300)]
    scores_df = trip_anomaly_scores(
        builders.clean(spark, [*random_trips(200), *outliers])
    )
    assert (
        to_pandas(scores_df.where("vendorid = 99")).score.between(100, 1e6).tolist()
        == [True] * 2
    )


def test_causal_effects_match_ols_per_zone_and_hour(spark):
    rng, trips, days = random.Random(4), [], []
    for day in AUTUMN_DATES:
        # Bad weather is most likely on busy Fridays, so a difference in means overstates its effect.
        is_friday = day.weekday() == 4
        is_bad_weather = rng.random() < (0.8 if is_friday else 0.15)
        max_temp = None if day.day == 7 else rng.uniform(5, 30)
        days.append(
            weather_day(day, precipitation=9.0 * is_bad_weather, temp_max_c=max_temp)
        )
        pickup_at = datetime.fromisoformat(f"{day} 08:00")
        trips += [trip(pickup_at)] * (
            3 + 20 * is_friday + 5 * is_bad_weather + rng.randrange(2)
        )
        trips += [trip(pickup_at, pulocationid=None)] * rng.randrange(2)
    effects_df = weather_causal_effect(
        builders.clean(spark, trips), builders.weather(spark, days * 2)
    )
    effects_by_zone = {row[ZONE]: row for row in effects_df.collect()}

    def build_regressors(day):
        weather_date = day["weather_date"]
        max_temp = day["temp_max_c"]
        mean_temp = 0 if max_temp is None else (max_temp + day["temp_min_c"]) / 2
        calendar = [
            weather_date.month,
            (weather_date - AUTUMN_DATES[0]).days,
            weather_date == date(2023, 9, 4),
        ]
        weekdays = [weather_date.weekday() == weekday for weekday in range(7)]
        return [
            day["precipitation"] > 5,
            *weekdays,
            *calendar,
            max_temp is None,
            mean_temp,
            mean_temp**2,
        ]

    design = np.array([build_regressors(day) for day in days], dtype=float)
    for zone, effect in effects_by_zone.items():
        counts = [
            sum(t[ZONE] == zone and t[PICKUP].date() == d for t in trips)
            for d in AUTUMN_DATES
        ]
        coefficients, (rss,), rank, _ = np.linalg.lstsq(design, counts, rcond=None)
        variance = rss / (len(days) - rank) * np.linalg.inv(design.T @ design)[0, 0]
        assert effect.trips_effect == pytest.approx(coefficients[0])
        assert effect.trips_std_error == pytest.approx(variance**0.5)
        assert effect.revenue_caused == pytest.approx(
            12 * coefficients[0] * design[:, 0].sum()
        )
    assert set(effects_by_zone) == {1, None}
    assert effects_by_zone[1].trips_effect == pytest.approx(5, abs=0.5)


def test_pooling_reduces_estimation_error_for_noisy_zones(spark):
    rng = np.random.default_rng(6)
    rates = {zone: 0.5 + zone / 10 for zone in range(40)}
    trips = [
        trip(f"{day['weather_date']} 08:00", pulocationid=zone)
        for day in AUTUMN_WEATHER
        for zone, rate in rates.items()
        for _ in range(rng.poisson(rate * (1.3 if day["precipitation"] else 1)))
    ]
    weather_df = builders.weather(spark, AUTUMN_WEATHER)
    estimates = to_pandas(
        weather_causal_effect(builders.clean(spark, trips), weather_df)
    )
    true_effects = 0.3 * estimates[ZONE].map(rates)
    unpooled_error = np.linalg.norm(estimates.trips_effect - true_effects)
    assert (
        np.linalg.norm(estimates.trips_pooled_effect - true_effects)
        < 0.7 * unpooled_error
    )


def test_causal_effect_is_null_without_bad_weather_days(spark):
    weather_df = builders.weather(spark, map(weather_day, AUTUMN_DATES))
    effects_df = weather_causal_effect(
        builders.clean(spark, random_trips(50)), weather_df
    )
    assert set(
        collect_rows(effects_df.select("trips_effect", "revenue_std_error"))
    ) == {(None, None)}
