"""Queries that fit a model to the trips and return its parameters or predictions."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.models import (
    anomalies,
    causal_effect,
    demand_factors,
    segments,
    tariff,
    trip_outcomes,
)
from fareweather.plans.inputs import Inputs


def demand_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weather, weekday and month effects and estimate each day's fair-weather demand."""
    inputs = Inputs(spark, data_dir)
    return demand_factors.demand_factor_fit(inputs.clean, inputs.weather)


def weather_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of bad weather on trips and revenue by zone and hour."""
    inputs = Inputs(spark, data_dir)
    return causal_effect.weather_causal_effect(inputs.clean, inputs.weather)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily demand per pickup zone on calendar and weather features, and forecast later days."""
    inputs = Inputs(spark, data_dir)
    return demand_factors.zone_demand_forecast(inputs.clean, inputs.weather)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on distance, route, start time and weather, and score later trips."""
    inputs = Inputs(spark, data_dir)
    return trip_outcomes.trip_duration_model(inputs.clean, inputs.weather)


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for card trips with a tip of at least 20 percent, and score later trips."""
    inputs = Inputs(spark, data_dir)
    return trip_outcomes.generous_tip_model(inputs.clean, inputs.weather)


def robust_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each monthly file."""
    return tariff.robust_fare_tariff(Inputs(spark, data_dir).clean)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into six segments, such as short trips and airport trips."""
    return segments.trip_segments(Inputs(spark, data_dir).clean)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each clean trip to detect faulty meters and overcharging."""
    return anomalies.trip_anomaly_scores(Inputs(spark, data_dir).clean)
