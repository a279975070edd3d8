"""Queries that extend the dashboard's weather impact analysis."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.operators import weather_effects, weather_responses
from fareweather.plans.inputs import Inputs


def weather_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the demand lift to assess its significance."""
    return weather_effects.weather_lift_interval(Inputs(spark, data_dir).mart)


def weather_lift_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad-weather demand lift for each pickup zone."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.weather_lift_by_zone(inputs.clean, inputs.weather)


def weather_lift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad-weather demand lift by hour for weekdays and weekends."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.weather_lift_by_hour(inputs.clean, inputs.weather)


def weather_lift_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bad-weather day with nearby fair-weather days, matched on day of week."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.weather_lift_matched(inputs.clean, inputs.weather)


def rain_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the demand lift to the bad-weather precipitation threshold."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.rain_threshold_sweep(inputs.clean, inputs.weather)


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily trips, revenue, tips and speed with precipitation, temperature and wind."""
    return weather_effects.weather_demand_correlation(Inputs(spark, data_dir).mart)


def weather_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand, totals and speed by weather condition, with and without a rain label."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.weather_label_profile(inputs.clean, inputs.weather)


def route_weather_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much longer the same route takes in bad weather."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.route_weather_slowdown(inputs.clean, inputs.weather)


def bad_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive bad-weather days and compare their demand with the surrounding days."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.bad_weather_spells(inputs.clean, inputs.weather)


def site_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date coverage, mean high, precipitation and bad-weather days per site and month."""
    return weather_responses.site_monthly_weather(Inputs(spark, data_dir).responses)


def weather_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's date ranges that were requested but still lack complete readings."""
    return weather_responses.weather_fetch_gaps(Inputs(spark, data_dir).responses)
