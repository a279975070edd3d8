"""Queries for trip demand and revenue by location and time."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.operators import demand, estimates, zone_flow
from fareweather.plans.inputs import Inputs


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by month, time of day and payment method, with all subtotals."""
    return demand.revenue_cube(Inputs(spark, data_dir).clean)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical demand, duration and traffic speed by weekday and hour."""
    return demand.weekday_hour_profile(Inputs(spark, data_dir).clean)


def rolling_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day trips and revenue per zone, with the week-over-week change."""
    return demand.rolling_zone_demand(Inputs(spark, data_dir).clean)


def zone_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's daily demand against its baseline to detect surges and outages."""
    inputs = Inputs(spark, data_dir)
    return demand.zone_demand_anomalies(inputs.clean, inputs.weather)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest routes for each month and time of day."""
    return demand.top_routes(Inputs(spark, data_dir).clean)


def tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tip percentages by payment method."""
    return demand.tip_distribution(Inputs(spark, data_dir).clean)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, which is the minimum fleet size for that day."""
    return demand.peak_concurrent_trips(Inputs(spark, data_dir).clean)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net inflow by zone and hour to show surpluses and shortages of empty cabs."""
    return zone_flow.zone_net_flow(Inputs(spark, data_dir).clean)


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips, airport trips and revenue by origin and destination district."""
    inputs = Inputs(spark, data_dir)
    return zone_flow.district_flows(inputs.clean, inputs.zones)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by weighted PageRank, assuming each trip starts at the cab's last dropoff."""
    return zone_flow.zone_flow_rank(Inputs(spark, data_dir).clean)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tails of fare, distance and duration by pickup hour."""
    return estimates.approx_trip_quantiles(Inputs(spark, data_dir).clean)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall."""
    return estimates.approx_distinct_routes(Inputs(spark, data_dir).clean)


def hourly_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small weighted sample of trips that preserves rare hours and payment methods."""
    return estimates.hourly_trip_sample(Inputs(spark, data_dir).clean)
