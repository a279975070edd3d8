"""Data quality queries for the mart and its inputs."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.jobs import loading, weather
from fareweather.operators import audits, outliers, quality
from fareweather.operators.weather_responses import current_readings
from fareweather.plans.inputs import Inputs
from fareweather.schemas import DROPOFF, PICKUP
from fareweather.sources.warehouse import Warehouse


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would write to each raw table, without loading."""
    inputs = Inputs(spark, data_dir)
    return quality.load_row_counts(
        {"raw.trips": inputs.raw, "raw.weather": inputs.weather}
    )


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of the raw trips, without loading them."""
    return quality.profile_trips(Inputs(spark, data_dir).raw)


def profile_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest readings per site: day count, date range, mean high and rainfall."""
    readings = current_readings(Inputs(spark, data_dir).responses)
    return quality.profile_weather(readings, by=["site"])


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric raw column of each monthly file, before filtering."""
    return quality.trip_column_profile(Inputs(spark, data_dir).landed)


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare, distance and duration distribution drift between consecutive monthly files."""
    return quality.monthly_distribution_drift(Inputs(spark, data_dir).clean)


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips rejected during loading or cleaning, with the first rule each one fails."""
    quarantined = loading.quarantine_trips(
        Warehouse.scratch(spark), Inputs(spark, data_dir).landed
    )
    rule_columns = (
        PICKUP,
        DROPOFF,
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    return quarantined.select("file_month", *rule_columns, "stage", "reason")


def quarantine_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid weather responses and return the requests to retry."""
    responses = Inputs(spark, data_dir).responses
    quarantined = weather.quarantine_weather_responses(
        Warehouse.scratch(spark), responses
    )
    return quarantined.select("request_id", "site", "start_date", "end_date", "reason")


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly file's row counts and revenue from landing to the mart."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_layers(inputs.landed, inputs.weather)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in the landed files, since loading does not deduplicate them."""
    return audits.duplicate_trips(Inputs(spark, data_dir).landed)


def late_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pickup months each monthly file actually contains."""
    return audits.late_trip_audit(Inputs(spark, data_dir).landed)


def weather_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates without weather, weather without trips, and duplicates that cause join fan-out."""
    inputs = Inputs(spark, data_dir)
    return audits.weather_coverage_audit(inputs.clean, inputs.weather)


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that totals equal the sum of their fare components, by month and vendor."""
    return audits.fare_component_audit(Inputs(spark, data_dir).landed)


def refunded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original trips and report how much revenue is overstated."""
    return audits.refunded_revenue(Inputs(spark, data_dir).landed)


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue, excluding duplicates and refunded trips."""
    return audits.net_daily_revenue(Inputs(spark, data_dir).landed)


def zone_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fares outside each pickup zone's IQR fences."""
    return outliers.zone_fare_outliers(Inputs(spark, data_dir).clean)


def speed_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's speed bounds by iteratively removing outliers until none remain."""
    return outliers.speed_outlier_bounds(Inputs(spark, data_dir).clean)
