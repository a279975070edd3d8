"""Queries that build one or all warehouse layers and return the written data."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.frames import named, union_all
from fareweather.functions.literals import text
from fareweather.jobs import dictionary, loading, marts, publishing, refresh, weather
from fareweather.operators import weather_responses
from fareweather.operators.cleaning import project_trip_columns
from fareweather.plans.inputs import Inputs
from fareweather.session import new_work_folder
from fareweather.sources import tables
from fareweather.sources.trip_files import read_trip_files
from fareweather.sources.warehouse import Warehouse


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing and incoming monthly files, reconciling their differing column types."""
    paths = [
        Inputs(spark, data_dir).path(table)
        for table in ("taxi_trips", "incoming_trips")
    ]
    return project_trip_columns(read_trip_files(spark, paths))


def flatten_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid weather responses into daily readings, with source response metadata."""
    return weather_responses.flatten_weather_json(Inputs(spark, data_dir).responses)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest labelled daily readings from the latest valid response per site and start month."""
    warehouse = Warehouse.scratch(spark)
    weather.ingest_weather(warehouse, Inputs(spark, data_dir).responses)
    return weather.read_ingested_weather(warehouse)


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with a positive passenger count, distance, fare and total into the raw table."""
    warehouse = Warehouse.scratch(spark)
    loading.load_raw_trips(warehouse, Inputs(spark, data_dir).landed)
    return warehouse.read(tables.RAW_TRIPS).drop("file_month")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips and weather into the raw tables and return their data quality report."""
    inputs = Inputs(spark, data_dir)
    return loading.load_warehouse(
        Warehouse.scratch(spark), inputs.landed, inputs.weather
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a not-null check on fares in the landed files and the raw trips."""
    warehouse = Warehouse.scratch(spark)
    loading.attach_raw_trips(warehouse, Inputs(spark, data_dir).path("taxi_trips"))
    layers = {"landed": tables.ATTACHED_TRIP_FILES, "raw": tables.RAW_TRIPS}
    return union_all(
        loading.check_not_null(spark, warehouse.name(table), "fare_amount").select(
            *named(layer=text(layer)), "*"
        )
        for layer, table in layers.items()
    )


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of cleaned trips, with duration, speed, tip and time of day."""
    warehouse = Warehouse.scratch(spark)
    loading.attach_raw_trips(warehouse, Inputs(spark, data_dir).path("taxi_trips"))
    return marts.publish_staged_trips(warehouse)


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of rounded daily weather, with its label and bad-weather flag."""
    warehouse = Warehouse.scratch(spark)
    loading.attach_raw_weather(warehouse, Inputs(spark, data_dir).path("weather_days"))
    return marts.publish_staged_weather(warehouse)


def store_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged trips partitioned by pickup date and summarize each partition."""
    trips = loading.store_trips_by_date(
        Warehouse.scratch(spark), Inputs(spark, data_dir).landed
    )
    return trips.groupBy("pickup_date").agg(
        *named(
            trips="count(*)",
            source_files="count(DISTINCT file_month)",
            first_pickup="min(pickup_at)",
            last_pickup="max(pickup_at)",
        )
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: volume, revenue, trip quality and card share, joined with weather."""
    return marts.read_mart(Inputs(spark, data_dir).warehouse_with_mart())


def zone_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart at pickup zone grain."""
    inputs = Inputs(spark, data_dir)
    return marts.build_zone_mart(Warehouse.scratch(spark), inputs.clean, inputs.weather)


def export_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored mart as a single Parquet file and read it back."""
    warehouse = Inputs(spark, data_dir).warehouse_with_mart()
    export = publishing.export_mart(warehouse, new_work_folder(spark, "export"))
    return publishing.read_export(spark, export.path)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the monthly files and weather responses to the exported mart."""
    inputs = Inputs(spark, data_dir)
    report = refresh.full_refresh(
        Warehouse.scratch(spark),
        inputs.landed,
        inputs.catalog,
        inputs.responses,
        landing_folder=new_work_folder(spark, "landing"),
        export_folder=new_work_folder(spark, "export"),
    )
    return publishing.read_export(spark, report.export.path)


def describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return the data dictionary for its raw, staging and mart layers."""
    return dictionary.describe_warehouse(Inputs(spark, data_dir).loaded_warehouse())
