"""Input tables in a data directory and the layers derived from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareweather.jobs.loading import (
    attach_raw_trips,
    attach_raw_weather,
    replace_raw_tables,
)
from fareweather.jobs.marts import build_daily_mart
from fareweather.operators import cleaning, marts, staging
from fareweather.sources import trip_files, weather_files
from fareweather.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Lazy readers for ``<data_dir>/<table>.parquet``, each a file or a directory of part files."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{table}.parquet"

    @property
    def landed(self) -> DataFrame:
        """``taxi_trips``: rows from all monthly files landed so far."""
        return trip_files.read_trip_table(self.spark, self.path("taxi_trips"))

    @property
    def incoming(self) -> DataFrame:
        """``incoming_trips``: corrected and new monthly files, cast to the declared types."""
        return trip_files.read_trip_files(self.spark, [self.path("incoming_trips")])

    @property
    def catalog(self) -> DataFrame:
        """``month_catalog``: the months available for ingestion."""
        return trip_files.read_month_catalog(self.spark, self.path("month_catalog"))

    @property
    def zones(self) -> DataFrame:
        """``zones``: lookup table with each zone's district and airport flag."""
        return trip_files.read_zones(self.spark, self.path("zones"))

    @property
    def responses(self) -> DataFrame:
        """``weather_responses``: stored weather archive responses for multiple sites."""
        return weather_files.read_weather_responses(
            self.spark, self.path("weather_responses")
        )

    @property
    def weather(self) -> DataFrame:
        """``weather_days``: the city's landed daily readings, with their labels."""
        readings = weather_files.read_weather_days(
            self.spark, self.path("weather_days")
        )
        return staging.label_weather(readings)

    @property
    def raw(self) -> DataFrame:
        """The landed rows that pass the load rules."""
        return cleaning.raw_trips(self.landed)

    @property
    def clean(self) -> DataFrame:
        """The cleaned trips that feed the mart, before rounding."""
        return cleaning.clean_trips(self.landed)

    @property
    def staged(self) -> DataFrame:
        """The cleaned trips that feed the mart, as published by the staging layer."""
        return staging.stage_trips(self.raw)

    @property
    def mart(self) -> DataFrame:
        """The rows of the daily mart."""
        return marts.daily_metrics(self.staged, staging.stage_weather(self.weather))

    def warehouse_with_mart(self) -> Warehouse:
        """Build the daily mart in a new warehouse whose raw layer reads the inputs in place."""
        warehouse = Warehouse.scratch(self.spark)
        attach_raw_trips(warehouse, self.path("taxi_trips"))
        attach_raw_weather(warehouse, self.path("weather_days"))
        build_daily_mart(warehouse)
        return warehouse

    def loaded_warehouse(self) -> Warehouse:
        """Build the raw tables, staging views and daily mart in a new warehouse."""
        warehouse = Warehouse.scratch(self.spark)
        replace_raw_tables(warehouse, self.landed, self.weather)
        build_daily_mart(warehouse)
        return warehouse
