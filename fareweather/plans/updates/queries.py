"""Queries that load a table, apply updates to it, and return the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareweather.frames import collect_distinct_values, extend, named
from fareweather.functions.literals import text
from fareweather.jobs import loading, marts, publishing, weather
from fareweather.operators import audits
from fareweather.plans.inputs import Inputs
from fareweather.session import new_work_folder
from fareweather.sources import tables
from fareweather.sources.warehouse import Warehouse

DEFAULT_BACKFILL_BEFORE = date(2023, 7, 1)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily differences between reissued monthly files and the loaded versions."""
    inputs = Inputs(spark, data_dir)
    return audits.reissue_diff(inputs.landed, inputs.incoming)


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incoming files to the raw trip table and return a per-month report."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loading.overwrite_month_partitions(warehouse, inputs.landed)
    return loading.replace_months(warehouse, inputs.incoming)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incoming files to the stored mart, recomputing only the affected dates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    marts.start_incremental_mart(warehouse, inputs.landed, inputs.weather)
    marts.apply_trip_files(warehouse, inputs.incoming)
    return marts.read_mart(warehouse)


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reissued files, rebuild the mart, backfill weather, then reapply unchanged files."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.loaded_warehouse()
    is_reissued = col("file_month").isin(
        collect_distinct_values(inputs.incoming, "file_month")
    )
    marts.apply_trip_files(warehouse, inputs.incoming)
    marts.build_daily_mart(warehouse)
    marts.backfill_mart_weather(warehouse, inputs.responses)
    marts.apply_trip_files(warehouse, inputs.landed.filter(~is_reissued))
    return marts.read_mart(warehouse)


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the hourly profile from warehouse views in new sessions, before and after a reload."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.loaded_warehouse()

    def query_profile_in_new_session(phase: str) -> DataFrame:
        # Sessions share a catalog, so use new names to verify that reopening needs only the files.
        reopened_warehouse = Warehouse.scratch(spark.newSession(), warehouse.root)
        path = new_work_folder(spark, phase)
        publishing.serve_hourly_profile(reopened_warehouse).write.parquet(path)
        return spark.read.parquet(path).select(*named(phase=text(phase)), "*")

    before_reload_df = query_profile_in_new_session("reopened")
    loading.overwrite_month_partitions(warehouse, inputs.incoming)
    return before_reload_df.unionByName(query_profile_in_new_session("reloaded"))


def upsert_weather_days(
    spark: SparkSession, data_dir: str, backfill_before: date = DEFAULT_BACKFILL_BEFORE
) -> DataFrame:
    """Upsert the latest weather per site and day, applying recent fetches before the backfill."""
    responses_df = Inputs(spark, data_dir).responses
    warehouse = Warehouse.scratch(spark)
    is_backfill = f"fetched_at < TIMESTAMP_NTZ '{backfill_before} 00:00:00'"
    weather.upsert_weather_days(warehouse, responses_df.filter(f"NOT {is_backfill}"))
    return weather.upsert_weather_days(warehouse, responses_df.filter(is_backfill))


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each day's weather with its validity interval (SCD Type 2)."""
    responses_df = Inputs(spark, data_dir).responses
    return weather.write_weather_history(Warehouse.scratch(spark), responses_df)


def backfill_mart_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart's missing weather from the responses and flag the backfilled dates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loading.attach_raw_trips(warehouse, inputs.path("taxi_trips"))
    loading.load_raw_weather(warehouse, inputs.weather)
    marts.build_daily_mart(warehouse)
    filled_df = extend(
        marts.backfill_mart_weather(warehouse, inputs.responses), was_filled="true"
    )
    return (
        warehouse.read(tables.DAILY_MART)
        .join(filled_df, "pickup_date", "left")
        .select(
            "pickup_date",
            "total_trips",
            "total_revenue",
            "precipitation_mm",
            "temp_avg_c",
            "weather_label",
            "is_bad_weather_day",
            "bad_weather_revenue",
            *named(backfilled="was_filled IS NOT NULL"),
        )
    )
