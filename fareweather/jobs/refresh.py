"""End-to-end pipeline from monthly trip files and weather responses to the exported mart."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from fareweather.frames import materialize
from fareweather.jobs.landing import LandedMonth, land_trip_files, month_path
from fareweather.jobs.loading import replace_raw_tables
from fareweather.jobs.marts import build_daily_mart
from fareweather.jobs.publishing import Export, export_mart
from fareweather.jobs.weather import IngestReport, ingest_weather, read_ingested_weather
from fareweather.operators.quality import (
    build_not_null_aggregates,
    profile_trips,
    profile_weather,
    unpivot_profiles,
)
from fareweather.operators.weather_responses import CITY
from fareweather.session import run_concurrently
from fareweather.sources import tables
from fareweather.sources.trip_files import read_trip_files
from fareweather.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class RefreshReport(NamedTuple):
    """Results from each stage of a full refresh."""

    months: list[LandedMonth]
    weather: IngestReport
    quality: list[Row]
    fare_test: Row
    export: Export


def full_refresh(
    warehouse: Warehouse,
    source: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    landing_folder: str,
    export_folder: str,
    site: str = CITY,
) -> RefreshReport:
    """Land trips, ingest weather, load and check the raw tables, and build and export the mart.

    The refresh is idempotent: every stage either skips completed work or overwrites its entire
    output, so a rerun after an interruption at any point produces the same rows.
    """
    spark = warehouse.spark
    months, weather_report = run_concurrently(
        spark,
        [
            lambda: land_trip_files(source, catalog, landing_folder),
            lambda: ingest_weather(warehouse, responses.filter(col("site") == site)),
        ],
    )

    landed_df = read_trip_files(
        spark, [month_path(landing_folder, m.month_key) for m in months]
    )
    replace_raw_tables(warehouse, landed_df, read_ingested_weather(warehouse, site))
    (quality_report, fare_test), _ = run_concurrently(
        spark,
        [lambda: _check_raw_tables(warehouse), lambda: build_daily_mart(warehouse)],
    )
    for row in quality_report:
        logger.info(
            "%s %s: %s", row.dataset, row.metric, row.time_value or row.number_value
        )
    logger.log(
        logging.INFO if fare_test.passed else logging.ERROR,
        "Source test: %s",
        fare_test,
    )

    return RefreshReport(
        months,
        weather_report,
        quality_report,
        fare_test,
        export_mart(warehouse, export_folder),
    )


def _check_raw_tables(warehouse: Warehouse) -> tuple[list[Row], Row]:
    """Return the quality report and the fare not-null test result, scanning the trips once."""
    not_null_aggs = build_not_null_aggregates("fare_amount")
    trip_stats_df = materialize(
        profile_trips(warehouse.read(tables.RAW_TRIPS), **not_null_aggs)
    )
    weather_stats_df = profile_weather(warehouse.read(tables.RAW_WEATHER))
    report_df = unpivot_profiles(
        {"trips": trip_stats_df.drop(*not_null_aggs), "weather": weather_stats_df}
    )
    return report_df.collect(), trip_stats_df.select(*not_null_aggs).first()
