"""Queries that replay the input tables through a streaming job and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareweather.jobs.landing import overwrite_landed_months
from fareweather.jobs.weather import read_ingested_weather
from fareweather.plans.inputs import Inputs
from fareweather.schemas import PICKUP
from fareweather.session import new_work_folder, run_concurrently
from fareweather.sources import tables
from fareweather.sources.streams import read_response_stream, read_trip_stream
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming import trips, weather
from fareweather.streaming.replay import (
    Backlog,
    assign_delivery_by_hash,
    assign_delivery_by_month,
    replay,
)
from fareweather.streaming.sinks import await_all


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new monthly file to the raw trip table exactly once."""
    backlog = _build_trip_backlog(Inputs(spark, data_dir))
    return _replay_trips(spark, backlog, trips.ingest_new_files).read(tables.RAW_TRIPS)


def stream_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update raw trips from one inbox of new and reissued files with differing column types."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inbox = new_work_folder(spark, "inbox")
    warehouse.storage.make_folder(inbox)
    for delivery_id, trips_df in enumerate((inputs.landed, inputs.incoming)):
        overwrite_landed_months(trips_df, f"{inbox}/delivery-{delivery_id}")
        await_all(
            trips.stream_reissued_months(warehouse, read_trip_stream(spark, inbox))
        )
    return warehouse.stored_rows(tables.RAW_TRIPS)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily mart as trip files arrive, restating days with late-arriving trips."""
    inputs = Inputs(spark, data_dir)
    job = partial(trips.stream_daily_metrics, weather=inputs.weather)
    return _replay_trips(spark, _build_trip_backlog(inputs), job).read(
        tables.DAILY_MART
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate trips, passengers and revenue by pickup zone and hour."""
    backlog = _build_trip_backlog(Inputs(spark, data_dir))
    warehouse = _replay_trips(spark, backlog, trips.stream_zone_demand)
    return warehouse.read(tables.ZONE_HOURS).drop("batch_id")


def stream_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each monthly file's data quality report as its rows arrive across micro-batches."""
    backlog = Backlog(Inputs(spark, data_dir).landed, assign_delivery_by_hash(PICKUP))
    return _replay_trips(spark, backlog, trips.stream_quality_profile).read(
        tables.FILE_QUALITY
    )


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream within and across files."""
    backlog = _build_trip_backlog(Inputs(spark, data_dir))
    return _replay_trips(spark, backlog, trips.stream_dedupe_trips).read(
        tables.DISTINCT_TRIPS
    )


def stream_daily_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of the daily totals that each new monthly file adds or restates."""
    backlog = _build_trip_backlog(Inputs(spark, data_dir))
    warehouse = _replay_trips(spark, backlog, trips.stream_daily_corrections)
    return warehouse.read(tables.DAILY_CORRECTIONS).drop("batch_id")


def stream_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather stream, overwriting a month only with a newer valid response."""
    warehouse = Warehouse.scratch(spark)
    backlog = _build_response_backlog(Inputs(spark, data_dir))
    response_stream = read_response_stream(spark, backlog.inbox)
    replay(partial(weather.stream_ingest_weather, warehouse, response_stream), backlog)
    return read_ingested_weather(warehouse)


def stream_trip_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip and weather streams on date, regardless of arrival order."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    trip_backlog, response_backlog = run_concurrently(
        spark,
        [
            partial(_build_trip_backlog, inputs),
            partial(_build_response_backlog, inputs),
        ],
    )
    job = partial(
        weather.stream_trip_weather_join,
        warehouse,
        read_trip_stream(spark, trip_backlog.inbox),
        read_response_stream(spark, response_backlog.inbox),
    )
    replay(job, trip_backlog, response_backlog)
    return warehouse.read(tables.TRIP_WEATHER_DAYS)


def _build_trip_backlog(inputs: Inputs) -> Backlog:
    return Backlog(inputs.landed, assign_delivery_by_month(inputs.landed))


def _build_response_backlog(inputs: Inputs) -> Backlog:
    return Backlog(inputs.responses, assign_delivery_by_hash("request_id"))


def _replay_trips(
    spark: SparkSession,
    backlog: Backlog,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    """Replay a trip backlog through a job on a scratch warehouse and return the warehouse."""
    warehouse = Warehouse.scratch(spark)
    replay(partial(job, warehouse, read_trip_stream(spark, backlog.inbox)), backlog)
    return warehouse
