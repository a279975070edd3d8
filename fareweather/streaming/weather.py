"""Streaming jobs that consume weather responses (``sources.streams.read_response_stream``)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fareweather.frames import extend, named
from fareweather.functions.weather import is_bad_weather
from fareweather.jobs.weather import ingest_weather_batch, set_aside
from fareweather.operators.cleaning import clean_trips
from fareweather.operators.staging import label_weather
from fareweather.operators.weather_responses import (
    CITY,
    READING_ORDER,
    flatten_weather_json,
    filter_invalid_responses,
    parse_responses,
)
from fareweather.sources import tables
from fareweather.sources.streams import read_batch_trips
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming.sinks import merge_batch_totals, start


def stream_ingest_weather(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Overwrite a site's stored month whenever a newer valid response for it arrives.

    Invalid responses go to the quarantine table and do not stop the stream.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_weather_batch(warehouse, batch_df)

    return start(responses, process_batch, warehouse, tables.WEATHER_MONTHS, every)


def stream_trip_weather_join(
    warehouse: Warehouse,
    files: DataFrame,
    responses: DataFrame,
    site: str = CITY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each day's trip count together with the site's latest weather reading for that day.

    A stream-stream join would buffer every trip and could not retract a revised reading. The
    streams are instead unioned and aggregated by date, which limits the state to one count and
    one reading per day. Invalid responses go to the quarantine table.
    """
    target_table = tables.TRIP_WEATHER_DAYS
    state_table = tables.JOIN_STATE
    reading_expr = f"struct({', '.join(READING_ORDER)}, precipitation, {is_bad_weather()} AS is_bad)"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_responses_df = batch_df.filter("path IS NULL").drop(*files.columns)
        set_aside(
            warehouse, filter_invalid_responses(parse_responses(batch_responses_df))
        )
        clean_trips_df = clean_trips(read_batch_trips(warehouse.spark, batch_df))
        readings_df = label_weather(flatten_weather_json(batch_responses_df)).select(
            *named(pickup_date="weather_date", trips="0L", reading=reading_expr)
        )
        # Pre-aggregate the trips, because max() over a struct requires a sort-based aggregation.
        trip_counts_df = clean_trips_df.groupBy("pickup_date").agg(
            *named(trips="count(*)")
        )
        batch_totals_df = (
            trip_counts_df.unionByName(readings_df, allowMissingColumns=True)
            .groupBy("pickup_date")
            .agg(*named(total_trips="sum(trips)", latest="max(reading)"))
        )
        updated_df = merge_batch_totals(
            warehouse,
            state_table,
            ["pickup_date"],
            batch_totals_df,
            batch_id,
            latest="max",
        )
        daily_df = updated_df.filter("total_trips > 0").select("*", "latest.*")
        warehouse.upsert(
            target_table, extend(daily_df, is_bad_weather_day="is_bad"), ["pickup_date"]
        )

    combined_df = files.unionByName(
        responses.filter(col("site") == site), allowMissingColumns=True
    )
    return start(combined_df, process_batch, warehouse, target_table, every)
