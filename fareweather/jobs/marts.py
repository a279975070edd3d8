"""Jobs that build and update the staging views and marts.

The raw tables are the daily mart's single source of truth. Jobs write their input to the raw tables
first, so the mart matches a full rebuild regardless of the order in which they run.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareweather import schemas
from fareweather.frames import extend, create_local_dataframe, materialize, named
from fareweather.jobs.loading import replace_raw_tables, overwrite_month_partitions
from fareweather.operators import marts
from fareweather.operators.cleaning import DEFAULT_BOUNDS, TripBounds
from fareweather.operators.staging import (
    STAGED_WEATHER_COLUMNS,
    label_weather,
    stage_trips,
    stage_weather,
    staged_trips_query,
    staged_weather_query,
)
from fareweather.operators.weather_responses import CITY, current_readings
from fareweather.sources import tables
from fareweather.sources.warehouse import Warehouse


def publish_staged_trips(
    warehouse: Warehouse, bounds: TripBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Publish and return a view of cleaned trips over the raw trip table."""
    build_query = partial(staged_trips_query, bounds=bounds)
    warehouse.publish_view(
        tables.STAGED_TRIPS, schemas.STAGED_TRIP, tables.RAW_TRIPS, build_query
    )
    return warehouse.spark.table(warehouse.name(tables.STAGED_TRIPS))


def publish_staged_weather(warehouse: Warehouse) -> DataFrame:
    """Publish and return a view of cleaned weather over the raw weather table."""
    view = tables.STAGED_WEATHER
    warehouse.publish_view(
        view, STAGED_WEATHER_COLUMNS, tables.RAW_WEATHER, staged_weather_query
    )
    return warehouse.spark.table(warehouse.name(view))


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the stored daily mart in date order."""
    return marts.sort_by_date(warehouse.read(tables.DAILY_MART))


def build_daily_mart(warehouse: Warehouse, bounds: TripBounds = DEFAULT_BOUNDS) -> None:
    """Publish both staging views over the raw tables, and rebuild the daily mart from them."""
    metrics_df = marts.daily_metrics(
        publish_staged_trips(warehouse, bounds), publish_staged_weather(warehouse)
    )
    warehouse.replace(tables.DAILY_MART, metrics_df)


def build_zone_mart(
    warehouse: Warehouse, clean_trips_df: DataFrame, weather: DataFrame
) -> DataFrame:
    """Rebuild and return the daily mart at pickup zone grain."""
    warehouse.replace(
        tables.ZONE_MART, marts.zone_daily_metrics(clean_trips_df, weather)
    )
    return warehouse.read(tables.ZONE_MART)


def start_incremental_mart(
    warehouse: Warehouse,
    landed: DataFrame,
    weather: DataFrame,
    bounds: TripBounds = DEFAULT_BOUNDS,
) -> None:
    """Load both raw tables and build the mart, with partial aggregates for incremental updates."""
    replace_raw_tables(warehouse, landed, weather)
    update_daily_mart(warehouse, bounds)


def apply_trip_files(
    warehouse: Warehouse, incoming_df: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS
) -> None:
    """Load new and corrected monthly files into the raw table, then update the mart."""
    overwrite_month_partitions(warehouse, incoming_df)
    update_daily_mart(warehouse, bounds)


def update_daily_mart(
    warehouse: Warehouse, bounds: TripBounds = DEFAULT_BOUNDS
) -> None:
    """Update, insert or delete only the mart dates that are out of sync with the raw tables.

    Trips for one date can span several files. Stored totals per file and date are reused for
    unchanged months, so only changed months are scanned, regardless of which job changed them.
    Both steps reconcile actual and expected state, so a rerun completes an interrupted update.
    """
    weather_df = stage_weather(warehouse.read(tables.RAW_WEATHER))
    _update_file_day_totals(warehouse, bounds)
    totals_df = marts.merge_daily_totals(warehouse.stored_rows(tables.FILE_DAY_TOTALS))
    expected_df = marts.join_weather(marts.compute_daily_metrics(totals_df), weather_df)

    warehouse.finish_interrupted_swaps(tables.DAILY_MART)
    existing_df = warehouse.stored_rows(tables.DAILY_MART)
    union_df = extend(expected_df, is_due="true").unionByName(
        extend(existing_df, is_due="false")
    )

    def build_collect_expr(condition: str) -> str:
        row_expr = f"struct({', '.join(schemas.DAILY_MART)})"
        return f"sort_array(collect_list({row_expr}) FILTER (WHERE {condition}))"

    comparison_df = union_df.groupBy("pickup_date").agg(
        *named(
            due=build_collect_expr("is_due"), stored=build_collect_expr("NOT is_due")
        )
    )
    changed_df = materialize(comparison_df.filter("due != stored").drop("stored"))

    def replace_changed_dates(target_df: DataFrame) -> DataFrame:
        unchanged_df = target_df.join(
            changed_df.select("pickup_date"), "pickup_date", "anti"
        )
        return unchanged_df.unionByName(changed_df.selectExpr("inline(due)"))

    warehouse.merge(tables.DAILY_MART, changed_df, replace_changed_dates)


def backfill_mart_weather(
    warehouse: Warehouse, responses: DataFrame, site: str = CITY
) -> DataFrame:
    """Backfill missing weather from the site's latest readings; return the updated mart dates.

    The readings are appended to the raw weather table, so they survive a rebuild and also apply
    to dates whose trips arrive later. No trip data is read.
    """
    raw_table = tables.RAW_WEATHER
    readings_df = label_weather(current_readings(responses.filter(col("site") == site)))
    warehouse.append(
        raw_table,
        readings_df.join(warehouse.stored_rows(raw_table), "weather_date", "anti"),
    )

    warehouse.finish_interrupted_swaps(tables.DAILY_MART)
    # Every weather row has a label, so a null label means the weather join found no match.
    unmatched_df = warehouse.read(tables.DAILY_MART).filter("weather_label IS NULL")
    joined_df = marts.join_weather(
        unmatched_df.select(*schemas.MART_TRIP_METRICS),
        stage_weather(warehouse.read(raw_table)),
    )
    backfilled_df = materialize(joined_df.filter("weather_label IS NOT NULL"))
    warehouse.upsert(tables.DAILY_MART, backfilled_df, ["pickup_date"])
    return backfilled_df.select("pickup_date")


def _update_file_day_totals(warehouse: Warehouse, bounds: TripBounds) -> None:
    """Recompute totals for months whose raw files or bounds changed since the last aggregation."""
    table = tables.FILE_DAY_TOTALS
    raw_table = tables.RAW_TRIPS
    if not warehouse.storage.is_complete(warehouse.location(raw_table)):
        raise FileNotFoundError(f"{warehouse.name(raw_table)} has not been loaded")
    warehouse.finish_interrupted_swaps(raw_table)
    warehouse.finish_interrupted_swaps(table)
    source_versions = {
        month: f"{version} {bounds}"
        for month, version in warehouse.stamps(raw_table).items()
    }
    stored_versions = dict(
        warehouse.stored_rows(table).select("file_month", "source").distinct().collect()
    )
    if stale_months := {
        month for month, _ in source_versions.items() ^ stored_versions.items()
    }:
        staged_df = stage_trips(
            warehouse.stored_rows(raw_table, stale_months), bounds, keep=["file_month"]
        )
        schema = {"file_month": "string", "source": "string"}
        totals_df = marts.aggregate_daily_totals(staged_df, by=["file_month"]).join(
            create_local_dataframe(warehouse.spark, source_versions.items(), schema),
            "file_month",
        )
        warehouse.replace_partitions(
            table, totals_df, emptied=stale_months & stored_versions.keys()
        )
