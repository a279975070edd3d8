"""Schemas of the input files and main tables, as ordered ``{name: SQL type}`` mappings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ZONE = "pulocationid"
ROUTE = (ZONE, "dolocationid")

METER_RECORD: Columns = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

TRIP_FILE: Columns = {"file_month": "string", **METER_RECORD}

# Columns retained in the raw layer, and therefore required in every trip file.
RAW_TRIP: Columns = {
    name: METER_RECORD[name]
    for name in (
        PICKUP,
        DROPOFF,
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "ratecodeid",
    )
}

STAGED_TRIP: Columns = {
    "pickup_at": "timestamp_ntz",
    "dropoff_at": "timestamp_ntz",
    "pickup_date": "date",
    "pickup_hour": "bigint",
    "day_of_week": "bigint",
    "passenger_count": "double",
    "trip_distance_miles": "double",
    "trip_duration_minutes": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "tip_pct": "double",
    "avg_speed_mph": "double",
    "payment_method": "string",
    "time_of_day": "string",
}

MONTH_CATALOG: Columns = {"month_key": "string", "source_url": "string"}

ZONES: Columns = {
    "zone_id": "bigint",
    "zone_name": "string",
    "district": "string",
    "is_airport": "boolean",
}

WEATHER_RESPONSE: Columns = {
    "request_id": "bigint",
    "site": "string",
    "start_date": "date",
    "end_date": "date",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

WEATHER_READING: Columns = {
    "temp_max_c": "double",
    "temp_min_c": "double",
    "precipitation": "double",
    "wind_speed": "double",
    "weather_code": "bigint",
}

WEATHER_DAY: Columns = {"weather_date": "date", **WEATHER_READING}

LABELLED_WEATHER_DAY: Columns = {**WEATHER_DAY, "weather_label": "string"}

# Partial aggregates for the daily mart. Unlike its averages, they add up across files and batches.
DAY_TOTALS: Columns = {
    "trips": "bigint",
    "passengers": "double",
    "revenue_cents": "double",
    "trips_with_tip_pct": "bigint",
    "tip_pct_tenths": "double",
    "mile_hundredths": "double",
    "minute_hundredths": "double",
    "mph_tenths": "double",
    "card_trips": "bigint",
    "morning_rush_trips": "bigint",
    "evening_rush_trips": "bigint",
    "night_trips": "bigint",
}

# Partial aggregates (count, sum, min, max) for a file's quality report, mergeable across batches.
FILE_TOTALS: Columns = {
    "total_rows": "bigint",
    "rejected_rows": "bigint",
    "earliest_pickup": "timestamp_ntz",
    "latest_pickup": "timestamp_ntz",
    "min_fare": "double",
    "max_fare": "double",
    "fares": "double",
    "tips": "double",
    "rows_with_tip": "bigint",
    "card_rows": "bigint",
}

MART_TRIP_METRICS: Columns = {
    "pickup_date": "date",
    "total_trips": "bigint",
    "total_passengers": "double",
    "total_revenue": "double",
    "avg_fare": "double",
    "avg_tip_pct": "double",
    "avg_distance_miles": "double",
    "avg_duration_min": "double",
    "avg_speed_mph": "double",
    "pct_card_payments": "double",
    "morning_rush_trips": "bigint",
    "evening_rush_trips": "bigint",
    "night_trips": "bigint",
}

MART_WEATHER: Columns = {
    "temp_avg_c": "double",
    "temp_max_c": "double",
    "temp_min_c": "double",
    "precipitation_mm": "double",
    "wind_speed_kmh": "double",
    "weather_label": "string",
    "is_bad_weather_day": "boolean",
}

DAILY_MART: Columns = {
    **MART_TRIP_METRICS,
    **MART_WEATHER,
    "bad_weather_revenue": "double",
}


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the schema's columns by name and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )
