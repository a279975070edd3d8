"""Builders for synthetic test data."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fareweather import schemas
from fareweather.operators.cleaning import clean_trips
from fareweather.operators.staging import label_weather
from fareweather.schemas import DROPOFF, PICKUP, Columns

# Newer monthly files store these two columns as integers.
NEWER_TRIP_FILE = {
    **schemas.TRIP_FILE,
    "passenger_count": "bigint",
    "ratecodeid": "bigint",
}

# Zone 6 is missing from this lookup table, and zone 7 has no trips.
ZONES = [
    (1, "Quay", "Old Town", False),
    (2, "Market", "Old Town", None),
    (3, "Airfield", "Sølgré", True),
    (4, None, "sølgré", False),
    (5, "Strip", None, True),
    (7, "Moor", "Outskirts", False),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(
    pickup: str | datetime = "2023-01-02 08:00:00", seconds: float = 600, **changes
) -> dict:
    """Build a valid card-paid trip for its pickup month's file, overridden by ``changes``."""
    pickup_time = datetime.fromisoformat(str(pickup))
    return {
        **dict.fromkeys(schemas.TRIP_FILE, 0.0),
        "file_month": pickup_time.isoformat()[:7],
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **changes,
    }


def weather_day(day: str | date, **changes) -> dict:
    """Build a weather record for a clear, dry day, overridden by ``changes``."""
    return {
        "weather_date": date.fromisoformat(str(day)),
        "temp_max_c": 10.0,
        "temp_min_c": 4.0,
        "precipitation": 0.0,
        "wind_speed": 12.0,
        "weather_code": 0,
        **changes,
    }


def body(precipitation: Mapping[str, float | None], **overrides) -> str:
    """Build a valid JSON body from precipitation by date; ``overrides`` replace daily arrays."""
    daily = {
        "time": list(precipitation),
        "temperature_2m_max": [10.0] * len(precipitation),
        "temperature_2m_min": [4] * len(precipitation),
        "precipitation_sum": list(precipitation.values()),
        "windspeed_10m_max": [12.5] * len(precipitation),
        "weathercode": [0] * len(precipitation),
    }
    return json.dumps(
        {"daily_units": dict.fromkeys(daily, "unit"), "daily": daily | overrides}
    )


def response(
    request_id: int, text: str | None, fetched: str = "2023-03-01", **changes
) -> dict:
    """Build a January 2023 weather response for the city site, overridden by ``changes``."""
    return {
        "request_id": request_id,
        "site": "city",
        "start_date": date(2023, 1, 1),
        "end_date": date(2023, 1, 31),
        "fetched_at": datetime.fromisoformat(fetched),
        "http_status": 200,
        "body": text,
        **changes,
    }


def build_arrow_table(rows: Iterable[Mapping], columns: Columns) -> pa.Table:
    """Build an Arrow table from rows, using the declared column types."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_file(
    path: Path, rows: Iterable[Mapping], columns: Columns = schemas.TRIP_FILE
) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(rows, columns), path)


def landed(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of raw trips with the trip file schema."""
    return _create_dataframe(spark, trips, schemas.TRIP_FILE)


def clean(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of trips and apply the cleaning rules."""
    return clean_trips(landed(spark, trips))


def weather(spark: SparkSession, days: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of labelled daily weather readings."""
    return label_weather(_create_dataframe(spark, days, schemas.WEATHER_DAY))


def responses(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of weather responses."""
    return _create_dataframe(spark, rows, schemas.WEATHER_RESPONSE)


def catalog(spark: SparkSession, months: Iterable[str]) -> DataFrame:
    """Create a catalog DataFrame for the given months."""
    return _create_dataframe(spark, _build_catalog_rows(months), schemas.MONTH_CATALOG)


def write_data_dir(
    data_dir: Path,
    trips: Iterable[Mapping] = (),
    incoming_trips: Iterable[Mapping] = (),
    days: Iterable[Mapping] = (),
    response_rows: Iterable[Mapping] = (),
    months: Iterable[str] = ("2023-01",),
) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    write_file(data_dir / "taxi_trips.parquet", trips)
    write_file(data_dir / "incoming_trips.parquet", incoming_trips, NEWER_TRIP_FILE)
    write_file(data_dir / "weather_days.parquet", days, schemas.WEATHER_DAY)
    write_file(
        data_dir / "weather_responses.parquet", response_rows, schemas.WEATHER_RESPONSE
    )
    write_file(
        data_dir / "month_catalog.parquet",
        _build_catalog_rows(months),
        schemas.MONTH_CATALOG,
    )
    zones = [dict(zip(schemas.ZONES, zone)) for zone in ZONES]
    write_file(data_dir / "zones.parquet", zones, schemas.ZONES)
    return str(data_dir)


def random_trips(
    count: int,
    start_date: str = "2023-09-01",
    days: int = 60,
    num_zones: int = 6,
    seed: int = 1,
) -> list[dict]:
    """Generate realistic trips with noisy fares of 3 + 2.5 per mile + 0.4 per minute."""
    rng = random.Random(seed)
    trips = []
    for _ in range(count):
        offset = timedelta(seconds=rng.randrange(days * 86_400))
        miles = round(min(0.2 + rng.lognormvariate(0.5, 0.8), 30), 2)
        seconds = round(60 + 300 * miles * rng.lognormvariate(0, 0.2))
        fare = round(3 + 2.5 * miles + 0.4 * seconds / 60 + rng.gauss(0, 0.3), 2)
        tip = round(fare * rng.choice([0, 0.15, 0.2, 0.25]), 2)
        trips.append(
            trip(
                datetime.fromisoformat(start_date) + offset,
                seconds,
                pulocationid=rng.randint(1, num_zones),
                dolocationid=rng.randint(1, num_zones),
                payment_type=rng.choice([1, 1, 1, 2, 3, 4]),
                passenger_count=rng.randint(1, 6),
                trip_distance=miles,
                fare_amount=fare,
                tip_amount=tip,
                total_amount=round(fare + tip, 2),
            )
        )
    return trips


def _create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], columns: Columns
) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(rows, columns), schemas.to_ddl(columns)
    )


def _build_catalog_rows(months: Iterable[str]) -> list[dict]:
    return [
        {"month_key": key, "source_url": f"https://trips.example/{key}"}
        for key in months
    ]
