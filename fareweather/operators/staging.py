"""The staging layer: cleaned trips and weather with rounded, published columns.

Each model is defined once and exposed as both a DataFrame transformation and a SQL view query.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fareweather.frames import extend, named
from fareweather.functions import trips as trip
from fareweather.functions.clock import day_of_week
from fareweather.functions.literals import LabelRanges
from fareweather.functions.numeric import round_measure
from fareweather.functions.weather import (
    DEFAULT_LABELS,
    is_bad_weather,
    is_snowy,
    temp_midpoint,
    weather_label,
)
from fareweather.operators.cleaning import (
    DEFAULT_BOUNDS,
    TIME_COLUMNS,
    TripBounds,
    filter_outliers,
    is_plausible,
)
from fareweather.schemas import DROPOFF, PICKUP

STAGED_TIP_PCT = round_measure(trip.tip_pct("tip_amount", "fare_amount"), 1)

_TRIP_COLUMNS = {
    "pickup_at": PICKUP,
    "dropoff_at": DROPOFF,
    "pickup_date": "pickup_date",
    "pickup_hour": "pickup_hour",
    "day_of_week": day_of_week("pickup_date"),
    "passenger_count": "passenger_count",
    "trip_distance_miles": round_measure("trip_distance", 2),
    "trip_duration_minutes": round_measure(trip.minutes("duration_seconds"), 2),
    "fare_amount": round_measure("fare_amount", 2),
    "tip_amount": round_measure("tip_amount", 2),
    "total_amount": round_measure("total_amount", 2),
    "tip_pct": STAGED_TIP_PCT,
    "avg_speed_mph": round_measure(
        trip.speed_mph("trip_distance", "duration_seconds"), 1
    ),
    "payment_method": trip.payment_method("payment_type"),
    "time_of_day": trip.time_of_day("pickup_hour"),
}

STAGED_WEATHER_COLUMNS = {
    "weather_date": "weather_date",
    "temp_max_c": round_measure("temp_max_c", 1),
    "temp_min_c": round_measure("temp_min_c", 1),
    "temp_avg_c": round_measure(temp_midpoint("temp_max_c", "temp_min_c"), 1),
    "precipitation_mm": round_measure("precipitation", 2),
    "wind_speed_kmh": round_measure("wind_speed", 1),
    "weather_label": "weather_label",
    "is_bad_weather_day": is_bad_weather(),
}


def stage_trips(
    raw: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop outliers and derive duration, speed, tip percentage, payment method and time of day.

    Bounds checks and ratios use unrounded values. The raw columns in ``keep`` are passed through.
    """
    trips = extend(filter_outliers(raw, bounds), **TIME_COLUMNS)
    return trips.select(*named(**_TRIP_COLUMNS), *keep)


def staged_trips_query(raw_table: str, bounds: TripBounds = DEFAULT_BOUNDS) -> str:
    """Return the SQL equivalent of ``stage_trips`` for a view over ``raw_table``."""
    subquery = f"SELECT *, {_select_list(TIME_COLUMNS)} FROM {raw_table} WHERE {is_plausible(bounds)}"
    return f"SELECT {_select_list(_TRIP_COLUMNS)} FROM ({subquery})"


def label_weather(
    weather: DataFrame, labels: LabelRanges = DEFAULT_LABELS
) -> DataFrame:
    """Map each day's weather code to its label in a ``weather_label`` column."""
    return extend(weather, weather_label=weather_label("weather_code", labels))


def stage_weather(weather: DataFrame) -> DataFrame:
    """Round the readings and add the mean temperature and bad-weather flag. No rows are dropped."""
    return weather.select(*named(**STAGED_WEATHER_COLUMNS))


def staged_weather_query(raw_table: str) -> str:
    """Return the SQL equivalent of ``stage_weather`` for a view over ``raw_table``."""
    return f"SELECT {_select_list(STAGED_WEATHER_COLUMNS)} FROM {raw_table}"


def aggregate_weather_by_date(weather: DataFrame) -> DataFrame:
    """Aggregate weather to one row per ``pickup_date`` to prevent fan-out when joining to trips.

    A date is flagged as bad weather or snowy if any of its rows is. Temperature is averaged.
    """
    return weather.groupBy(*named(pickup_date="weather_date")).agg(
        *named(
            is_bad_weather_day=f"bool_or({is_bad_weather()})",
            is_snowy_day=f"bool_or({is_snowy('weather_label')})",
            temp_avg_c=f"avg({temp_midpoint('temp_max_c', 'temp_min_c')})",
        )
    )


def _select_list(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
