"""Validation rules that determine which meter records are valid trips."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from fareweather import schemas
from fareweather.frames import extend
from fareweather.functions.clock import calendar_date, hour_of_day, seconds_between
from fareweather.functions.literals import double, text
from fareweather.functions.trips import speed_mph
from fareweather.schemas import DROPOFF, PICKUP, ROUTE

DURATION_SECONDS = seconds_between(PICKUP, DROPOFF)
PICKUP_DATE = calendar_date(PICKUP)
TIME_COLUMNS = {
    "pickup_date": PICKUP_DATE,
    "pickup_hour": hour_of_day(PICKUP),
    "duration_seconds": DURATION_SECONDS,
}
HAS_ROUTE = " AND ".join(f"{zone} IS NOT NULL" for zone in ROUTE)


@dataclass(frozen=True)
class TripBounds:
    """Inclusive bounds for a valid trip, applied to unrounded values."""

    fare: tuple[float, float] = (2.5, 500)
    miles: tuple[float, float] = (0.1, 100)
    seconds: tuple[int, int] = (60, 14_400)
    passengers: tuple[float, float] = (1, 6)


DEFAULT_BOUNDS = TripBounds()


class Rule(NamedTuple):
    """A validation condition and the rejection reason reported when it is false or null."""

    stage: str
    reason: str
    condition: str


LOAD_RULES = (
    Rule("load", "passengers_not_positive", "passenger_count > 0"),
    Rule("load", "distance_not_positive", "trip_distance > 0"),
    Rule("load", "fare_not_positive", "fare_amount > 0"),
    Rule("load", "total_not_positive", "total_amount > 0"),
)

IS_RAW = " AND ".join(rule.condition for rule in LOAD_RULES)


def build_staging_rules(bounds: TripBounds = DEFAULT_BOUNDS) -> tuple[Rule, ...]:
    """Return the outlier rules in reporting order."""
    ranges = {
        "fare_out_of_range": ("fare_amount", bounds.fare),
        "distance_out_of_range": ("trip_distance", bounds.miles),
        "duration_out_of_range": (DURATION_SECONDS, bounds.seconds),
        "passengers_out_of_range": ("passenger_count", bounds.passengers),
    }
    return tuple(
        Rule("staging", reason, f"{expr} >= {double(low)} AND {expr} <= {double(high)}")
        for reason, (expr, (low, high)) in ranges.items()
    )


def is_plausible(bounds: TripBounds = DEFAULT_BOUNDS) -> str:
    """Return a SQL predicate for raw trips that are not outliers."""
    return " AND ".join(rule.condition for rule in build_staging_rules(bounds))


def is_clean(bounds: TripBounds = DEFAULT_BOUNDS) -> str:
    """Return a SQL predicate for landed rows that pass both the load and staging rules."""
    return f"({IS_RAW} AND {is_plausible(bounds)})"


def filter_positive(landed: DataFrame) -> DataFrame:
    """Keep rows whose passenger count, distance, fare and total are all positive."""
    return landed.filter(IS_RAW)


def filter_outliers(raw: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep trips whose fare, distance, duration and passenger count are within ``bounds``."""
    return raw.filter(is_plausible(bounds))


def project_trip_columns(landed: DataFrame) -> DataFrame:
    """Select the 13 raw-layer columns and the source file's month."""
    return landed.selectExpr("file_month", *schemas.RAW_TRIP)


def raw_trips(landed: DataFrame) -> DataFrame:
    """Return the raw trip table's rows, retaining duplicates, null timestamps and outliers."""
    return project_trip_columns(filter_positive(landed))


def clean_trips(landed: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Return the valid trips that feed the mart, with all columns unrounded.

    Adds ``pickup_date``, ``pickup_hour``, ``duration_seconds`` and ``speed_mph``.
    """
    speed = speed_mph("trip_distance", DURATION_SECONDS)
    return extend(landed.filter(is_clean(bounds)), **TIME_COLUMNS, speed_mph=speed)


def get_rejected_trips(
    landed: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return rows excluded from the mart, with the stage and reason of their first failed rule."""
    rules = (*LOAD_RULES, *build_staging_rules(bounds))

    def build_first_failure_expr(field: str) -> str:
        branches = (
            f"WHEN ({rule.condition}) IS NOT TRUE THEN {text(getattr(rule, field))}"
            for rule in rules
        )
        return f"CASE {' '.join(branches)} END"

    return extend(
        landed.filter(f"{is_clean(bounds)} IS NOT TRUE"),
        stage=build_first_failure_expr("stage"),
        reason=build_first_failure_expr("reason"),
    )
