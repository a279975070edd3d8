"""Daily marts: trips aggregated by day and joined to daily weather.

Trips are always aggregated before the join, so each task shuffles about one row per group
regardless of the trip volume per day or zone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareweather import schemas
from fareweather.frames import extend, named
from fareweather.functions.literals import text
from fareweather.functions.numeric import (
    from_minor_units,
    percentage,
    rounded_quotient,
    to_minor_units,
)
from fareweather.functions.trips import (
    CARD_PAYMENT,
    PAID_BY_CARD,
    PAYMENT_METHODS,
    tip_pct,
)
from fareweather.operators.staging import aggregate_weather_by_date
from fareweather.schemas import ZONE

# Maps each daypart reported in the mart to its trip count column.
DAYPART_COLUMNS = {
    "Morning rush": "morning_rush_trips",
    "Evening rush": "evening_rush_trips",
    "Night": "night_trips",
}


def aggregate_daily_totals(
    staged_trips: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trips into ``schemas.DAY_TOTALS`` by pickup date and the ``by`` columns.

    Staged values are summed as integer cents, hundredths or tenths, so totals are exact
    regardless of partitioning or row order. Also supports streaming DataFrames.
    """
    daypart_counts = {
        column: f"count_if(time_of_day = {text(daypart)})"
        for daypart, column in DAYPART_COLUMNS.items()
    }
    return staged_trips.groupBy(*by, "pickup_date").agg(
        *named(
            trips="count(*)",
            passengers="sum(passenger_count)",
            revenue_cents=f"sum({to_minor_units('total_amount', 2)})",
            trips_with_tip_pct="count(tip_pct)",
            tip_pct_tenths=f"sum({to_minor_units('tip_pct', 1)})",
            mile_hundredths=f"sum({to_minor_units('trip_distance_miles', 2)})",
            minute_hundredths=f"sum({to_minor_units('trip_duration_minutes', 2)})",
            mph_tenths=f"sum({to_minor_units('avg_speed_mph', 1)})",
            card_trips=f"count_if(payment_method = {text(PAYMENT_METHODS[CARD_PAYMENT])})",
            **daypart_counts,
        )
    )


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals, such as per-file totals, into one row per pickup date."""
    sums = {column: f"sum({column})" for column in schemas.DAY_TOTALS}
    return totals.groupBy("pickup_date").agg(*named(**sums))


def compute_daily_metrics(totals: DataFrame) -> DataFrame:
    """Derive volume, revenue, trip averages, card share and daypart counts from daily totals.

    ``avg_fare`` is the mean total amount paid, not the mean meter fare.
    """
    return totals.select(
        "pickup_date",
        *named(
            total_trips="trips",
            total_passengers="passengers",
            total_revenue=from_minor_units("revenue_cents", 2),
            avg_fare=rounded_quotient("revenue_cents", "trips", 2),
            avg_tip_pct=rounded_quotient("tip_pct_tenths", "trips_with_tip_pct", 1),
            avg_distance_miles=rounded_quotient("mile_hundredths", "trips", 2),
            avg_duration_min=rounded_quotient("minute_hundredths", "trips * 10", 1),
            avg_speed_mph=rounded_quotient("mph_tenths", "trips", 1),
            pct_card_payments=rounded_quotient("card_trips * 1000", "trips", 1),
        ),
        *DAYPART_COLUMNS.values(),
    )


def join_weather(metrics: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Left join daily weather and copy revenue to ``bad_weather_revenue`` on bad-weather days.

    Dates with no weather keep one row with nulls. Duplicate weather dates fan out the join.
    """
    joined = metrics.join(staged_weather, expr("pickup_date = weather_date"), "left")
    mart = extend(
        joined, bad_weather_revenue="if(is_bad_weather_day, total_revenue, NULL)"
    )
    return mart.selectExpr(*schemas.DAILY_MART)


def daily_metrics(staged_trips: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Build the daily mart in a single scan of the trips."""
    return join_weather(
        compute_daily_metrics(aggregate_daily_totals(staged_trips)), staged_weather
    )


def sort_by_date(mart: DataFrame) -> DataFrame:
    """Order daily rows by ascending pickup date."""
    return mart.orderBy("pickup_date")


def zone_daily_metrics(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the unrounded daily mart per pickup zone. Duplicate weather dates add no rows."""
    zone_days = clean_trips.groupBy("pickup_date", ZONE).agg(
        *named(
            total_trips="count(*)",
            total_passengers="sum(passenger_count)",
            total_revenue="sum(total_amount)",
            avg_tip_pct=f"avg({tip_pct('tip_amount', 'fare_amount')})",
            avg_speed_mph="avg(speed_mph)",
            pct_card_payments=percentage(f"count_if({PAID_BY_CARD})", "count(*)"),
        )
    )
    weather_flags = aggregate_weather_by_date(weather).select(
        "pickup_date", "is_bad_weather_day"
    )
    return zone_days.join(weather_flags, "pickup_date", "left")
