"""Demand and revenue metrics by location and time.

All window functions run on pre-aggregated data whose size is bounded by the calendar, such as
days per zone or seconds per day, so high-volume zones or days do not cause partition skew.
"""

from pyspark.sql import DataFrame

from fareweather.frames import extend, materialize, named
from fareweather.functions.clock import (
    SECONDS_PER_DAY,
    day_of_week,
    epoch_seconds,
    from_epoch_seconds,
    month_key,
)
from fareweather.functions.numeric import percent_change, percentage
from fareweather.functions.trips import minutes, payment_method, speed_mph, time_of_day
from fareweather.operators.cleaning import HAS_ROUTE
from fareweather.operators.staging import STAGED_TIP_PCT
from fareweather.operators.weather_effects import study_days
from fareweather.schemas import DROPOFF, PICKUP, ROUTE, ZONE

TIP_BIN_WIDTH = 5
TIP_BIN_RANGE = (-5, 50)


def revenue_cube(clean_trips: DataFrame) -> DataFrame:
    """Build a cube of trips, revenue and active days by month, time of day and payment method.

    ``avg_fare`` is revenue per trip. Trips are pre-aggregated by day, so the cube's 8x row
    expansion applies only to the daily totals.
    """
    daily_totals = clean_trips.groupBy(
        "pickup_date",
        *named(
            time_of_day=time_of_day("pickup_hour"),
            payment_method=payment_method("payment_type"),
        ),
    ).agg(*named(day_trips="count(*)", day_revenue="sum(total_amount)"))
    dimensions = ["pickup_month", "time_of_day", "payment_method"]
    return (
        extend(daily_totals, pickup_month=month_key("pickup_date"))
        .cube(*dimensions)
        .agg(
            *named(
                trips="sum(day_trips)",
                revenue="sum(day_revenue)",
                avg_fare="sum(day_revenue) / sum(day_trips)",
                active_days="count(DISTINCT pickup_date)",
            )
        )
        .fillna("All", dimensions)
    )


def weekday_hour_profile(clean_trips: DataFrame) -> DataFrame:
    """Compute demand, average duration and fleet speed by day of week and hour."""
    hourly = clean_trips.groupBy("pickup_date", "pickup_hour").agg(
        *named(
            n="count(*)", miles="sum(trip_distance)", seconds="sum(duration_seconds)"
        )
    )
    hourly = extend(hourly, day_of_week=day_of_week("pickup_date"))
    dow_window = "PARTITION BY day_of_week"
    hourly = extend(
        hourly, date_number=f"dense_rank() OVER ({dow_window} ORDER BY pickup_date)"
    )
    return (
        extend(hourly, dates=f"max(date_number) OVER ({dow_window})")
        .groupBy("day_of_week", "pickup_hour")
        .agg(
            *named(
                trips="sum(n)",
                avg_trips="sum(n) / max(dates)",
                avg_duration_min=minutes("sum(seconds) / sum(n)"),
                fleet_speed_mph=speed_mph("sum(miles)", "sum(seconds)"),
            )
        )
    )


def rolling_zone_demand(clean_trips: DataFrame) -> DataFrame:
    """Compute rolling 7-day trips and revenue and the week-over-week trip change per zone."""
    zone_days = clean_trips.groupBy(ZONE, "pickup_date").agg(
        *named(trips="count(*)", revenue="sum(total_amount)")
    )
    window_prefix = f"PARTITION BY {ZONE} ORDER BY day_number RANGE BETWEEN"
    rolling = extend(zone_days, day_number="unix_date(pickup_date)").select(
        ZONE,
        "pickup_date",
        "trips",
        *named(
            trips_7d=f"sum(trips) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW)",
            revenue_7d=f"sum(revenue) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW)",
            trips_week_before=(
                f"coalesce(sum(trips) OVER ({window_prefix} 7 PRECEDING AND 7 PRECEDING), 0)"
            ),
        ),
    )
    return extend(rolling, change_pct=percent_change("trips", "trips_week_before"))


def zone_demand_anomalies(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Score each zone's trip count on each study day against its median for that weekday.

    The score is in units of median absolute deviation (MAD), with the MAD floored at 1. Days with
    no trips in a zone are zero-filled so that outages are detected.
    """
    zone_days = materialize(study_days(clean_trips, weather, by=[ZONE]))
    days = zone_days.select(
        "pickup_date", "is_bad_weather_day", *named(weekday=day_of_week("pickup_date"))
    ).distinct()
    zone_weekdays = extend(
        zone_days.select(ZONE).dropna().distinct(), weekday="explode(sequence(0L, 6L))"
    )
    series = (
        zone_weekdays.join(days, "weekday")
        .join(
            zone_days.select(ZONE, "pickup_date", "trips"),
            [ZONE, "pickup_date"],
            "left",
        )
        .fillna(0, ["trips"])
    )
    window = f"OVER (PARTITION BY {ZONE}, weekday)"
    mad_expr = f"greatest(median(abs(trips - usual_trips)) {window}, 1)"
    return extend(series, usual_trips=f"median(trips) {window}").select(
        ZONE,
        "pickup_date",
        "trips",
        "usual_trips",
        *named(score=f"(trips - usual_trips) / {mad_expr}"),
        "is_bad_weather_day",
    )


def top_routes(clean_trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by trip count per month and time of day; lower zone IDs break ties."""
    routes = (
        clean_trips.filter(HAS_ROUTE)
        .groupBy(
            *named(
                month="trunc(pickup_date, 'month')",
                time_of_day=time_of_day("pickup_hour"),
            ),
            *ROUTE,
        )
        .agg(*named(trips="count(*)", revenue="sum(total_amount)"))
    )
    rank_window = (
        f"PARTITION BY month, time_of_day ORDER BY trips DESC, {', '.join(ROUTE)}"
    )
    return (
        extend(routes, place=f"row_number() OVER ({rank_window})")
        .filter(f"place <= {top_n}")
        .select(
            *named(pickup_month=month_key("month")),
            "time_of_day",
            *named(route_rank="bigint(place)"),
            *ROUTE,
            "trips",
            "revenue",
        )
    )


def tip_distribution(clean_trips: DataFrame) -> DataFrame:
    """Build a histogram of tip percentages per payment method, with open-ended outer bins."""
    min_bin, max_bin = TIP_BIN_RANGE
    clamped = f"least(greatest({STAGED_TIP_PCT}, {min_bin}), {max_bin})"
    histogram = (
        clean_trips.filter("tip_amount IS NOT NULL")
        .groupBy(
            *named(
                payment_method=payment_method("payment_type"),
                tip_band=f"floor({clamped} / {TIP_BIN_WIDTH}) * {TIP_BIN_WIDTH}",
            )
        )
        .agg(*named(trips="count(*)"))
    )
    method_trips = "sum(trips) OVER (PARTITION BY payment_method)"
    return extend(histogram, pct_of_method=percentage("trips", method_trips))


def peak_concurrent_trips(clean_trips: DataFrame) -> DataFrame:
    """Find the peak concurrent trip count per pickup date and the first second it was reached.

    Trips that span midnight are split there, so each date is processed independently and its
    window partition has at most one row per second.
    """
    trips = clean_trips.select(
        *named(start=epoch_seconds(PICKUP), end=epoch_seconds(DROPOFF))
    )
    first_day, last_day = (
        f"floor({column} / {SECONDS_PER_DAY})" for column in ("start", "end")
    )
    segments = extend(trips, day=f"explode(sequence({first_day}, {last_day}))")
    midnight = f"day * {SECONDS_PER_DAY}"
    start_event = f"greatest(start - {midnight}, 0), 1, int(start >= {midnight})"
    end_event = f"least(end - {midnight}, {SECONDS_PER_DAY}), -1, 0"
    deltas = (
        segments.selectExpr(
            "day", f"stack(2, {start_event}, {end_event}) AS (second, change, pickups)"
        )
        .groupBy("day", "second")
        .agg(*named(change="sum(change)", pickups="sum(pickups)"))
    )
    window = "PARTITION BY day ORDER BY second ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    # Pack the trip count and the earliest-second tiebreaker into one number; comparing structs
    # would force a sort-based aggregation.
    rank_key = f"sum(change) OVER ({window}) * {SECONDS_PER_DAY} - second"
    return (
        extend(deltas, standing=rank_key)
        .groupBy("day")
        .agg(*named(trips="sum(pickups)", best="max(standing)"))
        .filter("trips > 0")
        .select(
            *named(
                pickup_date="date_from_unix_date(int(day))",
                trips="trips",
                peak_trips=f"ceil(best / {SECONDS_PER_DAY})",
                peak_at=from_epoch_seconds(
                    f"{midnight} + pmod(-best, {SECONDS_PER_DAY})"
                ),
            )
        )
    )
