"""Analyses of the effect of weather on demand and traffic.

*Study days* are the distinct dates with both clean pickups and weather data. A study day is
flagged as bad weather if any of its weather rows is. *Dashboard days* use the mart's grain
instead: one per weather row.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from fareweather.frames import (
    broadcast_if_small,
    extend,
    materialize,
    named,
    add_group_placeholders,
)
from fareweather.functions.clock import day_of_week, is_weekend
from fareweather.functions.literals import LabelRanges, double, text
from fareweather.functions.numeric import percent_change, total
from fareweather.functions.weather import LABEL_SCHEMES, is_bad_weather, weather_label
from fareweather.operators.cleaning import HAS_ROUTE
from fareweather.operators.dashboard import weather_demand_lift
from fareweather.operators.quantiles import (
    quantile,
    with_cumulative_counts,
    value_counts,
)
from fareweather.operators.staging import aggregate_weather_by_date
from fareweather.schemas import ROUTE, ZONE

RAIN_THRESHOLDS_MM = (0, 1, 2, 5, 10, 20)
WEATHER_COLUMNS = ("precipitation_mm", "temp_avg_c", "wind_speed_kmh")
DEMAND_COLUMNS = ("total_trips", "total_revenue", "avg_tip_pct", "avg_speed_mph")

_BAD = "is_bad_weather_day"
_FAIR = "NOT is_bad_weather_day"


def study_days(
    clean_trips: DataFrame, weather: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``trips`` by study day and the ``by`` columns, and join the daily weather."""
    daily_counts = clean_trips.groupBy("pickup_date", *by).agg(*named(trips="count(*)"))
    return daily_counts.join(aggregate_weather_by_date(weather), "pickup_date")


def weather_lift_by_zone(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each pickup zone's mean daily trips in bad and fair weather.

    Means cover all study days citywide, so a day with no trips in the zone counts as 0.
    """
    zone_days = materialize(study_days(clean_trips, weather, by=[ZONE]))
    days = zone_days.select("pickup_date", _BAD).distinct()
    num_fair_days, num_bad_days = days.selectExpr(
        f"count_if({_FAIR})", f"count_if({_BAD})"
    ).first()
    zone_totals = zone_days.groupBy(ZONE).agg(
        *named(fair_trips=total("trips", _FAIR), bad_trips=total("trips", _BAD))
    )
    zone_means = extend(
        zone_totals,
        fair_avg_trips=f"try_divide(fair_trips, {num_fair_days})",
        bad_avg_trips=f"try_divide(bad_trips, {num_bad_days})",
    )
    return extend(
        zone_means, lift_pct=percent_change("bad_avg_trips", "fair_avg_trips")
    )


def weather_lift_by_hour(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute demand lift for all 24 hours of workdays and weekends, zero-filling empty hours."""
    days = (
        study_days(clean_trips, weather, by=["pickup_hour"])
        .groupBy("pickup_date", _BAD)
        .agg(
            *named(trips_by_hour="map_from_entries(collect_list((pickup_hour, trips)))")
        )
    )
    hourly = extend(days, pickup_hour="explode(sequence(0L, 23L))").select(
        "pickup_hour",
        _BAD,
        *named(
            is_weekend=is_weekend("pickup_date"),
            total_trips="coalesce(try_element_at(trips_by_hour, pickup_hour), 0)",
        ),
    )
    key_schema = {"is_weekend": "boolean", "pickup_hour": "bigint"}
    padded = add_group_placeholders(
        hourly, product((False, True), range(24)), key_schema
    )
    return weather_demand_lift(padded, by=list(key_schema))


def weather_lift_matched(
    clean_trips: DataFrame, weather: DataFrame, max_gap_days: int = 28
) -> DataFrame:
    """Compare each bad-weather study day with matched fair-weather control days.

    Controls fall on the same weekday within ``max_gap_days``, so seasonality and day-of-week
    effects do not confound the result.
    """
    control_window = (
        f"OVER (PARTITION BY {day_of_week('pickup_date')} ORDER BY unix_date(pickup_date)"
        f" RANGE BETWEEN {max_gap_days} PRECEDING AND {max_gap_days} FOLLOWING)"
    )
    matched = extend(
        study_days(clean_trips, weather),
        control_days=f"count_if({_FAIR}) {control_window}",
        expected_trips=f"avg(if({_FAIR}, trips, NULL)) {control_window}",
    )
    return matched.filter(_BAD).select(
        "pickup_date",
        "trips",
        "control_days",
        "expected_trips",
        *named(lift_pct=percent_change("trips", "expected_trips")),
    )


def rain_threshold_sweep(
    clean_trips: DataFrame,
    weather: DataFrame,
    thresholds_mm: Sequence[int] = RAIN_THRESHOLDS_MM,
) -> DataFrame:
    """Compute demand lift over dashboard days for each heavy-rain threshold."""
    daily_counts = clean_trips.groupBy(*named(weather_date="pickup_date")).agg(
        *named(total_trips="count(*)")
    )
    threshold_literals = ", ".join(
        f"{threshold}L" for threshold in sorted(set(thresholds_mm))
    )
    days = daily_counts.join(weather, "weather_date")
    days = extend(days, threshold_mm=f"explode(array({threshold_literals}))")
    flagged = extend(
        days, is_bad_weather_day=is_bad_weather(threshold_mm="threshold_mm")
    )
    padded = add_group_placeholders(
        flagged, zip(thresholds_mm), {"threshold_mm": "bigint"}
    )
    return weather_demand_lift(padded, by=["threshold_mm"])


def weather_lift_interval(
    mart: DataFrame, confidence: float = 0.95, num_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for the demand lift.

    Days are resampled with replacement within each cohort. Sampling is hash-based, so task retries
    are deterministic. Resample 0 includes every day once and yields the observed lift.
    """
    cohort_window = f"PARTITION BY {_BAD}"
    days = materialize(
        mart.filter(f"{_BAD} IS NOT NULL").select(
            _BAD,
            "total_trips",
            *named(
                day=f"row_number() OVER ({cohort_window} ORDER BY total_trips) - 1",
                cohort_days=f"int(count(*) OVER ({cohort_window}))",
            ),
        )
    )
    cohorts = days.filter("day = 0").select(
        _BAD, "cohort_days", *named(resample=f"explode(sequence(0, {num_resamples}))")
    )
    num_partitions = min(
        num_resamples, mart.sparkSession.sparkContext.defaultParallelism
    )
    slots = extend(
        cohorts.repartition(num_partitions, "resample"),
        slot="explode(sequence(0, cohort_days - 1))",
    )
    sampled_idx = f"int(pmod(xxhash64({seed}, resample, {_BAD}, slot), cohort_days))"
    draws = extend(slots, day=f"if(resample = 0, slot, {sampled_idx})").drop(
        "cohort_days"
    )
    sampled_days = draws.join(broadcast_if_small(days, days.count()), [_BAD, "day"])
    lifts = weather_demand_lift(sampled_days, by=["resample"])

    def percentile_expr(probability: float) -> str:
        resampled_lift = "if(resample > 0, lift_pct, NULL)"
        return f"percentile_disc({double(probability)}) WITHIN GROUP (ORDER BY {resampled_lift})"

    return lifts.agg(
        *named(
            lift_pct="max(if(resample = 0, lift_pct, NULL))",
            low_pct=percentile_expr((1 - confidence) / 2),
            high_pct=percentile_expr((1 + confidence) / 2),
        )
    )


def weather_demand_correlation(mart: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and regression slope for each weather/demand column pair."""
    pairs = list(product(WEATHER_COLUMNS, DEMAND_COLUMNS))
    key_schema = {"driver": "string", "metric": "string"}
    stack_args = ", ".join(
        f"{text(x)}, {text(y)}, double({x}), double({y})" for x, y in pairs
    )
    points = mart.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS ({', '.join(key_schema)}, x, y)"
    )
    # Detect constant columns with min/max, since their computed variance may not be exactly 0.
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        add_group_placeholders(points.dropna(), pairs, key_schema)
        .groupBy(*key_schema)
        .agg(
            *named(
                days="count(x)",
                correlation=f"if({x_varies} AND {y_varies}, {correlation}, NULL)",
                slope=f"if({x_varies}, try_divide(covar_pop(x, y), var_pop(x)), NULL)",
            )
        )
    )


def weather_label_profile(
    clean_trips: DataFrame,
    weather: DataFrame,
    schemes: Mapping[str, LabelRanges] = LABEL_SCHEMES,
) -> DataFrame:
    """Compute demand, average total amount and average speed per label scheme and weather label."""
    map_args = ", ".join(
        f"{text(scheme)}, {weather_label('weather_code', ranges)}"
        for scheme, ranges in schemes.items()
    )
    labelled = weather.selectExpr(
        "weather_date AS pickup_date",
        f"explode(map({map_args})) AS (scheme, weather_label)",
    ).distinct()
    daily_totals = clean_trips.groupBy("pickup_date").agg(
        *named(
            day_trips="count(*)",
            revenue="sum(total_amount)",
            summed_mph="sum(speed_mph)",
        )
    )
    return (
        daily_totals.join(labelled, "pickup_date")
        .groupBy("scheme", "weather_label")
        .agg(
            *named(
                days="count(*)",
                trips="sum(day_trips)",
                avg_daily_trips="avg(day_trips)",
                avg_total="sum(revenue) / sum(day_trips)",
                avg_speed_mph="sum(summed_mph) / sum(day_trips)",
            )
        )
    )


def route_weather_slowdown(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each route's exact median duration on bad-weather and fair-weather study days."""
    keys = [*ROUTE, _BAD]
    days = materialize(aggregate_weather_by_date(weather))
    trips = clean_trips.filter(HAS_ROUTE).join(
        broadcast_if_small(days, days.count()), "pickup_date"
    )
    medians = (
        with_cumulative_counts(
            value_counts(trips, keys, "duration_seconds"), keys, "duration_seconds"
        )
        .groupBy(*keys)
        .agg(*named(trips="sum(n)", seconds=quantile("duration_seconds", 0.5)))
    )
    routes = medians.groupBy(*ROUTE).agg(
        *named(
            fair_trips=total("trips", _FAIR),
            bad_trips=total("trips", _BAD),
            fair_median_seconds=f"max(seconds) FILTER (WHERE {_FAIR})",
            bad_median_seconds=f"max(seconds) FILTER (WHERE {_BAD})",
        )
    )
    return extend(
        routes.filter("fair_trips > 0 AND bad_trips > 0"),
        slowdown_pct=percent_change("bad_median_seconds", "fair_median_seconds"),
    )


def bad_weather_spells(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Find runs of consecutive bad-weather study days, with demand before, during and after."""
    # These windows are unpartitioned, which is safe because the input has only one row per date.
    date_window = "ORDER BY unix_date(pickup_date)"
    days = extend(
        study_days(clean_trips, weather),
        day_before=f"max(trips) OVER ({date_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)",
        day_after=f"max(trips) OVER ({date_window} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)",
    )
    spell_id = f"unix_date(pickup_date) - row_number() OVER ({date_window})"
    return (
        extend(days.filter(_BAD), spell=spell_id)
        .groupBy("spell")
        .agg(
            *named(
                start_date="min(pickup_date)",
                end_date="max(pickup_date)",
                days="count(*)",
                avg_trips="avg(trips)",
                trips_day_before="min_by(day_before, pickup_date)",
                trips_day_after="max_by(day_after, pickup_date)",
            )
        )
        .drop("spell")
    )
