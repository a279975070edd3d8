"""Landing-to-dashboard tests with hand-computed results for six trips and three days of weather."""

from datetime import date

import pytest

from fareweather.frames import create_local_dataframe
from fareweather.operators import dashboard
from fareweather.operators.cleaning import TripBounds, raw_trips, get_rejected_trips
from fareweather.operators.marts import daily_metrics
from fareweather.operators.staging import stage_trips, stage_weather
from tests import builders
from tests.builders import trip, weather_day
from tests.compare import assert_same_rows, collect_rows

FIELDS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
TRIPS = [
    trip(
        pickup, seconds, payment_type=payment, **dict(zip(FIELDS, values, strict=True))
    )
    for pickup, seconds, payment, *values in [
        ("2023-01-01 06:00:00", 600, 1, 1, 2.0, 10.0, 2.0, 14.0),
        ("2023-01-01 19:59:59", 1800, 2, 6, 9.0, 40.0, 0.0, 42.0),
        ("2023-01-01 23:59:30", 60, 1, 2, 0.1, 2.5, 0.5, 4.0),
        ("2023-01-02 10:00:00", 14_400, 3, 1, 100.0, 500.0, None, 510.0),
        ("2023-01-02 05:00:00.900", 59.2, 4, 3, 0.5, 5.0, 1.0, 7.0),
        ("2022-12-31 16:00:00", 1200, None, 1, 4.0, 20.0, 3.0, 25.0),
    ]
]
REJECTED_TRIPS = [
    trip(passenger_count=None),
    trip(fare_amount=2.499),
    trip(seconds=59, passenger_count=7),
]
WEATHER_DAYS = [
    weather_day("2023-01-01", precipitation=5.0, weather_code=63),
    weather_day("2023-01-02", precipitation=None, weather_code=73),
    weather_day("2023-01-03", precipitation=5.001, weather_code=3),
]


@pytest.fixture
def landed(spark):
    return builders.landed(spark, TRIPS + REJECTED_TRIPS)


@pytest.fixture
def mart(spark, landed):
    staged_weather_df = stage_weather(builders.weather(spark, WEATHER_DAYS))
    return daily_metrics(stage_trips(raw_trips(landed)), staged_weather_df)


def test_stage_trips_computes_derived_columns(landed):
    derived_cols = ("day_of_week", "trip_duration_minutes", "tip_pct", "avg_speed_mph")
    assert collect_rows(
        stage_trips(raw_trips(landed)).select(*derived_cols, "payment_method")
    ) == [
        (0, 10.0, 20.0, 12.0, "Credit card"),
        (0, 30.0, 0.0, 18.0, "Cash"),
        (0, 1.0, 20.0, 6.0, "Credit card"),
        (1, 240.0, None, 25.0, "No charge"),
        (1, 1.0, 20.0, 30.0, "Dispute"),
        (6, 20.0, 15.0, 12.0, "Unknown"),
    ]


def test_rejected_trips_report_first_failed_rule(landed):
    assert collect_rows(get_rejected_trips(landed).select("stage", "reason")) == [
        ("load", "passengers_not_positive"),
        ("staging", "fare_out_of_range"),
        ("staging", "duration_out_of_range"),
    ]


def test_stricter_bounds_move_trips_from_staging_to_quarantine(landed):
    bounds = TripBounds(fare=(5, 40))
    assert stage_trips(raw_trips(landed), bounds).count() == 4
    assert get_rejected_trips(landed, bounds).count() == 5


def test_mart_aggregates_daily_metrics(mart):
    assert_same_rows(
        mart.select(*mart.columns[1:13], "is_bad_weather_day", "bad_weather_revenue"),
        [
            (1, 1.0, 25.0, 25.0, 15.0, 4.0, 20.0, 12.0, 0.0, 0, 1, 0, None, None),
            (3, 9.0, 60.0, 20.0, 13.3, 3.7, 13.7, 12.0, 66.7, 1, 1, 1, False, None),
            (2, 4.0, 517.0, 258.5, 20.0, 50.25, 120.5, 27.5, 0.0, 0, 0, 0, True, 517.0),
        ],
    )


def test_headline_kpis_average_over_days_not_trips(mart):
    assert_same_rows(
        dashboard.headline_kpis(mart), [(6, 602.0, 303.5 / 3, 16.1, 66.7 / 3)]
    )


def test_days_without_weather_data_are_excluded_from_both_cohorts(mart):
    assert_same_rows(dashboard.weather_demand_lift(mart), [(1, 1, 3.0, 2.0, -100 / 3)])


def test_lift_is_null_without_bad_weather_days(mart):
    fair_weather_df = mart.filter("NOT is_bad_weather_day")
    assert collect_rows(dashboard.weather_demand_lift(fair_weather_df)) == [
        (1, 0, 3.0, None, None)
    ]


@pytest.mark.parametrize(
    "series", [dashboard.daily_revenue_series, dashboard.card_share_series]
)
def test_series_are_sorted_by_date(mart, series):
    dates = [row.pickup_date for row in series(mart).collect()]
    assert dates == [date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 2)]


def test_hourly_profile_is_sorted_by_hour(landed):
    profile_df = dashboard.hourly_payment_profile(stage_trips(raw_trips(landed)))
    assert [row.pickup_hour for row in profile_df.collect()] == [5, 6, 10, 16, 19, 23]


def test_demand_distribution_computes_box_plot_statistics(spark):
    daily_df = create_local_dataframe(
        spark,
        [(date(2023, 1, 1), trip_count, False) for trip_count in (1, 2, 3, 4, 5, 100)],
        {
            "pickup_date": "date",
            "total_trips": "bigint",
            "is_bad_weather_day": "boolean",
        },
    )
    box_plot_stats = collect_rows(dashboard.weather_demand_distribution(daily_df))
    assert box_plot_stats == [("Fair weather", 6, 2.0, 3.5, 5.0, 1, 5, 1)]


def test_mart_is_identical_across_partition_counts(spark):
    staged_weather_df = stage_weather(builders.weather(spark, WEATHER_DAYS))
    raw_df = raw_trips(builders.landed(spark, builders.random_trips(2000, days=5)))
    single_partition_rows, multi_partition_rows = (
        sorted(
            collect_rows(
                daily_metrics(
                    stage_trips(raw_df.repartition(num_partitions)), staged_weather_df
                )
            )
        )
        for num_partitions in (1, 13)
    )
    assert single_partition_rows == multi_partition_rows
