"""Check queries against hand-computed results for nine synthetic trips and against each other."""

import math
from datetime import date, datetime

import pytest

from fareweather.plans.catalog import get_all_queries
from tests.builders import body, response, trip, weather_day, write_data_dir, write_file
from tests.compare import assert_same_rows

QUERIES = get_all_queries()

# A fair Monday, a rainy Tuesday, a day without trips, a Monday with one fair and one rainy weather
# row, and a Tuesday without weather data.
FAIR, RAINY, IDLE, DOUBLED, BLANK = (date(2023, 1, day) for day in (2, 3, 4, 9, 10))
WEATHER_DAYS = [
    weather_day(FAIR),
    weather_day(RAINY, precipitation=8.0, weather_code=61),
    weather_day(IDLE, precipitation=1.0),
    weather_day(DOUBLED),
    weather_day(DOUBLED, precipitation=12.0, weather_code=61),
]

# By default, a trip goes 2 miles from zone 1 to zone 2 in 10 minutes, for $10 and a $2 card tip.
BASELINE_TRIP = trip("2023-01-02 08:00")
CASH_RETURN_FIELDS = {"pulocationid": 2, "dolocationid": 1, "payment_type": 2}
CASH_TRIP = trip(
    "2023-01-02 08:05", tip_amount=0.0, total_amount=10.0, **CASH_RETURN_FIELDS
)
OUTLIER_TRIP = trip(
    "2023-01-02 12:00", fare_amount=600.0, tip_amount=0.0, total_amount=600.0
)
SLOW_TRIP = trip("2023-01-03 08:00", 900)
REFUND_TRIP = {
    **SLOW_TRIP,
    "fare_amount": -10.0,
    "tip_amount": -2.0,
    "total_amount": -12.0,
}
HIGH_FARE_TRIP = trip(
    "2023-01-03 17:55", fare_amount=40.0, tip_amount=10.0, total_amount=52.0
)
LATE_ARRIVING_TRIP = trip("2023-01-09 08:00", 1200, file_month="2023-02")
TRIPS = [
    BASELINE_TRIP,
    CASH_TRIP,
    OUTLIER_TRIP,
    SLOW_TRIP,
    SLOW_TRIP,
    REFUND_TRIP,
    HIGH_FARE_TRIP,
    LATE_ARRIVING_TRIP,
    trip("2023-01-10 08:00"),
]
INCOMING_TRIPS = [
    BASELINE_TRIP,
    {**HIGH_FARE_TRIP, "total_amount": 50.0},
    LATE_ARRIVING_TRIP,
    LATE_ARRIVING_TRIP,
    trip("2023-03-01"),
]
WEATHER_RESPONSES = [
    response(1, body({"2023-01-01": 0.0, "2023-01-02": 6.0, "2023-01-03": None})),
    response(2, body({"2023-01-02": 7.0, "2023-01-30": 0.0, "2023-02-01": 1.0})),
    response(3, None, site="hill", end_date=date.max),
]

JAN, FEB = "2023-01", "2023-02"
CARD = "Credit card"
MORNING = "Morning rush"
EVENING = "Evening rush"
DRIZZLE = "Foggy / drizzle"

EXPECTED = {
    "zone_daily_metrics": [
        (FAIR, 1, 1, 1, 12, 20, 12, 100, False),
        (FAIR, 2, 1, 1, 10, 0, 12, 0, False),
        (RAINY, 1, 3, 3, 76, 65 / 3, 28 / 3, 100, True),
        (DOUBLED, 1, 1, 1, 12, 20, 6, 100, True),
        (BLANK, 1, 1, 1, 12, 20, 12, 100, None),
    ],
    "split_by_weather": [
        (FAIR, "Fair weather", 2, False),
        (DOUBLED, "Fair weather", 1, False),
        (RAINY, "Bad weather", 3, False),
        (DOUBLED, "Bad weather", 1, False),
    ],
    "precipitation_vs_demand": [
        (FAIR, 0, 2, "Clear", 22, 11, 7),
        (RAINY, 8, 3, DRIZZLE, 76, 25.33, 7),
        (DOUBLED, 0, 1, "Clear", 12, 12, 7),
        (DOUBLED, 12, 1, DRIZZLE, 12, 12, 7),
        (BLANK, None, 1, None, 12, 12, None),
    ],
    "reissue_diff": [
        (JAN, FAIR, 3, 1, 1, 2, 0),
        (JAN, RAINY, 4, 1, 0, 4, 1),
        (JAN, BLANK, 1, 0, 0, 1, 0),
        (FEB, DOUBLED, 1, 2, 1, 0, 1),
    ],
    "load_row_counts": [("raw.trips", 8), ("raw.weather", 5)],
    "profile_trips": [
        (8, datetime(2023, 1, 2, 8), datetime(2023, 1, 10, 8), 10, 600, 87.5, 2.5, 87.5)
    ],
    "profile_weather": [("city", 5, date(2023, 1, 1), date(2023, 2, 1), 10, 8)],
    "trip_column_profile": [
        (JAN, "fare_amount", 8, 0, 0, 1, 4, -10, 600, 85),
        (JAN, "tip_amount", 8, 0, 2, 1, 4, -2, 10, 2),
        (FEB, "fare_amount", 1, 0, 0, 0, 1, 10, 10, 10),
        (FEB, "tip_amount", 1, 0, 0, 0, 1, 2, 2, 2),
    ],
    "reconcile_layers": [
        (JAN, 8, 7, 6, 6, 698, 710, 110),
        (FEB, 1, 1, 1, 2, 12, 12, 12),
    ],
    "late_trip_audit": [(JAN, JAN, "on time", 8, 6, 3), (FEB, JAN, "late", 1, 1, 1)],
    "weather_coverage_audit": [
        (FAIR, 2, 1, "ok", 0),
        (RAINY, 3, 1, "ok", 0),
        (IDLE, 0, 1, "no trips", 0),
        (DOUBLED, 1, 2, "conflicting", 1),
        (BLANK, 1, 0, "no weather", 0),
    ],
    "fare_component_audit": [(JAN, 1, 7, 1, 0, 2, 0), (FEB, 1, 1, 0, 0, 0, 0)],
    "refunded_revenue": [
        (FAIR, 2, 22, 0, 0),
        (RAINY, 3, 76, 1, 12),
        (DOUBLED, 1, 12, 0, 0),
        (BLANK, 1, 12, 0, 0),
    ],
    "zone_fare_outliers": [(1, 6, 10, 10, 10, 0, 1), (2, 1, 10, 10, 10, 0, 0)],
    "weather_lift_by_zone": [(1, 1, 4, 1, 2, 100), (2, 1, 0, 1, 0, -100)],
    "weather_lift_by_hour": [
        (False, 8, 1, 2, 2, 1.5, -25),
        (False, 17, 1, 2, 0, 0.5, None),
        (True, 8, 0, 0, None, None, None),
        (True, 17, 0, 0, None, None, None),
    ],
    "weather_lift_matched": [(RAINY, 3, 0, None, None), (DOUBLED, 1, 1, 2, -50)],
    "rain_threshold_sweep": [
        *((threshold, 2, 2, 1.5, 2, 100 / 3) for threshold in (0, 1, 2, 5)),
        (10, 3, 1, 2, 1, -50),
        (20, 4, 0, 1.75, None, None),
    ],
    "weather_demand_correlation": [
        ("precipitation_mm", "total_trips", 4, 1 / math.sqrt(108 * 2.75), 1 / 108),
        ("temp_avg_c", "total_trips", 4, None, None),
        ("wind_speed_kmh", "total_trips", 4, None, None),
    ],
    "weather_label_profile": [
        ("default", "Clear", 2, 3, 1.5, 34 / 3, 10),
        ("default", DRIZZLE, 2, 4, 2, 22, 8.5),
        ("with_rain", "Clear", 2, 3, 1.5, 34 / 3, 10),
        ("with_rain", "Rainy", 2, 4, 2, 22, 8.5),
    ],
    "route_weather_slowdown": [(1, 2, 1, 4, 600, 900, 50)],
    "bad_weather_spells": [
        (RAINY, RAINY, 1, 3, 2, None),
        (DOUBLED, DOUBLED, 1, 1, None, None),
    ],
    "site_monthly_weather": [("city", JAN, 4, 10, 7, 1), ("city", FEB, 1, 10, 1, 0)],
    "weather_fetch_gaps": [
        ("city", date(2023, 1, 3), date(2023, 1, 29), 27),
        ("city", date(2023, 1, 31), date(2023, 1, 31), 1),
        ("hill", date(2023, 1, 1), date.max, 2_913_539),
    ],
    "revenue_cube": [
        (month, *cell)
        for month in (JAN, "All")
        for cell in [
            (MORNING, CARD, 5, 60, 12, 4),
            (MORNING, "Cash", 1, 10, 10, 1),
            (MORNING, "All", 6, 70, 70 / 6, 4),
            (EVENING, CARD, 1, 52, 52, 1),
            (EVENING, "All", 1, 52, 52, 1),
            ("All", CARD, 6, 112, 112 / 6, 4),
            ("All", "Cash", 1, 10, 10, 1),
            ("All", "All", 7, 122, 122 / 7, 4),
        ]
    ],
    "weekday_hour_profile": [
        (1, 8, 3, 1.5, 40 / 3, 9),
        (2, 8, 3, 1.5, 40 / 3, 9),
        (2, 17, 1, 0.5, 10, 12),
    ],
    "rolling_zone_demand": [
        (1, FAIR, 1, 1, 12, 0, None),
        (1, RAINY, 3, 4, 88, 0, None),
        (1, DOUBLED, 1, 4, 88, 1, 0),
        (1, BLANK, 1, 2, 24, 3, -200 / 3),
        (2, FAIR, 1, 1, 10, 0, None),
    ],
    "zone_demand_anomalies": [
        (1, FAIR, 1, 1, 0, False),
        (1, RAINY, 3, 3, 0, True),
        (1, DOUBLED, 1, 1, 0, True),
        (2, FAIR, 1, 0.5, 0.5, False),
        (2, RAINY, 0, 0, 0, True),
        (2, DOUBLED, 0, 0.5, -0.5, True),
    ],
    "top_routes": [
        (JAN, MORNING, 1, 1, 2, 5, 60),
        (JAN, MORNING, 2, 2, 1, 1, 10),
        (JAN, EVENING, 1, 1, 2, 1, 52),
    ],
    "tip_distribution": [
        (CARD, 20, 5, 500 / 6),
        (CARD, 25, 1, 100 / 6),
        ("Cash", 0, 1, 100),
    ],
    "peak_concurrent_trips": [
        (FAIR, 2, 2, datetime(2023, 1, 2, 8, 5)),
        (RAINY, 3, 2, datetime(2023, 1, 3, 8)),
        (DOUBLED, 1, 1, datetime(2023, 1, 9, 8)),
        (BLANK, 1, 1, datetime(2023, 1, 10, 8)),
    ],
    "zone_net_flow": [
        (1, 8, 5, 1, -4),
        (2, 8, 1, 5, 4),
        (1, 17, 1, 0, -1),
        (2, 18, 0, 1, 1),
    ],
    "district_flows": [(JAN, "Old Town", "Old Town", 7, 0, 122, 100)],
    "serve_dashboard_panel": [
        (source, *cell)
        for source in ("mart", "export")
        for cell in [
            ("weather_demand_lift", "all", "lift_pct", 100 / 3, None),
            ("weather_demand_distribution", "Fair weather", "median", 1.5, None),
            ("weather_demand_distribution", "Bad weather", "median", 2, None),
            ("daily_revenue_series", "2023-01-02", "is_bad_weather_day", None, "false"),
            ("daily_revenue_series", "2023-01-03", "is_bad_weather_day", None, "true"),
            ("daily_revenue_series", "2023-01-09", "is_bad_weather_day", None, "false"),
            ("daily_revenue_series", "2023-01-09", "is_bad_weather_day", None, "true"),
            ("daily_revenue_series", "2023-01-10", "is_bad_weather_day", None, None),
        ]
    ],
}

# Filters that select the hand-computed subset for queries that return many rows even on this input.
EXPECTED_ROW_FILTERS = {
    "trip_column_profile": "column_name IN ('fare_amount', 'tip_amount')",
    "weather_lift_by_hour": "pickup_hour IN (8, 17)",
    "weather_demand_correlation": "metric = 'total_trips'",
    "serve_dashboard_panel": "column_name IN ('lift_pct', 'median', 'is_bad_weather_day')",
}

# Groups of aggregates from different queries that must reconcile to the same value.
RECONCILIATION_TOTALS = {
    "clean trips": {
        "stage_trips": "count(*)",
        "zone_daily_metrics": "sum(total_trips)",
        "late_trip_audit": "sum(clean_trips)",
        "district_flows": "sum(trips)",
        "revenue_cube": "sum(trips) / 8",
        "zone_fare_outliers": "sum(trips)",
    },
    "rejected rows": {
        "quarantine_trips": "count(*)",
        "reconcile_layers": "sum(landed_rows - staged_rows)",
    },
    "trips in the mart": {
        "daily_metrics": "sum(total_trips)",
        "weather_coverage_audit": "sum(trips + overcounted_trips)",
        "reconcile_layers": "sum(mart_trips)",
    },
    "lift": {
        "weather_demand_lift": "max(lift_pct)",
        "rain_threshold_sweep": "max(lift_pct) FILTER (WHERE threshold_mm = 5)",
    },
    "bad days": {"bad_weather_spells": "sum(days)", "weather_lift_matched": "count(*)"},
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    write_file(data_dir / "faulty_trips.parquet", [OUTLIER_TRIP])
    return write_data_dir(
        data_dir, TRIPS, INCOMING_TRIPS, WEATHER_DAYS, WEATHER_RESPONSES
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_hand_computed_rows(spark, example_dir, name):
    actual_df = QUERIES[name](spark, example_dir).filter(
        EXPECTED_ROW_FILTERS.get(name, "true")
    )
    double_flags = [dtype == "double" for _, dtype in actual_df.dtypes]
    expected = [
        [
            float(value) if is_double and value is not None else value
            for value, is_double in cells
        ]
        for cells in (zip(row, double_flags, strict=True) for row in EXPECTED[name])
    ]
    assert_same_rows(actual_df, expected)


def test_union_months_includes_only_the_two_trip_tables(spark, example_dir):
    assert QUERIES["union_months"](spark, example_dir).count() == len(TRIPS) + len(
        INCOMING_TRIPS
    )


@pytest.mark.parametrize("law", RECONCILIATION_TOTALS)
def test_totals_reconcile_across_queries(spark, odd_dir, law):
    first, *others = (
        QUERIES[name](spark, odd_dir).selectExpr(aggregate).first()[0]
        for name, aggregate in RECONCILIATION_TOTALS[law].items()
    )
    assert first and others == pytest.approx([first] * len(others))
