"""Test scalar SQL expressions on boundary values."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fareweather.frames import create_local_dataframe
from fareweather.functions import clock, numeric, trips, weather
from fareweather.functions.literals import text
from tests.compare import collect_rows


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a SQL expression for each value of column ``x``."""

    def evaluate(expression, values, sql_type):
        df = create_local_dataframe(spark, zip(values), {"x": sql_type})
        return [result for (result,) in collect_rows(df.selectExpr(expression))]

    return evaluate


def test_rounding_uses_binary_floating_point_semantics(apply):
    values = [1.005, 0.285, 2.675, 0.125, -0.125, None]
    expected = [1.0, 0.28, 2.68, 0.13, -0.13, None]
    assert apply(numeric.round_measure("x", 2), values, "double") == expected


def test_round_half_away_from_zero_matches_decimal_arithmetic(apply):
    ties = [integer + 0.5 for integer in (*range(-20, 20), 2**51)]
    values = [
        math.nextafter(tie, target)
        for tie in ties
        for target in (-math.inf, tie, math.inf)
    ]
    values += [2.0**52 + 1, 1e300]
    expected = [
        float(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert apply(numeric.round_half_away_from_zero("x"), values, "double") == expected


def test_rounding_never_returns_negative_zero(apply):
    (rounded,) = apply(numeric.round_measure("x", 1), [-0.04], "double")
    assert math.copysign(1, rounded) == 1


def test_quotients_round_exact_ties_away_from_zero(apply):
    assert apply(numeric.rounded_quotient("x", "2", 2), [201.0, -201.0], "double") == [
        1.01,
        -1.01,
    ]


@pytest.mark.parametrize(
    "expression",
    [
        numeric.percentage("1", "x"),
        numeric.percent_change("1", "x"),
        numeric.rounded_quotient("1", "x", 1),
        trips.tip_pct("1", "x"),
        trips.speed_mph("1", "x"),
    ],
)
def test_division_by_zero_returns_null(apply, expression):
    assert apply(expression, [0.0], "double") == [None]


def test_datetime_functions_handle_dst_and_pre_epoch_timestamps(apply):
    times = [
        datetime(2023, 3, 12, 2, 30, 0, 900_000),
        datetime(2023, 11, 5, 1, 30),
        datetime(2023, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1900, 2, 28, 13, 0, 0, 1),
    ]
    epoch = datetime(1970, 1, 1)
    expected = {
        clock.epoch_seconds("x"): [(t - epoch) // timedelta(seconds=1) for t in times],
        clock.calendar_date("x"): [t.date() for t in times],
        clock.hour_of_day("x"): [t.hour for t in times],
        clock.truncate_to_hour("x"): [
            t.replace(minute=0, second=0, microsecond=0) for t in times
        ],
        clock.month_key("x"): [t.isoformat()[:7] for t in times],
        clock.day_of_week(clock.calendar_date("x")): [
            t.isoweekday() % 7 for t in times
        ],
    }
    for expression, expected_values in expected.items():
        assert apply(expression, [*times, None], "timestamp_ntz") == [
            *expected_values,
            None,
        ]


def test_flags_holidays_across_full_year(apply):
    days = [date(2023, 1, 1) + timedelta(day_offset) for day_offset in range(365)]
    flags = apply(clock.is_holiday("x"), days, "date")
    holidays = [f"{day:%m-%d}" for day, flag in zip(days, flags, strict=True) if flag]
    assert holidays == ["01-01", "01-02", "05-29", "07-04", "09-04", "11-23", "12-25"]


def test_time_of_day_labels(apply):
    hours_by_label = {
        "Late night": 6,
        "Morning rush": 4,
        "Midday": 6,
        "Evening rush": 4,
        "Night": 4,
    }
    expected = [label for label, hours in hours_by_label.items() for _ in range(hours)]
    assert apply(trips.time_of_day("x"), range(24), "bigint") == expected


def test_payment_methods(apply):
    expected = [
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Unknown",
        "Unknown",
    ]
    assert (
        apply(trips.payment_method("x"), [1, 2, 3, 4, 0, 5, None], "bigint") == expected
    )


@pytest.mark.parametrize(
    ("label", "codes"),
    [
        ("Clear", [0]),
        ("Partly cloudy", [1, 3]),
        ("Foggy / drizzle", [45, 61, 67]),
        ("Snowy", [71, 77]),
        ("Stormy", [80, 1000]),
        ("Overcast", [-1, 4, 44, 68, 70, 78, 79, None]),
    ],
)
def test_weather_labels(apply, label, codes):
    assert set(apply(weather.weather_label("x"), codes, "bigint")) == {label}


def test_with_rain_scheme_labels_rain_separately(apply):
    label_expr = weather.weather_label("x", weather.LABEL_SCHEMES["with_rain"])
    assert apply(label_expr, [60, 61, 67], "bigint") == [
        "Foggy / drizzle",
        "Rainy",
        "Rainy",
    ]


def test_bad_weather_is_heavy_rain_or_snow_and_never_null(apply):
    rain = [5.0, 5.004, None]
    assert apply(weather.is_bad_weather("x", "'Stormy'"), rain, "double") == [
        False,
        True,
        False,
    ]
    assert apply(weather.is_bad_weather("x", "'Snowy'"), rain, "double") == [
        True,
        True,
        True,
    ]


def test_string_literal_round_trips_special_characters(apply):
    value = "it's a \\' \"test\" of søl"
    assert apply(text(value), [0], "bigint") == [value]
