"""Small synthetic input tables covering all known edge cases."""

from datetime import date, timedelta
from pathlib import Path

from fareweather import schemas
from tests.builders import (
    body,
    random_trips,
    response,
    trip,
    weather_day,
    write_data_dir,
)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case tables and return the data directory path."""
    base_trips = random_trips(500)
    october_trips = [row for row in base_trips if row["file_month"] == "2023-10"]
    incoming_trips = [
        *october_trips[10:],
        *october_trips[10:13],
        *({**row, "tip_amount": None} for row in october_trips[:5]),
        trip("2023-08-30 12:00:00", file_month="2023-10"),
        trip("2023-03-12 10:00:00", fare_amount=0.0),
        *random_trips(20, "2024-01-01", days=5),
    ]
    months = ("2023-01", "2023-02", "2023-03", "2023-09", "2023-10")
    return write_data_dir(
        data_dir,
        base_trips + _build_edge_case_trips(),
        incoming_trips,
        _build_weather_days(),
        _build_weather_responses(),
        months,
    )


def _build_edge_case_trips() -> list[dict]:
    pickup = "2023-09-12 09:59:59"
    refund = {"fare_amount": -10.0, "tip_amount": -2.0, "total_amount": -12.0}
    return [
        *(trip(pickup, **{column: None}) for column in schemas.METER_RECORD),
        *(
            trip("2023-10-12 20:00:00", **{column: None})
            for column in schemas.METER_RECORD
        ),
        # Values at and just outside each boundary.
        *(
            trip(pickup, fare_amount=fare)
            for fare in (-5.0, 0.0, 2.499, 2.5, 500.0, 500.001)
        ),
        *(
            trip(pickup, trip_distance=miles)
            for miles in (0.0, 0.099, 0.1, 1.005, 100.0, 100.01)
        ),
        *(
            trip(pickup, passenger_count=passengers)
            for passengers in (0, 0.5, 1.5, 6, 7)
        ),
        *(
            trip(pickup, seconds)
            for seconds in (-60, 0, 59.9, 60, 14_400.9, 14_401, 90_000)
        ),
        trip("2023-09-12 05:00:00.900", 59.2),
        *(trip(pickup, tip_amount=tip) for tip in (-3.0, -0.001, 1.995, 1.005, 1e6)),
        *(trip(pickup, total_amount=total) for total in (0.0, 0.004, 2.675, 1e7)),
        # Duplicates, including across files and with nulls or signed zeros.
        *[trip("2023-09-20 18:00:00", pulocationid=3)] * 250,
        trip("2023-09-20 18:00:00", pulocationid=3, file_month="2023-10"),
        *[trip("2023-09-21 18:00:00", pulocationid=None, vendorid=None)] * 2,
        *(trip("2023-09-22 18:00:00", extra=zero) for zero in (0.0, -0.0)),
        trip("2023-09-23 18:00:00", extra=None, mta_tax=0.5),
        trip("2023-09-23 18:00:00", extra=0.5, mta_tax=None),
        # Fewer refunds than matching trips, more refunds than trips, and an unmatched refund.
        *[trip("2023-09-20 18:00:00", pulocationid=3, **refund)] * 2,
        *[trip("2023-09-21 18:00:00", pulocationid=None, vendorid=None, **refund)] * 3,
        trip("2023-12-24 18:00:00", **refund),
        # Midnight boundaries, DST transitions and out-of-range timestamps.
        *[trip("2023-01-01 23:50:00", 1200)] * 3,
        trip("2023-01-01 23:50:00", 600),
        trip("2023-01-02 00:10:00"),
        trip("2023-01-02 23:59:00"),
        trip("2023-03-12 01:50:00", 1200),
        trip("2023-03-12 02:30:00"),
        trip("2023-11-05 01:30:00", 3600),
        trip("1969-12-31 23:59:59.500", 59.6, file_month="2023-01"),
        trip("2031-04-09 10:00:00", file_month="2023-01"),
    ]


def _build_weather_days() -> list[dict]:
    autumn_days = [
        weather_day(
            date(2023, 9, 1) + timedelta(day_offset),
            precipitation=(0.0, 0.4, 5.0, 5.004, 12.345, 25.0, None, 1.5)[
                day_offset % 8
            ],
            weather_code=(0, 3, 4, 45, 61, 67, 70, 73, 80, 99, None)[day_offset % 11],
            temp_max_c=25.05 - day_offset / 2,
            temp_min_c=None if day_offset % 13 == 0 else -0.04,
        )
        for day_offset in range(56)
        if day_offset != 20
    ]
    return [
        *autumn_days,
        autumn_days[0],
        weather_day("2023-09-02", precipitation=9.0),
        weather_day("2022-06-01"),
        weather_day("2023-01-01", **dict.fromkeys(schemas.WEATHER_READING)),
    ]


def _build_weather_responses() -> list[dict]:
    september = {"start_date": date(2023, 9, 1)}
    other_site = {"site": "Upper Sølgré/7"}
    valid_body = body({"2023-01-02": 9.0})
    return [
        response(
            9,
            body({"2023-01-01": 0.0, "2023-01-02": 1.0, "2023-01-03": 2.0}),
            "2023-02-01",
        ),
        response(2, body({"2023-01-01": 0.0, "2023-01-02": 7.0}), "2023-08-01"),
        response(3, body({"2023-01-02": 6.0, "2023-09-21": None}), "2023-08-01"),
        response(
            4, body({"2023-09-20": 5.0, "2023-09-21": 8.0}), "2023-07-01", **september
        ),
        response(5, body({"2023-01-05": 1.0}), "2023-02-01", **other_site),
        response(6, body({}), "2023-02-02", **other_site),
        response(7, body({"a": 1.0, "b": 2.0}, time=["2023-01-05"] * 2), site="City"),
        # Intentionally invalid responses, newer than every valid one.
        response(20, valid_body, "2024-01-01", http_status=500),
        response(21, None, "2024-01-01", http_status=None),
        response(22, valid_body[:-9], "2024-01-01"),
        response(23, '{"daily": 1}', "2024-01-01"),
        response(24, body({"2023-01-02": 9.0}, weathercode=[]), "2024-01-01"),
        response(25, body({"2023-02-30": 9.0}), "2024-01-01"),
    ]
