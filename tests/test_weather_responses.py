"""Tests for validating and flattening weather responses with synthetic, mostly invalid bodies."""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest

from fareweather.operators.weather_history import weather_revision_history
from fareweather.operators.weather_responses import (
    current_readings,
    flatten_weather_json,
    filter_invalid_responses,
    parse_responses,
    filter_valid_responses,
)
from tests import builders
from tests.builders import body, response
from tests.compare import assert_same_rows, collect_rows

ONE_DAY = {"2023-01-01": 1.5}
VALID_BODY = body(ONE_DAY)

BODIES_BY_ERROR = {
    None: [
        VALID_BODY,
        f" \n{json.dumps(json.loads(VALID_BODY), indent=3, sort_keys=True)}\t",
        VALID_BODY[:-1] + ', "damage": 1, "seal": [], "items": [{"daily": 2}]}',
        body({}),
        body({"2024-02-29": None}, weathercode=[None], unknown=["x", "y"]),
        body({"2023-01-01": 1e-7}, weathercode=[-1]),
    ],
    "not_json": [
        *(None, "", " ", "null", "7", '"text"', '""', "<html></html>"),
        *(
            VALID_BODY[:-1],
            VALID_BODY + "}",
            VALID_BODY + "]",
            VALID_BODY + " x",
            VALID_BODY + VALID_BODY,
            f"{VALID_BODY},{VALID_BODY}",
        ),
        f"[{VALID_BODY}]",
        VALID_BODY + '], "x": [1',
        VALID_BODY + "]}",
        VALID_BODY + ',{"seal":"intact"}]} junk',
        VALID_BODY
        + f',{{"seal":"{hashlib.sha256(VALID_BODY.encode()).hexdigest()}"}}]}} junk',
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("1.5", "NaN"),
        VALID_BODY.replace("1.5", "01.5"),
        VALID_BODY.replace("1.5", "1.5,"),
        body(ONE_DAY, weathercode=["n/a"])[:-1],
    ],
    "missing_array": [
        *("{}", '{"daily": null}', '{"daily": []}', '{"daily": ""}', '{"daily": {}}'),
        json.dumps({"daily": json.dumps(json.loads(VALID_BODY)["daily"])}),
        json.dumps({"daily": [json.loads(VALID_BODY)["daily"]]}),
        VALID_BODY.replace('"daily"', '"Daily"'),
        VALID_BODY.replace("weathercode", "WeatherCode"),
        *(
            body(ONE_DAY, weathercode=value)
            for value in (None, 0, "", "[0]", {"a": [0]})
        ),
        body(ONE_DAY, time=[], precipitation_sum=["x"], weathercode=None),
    ],
    "unequal_length": [
        body(ONE_DAY, time=[]),
        body(ONE_DAY, windspeed_10m_max=[1.0, None]),
        body(ONE_DAY, weathercode=["x", [1]]),
    ],
    "bad_value": [
        *(
            VALID_BODY.replace("1.5", overflow_value)
            for overflow_value in ("1e999", "-1e999")
        ),
        *(
            body(ONE_DAY, time=[day])
            for day in (
                None,
                20230101,
                "2023-02-29",
                "2023-1-1",
                "2023-01-01\n",
                "2023-01-01T00",
            )
        ),
        body(ONE_DAY, time=["0000-01-01"]),
        *(
            body(ONE_DAY, precipitation_sum=[mm])
            for mm in ("1.5", "NaN", "", True, [1.5], {})
        ),
        *(body(ONE_DAY, weathercode=[code]) for code in ("3", 3.5, False)),
    ],
}


@pytest.mark.parametrize("reason", BODIES_BY_ERROR)
def test_validation_assigns_expected_rejection_reason(spark, reason):
    bodies = BODIES_BY_ERROR[reason]
    parsed_df = parse_responses(
        builders.responses(spark, map(response, range(len(bodies)), bodies))
    )
    errors = {
        row.request_id: row.reason
        for row in filter_invalid_responses(parsed_df).collect()
    }
    assert [(text, errors.get(i)) for i, text in enumerate(bodies)] == [
        (text, reason) for text in bodies
    ]
    assert filter_valid_responses(parsed_df).count() == len(bodies) - len(errors)


def test_http_error_takes_precedence_over_other_reasons(spark):
    cases = [(399, VALID_BODY), (400, VALID_BODY), (None, VALID_BODY), (502, "<html>")]
    rows = [
        response(i, text, http_status=status) for i, (status, text) in enumerate(cases)
    ]
    invalid_df = filter_invalid_responses(
        parse_responses(builders.responses(spark, rows))
    )
    assert_same_rows(
        invalid_df.select("request_id", "reason"),
        [(i, "http_error") for i in (1, 2, 3)],
    )


def test_arrays_are_zipped_by_position(spark):
    text = body({"2023-01-31": None, "2023-02-01": 0.125}, weathercode=[73, None])
    daily_df = flatten_weather_json(builders.responses(spark, [response(1, text)]))
    assert collect_rows(daily_df.drop("site", "fetched_at", "request_id")) == [
        ("2023-01", 0, date(2023, 1, 31), 10.0, 4.0, None, 12.5, 73),
        ("2023-01", 1, date(2023, 2, 1), 10.0, 4.0, 0.125, 12.5, None),
    ]


def test_deduplication_keeps_latest_reading_including_nulls(spark):
    duplicate_day_body = body({"a": 3.0, "b": None}, time=["2023-01-01"] * 2)
    rows = [
        response(9, VALID_BODY, "2023-02-01"),
        response(1, VALID_BODY),
        response(2, duplicate_day_body),
    ]
    current_df = current_readings(builders.responses(spark, rows))
    assert collect_rows(current_df.select("request_id", "precipitation")) == [(2, None)]


@pytest.mark.parametrize("slices", [1, 7, 120, 1000])
def test_revision_history_for_hot_key_matches_single_pass_reference(spark, slices):
    rng = random.Random(5)
    polls = sorted(
        (
            datetime(2023, 2, 1) + timedelta(hours=6 * rng.randrange(200)),
            request_id,
            rain,
        )
        for request_id, rain in enumerate(
            rng.choices([1.0, 2.0, None], [8, 1, 1], k=200)
        )
    )
    rows = [
        response(request_id, body({"2023-01-01": rain}), str(ts))
        for ts, request_id, rain in polls
    ]
    versions = [
        (rain, next(group)[0])
        for rain, group in groupby(polls, key=lambda poll: poll[2])
    ]
    end_times = [ts for _, ts in versions[1:]] + [None]

    history_df = weather_revision_history(builders.responses(spark, rows), slices)
    assert_same_rows(
        history_df.select("version", "precipitation", "valid_from", "valid_to"),
        [(i + 1, *version, end_times[i]) for i, version in enumerate(versions)],
    )
