"""Parse, validate and flatten stored weather archive responses into daily readings.

A valid response is a JSON object whose ``daily`` object holds six parallel arrays. All parsing
uses ``from_json`` with explicit schemas, and each body is parsed once unless it is invalid.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    from_json,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
)

from fareweather import schemas
from fareweather.frames import extend, named
from fareweather.functions.clock import month_key
from fareweather.functions.literals import text
from fareweather.functions.weather import is_bad_weather
from fareweather.operators.staging import label_weather

# The site where the trips take place.
CITY = "city"

# Maps each response array to its output column.
ARRAY_COLUMNS = {
    "time": "weather_date",
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "precipitation_sum": "precipitation",
    "windspeed_10m_max": "wind_speed",
    "weathercode": "weather_code",
}

RESPONSE_ORDER = ("fetched_at", "request_id")
READING_ORDER = (*RESPONSE_ORDER, "position")

_ELEMENT_TYPES = {
    array: schemas.WEATHER_READING.get(column, "string")
    for array, column in ARRAY_COLUMNS.items()
}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_BODY_CHECKSUM = "sha2(body, 256)"
_IS_HTTP_SUCCESS = "coalesce(http_status < 400, false)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the typed ``daily`` arrays to each response. Supports streaming input."""
    parsed = _parse_body(responses, _struct_of_arrays(_ELEMENT_TYPES), "typed")
    is_date = (
        "length(day) = 10 AND day RLIKE '[0-9]{4}-[0-9]{2}-[0-9]{2}'"
        " AND year(try_cast(day AS date)) >= 1"
    )
    double_arrays = ", ".join(
        f"{_daily_expr('typed')}.{name}"
        for name, dtype in _ELEMENT_TYPES.items()
        if dtype == "double"
    )
    is_valid = (
        f"{_IS_HTTP_SUCCESS} AND {_matches_schema('typed')} AND {_has_equal_array_lengths('typed')}"
        f" AND forall({_daily_expr('typed')}.time, day -> {is_date})"
        f" AND forall(concat({double_arrays}), number -> number IS NULL OR abs(number) < double('inf'))"
    )
    validated = extend(
        parsed, is_valid=f"coalesce({is_valid}, false)", daily=_daily_expr("typed")
    )
    return validated.drop("typed")


def filter_valid_responses(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_responses``, with their start month as ``file_month``."""
    return parsed.filter("is_valid").select(
        "site", *named(file_month=month_key("start_date")), *RESPONSE_ORDER, "daily"
    )


def filter_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_responses``, with the first failed check as ``reason``.

    Any JSON value can be read as a string, so reparsing with more permissive schemas identifies
    the nesting level at which a body fails validation.
    """
    string_arrays_type = _struct_of_arrays(dict.fromkeys(ARRAY_COLUMNS, "string"))
    invalid_responses = _parse_body(parsed.filter("NOT is_valid"), "string", "outline")
    invalid_responses = _parse_body(invalid_responses, string_arrays_type, "arrays")
    has_arrays = " AND ".join(
        f"{_daily_expr('arrays')}.{name} IS NOT NULL" for name in ARRAY_COLUMNS
    )
    reason = f"""CASE
        WHEN NOT {_IS_HTTP_SUCCESS} THEN 'http_error'
        WHEN NOT {_matches_schema("outline")} THEN 'not_json'
        WHEN NOT ({_matches_schema("arrays")} AND {has_arrays}) THEN 'missing_array'
        WHEN NOT {_has_equal_array_lengths("arrays")} THEN 'unequal_length'
        ELSE 'bad_value'
    END"""
    return invalid_responses.select(*schemas.WEATHER_RESPONSE, *named(reason=reason))


def flatten_days(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Zip and explode the arrays from ``filter_valid_responses`` into one row per ``position``.

    With ``keep_empty``, a response with empty arrays produces one row with a null date.
    """
    explode = posexplode_outer if keep_empty else posexplode
    arrays = (
        col(f"daily.{array}").alias(column) for array, column in ARRAY_COLUMNS.items()
    )
    days = responses.select("*", explode(arrays_zip(*arrays)).alias("position", "day"))
    reading_exprs = {column: f"day.{column}" for column in schemas.WEATHER_READING}
    return extend(days, weather_date="date(day.weather_date)", **reading_exprs).drop(
        "daily", "day"
    )


def flatten_weather_json(responses: DataFrame) -> DataFrame:
    """Flatten valid responses into one row per daily reading, with source response metadata."""
    return flatten_days(filter_valid_responses(parse_responses(responses)))


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, using map-side partial aggregation."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*")


def current_readings(responses: DataFrame) -> DataFrame:
    """Return the latest reading per site and date, without filling nulls from earlier readings."""
    readings = flatten_weather_json(responses).drop("file_month")
    return latest(readings, ["site", "weather_date"], READING_ORDER).drop("position")


def site_monthly_weather(responses: DataFrame) -> DataFrame:
    """Aggregate day count, mean high, precipitation and bad-weather days by site and month."""
    return (
        label_weather(current_readings(responses))
        .groupBy("site", *named(weather_month=month_key("weather_date")))
        .agg(
            *named(
                days="count(*)",
                # Snap to zero to avoid floating-point noise of either sign when highs cancel out.
                avg_high_c="if(abs(avg(temp_max_c)) <= 1e-9, 0, avg(temp_max_c))",
                total_rain_mm="sum(precipitation)",
                bad_days=f"count_if({is_bad_weather()})",
            )
        )
    )


def weather_fetch_gaps(responses: DataFrame) -> DataFrame:
    """Return each site's requested date ranges whose latest readings are missing or incomplete.

    Each row is one request to retry. Unlike the quarantine, this excludes failures covered by
    another response and includes days with null values. Only the endpoints of requests and of
    runs of readings are sorted (a sweep line), regardless of how long the requested ranges are.
    """
    requested_ranges = responses.filter("start_date <= end_date").select(
        "site", *named(first="start_date", last="end_date", asked="1", answered="0")
    )
    complete_readings = current_readings(responses).dropna(
        subset=list(schemas.WEATHER_READING)
    )
    intervals = requested_ranges.unionByName(
        complete_readings.select(
            "site",
            *named(first="weather_date", last="weather_date", asked="0", answered="1"),
        )
    )
    endpoints_expr = (
        "stack(2, unix_date(first), 1, unix_date(last) + 1, -1) AS (day, step)"
    )
    deltas = (
        intervals.selectExpr("*", endpoints_expr)
        .groupBy("site", "day")
        .agg(*named(asked="sum(step * asked)", answered="sum(step * answered)"))
        .filter("asked != 0 OR answered != 0")
    )
    window = "OVER (PARTITION BY site ORDER BY day)"
    states = extend(
        deltas, lacks=f"sum(asked) {window} > 0 AND sum(answered) {window} = 0"
    )
    transitions = extend(states, lacked=f"lag(lacks, 1, false) {window}").filter(
        "lacks != lacked"
    )
    gaps = extend(transitions, next_day=f"lead(day) {window}").filter("lacks")
    return gaps.select(
        "site",
        *named(
            start_date="date_from_unix_date(day)",
            end_date="date_from_unix_date(next_day - 1)",
            days="bigint(next_day - day)",
        ),
    )


def _struct_of_arrays(element_types: Mapping[str, str]) -> str:
    fields = (f"{name}: array<{sql_type}>" for name, sql_type in element_types.items())
    return f"struct<{', '.join(fields)}>"


def _parse_body(responses: DataFrame, daily_type: str, alias: str) -> DataFrame:
    """Parse each body into the column ``alias``, reading its ``daily`` field as ``daily_type``."""
    # from_json ignores trailing content after the first value. To detect it, wrap the body in an
    # array followed by a sentinel, which is the second element only if the body is exactly one
    # complete value. The sentinel is a checksum of the body, so the body cannot forge it.
    prefix = text('{"items":[')
    suffix = ", ".join([text(',{"seal":"'), _BODY_CHECKSUM, text('"}]}')])
    schema = f"items array<struct<daily: {daily_type}, seal: string>>, damage string"
    parsed = from_json(expr(f"concat({prefix}, body, {suffix})"), schema, _STRICT_JSON)
    # The generator blocks predicate pushdown, which would otherwise repeat the parse in each filter.
    return responses.select("*", F.explode(F.array(parsed)).alias(alias))


def _daily_expr(alias: str) -> str:
    return f"get({alias}.items, 0).daily"


def _matches_schema(alias: str) -> str:
    """Return a SQL predicate checking that the body is exactly one JSON object matching the schema."""
    return (
        f"coalesce({alias}.damage IS NULL AND array_size({alias}.items) = 2"
        f" AND get({alias}.items, 0) IS NOT NULL AND get({alias}.items, 1).seal = {_BODY_CHECKSUM}, false)"
    )


def _has_equal_array_lengths(alias: str) -> str:
    first_size, *other_sizes = (
        f"array_size({_daily_expr(alias)}.{name})" for name in ARRAY_COLUMNS
    )
    return f"({' AND '.join(f'{first_size} = {size}' for size in other_sizes)})"
