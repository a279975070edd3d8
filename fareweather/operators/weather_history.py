"""Revision history (SCD Type 2) of daily readings from the weather archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fareweather import schemas
from fareweather.frames import extend, join_null_safe, named
from fareweather.operators.weather_responses import (
    READING_ORDER,
    flatten_days,
    parse_responses,
    filter_valid_responses,
)

MAX_SLICES = 1024

_DAY_KEYS = ("site", "weather_date")
_SLICE_KEYS = (*_DAY_KEYS, "slice")


def weather_revision_history(
    responses: DataFrame, slices: int | None = None
) -> DataFrame:
    """Return one row per site, date and run of identical readings, with its validity interval.

    A frequently polled site can have any number of readings for one date. To handle this skew,
    responses are range-partitioned by fetch order into ``slices`` of similar size (default: one
    per core). Changes are detected per slice, and only one summary row each is sorted across slices.
    """
    slices = slices or min(
        responses.sparkSession.sparkContext.defaultParallelism, MAX_SLICES
    )
    valid_responses = filter_valid_responses(parse_responses(responses))
    readings = flatten_days(
        extend(valid_responses, slice=_slice_number(responses, slices))
    ).select(
        *_SLICE_KEYS,
        *READING_ORDER,
        *named(reading=f"struct({', '.join(schemas.WEATHER_READING)})"),
    )
    changes = _detect_changes_within_slices(readings)
    # A null-safe join infers no not-null filters, so both sides reuse the same parse and shuffle.
    return (
        join_null_safe(changes, _resolve_slice_boundaries(changes), _SLICE_KEYS)
        .filter("change > 1 OR NOT continues")
        .select(
            *_DAY_KEYS,
            *named(version="versions_before + change - int(continues)"),
            "reading.*",
            *named(
                valid_from="fetched_at",
                valid_to="coalesce(next_change_at, next_slice_opens)",
            ),
        )
    )


def _slice_number(responses: DataFrame, slices: int) -> str:
    """Return SQL for a response's slice number, using range boundaries sampled from the responses."""
    sort_keys = responses.selectExpr("string(fetched_at) AS time", "request_id")
    boundaries = [
        f"(TIMESTAMP_NTZ '{fetched_at}' AS fetched_at, {request_id}L AS request_id)"
        for fetched_at, request_id in sort_keys.orderBy(xxhash64("request_id")).take(
            slices - 1
        )
    ]
    lower_bounds = f"filter(array({', '.join(boundaries)}), cut -> cut <= (fetched_at, request_id))"
    return f"size({lower_bounds})" if boundaries else "0"


def _detect_changes_within_slices(readings: DataFrame) -> DataFrame:
    """Drop consecutive duplicate readings within each slice and number the remaining rows."""
    window = f"OVER (PARTITION BY {', '.join(_SLICE_KEYS)} ORDER BY {', '.join(READING_ORDER)})"
    flagged = extend(readings, is_repeat=f"reading <=> lag(reading) {window}")
    return extend(
        flagged.filter("NOT is_repeat"),
        change=f"row_number() {window}",
        next_change_at=f"lead(fetched_at) {window}",
    )


def _resolve_slice_boundaries(changes: DataFrame) -> DataFrame:
    """Compute the per-slice metadata needed to merge versions across slice boundaries.

    Each row records whether the slice's first reading ``continues`` the previous version, the
    number of earlier versions, and the start time of the next version in a later slice.
    """
    summaries = changes.groupBy(*_SLICE_KEYS).agg(
        *named(
            changes="count(*)",
            first_reading="min_by(reading, change)",
            last_reading="max_by(reading, change)",
            first_at="min(fetched_at)",
            second_at="min(next_change_at)",
        )
    )
    day_window = f"PARTITION BY {', '.join(_DAY_KEYS)} ORDER BY slice"
    preceding = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    flagged = extend(
        summaries, continues=f"first_reading <=> lag(last_reading) OVER ({day_window})"
    )
    version_start = "if(continues, second_at, first_at)"
    return flagged.select(
        *_SLICE_KEYS,
        "continues",
        *named(
            versions_before=f"coalesce(sum(changes - int(continues)) OVER ({day_window} {preceding}), 0)",
            next_slice_opens=f"min({version_start}) OVER ({day_window} DESC {preceding})",
        ),
    )
