"""Date and wall-clock arithmetic that is independent of the session time zone.

Trip timestamps are ``timestamp_ntz``. ``timestampdiff``, ``date_trunc`` and ``date_format`` would
convert them to the session time zone, shifting any that fall in a daylight saving gap.
"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800
_WEEKDAY_OF_EPOCH = 4

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Public holidays on which most workplaces close. Fixed holidays are (month, day); floating holidays
# are (month, day of week with Sunday = 0, earliest possible day of the month).
FIXED_HOLIDAYS = ((1, 1), (7, 4), (12, 25))
MOVING_HOLIDAYS = ((5, 1, 25), (9, 1, 1), (11, 4, 22))


def epoch_seconds(timestamp: str) -> str:
    """Return wall-clock seconds since the Unix epoch, dropping fractional seconds."""
    # to_unix_timestamp uses integer division, which would round pre-epoch timestamps up.
    before_epoch = (
        f"CAST({timestamp} - {_YEAR_ONE} AS bigint) - {_SECONDS_FROM_YEAR_ONE_TO_EPOCH}"
    )
    return f"if({timestamp} < {_EPOCH}, {before_epoch}, to_unix_timestamp({timestamp}))"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to ``timestamp_ntz``."""
    return f"({_EPOCH} + ({seconds}) * INTERVAL '1' SECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return f"({epoch_seconds(end)} - {epoch_seconds(start)})"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return from_epoch_seconds(
        f"{_epoch_periods(timestamp, SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR}"
    )


def calendar_date(timestamp: str) -> str:
    """Extract the date from a timestamp."""
    return f"date_from_unix_date(int({_epoch_periods(timestamp, SECONDS_PER_DAY)}))"


def start_of_day(date: str) -> str:
    """Convert a date to a timestamp at midnight."""
    return f"CAST({date} AS timestamp_ntz)"


def hour_of_day(timestamp: str) -> str:
    """Extract the hour (0 to 23) from a timestamp."""
    return f"pmod({_epoch_periods(timestamp, SECONDS_PER_HOUR)}, 24)"


def day_of_week(date: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"pmod(unix_date({date}) + {_WEEKDAY_OF_EPOCH}, 7L)"


def is_weekend(date: str) -> str:
    """Check whether a date falls on a Saturday or Sunday."""
    return f"({day_of_week(date)} IN (0, 6))"


def is_holiday(date: str) -> str:
    """Check whether a date is a public holiday or the observed Monday for a Sunday holiday."""

    def is_fixed(value: str) -> str:
        return " OR ".join(
            f"(month({value}) = {month} AND day({value}) = {day})"
            for month, day in FIXED_HOLIDAYS
        )

    is_floating = " OR ".join(
        f"(month({date}) = {month} AND {day_of_week(date)} = {weekday}"
        f" AND day({date}) BETWEEN {earliest_day} AND {earliest_day + 6})"
        for month, weekday, earliest_day in MOVING_HOLIDAYS
    )
    is_observed = f"{day_of_week(date)} = 1 AND ({is_fixed(f'date_sub({date}, 1)')})"
    return f"({is_fixed(date)} OR {is_floating} OR ({is_observed}))"


def month_key(value: str) -> str:
    """Format a date or timestamp as ``YYYY-MM``."""
    return f"left(string(date({value})), 7)"


def _epoch_periods(timestamp: str, period_seconds: int) -> str:
    """Count whole periods since the epoch, without the object allocation of ``hour`` or a cast."""
    return f"floor({epoch_seconds(timestamp)} / {period_seconds})"
