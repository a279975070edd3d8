"""SQL expressions for derived trip columns."""

from fareweather.functions.clock import SECONDS_PER_HOUR
from fareweather.functions.literals import LabelRanges, label_by_range

CARD_PAYMENT = 1
PAID_BY_CARD = f"payment_type = {CARD_PAYMENT}"

# Labels for the taximeter's payment codes.
PAYMENT_METHODS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
OTHER_PAYMENT_METHOD = "Unknown"

# Pickup hour range for each daypart.
DAYPARTS: LabelRanges = {
    "Morning rush": (6, 9),
    "Midday": (10, 15),
    "Evening rush": (16, 19),
    "Night": (20, 23),
}
OTHER_DAYPART = "Late night"


def payment_method(code: str) -> str:
    """Map a payment code to its label; null and unmapped codes become 'Unknown'."""
    ranges = {label: (value, value) for value, label in PAYMENT_METHODS.items()}
    return label_by_range(code, ranges, OTHER_PAYMENT_METHOD)


def time_of_day(hour: str) -> str:
    """Map an hour to its daypart label."""
    return label_by_range(hour, DAYPARTS, OTHER_DAYPART)


def minutes(seconds: str) -> str:
    """Convert seconds to unrounded minutes."""
    return f"(({seconds}) / 60D)"


def speed_mph(miles: str, seconds: str) -> str:
    """Return the unrounded average speed in mph, or null if the duration is 0."""
    return f"try_divide({miles}, ({seconds}) / {SECONDS_PER_HOUR}D)"


def tip_pct(tip: str, fare: str) -> str:
    """Return the tip as an unrounded percentage of the fare, or null if the fare is 0."""
    return f"(try_divide({tip}, {fare}) * 100D)"
