"""SQL expressions for columns derived from daily weather readings."""

from fareweather.functions.literals import LabelRanges, label_by_range, text

SNOW_LABEL = "Snowy"

# Condition labels by WMO weather code. Rain (61 to 67) is reported as fog/drizzle.
DEFAULT_LABELS: LabelRanges = {
    "Clear": (0, 0),
    "Partly cloudy": (1, 3),
    "Foggy / drizzle": (45, 67),
    SNOW_LABEL: (71, 77),
    "Stormy": (80, None),
}
OTHER_LABEL = "Overcast"

LABEL_SCHEMES: dict[str, LabelRanges] = {
    "default": DEFAULT_LABELS,
    "with_rain": {"Rainy": (61, 67), **DEFAULT_LABELS},
}

# Daily precipitation above this threshold, in millimetres, counts as bad weather.
HEAVY_RAIN_MM = 5


def weather_label(code: str, labels: LabelRanges = DEFAULT_LABELS) -> str:
    """Map a weather code to its label; null and unmapped codes become 'Overcast'."""
    return label_by_range(code, labels, OTHER_LABEL)


def is_snowy(label: str) -> str:
    """Check whether a weather label indicates snow."""
    return f"({label} = {text(SNOW_LABEL)})"


def is_bad_weather(
    precipitation: str = "precipitation",
    label: str = "weather_label",
    threshold_mm: float | str = HEAVY_RAIN_MM,
) -> str:
    """Check whether a day has heavy rain or snow, treating each null condition as false."""
    return f"coalesce({precipitation} > {threshold_mm} OR {is_snowy(label)}, false)"


def temp_midpoint(high: str, low: str) -> str:
    """Return the unrounded midpoint of the daily high and low, or null if either is null."""
    return f"(({high} + {low}) / 2D)"
