"""Render Python values and lookup tables as SQL expressions."""

from collections.abc import Mapping, Sequence

# Inclusive range for each label; an upper bound of None means unbounded.
LabelRanges = Mapping[str, tuple[int, int | None]]


def text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double(value: float) -> str:
    """Format a number as a double literal; Spark SQL would parse a bare ``2.5`` as a decimal."""
    return f"{float(value)!r}D"


def lookup_by_index(index: str, values: Sequence[str]) -> str:
    """Look up an element of ``values`` by its zero-based ``index``."""
    return f"string(get(array({', '.join(map(text, values))}), {index}))"


def label_by_range(value: str, ranges: LabelRanges, default: str) -> str:
    """Return the first matching range's label, or ``default`` if ``value`` is null or unmatched."""
    branches = []
    for label, (low, high) in ranges.items():
        condition = f">= {low}" if high is None else f"BETWEEN {low} AND {high}"
        branches.append(f"WHEN ({value}) {condition} THEN {text(label)}")
    return f"CASE {' '.join(branches)} ELSE {text(default)} END"
