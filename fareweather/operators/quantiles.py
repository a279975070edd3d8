"""Exact quantiles for groups that are too large for a single task.

Rows are first counted per distinct value using map-side partial aggregation. Quantiles are then
derived from the cumulative counts, so no task has to hold all the rows of a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fareweather.frames import extend, join_null_safe, named
from fareweather.functions.literals import double

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
LOWER_FENCE = "(q1 - 1.5D * (q3 - q1))"
UPPER_FENCE = "(q3 + 1.5D * (q3 - q1))"


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and distinct value into column ``n``."""
    return df.groupBy(*keys, value_col).agg(*named(n="count(*)"))


def with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, counts: Sequence[str] = ("n",)
) -> DataFrame:
    """Add the inclusive cumulative sum ``<count>_so_far`` and total ``<count>_in_all`` per group.

    A single task sorts each group's distinct values, so their cardinality must be bounded, as with
    whole seconds or days. Otherwise use ``with_binned_cumulative_counts``.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    window = f"{partition_by} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return extend(
        df,
        **{f"{count}_so_far": f"sum({count}) OVER ({window})" for count in counts},
        **{
            f"{count}_in_all": f"sum({count}) OVER ({partition_by})" for count in counts
        },
    )


def with_binned_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    band: str,
    counts: Sequence[str] = ("n",),
) -> DataFrame:
    """Add the same columns as ``with_cumulative_counts``, distributing each group across tasks.

    ``band`` is a low-cardinality binning expression that must be non-decreasing in ``value_col``.
    Cumulative counts are computed within each bin, then offset by the total of the preceding bins.
    """
    binned = extend(df, band=band)
    bin_keys = [*keys, "band"]
    bin_totals = binned.groupBy(*bin_keys).agg(
        *named(**{c: f"sum({c})" for c in counts})
    )
    offsets = with_cumulative_counts(bin_totals, keys, "band", counts).select(
        *bin_keys,
        *named(**{f"{count}_below": f"{count}_so_far - {count}" for count in counts}),
        *(f"{count}_in_all" for count in counts),
    )
    bin_cumsums = with_cumulative_counts(binned, bin_keys, value_col, counts).drop(
        *(f"{c}_in_all" for c in counts)
    )
    return join_null_safe(bin_cumsums, offsets, bin_keys).select(
        *df.columns,
        *named(
            **{f"{count}_so_far": f"{count}_below + {count}_so_far" for count in counts}
        ),
        *(f"{count}_in_all" for count in counts),
    )


def quantile(value_col: str, probability: float, over: str = "") -> str:
    """Return a SQL expression that computes a quantile from the cumulative counts of ``n``.

    The expression is an aggregate, or a window expression if ``over`` is given. For n sorted
    values the quantile is at rank ``n * probability + 0.5``, clamped to 1..n and interpolated.
    This is type 5 of Hyndman and Fan (1996), as in box plots; Spark's built-in is type 7.
    """
    rank = f"least(greatest(n_in_all * {double(probability)} + 0.5D, 1), n_in_all)"
    lower = f"min(if(n_so_far >= floor({rank}), {value_col}, NULL)) {over}"
    upper = f"min(if(n_so_far >= ceil({rank}), {value_col}, NULL)) {over}"
    fraction = f"max({rank} - floor({rank})) {over}"
    return f"({lower} + {fraction} * ({upper} - {lower}))"


def quartiles(value_col: str, over: str = "") -> dict[str, str]:
    """Return SQL expressions for ``q1``, ``median`` and ``q3``; see ``quantile``."""
    return {
        name: quantile(value_col, probability, over)
        for name, probability in QUARTILES.items()
    }
