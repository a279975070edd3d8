"""Joins and group aggregations that use salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fareweather.frames import MAX_BROADCAST_ROWS, extend, named

# One salt per bit of a long, so a key's salts fit in one bitmask. Both sides of the salted joins
# are freshly shuffled, so adaptive query execution can split any partition that is still skewed.
NUM_SALTS = 64

_SALT_BITMASK_EXPR = "bit_or(shiftleft(1L, _salt))"


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    **aggregations: str,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    ``salt_by`` is the column hashed to derive the salt, and should vary within a group. Rows with a
    null key are dropped, as are groups whose aggregates do not satisfy ``having``.
    """
    salted_df = _add_salt(df, salt_by)
    agg_df = (
        salted_df.groupBy(*keys)
        .agg(*named(**aggregations, _salts=_SALT_BITMASK_EXPR))
        .filter(having)
    )
    return salted_df.join(_explode_salts(agg_df), [*keys, "_salt"]).drop("_salt")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_row_count: int,
    key: str,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a narrow lookup table with unique keys: broadcast if small enough, otherwise salted."""
    if lookup_row_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    salted_df = _add_salt(df, salt_by)
    matched_df = (
        salted_df.groupBy(key)
        .agg(*named(_salts=_SALT_BITMASK_EXPR))
        .join(lookup_df, key)
    )
    return salted_df.join(_explode_salts(matched_df), [key, "_salt"], how).drop("_salt")


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return extend(df, _salt=f"int(pmod(xxhash64({salt_by}), {NUM_SALTS}))")


def _explode_salts(df: DataFrame) -> DataFrame:
    salt_expr = f"explode(filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1))"
    return extend(df, _salt=salt_expr).drop("_salts")
