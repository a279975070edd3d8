"""Detection of outliers within each pickup zone that pass the fixed cleaning bounds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareweather.frames import (
    broadcast_if_small,
    extend,
    join_null_safe,
    materialize,
    named,
    runs_on_executors,
)
from fareweather.functions.literals import double
from fareweather.functions.numeric import total
from fareweather.operators.quantiles import (
    LOWER_FENCE,
    QUARTILES,
    UPPER_FENCE,
    with_binned_cumulative_counts,
    quartiles,
    value_counts,
)
from fareweather.schemas import ZONE, to_ddl

# Values within this tolerance of a fence are not flagged, to absorb floating-point error.
FENCE_TOLERANCE = 1e-6

_BINS_PER_LOG_UNIT = 256
_PARTS_PER_SPLIT = 1024
_CELL_SCHEMA = {
    ZONE: "bigint",
    "band": "bigint",
    "n": "bigint",
    "mean": "double",
    "variance": "double",
    "low": "double",
    "high": "double",
}
_CLIP_RESULT_SCHEMA = {
    "is_kept": "boolean",
    "needs_split": "boolean",
    "rounds": "bigint",
}


def zone_fare_outliers(clean_trips: DataFrame) -> DataFrame:
    """Compute exact fare quartiles per zone and count the fares outside the 1.5 IQR fences."""
    fare_counts = value_counts(clean_trips, [ZONE], "fare_amount")
    zone_quartiles = (
        with_binned_cumulative_counts(
            fare_counts, [ZONE], "fare_amount", band="floor(fare_amount * 16)"
        )
        .groupBy(ZONE)
        .agg(*named(trips="sum(n)", **quartiles("fare_amount")))
    )
    tolerance = double(FENCE_TOLERANCE)
    return (
        join_null_safe(fare_counts, zone_quartiles, [ZONE])
        .groupBy(ZONE, "trips", *QUARTILES)
        .agg(
            *named(
                low_outliers=total("n", f"{LOWER_FENCE} - fare_amount > {tolerance}"),
                high_outliers=total("n", f"fare_amount - {UPPER_FENCE} > {tolerance}"),
            )
        )
    )


def speed_outlier_bounds(clean_trips: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute each zone's plausible speed range by sigma clipping until convergence.

    Scanning the trips once per iteration would take dozens of scans. Instead, speeds are
    aggregated into a few thousand narrow histogram cells per zone, and all iterations run on the
    cells. The result is exact unless a fence falls inside a cell; in that case another scan splits
    the cells near that zone's fences and clipping is rerun. All zones usually converge within two
    or three scans.
    """

    def clip_zone(cells: pa.Table) -> pa.Table:
        return _clip_cells(cells, deviations)

    speeds = clean_trips.select(
        ZONE, "speed_mph", *named(band=f"floor(ln(speed_mph) * {_BINS_PER_LOG_UNIT})")
    )
    cells = _summarise_speeds(speeds)
    while True:
        clipped = materialize(
            cells.groupBy(ZONE).applyInArrow(
                clip_zone, to_ddl({**_CELL_SCHEMA, **_CLIP_RESULT_SCHEMA})
            )
        )
        to_split = clipped.filter("needs_split").select(
            ZONE, "band", *named(start="low", end="high")
        )
        split_count = to_split.count()
        if not split_count:
            break
        joined = join_null_safe(
            speeds, broadcast_if_small(to_split, split_count), [ZONE, "band"]
        )
        rebinned = extend(
            joined.filter("speed_mph BETWEEN start AND end"),
            part=f"floor((speed_mph - start) / (end - start) * {_PARTS_PER_SPLIT})",
        )
        unsplit_cells = clipped.filter("NOT needs_split").select(*_CELL_SCHEMA)
        cells = unsplit_cells.unionByName(_summarise_speeds(rebinned, "start", "part"))

    inlier_filter = "FILTER (WHERE is_kept)"
    return clipped.groupBy(ZONE).agg(
        *named(
            trips="sum(n)",
            kept_trips=f"sum(n) {inlier_filter}",
            rounds="max(rounds)",
            min_mph=f"min(low) {inlier_filter}",
            mean_mph=f"sum(n * mean) {inlier_filter} / sum(n) {inlier_filter}",
            max_mph=f"max(high) {inlier_filter}",
        )
    )


def _summarise_speeds(speeds: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate speeds into disjoint histogram cells with count, mean, variance, min and max."""
    aggs = named(
        n="count(*)",
        mean="avg(speed_mph)",
        variance="var_pop(speed_mph)",
        low="min(speed_mph)",
        high="max(speed_mph)",
    )
    return speeds.groupBy(ZONE, "band", *extra_keys).agg(*aggs).select(*_CELL_SCHEMA)


@runs_on_executors
def _clip_cells(cells: pa.Table, deviations: float) -> pa.Table:
    """Sigma-clip one zone's cells to convergence and append the ``_CLIP_RESULT_SCHEMA`` columns."""
    cells = cells.sort_by("low")
    n, mean, variance, low, high = (
        cells[column].to_numpy() for column in ("n", "mean", "variance", "low", "high")
    )
    is_inlier = np.ones(len(cells), dtype=bool)
    near_fence = np.zeros(len(cells), dtype=bool)
    is_exact, iterations = True, 0
    while True:
        zone_mean = np.average(mean[is_inlier], weights=n[is_inlier])
        mean_sq_dev = variance + (mean - zone_mean) ** 2
        threshold = (
            deviations
            * np.sqrt(np.average(mean_sq_dev[is_inlier], weights=n[is_inlier]))
            + FENCE_TOLERANCE
        )
        for fence in (zone_mean - threshold, zone_mean + threshold):
            is_exact &= not np.any(
                is_inlier & (low < high) & (low <= fence) & (fence <= high)
            )
            fence_idx = np.searchsorted(low, fence)
            near_fence[max(fence_idx - 2, 0) : fence_idx + 2] = True
        new_outliers = is_inlier & (np.abs(mean - zone_mean) > threshold)
        if not new_outliers.any():
            break
        is_inlier &= ~new_outliers
        iterations += 1
    needs_split = near_fence & (low < high) & (not is_exact)
    for column, values in zip(
        _CLIP_RESULT_SCHEMA, (is_inlier, needs_split, np.full(len(cells), iterations))
    ):
        cells = cells.append_column(column, pa.array(values))
    return cells
