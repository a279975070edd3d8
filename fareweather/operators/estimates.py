"""Approximate aggregations and sampling for inputs too large to justify exact computation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fareweather.frames import extend, named
from fareweather.functions.clock import month_key
from fareweather.functions.literals import double
from fareweather.functions.trips import payment_method
from fareweather.operators.cleaning import HAS_ROUTE
from fareweather.operators.quality import MEASURES
from fareweather.schemas import PICKUP, ROUTE

PERCENTILES = (25, 50, 75, 95, 99)


def approx_trip_quantiles(
    clean_trips: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 4096,
) -> DataFrame:
    """Estimate percentiles of fare, distance and duration for each pickup hour.

    Each estimate is a real value, taken from a KLL sketch. At the default size its rank is off by
    about 0.1% of the hour's trips at most.
    """
    sketches = {
        measure: f"kll_sketch_agg_double(double({column}), {sketch_size})"
        for measure, column in MEASURES.items()
    }
    stack_args = ", ".join(
        f"{percentile}L, trips, kll_sketch_get_quantile_double(sketch, {double(percentile / 100)})"
        for percentile in percentiles
    )
    return (
        clean_trips.groupBy("pickup_hour")
        .agg(*named(trips="count(*)", **sketches))
        .unpivot(["pickup_hour", "trips"], list(sketches), "measure", "sketch")
        .selectExpr(
            "pickup_hour",
            "measure",
            f"stack({len(percentiles)}, {stack_args}) AS (pct_level, trips, estimate)",
        )
    )


def approx_distinct_routes(
    clean_trips: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct route count per day, per month and overall.

    One HyperLogLog sketch is built per day and merged for the coarser grains. With 14 bits the
    standard error is 0.8%.
    """
    route_hash = f"xxhash64({', '.join(ROUTE)})"
    daily_sketches = (
        clean_trips.filter(HAS_ROUTE)
        .groupBy("pickup_date")
        .agg(
            *named(
                day_trips="count(*)",
                sketch=f"hll_sketch_agg({route_hash}, {precision_bits})",
            )
        )
    )
    periods = f"map('day', string(pickup_date), 'month', {month_key('pickup_date')}, 'all', 'all')"
    return (
        daily_sketches.selectExpr("*", f"explode({periods}) AS (grain, period)")
        .groupBy("grain", "period")
        .agg(
            *named(
                trips="sum(day_trips)",
                routes="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def hourly_trip_sample(
    clean_trips: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of ``per_stratum`` trips per pickup hour and payment method.

    ``weight`` is the number of trips each sampled row represents. Each trip gets a random key and
    the smallest keys are selected. Following Meng (2013), keys above a threshold are filtered out
    before the shuffle; the probability of undersampling a stratum is below 1e-20.
    """
    strata = ["pickup_hour", "payment_method"]
    trips = clean_trips.select(
        "pickup_hour",
        *named(payment_method=payment_method("payment_type"), pickup_at=PICKUP),
        "fare_amount",
    )
    # Safe to broadcast: at most 120 rows (24 hours x 5 payment methods).
    stratum_sizes = broadcast(
        trips.groupBy(*strata).agg(*named(stratum_trips="count(*)"))
    )
    candidates = (
        extend(trips, lot=f"rand({seed})")
        .join(stratum_sizes, strata)
        .filter(f"lot * stratum_trips <= {2 * per_stratum + 100}")
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(strata)} ORDER BY lot)"
    weight_expr = f"stratum_trips / least(stratum_trips, {per_stratum})"
    return (
        extend(candidates, place=rank_expr)
        .filter(f"place <= {per_stratum}")
        .select(*trips.columns, *named(weight=weight_expr))
    )
