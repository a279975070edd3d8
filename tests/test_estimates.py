"""Test sketches, sampling and bootstrap estimates against reference results."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from fareweather.frames import create_local_dataframe
from fareweather.functions.trips import payment_method
from fareweather.operators import estimates
from fareweather.operators.quality import MEASURES
from fareweather.operators.weather_effects import weather_lift_interval
from fareweather.plans.inputs import Inputs
from fareweather.schemas import PICKUP, ROUTE
from tests import builders
from tests.builders import trip
from tests.compare import collect_rows

with_edge_case_and_large_tables = pytest.mark.parametrize(
    "data_dir", ["odd", "large"], indirect=True
)


@with_edge_case_and_large_tables
def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    clean_df = Inputs(spark, data_dir).clean
    hourly_trips = (
        clean_df.select("pickup_hour", *MEASURES.values()).toArrow().to_pandas()
    )
    hourly_trips = hourly_trips.groupby("pickup_hour")
    actual = sorted(collect_rows(estimates.approx_trip_quantiles(clean_df)))
    assert len(actual) == len(hourly_trips) * len(MEASURES) * len(estimates.PERCENTILES)
    assert actual == sorted(actual, key=lambda row: (row[0], row[1], row[4]))
    for hour, measure, percentile, trip_count, estimate in actual:
        values = hourly_trips.get_group(hour)[MEASURES[measure]]
        assert trip_count == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= trip_count * (percentile / 100 + 0.005) + 1
        assert (values <= estimate).sum() >= trip_count * (percentile / 100 - 0.005) - 1


@with_edge_case_and_large_tables
def test_route_estimates_are_within_five_percent(spark, data_dir):
    clean_df = Inputs(spark, data_dir).clean
    route_counts = defaultdict(Counter)
    for day, *route in collect_rows(clean_df.select("pickup_date", *ROUTE).dropna()):
        for period in (("day", str(day)), ("month", str(day)[:7]), ("all", "all")):
            route_counts[period][tuple(route)] += 1

    actual = collect_rows(estimates.approx_distinct_routes(clean_df))
    assert sorted(row[:2] for row in actual) == sorted(route_counts)
    for grain, period, trip_count, estimate in actual:
        assert trip_count == route_counts[grain, period].total()
        assert estimate == pytest.approx(
            len(route_counts[grain, period]), rel=0.05, abs=2
        )


@with_edge_case_and_large_tables
def test_sample_is_subset_of_input_and_weights_sum_to_stratum_sizes(spark, data_dir):
    clean_df = Inputs(spark, data_dir).clean
    columns = ("pickup_hour", payment_method("payment_type"), PICKUP, "fare_amount")
    trips = collect_rows(clean_df.selectExpr(*columns))
    stratum_sizes = Counter(row[:2] for row in trips)

    sample = collect_rows(estimates.hourly_trip_sample(clean_df))
    assert Counter(row[:4] for row in sample) <= Counter(trips)
    assert Counter(row[:2] for row in sample) == {
        key: min(n, 100) for key, n in stratum_sizes.items()
    }
    assert all(
        row[4] == stratum_sizes[row[:2]] / min(stratum_sizes[row[:2]], 100)
        for row in sample
    )
    weighted_mean_fare = sum(row[3] * row[4] for row in sample) / len(trips)
    assert weighted_mean_fare == pytest.approx(
        np.mean([row[3] for row in trips]), rel=0.1
    )


def test_sample_is_not_biased_by_row_order(spark):
    clean_df = builders.clean(
        spark, [trip(fare_amount=10.0 + n // 1000) for n in range(4000)]
    )
    sampled_fare_counts = Counter(
        row.fare_amount
        for seed in range(0, 40, 10)
        for row in estimates.hourly_trip_sample(
            clean_df, per_stratum=250, seed=seed
        ).collect()
    )
    assert list(sampled_fare_counts.values()) == pytest.approx([250] * 4, abs=55)


@pytest.mark.parametrize("data_dir", ["odd", "medium"], indirect=True)
def test_lift_interval_matches_larger_reference_bootstrap(spark, data_dir):
    mart_df = Inputs(spark, data_dir).mart
    days = collect_rows(mart_df.select("is_bad_weather_day", "total_trips"))
    fair_counts, bad_counts = (
        np.array([n for flag, n in days if flag is cohort]) for cohort in (False, True)
    )
    rng = np.random.default_rng(0)
    fair_means, bad_means = (
        rng.choice(v, (40_000, len(v))).mean(axis=1) for v in (fair_counts, bad_counts)
    )
    quantiles = np.quantile(
        (bad_means / fair_means - 1) * 100, [0.01, 0.05, 0.95, 0.99]
    )

    ((lift, ci_lower, ci_upper),) = collect_rows(weather_lift_interval(mart_df))
    assert lift == pytest.approx((bad_counts.mean() / fair_counts.mean() - 1) * 100)
    assert quantiles[0] <= ci_lower <= quantiles[1]
    assert quantiles[2] <= ci_upper <= quantiles[3]


@pytest.mark.parametrize(
    ("days", "expected"),
    [([(4, False), (5, True), (9, None)], 25.0), ([(4, False), (5, False)], None)],
)
def test_lift_interval_handles_single_day_and_missing_cohorts(spark, days, expected):
    schema = {
        "pickup_date": "date",
        "total_trips": "bigint",
        "is_bad_weather_day": "boolean",
    }
    mart_df = create_local_dataframe(
        spark, [(date(2023, 1, 1), *day) for day in days], schema
    )
    assert collect_rows(weather_lift_interval(mart_df)) == [(expected,) * 3]
