"""Test sigma clipping and zone PageRank against NumPy reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from fareweather.frames import create_local_dataframe
from fareweather.operators.outliers import speed_outlier_bounds
from fareweather.operators.zone_flow import zone_flow_rank
from fareweather.plans.inputs import Inputs
from fareweather.schemas import ROUTE, ZONE
from tests import builders
from tests.builders import trip
from tests.compare import assert_same_rows, collect_rows


def compute_reference_sigma_clipping(zone_speeds):
    speeds_by_zone = defaultdict(list)
    for zone, speed in zone_speeds:
        speeds_by_zone[zone].append(speed)
    for zone, speeds in speeds_by_zone.items():
        inliers, iterations = np.array(speeds), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        yield zone, len(speeds), len(
            inliers
        ), iterations, inliers.min(), inliers.mean(), inliers.max()


def rank_by_power_iteration(routes):
    routes = [route for route in routes if None not in route]
    zone_index = {
        zone: i for i, zone in enumerate({zone for route in routes for zone in route})
    }
    trip_counts = np.zeros((len(zone_index), len(zone_index)), dtype=int)
    for origin, destination in routes:
        trip_counts[zone_index[origin], zone_index[destination]] += 1
    pickups = trip_counts.sum(axis=1)
    dropoffs = trip_counts.sum(axis=0)
    ranks = np.full(len(zone_index), 1 / len(zone_index))
    for _ in range(300):
        contributions = 0.85 * (ranks / np.maximum(pickups, 1)) @ trip_counts
        ranks = contributions + (1 - contributions.sum()) / len(zone_index)
    return [
        (zone, int(pickups[i]), int(dropoffs[i]), ranks[i])
        for zone, i in zone_index.items()
    ]


@pytest.mark.parametrize("data_dir", ["odd", "large"], indirect=True)
def test_speed_bounds_match_reference_sigma_clipping(spark, data_dir):
    clean_df = Inputs(spark, data_dir).clean
    expected = compute_reference_sigma_clipping(
        collect_rows(clean_df.select(ZONE, "speed_mph"))
    )
    assert_same_rows(speed_outlier_bounds(clean_df), expected)


def test_speed_bounds_are_exact_when_bins_are_too_coarse(spark):
    rng = random.Random(3)
    speeds = [
        *((None, 10.01 + 1e-5 * rng.paretovariate(2)) for _ in range(3000)),
        *((1, 5 + 1.5**-power * 5000) for power in range(40)),
        *((1, 5.0) for _ in range(50)),
        *((2, 12.1) for _ in range(30)),
        (3, 0.025),
    ]
    speeds_df = create_local_dataframe(
        spark, speeds, {ZONE: "bigint", "speed_mph": "double"}
    )
    expected = list(compute_reference_sigma_clipping(speeds))
    assert max(iterations for _, _, _, iterations, *_ in expected) > 10
    assert_same_rows(speed_outlier_bounds(speeds_df), expected)


@pytest.mark.parametrize("data_dir", ["odd", "medium"], indirect=True)
def test_zone_ranks_match_power_iteration(spark, data_dir):
    clean_df = Inputs(spark, data_dir).clean
    assert_same_rows(
        zone_flow_rank(clean_df),
        rank_by_power_iteration(collect_rows(clean_df.select(*ROUTE))),
    )


@pytest.mark.parametrize(
    "routes",
    [
        [
            (1, 2),
            (2, 1),
            (3, 3),
            (4, 1),
            (-7, 4),
            (None, 9),
            (9, None),
            *[(1, 5), (2, 6)] * 9,
        ],
        np.random.default_rng(1).integers(2000, size=(30_000, 2)).tolist(),
    ],
    ids=["dead ends and loops", "2,000 zones"],
)
def test_zone_ranks_match_power_iteration_on_synthetic_graphs(spark, routes):
    clean_df = builders.clean(
        spark, [trip(pulocationid=src, dolocationid=dst) for src, dst in routes]
    )
    assert_same_rows(zone_flow_rank(clean_df), rank_by_power_iteration(routes))
