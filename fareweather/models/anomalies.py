"""Peer-group anomaly scoring for trips, used to detect faulty meters and overcharging."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fareweather.frames import broadcast_if_small, extend, materialize, named
from fareweather.functions.literals import double, text
from fareweather.functions.trips import minutes
from fareweather.operators.quantiles import (
    quantile,
    with_cumulative_counts,
    value_counts,
)
from fareweather.schemas import PICKUP, ROUTE

# Pseudo-count, in trips, used to shrink a group's statistics towards the next broader group.
PRIOR_PEERS = 4

# Log values are binned in 1% steps, so a peer group's histogram has at most a few hundred bins.
_BINS_PER_LOG_UNIT = 100
# Distance between the 10% and 90% quantiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


class AnomalyFeature(NamedTuple):
    """A trip feature used for anomaly scoring.

    ``value`` is compared within the first of ``peer_groups``. Each group's median and spread are
    shrunk towards those of the next, and the last group is the broadest, typically all trips. The
    spread is floored at ``least_spread`` so that fixed-price groups don't flag tiny differences.
    """

    value: str
    peer_groups: tuple[tuple[str, ...], ...]
    least_spread: float
    too_low: str
    too_high: str


_DISTANCE_BIN = "floor(ln(trip_distance) * 5)"
_DURATION_BIN = "floor(ln(duration_seconds) * 3)"

ANOMALY_FEATURES = {
    "distance": AnomalyFeature(
        "ln(trip_distance)",
        (ROUTE, ROUTE[:1], ()),
        0.15,
        "short for its route",
        "long for its route",
    ),
    "duration": AnomalyFeature(
        "ln(duration_seconds / trip_distance)",
        ((_DISTANCE_BIN, "pickup_hour"), ("pickup_hour",), ()),
        0.15,
        "fast for its distance and hour",
        "slow for its distance and hour",
    ),
    "fare": AnomalyFeature(
        "ln(fare_amount)",
        (
            ("ratecodeid", _DISTANCE_BIN, _DURATION_BIN),
            ("ratecodeid", _DISTANCE_BIN),
            (_DISTANCE_BIN,),
            (),
        ),
        0.08,
        "cheap for its distance and duration",
        "dear for its distance and duration",
    ),
    # Ignore the rate code so that selecting the wrong tariff cannot mask an overcharge.
    "price": AnomalyFeature(
        "ln(fare_amount)",
        ((*ROUTE, _DISTANCE_BIN), (_DISTANCE_BIN,), ()),
        0.15,
        "cheap for its route and distance",
        "dear for its route and distance",
    ),
    "tip": AnomalyFeature(
        "signum(tip_amount) * log1p(abs(tip_amount) / fare_amount)",
        (("payment_type",),),
        0.08,
        "low tip for its payment method",
        "high tip for its payment method",
    ),
}


def trip_anomaly_scores(clean_trips: DataFrame) -> DataFrame:
    """Score each trip's deviation from its peers. About 2 is typical; above 6 is anomalous.

    For each of ``ANOMALY_FEATURES``, ``<feature>_deviation`` is the robust z-score relative to the
    peer median, or 0 if the value is null. ``score`` is the Euclidean norm of these deviations, and
    ``main_reason`` describes the one with the largest magnitude.

    One scan computes statistics for all peer groups, and a second joins them to the trips.
    """
    peer_keys = {
        f"{name}_{level}": _peer_key(columns)
        for name, feature in ANOMALY_FEATURES.items()
        for level, columns in enumerate(feature.peer_groups)
    }
    feature_exprs = {name: feature.value for name, feature in ANOMALY_FEATURES.items()}
    trips = extend(clean_trips, **feature_exprs, **peer_keys)
    peer_stats = materialize(_compute_peer_stats(trips, list(peer_keys)))
    num_groups = peer_stats.count()
    for grouping_id, key in enumerate(peer_keys):
        stat_aliases = {f"{key}_{name}": name for name in ("median", "spread", "trust")}
        group_stats = peer_stats.filter(f"grouping = {grouping_id}").select(
            *named(**{key: "peers"}, **stat_aliases)
        )
        trips = trips.join(broadcast_if_small(group_stats, num_groups), key, "left")

    deviations = {
        f"{name}_deviation": _deviation(name, feature)
        for name, feature in ANOMALY_FEATURES.items()
    }
    scored = trips.select(
        "file_month",
        "vendorid",
        *named(pickup_at=PICKUP),
        *ROUTE,
        "trip_distance",
        *named(duration_minutes=minutes("duration_seconds")),
        "fare_amount",
        "tip_amount",
        *named(**deviations),
    )
    max_deviation = f"greatest({', '.join(f'abs({column})' for column in deviations)})"
    reason_clauses = (
        f"WHEN abs({column}) THEN if({column} < 0, {text(feature.too_low)}, {text(feature.too_high)})"
        for column, feature in zip(deviations, ANOMALY_FEATURES.values(), strict=True)
    )
    return extend(
        scored,
        score=f"sqrt({' + '.join(f'{column} * {column}' for column in deviations)})",
        main_reason=f"CASE {max_deviation} WHEN 0 THEN NULL {' '.join(reason_clauses)} END",
    )


def _peer_key(columns: tuple[str, ...]) -> str:
    """Build a hashed join key for a peer group, with null flags because xxhash64 skips nulls."""
    return (
        f"xxhash64({''.join(f'{column}, {column} IS NULL, ' for column in columns)}0)"
    )


def _compute_peer_stats(trips: DataFrame, peer_keys: list[str]) -> DataFrame:
    """Return each peer group's median, spread and shrinkage weight (``trust``).

    The ``grouping`` column is an index into ``peer_keys``.
    """
    stack_args = ", ".join(
        f"{grouping_id}, {key}, rint({key.partition('_')[0]} * {_BINS_PER_LOG_UNIT})"
        for grouping_id, key in enumerate(peer_keys)
    )
    stacked = trips.selectExpr(
        f"stack({len(peer_keys)}, {stack_args}) AS (grouping, peers, step)"
    )
    group_keys = ["grouping", "peers"]
    interdecile_range = f"({quantile('step', 0.9)} - {quantile('step', 0.1)})"
    return (
        with_cumulative_counts(
            value_counts(stacked.dropna(), group_keys, "step"), group_keys, "step"
        )
        .groupBy(*group_keys)
        .agg(
            *named(
                median=f"{quantile('step', 0.5)} / {_BINS_PER_LOG_UNIT}",
                spread=f"{interdecile_range} / {double(_NORMAL_INTERDECILE_RANGE * _BINS_PER_LOG_UNIT)}",
                # Subtract 1 so that a trip does not count as its own peer.
                trust=f"(sum(n) - 1) / (sum(n) - 1 + {PRIOR_PEERS})",
            )
        )
    )


def _deviation(name: str, feature: AnomalyFeature) -> str:
    def build_shrinkage_expr(statistic: str) -> str:
        *subgroups, root_group = (
            f"{name}_{level}" for level in range(len(feature.peer_groups))
        )
        estimate = f"{root_group}_{statistic}"
        for group in reversed(subgroups):
            estimate = f"{group}_trust * {group}_{statistic} + (1 - {group}_trust) * ({estimate})"
        return f"({estimate})"

    spread = (
        f"greatest({build_shrinkage_expr('spread')}, {double(feature.least_spread)})"
    )
    return f"coalesce(({name} - {build_shrinkage_expr('median')}) / {spread}, 0D)"
