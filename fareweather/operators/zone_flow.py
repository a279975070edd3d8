"""Taxi flow metrics between zones and districts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareweather.frames import broadcast_if_small, extend, materialize, named
from fareweather.functions.clock import hour_of_day, month_key
from fareweather.functions.literals import double
from fareweather.functions.numeric import percentage, total
from fareweather.operators.cleaning import HAS_ROUTE
from fareweather.schemas import DROPOFF, ROUTE

# Power iteration steps per checkpoint. Convergence is checked after each checkpoint.
_STEPS_PER_CHECKPOINT = 4


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Count pickups, dropoffs and net inflow by zone and hour of day.

    A positive ``net_inflow`` indicates a surplus of empty cabs, and a negative one a shortage.
    Dropoffs are counted by dropoff hour, not pickup hour.
    """
    pickup_values = "pulocationid, pickup_hour, 1, 0"
    dropoff_values = f"dolocationid, {hour_of_day(DROPOFF)}, 0, 1"
    return (
        trips.filter(HAS_ROUTE)
        .selectExpr(
            f"stack(2, {pickup_values}, {dropoff_values}) AS (zone_id, hour_of_day, leaving, arriving)"
        )
        .groupBy("zone_id", "hour_of_day")
        .agg(
            *named(
                pickups="sum(leaving)",
                dropoffs="sum(arriving)",
                net_inflow="sum(arriving) - sum(leaving)",
            )
        )
    )


def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips, airport trips and revenue by origin and destination district.

    The district is null if the zone is null, missing from ``zones`` or has no district. Trips are
    pre-aggregated by route before the zone lookup, so busy zones do not skew the join.
    """
    routes = trips.groupBy(*named(pickup_month=month_key("pickup_date")), *ROUTE).agg(
        *named(n="count(*)", paid="sum(total_amount)")
    )
    for prefix, zone_key in zip(("from", "to"), ROUTE, strict=True):
        columns = {
            zone_key: "zone_id",
            f"{prefix}_district": "district",
            f"{prefix}_airport": "is_airport",
        }
        routes = routes.join(zones.select(*named(**columns)), zone_key, "left")
    flows = routes.groupBy("pickup_month", "from_district", "to_district").agg(
        *named(
            trips="sum(n)",
            airport_trips=total("n", "from_airport OR to_airport"),
            revenue="sum(paid)",
        )
    )
    origin_total = "sum(trips) OVER (PARTITION BY pickup_month, from_district)"
    return extend(flows, pct_of_origin=percentage("trips", origin_total))


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each zone's long-run share of cabs, assuming each trip starts at the last dropoff.

    This is weighted PageRank: a cab follows a trip with probability ``damping`` and otherwise
    teleports to a random zone. Power iteration runs over the route table until the L1 change in
    ranks is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "The probability of following a trip must be at least 0 and below 1"
        )
    routes = materialize(
        trips.filter(HAS_ROUTE)
        .groupBy(*named(origin="pulocationid", destination="dolocationid"))
        .agg(*named(trips="count(*)"))
    )
    endpoints_expr = "stack(2, origin, trips, 0L, destination, 0L, trips)"
    zones = materialize(
        routes.selectExpr(f"{endpoints_expr} AS (zone_id, leaving, arriving)")
        .groupBy("zone_id")
        .agg(*named(pickups="sum(leaving)", dropoffs="sum(arriving)"))
    )
    num_zones = max(zones.count(), 1)
    transitions = materialize(
        _compute_transition_probabilities(routes, zones, num_zones, damping)
    )

    ranks = zones.select("zone_id", *named(share=double(1 / num_zones)))
    while True:
        next_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            next_ranks = (
                transitions.join(
                    broadcast_if_small(next_ranks, num_zones + 1),
                    expr("origin <=> zone_id"),
                )
                .groupBy(*named(zone_id="destination"))
                .agg(*named(share="sum(share * chance)"))
            )
        combined_ranks = extend(next_ranks, moved="share").unionByName(
            ranks.select("zone_id", *named(share="0D", moved="-share"))
        )
        ranks = materialize(
            combined_ranks.groupBy("zone_id").agg(
                *named(share="sum(share)", moved="sum(moved)")
            )
        )
        l1_delta, zone_rank_sum = ranks.selectExpr(
            total("abs(moved)"), total("share", "zone_id IS NOT NULL")
        ).first()
        if l1_delta <= tolerance:
            normalized_share = named(
                long_run_share=f"try_divide(share, {double(zone_rank_sum)})"
            )
            return zones.join(ranks.select("zone_id", *normalized_share), "zone_id")


def _compute_transition_probabilities(
    routes: DataFrame, zones: DataFrame, num_zones: int, damping: float
) -> DataFrame:
    """Return the transition probability for each origin-destination edge.

    Teleports pass through a virtual null zone that links uniformly to all zones. This needs two
    edges per zone instead of one per pair of zones, and preserves the zones' relative shares.
    """
    route_edges = routes.join(zones, expr("origin = zone_id")).select(
        "origin", "destination", *named(chance=f"{double(damping)} * trips / pickups")
    )
    teleport_out = f"zone_id, NULL, if(pickups = 0, 1D, {double(1 - damping)})"
    teleport_in = f"NULL, zone_id, {double(1 / num_zones)}"
    return route_edges.unionByName(
        zones.selectExpr(
            f"stack(2, {teleport_out}, {teleport_in}) AS (origin, destination, chance)"
        )
    )
