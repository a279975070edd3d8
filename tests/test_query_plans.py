"""Test the physical plan properties that determine whether queries scale to very large inputs."""

import re

import pytest

from fareweather.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from fareweather.jobs.loading import store_trips_by_date
from fareweather.operators.weather_history import weather_revision_history
from fareweather.operators.weather_responses import current_readings
from fareweather.plans.catalog import get_all_queries
from fareweather.plans.inputs import Inputs
from fareweather.session import session_settings
from fareweather.sources.tables import TRIPS_BY_DATE, Partitioning, Table
from tests import builders
from tests.builders import trip
from tests.compare import assert_same_rows, collect_rows
from tests.faults import data_files

ONE_SCAN_QUERIES = """
    approx_distinct_routes approx_trip_quantiles bad_weather_spells card_share_series
    daily_revenue_series daypart_averages fare_component_audit headline_kpis hourly_payment_profile
    late_trip_audit peak_concurrent_trips precipitation_vs_demand rain_threshold_sweep
    reconcile_layers refunded_revenue revenue_cube rolling_zone_demand route_weather_slowdown
    split_by_weather tip_distribution top_routes trip_column_profile weather_coverage_audit
    weather_demand_correlation weather_demand_distribution weather_demand_lift
    weather_label_profile weather_lift_by_hour weather_lift_matched weekday_hour_profile
    zone_fare_outliers zone_net_flow net_daily_revenue
""".split()


def get_final_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def find_trip_scans(plan):
    return re.findall(r"FileScan parquet.*taxi_trips.*", plan)


@pytest.mark.parametrize("name", ONE_SCAN_QUERIES)
def test_query_scans_trips_once_without_python_udfs_or_cross_joins(
    spark, small_dir, name
):
    plan = get_final_plan(get_all_queries()[name](spark, small_dir))
    assert len(find_trip_scans(plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_mart_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(Inputs(spark, small_dir).mart)
    (scan,) = find_trip_scans(plan)
    assert "GreaterThanOrEqual(fare_amount,2.5)" in scan
    assert scan.partition("ReadSchema")[2].count(",") == 7
    assert "partial_sum" in plan


@pytest.mark.parametrize("operator", [current_readings, weather_revision_history])
def test_response_bodies_are_parsed_once(spark, small_dir, operator):
    assert (
        get_final_plan(operator(Inputs(spark, small_dir).responses)).count("from_json(")
        == 1
    )


def test_skewed_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, warehouse
):
    columns = {"day": "string", "n": "bigint"}
    table = Table("staging", "skewed", columns, Partitioning("day"), cluster_by=("n",))
    skewed_df = spark.range(0, 600_000, numPartitions=12).selectExpr(
        "if(id < 100, 'quiet', 'hot') AS day", "1 AS n"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        warehouse.replace(table, skewed_df)
    assert len(data_files(f"{warehouse.location(table)}/day=hot")) >= 4
    assert len(data_files(f"{warehouse.location(table)}/day=quiet")) == 1


def test_only_skewed_date_partitions_are_salted(spark, warehouse):
    seed_df = builders.landed(
        spark, [trip("2023-01-01"), trip("2023-01-02", vendorid=400_000)]
    )
    skewed_df = seed_df.selectExpr("*", "explode(sequence(1, vendorid)) AS number")
    stored_df = store_trips_by_date(
        warehouse, skewed_df.withColumn("tip_amount", skewed_df.number / 100)
    )
    assert stored_df.count() == 400_001
    partition_prefix = f"{warehouse.location(TRIPS_BY_DATE)}/pickup_date="
    assert len(data_files(f"{partition_prefix}2023-01-01")) == 1
    assert len(data_files(f"{partition_prefix}2023-01-02")) > 1


def test_large_dataframe_gets_no_broadcast_hint(spark):
    df = spark.range(1)
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS + 1) is df


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_trips",
        "speed_outlier_bounds",
        "trip_anomaly_scores",
        "zone_fare_outliers",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, odd_dir, monkeypatch, name):
    query = get_all_queries()[name]
    expected = collect_rows(query(spark, odd_dir))
    monkeypatch.setattr("fareweather.frames.MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, odd_dir), expected)
