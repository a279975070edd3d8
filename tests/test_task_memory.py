"""Check that per-task memory stays bounded as the input grows, even in an untuned session."""

import pytest

from fareweather.frames import count_rows_by_key, union_all
from fareweather.jobs.landing import overwrite_landed_months, land_trip_files
from fareweather.jobs.loading import load_raw_trips
from fareweather.operators.audits import duplicate_trips
from fareweather.plans.catalog import get_all_queries
from fareweather.plans.inputs import Inputs
from fareweather.session import session_settings
from fareweather.sources.streams import read_trip_stream
from fareweather.sources.tables import DISTINCT_TRIPS, RAW_TRIPS, Partitioning, Table
from fareweather.sources.trip_files import read_trip_folder
from fareweather.streaming.sinks import await_all
from fareweather.streaming.trips import stream_dedupe_trips
from tests import builders
from tests.builders import trip
from tests.compare import assert_same_rows
from tests.tasks import collect_task_metrics

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MONTHS = ("2023-01", "2023-02")
MANY_MONTHS = tuple(f"{2022 + n // 12}-{n % 12 + 1:02}" for n in range(17))
TRIPS_PER_MONTH = 50
ROWS_PER_TASK = 5_000
UNIQUE_TRIP_COUNT = 30_000
DUPLICATE_TRIP_COUNT = 60_000


@pytest.fixture
def untuned(spark):
    """Yield the session with Spark's default setting for concurrent output file writers."""
    original_max_writers = spark.conf.get(MAX_WRITERS_CONFIG_KEY)
    spark.conf.unset(MAX_WRITERS_CONFIG_KEY)
    yield spark
    spark.conf.set(MAX_WRITERS_CONFIG_KEY, original_max_writers)


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    """Create a data directory with trips from different months interleaved in one file."""
    trips = [
        trip(f"{month}-02", vendorid=n)
        for n in range(TRIPS_PER_MONTH)
        for month in MONTHS
    ]
    return builders.write_data_dir(
        tmp_path_factory.mktemp("mixed"), trips, trips, months=MONTHS
    )


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    """Create a data directory where one file interleaves more months than a task's writer limit."""
    trips = [
        trip(f"{m}-02", vendorid=n) for n in range(TRIPS_PER_MONTH) for m in MANY_MONTHS
    ]
    return builders.write_data_dir(
        tmp_path_factory.mktemp("history"), trips, months=MANY_MONTHS
    )


@pytest.fixture
def repeated_trips(spark, monkeypatch):
    """Build unique trips for many tasks, a hot key, and duplicates with nulls or signed zeros."""
    monkeypatch.setattr("fareweather.frames.ROWS_PER_TASK", ROWS_PER_TASK)
    duplicate_pairs = [
        trip(total_amount=1.0, extra=0.0),
        trip(total_amount=1.0, extra=-0.0, file_month="2023-02"),
        *[trip(total_amount=2.0, tpep_pickup_datetime=None, file_month="2023-02")] * 2,
    ]
    base_trip_df = builders.landed(spark, [trip()]).drop("vendorid")
    vendors_df = spark.range(UNIQUE_TRIP_COUNT + DUPLICATE_TRIP_COUNT).selectExpr(
        f"least(id, {UNIQUE_TRIP_COUNT}) AS vendorid"
    )
    return union_all(
        [builders.landed(spark, duplicate_pairs), vendors_df.crossJoin(base_trip_df)]
    )


def assert_trips_are_streamed(spark, action):
    write_tasks = [
        task
        for task in collect_task_metrics(spark, action)
        if task.rows_written >= TRIPS_PER_MONTH
    ]
    assert {task.peak_bytes for task in write_tasks} == {0}


@pytest.mark.parametrize(
    "name",
    [
        "stream_reissued_months",
        "full_refresh",
        "ingest_new_files",
        "stream_daily_corrections",
        "stream_daily_metrics",
        "stream_quality_profile",
        "stream_trip_weather_join",
        "stream_zone_demand",
    ],
)
def test_trip_files_are_written_without_buffering(untuned, mixed_dir, name):
    assert_trips_are_streamed(
        untuned, lambda: get_all_queries()[name](untuned, mixed_dir)
    )


def test_custom_writer_limit_is_preserved_without_data_loss(untuned, mixed_dir):
    untuned.conf.set(MAX_WRITERS_CONFIG_KEY, "1")
    stored_df = get_all_queries()["stream_reissued_months"](untuned, mixed_dir)
    counts = dict(stored_df.groupBy("file_month").count().collect())
    assert counts == dict.fromkeys(MONTHS, TRIPS_PER_MONTH)
    assert untuned.conf.get(MAX_WRITERS_CONFIG_KEY) == "1"


def test_requested_months_are_landed_without_buffering(untuned, mixed_dir, tmp_path):
    inputs = Inputs(untuned, mixed_dir)
    landing_dir = str(tmp_path)
    assert_trips_are_streamed(
        untuned,
        lambda: land_trip_files(inputs.landed, inputs.catalog, landing_dir, MONTHS),
    )


def test_raw_trips_are_loaded_and_reloaded_without_buffering(
    untuned, mixed_dir, warehouse
):
    landed_df = Inputs(untuned, mixed_dir).landed
    for _ in range(2):
        assert_trips_are_streamed(untuned, lambda: load_raw_trips(warehouse, landed_df))


def test_long_history_is_refreshed_without_buffering(untuned, history_dir):
    def refresh_and_verify():
        mart_df = get_all_queries()["full_refresh"](untuned, history_dir)
        daily_counts = sorted(
            (str(row.pickup_date), row.total_trips) for row in mart_df.collect()
        )
        assert daily_counts == [
            (f"{month}-02", TRIPS_PER_MONTH) for month in MANY_MONTHS
        ]

    assert_trips_are_streamed(untuned, refresh_and_verify)


def test_long_history_is_landed_unchanged_without_buffering(
    untuned, history_dir, tmp_path
):
    inputs = Inputs(untuned, history_dir)
    landing_dir = str(tmp_path)

    def land_and_verify():
        report = land_trip_files(inputs.landed, inputs.catalog, landing_dir)
        assert report == [(month, "landed", TRIPS_PER_MONTH) for month in MANY_MONTHS]

    assert_trips_are_streamed(untuned, land_and_verify)
    assert_same_rows(read_trip_folder(untuned, landing_dir), inputs.landed)


def test_many_months_are_overwritten_and_reloaded_without_buffering(
    untuned, history_dir, warehouse, tmp_path
):
    landing_dir = f"{tmp_path}/landing"
    history_df = Inputs(untuned, history_dir).landed
    stale_trips = [trip(f"{month}-03") for month in (MANY_MONTHS[0], MANY_MONTHS[-1])]

    def land_and_load(trips_df):
        overwrite_landed_months(trips_df, landing_dir)
        load_raw_trips(warehouse, read_trip_folder(untuned, landing_dir))

    land_and_load(builders.landed(untuned, stale_trips))
    assert_trips_are_streamed(untuned, lambda: land_and_load(history_df))
    assert_same_rows(warehouse.read(RAW_TRIPS), history_df.select(*RAW_TRIPS.columns))


def test_duplicate_detection_keeps_task_size_bounded(spark, repeated_trips):
    def verify_duplicates():
        duplicates = duplicate_trips(repeated_trips).orderBy("total_amount").collect()
        assert [row[4:] for row in duplicates] == [
            (1.0, 2, 2, "2023-01"),
            (2.0, 2, 1, "2023-02"),
            (12.0, DUPLICATE_TRIP_COUNT, 1, "2023-01"),
        ]

    assert (
        max(
            task.rows_from_shuffle
            for task in collect_task_metrics(spark, verify_duplicates)
        )
        <= ROWS_PER_TASK
    )


def test_deduplicating_small_batch_against_large_table_keeps_task_size_bounded(
    spark, warehouse, repeated_trips, tmp_path
):
    inbox = f"{tmp_path}/inbox"

    def ingest_batch(df, name):
        df.write.parquet(f"{inbox}/{name}.parquet")
        await_all(stream_dedupe_trips(warehouse, read_trip_stream(spark, inbox)))

    ingest_batch(repeated_trips, "first")
    assert warehouse.read(DISTINCT_TRIPS).count() == UNIQUE_TRIP_COUNT + 3
    overlapping_df = builders.landed(
        spark, [trip(vendorid=7), trip(vendorid=-1), trip(vendorid=-1)]
    )
    tasks = collect_task_metrics(spark, lambda: ingest_batch(overlapping_df, "second"))
    assert warehouse.read(DISTINCT_TRIPS).count() == UNIQUE_TRIP_COUNT + 4
    assert max(task.rows_from_shuffle for task in tasks) <= ROWS_PER_TASK


@pytest.mark.parametrize("flooding", [trip(), trip(tpep_pickup_datetime=None)])
def test_incoming_hot_key_is_deduplicated_before_shuffle(
    spark, warehouse, tmp_path, monkeypatch, flooding
):
    monkeypatch.setattr("fareweather.frames.ROWS_PER_TASK", ROWS_PER_TASK)
    builders.write_file(
        tmp_path / "inbox/flood.parquet",
        [trip("2023-01-03"), *[flooding] * DUPLICATE_TRIP_COUNT],
    )
    stream_df = read_trip_stream(spark, f"{tmp_path}/inbox")
    tasks = collect_task_metrics(
        spark, lambda: await_all(stream_dedupe_trips(warehouse, stream_df))
    )
    assert warehouse.read(DISTINCT_TRIPS).count() == 2
    assert max(task.rows_from_shuffle for task in tasks) <= ROWS_PER_TASK


def test_sorting_large_evenly_partitioned_table_keeps_task_size_bounded(
    spark, warehouse
):
    columns = {"day": "string", "n": "bigint"}
    table = Table("staging", "even", columns, Partitioning("day"), cluster_by=("n",))
    df = spark.range(2_100_000).selectExpr("string(id % 30) AS day", "id AS n")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        tasks = collect_task_metrics(
            spark, lambda: warehouse.replace(table, df, count_rows_by_key(df, "day"))
        )
    assert warehouse.read(table).count() == 2_100_000
    assert max(task.rows_written for task in tasks) <= 500_000
