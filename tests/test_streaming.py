"""Test streaming jobs with restarts, replayed batches and out-of-order data."""

import os
import time
from datetime import date
from functools import partial

import pytest

from fareweather import schemas
from fareweather.jobs.loading import load_raw_trips, replace_months
from fareweather.jobs.weather import read_ingested_weather
from fareweather.plans.streams import queries
from fareweather.sources import tables
from fareweather.sources.storage import Storage
from fareweather.sources.streams import read_response_stream, read_trip_stream
from fareweather.sources.warehouse import Warehouse
from fareweather.streaming import trips, weather
from fareweather.streaming.replay import Backlog, assign_delivery_by_month, replay
from fareweather.streaming.sinks import await_all
from tests import builders
from tests.builders import (
    NEWER_TRIP_FILE,
    body,
    response,
    trip,
    weather_day,
    write_file,
)
from tests.compare import assert_same_rows, collect_rows
from tests.faults import data_files, local_path, stopped_at
from tests.tasks import collect_task_metrics

# The first file has a pickup years in the future; the rest have late-arriving trips and duplicates.
TRIP_BATCHES = [
    [trip(), trip(), trip(pulocationid=None), trip("2031-01-01", file_month="2023-01")],
    [
        trip("2023-02-01"),
        trip(file_month="2023-02"),
        trip(file_month="2023-02", pulocationid=None),
    ],
    [
        trip("2023-03-01", fare_amount=None),
        trip(file_month="2023-03", total_amount=7.5),
    ],
]
WEATHER_DAYS = [weather_day("2023-01-02"), weather_day("2023-01-02", precipitation=9.0)]

TABLES = {
    "stream_daily_metrics": tables.DAILY_MART,
    "stream_zone_demand": tables.ZONE_HOURS,
    "stream_quality_profile": tables.FILE_QUALITY,
    "stream_dedupe_trips": tables.DISTINCT_TRIPS,
    "stream_daily_corrections": tables.DAILY_CORRECTIONS,
}


class StreamSourceDirectory:
    """A streaming source directory that tests write input files to."""

    def __init__(self, path, columns):
        path.mkdir()
        self.path, self.columns = path, columns

    def deliver(self, rows, columns=None):
        write_file(self._next_path(), rows, columns or self.columns)

    def deliver_in_parts(self, rows, columns=None):
        parts_dir = self._next_path()
        for index, row in enumerate(rows):
            write_file(
                parts_dir / f"part-{index}.parquet", [row], columns or self.columns
            )

    def _next_path(self):
        return self.path / f"{len(data_files(self.path))}.parquet"


@pytest.fixture
def trip_inbox(tmp_path):
    return StreamSourceDirectory(tmp_path / "trips 100% søl", schemas.TRIP_FILE)


@pytest.fixture
def response_inbox(tmp_path):
    return StreamSourceDirectory(tmp_path / "responses", schemas.WEATHER_RESPONSE)


@pytest.fixture
def landed(spark, trip_inbox):
    return read_trip_stream(spark, str(trip_inbox.path))


@pytest.fixture
def responses(spark, response_inbox):
    return read_response_stream(spark, str(response_inbox.path))


def test_stream_resumes_after_history_replay(spark, warehouse, trip_inbox, landed):
    job = partial(trips.stream_daily_corrections, warehouse, landed)
    history_df = builders.landed(spark, TRIP_BATCHES[0] + TRIP_BATCHES[1])
    replay(
        job,
        Backlog(history_df, assign_delivery_by_month(history_df), str(trip_inbox.path)),
    )
    trip_inbox.deliver(TRIP_BATCHES[2])
    await_all(job())

    log_df = warehouse.read(tables.DAILY_CORRECTIONS).filter(
        "pickup_date = '2023-01-02'"
    )
    expected = [(0, "2023-01", 3), (1, "2023-02", 5), (2, "2023-03", 6)]
    assert_same_rows(log_df.select("batch_id", "file_month", "total_trips"), expected)


def test_each_file_is_appended_exactly_once(warehouse, trip_inbox, landed):
    def ingest_and_count():
        await_all(trips.ingest_new_files(warehouse, landed))
        return warehouse.read(tables.RAW_TRIPS).count()

    trip_inbox.deliver(TRIP_BATCHES[0])
    assert [ingest_and_count(), ingest_and_count()] == [4, 4]
    # Simulate an orphaned part file left by a task from a killed batch.
    partition_dir = (
        local_path(warehouse.checkpoint(tables.RAW_TRIPS))
        / "batches/1/file_month=2023-02"
    )
    write_file(partition_dir / "part-orphan.parquet", TRIP_BATCHES[1], schemas.RAW_TRIP)
    trip_inbox.deliver(TRIP_BATCHES[1])
    trip_inbox.deliver(TRIP_BATCHES[2], NEWER_TRIP_FILE)
    with stopped_at(Storage, "move", call=2):
        ingest_and_count()
    assert ingest_and_count() == 8


def test_file_with_old_modification_time_is_ingested(warehouse, trip_inbox, landed):
    trip_inbox.deliver(TRIP_BATCHES[0])
    await_all(trips.ingest_new_files(warehouse, landed))
    trip_inbox.deliver(TRIP_BATCHES[1])
    os.utime(trip_inbox.path / "1.parquet", (86_400, 86_400))
    await_all(trips.ingest_new_files(warehouse, landed))
    assert warehouse.read(tables.RAW_TRIPS).count() == 7


def test_missing_file_month_is_derived_from_filename(warehouse, trip_inbox, landed):
    write_file(trip_inbox.path / "cabs_2023-07.parquet", [trip()], schemas.RAW_TRIP)
    await_all(trips.ingest_new_files(warehouse, landed))
    assert collect_rows(warehouse.read(tables.RAW_TRIPS).select("file_month")) == [
        ("2023-07",)
    ]


def test_batch_jobs_reject_stream_managed_table(spark, warehouse, trip_inbox, landed):
    trip_inbox.deliver(TRIP_BATCHES[0])
    await_all(trips.ingest_new_files(warehouse, landed))
    for job in (replace_months, load_raw_trips):
        with pytest.raises(ValueError, match="fed by a stream"):
            job(warehouse, builders.landed(spark, TRIP_BATCHES[1]))


def test_stream_rejects_batch_loaded_table(spark, warehouse, landed):
    load_raw_trips(warehouse, builders.landed(spark, TRIP_BATCHES[1]))
    with pytest.raises(ValueError, match="loaded in batch"):
        trips.ingest_new_files(warehouse, landed)


def test_long_running_stream_ingests_mixed_schemas_in_micro_batches(
    spark, warehouse, tmp_path
):
    inbox = StreamSourceDirectory(tmp_path / "newer", NEWER_TRIP_FILE)
    stream_df = read_trip_stream(spark, str(inbox.path), max_batch_bytes=1)
    for rows, columns in zip(TRIP_BATCHES, (None, schemas.TRIP_FILE, None)):
        inbox.deliver(rows, columns)
    query = trips.ingest_new_files(warehouse, stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert sum(
            progress.numInputRows > 0 for progress in query.recentProgress
        ) == len(TRIP_BATCHES)
    finally:
        query.stop()
    assert warehouse.read(tables.RAW_TRIPS).count() == 8


def test_top_level_part_files_are_ingested_independently(warehouse, trip_inbox, landed):
    write_file(trip_inbox.path / "part-0.parquet", TRIP_BATCHES[0])
    write_file(trip_inbox.path / "part-1.parquet", TRIP_BATCHES[1], NEWER_TRIP_FILE)
    await_all(trips.ingest_new_files(warehouse, landed))
    assert warehouse.read(tables.RAW_TRIPS).count() == 7


def test_redelivered_file_is_deduplicated(warehouse, trip_inbox, landed):
    for _ in range(2):
        trip_inbox.deliver([*TRIP_BATCHES[0], trip(tpep_pickup_datetime=None)])
        await_all(trips.stream_dedupe_trips(warehouse, landed))
        assert warehouse.read(tables.DISTINCT_TRIPS).count() == 4


def test_large_batch_with_distinct_timestamps_skips_hot_key_scan(
    spark, warehouse, trip_inbox, landed, monkeypatch
):
    monkeypatch.setattr("fareweather.frames.ROWS_PER_TASK", 50)
    batch = [trip(f"2023-01-02 {n // 60:02}:{n % 60:02}") for n in range(200)]
    existing_trips = batch[:100]
    trip_inbox.deliver(existing_trips)
    await_all(trips.stream_dedupe_trips(warehouse, landed))
    trip_inbox.deliver(batch)
    tasks = collect_task_metrics(
        spark, lambda: await_all(trips.stream_dedupe_trips(warehouse, landed))
    )
    assert warehouse.read(tables.DISTINCT_TRIPS).count() == len(batch)
    # Each side is read twice, to count and then to merge. The stream itself reads one file path.
    assert (
        sum(task.rows_read for task in tasks)
        <= 2 * (len(batch) + len(existing_trips)) + 1
    )


@pytest.mark.parametrize("rows_per_task", [5, 1_000])
def test_edge_case_trips_are_deduplicated_in_small_and_large_batches(
    spark, warehouse, trip_inbox, landed, monkeypatch, rows_per_task
):
    monkeypatch.setattr("fareweather.frames.ROWS_PER_TASK", rows_per_task)
    edge_cases = [
        trip("2031-01-01 23:59:59.999999"),
        trip("1969-12-31 00:00:00.000001"),
        trip(tpep_pickup_datetime=None),
        trip(store_and_fwd_flag=None),
        trip(store_and_fwd_flag=""),
        {"file_month": "2023-01"},
    ]
    for batch in (edge_cases[:-1] * 2, [], edge_cases * 2):
        trip_inbox.deliver(batch)
        await_all(trips.stream_dedupe_trips(warehouse, landed))
    expected_df = builders.landed(spark, edge_cases).select(*schemas.METER_RECORD)
    assert_same_rows(warehouse.read(tables.DISTINCT_TRIPS), expected_df)


def test_single_day_batch_reads_only_its_partition(warehouse, trip_inbox, landed):
    trip_inbox.deliver([trip("2023-01-02"), trip("2023-01-03")])
    await_all(trips.stream_dedupe_trips(warehouse, landed))
    for path in data_files(
        f"{warehouse.location(tables.DISTINCT_TRIPS)}/pickup_day=2023-01-03"
    ):
        path.write_text("damaged on purpose by the test")
    trip_inbox.deliver([trip("2023-01-02"), trip("2023-01-02 09:00")])
    await_all(trips.stream_dedupe_trips(warehouse, landed))
    assert warehouse.stored_rows(tables.DISTINCT_TRIPS, ["2023-01-02"]).count() == 2


def test_multipart_or_reissued_month_is_logged_once(spark, warehouse, trip_inbox):
    stream_df = read_trip_stream(spark, str(trip_inbox.path), max_batch_bytes=1)
    for deliver in (trip_inbox.deliver_in_parts, trip_inbox.deliver):
        deliver(TRIP_BATCHES[0][:3])
        await_all(trips.stream_daily_corrections(warehouse, stream_df))
    log_df = warehouse.read(tables.DAILY_CORRECTIONS).drop("batch_id")
    assert collect_rows(log_df) == [(date(2023, 1, 2), "2023-01", 1, 3, 3, 36.0)]


@pytest.mark.parametrize("max_batch_bytes", [1, None])
def test_latest_version_overwrites_entire_month(
    spark, warehouse, trip_inbox, max_batch_bytes
):
    stream_df = read_trip_stream(spark, str(trip_inbox.path), max_batch_bytes)
    trip_inbox.deliver(sum(TRIP_BATCHES, []))
    await_all(trips.stream_reissued_months(warehouse, stream_df))
    trip_inbox.deliver([trip(total_amount=1.0), trip("2023-02-01", fare_amount=None)])
    time.sleep(0.02)
    trip_inbox.deliver_in_parts(
        [trip(total_amount=2.0), trip(total_amount=3.0)], NEWER_TRIP_FILE
    )
    with stopped_at(Warehouse, "mark_written"):
        await_all(trips.stream_reissued_months(warehouse, stream_df))
    await_all(trips.stream_reissued_months(warehouse, stream_df))
    stored_df = warehouse.read(tables.RAW_TRIPS).select("file_month", "total_amount")
    assert_same_rows(stored_df, [("2023-01", 2.0), ("2023-01", 3.0), ("2023-03", 7.5)])


def test_correction_log_is_append_only(warehouse, trip_inbox, landed):
    previous_files = {}
    for rows in TRIP_BATCHES:
        trip_inbox.deliver(rows)
        await_all(trips.stream_daily_corrections(warehouse, landed))
        current_files = data_files(warehouse.location(tables.DAILY_CORRECTIONS))
        assert previous_files.items() < current_files.items()
        previous_files = current_files


def test_stale_or_invalid_response_does_not_overwrite_data(
    warehouse, response_inbox, responses
):
    newer_response = response(1, body({"2023-01-02": 2.0}), "2023-02-02")
    stale_response = response(2, body({"2023-01-01": 1.0}), "2023-02-01")
    for batch in ([newer_response], [stale_response, response(3, None, "2023-02-03")]):
        response_inbox.deliver(batch)
        await_all(weather.stream_ingest_weather(warehouse, responses))
    assert collect_rows(read_ingested_weather(warehouse).select("precipitation")) == [
        (2.0,)
    ]
    assert collect_rows(
        warehouse.read(tables.REJECTED_RESPONSES).select("request_id")
    ) == [(3,)]


def test_weather_batch_scans_existing_rows_once(
    spark, warehouse, response_inbox, responses
):
    payload = body({f"2023-01-{day:02}": 1.0 for day in range(1, 31)})
    sites = [f"site {index}" for index in range(20)]

    def ingest_responses(fetched_at):
        response_inbox.deliver(
            [response(n, payload, fetched_at, site=s) for n, s in enumerate(sites)]
        )
        await_all(weather.stream_ingest_weather(warehouse, responses))

    ingest_responses("2023-02-01")
    tasks = collect_task_metrics(spark, lambda: ingest_responses("2023-02-02"))
    stored_row_count = 30 * len(sites)
    assert read_ingested_weather(warehouse).count() == stored_row_count
    assert sum(task.rows_read for task in tasks) < 2 * stored_row_count


def test_edge_case_responses_keep_or_overwrite_entire_months(
    warehouse, response_inbox, responses
):
    old = body({"2023-01-01": 1.0, "2023-01-02": None})
    new = body({"2023-01-03": 2.0})
    duplicate_date_body = body({"a": 3.0, "b": 3.0}, time=["2023-01-01"] * 2)
    # Map each site to (first response, second response, expected stored precipitation values).
    cases = {
        "tied": (response(1, old), response(1, new), [2.0]),
        "older": (response(3, old), response(2, new), [1.0, None]),
        "emptied": (response(4, old), response(5, body({})), []),
        "filled": (response(6, body({})), response(7, old), [1.0, None]),
        "nulled": (response(8, new), response(9, body({"2023-01-03": None})), [None]),
        "was repeated": (response(10, duplicate_date_body), response(11, new), [2.0]),
        "is repeated": (
            response(13, duplicate_date_body),
            response(12, new),
            [3.0, 3.0],
        ),
        "was undated": (response(15, old, fetched_at=None), response(14, new), [2.0]),
        "is undated": (
            response(16, old),
            response(17, new, fetched_at=None),
            [1.0, None],
        ),
        "": (response(18, old), response(19, None), [1.0, None]),
        None: (response(20, old), response(21, new), [1.0, None, 2.0]),
    }
    for index in range(2):
        response_inbox.deliver(
            [{**case[index], "site": site} for site, case in cases.items()] * 2
        )
        await_all(weather.stream_ingest_weather(warehouse, responses))
    expected = [
        (site, value, "Clear")
        for site, (*_, values) in cases.items()
        for value in values
    ]
    stored_df = read_ingested_weather(warehouse).select(
        "site", "precipitation", "weather_label"
    )
    assert_same_rows(stored_df, expected)


def test_join_updates_from_either_stream(
    warehouse, trip_inbox, response_inbox, landed, responses
):
    def run_join():
        await_all(weather.stream_trip_weather_join(warehouse, landed, responses))
        return warehouse.read(tables.TRIP_WEATHER_DAYS)

    jan_2, jan_3 = date(2023, 1, 2), date(2023, 1, 3)
    trip_inbox.deliver([trip("2023-01-02")])
    assert_same_rows(run_join(), [(jan_2, 1, None, None, None)])

    response_inbox.deliver([response(1, body({"2023-01-02": 9.0, "2023-01-03": 1.0}))])
    assert_same_rows(run_join(), [(jan_2, 1, 9.0, True, 1)])

    trip_inbox.deliver([trip("2023-01-02"), trip("2023-01-03")])
    response_inbox.deliver([response(2, body({"2023-01-02": None})), response(3, "")])
    assert_same_rows(
        run_join(), [(jan_2, 2, None, False, 2), (jan_3, 1, 1.0, False, 1)]
    )
    assert collect_rows(
        warehouse.read(tables.REJECTED_RESPONSES).select("request_id")
    ) == [(3,)]
