"""Test batch jobs for idempotency, order independence and failure recovery."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from fareweather.jobs import dictionary, loading, marts, publishing, weather
from fareweather.jobs.refresh import full_refresh
from fareweather.operators.cleaning import raw_trips
from fareweather.operators.dashboard import PANELS
from fareweather.operators.marts import daily_metrics
from fareweather.operators.staging import stage_trips, stage_weather
from fareweather.schemas import RAW_TRIP, WEATHER_READING
from fareweather.sources import tables
from fareweather.sources.storage import Storage
from fareweather.sources.trip_files import read_trip_folder
from fareweather.sources.warehouse import Warehouse
from fareweather.sources.weather_files import read_weather_days
from tests import builders
from tests.builders import body, response, trip, weather_day
from tests.compare import assert_same_rows, collect_rows
from tests.faults import data_files, local_path, stopped_at
from tests.tasks import collect_task_metrics

JANUARY_TRIPS = [
    trip("2023-01-31"),
    trip("2023-01-02"),
    trip("2001-01-01", file_month="2023-01"),
]
FEBRUARY_TRIPS = [
    trip("2023-02-01"),
    trip("2023-01-31", file_month="2023-02", total_amount=20.01),
    trip("2031-01-01", file_month="2023-02"),
]
UPDATED_FEBRUARY_TRIPS = [
    trip("2023-02-02"),
    trip("2023-01-02", file_month="2023-02", total_amount=0.01),
]
WEATHER_DAYS = [weather_day("2023-01-02"), weather_day("2023-01-02", precipitation=9.0)]


@pytest.fixture
def landed(spark):
    return partial(builders.landed, spark)


@pytest.fixture
def answers(spark):
    return lambda *rows: builders.responses(spark, rows)


@pytest.fixture
def days(spark):
    return builders.weather(spark, WEATHER_DAYS)


@pytest.fixture
def mart_of(landed, days):
    return lambda trips: daily_metrics(
        stage_trips(raw_trips(landed(trips))), stage_weather(days)
    )


@pytest.fixture
def with_mart(warehouse, mart_of):
    """Return a warehouse containing only the daily mart."""
    warehouse.replace(tables.DAILY_MART, mart_of(JANUARY_TRIPS + FEBRUARY_TRIPS))
    return warehouse


def test_load_raw_trips_is_idempotent(warehouse, landed):
    trips_df = landed([*JANUARY_TRIPS, trip(passenger_count=0)])
    assert [loading.load_raw_trips(warehouse, trips_df) for _ in range(2)] == [3, 3]


@pytest.mark.parametrize(
    ("trips", "expected"),
    [
        (
            [trip(), trip(), trip(tpep_pickup_datetime=None), trip(total_amount=None)],
            (3, 1, 36.0),
        ),
        ([trip(passenger_count=0)], (0, 0, None)),
        ([], (0, 0, None)),
    ],
)
def test_load_computes_all_metrics_in_single_table_scan(
    spark, warehouse, landed, trips, expected
):
    metrics = {
        "times": "count(DISTINCT tpep_pickup_datetime)",
        "revenue": "sum(total_amount)",
    }

    def load():
        assert loading.load_raw_trips(warehouse, landed(trips), **metrics) == expected

    assert (
        sum(task.rows_read for task in collect_task_metrics(spark, load)) == expected[0]
    )


def test_staging_views_reflect_raw_tables_without_materializing(
    spark, warehouse, landed, days
):
    loading.load_warehouse(warehouse, landed(JANUARY_TRIPS), days)
    marts.build_daily_mart(warehouse)
    loading.load_warehouse(warehouse, landed(UPDATED_FEBRUARY_TRIPS), days.limit(1))

    for view, expected_count in ((tables.STAGED_TRIPS, 2), (tables.STAGED_WEATHER, 1)):
        assert spark.catalog.getTable(warehouse.name(view)).tableType == "VIEW"
        assert spark.table(warehouse.name(view)).count() == expected_count
    dates = [row.pickup_date for row in marts.read_mart(warehouse).collect()]
    assert dates == [
        date(2001, 1, 1),
        date(2023, 1, 2),
        date(2023, 1, 2),
        date(2023, 1, 31),
    ]


def test_failed_build_preserves_existing_mart(warehouse, landed, days, mart_of):
    loading.load_warehouse(warehouse, landed(JANUARY_TRIPS), days)
    marts.build_daily_mart(warehouse)
    for path in data_files(warehouse.location(tables.RAW_TRIPS)):
        path.write_text("damaged on purpose by the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        marts.build_daily_mart(warehouse)
    assert_same_rows(marts.read_mart(warehouse), mart_of(JANUARY_TRIPS))


def test_replace_months_is_idempotent_and_preserves_other_partitions(warehouse, landed):
    loading.load_raw_trips(
        warehouse, landed([*JANUARY_TRIPS, *FEBRUARY_TRIPS, trip("2023-03-01")])
    )
    january_path = f"{warehouse.location(tables.RAW_TRIPS)}/file_month=2023-01"
    files_before = data_files(january_path)
    incoming_df = landed(
        [
            *UPDATED_FEBRUARY_TRIPS,
            trip("2023-03-01", fare_amount=0.0),
            trip("2023-04-01"),
        ]
    )

    assert_same_rows(
        loading.replace_months(warehouse, incoming_df),
        [
            ("2023-01", "kept", 3, 3, 36.0),
            ("2023-02", "replaced", 3, 2, 12.01),
            ("2023-03", "replaced", 1, 0, 0.0),
            ("2023-04", "added", 0, 1, 12.0),
        ],
    )
    first_run_rows = collect_rows(warehouse.read(tables.RAW_TRIPS))
    loading.replace_months(warehouse, incoming_df)
    assert_same_rows(warehouse.read(tables.RAW_TRIPS), first_run_rows)
    assert data_files(january_path) == files_before


def test_rerun_repairs_partially_overwritten_partition(warehouse, landed):
    loading.load_raw_trips(warehouse, landed(JANUARY_TRIPS + FEBRUARY_TRIPS))
    february_path = (
        local_path(warehouse.location(tables.RAW_TRIPS)) / "file_month=2023-02"
    )
    builders.write_file(
        february_path / "part-of-the-new.parquet", UPDATED_FEBRUARY_TRIPS[:1], RAW_TRIP
    )

    loading.replace_months(warehouse, landed(UPDATED_FEBRUARY_TRIPS))
    assert_same_rows(
        warehouse.read(tables.RAW_TRIPS),
        raw_trips(landed(JANUARY_TRIPS + UPDATED_FEBRUARY_TRIPS)),
    )


def test_date_filter_prunes_other_partitions(warehouse, landed):
    loading.store_trips_by_date(warehouse, landed(UPDATED_FEBRUARY_TRIPS))
    stored_df = loading.store_trips_by_date(
        warehouse, landed(JANUARY_TRIPS + FEBRUARY_TRIPS)
    )
    assert stored_df.count() == 6
    for path in data_files(warehouse.location(tables.TRIPS_BY_DATE)):
        if "2023-01-31" not in str(path):
            path.write_text("damaged on purpose by the test")
    filtered_df = stored_df.filter("pickup_date = '2023-01-31'")
    assert_same_rows(filtered_df.select("file_month"), [("2023-01",), ("2023-02",)])


def test_incremental_refresh_matches_full_rebuild(warehouse, landed, days, mart_of):
    marts.start_incremental_mart(
        warehouse, landed(JANUARY_TRIPS + FEBRUARY_TRIPS), days
    )
    unaffected_partition = f"{warehouse.location(tables.DAILY_MART)}/pickup_year=2001"
    files_before = data_files(unaffected_partition)
    for _ in range(2):
        marts.apply_trip_files(warehouse, landed(UPDATED_FEBRUARY_TRIPS))
        assert_same_rows(
            marts.read_mart(warehouse), mart_of(JANUARY_TRIPS + UPDATED_FEBRUARY_TRIPS)
        )
    assert data_files(unaffected_partition) == files_before


def test_reloading_month_without_valid_trips_removes_old_rows(
    warehouse, landed, days, mart_of
):
    marts.start_incremental_mart(
        warehouse, landed(JANUARY_TRIPS + FEBRUARY_TRIPS), days
    )
    marts.apply_trip_files(warehouse, landed([trip("2023-02-01", fare_amount=None)]))
    marts.apply_trip_files(warehouse, landed(JANUARY_TRIPS))
    assert_same_rows(marts.read_mart(warehouse), mart_of(JANUARY_TRIPS))


@pytest.mark.parametrize("write", [1, 2, 3])
def test_incremental_refresh_recovers_after_interruption(
    warehouse, landed, days, mart_of, write
):
    marts.start_incremental_mart(
        warehouse, landed(JANUARY_TRIPS + FEBRUARY_TRIPS), days
    )
    with stopped_at(Warehouse, "replace_partitions", call=write):
        marts.apply_trip_files(warehouse, landed(UPDATED_FEBRUARY_TRIPS))
    marts.apply_trip_files(warehouse, landed(UPDATED_FEBRUARY_TRIPS))
    assert_same_rows(
        marts.read_mart(warehouse), mart_of(JANUARY_TRIPS + UPDATED_FEBRUARY_TRIPS)
    )


@pytest.mark.parametrize(
    "commands",
    ["replace build backfill apply apply", "backfill apply replace sync build sync"],
)
def test_reordering_commands_preserves_trips_and_weather(
    spark, warehouse, landed, days, commands
):
    updated_january = [
        *JANUARY_TRIPS[:2],
        *[trip("2023-01-31")] * 4,
        trip("2023-01-09"),
    ]
    backfill_df = builders.responses(
        spark, [response(1, body({"2023-01-09": 1.0, "2023-01-31": 7.0}))]
    )
    steps = {
        "replace": lambda: loading.overwrite_month_partitions(
            warehouse, landed(updated_january)
        ),
        "build": lambda: marts.build_daily_mart(warehouse),
        "backfill": lambda: marts.backfill_mart_weather(warehouse, backfill_df),
        "apply": lambda: marts.apply_trip_files(warehouse, landed(FEBRUARY_TRIPS)),
        "sync": lambda: marts.update_daily_mart(warehouse),
    }
    marts.start_incremental_mart(
        warehouse, landed(JANUARY_TRIPS + FEBRUARY_TRIPS), days
    )
    for command in commands.split():
        steps[command]()
    mart_df = marts.read_mart(warehouse)
    assert_same_rows(
        mart_df.selectExpr("string(pickup_date)", "total_trips", "precipitation_mm"),
        [
            ("2023-01-02", 1, 0.0),
            ("2023-01-02", 1, 9.0),
            ("2023-01-09", 1, 1.0),
            ("2023-01-31", 6, 7.0),
            ("2023-02-01", 1, None),
            ("2031-01-01", 1, None),
        ],
    )


def test_incremental_refresh_reads_only_changed_partitions(
    warehouse, landed, days, mart_of
):
    marts.start_incremental_mart(
        warehouse, landed(JANUARY_TRIPS + FEBRUARY_TRIPS), days
    )
    for path in data_files(
        f"{warehouse.location(tables.RAW_TRIPS)}/file_month=2023-01"
    ):
        path.write_text("damaged on purpose by the test")
    marts.apply_trip_files(warehouse, landed(UPDATED_FEBRUARY_TRIPS))
    assert_same_rows(
        marts.read_mart(warehouse), mart_of(JANUARY_TRIPS + UPDATED_FEBRUARY_TRIPS)
    )


def test_load_failure_during_write_preserves_existing_table(
    spark, warehouse, landed, tmp_path
):
    loading.load_raw_trips(warehouse, landed(JANUARY_TRIPS))
    landed(FEBRUARY_TRIPS).write.parquet(str(tmp_path / "landing/2023-02.parquet"))
    (tmp_path / "landing/2023-02.parquet/part-last.parquet").write_text(
        "damaged on purpose"
    )
    with pytest.raises(loading.LoadError, match="part-last"):
        loading.load_raw_trips(
            warehouse, read_trip_folder(spark, str(tmp_path / "landing"))
        )
    assert_same_rows(warehouse.read(tables.RAW_TRIPS), raw_trips(landed(JANUARY_TRIPS)))
    assert loading.load_raw_trips(warehouse, landed(UPDATED_FEBRUARY_TRIPS)) == 2


def test_views_and_descriptions_are_available_in_new_session(
    spark, warehouse, landed, days
):
    for trips in (FEBRUARY_TRIPS[:1], JANUARY_TRIPS):
        loading.replace_raw_tables(warehouse, landed(trips), days)
        marts.build_daily_mart(warehouse)
    paths_before = sorted(local_path(warehouse.root).rglob("*"))
    reopened = Warehouse.scratch(spark.newSession(), warehouse.root)

    profile_df = publishing.serve_hourly_profile(reopened)
    assert collect_rows(profile_df) == [(0, "Late night", "Credit card", 10.0, 3)]
    metadata = {
        row[:2]: row[2:]
        for row in collect_rows(dictionary.describe_warehouse(reopened))
    }
    assert (
        len(metadata) == 64
        and len({entry[3] for entry in metadata.values()} - {None}) == 5
    )
    assert metadata["raw_trips", "fare_amount"][::2] == ("table", 3, "Meter fare")
    assert metadata["staged_weather", "is_bad_weather_day"][:3] == (
        "view",
        "boolean",
        2,
    )
    assert metadata["staged_trips", "pickup_at"][:3] == ("view", "timestamp_ntz", 3)
    assert metadata["daily_mart", "total_trips"][:3] == ("table", "bigint", 4)
    assert sorted(local_path(warehouse.root).rglob("*")) == paths_before


@pytest.mark.parametrize("day_column", ["weather_date", "date", "day"])
def test_read_and_attach_weather_accept_same_date_columns(
    spark, warehouse, tmp_path, day_column
):
    path = tmp_path / "days.parquet"
    reading = weather_day("2023-01-02")
    schema = {day_column: "date", **WEATHER_READING}
    builders.write_file(
        path, [{**reading, day_column: reading["weather_date"]}], schema
    )
    loading.attach_raw_weather(warehouse, str(path))
    for days in (
        warehouse.read(tables.RAW_WEATHER),
        read_weather_days(spark, str(path)),
    ):
        if day_column == "day":
            with pytest.raises(Exception, match="no weather_date or date"):
                days.collect()
        else:
            assert days.first().weather_date == date(2023, 1, 2)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (weather.ingest_weather, tables.WEATHER_MONTHS),
        (weather.upsert_weather_days, tables.CURRENT_WEATHER),
    ],
)
def test_single_reading_rewrites_only_its_month_and_site_bucket(
    warehouse, answers, job, table
):
    def make_response(request_id, site, month):
        month_start = date(2023, month, 1)
        return response(
            request_id,
            body({str(month_start): 1.0}),
            site=f"site {site}",
            start_date=month_start,
        )

    job(warehouse, answers(*(make_response(n, n // 2, n % 2 + 1) for n in range(80))))
    files_before = data_files(warehouse.location(table))
    job(warehouse, answers(make_response(99, 0, 1)))
    files_after = data_files(warehouse.location(table))
    assert len(files_before) == len(files_after) == 2 * tables.SITE_BUCKETS
    assert len(files_before.items() - files_after.items()) == 1


def test_backfill_fills_only_missing_weather_without_raw_trips(with_mart, answers):
    backfill_df = answers(response(1, body({"2023-01-02": 1.0, "2023-01-31": 7.0})))
    assert collect_rows(marts.backfill_mart_weather(with_mart, backfill_df)) == [
        (date(2023, 1, 31),)
    ]
    assert collect_rows(marts.backfill_mart_weather(with_mart, backfill_df)) == []

    mart_df = with_mart.read(tables.DAILY_MART)
    assert mart_df.count() == 6
    assert_same_rows(
        mart_df.filter("weather_label IS NOT NULL").select(*mart_df.columns[13:]),
        [
            (7.0, 10.0, 4.0, 0.0, 12.0, "Clear", False, None),
            (7.0, 10.0, 4.0, 9.0, 12.0, "Clear", True, 12.0),
            (7.0, 10.0, 4.0, 7.0, 12.5, "Clear", True, 32.01),
        ],
    )


def test_ingest_overwrites_only_matching_months_with_newer_responses(
    warehouse, answers
):
    older = response(1, body({"2023-01-01": 1.0, "2023-01-02": 1.0}), "2023-02-01")
    newer = response(2, body({"2023-01-02": 2.0}), "2023-02-02")
    other_site = response(3, body({"2023-01-01": 3.0}), site="Søl")
    # The JSON body is intentionally truncated.
    malformed = response(4, "{", "2023-02-03")

    assert weather.ingest_weather(warehouse, answers(older, other_site)) == (0, 3)
    for batch_df in (
        answers(newer, malformed),
        answers(newer, malformed),
        answers(older),
    ):
        weather.ingest_weather(warehouse, batch_df)
        stored_df = weather.read_ingested_weather(warehouse).select(
            "site", "precipitation"
        )
        assert_same_rows(stored_df, [("city", 2.0), ("Søl", 3.0)])
    rejected_df = warehouse.read(tables.REJECTED_RESPONSES).select(
        "request_id", "body", "reason"
    )
    assert collect_rows(rejected_df) == [(4, "{", "not_json")]


def test_newer_empty_response_keeps_month_empty_after_stale_replay(warehouse, answers):
    older = response(1, body({"2023-01-01": 1.0}), "2023-02-01")
    for api_response in (older, response(2, body({}), "2023-02-02"), older):
        weather.ingest_weather(warehouse, answers(api_response))
    assert weather.read_ingested_weather(warehouse).count() == 0


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_weather_upsert_is_independent_of_load_order(warehouse, answers, order):
    responses = [
        response(2, body({"2023-01-01": 1.0, "2023-01-02": 1.0}), "2023-02-01"),
        response(1, body({"2023-01-02": None}), "2023-02-02"),
    ]
    for index in order:
        stored_df = weather.upsert_weather_days(warehouse, answers(responses[index]))
    assert_same_rows(
        stored_df.select("precipitation", "request_id"), [(1.0, 2), (None, 1)]
    )


def test_export_writes_single_file_and_replaces_only_previous_export(
    with_mart, mart_of, tmp_path
):
    export_dir = tmp_path / "site" / "data"
    publishing.export_mart(with_mart, str(export_dir))
    (export_dir / "notes.txt").touch()
    with_mart.replace(tables.DAILY_MART, mart_of(FEBRUARY_TRIPS))
    files_before = data_files(with_mart.root)

    export = publishing.export_mart(with_mart, str(export_dir))
    file_names = {
        path.name for path in export_dir.iterdir() if not path.name.startswith(".")
    }
    assert file_names == {publishing.EXPORT_FILE_NAME, "notes.txt"}
    assert export.rows == pq.read_table(export.path).num_rows == 3
    assert (
        export.size_bytes == (export_dir / publishing.EXPORT_FILE_NAME).stat().st_size
    )
    assert data_files(with_mart.root) == files_before


def test_dashboard_publishes_complete_panels_and_sorted_series(with_mart, tmp_path):
    published = publishing.refresh_dashboard(with_mart, str(tmp_path / "page"))
    mart_df = with_mart.read(tables.DAILY_MART)
    for name, panel in PANELS.items():
        assert_same_rows(published[name], panel(mart_df))
    assert_same_rows(published[publishing.TABLE_VIEW], mart_df)
    for name, df in published.items():
        if "pickup_date" in df.columns:
            dates = pq.read_table(tmp_path / f"page/{name}.parquet")[
                "pickup_date"
            ].to_pylist()
            assert dates == sorted(dates), name


def test_serve_panel_requires_only_mart_or_export(spark, with_mart, tmp_path):
    export = publishing.export_mart(with_mart, str(tmp_path / "site"))
    for name, panel in PANELS.items():
        expected = collect_rows(panel(with_mart.read(tables.DAILY_MART)))
        for source in (with_mart, export.path):
            assert_same_rows(publishing.serve_panel(spark, name, source), expected)
    series = collect_rows(publishing.serve_panel(spark, "card_share_series", with_mart))
    assert series == sorted(series)
    with pytest.raises(ValueError, match="no panel"):
        publishing.serve_panel(spark, "weather", export.path)


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(Storage, "touch", 2), (Warehouse, "replace", 3), (Storage, "publish_file", 1)],
)
def test_full_refresh_recovers_after_interruption(
    spark, warehouse, tmp_path, owner, step, call
):
    refresh = partial(
        full_refresh,
        warehouse,
        builders.landed(
            spark, [*JANUARY_TRIPS, *UPDATED_FEBRUARY_TRIPS, trip("2023-05-01")]
        ),
        builders.catalog(spark, ["2023-01", "2023-02"]),
        builders.responses(
            spark, [response(1, body({"2023-01-02": 9.0})), response(2, None)]
        ),
        str(tmp_path / "landing"),
        str(tmp_path / "export"),
    )
    with stopped_at(owner, step, call):
        refresh()

    report = refresh()
    assert (report.weather, len(report.quality), report.fare_test.passed) == (
        (1, 1),
        13,
        True,
    )
    exported_df = publishing.read_export(spark, report.export.path)
    assert_same_rows(
        exported_df.select("total_trips", "is_bad_weather_day"),
        [(2, True), *[(1, None)] * 3],
    )
