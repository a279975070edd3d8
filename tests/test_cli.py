"""Test CLI commands in the order a scheduler would run them."""

import shlex

import pyarrow.parquet as pq
import pytest

from fareweather import schemas
from fareweather.cli import EXIT_BAD_INPUT, EXIT_TEST_FAILED, main
from fareweather.plans.catalog import get_all_queries
from fareweather.sources import tables
from tests.builders import (
    NEWER_TRIP_FILE,
    body,
    response,
    trip,
    weather_day,
    write_data_dir,
    write_file,
)
from tests.compare import assert_same_rows

WEATHER_RESPONSES = [response(1, body({"2023-01-02": 9.0})), response(2, None)]
SOURCE_ARGS = (
    "--source {data}/taxi_trips.parquet --catalog {data}/month_catalog.parquet"
)


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a CLI runner that expands path and option placeholders and checks the exit code."""
    trips = [trip(), trip(tip_amount=None), trip("2023-02-01"), trip(fare_amount=None)]
    data_dir = write_data_dir(
        tmp_path / "data",
        trips,
        [],
        [weather_day("2023-02-01")],
        WEATHER_RESPONSES,
        ["2023-01", "2023-02"],
    )
    write_file(
        tmp_path / "answers" / "first.parquet",
        WEATHER_RESPONSES,
        schemas.WEATHER_RESPONSE,
    )

    def run_command(command, expect=0):
        command = command.format(
            data=data_dir,
            tmp=tmp_path,
            warehouse=f"--warehouse {warehouse.root}",
            landing=f"--landing {tmp_path}/landing",
            responses=f"--responses {tmp_path}/answers",
        )
        assert main(["--prefix", warehouse.prefix, *shlex.split(command)]) == expect

    return run_command


def test_individual_steps_and_refresh_produce_same_export(run, tmp_path, capsys):
    run(f"land {SOURCE_ARGS} {{landing}} --months 2023-01 2023-13")
    assert capsys.readouterr().out == "2023-01\tlanded\t3\n2023-13\tunknown\tNone\n"
    run(f"land {SOURCE_ARGS} {{landing}}")
    run("ingest-weather {warehouse} {responses} --only-site city")
    run("load {warehouse} {landing}")
    assert "total_rain_mm" in capsys.readouterr().out
    run("build {warehouse}")
    run("export {warehouse} --output {tmp}/by_steps")
    run("dashboard {warehouse} --output {tmp}/page")
    for command, expected_output in {
        "panel headline_kpis {warehouse}": "36.0",
        "exported-panel headline_kpis --export {tmp}/by_steps/daily_metrics.parquet": "36.0",
        "hourly-profile {warehouse}": "Morning rush",
        "describe {warehouse}": "Meter fare",
    }.items():
        run(command)
        assert expected_output in capsys.readouterr().out
    run(
        f"refresh {SOURCE_ARGS} {{responses}} {{landing}} {{warehouse}} --output {{tmp}}/at_once"
    )

    stepwise_export = pq.read_table(tmp_path / "by_steps")
    assert stepwise_export["bad_weather_revenue"].to_pylist() == [24.0, None]
    assert stepwise_export.equals(pq.read_table(tmp_path / "at_once"))
    assert pq.read_table(tmp_path / "page/headline_kpis.parquet")[
        "total_trips"
    ].to_pylist() == [3]


def test_not_null_check_sets_exit_code(run, capsys):
    run("load-trips {warehouse} --landing {data} --pattern taxi*")
    run("check-not-null {warehouse} raw.trips fare_amount")
    run("check-not-null {warehouse} raw.trips tip_amount", expect=EXIT_TEST_FAILED)
    assert [line[:4] for line in capsys.readouterr().out.splitlines()] == [
        "PASS",
        "FAIL",
    ]


def test_load_without_trip_files_reports_error(run, caplog):
    run("load {warehouse} {landing}", expect=EXIT_BAD_INPUT)
    assert "No trip file" in caplog.text


def test_maintenance_commands(run, warehouse, tmp_path):
    write_file(tmp_path / "new" / "2023-02.parquet", [trip("2023-02-01")] * 5)
    run(f"land {SOURCE_ARGS} {{landing}}")
    run("load {warehouse} {landing} --weather-days {data}/weather_days.parquet")
    run("sync-mart {warehouse}")
    run("replace-months {warehouse} --landing {tmp}/new")
    run("update-mart {warehouse} --landing {tmp}/new")
    for command in (
        "backfill-weather",
        "upsert-weather",
        "weather-history",
        "quarantine-weather",
    ):
        run(f"{command} {{warehouse}} {{responses}}")
    for command in ("quarantine-trips", "store-by-date", "build-zone-mart"):
        run(f"{command} {{warehouse}} {{landing}}")

    mart_df = warehouse.read(tables.DAILY_MART)
    assert_same_rows(
        mart_df.select("total_trips", "is_bad_weather_day"), [(2, True), (5, False)]
    )
    assert warehouse.read(tables.RAW_TRIPS).count() == 7
    assert warehouse.read(tables.REJECTED_TRIPS).first().reason == "fare_not_positive"


def test_streams_ingest_newly_landed_files(run, warehouse, tmp_path):
    for month in ("2023-01", "2023-02"):
        run(f"land {SOURCE_ARGS} {{landing}} --months {month}")
        run("stream-trips raw {warehouse} {landing}")
    write_file(
        tmp_path / "landing/newer.parquet", [trip("2023-03-01")] * 4, NEWER_TRIP_FILE
    )
    run("stream-trips raw {warehouse} {landing} --batch-bytes 1000000")
    run("stream-weather {warehouse} {responses}")
    run("load-weather {warehouse}")
    run("stream-mart {warehouse} {landing}")
    run("stream-join {warehouse} {landing} {responses}")

    assert warehouse.read(tables.RAW_TRIPS).count() == 7
    for table in (tables.DAILY_MART, tables.TRIP_WEATHER_DAYS):
        daily_df = warehouse.read(table).select("total_trips", "is_bad_weather_day")
        assert_same_rows(daily_df, [(2, True), (1, None), (4, None)])


def test_queries_can_be_listed_and_run(run, tmp_path, capsys):
    run("list-queries")
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    run("query daypart_averages {data} --save-to {tmp}/result")
    assert pq.read_table(tmp_path / "result").num_rows == 3
