"""Test ingestion of monthly trip files into the landing directory."""

import pytest

from fareweather import schemas
from fareweather.jobs.landing import land_trip_files, month_path
from fareweather.sources.storage import Storage
from fareweather.sources.trip_files import read_trip_folder
from tests import builders
from tests.builders import trip
from tests.compare import assert_same_rows
from tests.faults import data_files, stopped_at

JANUARY_TRIPS = [
    trip(),
    trip(),
    trip(fare_amount=None),
    trip("2023-02-01", file_month="2023-01"),
]
FEBRUARY_TRIPS = [trip("2023-02-02")]


@pytest.fixture
def land(spark, tmp_path):
    catalog_df = builders.catalog(spark, ["2023-02", "2023-01", "2023-03"])

    def run_landing(
        months=None, trips=(*JANUARY_TRIPS, *FEBRUARY_TRIPS, trip("2023-04-01"))
    ):
        return land_trip_files(
            builders.landed(spark, trips), catalog_df, str(tmp_path), months
        )

    return run_landing


def test_landing_preserves_all_rows_and_columns(spark, land, tmp_path):
    assert land(["2023-01"]) == [("2023-01", "landed", 4)]
    stored_df = spark.read.parquet(month_path(str(tmp_path), "2023-01"))
    assert_same_rows(stored_df, builders.landed(spark, JANUARY_TRIPS))


def test_landing_warns_on_unknown_months_and_continues(land, caplog):
    report = land(["2023-04", "2023-02", "2023-02"])
    assert report == [("2023-04", "unknown", None), ("2023-02", "landed", 1)]
    assert "'2023-04' is not in the catalog" in caplog.text


def test_landing_skips_already_landed_months(land, tmp_path):
    land(["2023-01"])
    files_before = data_files(tmp_path)
    report = land(trips=FEBRUARY_TRIPS)
    assert report == [
        ("2023-01", "skipped", 4),
        ("2023-02", "landed", 1),
        ("2023-03", "landed", 0),
    ]
    assert files_before.items() <= data_files(tmp_path).items()


def test_manually_added_parquet_file_counts_as_landed(land, tmp_path):
    builders.write_file(tmp_path / "trips_2023-01.parquet", [trip()], schemas.RAW_TRIP)
    assert land(["2023-01"]) == [("2023-01", "skipped", 1)]


@pytest.mark.parametrize("rows_left_behind", [[], FEBRUARY_TRIPS])
def test_partially_written_month_does_not_count_as_landed(
    spark, land, tmp_path, rows_left_behind
):
    with stopped_at(Storage, "move", call=2):
        land()
    if rows_left_behind:
        builders.write_file(
            tmp_path / "trips_2023-02.parquet/part-0.parquet", rows_left_behind
        )
    assert_same_rows(
        read_trip_folder(spark, str(tmp_path)), builders.landed(spark, JANUARY_TRIPS)
    )

    assert [month.status for month in land()] == ["skipped", "landed", "landed"]
    expected_df = builders.landed(spark, JANUARY_TRIPS + FEBRUARY_TRIPS)
    assert_same_rows(read_trip_folder(spark, str(tmp_path)), expected_df)


def test_rerun_does_not_rewrite_month_visible_to_readers(land, tmp_path):
    with stopped_at(Storage, "touch", call=2):
        land(["2023-01"])
    files_before = data_files(tmp_path)
    assert land(["2023-01"]) == [("2023-01", "skipped", 4)]
    assert data_files(tmp_path) == files_before
