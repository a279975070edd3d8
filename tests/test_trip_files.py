"""Test reading directories of monthly trip files."""

import pytest

from fareweather import schemas
from fareweather.session import session_settings
from fareweather.sources.trip_files import (
    MissingColumnError,
    read_trip_folder,
    read_trip_table,
)
from tests import builders
from tests.builders import NEWER_TRIP_FILE, trip, write_file
from tests.compare import assert_same_rows, collect_rows


def test_mixed_types_and_column_orders_are_normalized_to_one_schema(spark, tmp_path):
    rows = [
        trip(passenger_count=1.5),
        trip(passenger_count=2),
        trip(passenger_count=None),
    ]
    write_file(tmp_path / "a.parquet", rows[:1])
    write_file(tmp_path / "b.parquet", rows[1:2], NEWER_TRIP_FILE)
    write_file(
        tmp_path / "c.parquet", rows[2:], dict(reversed(NEWER_TRIP_FILE.items()))
    )

    trips_df = read_trip_folder(spark, str(tmp_path))
    assert trips_df.dtypes == list(schemas.TRIP_FILE.items())
    assert_same_rows(trips_df, builders.landed(spark, rows))


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_only_raw_columns_are_required_and_case_is_ignored(
    spark, tmp_path, case_sensitive
):
    columns = {name.title(): sql_type for name, sql_type in schemas.RAW_TRIP.items()}
    row = {name.title(): value for name, value in trip().items()}
    write_file(tmp_path / "2020-05.parquet" / "cabs_2023-02.parquet", [row], columns)

    with session_settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        trips_df = read_trip_folder(spark, str(tmp_path / "2020-05.parquet"))
        actual = collect_rows(trips_df.select("file_month", "ratecodeid", "vendorid"))
    assert actual == [("2023-02", 1.0, None)]


def test_missing_column_error_reports_file_and_column(spark, tmp_path):
    write_file(tmp_path / "good.parquet", [trip()])
    incomplete_schema = {
        name: dtype
        for name, dtype in schemas.TRIP_FILE.items()
        if name != "fare_amount"
    }
    write_file(tmp_path / "lacking.parquet", [trip()], incomplete_schema)
    with pytest.raises(MissingColumnError, match="lacking.parquet.*fare_amount"):
        read_trip_folder(spark, str(tmp_path))


def test_incomplete_and_non_matching_files_are_skipped(spark, tmp_path):
    write_file(tmp_path / "trips_2023-01.parquet", [trip()])
    write_file(tmp_path / "trips_2023-02.parquet" / "part-0.parquet", [trip()])
    write_file(tmp_path / "weather_2023-01.parquet", [], schemas.WEATHER_DAY)
    assert read_trip_folder(spark, str(tmp_path), "trips_*").count() == 1


@pytest.mark.parametrize("read", [read_trip_folder, read_trip_table])
@pytest.mark.parametrize("folder", [".", "missing"])
def test_missing_trip_files_raise_file_not_found(spark, tmp_path, read, folder):
    with pytest.raises(FileNotFoundError, match="No trip file"):
        read(spark, str(tmp_path / folder))
