"""Test audit and reader edge cases not covered by the shared test tables."""

from datetime import date

from fareweather import schemas
from fareweather.operators.audits import duplicate_trips, net_daily_revenue
from fareweather.operators.quality import monthly_distribution_drift
from fareweather.sources.weather_files import read_weather_days
from tests import builders
from tests.builders import trip, weather_day
from tests.compare import assert_same_rows, collect_rows


def test_tracks_duplicates_across_more_than_64_source_files(spark):
    months = [
        f"{year}-{month:02}" for year in range(2010, 2023) for month in range(1, 13)
    ]
    dense_duplicates = [trip(file_month=month) for month in months]
    sparse_duplicates = [
        trip(file_month=months[n], total_amount=1.0) for n in (63, 63, 127, 128)
    ]
    result_df = duplicate_trips(
        builders.landed(spark, dense_duplicates + sparse_duplicates)
    )
    assert_same_rows(
        result_df.select("copies", "source_files", "first_file_month"),
        [(156, 156, "2010-01"), (4, 3, months[63])],
    )


def test_duplicate_refund_cancels_only_one_trip(spark):
    refund = trip(fare_amount=-10.0, total_amount=-12.0)
    rows = [trip(), trip(), trip(passenger_count=2), refund, refund]
    net_revenue_df = net_daily_revenue(builders.landed(spark, rows))
    assert collect_rows(net_revenue_df) == [(date(2023, 1, 2), 3, 1, 1, 1, 36.0, 12.0)]


def test_tariff_change_causes_drift_only_in_fares(spark):
    old_trips = [
        trip("2023-01-05", fare_amount=fare) for fare in (5.0, 10.0, 10.0, 20.0)
    ]
    new_trips = [trip("2023-03-05", fare_amount=fare) for fare in (10.001, 30.0)]
    drift_df = monthly_distribution_drift(builders.clean(spark, old_trips + new_trips))
    expected = {"fare": 0.75, "distance": 0.0, "duration": 0.0}
    assert_same_rows(
        drift_df,
        [("2023-03", name, "2023-01", 2, 4, drift) for name, drift in expected.items()],
    )


def test_weather_reader_accepts_either_date_column_name(spark, tmp_path):
    builders.write_file(
        tmp_path / "a.parquet", [weather_day("2023-01-01")], schemas.WEATHER_DAY
    )
    alternate_schema = {
        "date": "date",
        **schemas.WEATHER_READING,
        "weather_label": "string",
    }
    builders.write_file(
        tmp_path / "b.parquet", [{"date": date(2023, 2, 1)}], alternate_schema
    )
    weather_df = read_weather_days(spark, f"{tmp_path}/*.parquet")
    assert weather_df.dtypes == list(schemas.WEATHER_DAY.items())
    assert_same_rows(
        weather_df.select("weather_date"), [(date(2023, 1, 1),), (date(2023, 2, 1),)]
    )
