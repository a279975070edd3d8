"""Readers for stored weather archive responses and daily weather files."""

from pyspark.sql import DataFrame, SparkSession

from fareweather import schemas
from fareweather.schemas import WEATHER_READING, Columns

# A file's date column may be named ``weather_date`` or ``date``. This schema reads both, and the
# expressions below normalize the result to ``schemas.WEATHER_DAY``.
WEATHER_FILE: Columns = {**schemas.WEATHER_DAY, "date": "date"}
DAY_EXPRESSIONS = (
    "coalesce(weather_date, date, raise_error('A weather row has no weather_date or date'))"
    " AS weather_date",
    *WEATHER_READING,
)


def read_weather_days(spark: SparkSession, path: str) -> DataFrame:
    """Read landed daily weather readings from a file, folder or glob. No rows are filtered out.

    A row without a date, e.g. from a file with neither date column, fails the query that reads it.
    """
    return (
        spark.read.schema(schemas.to_ddl(WEATHER_FILE))
        .parquet(path)
        .selectExpr(*DAY_EXPRESSIONS)
    )


def read_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read stored weather archive responses, one row per request."""
    return spark.read.schema(schemas.to_ddl(schemas.WEATHER_RESPONSE)).parquet(path)
