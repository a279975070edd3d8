"""Warehouse table and view definitions: names, schemas and storage layouts."""

from dataclasses import dataclass

from fareweather import schemas
from fareweather.functions.clock import calendar_date, month_key
from fareweather.schemas import PICKUP, ZONE, Columns


@dataclass(frozen=True)
class Relation:
    """A named table or view. Each layer maps to a catalog namespace."""

    layer: str
    name: str

    @property
    def key(self) -> str:
        """The qualified name within a warehouse, such as ``raw.trips``."""
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column. A ``derived`` column is hidden from readers."""

    column: str
    sql_type: str = "string"
    derived: str | None = None

    @property
    def expression(self) -> str:
        """The SQL expression for a row's partition value, which must never be null."""
        return self.derived or self.column


@dataclass(frozen=True)
class Table(Relation):
    """A Parquet table.

    With ``cluster_by``, writes shuffle rows by partition and sort them by these columns, producing
    fewer files with tight min/max statistics. Without it, rows are written without a shuffle.
    """

    columns: Columns
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> Columns:
        """The declared columns plus the partition column."""
        if not self.partitioning:
            return self.columns
        return {**self.columns, self.partitioning.column: self.partitioning.sql_type}


# Weather data grows with the number of sites. More buckets make updates cheaper, but each adds a
# file per month. Existing weather tables must be rebuilt if this changes.
SITE_BUCKETS = 4


def _partition_by_month_and_site(month: str) -> Partitioning:
    bucket = f"pmod(xxhash64(site), {SITE_BUCKETS})"
    return Partitioning("month_bucket", derived=f"concat({month}, '_', {bucket})")


_BY_FILE = Partitioning("file_month")
# Finer partitioning would create too many small files for tables with one row per day.
_BY_PICKUP_YEAR = Partitioning("pickup_year", "int", "year(pickup_date)")
_RESPONSE_METADATA_COLUMNS = {"request_id": "bigint", "fetched_at": "timestamp_ntz"}
# The last micro-batch included in a row's running totals.
_BATCH_ID_COLUMN = {"batch_id": "bigint"}

# A response with no days is stored as one null-date row, so an older response cannot replace it.
WEATHER_MONTHS = Table(
    "landing",
    "weather_months",
    {
        "site": "string",
        "file_month": "string",
        **schemas.LABELLED_WEATHER_DAY,
        **_RESPONSE_METADATA_COLUMNS,
    },
    _partition_by_month_and_site("file_month"),
    cluster_by=("site", "weather_date"),
)
ATTACHED_TRIP_FILES = Relation("landing", "trip_files")
ATTACHED_WEATHER_FILES = Relation("landing", "weather_files")

RAW_TRIPS = Table(
    "raw", "trips", {"file_month": "string", **schemas.RAW_TRIP}, _BY_FILE
)
RAW_WEATHER = Table("raw", "weather", schemas.LABELLED_WEATHER_DAY)
DISTINCT_TRIPS = Table(
    "raw",
    "distinct_trips",
    schemas.METER_RECORD,
    Partitioning(
        "pickup_day", derived=f"coalesce(string({calendar_date(PICKUP)}), 'unknown')"
    ),
    cluster_by=(PICKUP,),
)
CURRENT_WEATHER = Table(
    "raw",
    "current_weather",
    {"site": "string", **schemas.WEATHER_DAY, **_RESPONSE_METADATA_COLUMNS},
    _partition_by_month_and_site(month_key("weather_date")),
    cluster_by=("site", "weather_date"),
)
WEATHER_HISTORY = Table(
    "raw",
    "weather_history",
    {
        "site": "string",
        "weather_date": "date",
        "version": "bigint",
        **schemas.WEATHER_READING,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)

REJECTED_TRIPS = Table(
    "quarantine", "trips", {**schemas.TRIP_FILE, "stage": "string", "reason": "string"}
)
REJECTED_RESPONSES = Table(
    "quarantine", "weather_responses", {**schemas.WEATHER_RESPONSE, "reason": "string"}
)

STAGED_TRIPS = Relation("staging", "trips")
STAGED_WEATHER = Relation("staging", "weather")
TRIPS_BY_DATE = Table(
    "staging",
    "trips_by_date",
    {**schemas.STAGED_TRIP, "file_month": "string"},
    Partitioning("pickup_date", "date"),
    cluster_by=("pickup_at",),
)

DAILY_MART = Table(
    "marts",
    "daily_metrics",
    schemas.DAILY_MART,
    _BY_PICKUP_YEAR,
    cluster_by=("pickup_date",),
)
# ``source`` identifies the raw table files that a month's totals were computed from.
FILE_DAY_TOTALS = Table(
    "marts",
    "file_day_totals",
    {
        "file_month": "string",
        "pickup_date": "date",
        **schemas.DAY_TOTALS,
        "source": "string",
    },
    _BY_FILE,
    cluster_by=("pickup_date",),
)
ZONE_MART = Table(
    "marts",
    "zone_daily_metrics",
    {
        "pickup_date": "date",
        ZONE: "bigint",
        "total_trips": "bigint",
        "total_passengers": "double",
        "total_revenue": "double",
        "avg_tip_pct": "double",
        "avg_speed_mph": "double",
        "pct_card_payments": "double",
        "is_bad_weather_day": "boolean",
    },
)
FILE_QUALITY = Table(
    "marts",
    "file_quality",
    {
        "file_month": "string",
        "total_rows": "bigint",
        "rejected_rows": "bigint",
        "earliest_pickup": "timestamp_ntz",
        "latest_pickup": "timestamp_ntz",
        "min_fare": "double",
        "max_fare": "double",
        "avg_fare": "double",
        "avg_tip": "double",
        "pct_card_payments": "double",
    },
    cluster_by=("file_month",),
)
ZONE_HOURS = Table(
    "marts",
    "zone_hours",
    {
        ZONE: "bigint",
        "hour_start": "timestamp_ntz",
        "trips": "bigint",
        "passengers": "double",
        "revenue": "double",
        **_BATCH_ID_COLUMN,
    },
    Partitioning("pickup_month", derived=month_key("hour_start")),
    cluster_by=("hour_start", ZONE),
)
DAILY_CORRECTIONS = Table(
    "marts",
    "daily_corrections",
    {
        "pickup_date": "date",
        "file_month": "string",
        "revision": "bigint",
        "added_trips": "bigint",
        "total_trips": "bigint",
        "total_revenue": "double",
        "batch_id": "bigint",
    },
    Partitioning("batch_id", "bigint"),
    cluster_by=("pickup_date", "revision"),
)
TRIP_WEATHER_DAYS = Table(
    "marts",
    "trip_weather_days",
    {
        "pickup_date": "date",
        "total_trips": "bigint",
        "precipitation": "double",
        "is_bad_weather_day": "boolean",
        "request_id": "bigint",
    },
    _BY_PICKUP_YEAR,
    cluster_by=("pickup_date",),
)

# State tables: the running totals from which streaming jobs build their output tables.
DAY_STATE = Table(
    "state",
    "day_totals",
    {"pickup_date": "date", **schemas.DAY_TOTALS, **_BATCH_ID_COLUMN},
    _BY_PICKUP_YEAR,
    cluster_by=("pickup_date",),
)
FILE_STATE = Table(
    "state",
    "file_totals",
    {"file_month": "string", **schemas.FILE_TOTALS, **_BATCH_ID_COLUMN},
    Partitioning("file_year", derived="left(file_month, 4)"),
    cluster_by=("file_month",),
)
JOIN_STATE = Table(
    "state",
    "trip_weather_days",
    {
        "pickup_date": "date",
        "total_trips": "bigint",
        "latest": "struct<fetched_at: timestamp_ntz, request_id: bigint, position: int,"
        " precipitation: double, is_bad: boolean>",
        **_BATCH_ID_COLUMN,
    },
    _BY_PICKUP_YEAR,
    cluster_by=("pickup_date",),
)

RELATIONS_BY_NAME = {
    obj.key: obj for obj in list(globals().values()) if isinstance(obj, Relation)
}
