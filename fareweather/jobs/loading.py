"""Jobs that load landed files into the raw tables and run post-load quality checks."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from fareweather import schemas
from fareweather.frames import (
    collect_distinct_values,
    count_rows_by_key,
    create_local_dataframe,
    named,
)
from fareweather.functions.numeric import total
from fareweather.functions.weather import weather_label
from fareweather.operators import quality
from fareweather.operators.cleaning import (
    DEFAULT_BOUNDS,
    IS_RAW,
    PICKUP_DATE,
    TripBounds,
    filter_positive,
    raw_trips,
    get_rejected_trips,
)
from fareweather.operators.staging import stage_trips
from fareweather.session import run_concurrently
from fareweather.sources import tables
from fareweather.sources.tables import Table
from fareweather.sources.trip_files import require_trip_files
from fareweather.sources.warehouse import Warehouse
from fareweather.sources.weather_files import DAY_EXPRESSIONS, WEATHER_FILE

logger = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a load fails to read or write its data. The target table is unchanged."""


def load_raw_trips(
    warehouse: Warehouse, landed: DataFrame, **figures: str
) -> int | Row:
    """Overwrite the raw trip table with the rows that pass the load rules; return the row count.

    The load is atomic. If any file is unreadable, ``LoadError`` is raised, the existing data stays
    readable, and no cleanup is needed before the next load.

    Additional aggregates in ``figures`` are computed in the same scan as the count. If any are
    given, the full ``compute_table_stats`` row is returned instead.
    """
    stats = _load_table(warehouse, tables.RAW_TRIPS, raw_trips(landed), **figures)
    return stats if figures else stats.stored_rows


def load_raw_weather(warehouse: Warehouse, weather: DataFrame) -> int:
    """Overwrite the raw weather table with all labelled weather rows; return the row count."""
    return _load_table(warehouse, tables.RAW_WEATHER, weather).stored_rows


def compute_table_stats(
    warehouse: Warehouse, table: Table, **figures: str
) -> DataFrame:
    """Return one row with the ``stored_rows`` count and any ``name="SQL aggregate"`` results."""
    return warehouse.read(table).agg(*named(stored_rows="count(*)", **figures))


def replace_raw_tables(
    warehouse: Warehouse, landed: DataFrame, weather: DataFrame
) -> None:
    """Overwrite both raw tables concurrently, each atomically, without reading them back."""
    loads = ((tables.RAW_TRIPS, raw_trips(landed)), (tables.RAW_WEATHER, weather))
    run_concurrently(
        warehouse.spark, [partial(_replace_table, warehouse, *load) for load in loads]
    )


def load_warehouse(
    warehouse: Warehouse, landed: DataFrame, weather: DataFrame
) -> DataFrame:
    """Overwrite both raw tables and return their data quality report, including row counts."""
    replace_raw_tables(warehouse, landed, weather)
    return quality.quality_report(
        warehouse.read(tables.RAW_TRIPS), warehouse.read(tables.RAW_WEATHER)
    )


def attach_raw_trips(warehouse: Warehouse, path: str) -> None:
    """Register the raw trips as a view over the landed files, without copying the data.

    All files must match the declared schema.
    """
    require_trip_files(warehouse.spark, path)
    view = tables.RAW_TRIPS
    external_table = tables.ATTACHED_TRIP_FILES
    warehouse.attach(external_table, schemas.TRIP_FILE, path)
    warehouse.publish_view(
        view,
        view.columns,
        external_table,
        lambda name: f"SELECT {', '.join(view.columns)} FROM {name} WHERE {IS_RAW}",
    )


def attach_raw_weather(warehouse: Warehouse, path: str) -> None:
    """Register the raw weather as a view over files that ``read_weather_days`` accepts."""
    view = tables.RAW_WEATHER
    external_table = tables.ATTACHED_WEATHER_FILES
    warehouse.attach(external_table, WEATHER_FILE, path)
    exprs = ", ".join(
        [*DAY_EXPRESSIONS, f"{weather_label('weather_code')} AS weather_label"]
    )
    warehouse.publish_view(
        view, view.columns, external_table, lambda name: f"SELECT {exprs} FROM {name}"
    )


def check_not_null(spark: SparkSession, table_name: str, column: str) -> DataFrame:
    """Check a column of any catalog table or view for nulls; ``passed`` holds the result."""
    return quality.check_not_null(spark.table(table_name), column)


def replace_months(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Load new and corrected monthly files into the raw trip table, preserving other months.

    Returns one row per month in the table with the action ('kept', 'replaced' or 'added'), the row
    counts before and after the load, and the revenue after the load.
    """
    table = tables.RAW_TRIPS
    existing_months = warehouse.partitions(table)
    counts_before = count_rows_by_key(warehouse.stored_rows(table), "file_month")
    incoming_months = overwrite_month_partitions(warehouse, delivered)

    def get_action(month: str) -> str:
        if month not in incoming_months:
            return "kept"
        return "replaced" if month in existing_months else "added"

    months_df = create_local_dataframe(
        warehouse.spark,
        [
            (m, get_action(m), counts_before.get(m, 0))
            for m in sorted(existing_months | incoming_months)
        ],
        {"file_month": "string", "action": "string", "rows_before": "bigint"},
    )
    stats_after_df = (
        warehouse.read(table)
        .groupBy("file_month")
        .agg(*named(rows_after="count(*)", revenue_after=total("total_amount")))
    )
    return months_df.join(stats_after_df, "file_month", "left").fillna(0)


def overwrite_month_partitions(warehouse: Warehouse, delivered: DataFrame) -> set[str]:
    """Overwrite the raw trip partitions for the incoming months and return those months.

    Unlike ``replace_months``, this builds no report. A partition is overwritten even if none of
    its incoming rows pass the load rules.
    """
    months = collect_distinct_values(delivered, "file_month")
    warehouse.replace_partitions(tables.RAW_TRIPS, raw_trips(delivered), emptied=months)
    return set(months)


def store_trips_by_date(
    warehouse: Warehouse, landed: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Rebuild and return the staged trips table, partitioned by pickup date.

    Late-arriving rows go to the partition for their pickup date, so filters on ``pickup_date``
    can prune partitions.
    """
    staged_df = stage_trips(filter_positive(landed), bounds, keep=["file_month"])
    warehouse.replace(
        tables.TRIPS_BY_DATE, staged_df, count_rows_by_key(landed, PICKUP_DATE)
    )
    return warehouse.read(tables.TRIPS_BY_DATE)


def quarantine_trips(
    warehouse: Warehouse, landed: DataFrame, bounds: TripBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Rebuild and return the quarantine table of trips rejected during loading or staging."""
    warehouse.replace(tables.REJECTED_TRIPS, get_rejected_trips(landed, bounds))
    return warehouse.read(tables.REJECTED_TRIPS)


def _replace_table(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    try:
        warehouse.replace(table, rows)
    except (Py4JJavaError, PySparkException) as error:
        cause = " ".join(str(error).splitlines()[:2])
        raise LoadError(f"Could not load {warehouse.name(table)}: {cause}") from error


def _load_table(
    warehouse: Warehouse, table: Table, rows: DataFrame, **figures: str
) -> Row:
    _replace_table(warehouse, table, rows)
    stats = compute_table_stats(warehouse, table, **figures).first()
    logger.info("%s now holds %d rows", warehouse.name(table), stats.stored_rows)
    return stats
