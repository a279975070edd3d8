"""Jobs that publish the stored mart to the dashboard. They never modify the warehouse."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareweather import schemas
from fareweather.frames import materialize
from fareweather.operators.dashboard import PANELS, hourly_payment_profile
from fareweather.operators.marts import sort_by_date
from fareweather.session import run_concurrently
from fareweather.sources import tables
from fareweather.sources.storage import Storage
from fareweather.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

EXPORT_FILE_NAME = "daily_metrics.parquet"
TABLE_VIEW = "mart_table"


class Export(NamedTuple):
    """Path, row count and file size of an exported mart."""

    path: str
    rows: int
    size_bytes: int


def export_mart(warehouse: Warehouse, output_dir: str) -> Export:
    """Write the mart as a single Parquet file in ``output_dir``, replacing any previous export."""
    path = f"{output_dir}/{EXPORT_FILE_NAME}"
    size_bytes = _publish_parquet_file(
        _to_sorted_single_partition(warehouse.read(tables.DAILY_MART)),
        output_dir,
        EXPORT_FILE_NAME,
    )
    export = Export(path, read_export(warehouse.spark, path).count(), size_bytes)
    logger.info("Wrote %s: %d rows, %d bytes", *export)
    return export


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported mart, which dashboard operators accept in place of the warehouse table."""
    return spark.read.schema(schemas.to_ddl(schemas.DAILY_MART)).parquet(path)


def serve_panel(spark: SparkSession, panel: str, source: Warehouse | str) -> DataFrame:
    """Build one of ``PANELS`` from either a warehouse's mart or an export path.

    No trip data is read, and time series are sorted by date. Raises ``ValueError`` for an unknown
    panel.
    """
    if panel not in PANELS:
        raise ValueError(
            f"There is no panel {panel!r}; choose from {', '.join(PANELS)}"
        )
    if isinstance(source, Warehouse):
        return PANELS[panel](
            _to_sorted_single_partition(source.read(tables.DAILY_MART))
        )
    return PANELS[panel](_to_sorted_single_partition(read_export(spark, source)))


def serve_hourly_profile(warehouse: Warehouse) -> DataFrame:
    """Aggregate staged trips and fares by hour and payment method, sorted by hour."""
    return hourly_payment_profile(warehouse.read(tables.STAGED_TRIPS))


def refresh_dashboard(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Write each panel, and the full mart as ``TABLE_VIEW``, to ``output_dir/<name>.parquet``.

    All outputs use one snapshot of the mart, so they stay consistent under concurrent updates.
    Daily rows are sorted by date. Returns DataFrames read back from the files, keyed by name.
    """
    spark = warehouse.spark
    snapshot_df = materialize(
        _to_sorted_single_partition(warehouse.read(tables.DAILY_MART))
    )
    builders = {**PANELS, TABLE_VIEW: sort_by_date}

    def publish_panel(name: str) -> DataFrame:
        panel_df = builders[name](snapshot_df)
        _publish_parquet_file(panel_df, output_dir, f"{name}.parquet")
        return spark.read.schema(panel_df.schema).parquet(
            f"{output_dir}/{name}.parquet"
        )

    published_dfs = run_concurrently(
        spark, [partial(publish_panel, name) for name in builders]
    )
    return dict(zip(builders, published_dfs, strict=True))


def _to_sorted_single_partition(mart_df: DataFrame) -> DataFrame:
    """Coalesce the mart to one partition and sort it by date.

    This is safe because the mart has one row per day regardless of trip volume.
    """
    return mart_df.coalesce(1).sortWithinPartitions("pickup_date")


def _publish_parquet_file(df: DataFrame, output_dir: str, file_name: str) -> int:
    """Write a small DataFrame as a single Parquet file and return its size in bytes.

    The file is published atomically, and other files in the directory are unaffected.
    """
    storage = Storage(df.sparkSession)
    with storage.temporary_path(output_dir) as temp_path:
        df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(temp_path)
        (part_file,) = storage.entries(temp_path)
        storage.publish_file(part_file.path, f"{output_dir}/{file_name}")
    return part_file.size
