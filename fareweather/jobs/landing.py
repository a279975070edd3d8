"""Copy each month's trips to the landing directory once, without transformation."""

import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareweather.frames import (
    MAX_PARTITIONS_PER_WRITE,
    collect_distinct_values,
    count_rows_by_key,
    partitioned_writer,
)
from fareweather.sources.storage import SUCCESS_MARKER, Storage

logger = logging.getLogger(__name__)


class LandedMonth(NamedTuple):
    """Result for a requested month, with status 'landed', 'skipped' or 'unknown'."""

    month_key: str
    status: str
    row_count: int | None


def month_path(landing_dir: str, month: str) -> str:
    """Return the path for a month in the landing directory."""
    return f"{landing_dir}/trips_{quote(month, safe='')}.parquet"


def select_months(catalog: DataFrame, months: Sequence[str] | None = None) -> list[str]:
    """Return the requested months that exist in the catalog, logging a warning for the rest.

    If ``months`` is None or empty, return all months in the catalog.
    """
    available = collect_distinct_values(catalog, "month_key")
    for month in sorted(set(months or ()).difference(available)):
        logger.warning("Month %r is not in the catalog and is left out", month)
    return [month for month in available if not months or month in months]


def land_trip_files(
    source: DataFrame,
    catalog: DataFrame,
    landing_dir: str,
    months: Sequence[str] | None = None,
) -> list[LandedMonth]:
    """Copy the requested months from ``source`` by ``file_month``, skipping those already landed.

    A month with a success marker is complete and is never rewritten. Partial output left without
    a marker by an interrupted run is overwritten.
    """
    storage = Storage(source.sparkSession)
    selected = select_months(catalog, months)
    missing = [
        month
        for month in selected
        if not storage.is_complete(month_path(landing_dir, month))
    ]
    if missing:
        _write_months(source, missing, landing_dir, storage)

    row_counts = _count_rows(source.sparkSession, landing_dir, selected)
    report = [
        (
            LandedMonth(
                month, "landed" if month in missing else "skipped", row_counts[month]
            )
            if month in selected
            else LandedMonth(month, "unknown", None)
        )
        for month in dict.fromkeys(months or selected)
    ]
    logger.info(
        "Landed %d months, skipped %d", len(missing), len(selected) - len(missing)
    )
    return report


def overwrite_landed_months(source: DataFrame, landing_dir: str) -> None:
    """Land every month in ``source`` unchanged, overwriting any existing version."""
    if months := collect_distinct_values(source, "file_month"):
        _write_months(source, months, landing_dir, Storage(source.sparkSession))


def _write_months(
    source: DataFrame, months: list[str], landing_dir: str, storage: Storage
) -> None:
    """Write months in batches that keep tasks below the open file limit, regardless of row order.

    Adjacent months share a scan, which can skip the remaining data if the source is time-ordered.
    """
    for start in range(0, len(months), MAX_PARTITIONS_PER_WRITE):
        _write_month_batch(
            source,
            months[start : start + MAX_PARTITIONS_PER_WRITE],
            landing_dir,
            storage,
        )


def _write_month_batch(
    source: DataFrame, months: list[str], landing_dir: str, storage: Storage
) -> None:
    """Write the months to a temporary directory in one scan, then move each to its target path."""
    batch_df = source.filter(col("file_month").isin(months))
    with storage.temporary_path(landing_dir) as temp_dir:
        # Partition by a copy of file_month so the original column stays in the data files.
        partitioned_writer(
            batch_df.withColumn("month", col("file_month")), "month"
        ).parquet(temp_dir)
        partition_dirs = storage.partition_folders(temp_dir)
        for month in months:
            target = month_path(landing_dir, month)
            if month in partition_dirs and not storage.exists(target):
                storage.publish_folder(partition_dirs[month], target)
            else:
                batch_df.filter(col("file_month") == month).write.parquet(
                    target, mode="overwrite"
                )
                storage.touch(f"{target}/{SUCCESS_MARKER}")


def _count_rows(
    spark: SparkSession, landing_dir: str, months: list[str]
) -> dict[str, int]:
    """Count rows per landed month in a single job, without reading any data columns."""
    if not months:
        return {}
    paths = [month_path(landing_dir, month) for month in months]
    path_expr = "url_decode(regexp_extract(_metadata.file_path, '.*(/trips_[^/]*[.]parquet)', 1))"
    row_counts = count_rows_by_key(
        spark.read.schema("file_month string").parquet(*paths), path_expr
    )
    return {month: row_counts.get(month_path("", month), 0) for month in months}
