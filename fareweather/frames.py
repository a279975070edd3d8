"""DataFrame utilities shared by the operators."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from fareweather.schemas import Columns, to_ddl
from fareweather.session import (
    DEFAULT_SETTINGS,
    OPEN_FILES_SETTING,
    ensure_shared_folder,
)
from fareweather.sources.storage import Storage

MAX_BROADCAST_ROWS = 1_000_000
# Target rows per task for aggregations and sorts; about 130 MB of full trip records.
ROWS_PER_TASK = 500_000
# Partitions a ``partitioned_writer`` task can stream. Reaching the open file limit triggers a sort.
MAX_PARTITIONS_PER_WRITE = int(DEFAULT_SETTINGS[OPEN_FILES_SETTING]) - 1

# A key is hot at about 20,000 rows or more, so a small sample is enough to detect it.
HOT_KEY_SAMPLE_FRACTION = 0.001
HOT_KEY_SAMPLE_THRESHOLD = 20


def named(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def extend(frame: DataFrame, **expressions: str) -> DataFrame:
    """Append new columns, given as ``name="SQL expression"`` pairs."""
    return frame.select("*", *named(**expressions))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame of local parameters or report rows whose exact size the planner knows."""
    rows = list(rows)
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


def add_group_placeholders(
    frame: DataFrame, groups: Iterable[Sequence], keys: Columns
) -> DataFrame:
    """Add a row with null non-key columns per group, so aggregations include empty groups."""
    placeholders = create_local_dataframe(frame.sparkSession, groups, keys)
    return frame.unionByName(placeholders, allowMissingColumns=True)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def broadcast_if_small(frame: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit.

    Above the limit, the join shuffles and adaptive query execution splits skewed partitions.
    """
    return broadcast(frame) if row_count <= MAX_BROADCAST_ROWS else frame


def collect_distinct_values(frame: DataFrame, expression: str) -> list:
    """Collect the sorted distinct values of a non-null, low-cardinality key, such as a date."""
    return sorted(row[0] for row in frame.selectExpr(expression).distinct().collect())


def count_rows_by_key(frame: DataFrame, expression: str) -> dict:
    """Collect the row count for each value of a low-cardinality key, such as a date."""
    return dict(frame.groupBy(expr(expression)).count().collect())


def aggregate_duplicates(
    frame: DataFrame,
    keys: Sequence[str],
    row_count: int,
    hot_key_candidates: DataFrame | None = None,
    **aggregations: str,
) -> DataFrame:
    """Aggregate about ``row_count`` rows by mostly unique ``keys``, bounding the rows per task.

    A plain groupBy would buffer every row a task scans, with little reduction from partial
    aggregation, so large inputs are repartitioned first. Only hot keys are partially aggregated
    before the shuffle, to avoid skew. They are detected by sampling, which affects the execution
    plan but never the result. If the rows that may contain hot keys are known, pass them as
    ``hot_key_candidates`` to avoid an extra scan.
    """
    if row_count <= ROWS_PER_TASK:
        return frame.groupBy(*keys).agg(*named(**aggregations))
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        frame.sparkSession.sparkContext.defaultParallelism,
    )
    # Grouping normalises doubles, so repartitioning by the raw keys would cause a second shuffle.
    hashed = frame.withColumn("_hash", F.hash(*keys))
    sample = (frame if hot_key_candidates is None else hot_key_candidates).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    sample_counts = sample.groupBy(F.hash(*keys).alias("_hash")).count()
    hot_key_counts = sample_counts.filter(
        col("count") >= HOT_KEY_SAMPLE_THRESHOLD
    ).orderBy(desc("count"))
    subsets = []
    if hot_hashes := hot_key_counts.select("_hash").take(num_partitions):
        # Use joins: filtering on a hash of many columns would take exponential planning time.
        hot_hashes_df = broadcast(
            create_local_dataframe(frame.sparkSession, hot_hashes, {"_hash": "int"})
        )
        subsets.append(hashed.join(hot_hashes_df, "_hash", "semi"))
        hashed = hashed.join(hot_hashes_df, "_hash", "anti")
    subsets.append(hashed.repartition(num_partitions, "_hash"))
    aggregated = union_all(
        subset.groupBy("_hash", *keys).agg(*named(**aggregations)) for subset in subsets
    )
    return aggregated.drop("_hash")


def partitioned_writer(frame: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that partitions by ``column`` without a shuffle or sort.

    By default, each task sorts its rows in memory so that it needs only one open file. Unless the
    session already sets an open file limit, this enables concurrent writers, and tasks sort only
    when they reach the limit. The setting is not restored, as that would break in-progress writes.
    """
    conf = frame.sparkSession.conf
    if conf.get(OPEN_FILES_SETTING, None) is None:
        conf.set(OPEN_FILES_SETTING, DEFAULT_SETTINGS[OPEN_FILES_SETTING])
    return frame.write.partitionBy(column)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    ensure_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Write a DataFrame to temporary Parquet files in the shared directory for repeated reads.

    Unlike caching, this avoids rescanning the source trips when an executor is lost.
    """
    spark = frame.sparkSession
    with Storage(spark).temporary_path(ensure_shared_folder(spark)) as temp_dir:
        frame.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{temp_dir}/rows")


def runs_on_executors(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
