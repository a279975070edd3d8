"""Read and write operations for named Parquet tables under one root folder.

Tables are registered as external tables in the session catalog. Table folders and a small SQL file
per view are the source of truth, so a session without a metastore re-registers both on first use.
Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from fareweather import schemas
from fareweather.frames import (
    ROWS_PER_TASK,
    count_rows_by_key,
    join_null_safe,
    create_local_dataframe,
    partitioned_writer,
)
from fareweather.functions.literals import text
from fareweather.schemas import Columns
from fareweather.session import new_work_folder
from fareweather.sources.catalog import Catalog, build_table_ddl, build_view_ddl
from fareweather.sources.storage import SUCCESS_MARKER, Storage, partition_folder
from fareweather.sources.tables import RELATIONS_BY_NAME, Relation, Table

# Approximate number of rows to write per partition value, used to salt skewed partitions.
PartitionSizes = Mapping[object, int]

_MIN_ROWS_PER_SLICE = 50_000
_ALTERNATE_FOLDER = ".second"
# Prefix of the folder where Spark stages a dynamic partition overwrite before committing it.
_STAGING_PREFIX = ".spark-staging-"
_APPLIED_MARKER = "_APPLIED"


class Warehouse:
    """The tables under ``root``. ``prefix`` isolates warehouses that share a catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.absolute(root)
        self.prefix = prefix
        self._catalog = Catalog(spark, self.root, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return a warehouse with a unique prefix; ``root`` defaults to a new shared work folder."""
        root = root or new_work_folder(spark, "warehouse")
        return cls(spark, root, f"run_{uuid.uuid4().hex[:12]}_")

    def name(self, relation: Relation) -> str:
        """Return the qualified SQL name of a table or view."""
        return self._catalog.name(relation)

    def location(self, relation: Relation) -> str:
        """Return a table's active data folder; see ``replace``."""
        primary_path = self._first_folder(relation)
        return primary_path + (self.storage.read_text(f"{primary_path}.current") or "")

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint folder of the stream that maintains a table."""
        return f"{self.root}/checkpoints/{table.layer}/{table.name}"

    def has_folder(self, table: Table) -> bool:
        """Return whether a table's folder exists, even if no write has completed."""
        return self.storage.exists(self._first_folder(table))

    def is_stream_sink(self, table: Table) -> bool:
        """Return whether a stream appends to a table and therefore tracks its contents."""
        return self.storage.exists(f"{self.checkpoint(table)}/batches")

    def partitions(self, table: Table) -> set[str]:
        """Return a table's partition values as strings, including truncated partitions."""
        return set(self.storage.partition_folders(self.location(table)))

    def stamps(
        self, table: Table, partitions: Iterable | None = None
    ) -> dict[str, str]:
        """Return a hash of each partition's file names. Any write to a partition changes its hash."""
        folders = self.storage.partition_folders(self.location(table))
        selected = (
            folders if partitions is None else folders.keys() & map(str, partitions)
        )
        return {
            value: hashlib.sha256(
                "/".join(self.storage.names(folders[value])).encode()
            ).hexdigest()
            for value in selected
        }

    def require(self, relation: Relation) -> str:
        """Ensure a table or view is registered in this session and return its name.

        Raises ``FileNotFoundError`` if it was never fully written. No files are modified.
        """
        if definition := self.storage.read_text(f"{self._first_folder(relation)}.sql"):
            self._catalog.define(relation, self._resolved(definition))
        else:
            self._check_owner(relation)
            location = self.location(relation)
            if not self.storage.is_complete(location):
                raise FileNotFoundError(
                    f"{self.name(relation)} has not been fully written"
                )
            self._catalog.register(
                relation, location, self.storage.partition_folders(location)
            )
        return self.name(relation)

    def read(self, relation: Relation) -> DataFrame:
        """Read a table or view by name."""
        df = self.spark.table(self.require(relation))
        return (
            _restore_declared_columns(relation, df)
            if isinstance(relation, Table)
            else df
        )

    def stored_rows(
        self, table: Table, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read a table or selected partitions directly from storage; empty if never written."""
        return self._read_folder(table, self.location(table), partitions)

    def attach(self, relation: Relation, columns: Columns, path: str) -> None:
        """Register Parquet files outside the warehouse as an external table."""
        location = self.storage.absolute(path)
        self._catalog.check_owner(relation, [location])
        self._define(relation, build_table_ddl(relation, columns, location))

    def publish_view(
        self,
        view: Relation,
        columns: Iterable[str],
        source: Relation,
        build_query: Callable[[str], str],
    ) -> None:
        """Save ``build_query(source name)`` as a non-materialized view, evaluated on every read."""
        self._define(
            view, build_view_ddl(view, columns, build_query(f"${{{source.key}}}"))
        )

    def replace(
        self, table: Table, df: DataFrame, sizes: PartitionSizes | None = None
    ) -> None:
        """Atomically replace a table, creating it and its namespace if they are missing.

        A table alternates between two folders. Data is written to the inactive one, then a pointer
        file switches readers over. The previous version is retained until the next replacement.
        """
        self._check_writable(table)
        primary_path = self._first_folder(table)
        target = current = self.location(table)
        if self.storage.is_complete(current):
            target = (
                primary_path + _ALTERNATE_FOLDER
                if current == primary_path
                else primary_path
            )
        writer = _build_writer(table, df, sizes).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(target, mode="overwrite")
        if target != current:
            self.storage.touch(f"{target}/{SUCCESS_MARKER}")
            self.storage.publish_text(
                f"{primary_path}.current", target.removeprefix(primary_path)
            )
        self.mark_written(table)

    def append(
        self, table: Table, df: DataFrame, sizes: PartitionSizes | None = None
    ) -> None:
        """Append rows to a table."""
        self._check_writable(table)
        # With the default attempt ID, the commit would pick up task files left by a killed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = _build_writer(table, df, sizes).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(self.location(table), mode="append")
        self.mark_written(table)

    def append_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch to a partitioned table.

        Files are staged in the stream's checkpoint folder, then moved into the table. A replay
        moves any remaining files.
        """
        staging_path = f"{self.checkpoint(table)}/batches/{batch_id}"
        location = self.location(table)
        if not self.storage.is_complete(staging_path):
            writer = _build_writer(table, df, None).option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(staging_path, mode="overwrite")
            self.storage.touch(f"{staging_path}/{SUCCESS_MARKER}")
        for folder in self.storage.names(staging_path):
            self.storage.make_folder(f"{location}/{folder}")
            for name in self.storage.names(f"{staging_path}/{folder}"):
                self.storage.move(
                    f"{staging_path}/{folder}/{name}", f"{location}/{folder}/{name}"
                )
        self.mark_written(table)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        emptied: Iterable = (),
        sizes: PartitionSizes | None = None,
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any in ``emptied`` that receive no rows.

        Spark commits partitions only after all rows are written, so ``df`` may read from them and
        a failed task changes nothing. Other partitions are untouched.
        """
        self._check_writable(table)
        self.finish_interrupted_swaps(table)
        location, hashes_before = self.location(table), self.stamps(
            table, emptied := list(emptied)
        )
        _overwrite_partitions(table, df, sizes, location)
        column = table.partitioning.column
        hashes_after = self.stamps(table, emptied)
        for value in emptied:
            if hashes_before.get(str(value)) == hashes_after.get(str(value)):
                empty_df = create_local_dataframe(
                    self.spark, [], table.stored_columns
                ).drop(column)
                empty_df.write.parquet(
                    partition_folder(location, column, value), mode="overwrite"
                )
        self.mark_written(table)

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``keys``; see ``merge``."""

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            unmatched_df = join_null_safe(
                existing_df, df.select(*keys), keys, "left_anti"
            )
            return unmatched_df.unionByName(
                schemas.conform_to_schema(df, table.columns)
            )

        self.merge(table, df, apply_upsert)

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> set:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing rows)``.

        The merged rows are written once. ``changes_df`` is read more than once and should be
        cached. Returns the affected partition values.
        """
        self.finish_interrupted_swaps(table)
        partition_sizes = count_rows_by_key(changes_df, table.partitioning.expression)
        if not self.has_folder(table):
            self.replace(table, merge_fn(self.stored_rows(table)), partition_sizes)
        elif partition_sizes:
            merged_df = merge_fn(self.stored_rows(table, partition_sizes))
            self.replace_partitions(
                table, merged_df, emptied=partition_sizes, sizes=partition_sizes
            )
        else:
            self.mark_written(table)
        return set(partition_sizes)

    def finish_interrupted_swaps(self, table: Table) -> None:
        """Recover partitions that a killed job had fully staged but not yet committed."""
        location = self.location(table)
        for name in self.storage.names(location, hidden=True):
            if name.startswith(_STAGING_PREFIX):
                staging_path = f"{location}/{name}"
                markers = self.storage.names(staging_path, hidden=True)
                if SUCCESS_MARKER in markers and _APPLIED_MARKER not in markers:
                    df = self._read_folder(
                        table,
                        staging_path,
                        self.storage.partition_folders(staging_path),
                    )
                    _overwrite_partitions(table, df, None, location)
                    self.storage.touch(f"{staging_path}/{_APPLIED_MARKER}")

    def mark_written(self, table: Table) -> None:
        """Write a table's success marker and sync the catalog with its folder."""
        location = self.location(table)
        self.storage.touch(f"{location}/{SUCCESS_MARKER}")
        self._check_owner(table)
        self._catalog.register(
            table, location, self.storage.partition_folders(location)
        )

    def _first_folder(self, relation: Relation) -> str:
        return f"{self.root}/{relation.layer}/{relation.name}"

    def _read_folder(
        self, table: Table, folder: str, partitions: Iterable | None
    ) -> DataFrame:
        if partitions is None:
            paths = [folder] if self.storage.exists(folder) else []
        else:
            partition_paths = self.storage.partition_folders(folder)
            paths = [
                partition_paths[value]
                for value in partition_paths.keys() & map(str, partitions)
            ]
        if not paths:
            return create_local_dataframe(self.spark, [], table.columns)
        reader = self.spark.read.schema(schemas.to_ddl(table.stored_columns))
        return _restore_declared_columns(
            table, reader.option("basePath", folder).parquet(*paths)
        )

    def _check_owner(self, relation: Relation) -> None:
        primary_path = self._first_folder(relation)
        self._catalog.check_owner(
            relation, (primary_path, primary_path + _ALTERNATE_FOLDER)
        )

    def _define(self, relation: Relation, definition: str) -> None:
        if self.storage.exists(self._first_folder(relation)):
            raise ValueError(f"{self.name(relation)} is a stored table")
        self._catalog.define(relation, self._resolved(definition))
        self.storage.publish_text(f"{self._first_folder(relation)}.sql", definition)

    def _resolved(self, definition: str) -> str:
        """Register each relation referenced as ``${layer.name}`` and substitute its catalog name."""
        return re.sub(
            r"\$\{(\w+\.\w+)\}",
            lambda match: self.require(RELATIONS_BY_NAME[match[1]]),
            definition,
        )

    def _check_writable(self, table: Table) -> None:
        if self.storage.exists(f"{self._first_folder(table)}.sql"):
            raise ValueError(
                f"{self.name(table)} is a view over other files and cannot be written"
            )
        self._check_owner(table)
        if self.is_stream_sink(table):
            raise ValueError(
                f"{self.name(table)} is fed by a stream, so no other job may write it"
            )


def _overwrite_partitions(
    table: Table, df: DataFrame, sizes: PartitionSizes | None, folder: str
) -> None:
    writer = _build_writer(table, df, sizes).option("partitionOverwriteMode", "dynamic")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(folder, mode="overwrite")


def _restore_declared_columns(table: Table, df: DataFrame) -> DataFrame:
    """Select the declared columns, restoring '' partition values that Spark reads back as null."""
    if table.partitioning and table.partitioning.sql_type == "string":
        df = df.fillna("", [table.partitioning.column])
    return df.selectExpr(*table.columns)


def _build_writer(
    table: Table, df: DataFrame, sizes: PartitionSizes | None
) -> DataFrameWriter:
    """Build a writer that applies the table's schema, partitioning and clustering."""
    df = schemas.conform_to_schema(df, table.columns)
    partition_cols = []
    if table.partitioning:
        partition_cols = [table.partitioning.column]
        df = df.withColumn(
            table.partitioning.column, expr(table.partitioning.expression)
        )
    if table.cluster_by:
        df = _repartition_for_write(table, df, partition_cols, sizes or {})
        df = df.sortWithinPartitions(*partition_cols, *table.cluster_by)
    elif table.partitioning:
        return partitioned_writer(df, table.partitioning.column)
    return df.write.partitionBy(*partition_cols)


def _repartition_for_write(
    table: Table, df: DataFrame, partition_cols: list[str], sizes: PartitionSizes
) -> DataFrame:
    """Repartition by the table's partition column while limiting task skew."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    salt = _salt(table, df.sparkSession, sizes)
    fits_one_task_per_core = sum(sizes.values()) <= cores * ROWS_PER_TASK
    if salt is None and len(sizes) > cores and fits_one_task_per_core:
        # A rebalance would coalesce many small partitions into one task that writes them serially.
        return df.repartition(cores, *partition_cols)
    # A rebalance also splits partitions that are still too large, e.g. from many identical rows.
    if salt is None:
        return df.hint("rebalance", *partition_cols)
    return (
        df.withColumn("_salt", salt)
        .hint("rebalance", *partition_cols, "_salt")
        .drop("_salt")
    )


def _salt(table: Table, spark: SparkSession, sizes: PartitionSizes) -> Column | None:
    """Return a salt column for skewed partitions (about four buckets per core), or None if no skew.

    The salt is a hash of the row's contents, so it is deterministic across task retries.
    """
    target_bucket_size = sum(sizes.values()) / (
        4 * spark.sparkContext.defaultParallelism
    )
    threshold = max(target_bucket_size, _MIN_ROWS_PER_SLICE)
    bucket_counts = {
        str(value): math.ceil(size / threshold)
        for value, size in sizes.items()
        if size > threshold
    }
    if not bucket_counts:
        return None
    map_entries = ", ".join(
        f"{text(value)}, {count}" for value, count in bucket_counts.items()
    )
    bucket_count_expr = (
        f"try_element_at(map({map_entries}), string({table.partitioning.column}))"
    )
    return expr(f"pmod(xxhash64({', '.join(table.columns)}), {bucket_count_expr})")
