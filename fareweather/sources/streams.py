"""Streaming file sources with explicit schemas.

A single Parquet scan cannot read files with conflicting column types. The trip stream therefore
emits the paths of new files, and each micro-batch reads them the same way a batch load does.

A monthly file is either a single Parquet file or a folder of ``part-*`` files sharing a schema.
Move it into the inbox only once it is fully written, as the landing job does.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace
from pyspark.sql.streaming import DataStreamReader

from fareweather import schemas
from fareweather.frames import create_local_dataframe
from fareweather.sources.storage import Storage
from fareweather.sources.trip_files import read_trip_parts

_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def read_trip_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Watch a folder for trip files with any column types and emit each new ``path`` once.

    ``file`` is the monthly file that the path belongs to. ``max_batch_bytes`` splits a backlog
    across multiple micro-batches.
    """
    paths_df = (
        _build_stream_reader(spark, _FILE_LISTING, max_batch_bytes)
        .format("binaryFile")
        .load(folder)
    )
    base_path = regexp_replace("path", "/part-[^/]*$", "")
    monthly_file = coalesce(
        nullif(base_path, lit(Storage(spark).absolute(folder))), "path"
    )
    return paths_df.select("path", monthly_file.alias("file"))


def read_response_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a folder of weather response files as a streaming DataFrame."""
    return _build_stream_reader(
        spark, schemas.to_ddl(schemas.WEATHER_RESPONSE), max_batch_bytes
    ).parquet(folder)


def read_batch_trips(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Read the files and part files listed in a micro-batch, conformed to the trip schema."""
    return _read_parts_or_empty(spark, list(_group_parts_by_file(batch_df).values()))


def list_completed_files(spark: SparkSession, batch_df: DataFrame) -> list[str]:
    """List the monthly files whose latest part file is in the micro-batch, oldest first.

    Reading these in full loads a whole month at once, even if its parts span micro-batches.
    """
    storage, completed_files = Storage(spark), []
    for file, batch_paths in _group_parts_by_file(batch_df).items():
        part_files = (
            entry for entry in storage.entries(file) if entry.name.endswith(".parquet")
        )
        latest_part = max(part_files, key=lambda entry: (entry.modified_at, entry.name))
        if latest_part.path in batch_paths:
            completed_files.append((latest_part.modified_at, file))
    return [file for _, file in sorted(completed_files)]


def read_completed_trips(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Read all rows of the files from ``list_completed_files``, conformed to the trip schema."""
    return _read_parts_or_empty(
        spark, [[file] for file in list_completed_files(spark, batch_df)]
    )


def _read_parts_or_empty(spark: SparkSession, files: list[list[str]]) -> DataFrame:
    return (
        read_trip_parts(spark, files)
        if files
        else create_local_dataframe(spark, [], schemas.TRIP_FILE)
    )


def _group_parts_by_file(batch_df: DataFrame) -> dict[str, list[str]]:
    parts_by_file = defaultdict(list)
    for path, file in batch_df.select("path", "file").dropna().collect():
        parts_by_file[file].append(path)
    return parts_by_file


def _build_stream_reader(
    spark: SparkSession, schema: str, max_batch_bytes: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
