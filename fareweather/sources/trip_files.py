"""Monthly trip file readers. A "file" is one Parquet file or a folder of same-schema part files."""

from collections import defaultdict
from collections.abc import Sequence
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareweather import schemas
from fareweather.frames import named, union_all
from fareweather.schemas import Columns
from fareweather.session import run_concurrently
from fareweather.sources.storage import Storage

ANY_FILE = "*.parquet"

_MONTH_IN_PATH = (
    "regexp_extract(_metadata.file_path, '.*([0-9]{4}-[0-9]{2})[.]parquet', 1)"
)


class MissingColumnError(ValueError):
    """A trip file is missing a column required by the raw layer."""


def list_trip_files(
    spark: SparkSession, folder: str, pattern: str = ANY_FILE
) -> list[str]:
    """List the files in a folder whose names match the glob ``pattern``."""
    return [
        e.path for e in Storage(spark).entries(folder) if fnmatchcase(e.name, pattern)
    ]


def read_trip_folder(
    spark: SparkSession, folder: str, pattern: str = ANY_FILE
) -> DataFrame:
    """Read the fully written files of a landing folder as one table; see ``read_trip_files``."""
    paths = list(
        filter(Storage(spark).is_complete, list_trip_files(spark, folder, pattern))
    )
    if not paths:
        raise FileNotFoundError(f"No trip file matches {folder}/{pattern}")
    return read_trip_files(spark, paths)


def read_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read monthly files whose column types may differ into one DataFrame with the declared schema.

    A Parquet scan cannot widen bigint to double, so files with the same schema share a scan and
    each scan is cast before the union. No rows are filtered out.

    Raises ``FileNotFoundError`` if there are no files, and ``MissingColumnError`` if a file is
    missing a required column.
    """
    if not paths:
        raise FileNotFoundError("No trip file was given")
    return read_trip_parts(spark, [[path] for path in paths])


def read_trip_parts(spark: SparkSession, files: Sequence[Sequence[str]]) -> DataFrame:
    """Read and union the given parts of each file, inferring its schema from the first part."""
    file_schemas = run_concurrently(
        spark, [partial(_read_file_schema, spark, parts[0]) for parts in files]
    )
    paths_by_schema = defaultdict(list)
    for parts, schema in zip(files, file_schemas, strict=True):
        paths_by_schema[schemas.to_ddl(schema)].extend(parts)
    return union_all(
        to_trip_schema(spark.read.schema(schema).parquet(*paths))
        for schema, paths in paths_by_schema.items()
    )


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read trips known to match the declared schema, skipping schema inference."""
    require_trip_files(spark, path)
    return spark.read.schema(schemas.to_ddl(schemas.TRIP_FILE)).parquet(path)


def read_month_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog of months available for ingestion."""
    return spark.read.schema(schemas.to_ddl(schemas.MONTH_CATALOG)).parquet(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup table, one row per zone."""
    return spark.read.schema(schemas.to_ddl(schemas.ZONES)).parquet(path)


def to_trip_schema(df: DataFrame) -> DataFrame:
    """Cast a file scan to the trip schema.

    A missing ``file_month`` is derived from the file name; other missing columns are null.
    """
    month_expr = f"coalesce(nullif({_MONTH_IN_PATH}, ''), 'unknown')"
    source_exprs = {
        "file_month": month_expr,
        **{name.lower(): f"`{name}`" for name in df.columns},
    }
    renamed_df = df.select(
        *named(**{name: source_exprs.get(name, "NULL") for name in schemas.TRIP_FILE})
    )
    return schemas.conform_to_schema(renamed_df, schemas.TRIP_FILE)


def require_trip_files(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if a path has no files, rather than read it as an empty table."""
    if Storage(spark).is_empty(path):
        raise FileNotFoundError(f"No trip file at {path}")


def _read_file_schema(spark: SparkSession, path: str) -> Columns:
    """Return the declared columns' names and types as stored in a file, reading a single footer."""
    require_trip_files(spark, path)
    dtypes = dict(spark.read.parquet(path).dtypes)
    missing = [name for name in schemas.RAW_TRIP if name not in map(str.lower, dtypes)]
    if missing:
        raise MissingColumnError(
            f"Trip file {path} lacks required columns: {', '.join(missing)}"
        )
    return {
        name: dtypes[name]
        for name in sorted(dtypes)
        if name.lower() in schemas.TRIP_FILE
    }
