"""Read corpus tables and materialise intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from fareweather.session import new_work_folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory from any storage that Spark supports.

    Corpus rows are large, so this sets the session's Arrow batch size to ``ARROW_BATCH_BYTES``
    unless already configured. This affects only the memory usage of subsequent Python tasks.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path in the shared directory and read it back.

    The data survives executor loss. The result is read lazily, so the files are left in place
    until the shared directory is cleaned up.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
