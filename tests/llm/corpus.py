"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareweather.plans.definitions import get_sql_definition
from tests.compare import assert_same_rows

# Column names that the operators use themselves.
CONFLICTING_COLUMN_NAMES = """
    _salt block component_id count hub host kept key label lang_pred length n_words node number
    offset parent path predicted rank row rule score size spans text_hash vector verdict weight
""".split()

# Null, empty, whitespace, no letters, a duplicate row, a null ID, one huge word, a very long text.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 !? \x00"),
    (5, "the same row"),
    (5, "the same row"),
    (None, "a row without an id 😀"),
    (6, "xy" * 100_000),
    (7, "and so on, " * 150_000),
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that conflict with operator columns."""
    return add_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` not already in ``df``."""
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, lit("extra")))


def generate_random_words(count: int, seed: int) -> list[str]:
    """Generate random three-syllable words that rarely repeat."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a whole input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql_definition(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that a query returns the same columns and rows as its SQL definition in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(get_sql_definition(query))
        actual = query(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
