"""Build the warehouse data dictionary from catalog metadata."""

from pyspark.sql import DataFrame

from fareweather.frames import create_local_dataframe
from fareweather.operators.quality import load_row_counts
from fareweather.sources import tables
from fareweather.sources.catalog import VIEW
from fareweather.sources.warehouse import Warehouse

DATASETS = {
    "raw_trips": tables.RAW_TRIPS,
    "raw_weather": tables.RAW_WEATHER,
    "staged_trips": tables.STAGED_TRIPS,
    "staged_weather": tables.STAGED_WEATHER,
    "daily_mart": tables.DAILY_MART,
}

_DICTIONARY_SCHEMA = {
    "dataset": "string",
    "column_name": "string",
    "kind": "string",
    "data_type": "string",
    "row_count": "bigint",
    "table_description": "string",
    "column_description": "string",
}


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """List each column in ``DATASETS`` with its type, descriptions and dataset row count.

    Partition columns are excluded. This operation is read-only.
    """
    catalog, rows = warehouse.spark.catalog, []
    frames = {
        dataset: warehouse.read(relation) for dataset, relation in DATASETS.items()
    }
    row_counts = dict(load_row_counts(frames).collect())
    for dataset, relation in DATASETS.items():
        table = catalog.getTable(warehouse.name(relation))
        kind, table_description = (
            "view" if table.tableType == VIEW else "table"
        ), table.description
        rows += [
            (
                dataset,
                column.name,
                kind,
                column.dataType,
                row_counts[dataset],
                table_description,
                column.description,
            )
            for column in catalog.listColumns(warehouse.name(relation))
            if not column.isPartition
        ]
    return create_local_dataframe(warehouse.spark, rows, _DICTIONARY_SCHEMA)
