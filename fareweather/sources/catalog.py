"""Registration of a warehouse's tables, views and descriptions in the Spark catalog."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import SparkSession

from fareweather.functions.literals import text
from fareweather.schemas import Columns
from fareweather.sources import descriptions
from fareweather.sources.tables import Relation, Table

VIEW = "VIEW"

_NAME_PLACEHOLDER = "${name}"


def build_table_ddl(
    relation: Relation,
    columns: Columns,
    location: str,
    partitioned_by: str | None = None,
) -> str:
    """Return the DDL template for an external Parquet table, for use with ``Catalog.define``."""
    fields = ", ".join(
        f"`{name}` {dtype}{_column_comment(name)}" for name, dtype in columns.items()
    )
    partition_clause = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    return (
        f"CREATE TABLE IF NOT EXISTS {_NAME_PLACEHOLDER} ({fields}) USING parquet{partition_clause}"
        f"{_comment_clause(descriptions.RELATIONS.get(relation.key))} LOCATION {text(location)}"
    )


def build_view_ddl(view: Relation, columns: Iterable[str], query: str) -> str:
    """Return the DDL template for a view, for use with ``Catalog.define``."""
    fields = ", ".join(f"`{name}`{_column_comment(name)}" for name in columns)
    comment = _comment_clause(descriptions.RELATIONS.get(view.key))
    return f"CREATE OR REPLACE VIEW {_NAME_PLACEHOLDER} ({fields}){comment} AS {query}"


class Catalog:
    """Spark catalog wrapper that caches registered metadata to avoid redundant DDL."""

    def __init__(self, spark: SparkSession, root: str, prefix: str) -> None:
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._layers: set[str] = set()
        self._definitions: dict[str, str] = {}
        self._locations: dict[str, str] = {}
        self._partitions: dict[str, set[str]] = {}

    def name(self, relation: Relation) -> str:
        """Return a relation's qualified name in the catalog."""
        return f"{self._prefix}{relation.key}"

    def define(self, relation: Relation, ddl: str) -> None:
        """Execute a relation's DDL if it is new or changed, creating its schema if needed."""
        if relation.layer not in self._layers:
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._prefix}{relation.layer} "
                f"LOCATION {text(f'{self._root}/{relation.layer}')}"
            )
            self._layers.add(relation.layer)
        if self._definitions.get(relation.key) != ddl:
            self._spark.sql(ddl.replace(_NAME_PLACEHOLDER, self.name(relation), 1))
            self._definitions[relation.key] = ddl

    def check_owner(self, table: Relation, allowed_locations: Collection[str]) -> None:
        """Raise ``ValueError`` if the table name is registered outside ``allowed_locations``."""
        name = self.name(table)
        if table.key not in self._locations and self._spark.catalog.tableExists(name):
            rows = self._spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
            location = {row.col_name: row.data_type for row in rows}.get("Location")
            if location not in allowed_locations:
                raise ValueError(
                    f"The catalog already has a {name} elsewhere; use another prefix"
                )
            self._locations[table.key] = location

    def register(
        self, table: Table, location: str, partitions: Mapping[str, str]
    ) -> None:
        """Register or refresh the table at ``location`` and add any missing partitions."""
        name = self.name(table)
        column = table.partitioning and table.partitioning.column
        if self._locations.get(table.key) == location:
            self._spark.catalog.refreshTable(name)
        else:
            if table.key in self._locations:
                # The table is external, so dropping it does not delete the data files.
                self._spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.define(
                table, build_table_ddl(table, table.stored_columns, location, column)
            )
            self._locations[table.key], self._partitions[table.key] = location, set()
        registered_partitions = self._partitions.setdefault(table.key, set())
        if column and (new_partitions := partitions.keys() - registered_partitions):
            clauses = (
                f"PARTITION ({column} = {text(value) if value else 'NULL'})"
                f" LOCATION {text(partitions[value])}"
                for value in new_partitions
            )
            self._spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
            registered_partitions |= new_partitions


def _comment_clause(description: str | None) -> str:
    return f" COMMENT {text(description)}" if description else ""


def _column_comment(name: str) -> str:
    return _comment_clause(descriptions.COLUMNS.get(name))
