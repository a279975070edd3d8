"""Tests for warehouse write operations and recovery from interrupted writes."""

import string
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from fareweather.frames import create_local_dataframe
from fareweather.session import session_settings
from fareweather.sources.storage import Storage
from fareweather.sources.tables import Partitioning, Table
from fareweather.sources.warehouse import Warehouse
from tests.builders import write_file
from tests.compare import assert_same_rows
from tests.faults import data_files, local_path, stopped_at

COUNTS_TABLE = Table(
    "marts",
    "counts",
    {"place": "string", "key": "bigint", "n": "bigint"},
    Partitioning("place"),
)
NON_PARTITION_COLUMNS = {"key": "bigint", "n": "bigint"}


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, COUNTS_TABLE.columns)


def test_read_missing_table_raises_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="marts.counts"):
        warehouse.read(COUNTS_TABLE)


@pytest.fixture
def failing(spark):
    error_expr = "bigint(raise_error('lost')) AS n"
    return spark.range(1).selectExpr("'a' AS place", "id AS key", error_expr)


def test_read_raises_after_failed_initial_write(warehouse, failing):
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(COUNTS_TABLE, failing)
    with pytest.raises(FileNotFoundError, match="fully written"):
        warehouse.read(COUNTS_TABLE)


def test_failed_replace_or_merge_preserves_existing_rows(
    spark, warehouse, rows, failing
):
    for version in range(3):
        warehouse.replace(COUNTS_TABLE, rows(("a", 1, version)))
        with pytest.raises(Exception, match="lost"):
            warehouse.replace(COUNTS_TABLE, failing)
        assert_same_rows(spark.table(warehouse.name(COUNTS_TABLE)), [(1, version, "a")])
    with pytest.raises(Exception, match="lost"):
        warehouse.merge(COUNTS_TABLE, rows(("a", 1, 1)), failing.unionByName)
    with stopped_at(Storage, "publish_file"):
        warehouse.replace(COUNTS_TABLE, rows(("b", 2, 2)))
    assert_same_rows(
        Warehouse.scratch(spark, warehouse.root).read(COUNTS_TABLE), [("a", 1, 2)]
    )


def test_reader_sees_table_replaced_by_another_session(spark, warehouse, rows):
    reader = Warehouse.scratch(spark, warehouse.root)
    for place in "abc":
        warehouse.replace(COUNTS_TABLE, rows((place, 1, 1)))
        assert_same_rows(reader.read(COUNTS_TABLE), [(place, 1, 1)])


def test_merge_writes_once_and_registers_only_new_partitions(spark, warehouse, rows):
    warehouse.replace(COUNTS_TABLE, rows(("a", 1, 1), ("b", 2, 2)))
    write = DataFrameWriter.parquet
    with (
        patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=write
        ) as write_spy,
        patch.object(spark, "sql", wraps=spark.sql) as sql_spy,
    ):
        warehouse.upsert(COUNTS_TABLE, rows(("a", 1, 5), ("c", 3, 3)), ["key"])
    ((statement,),) = (call.args for call in sql_spy.call_args_list)
    assert write_spy.call_count == 1 and statement.count("PARTITION") == 1


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(spark, warehouse, rows):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.replace(COUNTS_TABLE, rows(("a", 1, 1)))
        warehouse.replace(COUNTS_TABLE, rows(("b", 2, 2)))
    assert_same_rows(warehouse.read(COUNTS_TABLE), [("b", 2, 2)])


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, rows):
    warehouse.replace(COUNTS_TABLE, rows(("a", 1, 1), ("b", 2, 2), ("c: d/e%", 3, 3)))
    files_before = data_files(f"{warehouse.location(COUNTS_TABLE)}/place=a")

    warehouse.replace_partitions(
        COUNTS_TABLE, rows(("b", 4, 4)), emptied=["c: d/e%", "new one"]
    )
    assert_same_rows(warehouse.read(COUNTS_TABLE), [("a", 1, 1), ("b", 4, 4)])
    assert warehouse.partitions(COUNTS_TABLE) == {"a", "b", "c: d/e%", "new one"}
    assert data_files(f"{warehouse.location(COUNTS_TABLE)}/place=a") == files_before


def test_partition_values_support_arbitrary_strings(warehouse, rows):
    places = ["", "007", "søl", string.punctuation, "tab\there"]
    existing_rows = [(place, key, 1) for key, place in enumerate(places)]
    warehouse.replace(COUNTS_TABLE, rows(*existing_rows))
    new_rows = [(place, -1, 2) for place in places]
    warehouse.upsert(COUNTS_TABLE, rows(*new_rows), ["place", "key"])
    assert_same_rows(warehouse.read(COUNTS_TABLE), existing_rows + new_rows)

    warehouse.replace_partitions(COUNTS_TABLE, rows(), emptied=places)
    assert warehouse.read(COUNTS_TABLE).count() == 0
    assert warehouse.partitions(COUNTS_TABLE) == set(places)


def test_upsert_matches_null_keys_and_leaves_no_staging_files(warehouse, rows):
    warehouse.upsert(
        COUNTS_TABLE, rows(("a", None, 1), ("a", 1, 1), ("b", 2, 1)), ["key"]
    )
    warehouse.upsert(COUNTS_TABLE, rows(("a", None, 5), ("c", 3, 5)), ["key"])
    expected = [("a", None, 5), ("a", 1, 1), ("b", 2, 1), ("c", 3, 5)]
    assert_same_rows(warehouse.read(COUNTS_TABLE), expected)
    assert all(path.parts[-3] == "counts" for path in data_files(warehouse.root))


def test_merge_can_delete_all_rows_in_partition(warehouse, rows):
    warehouse.replace(COUNTS_TABLE, rows(("a", 1, 1), ("b", 2, 2)))
    warehouse.merge(
        COUNTS_TABLE, rows(("a", 1, 1)), lambda target_df: target_df.filter("key <> 1")
    )
    assert_same_rows(warehouse.read(COUNTS_TABLE), [("b", 2, 2)])


def simulate_crash_during_swap(warehouse, new_rows):
    """Simulate a crash after the old rows are deleted but before the staged rows are committed."""
    table_dir = local_path(warehouse.location(COUNTS_TABLE))
    for path in data_files(table_dir):
        write_file(path, [], NON_PARTITION_COLUMNS)
    write_file(
        table_dir / ".spark-staging-killed/place=a/part-0.parquet",
        new_rows,
        NON_PARTITION_COLUMNS,
    )
    (table_dir / ".spark-staging-killed/_SUCCESS").touch()


def test_upsert_recovers_rows_after_interrupted_overwrite(warehouse, rows):
    warehouse.replace(COUNTS_TABLE, rows(("a", 1, 1), ("a", 2, 1)))
    simulate_crash_during_swap(warehouse, [{"key": 1, "n": 1}, {"key": 2, "n": 5}])

    warehouse.upsert(COUNTS_TABLE, rows(("a", 2, 5)), ["key"])
    warehouse.upsert(COUNTS_TABLE, rows(("a", 3, 7)), ["key"])
    warehouse.upsert(COUNTS_TABLE, rows(("b", 4, 9)), ["key"])
    assert_same_rows(
        warehouse.read(COUNTS_TABLE),
        [("a", 1, 1), ("a", 2, 5), ("a", 3, 7), ("b", 4, 9)],
    )


def test_replace_discards_staged_rows_from_interrupted_merge(warehouse, rows):
    warehouse.replace(COUNTS_TABLE, rows(("a", 1, 1)))
    simulate_crash_during_swap(warehouse, [{"key": 2, "n": 5}])
    for _ in range(2):
        warehouse.replace(COUNTS_TABLE, rows(("a", 3, 3)))
        warehouse.upsert(COUNTS_TABLE, rows(("b", 4, 4)), ["key"])
        assert_same_rows(warehouse.read(COUNTS_TABLE), [("a", 3, 3), ("b", 4, 4)])


def test_append_ignores_committed_task_output_from_killed_job(warehouse, rows):
    stale_task_dir = (
        local_path(warehouse.location(COUNTS_TABLE))
        / "_temporary/0/task_1_0000_m_000000"
    )
    write_file(
        stale_task_dir / "place=a/part-0.parquet",
        [{"key": 1, "n": 1}],
        NON_PARTITION_COLUMNS,
    )
    warehouse.append(COUNTS_TABLE, rows(("a", 1, 1)))
    assert_same_rows(warehouse.read(COUNTS_TABLE), [("a", 1, 1)])


def test_read_discovers_table_not_registered_in_catalog(spark, warehouse, rows):
    warehouse.replace(COUNTS_TABLE, rows(("007", 1, 1)))
    reopened = Warehouse(spark, warehouse.root, prefix=f"{warehouse.prefix}again_")
    assert_same_rows(reopened.read(COUNTS_TABLE), [("007", 1, 1)])


def test_warehouses_with_different_roots_cannot_share_prefix(
    spark, warehouse, rows, tmp_path
):
    warehouse.replace(COUNTS_TABLE, rows(("a", 1, 1)))
    other_warehouse = Warehouse(spark, str(tmp_path / "other"), warehouse.prefix)
    with pytest.raises(ValueError, match="another prefix"):
        other_warehouse.read(COUNTS_TABLE)
    with pytest.raises(ValueError, match="another prefix"):
        other_warehouse.replace(COUNTS_TABLE, rows(("b", 2, 2)))


def test_root_path_supports_spaces_and_quotes(spark, warehouse, rows, tmp_path):
    writer = Warehouse(spark, str(tmp_path / "it's søl"), warehouse.prefix)
    for n in (1, 2):
        writer.upsert(COUNTS_TABLE, rows(("a", 1, n)), ["key"])
    assert_same_rows(
        Warehouse(spark, writer.root, writer.prefix).read(COUNTS_TABLE), [("a", 1, 2)]
    )


def test_publish_supports_storage_without_atomic_rename(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("fareweather.sources.storage._RENAMES_IN_ONE_STEP", ())
    for version in ("first", "second"):
        (tmp_path / version).write_text(version)
        warehouse.storage.publish_file(str(tmp_path / version), str(tmp_path / "page"))
    assert (tmp_path / "page").read_text() == "second"

    (tmp_path / "parts").mkdir()
    warehouse.storage.publish_folder(str(tmp_path / "parts"), str(tmp_path / "month"))
    assert warehouse.storage.is_complete(str(tmp_path / "month"))


def test_temporary_path_rejects_existing_path(warehouse, tmp_path):
    (tmp_path / "taken").mkdir()
    with (
        pytest.raises(FileExistsError),
        warehouse.storage.temporary_path(str(tmp_path), "taken"),
    ):
        pass
    assert (tmp_path / "taken").exists()
