"""Tests that warehouse publishing is atomic and never deletes files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbline.sources import scratch
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.warehouse import (
    ConcurrentChangeError,
    Table,
    Warehouse,
    TableWrite,
)
from tests.comparison import collect_sorted

COLUMNS = {"year": "bigint", "name": "string"}
BY_YEAR = Table("by_year", COLUMNS, partition_by=("year",))
BY_NAME = Table("by_name", COLUMNS, hash_by="name", sort_by=("name",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, COLUMNS)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert not warehouse.holds(BY_YEAR)
    assert warehouse.read(BY_YEAR).dtypes == list(COLUMNS.items())
    assert warehouse.read(BY_NAME, name="a").isEmpty()


def test_append_preserves_rows_and_replace_overwrites_them(warehouse, rows):
    for _ in range(2):
        warehouse.publish(
            [TableWrite(BY_YEAR, rows((2020, "a"), (None, "b")), "append")]
        )
    assert (
        collect_sorted(warehouse.read(BY_YEAR)) == [(None, "b")] * 2 + [(2020, "a")] * 2
    )
    previous_paths = warehouse.paths(BY_YEAR)

    warehouse.publish([TableWrite(BY_YEAR, rows((2021, "c")), "replace")])
    assert collect_sorted(reopen_warehouse(warehouse).read(BY_YEAR)) == [(2021, "c")]
    assert warehouse.unused_folders() == sorted(previous_paths)


def test_failed_write_publishes_nothing(spark, warehouse, rows):
    warehouse.publish([TableWrite(BY_YEAR, rows((2020, "a")), "append")])
    failing_df = spark.range(1).selectExpr(
        "id AS year", "string(raise_error('x')) AS name"
    )
    writes = [
        TableWrite(BY_YEAR, rows((2021, "b")), "replace"),
        TableWrite(BY_NAME, failing_df, "append"),
    ]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.publish(writes, {"done": 1})
    reopened = reopen_warehouse(warehouse)
    assert collect_sorted(reopened.read(BY_YEAR)) == [(2020, "a")]
    assert not reopened.holds(BY_NAME) and reopened.mark("done") is None


def test_partition_overwrite_preserves_other_partition_files(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "a folder=50%"))
    warehouse.publish(
        [TableWrite(BY_YEAR, rows((202, "a"), (2020, "b"), (2021, "c")), "append")]
    )
    previous_files = set(warehouse.read(BY_YEAR).inputFiles())
    warehouse.publish([TableWrite(BY_YEAR, rows((202, "d")), "replace", "year=202")])
    warehouse.publish([TableWrite(BY_YEAR, rows(), "replace", "year=2021")])
    assert collect_sorted(warehouse.read(BY_YEAR)) == [(202, "d"), (2020, "b")]
    assert len(previous_files & set(warehouse.read(BY_YEAR).inputFiles())) == 1


def test_string_keys_round_trip_through_hash_partitioning(warehouse, rows):
    names = [None, "", " a", "A", "a", "a/b=c"]
    warehouse.publish([TableWrite(BY_NAME, rows(*enumerate(names)), "replace")])
    assert collect_sorted(warehouse.read(BY_NAME)) == list(enumerate(names))
    for index, name in list(enumerate(names))[1:]:
        assert collect_sorted(warehouse.read(BY_NAME, name=name)) == [(index, name)]


def test_independent_concurrent_appends_do_not_conflict(warehouse, rows):
    other_writer = reopen_warehouse(warehouse)
    other_writer.publish([TableWrite(BY_YEAR, rows((2020, "a")), "append")])
    warehouse.publish([TableWrite(BY_YEAR, rows((2021, "b")), "append")])
    assert warehouse.read(BY_YEAR).count() == 2


def test_rejects_write_based_on_stale_snapshot(warehouse, rows):
    stale_df = warehouse.read(BY_YEAR)
    reopen_warehouse(warehouse).publish(
        [TableWrite(BY_YEAR, rows((2020, "a")), "append")]
    )
    with pytest.raises(ConcurrentChangeError):
        warehouse.publish([TableWrite(BY_YEAR, stale_df, "replace")])


def test_concurrent_publishes_of_same_run_conflict(warehouse):
    reopen_warehouse(warehouse).publish([], {"run": 1})
    with pytest.raises(ConcurrentChangeError):
        warehouse.publish([], {"run": 1})


def test_reopened_warehouse_loads_latest_version(warehouse):
    for i in range(20):
        warehouse.publish([], {"number": i})
        assert reopen_warehouse(warehouse).mark("number") == i


def test_consolidate_compacts_files_and_preserves_rows(warehouse, rows):
    for name in "abc":
        warehouse.publish([TableWrite(BY_YEAR, rows((2020, name)), "append")])
    warehouse.consolidate(BY_YEAR)
    assert len(warehouse.read(BY_YEAR).inputFiles()) == 1
    assert warehouse.read(BY_YEAR).count() == 3


def test_table_write_rejects_schema_mismatch_and_invalid_mode(rows):
    with pytest.raises(ValueError, match="year"):
        TableWrite(BY_YEAR, rows((1, "a")).selectExpr("int(year)", "name"), "append")
    with pytest.raises(ValueError, match="mode"):
        TableWrite(BY_YEAR, rows(), "overwrite")


def test_staging_uses_shared_directory_and_cleans_up_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists() and staged_df.count() == 3
    assert staged_file.is_relative_to(
        scratch.shared_folder(spark).removeprefix("file:")
    )
    assert not staged_file.exists()


@pytest.mark.parametrize("master", ["yarn", "spark://example.invalid:7077"])
def test_cluster_requires_shared_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
