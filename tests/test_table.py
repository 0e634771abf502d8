"""Tests for table commits, constraints and scratch storage."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from shelfcast.errors import ConcurrentWriteError, ConstraintError, ShelfcastError
from shelfcast.schemas import INT, TEXT, TIMESTAMP, TableSpec, optional, required
from shelfcast.session import overridden, run_concurrently, create_small_df
from shelfcast.sources import table as table_module
from shelfcast.sources.filesystem import Location
from shelfcast.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_results,
)
from shelfcast.sources.table import Table

TABLE_SPEC = TableSpec(
    "test.stock", (required("code", TEXT), optional("units", INT)), ("code",), True
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(TABLE_SPEC)


@pytest.fixture
def stock(spark):
    return lambda *rows: create_small_df(spark, rows, "code string, units bigint")


def read_sorted_rows(table, version=None):
    return sorted(table.read(version).collect())


def test_missing_table_has_no_rows_or_columns(table):
    assert (
        table.exists(),
        table.is_empty(),
        read_sorted_rows(table),
        table.stored_fields(),
    ) == (False, True, [], [])
    table.create()
    table.create()
    assert (table.exists(), table.is_empty(), table.version().number) == (True, True, 1)
    assert [field.name for field in table.stored_fields()] == ["code", "units"]


def test_append_keeps_existing_files_and_replace_preserves_snapshots(table, stock):
    table.replace(stock(("a", 1)))
    first_version = table.version()
    snapshot_df = table.read()
    table.append(stock(("b", None)))
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert table.appended_between(first_version, table.version()).collect() == [
        ("b", None)
    ]

    table.replace(stock(("c", 3)))
    assert read_sorted_rows(table) == [("c", 3)]
    assert snapshot_df.collect() == read_sorted_rows(table, first_version) == [("a", 1)]
    assert table.appended_between(first_version, table.version()) is None
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, stock, write):
    table.replace(stock(("a", 1)))
    failing_df = spark.range(0, 1000, 1, 4).selectExpr(
        "string(id) AS code", "if(id < 999, id, raise_error('lost')) AS units"
    )
    with pytest.raises(PySparkException, match="lost"):
        write(table, failing_df)
    assert read_sorted_rows(table) == [("a", 1)]


def test_retried_tasks_write_and_count_each_row_once(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 50_000, 1, 2).selectExpr("string(id) AS code", "id AS units")
    assert table.append(df.mapInArrow(fail_on_first_attempt, df.schema)) == 50_000
    assert table.read().count() == 50_000


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reports_all_constraint_violations(spark, table, stock, ansi):
    invalid_df = stock(
        ("a", 2**31), ("a", -(2**31)), ("a", None), (None, 1), (None, 2**40)
    )
    settings = {"spark.sql.ansi.enabled": ansi}
    with overridden(spark, settings), pytest.raises(ConstraintError) as exc_info:
        table.replace(invalid_df)
    assert sorted(exc_info.value.violations) == [
        ("code", "not_null", 2),
        ("code", "unique", 2),
        ("units", "range", 2),
    ]
    assert not table.exists()


def test_latest_upsert_is_preserved_across_merges_and_compaction(
    table, stock, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UPSERT_FOLDERS", 2)
    table.replace(stock(("a", 0), ("z", 0)), {"input": 1})
    expected = {"a": 0, "z": 0}
    for changes in ({"a": 1, "b": 1}, {}, {"b": None}, {"a": 3, "c": 3}, {"c": 4}):
        table.upsert(stock(*changes.items()))
        expected |= changes
        assert read_sorted_rows(table) == sorted(expected.items())
        assert len(table.version().upserts) <= 2
    table.compact()
    assert read_sorted_rows(table) == sorted(expected.items())
    assert (table.version().upserts, table.version().progress) == ([], {"input": 1})


def test_read_around_pushes_down_date_filters(spark, warehouse, tmp_path, capsys):
    table = warehouse.table(
        TableSpec("test.log", (optional("at", TIMESTAMP),), dated_by="at")
    )
    timestamp_expr = "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-01-01') AS at"
    hourly_df = spark.range(24 * 400).selectExpr(timestamp_expr)
    start_date = date(2024, 1, 1)
    table.append(hourly_df)

    def read_day_offsets(*offsets):
        days = [start_date + timedelta(offset) for offset in offsets]
        return [
            (row.at.date() - start_date).days
            for row in table.read_around(days).collect()
        ]

    assert read_day_offsets() == []
    assert sorted(read_day_offsets(300, 5, 6)) == [5] * 24 + [6] * 24 + [300] * 24
    sparse_offsets = {*range(0, 100, 2), 399}
    assert sparse_offsets <= set(read_day_offsets(*sparse_offsets)) <= {*range(99), 399}
    offsets_over_range_limit = set(range(0, 400, 10))
    assert (
        offsets_over_range_limit
        < set(read_day_offsets(*offsets_over_range_limit))
        < set(range(400))
    )
    table.read_around([date(2024, 2, 1)]).explain("formatted")
    assert "GreaterThanOrEqual(stored_day,2024-02-01)" in capsys.readouterr().out

    hourly_df.limit(1).write.parquet(str(tmp_path / "outside"))
    table.adopt(str(tmp_path / "outside"))
    assert read_day_offsets(0) == [0] * 25


def test_read_prunes_partitions_and_compaction_rewrites_only_fragmented_months(
    spark, warehouse
):
    table = warehouse.table(
        TableSpec("test.log", (optional("at", TIMESTAMP),), dated_by="at")
    )
    daily_df = spark.range(90).selectExpr(
        "timestampadd(DAY, id, TIMESTAMP_NTZ '2024-01-01') AS at"
    )
    table.append(daily_df)
    first_version = table.version()
    table.append(daily_df.filter("month(at) = 2"))
    input_files = table.read_around([date(2024, 2, 9)]).inputFiles()
    assert input_files and all(
        "stored_month=2024-02-01" in path for path in input_files
    )

    before = table.version()
    table.compact()
    after = table.version()
    assert read_sorted_rows(table) == read_sorted_rows(table, before)
    assert (
        len(after.folders) == 3
        and len(set(after.folders) & set(first_version.folders)) == 2
    )
    unused_prefixes = tuple(path.split("/data/")[-1] for path in table.unused_folders())
    assert all(
        folder.startswith(unused_prefixes) != (folder in after.folders)
        for folder in before.folders
    )

    table.append(daily_df.limit(1))
    assert table.appended_between(before, table.version()).count() == 1
    assert table.appended_between(first_version, table.version()) is None


def test_unpartitioned_folder_is_still_read_and_retained(spark, warehouse):
    fields = (optional("at", TIMESTAMP),)
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01' AS at")
    warehouse.table(TableSpec("test.log", fields)).append(df)
    table = warehouse.table(TableSpec("test.log", fields, dated_by="at"))
    assert (
        table.read_around([date(2024, 1, 1)]).count() == 1
        and table.unused_folders() == []
    )


def test_concurrent_write_does_not_overwrite_first_commit(warehouse, table, stock):
    class WriteConflictTable(Table):
        def draft(self, df):
            table.append(stock(("first", 1)))
            return super().draft(df)

    with pytest.raises(ConcurrentWriteError):
        WriteConflictTable(warehouse.spark, warehouse.root, TABLE_SPEC).append(
            stock(("second", 2))
        )
    assert read_sorted_rows(table) == [("first", 1)]


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_short_lived_results_cleans_up_only_its_own_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_results(spark) as retain:
        retained_df = retain(materialize(outer_df))
        [temp_file, *_] = materialize(outer_df).inputFiles()
        assert Location(spark, temp_file).exists()
    assert not Location(spark, temp_file).exists()
    assert outer_df.count() == retained_df.count() == materialize(outer_df).count() == 3


def test_cluster_requires_shared_checkpoint_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShelfcastError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "x") == [3, "x"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
