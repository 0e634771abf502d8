"""Tests for crash recovery, batch replay and late-arriving data in streaming queries."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.joins import keep_keys
from shelfcast.plans.publish import list_stored_tables
from shelfcast.queries.inputs import Layers
from shelfcast.session import overridden
from shelfcast.sources.table import Table
from shelfcast.streaming import lines as line_streams
from shelfcast.streaming.files import stream_files
from shelfcast.streaming.replay import replay_lines
from shelfcast.streaming.serving import LATEST_FEATURES, stream_latest_features
from tests.support.compare import assert_same_rows
from tests.support.files import csv_bytes, record
from tests.support.rows import day, line, create_raw_df


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Add one file per batch of lines, then run a stream from its checkpoint until it is idle."""
    folder = str(tmp_path / "lines")

    def run_stream(start_stream, *batches):
        for lines in batches:
            create_raw_df(spark, lines).coalesce(1).write.mode("append").parquet(folder)
        query = start_stream(line_streams.read_line_stream(spark, folder, 1), warehouse)
        query.awaitTermination()
        return query

    return run_stream


def inject_publish_failure(patch, table: Table, *, published: bool):
    """Make writes to ``table`` fail just before the commit, or just after it if ``published``."""
    original_publish = table._publish

    def failing_publish(*args, **kwargs):
        if published:
            original_publish(*args, **kwargs)
        raise OSError("made-up power cut")

    patch.setattr(table, "_publish", failing_publish)


@pytest.mark.parametrize("published", [False, True])
def test_batch_replayed_after_crash_is_staged_exactly_once(
    spark, warehouse, feed, monkeypatch, published
):
    first_batch, second_batch, third_batch = (
        [line(quantity=n) for n in quantities] for quantities in ([1], [1, 2], [2, 3])
    )
    feed(line_streams.stream_staging, first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_publish_failure(patch, warehouse.staging, published=published)
        feed(line_streams.stream_staging, second_batch)
    feed(line_streams.stream_staging, third_batch)
    assert sorted(row.quantity for row in warehouse.staging.read().collect()) == [
        1,
        2,
        3,
    ]


def test_deduplicates_before_shuffle_without_state_store(
    warehouse, feed, monkeypatch, capsys
):
    original_draft = Table.draft
    monkeypatch.setattr(
        Table, "draft", lambda table, df: df.explain() or original_draft(table, df)
    )
    duplicate_line = line(description=None)
    unique_line = line(description="")
    query = feed(line_streams.stream_staging, [duplicate_line] * 5000 + [unique_line])

    plans = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\(invoice#\d+, stock_code.*\n.*partial_", plans
    )
    assert (
        not re.search("Python|InArrow", plans)
        and query.lastProgress.stateOperators == []
    )
    assert warehouse.staging.read().count() == 2


@pytest.mark.parametrize("published", [False, True])
def test_sliding_window_sums_count_replayed_batch_once(
    warehouse, feed, monkeypatch, published
):
    table = warehouse.table(line_streams.SLIDING_DEMAND)
    original_publish = Table._publish

    def failing_publish(self, *args, **kwargs):
        if published or self.name != table.name:
            original_publish(self, *args, **kwargs)
        if self.name == table.name:
            raise OSError("made-up power cut")

    feed(line_streams.stream_sliding_demand, [line(quantity=1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_publish", failing_publish)
        feed(line_streams.stream_sliding_demand, [line(quantity=1), line(quantity=2)])
    for stored_table in list_stored_tables(warehouse):
        stored_table.compact()
    feed(line_streams.stream_sliding_demand)
    assert table.read().select("sold_quantity", "line_count").collect() == [(3, 2)] * 4


def test_stream_resumes_from_checkpoint_across_trigger_modes(
    spark, warehouse, feed, tmp_path
):
    folder = str(tmp_path / "lines")
    lines = [line(quantity=n) for n in range(3)]
    feed(line_streams.stream_daily_sales, lines[:1])
    stream_df = line_streams.read_line_stream(spark, folder)
    query = line_streams.stream_daily_sales(stream_df, warehouse, "100 milliseconds")
    try:
        create_raw_df(spark, lines[:2]).write.mode("append").parquet(folder)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.daily_sales.read().first().total_quantity == 1
    feed(line_streams.stream_daily_sales, lines)
    assert_same_rows(
        warehouse.daily_sales.read(), Layers(create_raw_df(spark, lines)).fact
    )


def test_single_load_backfill_restarts_twice_with_session_partition_count(
    spark, warehouse, tmp_path
):
    raw_df = create_raw_df(spark, [line(quantity=n) for n in range(30)])
    with overridden(spark, {"spark.sql.shuffle.partitions": "11"}):
        settings = spark.conf.getAll
        replay_lines(
            raw_df, line_streams.stream_load_checks, warehouse, str(tmp_path / "lines")
        )
        assert spark.conf.getAll == settings

    checkpoint = tmp_path / "warehouse/raw/load_checks/checkpoint"
    assert len(list(checkpoint.glob("state/0/[0-9]*"))) == 11
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 3
    assert warehouse.table(line_streams.LOAD_CHECKS).read().first().line_count == 30


def test_invoice_spanning_batches_is_counted_and_rounded_once(spark, warehouse, feed):
    lines = [line(description=text, price="0.004") for text in "ABC"]
    feed(line_streams.stream_daily_sales, lines[:1], lines[:2], lines[2:])
    assert_same_rows(
        warehouse.daily_sales.read(), Layers(create_raw_df(spark, lines)).fact
    )


def test_only_late_lines_are_looked_up_in_history(spark, warehouse, feed, monkeypatch):
    lookup_key_counts = []

    def keep_keys_spy(df, keys_df):
        lookup_key_counts.append(keys_df.count())
        return keep_keys(df, keys_df)

    for module in ("streaming.dedup", "operators.marts"):
        monkeypatch.setattr(f"shelfcast.{module}.keep_keys", keep_keys_spy)
    on_time_lines = [
        line(invoice=str(n), invoice_date=str(day(100 + n))) for n in range(20)
    ]
    lines = [line(), line(quantity=2), *on_time_lines]
    feed(line_streams.stream_daily_sales, lines[:1], lines)
    assert lookup_key_counts == [0, 0, 2, 1]
    assert_same_rows(
        warehouse.daily_sales.read(), Layers(create_raw_df(spark, lines)).fact
    )


def test_late_lines_update_latest_features(spark, warehouse, feed):
    initial_lines = [
        line(invoice_date=str(day(2 * n)), quantity=n) for n in range(1, 11)
    ]
    late_lines = [
        line(invoice_date=str(day(2)), quantity=500),
        line(invoice_date=str(day(15)), quantity=70),
        line(invoice_date=str(day(18)), quantity=700),
        line(invoice_date=str(day(-9)), country="Sudland"),
    ]
    feed(stream_latest_features, initial_lines)
    feed(stream_latest_features, late_lines)
    features_df = Layers(create_raw_df(spark, initial_lines + late_lines)).features
    latest_df = features_df.filter(features_df.sale_date.isin(day(20), day(-9)))
    assert_same_rows(warehouse.table(LATEST_FEATURES).read(), latest_df)


def test_files_are_loaded_and_logged_exactly_once_after_crash(
    warehouse, tmp_path, monkeypatch
):
    folder = tmp_path / "landing"
    folder.mkdir()

    def write_and_ingest(files):
        for name, content in files.items():
            (folder / name).write_bytes(content)
        stream_files(str(folder), warehouse).awaitTermination()

    write_and_ingest({"only empty.csv": b""})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_publish_failure(patch, warehouse.raw, published=False)
        write_and_ingest(
            {"a.csv": csv_bytes([record()]), "bad.csv": b"x", "notes.txt": b"x"}
        )
    write_and_ingest({"b.csv": csv_bytes([record()])})

    assert sorted(row.source_file for row in warehouse.raw.read().collect()) == [
        "a.csv",
        "b.csv",
    ]
    assert sorted(
        warehouse.load_log.read().select("file_name", "status").collect()
    ) == [
        ("a.csv", "loaded"),
        ("b.csv", "loaded"),
        ("bad.csv", "refused"),
        ("notes.txt", "unsupported"),
        ("only empty.csv", "refused"),
    ]


def test_files_ignored_by_spark_file_source_are_loaded_once(
    warehouse, tmp_path, monkeypatch
):
    folder = tmp_path / "landing"
    valid_csv = csv_bytes([record()])
    (folder / "_old").mkdir(parents=True)
    names = [
        "_a.csv",
        ".b.csv",
        "_old/c.csv",
        "_d=1.csv",
        "e 12:30[1].csv",
        "f.csv._COPYING_",
    ]
    for name in names:
        (folder / name).write_bytes(valid_csv)
    (folder / "damaged.xlsx").write_bytes(valid_csv)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_publish_failure(patch, warehouse.raw, published=False)
        stream_files(str(folder), warehouse)
    stream_files(str(folder), warehouse, sweep_after=timedelta(0)).awaitTermination()

    loaded_files = sorted(row.source_file for row in warehouse.raw.read().collect())
    assert loaded_files == sorted(name.split("/")[-1] for name in names[:-1])
    assert warehouse.load_log.read().count() == len(names) + 1
