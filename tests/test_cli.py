"""Tests for the CLI commands and their exit codes."""

import json

import pytest

from shelfcast.analytics.products import DESCRIPTION_HISTORY
from shelfcast.analytics.sketches import MONTHLY_SKETCHES
from shelfcast.cli import main
from shelfcast.schemas import RAW
from tests.support.files import csv_bytes, record
from tests.support.rows import day, create_text_df, text_row


@pytest.fixture
def run(spark, tmp_path):
    return lambda command, *args: main(
        [command, str(tmp_path / "warehouse"), *map(str, args)]
    )


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    records = (
        record(invoice_date=f"{day(n)} 09:00:00", quantity=n % 4 + 1) for n in range(10)
    )
    path.write_bytes(csv_bytes(records))
    return path


@pytest.mark.parametrize(
    "command",
    "marts features build-all refresh train forecast quality validate-registry".split(),
)
def test_commands_fail_on_empty_warehouse(run, command):
    assert run(command) == 1


def test_rejected_file_is_logged_and_loads_with_custom_time_format(run, export, caplog):
    export.write_bytes(csv_bytes([record(invoice_date="3/1/2024 9:00")]))
    assert run("ingest", export) == 1
    assert f"refused file:{export}: bad value in invoice_date" in caplog.text
    assert run("ingest", export, "--time-format", "M/d/yyyy H:mm") == 0


def test_ingest_fails_on_unsupported_or_missing_file(run, tmp_path):
    (tmp_path / "notes.txt").write_text("x")
    assert run("ingest", tmp_path / "notes.txt") == 1
    assert run("ingest", tmp_path / "missing.csv") == 1


def test_end_to_end_from_initial_load_to_refresh(spark, run, export, tmp_path, caplog):
    assert run("init") == run("ingest", export) == 0
    assert run("ingest", export) == 1
    assert run("staging") == run("marts") == run("features", "--gate", "strict") == 0
    assert "11 of 11 checks passed" in caplog.text
    assert (
        run("quality", "--suite", "invariants")
        == run("validate-registry", "--publish")
        == 0
    )
    assert run("train", "--output", tmp_path / "model") == 0
    assert (
        json.loads((tmp_path / "model/model_evaluation.json").read_text())["warning"]
        is None
    )

    export.write_bytes(csv_bytes([record(price="-1")]))
    assert (
        run("ingest", export, "--mode", "append")
        == run("refresh")
        == run("compact")
        == 0
    )
    assert run("quality") == 1
    assert (
        run(
            "sql", "FROM product_daily_features SELECT 1", "--output", tmp_path / "ones"
        )
        == 0
    )
    assert run("query", "calendar_7d_means", "--output", tmp_path / "means") == 0
    for name in ("ones", "means"):
        assert spark.read.parquet(str(tmp_path / name)).count() == 11
    assert run("forecast") == 0
    assert "forecasts.next_day: 1 series" in caplog.text


def test_full_pipeline_writes_results_to_latest_dir(run, export, tmp_path, caplog):
    latest_dir = tmp_path / "warehouse/models/baseline/latest"
    assert run("run", export) == 0
    assert (
        "contracts_passed=11, registry_passed=True, n_train=8, n_test=2" in caplog.text
    )

    export.write_bytes(csv_bytes([record()]))
    assert run("run", export, "--mode", "append") == 0
    assert run("withdraw", export.name) == 0 and run("train") == 1
    assert json.loads((latest_dir / "model_evaluation.json").read_text())["n_test"] == 3
    assert "Total rows: 11" in (latest_dir / "model_report.md").read_text()


def test_auxiliary_tables_are_published_and_queryable_by_qualified_name(
    spark, run, tmp_path
):
    def run_sql(statement):
        output = tmp_path / f"answer {len(list(tmp_path.iterdir()))}"
        assert run("sql", statement, "--output", output) == 0
        return sorted(spark.read.parquet(str(output)).collect())

    assert run_sql("SELECT * FROM marts.dim_product") == []
    later_row = text_row(description="BLUE MUG", invoice_date="2024-04-01 09:00:00")
    for name, rows in (
        ("first", [text_row(), text_row(price="x")]),
        ("second", [later_row]),
    ):
        create_text_df(spark, rows).write.parquet(str(tmp_path / name))
        assert run("quarantine", tmp_path / name) == run("refresh") == 0
    assert run("publish", "description-history") == run("publish", "sketches") == 0

    assert run_sql("SELECT price FROM raw.quarantine") == [("x",)]
    assert run_sql("SELECT description FROM marts.dim_product") == [("BLUE MUG",)]
    for table in (RAW, DESCRIPTION_HISTORY, MONTHLY_SKETCHES):
        assert run_sql(f"SELECT count(*) AS rows FROM {table.name}") == [(2,)]


def test_audit_fails_on_invalid_archive(spark, odd_data):
    names = ("staged_lines", "daily_sales", "products")
    assert (
        main(["audit", *(f"{odd_data.path}/archive_{name}.parquet" for name in names)])
        == 1
    )
