"""Tests for jobs that process delivered files or a late-arriving batch."""

import io
import zipfile

import pandas as pd
import pytest

from shelfcast.models.design import BASELINE_PREDICTORS
from shelfcast.queries import building, loading, streams
from shelfcast.schemas import BUSINESS_COLUMNS
from shelfcast.sources.landing import SOURCE_HEADERS
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.datasets import delivered_lines, write_dataset
from tests.support.files import read_workbook_naively
from tests.support.fits import compute_error_metrics, predict, split_train_test


def expected_raw_rows() -> list[tuple]:
    return [
        (delivery_id, *row.values(), name, sheet)
        for (delivery_id, name, sheet), lines in delivered_lines().items()
        for row in lines
    ]


def test_csv_deliveries_round_trip(spark, odd_data):
    expected = [row[1:] for row in expected_raw_rows() if row[-1] == "csv"]
    assert_same_rows(loading.ingest_csv_files(spark, odd_data.path), expected)


def test_workbook_deliveries_round_trip(spark, odd_data):
    expected = [row[1:] for row in expected_raw_rows() if row[-1] != "csv"]
    assert_same_rows(loading.ingest_workbooks(spark, odd_data.path), expected)


def test_streamed_deliveries_round_trip(spark, odd_data):
    assert_same_rows(
        streams.stream_ingest_files(spark, odd_data.path), expected_raw_rows()
    )


def test_every_delivery_is_reported(spark, odd_data):
    workbook_row_count = sum(row[0] == 4 for row in expected_raw_rows())
    report = to_sorted_rows(loading.ingest_landing_folder(spark, odd_data.path))

    assert [row[:-1] for row in report] == [
        (1, "till 1.csv", "loaded", 1, 150),
        (2, "till 1.csv", "loaded", 1, 150),
        (3, "_100% [new]: a+b.CSV", "loaded", 1, 100),
        (4, "shop.XLSX", "loaded", 2, workbook_row_count),
        (5, "empty.csv", "refused", 0, 0),
        (6, "cut.xlsx", "refused", 0, 0),
        (7, "notes.txt", "unsupported", 0, 0),
    ]
    assert [row[-1] is None for row in report] == [True] * 4 + [False] * 3


def test_csv_ingestion_matches_pandas(spark, given_data, tmp_path):
    decoded = []
    for delivery_id, name, _, content in given_data.database.sql(
        "FROM landing_files"
    ).fetchall():
        try:
            table = pd.read_csv(
                io.BytesIO(content), dtype=str, header=None, na_filter=False
            )
            header = list(table.iloc[0])
            table.columns = [
                SOURCE_HEADERS.get(n, n) if "Invoice" in header else n for n in header
            ]
            records = table[list(BUSINESS_COLUMNS)].values[1:]
        except (ValueError, KeyError):
            continue
        if name.lower().endswith(".csv"):
            decoded += [(str(delivery_id), name, *values) for values in records]
    reference_data = write_dataset(
        tmp_path, source_rows=[(n, *row) for n, row in enumerate(decoded)]
    )

    expected = [
        (*row[:8], row[9], "csv") for row in reference_data.rows("accepted_source_rows")
    ]
    assert expected
    assert_same_rows(loading.ingest_csv_files(spark, given_data.path), expected)


def test_workbook_ingestion_matches_naive_reader(spark, given_data, tmp_path):
    decoded = []
    for delivery_id, name, _, content in given_data.database.sql(
        "FROM landing_files"
    ).fetchall():
        try:
            records = []
            for sheet, (header, *rows) in read_workbook_naively(content).items():
                column_letters = {
                    SOURCE_HEADERS.get(text, text): letter
                    for letter, text in header.items()
                }
                for cells in rows:
                    values = [
                        cells.get(column_letters[column]) for column in BUSINESS_COLUMNS
                    ]
                    records.append((str(delivery_id), f"{name}/{sheet}", *values))
        except (zipfile.BadZipFile, KeyError):
            continue
        if name.lower().endswith(".xlsx"):
            decoded += records
    reference_data = write_dataset(
        tmp_path, source_rows=[(n, *row) for n, row in enumerate(decoded)]
    )

    expected = [
        (*row[:8], *row[9].split("/"))
        for row in reference_data.rows("accepted_source_rows")
    ]
    assert expected
    assert_same_rows(loading.ingest_workbooks(spark, given_data.path), expected)


def test_safe_mode_accepts_only_missing_or_empty_targets(spark, data):
    batch = data.frame("accepted_source_rows")
    expected_success = (
        True,
        0,
        len(batch),
        len(batch),
        batch.source_file.nunique(),
        None,
    )
    [(row_count, file_count)] = data.database.sql(
        "SELECT count(*), count(DISTINCT source_file) FROM raw_invoice_lines"
    ).fetchall()

    absent, empty, populated = to_sorted_rows(loading.load_safe(spark, data.path))
    assert (absent, empty) == (
        ("absent", *expected_success),
        ("empty", *expected_success),
    )
    assert populated[:-1] == ("filled", False, row_count, 0, row_count, file_count)
    assert "already has" in populated[-1]


@pytest.mark.parametrize(
    "job", [building.late_data_rebuild, building.late_data_refresh]
)
def test_late_batch_features_match_full_recompute(spark, data, job):
    expected = data.with_raw_lines(data.table("appended_raw_lines")).rows("features")
    assert_same_rows(job(spark, data.path), expected)


def test_end_to_end_run_matches_individual_stages(spark, data):
    csv_lines = loading.ingest_csv_files(spark, data.path)
    raw_lines = csv_lines.union(loading.ingest_workbooks(spark, data.path))
    reference_data = data.with_raw_lines(raw_lines.toArrow())
    train, test = split_train_test(reference_data.frame("features"))
    layer_sizes = (
        reference_data.frame("layer_sizes")
        .drop(columns="dropped_rows")
        .iloc[0]
        .to_dict()
    )
    [(delivery_count,)] = data.database.sql(
        "SELECT count(*) FROM landing_files"
    ).fetchall()

    summary = building.files_to_evaluation(spark, data.path).first()
    assert summary.files_loaded + summary.files_skipped == delivery_count
    assert {name: summary[name] for name in layer_sizes} == layer_sizes
    assert (
        summary.contracts_passed
        == reference_data.frame("contract_results").passed.sum()
    )
    assert summary.registry_passed == max(data.rows("registry_revisions"))[-1]
    assert (summary.n_train, summary.n_test) == (len(train), len(test))
    metrics = compute_error_metrics(test, predict(train, test, BASELINE_PREDICTORS))
    assert (summary.mae, summary.rmse, summary.r2) == pytest.approx(metrics, abs=5.1e-5)
