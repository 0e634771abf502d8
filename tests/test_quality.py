"""Tests for data quality checks, the feature registry and audits on small datasets."""

import json

import pytest

from shelfcast.plans import verify
from shelfcast.quality import audits, checks
from shelfcast.quality.registry import REGISTRY, lint_entries, load_registry
from shelfcast.queries.inputs import Layers
from shelfcast.schemas import FEATURES, GRAIN
from shelfcast.session import create_small_df
from tests.support.rows import line, create_raw_df

ALL_CHECK_TYPES = [
    checks.NotEmpty("filled", on_pass="{rows} rows", on_fail="it's 100% empty \\"),
    checks.NoNulls("known", ("code", "units")),
    checks.NoRowsWhere("positive", "units < 0", on_fail="{violations} of {rows}"),
    checks.Unique("unique", ("code",)),
    checks.PrimaryKey("key", ("code",)),
    checks.NoDuplicateKeys("repeated", ("code",)),
    checks.Unique("copies", ("code", "units")),
]


def collect_check_results(spark, rows):
    results_df = checks.run_checks(
        create_small_df(spark, rows, "code string, units int"), ALL_CHECK_TYPES
    )
    return sorted(results_df.collect())


def test_violation_counts_for_each_check_type(spark):
    rows = [("a", 1), ("a", 1), ("a", -1), ("b", None), (None, 2), (None, 3)]
    results = collect_check_results(spark, rows)
    assert [row.violations for row in results] == [0, 3, 1, 3, 4, 2, 1]
    messages = [row.message for row in results[:3]]
    assert messages == ["6 rows", "code: 2 NULLs; units: 1 NULLs", "1 of 6"]


def test_empty_table_fails_only_not_empty_check(spark):
    results = collect_check_results(spark, [])
    assert [row.passed for row in results] == [False] + [True] * 6
    assert results[0].message == "it's 100% empty \\"


def test_unbuilt_warehouse_fails_both_row_count_checks(warehouse):
    failed = [row for row in verify.run_contracts(warehouse) if not row.passed]
    assert {row.check_no: row.message for row in failed} == dict.fromkeys(
        [1, 6], "table is empty"
    )


def test_bundled_registry_is_valid_and_complete(spark):
    registry_df = load_registry(spark)
    assert lint_entries(registry_df).isEmpty()
    assert [row.name for row in registry_df.collect()] == FEATURES.columns[len(GRAIN) :]


def test_registry_fails_for_missing_table_and_annotates_existing_table(
    spark, warehouse
):
    registry_df = load_registry(spark)
    features_df = Layers(create_raw_df(spark, [line()])).features
    result = verify.check_registry(warehouse, registry_df).first()
    assert (result.table_columns, result.missing_count, result.passed) == (0, 9, False)

    warehouse.features.replace(features_df)
    assert verify.registry_passes(warehouse, registry_df)
    verify.publish_registry(warehouse, registry_df)
    warehouse.features.replace(features_df)
    metadata = warehouse.features.read().schema["distinct_countries"].metadata
    assert metadata["leakage_risk"] == "low" and "whole history" in metadata["comment"]
    assert sorted(warehouse.table(REGISTRY).read().collect()) == registry_df.collect()


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("own.json", json.dumps({"features": [{"name": "x", "leakage_risk": "none"}]})),
        ("own.toml", '[[features]]\nname = "x"\nleakage_risk = "none"'),
        ("own.yml", "features:\n  - name: x\n    leakage_risk: none"),
    ],
)
def test_loads_registry_from_each_file_format(spark, tmp_path, name, text):
    if name.endswith(".yml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    entries = load_registry(spark, str(tmp_path / name)).collect()
    assert entries == [(1, 1, "x", None, None, None, None, "none", None)]


def test_file_overlaps_reports_each_pair_once_across_blocks(spark):
    raw_df = create_raw_df(spark, [line(source_file=f"{n}.csv") for n in range(600)])
    pair_counts_df = (
        audits.file_overlaps(raw_df)
        .groupBy("shared_lines", "lines_a", "lines_b")
        .count()
    )
    assert pair_counts_df.collect() == [(1, 1, 1, 600 * 599 // 2)]
