"""Validate the stored tables against the data quality contracts and the feature registry."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.errors import ContractViolationError
from shelfcast.quality.contracts import (
    BLOCKING_POLICIES,
    CONTRACTS,
    Suite,
    check_tables,
)
from shelfcast.quality.registry import REGISTRY, current_revision, validate_revisions
from shelfcast.session import bounded_tasks
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_contracts(warehouse: Warehouse, suite: Suite = CONTRACTS) -> list[Row]:
    """Check the stored layers against a suite and return its results in order."""
    tables = {
        table.name: table.read() for table in warehouse.layers if table.name in suite
    }
    return report_results(check_tables(tables, suite))


def report_results(results: DataFrame) -> list[Row]:
    """Collect, log and return the results of ``check_tables``, one row per check."""
    with bounded_tasks(results.sparkSession):
        rows = sorted(results.collect(), key=lambda row: row.check_no)
    for row in rows:
        level, status = (
            (logging.INFO, "PASS") if row.passed else (logging.WARNING, "FAIL")
        )
        log.log(
            level, "%s %s %s: %s", status, row.table_name, row.check_name, row.message
        )
    log.info("%d of %d checks passed", sum(row.passed for row in rows), len(rows))
    return rows


def enforce_contracts(warehouse: Warehouse, policy: str) -> list[int]:
    """Enforce the contracts and return the check numbers of the non-blocking failures.

    Raises:
        ContractViolationError: if a failed check is blocking under ``policy``.
    """
    if policy not in BLOCKING_POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {sorted(BLOCKING_POLICIES)}"
        )
    return apply_policy(run_contracts(warehouse), policy)


def apply_policy(results: list[Row], policy: str) -> list[int]:
    """Apply a blocking policy to precomputed contract results. See ``enforce_contracts``."""
    failed = [row for row in results if not row.passed]
    blocking = [
        row.check_no for row in failed if row.check_name in BLOCKING_POLICIES[policy]
    ]
    warnings = [row.check_no for row in failed if row.check_no not in blocking]
    if blocking:
        raise ContractViolationError(blocking, warnings)
    return warnings


def check_registry(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Validate each registry revision against the stored feature table's actual schema."""
    columns = [field.name for field in warehouse.features.stored_fields()]
    return validate_revisions(entries, columns)


def registry_passes(warehouse: Warehouse, entries: DataFrame) -> bool:
    """Return whether every feature in the current revision exists in the stored feature table."""
    result = check_registry(warehouse, current_revision(entries)).first()
    if result is None or result.passed:
        log.info("every registered feature is a column of %s", warehouse.features.name)
        return True
    log.warning(
        "%d feature(s) are no column: %s", result.missing_count, result.missing_names
    )
    return False


def publish_registry(warehouse: Warehouse, entries: DataFrame) -> None:
    """Store the current revision and use it to update the feature table's column metadata."""
    registry = warehouse.table(REGISTRY)
    features = warehouse.features
    registry.replace(current_revision(entries))
    column_metadata = (
        registry.read()
        .filter(F.col("name").isin(features.spec.columns))
        .groupBy("name")
        .agg(
            F.max_by(F.struct("description", "leakage_risk"), "entry_id").alias("entry")
        )
    )
    features.annotate(
        {
            name: {
                "comment": entry.description or "",
                "leakage_risk": entry.leakage_risk or "",
            }
            for name, entry in column_metadata.collect()
        }
    )
