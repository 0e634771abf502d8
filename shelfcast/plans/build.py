"""Full builds of the staging, mart and feature tables.

Each stage reads the previous stage's published output and replaces its own tables, so reruns are
idempotent and a failure leaves existing data intact. Every table records its input versions,
which resumed builds and incremental refreshes use as checkpoints.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.errors import EmptyInputError
from shelfcast.functions.calendar import audit_timestamp
from shelfcast.operators.features import build_product_features
from shelfcast.operators.marts import build_dimension_with_fact, sorted_daily_sales
from shelfcast.operators.staging import stage_stored_lines
from shelfcast.plans.verify import enforce_contracts
from shelfcast.session import run_concurrently
from shelfcast.sources.table import Progress, Table, Version
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerRowCounts:
    """Row counts per table, plus the number of incomplete or duplicate rows dropped in staging."""

    raw_rows: int
    staging_rows: int
    dropped_rows: int
    fact_rows: int
    product_rows: int
    feature_rows: int


def build_all(
    warehouse: Warehouse, *, resume: bool = False, gate: str | None = None
) -> LayerRowCounts:
    """Rebuild staging, both marts and the features in order, stopping at the first failure.

    Args:
        resume: skip stages whose tables were built from the current versions of their inputs.
        gate: blocking policy under which data contracts must pass before features are built.
    """
    warehouse.create()
    marts = (warehouse.daily_sales, warehouse.products)
    if not (resume and is_current(warehouse.staging, warehouse.raw)):
        build_staging(warehouse)
    if not (resume and all(is_current(mart, warehouse.staging) for mart in marts)):
        build_marts(warehouse)
    if not (resume and is_current(warehouse.features, *marts)):
        build_features(warehouse, gate=gate)
    return layer_sizes(warehouse)


def build_staging(warehouse: Warehouse) -> int:
    """Rebuild staging from the raw table and return its row count."""
    raw, staging = warehouse.raw, warehouse.staging
    raw_version = raw.version()
    staging.create()
    staged = stage_stored_lines(raw.read(raw_version)).withColumn(
        "staged_at", audit_timestamp()
    )
    staged_count = staging.replace(staged, {raw.name: raw_version.number})
    raw_count = raw.read(raw_version).count()
    log.info(
        "%s: %d raw rows, %d staged, %d dropped",
        staging.name,
        raw_count,
        staged_count,
        raw_count - staged_count,
    )
    return staged_count


def build_marts(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild both marts from the stored staging table and return their row counts by name."""
    staging = warehouse.staging
    version = staging.version()
    return publish_marts(
        warehouse, staging.read(version), {staging.name: version.number}
    )


def publish_marts(
    warehouse: Warehouse, staged: DataFrame, progress: Progress | None = None
) -> dict[str, int]:
    """Rebuild both marts from ``staged``. Neither is published until both are written."""
    require_non_empty(staged, warehouse.staging.name)
    fact = warehouse.daily_sales
    products = warehouse.products
    fact.create()
    products.create()
    fact_draft = fact.draft(sorted_daily_sales(staged))
    dimension = build_dimension_with_fact(
        staged, fact.read(Version(folders=fact_draft.folders))
    )
    drafts = fact_draft, products.draft(dimension)
    row_counts = {}
    for mart, draft in zip((fact, products), drafts, strict=True):
        row_counts[mart.name] = mart.replace(draft, progress)
        log.info("%s: %d rows", mart.name, draft.row_count)
    return row_counts


def build_features(
    warehouse: Warehouse, *, gate: str | None = None, target: Table | None = None
) -> int:
    """Rebuild the features from the stored marts and return their row count.

    Overwrites ``target``, which defaults to the warehouse's feature table.

    Raises:
        BlockedByContractsError: if a data contract fails under the ``gate`` policy.
    """
    if gate is not None:
        enforce_contracts(warehouse, gate)
    versions = {
        mart: mart.version() for mart in (warehouse.daily_sales, warehouse.products)
    }
    fact, products = (
        require_non_empty(mart.read(version), mart.name)
        for mart, version in versions.items()
    )
    target = target or warehouse.features
    target.create()
    progress = {mart.name: version.number for mart, version in versions.items()}
    row_count = target.replace(build_product_features(fact, products), progress)
    log.info("%s: %d rows", target.name, row_count)
    return row_count


def layer_sizes(warehouse: Warehouse) -> LayerRowCounts:
    """Count the rows in each of the five layer tables."""
    count_actions = (table.read().count for table in warehouse.layers)
    raw_count, staged_count, *derived_counts = run_concurrently(
        warehouse.spark, *count_actions
    )
    return LayerRowCounts(
        raw_count, staged_count, raw_count - staged_count, *derived_counts
    )


def is_current(table: Table, *inputs: Table) -> bool:
    """Return whether ``table`` was built from the current version of each of its ``inputs``."""
    progress = table.version().progress
    return all(
        progress.get(source.name) == source.version().number for source in inputs
    )


def require_non_empty(rows: DataFrame, name: str) -> DataFrame:
    """Return ``rows``, or raise if empty so that a stage cannot overwrite tables with no data."""
    if rows.isEmpty():
        raise EmptyInputError(f"{name} is empty; run the earlier stages first")
    return rows
