"""Incremental refresh that matches a full build while recomputing only what changed.

``refresh`` resumes from the input versions recorded by each table, so it is idempotent and safe to
retry after any failure. If an input was overwritten rather than appended to, the stage falls back
to a full build.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bloom import (
    build_bloom_filter,
    fingerprint,
    split_by_bloom_filter,
)
from shelfcast.functions.calendar import audit_timestamp
from shelfcast.operators.changes import (
    UNCHANGED,
    compare_states,
    materialize_comparison,
)
from shelfcast.operators.features import build_product_features
from shelfcast.operators.joins import keep_keys
from shelfcast.operators.marts import (
    filter_affected_lines,
    merge_dimensions,
    product_dimension,
    sorted_daily_sales,
)
from shelfcast.operators.staging import (
    clean_lines,
    filter_complete_lines,
    collect_invoice_dates,
    filter_stock_items,
    find_new_lines,
)
from shelfcast.plans import build
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize_bounded
from shelfcast.sources.table import Progress, Table, Version
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(warehouse: Warehouse) -> build.LayerRowCounts:
    """Bring staging, both marts and the features up to date with the raw table."""
    warehouse.create()
    merge_staging(warehouse)
    refresh_marts(warehouse)
    refresh_features(warehouse)
    return build.layer_sizes(warehouse)


def merge_staging(warehouse: Warehouse) -> int:
    """Append new raw lines to staging and return the number of rows written.

    Lines are deduplicated on their values before cleaning. Staging does not retain those, so the
    increment is compared with previously processed raw rows for the same invoices and dates.
    """
    raw, staging = warehouse.raw, warehouse.staging
    if build.is_current(staging, raw):
        return 0
    merged_version = _get_source_version(staging.version(), raw)
    latest_version = raw.version()
    split = (
        None
        if merged_version is None
        else raw.split_since(merged_version, latest_version)
    )
    if split is None:
        return build.build_staging(warehouse)

    processed, increment = split
    lines = filter_complete_lines(raw.read(increment))
    same_day_lines = filter_complete_lines(
        raw.read_around(collect_invoice_dates(lines), processed)
    )
    new_lines = find_new_lines(
        lines, keep_keys(same_day_lines, lines.select("invoice"))
    )
    staged = clean_lines(new_lines).withColumn("staged_at", audit_timestamp())
    rows_added = staging.append(staged, {raw.name: latest_version.number})
    log.info("%s: %d new lines merged", staging.name, rows_added)
    return rows_added


def refresh_marts(warehouse: Warehouse) -> None:
    """Upsert both marts from the staged lines they have not processed yet."""
    staging = warehouse.staging
    marts = (warehouse.daily_sales, warehouse.products)
    if all(build.is_current(mart, staging) for mart in marts):
        return
    latest_version = staging.version()
    new_lines = _read_staged_since(
        staging, [mart.version() for mart in marts], latest_version
    )
    if new_lines is None:
        build.build_marts(warehouse)
    else:
        same_day_lines = staging.read_around(
            collect_invoice_dates(new_lines), latest_version
        )
        affected = filter_affected_lines(same_day_lines, new_lines)
        upsert_marts(
            warehouse, affected, new_lines, {staging.name: latest_version.number}
        )


def refresh_features(warehouse: Warehouse) -> None:
    """Recompute features for products whose lines changed since the last feature build."""
    staging = warehouse.staging
    marts = (warehouse.daily_sales, warehouse.products)
    if build.is_current(warehouse.features, *marts):
        return
    mart_versions = [
        _get_source_version(warehouse.features.version(), mart) for mart in marts
    ]
    new_lines = _read_staged_since(staging, mart_versions, staging.version())
    if new_lines is None:
        build.build_features(warehouse)
    else:
        upsert_features(warehouse, new_lines)


def upsert_marts(
    warehouse: Warehouse,
    affected: DataFrame,
    new_lines: DataFrame,
    progress: Progress | None = None,
) -> None:
    """Upsert ``new_lines`` into both marts. ``affected`` holds all staged lines with their fact keys."""
    run_concurrently(
        warehouse.spark,
        lambda: upsert_daily_sales(warehouse.daily_sales, affected, progress),
        lambda: upsert_products(warehouse.products, new_lines, progress),
    )


def upsert_daily_sales(
    fact: Table, affected: DataFrame, progress: Progress | None = None
) -> int:
    """Recompute and upsert fact rows from ``affected``, which must hold all their staged lines.

    Incrementing the stored measures would be incorrect: revenue is rounded only once, and an
    invoice may span several loads. Returns the number of rows written.
    """
    rows_written = fact.upsert(sorted_daily_sales(affected), progress)
    log.info("%s: %d rows upserted", fact.name, rows_written)
    return rows_written


def upsert_products(
    products: Table, new_lines: DataFrame, progress: Progress | None = None
) -> int:
    """Merge ``new_lines`` into the product dimension without rereading historical lines."""
    updates = materialize_bounded(product_dimension(new_lines))
    existing = products.read(working_columns=True).join(
        updates, "stock_code", "left_semi"
    )
    rows_written = products.upsert(merge_dimensions(existing, updates), progress)
    log.info("%s: %d rows upserted", products.name, rows_written)
    return rows_written


def upsert_features(warehouse: Warehouse, new_lines: DataFrame) -> DataFrame:
    """Recompute features from the marts for the products in ``new_lines`` and upsert changed rows.

    Each product's full history is recomputed, because a late-arriving line can shift subsequent
    rolling means, and a new country or an earlier first-seen date changes every row. Returns the
    changed rows with their ``action`` and ``changed_columns``.
    """
    features = warehouse.features
    changed_keys = materialize_bounded(
        filter_stock_items(new_lines).select("stock_code").distinct()
    )
    versions = {
        mart: mart.version() for mart in (warehouse.daily_sales, warehouse.products)
    }
    fact, products = (mart.read(version) for mart, version in versions.items())

    # The join to the dimension removes the Bloom filter's false positives.
    join_keys = ["stock_code"]
    bloom = materialize_bounded(
        build_bloom_filter(changed_keys.select(fingerprint(join_keys)))
    )
    (sales, _), (existing, _) = split_by_bloom_filter(
        fact, join_keys, bloom
    ), split_by_bloom_filter(features.read(), join_keys, bloom)
    recomputed = build_product_features(
        sales, products.join(changed_keys, join_keys, "left_semi")
    )
    comparison = compare_states(
        existing.repartition(*join_keys), recomputed, features.spec
    )
    changes = materialize_comparison(comparison.filter(F.col("action") != UNCHANGED))

    rows_written = features.upsert(
        changes, {mart.name: version.number for mart, version in versions.items()}
    )
    log.info("%s: %d rows added or restated", features.name, rows_written)
    return changes


def _get_source_version(
    target_version: Version | None, source: Table
) -> Version | None:
    """Return the ``source`` version that ``target_version`` was built from, or None if unrecorded."""
    number = target_version.progress.get(source.name) if target_version else None
    return None if number is None else source.version(number)


def _read_staged_since(
    staging: Table, mart_versions: list[Version | None], latest_version: Version
) -> DataFrame | None:
    """Return lines staged since the oldest of ``mart_versions`` was built, or None if unknown."""
    staging_versions = [
        _get_source_version(version, staging) for version in mart_versions
    ]
    if None in staging_versions:
        return None
    return staging.appended_between(
        min(staging_versions, key=lambda version: version.number), latest_version
    )
