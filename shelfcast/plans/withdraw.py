"""Roll back incorrectly loaded files, from the raw table through to the feature table."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.bloom import (
    build_bloom_filter,
    fingerprint,
    split_by_bloom_filter,
)
from shelfcast.functions.calendar import audit_timestamp, month_of
from shelfcast.operators.features import build_product_features
from shelfcast.operators.marts import product_dimension, sorted_daily_sales
from shelfcast.operators.staging import stage_stored_lines
from shelfcast.plans import build
from shelfcast.session import run_concurrently, create_small_df
from shelfcast.sources.scratch import materialize, materialize_bounded
from shelfcast.sources.table import Table
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def withdraw_files(
    warehouse: Warehouse, file_names: Collection[str] | DataFrame
) -> int:
    """Delete all raw rows loaded from ``file_names`` and return the number of rows deleted.

    The resulting layers match a full build over the remaining rows, and are empty if they have no
    input. Only the affected months and products are recomputed. If the layers were already stale,
    for example after an interrupted rollback, they are fully rebuilt instead. The operation is
    idempotent.
    """
    if not isinstance(file_names, DataFrame):
        file_names = create_small_df(
            warehouse.spark, ((name,) for name in file_names), "source_file string"
        )
    warehouse.create()
    raw, file_names, layers_current = (
        warehouse.raw,
        materialize(file_names),
        _all_layers_current(warehouse),
    )
    deleted_counts = materialize_bounded(
        raw.read()
        .join(file_names, "source_file", "left_semi")
        .groupBy(month_of("invoice_date").alias("month"), "stock_code")
        .count()
    )
    counts_by_month = dict(deleted_counts.groupBy("month").sum("count").collect())

    if counts_by_month:
        affected_partitions = raw.read_months(counts_by_month, working_columns=True)
        raw.replace_months(
            counts_by_month,
            affected_partitions.join(file_names, "source_file", "left_anti"),
        )
    if not layers_current:
        _rebuild(warehouse)
    elif counts_by_month:
        _recompute_affected(
            warehouse,
            list(filter(None, counts_by_month)),
            deleted_counts.select("stock_code"),
        )
    log.info("%s: %d rows withdrawn", raw.name, sum(counts_by_month.values()))
    return sum(counts_by_month.values())


def _all_layers_current(warehouse: Warehouse) -> bool:
    raw, staging, fact, products, features = warehouse.layers
    stages = (
        (staging, raw),
        (fact, staging),
        (products, staging),
        (features, fact, products),
    )
    return all(build.is_current(*stage) for stage in stages)


def _recompute_affected(
    warehouse: Warehouse, months: list[date], stock_codes: DataFrame
) -> None:
    """Recompute the lines and fact rows of ``months``, and the whole history of the ``codes``."""
    raw, staging, fact, products, features = warehouse.layers
    # A Bloom filter avoids the shuffle of an exact join. False positives are harmless, because
    # recomputing an unaffected product yields the same rows.
    bloom = materialize_bounded(
        build_bloom_filter(stock_codes.select(fingerprint(["stock_code"])))
    )

    def read_affected(table: Table) -> DataFrame:
        return split_by_bloom_filter(table.read(), ["stock_code"], bloom)[0]

    def read_unaffected(table: Table) -> DataFrame:
        return split_by_bloom_filter(
            table.read(working_columns=True), ["stock_code"], bloom
        )[1]

    staged = stage_stored_lines(raw.read_months(months)).withColumn(
        "staged_at", audit_timestamp()
    )
    staging.replace_months(months, staged, _get_table_versions(raw))

    other_months = fact.read().filter(~month_of("sale_date").isin(months))
    daily_sales = other_months.unionByName(
        sorted_daily_sales(staging.read_months(months))
    )
    dimension = read_unaffected(products).unionByName(
        product_dimension(read_affected(staging))
    )
    _replace_marts(warehouse, daily_sales, dimension)

    recomputed = build_product_features(read_affected(fact), products.read())
    features.replace(
        read_unaffected(features).unionByName(recomputed),
        _get_table_versions(fact, products),
    )


def _rebuild(warehouse: Warehouse) -> None:
    """Rebuild all derived layers. Unlike a regular build, this allows empty layers."""
    _, staging, fact, products, features = warehouse.layers
    build.build_staging(warehouse)
    staged = staging.read()
    _replace_marts(warehouse, sorted_daily_sales(staged), product_dimension(staged))
    features.replace(
        build_product_features(fact.read(), products.read()),
        _get_table_versions(fact, products),
    )


def _replace_marts(
    warehouse: Warehouse, daily_sales: DataFrame, dimension: DataFrame
) -> None:
    fact = warehouse.daily_sales
    products = warehouse.products
    drafts = run_concurrently(
        warehouse.spark,
        lambda: fact.draft(daily_sales),
        lambda: products.draft(dimension),
    )
    for mart, draft in zip((fact, products), drafts, strict=True):
        mart.replace(draft, _get_table_versions(warehouse.staging))


def _get_table_versions(*tables: Table) -> dict[str, int]:
    return {table.name: table.version().number for table in tables}
