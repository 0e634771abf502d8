"""Data contracts: the guarantees that each layer provides to downstream consumers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import FEE_CODES, RETURN_PREFIX
from shelfcast.quality.checks import (
    Check,
    NoNulls,
    NoDuplicateKeys,
    NoRowsWhere,
    NotEmpty,
    PrimaryKey,
    Unique,
    run_checks,
)
from shelfcast.schemas import (
    BUSINESS_COLUMNS,
    DAILY_SALES,
    FEATURES,
    GRAIN,
    PRODUCTS,
    REQUIRED_COLUMNS,
    STAGING,
)

Suite = Mapping[str, Sequence[Check]]

_NOT_EMPTY_CHECK = NotEmpty(
    "row_count", on_pass="row count = {rows}", on_fail="table is empty"
)

# The eleven contracts by table. Alerts match on these names and messages.
CONTRACTS: Suite = {
    STAGING.name: (
        _NOT_EMPTY_CHECK,
        NoNulls("not_null_core", REQUIRED_COLUMNS, on_pass="all core columns non-null"),
        NoRowsWhere(
            "positive_price",
            "price < 0",
            on_pass="all prices >= 0",
            on_fail="{violations} rows with negative price",
        ),
        NoRowsWhere(
            "valid_customer_id",
            "customer_id <= 0",
            on_pass="all non-null customer_ids > 0",
            on_fail="{violations} rows with customer_id <= 0",
        ),
        NoNulls(
            "boolean_flags_not_null",
            ("is_return", "is_stock_item"),
            on_pass="boolean flags non-null",
        ),
    ),
    DAILY_SALES.name: (
        _NOT_EMPTY_CHECK,
        Unique(
            "grain_uniqueness",
            GRAIN,
            on_pass="grain is unique ({rows} rows)",
            on_fail="{violations} duplicate grain rows",
        ),
        NoRowsWhere(
            "non_negative_quantities",
            "total_quantity < 0 OR return_quantity < 0",
            on_pass="all quantities >= 0",
            on_fail="{violations} rows with negative quantities",
        ),
        NoRowsWhere(
            "non_negative_revenue",
            "total_revenue < 0 OR return_revenue < 0",
            on_pass="all revenue >= 0",
            on_fail="{violations} rows with negative revenue",
        ),
    ),
    PRODUCTS.name: (
        PrimaryKey(
            "primary_key_unique",
            ("stock_code",),
            on_pass="stock_code is unique ({rows} rows)",
            on_fail="{violations} duplicate stock_codes",
        ),
        NoRowsWhere(
            "date_ordering",
            "first_seen > last_seen",
            on_pass="all first_seen <= last_seen",
            on_fail="{violations} rows with inverted dates",
        ),
    ),
}

# The contracts that block a feature build, by policy; the others only warn. Write-offs and price
# adjustments routinely fail the sign checks, so "structural" blocks only on integrity checks.
BLOCKING_POLICIES = {
    "strict": frozenset(
        check.name for checks in CONTRACTS.values() for check in checks
    ),
    "structural": frozenset(
        {
            "row_count",
            "not_null_core",
            "boolean_flags_not_null",
            "grain_uniqueness",
            "primary_key_unique",
            "date_ordering",
        }
    ),
}

# Properties that hold by construction. A failure indicates a bug or an external writer.
INVARIANTS: Suite = {
    DAILY_SALES.name: (
        NoNulls("fact_no_nulls", tuple(DAILY_SALES.columns)),
        NoRowsWhere(
            "fact_sales_have_invoice", "total_quantity > 0 AND transaction_count < 1"
        ),
    ),
    PRODUCTS.name: (
        NoRowsWhere("dimension_no_fees", f"upper(trim(stock_code)) IN {FEE_CODES}"),
    ),
    FEATURES.name: (
        NotEmpty("features_not_empty"),
        NoDuplicateKeys("features_grain_unique", GRAIN),
        NoNulls("features_grain_not_null", GRAIN),
        NoRowsWhere("features_quantity_non_negative", "total_quantity < 0"),
        NoRowsWhere("features_age_non_negative", "days_since_first_seen < 0"),
        NoNulls("features_rolling_not_null", ("rolling_7d_quantity",)),
    ),
}

# Default checks for the raw table. They expose source data issues that staging would mask.
RAW_CHECKS: Sequence[Check] = (
    NoRowsWhere(
        "complete_line", " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    ),
    NoRowsWhere("invoice_format", rf"invoice NOT RLIKE r'\A{RETURN_PREFIX}?[0-9]+\z'"),
    NoRowsWhere(
        "return_sign",
        f"quantity <> 0 AND startswith(invoice, '{RETURN_PREFIX}') = (quantity > 0)",
    ),
    NoRowsWhere("not_future", "invoice_date > loaded_at"),
    Unique("unique_line", BUSINESS_COLUMNS),
)


def check_tables(
    tables: Mapping[str, DataFrame], suite: Suite = CONTRACTS
) -> DataFrame:
    """Run ``suite`` on ``tables``, matched by name. Tables that are not provided are skipped.

    Returns one row per check: ``check_no`` (its position in the full suite), ``table_name``,
    ``check_name``, ``passed``, ``violations`` and ``message``.
    """
    results, check_offset = [], 0
    for name, checks in suite.items():
        if name in tables:
            results.append(
                run_checks(tables[name], checks).select(
                    (F.col("check_no") + check_offset).alias("check_no"),
                    F.lit(name).alias("table_name"),
                    "check_name",
                    "passed",
                    "violations",
                    "message",
                )
            )
        check_offset += len(checks)
    if not results:
        raise ValueError(f"the suite has no checks for {sorted(tables)}")
    return reduce(DataFrame.unionByName, results)
