"""Trace contract violations back to the raw lines, files and sheets that caused them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import is_complete
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.marts import daily_totals, filter_affected_lines
from shelfcast.operators.staging import clean_lines, stage_lines
from shelfcast.schemas import BUSINESS_COLUMNS, GRAIN, PROVENANCE_COLUMNS
from shelfcast.sources.scratch import materialize

_IS_SALE = "is_stock_item AND NOT is_return"

# Per contract: (condition on the cleaned line, condition on its fact row). Both must match.
_VIOLATION_CONDITIONS = {
    "positive_price": ("price < 0", "true"),
    "valid_customer_id": ("customer_id <= 0", "true"),
    "non_negative_quantities": (f"{_IS_SALE} AND quantity < 0", "total_quantity < 0"),
    "non_negative_revenue": (
        f"{_IS_SALE} AND quantity * price < 0",
        "total_revenue < 0",
    ),
}


def trace_failures(raw: DataFrame) -> DataFrame:
    """Return the uncleaned lines that violate each ``check_name``, per source file and sheet.

    Only candidate lines are shuffled, and only the affected daily fact rows are computed.
    """
    lines = clean_lines(
        raw.filter(is_complete()).withColumn("line", F.struct(*BUSINESS_COLUMNS))
    )
    candidates = materialize(
        lines.filter(
            " OR ".join(
                f"({line_condition})"
                for line_condition, _ in _VIOLATION_CONDITIONS.values()
            )
        ).withColumn("sale_date", F.col("invoice_date").cast("date"))
    )
    totals = daily_totals(stage_lines(filter_affected_lines(raw, candidates)))
    failed_checks = (
        F.when(F.expr(f"{line_condition} AND {fact_condition}"), name)
        for name, (line_condition, fact_condition) in _VIOLATION_CONDITIONS.items()
    )
    return (
        join_lookup(candidates, totals, GRAIN, "left")
        .withColumn("check_name", F.explode(F.array_compact(F.array(*failed_checks))))
        .groupBy("check_name", "line", *PROVENANCE_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("loaded_at").alias("first_loaded_at"))
        .select(
            "check_name", "line.*", *PROVENANCE_COLUMNS, "copies", "first_loaded_at"
        )
    )
