"""Filter, deduplicate and clean raw invoice lines for staging."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import cleaning
from shelfcast.functions.bloom import (
    build_bloom_filter,
    fingerprint,
    split_by_bloom_filter,
)
from shelfcast.functions.calendar import day_of
from shelfcast.schemas import BUSINESS_COLUMNS
from shelfcast.sources.scratch import materialize_bounded


def filter_complete_lines(raw: DataFrame) -> DataFrame:
    """Keep lines that have all required values and select their business columns."""
    return raw.filter(cleaning.is_complete()).select(*BUSINESS_COLUMNS)


def clean_lines(
    lines: DataFrame, fee_codes: tuple[str, ...] = cleaning.FEE_CODES
) -> DataFrame:
    """Clean text columns and flag returns and fees, without adding or removing rows."""
    return lines.withColumns(
        {
            "description": cleaning.clean_description(F.col("description")),
            "customer_id": cleaning.clean_customer_id(F.col("customer_id")),
            "country": cleaning.clean_country(F.col("country")),
            "is_return": cleaning.is_return(F.col("invoice")),
            "is_stock_item": cleaning.is_stock_item(F.col("stock_code"), fee_codes),
        }
    )


def stage_lines(
    raw: DataFrame, fee_codes: tuple[str, ...] = cleaning.FEE_CODES
) -> DataFrame:
    """Drop incomplete and duplicate lines, then clean the rest.

    Deduplication runs before cleaning, so lines with different raw values are kept even if they
    match afterwards. Duplicates are combined map-side, so a line loaded millions of times shuffles
    only one row per task.
    """
    return clean_lines(filter_complete_lines(raw).dropDuplicates(), fee_codes)


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``columns`` and rows guaranteed to be unique.

    Detection shuffles only a few bytes per row. ``df`` is scanned once for detection and once per
    output, so it should be backed by stored files.
    """
    duplicate_hashes = df.groupBy(fingerprint(columns)).count().filter("count > 1")
    return split_by_bloom_filter(
        df, columns, materialize_bounded(build_bloom_filter(duplicate_hashes))
    )


def stage_stored_lines(raw: DataFrame) -> DataFrame:
    """Like ``stage_lines``, but shuffle only possible duplicates. ``raw`` should be cheap to rescan."""
    candidates, unique_lines = split_duplicate_candidates(
        filter_complete_lines(raw), BUSINESS_COLUMNS
    )
    return clean_lines(unique_lines).unionByName(stage_lines(candidates))


def find_new_lines(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``lines`` that are not in ``existing``, using null-safe equality.

    One aggregation over the union replaces two deduplications and a join. Lines guaranteed to be
    unique skip the aggregation.
    """
    new = lines.withColumn("seen", F.lit(False))
    old = existing.withColumn("seen", F.lit(True))
    candidates, unique_lines = split_duplicate_candidates(
        new.unionByName(old), lines.columns
    )
    deduplicated = candidates.groupBy(*lines.columns).agg(
        F.bool_or("seen").alias("seen")
    )
    return unique_lines.unionByName(deduplicated).filter("NOT seen").drop("seen")


def collect_invoice_dates(lines: DataFrame) -> list[date]:
    """Collect the invoice dates of complete ``lines``, bounded at one entry per calendar day."""
    return [day for (day,) in lines.select(day_of("invoice_date")).distinct().collect()]


def filter_matching_dates(lines: DataFrame, reference_lines: DataFrame) -> DataFrame:
    """Filter complete ``lines`` to the invoice dates present in ``reference_lines``."""
    return lines.filter(
        day_of("invoice_date").isin(collect_invoice_dates(reference_lines))
    )


def filter_stock_items(staged: DataFrame) -> DataFrame:
    """Return the staged product lines, excluding fees."""
    return staged.filter("is_stock_item")


def earliest_copies(raw: DataFrame) -> DataFrame:
    """Deduplicate raw lines, keeping each line's earliest load metadata and occurrence count."""
    first_occurrence = F.min(F.struct("loaded_at", "source_file", "source_sheet"))
    return (
        raw.groupBy(*BUSINESS_COLUMNS)
        .agg(first_occurrence.alias("first"), F.count("*").alias("copies"))
        .select(
            *BUSINESS_COLUMNS,
            "first.source_file",
            "first.source_sheet",
            "first.loaded_at",
            "copies",
        )
    )
