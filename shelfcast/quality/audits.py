"""Layer audits covering dropped rows, duplicates, late-arriving data and join integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_of, days_between, month_of
from shelfcast.functions.cleaning import is_complete, is_return
from shelfcast.functions.numbers import sum_where
from shelfcast.operators.pairs import count_cooccurrences
from shelfcast.operators.staging import earliest_copies, split_duplicate_candidates
from shelfcast.schemas import BUSINESS_COLUMNS, LOAD_KEY, MONEY_TOTAL
from shelfcast.session import bounded_tasks
from shelfcast.sources.scratch import materialize

MAX_AGE_DAYS = 14
MAX_DELAY_DAYS = 14

_TOTAL_DECIMAL_TYPE = "decimal(28,4)"


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once. ``distinct_rows`` is 1 for exact duplicates."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def staging_drops(raw: DataFrame) -> DataFrame:
    """Count the rows per load that are staged, dropped as incomplete or dropped as duplicates.

    A duplicated line is attributed to its earliest load, with ties broken by the lowest file name.
    """
    raw_counts = raw.groupBy(*LOAD_KEY).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_complete()).alias("incomplete_rows"),
    )
    staged_counts = (
        earliest_copies(raw.filter(is_complete())).groupBy(*LOAD_KEY).count()
    )
    return raw_counts.join(staged_counts, list(LOAD_KEY), "left").selectExpr(
        *raw_counts.columns,
        "raw_rows - incomplete_rows - coalesce(count, 0) AS duplicate_rows",
        "coalesce(count, 0) AS staged_rows",
    )


def load_quality(raw: DataFrame, max_delay_days: int = MAX_DELAY_DAYS) -> DataFrame:
    """Count invalid and late lines per load. Late lines never fail a load. Supports streaming."""
    is_negative_sale = (F.col("quantity") < 0) & ~is_return(F.col("invoice"))
    is_late = days_between("invoice_date", "loaded_at") > max_delay_days
    return (
        raw.groupBy(*LOAD_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_complete()).alias("incomplete_lines"),
            F.count_if(F.col("price") < 0).alias("negative_prices"),
            F.count_if(is_negative_sale).alias("negative_sales"),
            F.count_if(is_late).alias("late_lines"),
        )
        .withColumn(
            "passed", F.expr("incomplete_lines + negative_prices + negative_sales = 0")
        )
    )


def measure_freshness(
    raw: DataFrame,
    max_age_days: int = MAX_AGE_DAYS,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Return the age of the latest sale and the number of late-arriving lines per country.

    Age is relative to the table's latest load, not the current time, so reruns are deterministic.
    """
    as_of_date = raw.select(F.max(day_of("loaded_at"))).scalar()
    delay = days_between("invoice_date", "loaded_at")
    return (
        raw.filter("country IS NOT NULL AND invoice_date IS NOT NULL")
        .groupBy(F.trim("country").alias("country"))
        .agg(
            F.count("*").alias("line_count"),
            F.max("invoice_date").alias("latest_invoice_date"),
            F.max("loaded_at").alias("latest_loaded_at"),
            F.count_if(delay > max_delay_days).alias("late_lines"),
            F.max(delay).alias("max_delay_days"),
        )
        .withColumn("age_days", F.datediff(as_of_date, day_of("latest_invoice_date")))
        .select(
            "country",
            "line_count",
            "latest_invoice_date",
            "latest_loaded_at",
            "age_days",
            (F.col("age_days") <= max_age_days).alias("is_fresh"),
            "late_lines",
            "max_delay_days",
        )
    )


def country_usage(staged: DataFrame, allowed_countries: DataFrame) -> DataFrame:
    """Label countries ``allowed``, ``unlisted`` (staging only) or ``unused`` (allowlist only)."""
    usage = staged.groupBy("country").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice").alias("invoice_count"),
        F.min(day_of("invoice_date")).alias("first_seen"),
        F.max(day_of("invoice_date")).alias("last_seen"),
    )
    allowlist = (
        allowed_countries.select("country").distinct().withColumn("listed", F.lit(True))
    )
    return usage.join(allowlist, "country", "full").selectExpr(
        "country",
        """CASE
            WHEN listed IS NULL THEN 'unlisted'
            WHEN line_count IS NULL THEN 'unused'
            ELSE 'allowed'
        END AS status""",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(invoice_count, 0) AS invoice_count",
        "first_seen",
        "last_seen",
    )


def reconcile(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Break down staged amounts into fees, returns, sales and rounding per month and country."""
    amount = F.col("quantity") * F.col("price")
    is_product = F.col("is_stock_item")
    is_sale = is_product & ~F.col("is_return")
    conditions = {
        "staged_amount": F.lit(True),
        "fee_amount": ~is_product,
        "return_amount": is_product & F.col("is_return"),
        "sales_amount": is_sale,
    }
    staged_totals = staged.groupBy(
        month_of("invoice_date").alias("sale_month"), "country"
    ).agg(
        *(
            sum_where(condition, amount).cast(_TOTAL_DECIMAL_TYPE).alias(name)
            for name, condition in conditions.items()
        ),
        sum_where(is_sale, F.col("quantity")).alias("sales_quantity"),
    )
    fact_totals = fact.groupBy(
        month_of("sale_date").alias("sale_month"), "country"
    ).agg(
        F.sum("total_quantity").alias("units"),
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"),
    )
    return staged_totals.join(
        fact_totals, ["sale_month", "country"], "left"
    ).selectExpr(
        *staged_totals.columns,
        "coalesce(units, 0) AS fact_quantity",
        "coalesce(revenue, 0) AS fact_revenue",
        f"cast(coalesce(revenue, 0) - sales_amount AS {_TOTAL_DECIMAL_TYPE}) AS rounding_gap",
    )


def product_join_faults(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Find products whose fact rows would be dropped or fan out when joined to the dimension.

    Both sides are aggregated by join key first, so the row-level join is never run.
    """
    fact_counts = fact.groupBy("stock_code").agg(
        F.count("*").alias("fact_rows"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("quantity"),
    )
    dimension_counts = products.groupBy("stock_code").agg(
        F.count("*").alias("dimension_rows")
    )
    return (
        fact_counts.join(dimension_counts, "stock_code", "left")
        .fillna({"dimension_rows": 0})
        .filter("dimension_rows <> 1")
        .selectExpr(
            "stock_code",
            "if(dimension_rows = 0, 'lost', 'multiplied') AS problem",
            "fact_rows",
            "dimension_rows",
            "fact_rows * dimension_rows AS joined_rows",
            "quantity",
        )
    )


def file_overlaps(raw: DataFrame) -> DataFrame:
    """Return pairs of overlapping source files, with per-file and shared distinct line counts.

    There is no line-level self-join: a million lines shared by the same ten files produce only 45
    rows. Lines known to be unique count toward their file's total without being shuffled.
    """
    line = F.struct(*BUSINESS_COLUMNS).alias("group")
    lines = raw.select(*BUSINESS_COLUMNS, F.col("source_file").alias("item"))
    duplicate_candidates, unique_lines = split_duplicate_candidates(
        lines, BUSINESS_COLUMNS
    )
    with bounded_tasks(raw.sparkSession):
        memberships = materialize(duplicate_candidates.select(line, "item").distinct())
        files = memberships.select("item").unionByName(unique_lines.select("item"))
        line_counts = materialize(files.groupBy("item").count())
        pairs = count_cooccurrences(memberships)
    return (
        pairs.toDF("file_a", "file_b", "shared_lines")
        .join(line_counts.toDF("file_a", "lines_a"), "file_a")
        .join(line_counts.toDF("file_b", "lines_b"), "file_b")
        .select("file_a", "file_b", "shared_lines", "lines_a", "lines_b")
    )
