"""Build the daily sales fact table and the product dimension from staged lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.bloom import bloom_semi_join
from shelfcast.functions.calendar import day_of
from shelfcast.functions.cleaning import clean_country
from shelfcast.functions.numbers import strict_cast
from shelfcast.operators.joins import keep_keys
from shelfcast.operators.staging import collect_invoice_dates, filter_stock_items
from shelfcast.schemas import DAILY_SALES, GRAIN, SERIES_KEY
from shelfcast.sources.scratch import materialize_bounded

_SUM_MEASURES = {
    "total_quantity": "sum(if(is_return, 0, units))",
    "total_revenue": "sum(if(is_return, 0, amount))",
    "return_quantity": "sum(if(is_return, units, 0))",
    "return_revenue": "sum(if(is_return, amount, 0))",
}
_INVOICE_COUNTS = {
    "transaction_count": "sum(if(is_return, 0, invoices))",
    "return_count": "sum(if(is_return, invoices, 0))",
}


def compute_line_measures(staged: DataFrame) -> DataFrame:
    """Compute ``units`` and the unrounded ``amount`` for each stock item line.

    Sales keep their sign, so write-offs reduce the daily total. Returns use absolute values.
    """
    return filter_stock_items(staged).selectExpr(
        "stock_code",
        "cast(invoice_date AS date) AS sale_date",
        "country",
        "invoice",
        "is_return",
        "if(is_return, abs(cast(quantity AS bigint)), quantity) AS units",
        "if(is_return, abs(quantity * price), quantity * price) AS amount",
    )


def aggregate_by_day(measures_df: DataFrame) -> DataFrame:
    """Aggregate ``units``, ``amount`` and, if present, ``invoices`` to the fact table's grain.

    Monetary values are rounded once, after summing. A total that overflows its type fails the job.
    """
    measures = (
        _SUM_MEASURES | _INVOICE_COUNTS
        if "invoices" in measures_df.columns
        else _SUM_MEASURES
    )
    fields = [field for field in DAILY_SALES.fields if field.name in measures]
    totals = (
        strict_cast(measures[field.name], field.dataType, field.name)
        for field in fields
    )
    return measures_df.groupBy(*GRAIN).agg(*totals)


def daily_sales(staged: DataFrame) -> DataFrame:
    """Build the fact table of sales and returns per product, day and country.

    Pre-aggregating by invoice turns the two distinct counts into plain sums. This avoids the
    threefold row expansion of two ``count_distinct`` calls, and reduces skew by distributing a
    hot product-day key across tasks by invoice.
    """
    per_invoice = (
        compute_line_measures(staged)
        .groupBy(*GRAIN, "invoice", "is_return")
        .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
        .withColumn("invoices", F.lit(1))
    )
    return aggregate_by_day(per_invoice)


def sorted_daily_sales(staged: DataFrame) -> DataFrame:
    """Compute ``daily_sales`` sorted by series and day. The input should be cheap to scan twice.

    Each fact row has few lines, so pre-aggregation saves little: shuffling the projected lines once
    costs less than half of the two shuffles in ``daily_sales``. Range partitioning splits
    high-volume products by date and keeps other products in one partition. Rows are therefore
    clustered for downstream aggregations by product, and compress equally well regardless of
    product cardinality.
    """
    # Shuffle rows store fixed-width fields before strings, so this puts price next to stock_code.
    lines = filter_stock_items(staged).select(
        "stock_code",
        "invoice",
        "country",
        "is_return",
        day_of("invoice_date").alias("invoice_date"),
        "quantity",
        "price",
    )
    measures_df = compute_line_measures(
        lines.repartitionByRange(*SERIES_KEY, "invoice_date")
    )
    return _aggregate_sorted(measures_df).sortWithinPartitions(*SERIES_KEY, "sale_date")


def _aggregate_sorted(measures_df: DataFrame) -> DataFrame:
    """Aggregate ``compute_line_measures`` output into fact rows using windows over a single sort.

    Grouping by invoice and then by day needs four hash tables per task, each with an entry for
    most lines. They spill at a fraction of the row count that a sort can hold in memory.
    """
    invoice_window = Window.partitionBy(*GRAIN).orderBy("is_return", "invoice")
    day_window = invoice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = _SUM_MEASURES | _INVOICE_COUNTS
    fields = [field for field in DAILY_SALES.fields if field.name in measures]
    rankings = {"line_no": F.row_number(), "invoice_start": F.rank()}
    return (
        measures_df.withColumns(
            {name: rank.over(invoice_window) for name, rank in rankings.items()}
        )
        .withColumn("invoices", F.expr("int(line_no = invoice_start)"))
        .withColumns(
            {name: F.expr(expr).over(day_window) for name, expr in measures.items()}
        )
        .filter("line_no = 1")
        .select(
            *GRAIN,
            *(strict_cast(field.name, field.dataType, field.name) for field in fields)
        )
    )


def daily_totals(staged: DataFrame) -> DataFrame:
    """Compute daily sales without the two invoice counts, saving one shuffle."""
    return aggregate_by_day(compute_line_measures(staged))


def filter_affected_lines(lines: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the raw or staged ``lines`` that share a fact key with the ``changed`` staged lines.

    The date filter is applied in the scan, and the key filter before any downstream shuffle.
    """
    key = F.struct(
        "stock_code", day_of("invoice_date"), clean_country(F.col("country"))
    )
    changed = filter_stock_items(changed)
    same_day_lines = lines.filter(
        day_of("invoice_date").isin(collect_invoice_dates(changed))
    )
    changed_keys = changed.select(key.alias("_key"))
    return keep_keys(same_day_lines.withColumn("_key", key), changed_keys).drop("_key")


def product_dimension(staged: DataFrame) -> DataFrame:
    """Build one row per product with its latest description, first/last dates and country count.

    Duplicate lines do not affect the result. ``described_at`` and ``countries`` are included so
    that ``merge_dimensions`` can apply new lines without rereading the old ones.
    """
    # Comparing descriptions requires a sort, so reduce its input with a hash aggregate first.
    observations = (
        filter_stock_items(staged)
        .groupBy("stock_code", "country", "description")
        .agg(
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
        )
    )
    return summarize_products(
        observations, first="first_at", last="last_at", described="last_at"
    )


def build_dimension_with_fact(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute ``product_dimension`` using the stored ``fact``. ``staged`` should be cheap to rescan.

    With many products, each task sees only a few rows per product, so nearly every line would be
    shuffled with its description. Instead, dates and countries come from the fact table, and the
    description comes from each product's last day, falling back to all its lines if that day has
    none. Country lists dominate the row size, so they are collected last and shuffled once.
    """
    last_dates = fact.groupBy("stock_code").agg(F.max("sale_date").alias("last_seen"))
    lines = staged.withColumn("last_seen", day_of("invoice_date"))
    last_day_lines = bloom_semi_join(lines, materialize_bounded(last_dates))
    latest = materialize_bounded(product_dimension(last_day_lines))
    missing_description = latest.filter(
        ~day_of("described_at").eqNullSafe(F.col("last_seen"))
    )
    fallback = product_dimension(
        bloom_semi_join(staged, missing_description.select("stock_code"))
    )
    fact_attributes = fact.selectExpr(
        "stock_code",
        "sale_date AS first_seen",
        "sale_date AS last_seen",
        "array(country) AS countries",
    )
    return merge_dimensions(
        latest.unionByName(fact_attributes, allowMissingColumns=True), fallback
    )


def merge_dimensions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two product dimensions into one. Their source lines may safely overlap."""
    observations = existing.unionByName(updates).withColumn(
        "country", F.explode("countries")
    )
    return summarize_products(
        observations, first="first_seen", last="last_seen", described="described_at"
    )


def summarize_products(
    observations: DataFrame, first: str, last: str, described: str
) -> DataFrame:
    """Aggregate rows of ``stock_code``, ``country`` and ``description`` to one row per product.

    ``first``, ``last`` and ``described`` name the columns holding each row's first-seen, last-seen
    and description times. This is a single aggregation, so it also supports streaming. The only
    collection per product is its set of countries, which does not grow with sales volume.
    """
    return (
        observations.groupBy("stock_code")
        .agg(
            latest_description(described).alias("latest"),
            F.min(first).cast("date").alias("first_seen"),
            F.max(last).cast("date").alias("last_seen"),
            F.sort_array(F.collect_set("country")).alias("countries"),
        )
        .selectExpr(
            "stock_code",
            "latest.description",
            "first_seen",
            "last_seen",
            "size(countries) AS distinct_countries",
            "latest.described_at",
            "countries",
        )
    )


def latest_description(time_column: str) -> Column:
    """Aggregate the latest non-null ``description`` and its ``described_at`` into a struct.

    Ties are broken by the greatest description, so the result is independent of row order.
    """
    candidate = F.struct(F.col(time_column).alias("described_at"), "description")
    return F.max(F.when(F.col("description").isNotNull(), candidate))
