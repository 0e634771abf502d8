"""Product lifecycle analytics: description history, dormant products and relisted stock codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.analytics.series import last_sale_date
from shelfcast.functions.calendar import day_of
from shelfcast.functions.cleaning import normalize_code
from shelfcast.operators.components import connected_components
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.marts import latest_description
from shelfcast.operators.staging import filter_stock_items
from shelfcast.schemas import BOOLEAN, DATE, INT, TEXT, TableSpec, optional, required
from shelfcast.sources.scratch import materialize

DESCRIPTION_HISTORY = TableSpec(
    "marts.dim_product_history",
    (
        required("stock_code", TEXT),
        required("version_no", INT),
        required("description", TEXT),
        required("valid_from", DATE),
        optional("valid_to", DATE),
        required("is_current", BOOLEAN),
    ),
    key=("stock_code", "version_no"),
)


def description_versions(staging_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product descriptions, each valid until the next one starts.

    Only the latest description of each day is used, so an error corrected the same day creates no
    version. Lines are aggregated to daily grain before the window functions run.
    """
    date_window = Window.partitionBy("stock_code").orderBy("valid_from")
    daily_descriptions = (
        filter_stock_items(staging_df)
        .filter("description IS NOT NULL")
        .groupBy("stock_code", day_of("invoice_date").alias("valid_from"))
        .agg(latest_description("invoice_date")["description"].alias("description"))
    )
    valid_to = F.lead("valid_from").over(date_window)
    return (
        daily_descriptions.withColumn(
            "previous", F.lag("description").over(date_window)
        )
        .filter("description IS DISTINCT FROM previous")
        .select(
            "stock_code",
            F.row_number().over(date_window).alias("version_no"),
            "description",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def dormant_products(
    fact: DataFrame, products: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return products that never sold or have no sales in the fact's last ``idle_days`` days."""
    previous_sale_date = F.lag("sale_date").over(
        Window.partitionBy("stock_code").orderBy("sale_date")
    )
    sales_activity = (
        fact.filter("total_quantity > 0")
        .select("stock_code", "sale_date")
        .repartition("stock_code")
        .distinct()
        .withColumn("gap", F.datediff("sale_date", previous_sale_date))
        .groupBy("stock_code")
        .agg(
            F.max("sale_date").alias("last_sold"),
            F.count("*").cast("int").alias("selling_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        products.join(sales_activity, "stock_code", "left")
        .select(
            "stock_code",
            "description",
            "last_sold",
            F.datediff(last_sale_date(fact), "last_sold").alias("idle_days"),
            F.coalesce("selling_days", F.lit(0)).alias("selling_days"),
            "longest_gap_days",
        )
        .filter(F.col("last_sold").isNull() | (F.col("idle_days") >= idle_days))
    )


def relisted_groups(staging_df: DataFrame) -> DataFrame:
    """Cluster stock codes of the same product, matched on normalized code or any description.

    Descriptions on unpriced lines are ignored, since stockroom notes such as "damaged" are entered
    that way. Codes that share a match key are each linked to the smallest code instead of pairwise,
    so the number of edges grows linearly with the number of codes.
    """
    valid_description = F.when(
        (F.col("price") > 0) & (F.trim("description") != ""), F.col("description")
    )
    descriptions = materialize(
        filter_stock_items(staging_df)
        .groupBy("stock_code", valid_description.alias("name"))
        .agg(F.min(day_of("invoice_date")).alias("first_seen"))
    )
    match_keys = (
        descriptions.withColumn("spelling", normalize_code(F.col("stock_code")))
        .unpivot("stock_code", ["spelling", "name"], "kind", "clue")
        .filter("clue IS NOT NULL")
    )
    shared_keys = (
        match_keys.groupBy("kind", "clue")
        .agg(F.min("stock_code").alias("least"), F.max("stock_code").alias("greatest"))
        .filter("least < greatest")
        .drop("greatest")
    )
    edges = join_lookup(match_keys, shared_keys, ["kind", "clue"], "inner")
    components = connected_components(edges.selectExpr("stock_code AS a", "least AS b"))

    group_members = (
        descriptions.groupBy("stock_code")
        .agg(F.min("first_seen").alias("first_seen"))
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .withColumn("group_code", F.coalesce("root", "stock_code"))
    )
    group_stats = group_members.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.min("first_seen").alias("group_first_seen")
    )
    return join_lookup(group_members, group_stats, ["group_code"], "inner").select(
        "stock_code", *group_stats.columns
    )
