"""Market basket analysis of products bought on the same invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.pairs import count_cooccurrences
from shelfcast.operators.staging import filter_stock_items
from shelfcast.sources.scratch import materialize


def get_frequent_product_pairs(
    staging_df: DataFrame, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift.

    A basket is the set of distinct products sold on one invoice, so duplicate lines have no effect.
    Products below the minimum support are pruned before pairs are generated.
    """
    sales = filter_stock_items(staging_df).filter("NOT is_return AND quantity > 0")
    basket_items = materialize(
        sales.selectExpr("invoice AS group", "stock_code AS item").distinct()
    )
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    total_baskets = basket_items.select(F.count_distinct("group")).scalar()

    pair_baskets = F.col("pair_baskets")
    baskets_a = F.col("baskets_a")
    baskets_b = F.col("baskets_b")
    return (
        count_cooccurrences(basket_items.join(frequent_items, "item", "left_semi"))
        .toDF("stock_code_a", "stock_code_b", "pair_baskets")
        .filter(pair_baskets >= min_baskets)
        .join(frequent_items.toDF("stock_code_a", "baskets_a"), "stock_code_a")
        .join(frequent_items.toDF("stock_code_b", "baskets_b"), "stock_code_b")
        .select(
            "stock_code_a",
            "stock_code_b",
            pair_baskets,
            baskets_a,
            baskets_b,
            (pair_baskets / baskets_a).alias("confidence_a_to_b"),
            (pair_baskets / baskets_b).alias("confidence_b_to_a"),
            (pair_baskets / baskets_a * total_baskets / baskets_b).alias("lift"),
        )
    )
