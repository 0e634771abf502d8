"""Pairwise item co-occurrence counts for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_lookup
from shelfcast.session import shuffle_partitions
from shelfcast.sources.scratch import materialize


def count_cooccurrences(group_items: DataFrame, block_items: int = 256) -> DataFrame:
    """Count the ``groups`` containing each item pair ``a`` < ``b``.

    ``group_items`` must contain distinct (``group``, ``item``) rows. It is scanned twice, so it
    should be backed by stored files.

    Single-item groups are filtered out first. The rest are hashed into blocks of about
    ``block_items`` items, which limits row size and spreads a large group's pair generation across
    tasks. Identical blocks are counted before exploding, and pair counts are partially aggregated
    before the shuffle.
    """
    group_sizes = group_items.groupBy("group").count().filter("count > 1")
    block_counts = group_sizes.select(
        "group", F.ceil(F.col("count") / block_items).alias("blocks")
    )
    blocks = materialize(
        join_lookup(group_items, block_counts, ["group"], "inner")
        .groupBy("group", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block"))
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    large_group_blocks = blocks.filter("blocks > 1")
    block_pairs = (
        large_group_blocks.filter("block > 0")
        .selectExpr(
            "group", "items AS others", "explode(sequence(0, block - 1)) AS block"
        )
        .join(large_group_blocks, ["group", "block"])
    )
    return (
        blocks.selectExpr("items", "NULL AS others")
        .unionByName(block_pairs.select("items", "others"))
        .groupBy("items", "others")
        .count()
        .repartition(shuffle_partitions(group_items.sparkSession), "items", "others")
        .selectExpr("*", "posexplode(items) AS (place, x)")
        .selectExpr("count", "x", "explode(nvl(others, slice(items, 1, place))) AS y")
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.sum("count").alias("groups"))
    )
