"""Global running totals without a single-partition window."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import create_small_df
from shelfcast.sources.scratch import materialize


def partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` and add the ordered partition ID as ``_range``.

    The result is materialized so that task retries cannot change the partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Add an inclusive cumulative sum for each of ``amounts``, ordered by ``order``.

    Also returns the grand totals. ``order`` must have no ties and amounts must be non-null. Rows
    are range-partitioned and summed within each partition, then offset by the subtotals of the
    preceding partitions.
    """
    partitioned = partition_by_range(df, order)
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(f"_before_{name}") for name, amount in amounts.items())
    )

    offsets, totals = [], [0] * len(amounts)
    for range_id, *sums in sorted(subtotals.collect()):
        offsets.append((range_id, *totals))
        totals = [
            total + subtotal for total, subtotal in zip(totals, sums, strict=True)
        ]
    offsets_df = create_small_df(
        df.sparkSession, offsets, subtotals.schema.simpleString()
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = partitioned.join(F.broadcast(offsets_df), "_range").withColumns(
        {
            name: F.col(f"_before_{name}") + F.sum(amount).over(window)
            for name, amount in amounts.items()
        }
    )
    return cumulative.drop(*offsets_df.columns), dict(zip(amounts, totals, strict=True))
