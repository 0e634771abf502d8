"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.bloom import (
    build_bloom_filter,
    fingerprint,
    split_by_bloom_filter,
)
from shelfcast.operators.ranking import partition_by_range
from shelfcast.sources.scratch import materialize, materialize_bounded


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup`` of any size.

    The lookup is materialized first, so Spark broadcasts it only if the files are small. Otherwise
    it can split the skewed partitions of ``df``, which it cannot do next to an aggregation.
    """
    return df.join(materialize(lookup), list(on), how)


def keep_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``.

    A Bloom filter drops most unmatched rows first, even if ``keys`` is too large to broadcast.
    """
    on = keys.columns
    keys = materialize_bounded(keys.distinct())
    # The Bloom filter needs matching types: equal values of different types hash differently.
    if df.select(*on).dtypes == keys.dtypes:
        df, _ = split_by_bloom_filter(
            df,
            on,
            materialize_bounded(build_bloom_filter(keys.select(fingerprint(on)))),
        )
    return df.join(keys, on, "left_semi").select(*df.columns)


def join_as_of(
    events: DataFrame, candidates: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a ``match`` struct to each event: its key's latest candidate at or before its time.

    Ties go to the candidate with the greatest remaining columns, compared in order. ``match`` is
    null if no candidate qualifies, and null keys never match. To avoid a many-to-many join, both
    sides are reduced to one timeline with a row per key and timestamp, which is range-partitioned.
    The latest candidate is forward-filled within each range and then across ranges, so a hot key
    is spread over as many tasks as it needs.
    """
    events = materialize(events)
    event_times = events.select(*keys, time_col).dropna()
    value_columns = [
        name for name in candidates.columns if name not in (*keys, time_col)
    ]
    lookup = keep_keys(
        candidates.dropna(subset=[time_col]), event_times.select(*keys)
    ).select(*keys, time_col, F.struct(time_col, *value_columns).alias("match"))
    timestamps = (
        lookup.unionByName(event_times, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(
            F.max("match").alias("match"),
            F.bool_or(F.col("match").isNull()).alias("asked"),
        )
    )
    timeline = partition_by_range(timestamps, [*keys, time_col])
    range_keys = [*keys, "_range"]

    latest = F.last("match", ignorenulls=True)
    prior_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_matches = (
        timeline.groupBy(*range_keys)
        .agg(F.max("match").alias("match"))
        .select(*range_keys, latest.over(prior_ranges_window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    matches = (
        timeline.withColumn(
            "match", latest.over(Window.partitionBy(*range_keys).orderBy(time_col))
        )
        .filter("asked")
        .join(prior_matches, range_keys, "left")
        .select(*keys, time_col, F.coalesce("match", "carried").alias("match"))
    )
    return events.join(matches, [*keys, time_col], "left")
