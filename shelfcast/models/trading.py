"""Estimate the probability that a series has any trade on the next day.

Each fact row starts an interval that ends at the series' next row or is right-censored. These
intervals give the days of exposure per activity and idleness bucket, and how many of those days
had a trade. The result is a life table over all calendar days, without generating a row per day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.scratch import materialize_bounded

ACTIVITY_DAYS = 91


def estimate_trade_probabilities(fact: DataFrame) -> DataFrame:
    """Estimate each series' ``trade_chance`` for the day after the last date in ``fact``.

    The estimate is the historical daily trade rate of series with similar activity before their
    last trade and similar idle time since, times the weekday index. ``fact`` must not be empty.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("sale_date"))
    recent_trades = F.count("*").over(series_window.rangeBetween(1 - ACTIVITY_DAYS, 0))
    intervals = materialize_bounded(
        fact.select(
            *SERIES_KEY,
            "sale_date",
            F.floor(2 * F.log2(recent_trades)).alias("activity"),
            F.datediff(F.lead("sale_date").over(series_window), "sale_date").alias(
                "gap"
            ),
        )
    )
    trades_by_day = dict(intervals.groupBy("sale_date").count().collect())
    idle_days = F.datediff(F.lit(max(trades_by_day)), "sale_date")

    # Idleness bucket n covers days 2^n to 2^(n+1) - 1 of an interval.
    duration = F.coalesce("gap", idle_days)
    bucket_start = F.pow(2, "idleness")
    rates = (
        intervals.filter(duration > 0)
        .withColumn("idleness", F.explode(F.sequence(F.lit(0), _log2_bucket(duration))))
        .groupBy("activity", "idleness")
        .agg(
            F.count_if(_log2_bucket(F.col("gap")) == F.col("idleness")).alias("trades"),
            F.sum(F.least(duration + 1, 2 * bucket_start) - bucket_start).alias("days"),
        )
    )
    probability = F.zeroifnull(F.col("trades") / F.col("days")) * _weekday_index(
        trades_by_day
    )
    # Safe to broadcast: both join keys are log-scale buckets, giving a few hundred rows at most.
    return (
        intervals.filter("gap IS NULL")
        .withColumn("idleness", _log2_bucket(idle_days + 1))
        .join(F.broadcast(rates), ["activity", "idleness"], "left")
        .select(*SERIES_KEY, F.least(probability, F.lit(1.0)).alias("trade_chance"))
    )


def _log2_bucket(days: Column) -> Column:
    return F.length(F.bin(days)) - 1


def _weekday_index(trades_by_day: dict) -> float:
    """Return mean trades on the next day's weekday relative to the daily mean, or 1 if unseen."""
    first = min(trades_by_day)
    last = max(trades_by_day)
    days = (last - timedelta(offset) for offset in range((last - first).days + 1))
    daily_counts = [trades_by_day.get(day, 0) for day in days]
    weekday_counts = daily_counts[6::7] or daily_counts
    return (
        sum(weekday_counts)
        / len(weekday_counts)
        / (sum(daily_counts) / len(daily_counts))
    )
