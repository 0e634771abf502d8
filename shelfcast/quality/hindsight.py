"""Point-in-time audits for feature leakage and late-arriving data."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_of
from shelfcast.functions.cleaning import clean_country, is_complete
from shelfcast.functions.numbers import safe_ratio
from shelfcast.schemas import BUSINESS_COLUMNS, GRAIN


def measure_feature_leakage(
    fact: DataFrame, build_features: Callable[[DataFrame], DataFrame], cutoff: date
) -> DataFrame:
    """Count, per ``feature``, the rows before ``cutoff`` that depend on data on or after it.

    Features are built twice: from the full fact table and from pre-cutoff rows only. Any value
    that differs relies on data that was unavailable at the time, which leaks into training.
    """
    is_before_cutoff = F.col("sale_date") < cutoff
    point_in_time = build_features(fact.filter(is_before_cutoff))
    full_history = build_features(fact).filter(is_before_cutoff)
    features = [name for name in full_history.columns if name not in GRAIN]
    diff_exprs = (
        f"count_if(NOT old.`{name}` <=> new.`{name}`) AS `{name}`" for name in features
    )
    return (
        point_in_time.alias("old")
        .join(full_history.alias("new"), list(GRAIN))
        .selectExpr("count(*) AS row_count", *diff_exprs)
        .unpivot("row_count", features, "feature", "changed_rows")
    )


def estimate_weekly_completeness(raw: DataFrame) -> DataFrame:
    """Estimate the fraction of lines that have arrived, per country and sale week.

    Late-arriving data leaves recent weeks undercounted, which biases forecasts. The chain-ladder
    method estimates the delay distribution from older weeks and applies it to more recent ones.
    A line's arrival time is its first load, and ages are relative to the table's latest load
    rather than the current time.
    """
    as_of_week = raw.select(F.max(week_of("loaded_at"))).scalar()
    sale_week = week_of("invoice_date")
    arrival_counts = (
        raw.filter(is_complete())
        .groupBy(*BUSINESS_COLUMNS)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(
            clean_country(F.col("country")).alias("country"),
            sale_week.alias("week"),
            _weeks_until(week_of("loaded_at"), sale_week).alias("delay"),
        )
        .agg(F.count("*").alias("lines"))
        .withColumn("age", _weeks_until(as_of_week, F.col("week")))
    )

    # In descending order of delay, add each week's lines to a running total at the week's age and
    # subtract them at their delay. At each delay, the total is then the number of lines that
    # arrived sooner, across all weeks old enough to have observed that delay.
    deltas_expr = (
        "stack(2, age, week, lines, delay, NULL, -lines) AS (weeks, week_start, move)"
    )
    deltas = (
        arrival_counts.selectExpr("country", deltas_expr)
        .groupBy("country", "weeks", "week_start")
        .agg(F.sum("move").alias("move"))
    )
    window = Window.partitionBy("country").orderBy(
        F.desc("weeks"), F.asc_nulls_last("week_start")
    )
    running_total = F.sum("move").over(window)
    delta = F.col("move")
    return (
        deltas.withColumn(
            "kept",
            F.when(
                delta < 0, safe_ratio(running_total, running_total - delta)
            ).otherwise(1.0),
        )
        .withColumn("completeness", F.product("kept").over(window))
        .filter("week_start IS NOT NULL")
        .select(
            "country",
            "week_start",
            F.col("weeks").alias("age_weeks"),
            delta.alias("known_lines"),
            "completeness",
            safe_ratio(delta, F.col("completeness")).alias("expected_lines"),
        )
    )


def _weeks_until(end_week: Column, start_week: Column) -> Column:
    return F.greatest(F.datediff(end_week, start_week) / 7, F.lit(0)).cast("int")
