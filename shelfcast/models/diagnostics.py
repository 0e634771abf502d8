"""Diagnostics to run before training: history length, collinearity and feature drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import safe_ratio
from shelfcast.models.design import cast_to_doubles
from shelfcast.models.linear import compute_moments
from shelfcast.models.split import RANDOM, TIME_BASED, TRAIN, Split
from shelfcast.operators.ranking import running_totals
from shelfcast.session import bounded_tasks, run_concurrently, create_small_df
from shelfcast.sources.scratch import materialize

MIN_DATES = 7

# Broadcast a column's rank lookup if it has at most this many distinct values.
_MAX_BROADCAST_RANKS = 1 << 19

# Evaluation warnings. Downstream consumers expect this wording.
SHORT_HISTORY_WARNING = (
    "Warning: only %d distinct sale date(s). "
    "Results are not meaningful due to limited temporal data."
)
SINGLE_DATE_WARNING = "Single sale date: used random split instead of time-based."


def history_profile(features_df: DataFrame, *, per_country: bool = False) -> DataFrame:
    """Summarise dataset size, date range, applicable split method and short-history warnings.

    Returns one overall row. With ``per_country``, adds a row per country, and the overall row has
    a null ``country``.
    """
    # Two small grouping sets cover all three distinct counts, so the input only expands twofold.
    summary_df = features_df.groupingSets(
        [["country", "sale_date"], ["country", "stock_code"]],
        "country",
        "sale_date",
        "stock_code",
    ).agg(F.when(F.grouping("sale_date") == 0, F.count("*")).alias("rows"))
    summary_df = summary_df.withColumn("place", F.col("country"))
    grouped = summary_df.rollup("country") if per_country else summary_df.groupBy()

    n_dates = F.col("distinct_dates")
    history_warning = F.format_string(SHORT_HISTORY_WARNING, n_dates)
    all_warnings = F.array(history_warning, F.lit(SINGLE_DATE_WARNING))
    return grouped.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.min("sale_date").alias("date_range_start"),
        F.max("sale_date").alias("date_range_end"),
        F.count_distinct("sale_date").alias("distinct_dates"),
        F.count_distinct("stock_code").alias("distinct_products"),
        F.count_distinct("place").alias("distinct_countries"),
    ).withColumns(
        {
            "split_method": F.when(n_dates == 1, RANDOM).otherwise(TIME_BASED),
            "warning": F.when(n_dates == 1, all_warnings).when(
                n_dates < MIN_DATES, F.array(history_warning)
            ),
        }
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of ``columns`` over all rows."""
    numeric_df = cast_to_doubles(df, columns).select(*columns)
    with bounded_tasks(df.sparkSession):
        moments, rank_moments = run_concurrently(
            df.sparkSession,
            lambda: compute_moments(numeric_df, columns),
            lambda: compute_moments(materialize(_rank_columns(numeric_df)), columns),
        )
    rows = (
        (
            columns[i],
            columns[j],
            moments.count,
            moments.correlation(i, j),
            rank_moments.correlation(i, j),
        )
        for i, j in combinations(range(len(columns)), 2)
    )
    return create_small_df(
        df.sparkSession,
        rows,
        "feature_a string, feature_b string, row_count bigint, pearson double, spearman double",
    )


def compute_drift(split: Split, columns: Sequence[str]) -> DataFrame:
    """Compute each column's train and test means and exact Kolmogorov-Smirnov distance."""
    is_train = F.col("split") == TRAIN
    histogram_df = (
        _unpivot_columns(cast_to_doubles(split.rows, columns), columns)
        .groupBy("position", "value")
        .agg(F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test"))
    )
    cumulative_df, totals = running_totals(
        histogram_df,
        order=["position", "value"],
        amounts={"train_so_far": F.col("train"), "test_so_far": F.col("test")},
    )
    # Running totals do not reset between columns, so subtract the row count per preceding column.
    n_train, n_test = (
        F.lit(total // len(columns)).cast("bigint") for total in totals.values()
    )
    train_cdf = safe_ratio(F.col("train_so_far") - F.col("position") * n_train, n_train)
    test_cdf = safe_ratio(F.col("test_so_far") - F.col("position") * n_test, n_test)
    return cumulative_df.groupBy(
        F.lit(list(columns))[F.col("position")].alias("feature")
    ).agg(
        safe_ratio(F.expr("sum(value * train)"), n_train).alias("train_mean"),
        safe_ratio(F.expr("sum(value * test)"), n_test).alias("test_mean"),
        F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select("*", F.posexplode(F.array(*columns)).alias("position", "value"))


def _rank_columns(df: DataFrame) -> DataFrame:
    """Replace each value with its exact rank within its column, using average ranks for ties.

    Only distinct values are sorted, and their ranks are joined back one column at a time.
    Low-cardinality columns, such as counts, use a broadcast join because shuffling on them would
    concentrate the rows in a few tasks.
    """
    columns = df.columns
    histogram_df = _unpivot_columns(df, columns).groupBy("position", "value").count()
    cumulative_df, totals = running_totals(
        histogram_df, order=["position", "value"], amounts={"so_far": F.col("count")}
    )
    rank_sql = (
        f"so_far - position * {totals['so_far'] // len(columns)}L - (count - 1) / 2"
    )
    ranks_df = materialize(
        cumulative_df.selectExpr("position", "value", f"{rank_sql} AS rank")
    )
    distinct_counts = dict(ranks_df.groupBy("position").count().collect())
    for position, name in enumerate(columns):
        lookup_df = ranks_df.filter(F.col("position") == position).select(
            "value", "rank"
        )
        if distinct_counts.get(position, 0) <= _MAX_BROADCAST_RANKS:
            lookup_df = F.broadcast(lookup_df)
        df = df.join(lookup_df.toDF(name, f"_rank_{position}"), name)
    return df.selectExpr(*(f"_rank_{i} AS `{name}`" for i, name in enumerate(columns)))
