"""A serving table with the latest feature row for each product and country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from shelfcast.operators.features import (
    ROLLING_ROWS,
    with_product_age,
    with_series_features,
)
from shelfcast.schemas import (
    DAILY_SALES,
    DATE,
    FEATURES,
    SERIES_KEY,
    TableSpec,
    optional,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.table import Progress
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import lines as line_streams
from shelfcast.streaming.dedup import start_line_stream

_FACT_ROW_SCHEMA = StructType(
    [
        optional(field.name, field.dataType)
        for field in DAILY_SALES.fields
        if field.name in FEATURES.columns and field.name not in SERIES_KEY
    ]
)

LATEST_FEATURES = TableSpec(
    "features.latest_features",
    FEATURES.fields,
    key=SERIES_KEY,
    working_fields=(
        optional("series_start", DATE),
        optional("recent_days", ArrayType(_FACT_ROW_SCHEMA)),
    ),
)


def stream_latest_features(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest feature rows for the products changed by each micro-batch."""
    table = warehouse.table(LATEST_FEATURES)

    def upsert_batch(
        new_df: DataFrame, previous_df: DataFrame, progress: Progress
    ) -> None:
        changed_facts_df = materialize(
            line_streams.compute_changed_fact_rows(new_df, previous_df).select(
                *SERIES_KEY, *_FACT_ROW_SCHEMA.names
            )
        )
        table.upsert(
            update_serving_rows(table.read(working_columns=True), changed_facts_df),
            progress,
        )

    return start_line_stream(lines, table, upsert_batch, interval)


def update_serving_rows(
    serving_df: DataFrame, changed_facts_df: DataFrame
) -> DataFrame:
    """Recompute the serving rows for all series of the products in ``changed_facts_df``.

    Each serving row stores its series' start date and last seven daily fact rows. Fact rows are
    never deleted, so a day that leaves this window cannot re-enter it and no history scan is
    needed. The product's other countries are also recomputed, as they share its age and country count.
    """
    existing_facts_df = serving_df.join(
        changed_facts_df.select("stock_code").distinct(), "stock_code", "left_semi"
    ).select(
        *SERIES_KEY,
        "series_start",
        F.inline("recent_days"),
        F.lit(False).alias("is_new")
    )
    new_facts_df = changed_facts_df.withColumns(
        {"series_start": F.col("sale_date"), "is_new": F.lit(True)}
    )

    series_window = Window.partitionBy(*SERIES_KEY)
    product_window = Window.partitionBy("stock_code")
    latest_first_window = series_window.orderBy(F.desc("sale_date"), F.desc("is_new"))
    recent_facts_df = (
        existing_facts_df.unionByName(new_facts_df)
        .repartition("stock_code")
        .withColumns(
            {
                "series_start": F.min("series_start").over(series_window),
                "recency": F.dense_rank().over(
                    series_window.orderBy(F.desc("sale_date"))
                ),
                "outdated": F.lag("sale_date")
                .over(latest_first_window)
                .eqNullSafe(F.col("sale_date")),
            }
        )
        .filter((F.col("recency") <= ROLLING_ROWS) & ~F.col("outdated"))
        .withColumns(
            {
                "recent_days": F.collect_list(F.struct(*_FACT_ROW_SCHEMA.names)).over(
                    series_window
                ),
                "first_seen": F.min("series_start").over(product_window),
                "distinct_countries": F.count_if(F.col("recency") == 1)
                .over(product_window)
                .cast("int"),
            }
        )
    )
    latest_df = with_series_features(recent_facts_df).filter("recency = 1")
    return with_product_age(latest_df).select(*LATEST_FEATURES.schema.names)
