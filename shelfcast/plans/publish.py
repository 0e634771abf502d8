"""Publish auxiliary tables and list the tables in a warehouse."""

from pyspark.sql import DataFrame

from shelfcast import schemas
from shelfcast.analytics.products import DESCRIPTION_HISTORY, description_versions
from shelfcast.analytics.sketches import MONTHLY_SKETCHES, monthly_sketches
from shelfcast.operators.features import LEAK_FREE_FEATURES
from shelfcast.plans import train
from shelfcast.quality.registry import REGISTRY
from shelfcast.sources.table import Table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.dedup import seen_lines
from shelfcast.streaming.lines import LOAD_CHECKS, SLIDING_DEMAND
from shelfcast.streaming.serving import LATEST_FEATURES

_AUXILIARY_TABLES = (
    schemas.LOAD_LOG,
    schemas.QUARANTINE,
    LOAD_CHECKS,
    SLIDING_DEMAND,
    DESCRIPTION_HISTORY,
    MONTHLY_SKETCHES,
    REGISTRY,
    LEAK_FREE_FEATURES,
    LATEST_FEATURES,
    train.LINEAR_PREDICTIONS,
    train.BOOSTED_PREDICTIONS,
    train.NEXT_DAY_PREDICTIONS,
    *map(
        seen_lines,
        (schemas.STAGING, schemas.DAILY_SALES, SLIDING_DEMAND, LATEST_FEATURES),
    ),
)


def list_stored_tables(warehouse: Warehouse) -> list[Table]:
    """Return the five layer tables and any auxiliary tables created by a job or stream."""
    auxiliary_tables = map(warehouse.table, _AUXILIARY_TABLES)
    return [*warehouse.layers, *(table for table in auxiliary_tables if table.exists())]


def publish_description_history(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Rebuild the product description history table from ``staged`` and return its rows."""
    table = warehouse.table(DESCRIPTION_HISTORY)
    table.replace(description_versions(staged))
    return table.read()


def publish_sketches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Rebuild the monthly distinct-count sketch table from ``staged`` and return its rows."""
    table = warehouse.table(MONTHLY_SKETCHES)
    table.replace(monthly_sketches(staged))
    return table.read()
