"""Input layers for jobs, computed from a dataset's raw lines or read from a warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.features import build_product_features
from shelfcast.operators.marts import (
    daily_sales,
    daily_totals,
    product_dimension,
    sorted_daily_sales,
)
from shelfcast.operators.staging import (
    clean_lines,
    filter_complete_lines,
    stage_lines,
    stage_stored_lines,
)
from shelfcast.plans.build import build_features, publish_marts
from shelfcast.sources.dataset import read_raw_lines, read_table
from shelfcast.sources.deliveries import land_deliveries
from shelfcast.sources.landing import ReadOptions
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.warehouse import Warehouse


class Layers:
    """Unmaterialized layers over raw lines, which Spark optimizes as a single query plan."""

    def __init__(self, raw: DataFrame):
        self.raw = raw

    @cached_property
    def staged(self) -> DataFrame:
        """The staging rows."""
        return stage_lines(self.raw)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The staging rows without deduplication. Saves a shuffle when duplicates do not matter."""
        return clean_lines(filter_complete_lines(self.raw))

    @cached_property
    def fact(self) -> DataFrame:
        """The daily sales fact table."""
        return daily_sales(self.staged)

    @cached_property
    def totals(self) -> DataFrame:
        """The daily sales fact table without invoice counts."""
        return daily_totals(self.staged)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return product_dimension(self.cleaned)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, built from the fact table alone so raw lines are scanned only once."""
        return build_product_features(self.fact)


class PrescreenedLayers(Layers):
    """Equivalent layers that scan for duplicates first, reducing shuffle volume to a third."""

    @cached_property
    def staged(self) -> DataFrame:
        """The staging rows."""
        return stage_stored_lines(self.raw)

    @cached_property
    def fact(self) -> DataFrame:
        """The daily sales fact table."""
        return sorted_daily_sales(self.staged)


class StoredLayers(Layers):
    """Layers read from a warehouse's published tables to avoid recomputation."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.raw.read())
        self.staged = self.cleaned = warehouse.staging.read().drop("staged_at")
        self.fact = self.totals = warehouse.daily_sales.read()
        self.products = warehouse.products.read(working_columns=True)
        self.features = warehouse.features.read()


def layers(spark: SparkSession, data_dir: str, *, screened: bool = False) -> Layers:
    """Return stored layers if ``data_dir`` is a built warehouse, else derive them from raw data."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.features.exists():
        return StoredLayers(warehouse)
    return (PrescreenedLayers if screened else Layers)(read_raw_lines(spark, data_dir))


def warehouse_with_features(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and publish the dataset's marts and features to it."""
    warehouse = Warehouse.temporary(spark)
    publish_marts(warehouse, layers(spark, data_dir, screened=True).staged)
    build_features(warehouse)
    return warehouse


def landing_folder(spark: SparkSession, data_dir: str) -> tuple[str, ReadOptions]:
    """Write the dataset's source files to a temporary folder; return its path and read options."""
    folder = create_scratch_folder(spark, "landing")
    deliveries = read_table(spark, data_dir, "landing_files")
    land_deliveries(deliveries, folder)
    return folder, ReadOptions(deliveries=deliveries)
