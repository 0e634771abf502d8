"""The layered warehouse tables that the pipeline stages read and write."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.sources.filesystem import Location
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.table import Table


class Warehouse:
    """The raw, staging, marts and features layers under a shared root folder.

    Instances are stateless: everything is read from storage on demand.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).qualified
        self.raw = self.table(schemas.RAW)
        self.load_log = self.table(schemas.LOAD_LOG)
        self.quarantine = self.table(schemas.QUARANTINE)
        self.staging = self.table(schemas.STAGING)
        self.daily_sales = self.table(schemas.DAILY_SALES)
        self.products = self.table(schemas.PRODUCTS)
        self.features = self.table(schemas.FEATURES)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create a warehouse in the shared checkpoint folder, deleted when the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @property
    def layers(self) -> tuple[Table, ...]:
        """The five tables of a full build, in dependency order."""
        return self.raw, self.staging, self.daily_sales, self.products, self.features

    def table(self, spec: schemas.TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""
        return Table(self.spark, self.root, spec)

    def create(self) -> None:
        """Create any layer tables that do not exist yet."""
        for table in self.layers:
            table.create()

    def register_views(
        self, tables: Iterable[Table] | None = None, qualified: bool = False
    ) -> None:
        """Register the current version of ``tables`` (default: ``layers``) as Spark SQL views.

        Each table gets a temporary view such as ``dim_product``. With ``qualified``, it also gets
        a view such as ``marts.dim_product``, which persists as long as the session's catalog does.
        """
        for table in self.layers if tables is None else tables:
            layer, name = table.name.split(".")
            table.read().createOrReplaceTempView(name)
            if qualified:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {table.name} AS {table.as_sql()}"
                )

    def catalog(self) -> DataFrame:
        """Return the definition, row count and null count of each column in the layer tables."""
        return reduce(DataFrame.unionByName, map(_describe_columns, self.layers))

    def new_model_folder(self, model_name: str) -> str:
        """Return a unique output path for a training run. Paths sort chronologically."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        return f"{self.root}/models/{model_name}/{run_id}"

    def latest_model_folder(self, model_name: str) -> str:
        """Return the fixed path to the output of the latest successful training run."""
        return f"{self.root}/models/{model_name}/latest"


def _describe_columns(table: Table) -> DataFrame:
    column_structs = ", ".join(f"""struct(
            '{table.name}' AS table_name,
            {position} AS position,
            '{field.name}' AS column_name,
            '{field.dataType.simpleString()}' AS data_type,
            {not field.nullable} AS is_required,
            {field.name in table.spec.key} AS is_key,
            count(*) AS row_count,
            count(*) - count({field.name}) AS null_count
        )""" for position, field in enumerate(table.spec.fields, start=1))
    return (
        table.read()
        .selectExpr(f"array({column_structs}) AS columns")
        .selectExpr("inline(columns)")
    )
