"""Read exported input tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.warehouse import Warehouse

_TYPED_LINE_DDL = (
    "invoice string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(10,4)"
)

SCHEMAS = {
    "raw_invoice_lines": (
        f"{_TYPED_LINE_DDL}, customer_id string, country string, "
        "source_file string, source_sheet string, loaded_at timestamp_ntz"
    ),
    "landing_files": (
        "delivery_id bigint, file_name string, arrived_at timestamp_ntz, content binary"
    ),
    "source_rows": (
        "row_id bigint, source_file string, source_sheet string, invoice string, "
        "stock_code string, description string, quantity string, invoice_date string, "
        "price string, customer_id string, country string"
    ),
    "archive_staged_lines": (
        f"{_TYPED_LINE_DDL}, customer_id bigint, country string, "
        "is_return boolean, is_stock_item boolean"
    ),
    "archive_daily_sales": (
        "stock_code string, sale_date date, country string, total_quantity bigint, "
        "total_revenue decimal(18,2), transaction_count bigint, return_quantity bigint, "
        "return_revenue decimal(18,2), return_count bigint"
    ),
    "archive_products": (
        "stock_code string, description string, first_seen date, last_seen date, "
        "distinct_countries int"
    ),
    "registry_entries": (
        "entry_id bigint, revision int, name string, description string, source_table string, "
        "grain string, transform string, leakage_risk string, downstream_use string"
    ),
    "allowed_countries": "country string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's raw invoice lines."""
    return read_table(spark, data_dir, "raw_invoice_lines")


def create_dataset_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse whose raw table reads the dataset's invoice lines in place."""
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.adopt(table_path(data_dir, "raw_invoice_lines"))
    return warehouse
