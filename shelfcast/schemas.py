"""Schemas and keys of the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 4)
MONEY = DecimalType(12, 2)
UNIT_PRICE = DecimalType(12, 4)
MONEY_TOTAL = DecimalType(22, 2)

BUSINESS_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)
REQUIRED_COLUMNS = (
    "invoice",
    "stock_code",
    "quantity",
    "invoice_date",
    "price",
    "country",
)
PROVENANCE_COLUMNS = ("source_file", "source_sheet")

GRAIN = ("stock_code", "sale_date", "country")
SERIES_KEY = ("stock_code", "country")
LOAD_KEY = ("source_file", "loaded_at")

STORED_DAY = "stored_day"
STORED_MONTH = "stored_month"
NULL_MONTH_PARTITION = "none"


def required(name: str, data_type: DataType) -> StructField:
    """Return a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Return a nullable field."""
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning.

    Attributes:
        name: ``layer.table``.
        fields: the columns visible to readers.
        key: the columns that identify a row in an upsert.
        check_key: whether each write is checked for duplicate keys.
        working_fields: internal columns that let a row be updated without rescanning its
            history. They are returned to readers only on request.
        dated_by: the timestamp column used to partition by month. Its date is also stored and
            used to sort each file, because Spark supports Parquet predicate pushdown on dates
            but not on ``timestamp_ntz``.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...] = ()
    check_key: bool = False
    working_fields: tuple[StructField, ...] = ()
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """Names of the visible columns, in table order."""
        return [field.name for field in self.fields]

    @property
    def hidden_fields(self) -> list[StructField]:
        """Fields that are stored but hidden from readers by default."""
        return [
            *self.working_fields,
            *([optional(STORED_DAY, DATE)] if self.dated_by else []),
        ]

    @property
    def schema(self) -> StructType:
        """The full storage schema, including hidden fields."""
        return StructType([*self.fields, *self.hidden_fields])


RAW = TableSpec(
    "raw.online_retail",
    (
        optional("invoice", TEXT),
        optional("stock_code", TEXT),
        optional("description", TEXT),
        optional("quantity", INT),
        optional("invoice_date", TIMESTAMP),
        optional("price", PRICE),
        optional("customer_id", TEXT),
        optional("country", TEXT),
        required("source_file", TEXT),
        required("source_sheet", TEXT),
        required("loaded_at", TIMESTAMP),
    ),
    working_fields=(optional("delivery_id", BIGINT),),
    dated_by="invoice_date",
)

LOAD_LOG = TableSpec(
    "raw.load_log",
    (
        optional("path", TEXT),
        optional("delivery_id", BIGINT),
        required("file_name", TEXT),
        required("status", TEXT),
        required("sheets_loaded", INT),
        required("rows_loaded", BIGINT),
        optional("reason", TEXT),
        required("loaded_at", TIMESTAMP),
    ),
)

QUARANTINE = TableSpec(
    "raw.quarantine",
    (
        optional("row_id", BIGINT),
        required("source_file", TEXT),
        required("source_sheet", TEXT),
        *(optional(name, TEXT) for name in BUSINESS_COLUMNS),
        required("loaded_at", TIMESTAMP),
    ),
)

STAGING = TableSpec(
    "staging.stg_online_retail",
    (
        required("invoice", TEXT),
        required("stock_code", TEXT),
        optional("description", TEXT),
        required("quantity", INT),
        required("invoice_date", TIMESTAMP),
        required("price", PRICE),
        optional("customer_id", INT),
        required("country", TEXT),
        required("is_return", BOOLEAN),
        required("is_stock_item", BOOLEAN),
        required("staged_at", TIMESTAMP),
    ),
    dated_by="invoice_date",
)

DAILY_SALES = TableSpec(
    "marts.fct_daily_product_sales",
    (
        required("stock_code", TEXT),
        required("sale_date", DATE),
        required("country", TEXT),
        required("total_quantity", INT),
        required("total_revenue", MONEY),
        required("transaction_count", INT),
        required("return_quantity", INT),
        required("return_revenue", MONEY),
        required("return_count", INT),
    ),
    key=GRAIN,
)

PRODUCTS = TableSpec(
    "marts.dim_product",
    (
        required("stock_code", TEXT),
        optional("description", TEXT),
        required("first_seen", DATE),
        required("last_seen", DATE),
        required("distinct_countries", INT),
    ),
    key=("stock_code",),
    check_key=True,
    working_fields=(
        optional("described_at", TIMESTAMP),
        optional("countries", ArrayType(TEXT)),
    ),
)

FEATURES = TableSpec(
    "features.product_daily_features",
    (
        required("stock_code", TEXT),
        required("sale_date", DATE),
        required("country", TEXT),
        required("total_quantity", INT),
        required("total_revenue", MONEY),
        required("return_quantity", INT),
        required("transaction_count", INT),
        optional("avg_unit_price", UNIT_PRICE),
        optional("rolling_7d_quantity", MONEY),
        optional("rolling_7d_revenue", MONEY),
        required("days_since_first_seen", INT),
        required("distinct_countries", INT),
    ),
    key=GRAIN,
)
