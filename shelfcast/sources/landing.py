"""Read a landing folder of CSV and XLSX files into string columns.

Tasks only parse bytes into fields and map them to columns by header. Casting, validation and each
file's load status are handled by Spark in ``operators.loading``.
"""

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.parsing import normalize_timestamp_text
from shelfcast.schemas import BUSINESS_COLUMNS
from shelfcast.session import shuffle_partitions
from shelfcast.sources.csv_files import (
    parse_columns,
    read_header,
    split_at_record_boundaries,
)
from shelfcast.sources.task_files import open_file
from shelfcast.sources.workbooks import CORRUPT_WORKBOOK_ERRORS, Workbook

# Maps point-of-sale export headers to business column names.
SOURCE_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

CSV_SHEET = "csv"

_PROVENANCE_FIELDS = {
    "path": pa.string(),
    "delivery_id": pa.int64(),
    "source_file": pa.string(),
}
_RECORD_SCHEMA = pa.schema(
    _PROVENANCE_FIELDS
    | dict.fromkeys(("fault", "source_sheet", *BUSINESS_COLUMNS), pa.string())
)
_ROWS_PER_BATCH = 10_000

# One byte of a compressed workbook costs about as much to parse as this many bytes of CSV.
_WORKBOOK_EXPANSION_FACTOR = 16
# Every split reads the workbook's shared string table, so capping splits keeps the work linear.
_MAX_WORKBOOK_SPLITS = 8

Sheets = Iterator[tuple[str, Sequence[pa.Array]]]


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading delivered files.

    Attributes:
        suffixes: the file extensions to load; only ``.csv`` and ``.xlsx`` are supported.
        headers: a mapping from source header names to business column names.
        time_formats: Spark datetime patterns, such as ``M/d/yyyy H:mm``, accepted for invoice
            timestamps in addition to ``yyyy-MM-dd HH:mm:ss``. The first match is used.
        piece_bytes: the target split size. Larger CSV files are read in parallel splits of about
            this size; workbooks use a limited number of splits.
        deliveries: the ``delivery_id`` and ``file_name`` of files written by ``land_deliveries``.
    """

    suffixes: tuple[str, ...] = (".csv", ".xlsx")
    headers: Mapping[str, str] = field(default_factory=SOURCE_HEADERS.copy)
    time_formats: tuple[str, ...] = ()
    piece_bytes: int = 16 << 20
    deliveries: DataFrame | None = None

    def __post_init__(self) -> None:
        if not self.suffixes or not set(self.suffixes) <= {".csv", ".xlsx"}:
            raise ValueError(
                f"only .csv and .xlsx files can be read, not {self.suffixes}"
            )


def has_suffix(*suffixes: str) -> Column:
    """Check whether a file's ``path`` ends in one of ``suffixes``, ignoring the path's case."""
    return F.regexp_extract(F.lower("path"), r"\.[^./]*\z", 0).isin(*suffixes)


def decode_files(files: DataFrame, options: ReadOptions) -> DataFrame:
    """Decode supported ``files``, given ``path``, ``length`` and ``with_file_provenance`` columns.

    Returns one row per record: ``path``, ``delivery_id``, the provenance columns, and the business
    columns as strings. Each file split also emits a trailer row with a null sheet, whose ``fault``
    holds the read error, or null if the split was read successfully.
    """
    headers = dict(options.headers)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for piece in (piece for batch in batches for piece in batch.to_pylist()):
            for decoded_batch in _decode_split(piece, headers):
                buffer.append(decoded_batch)
                row_count += len(decoded_batch)
                if row_count >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    readable_df = files.where(has_suffix(*options.suffixes) & (F.col("length") > 0))
    return (
        _plan_file_splits(readable_df, options.piece_bytes)
        .withColumnRenamed("file_name", "source_file")
        .repartition(shuffle_partitions(files.sparkSession))
        .mapInArrow(decode, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn(
            "invoice_date",
            normalize_timestamp_text("invoice_date", options.time_formats),
        )
    )


def _plan_file_splits(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Return one row per file split, with its ``start`` and ``end`` byte offsets."""
    length = F.col("length")
    is_csv = has_suffix(".csv")
    min_split_bytes = F.lit(piece_bytes // _WORKBOOK_EXPANSION_FACTOR)
    workbook_split_bytes = F.greatest(
        min_split_bytes, F.ceil(length / _MAX_WORKBOOK_SPLITS)
    )
    step = F.when(is_csv, length).otherwise(workbook_split_bytes)
    is_large_csv = is_csv & (length > piece_bytes)
    splits_df = (
        files.where(~is_large_csv)
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, step)))
        .withColumn("end", F.least(F.col("start") + step, length))
    )
    large_csv_df = files.where(is_large_csv)
    if large_csv_df.isEmpty():
        return splits_df
    return splits_df.unionByName(
        large_csv_df.join(
            split_at_record_boundaries(large_csv_df, piece_bytes), ["path", "length"]
        )
    )


def _decode_split(
    piece: Mapping, headers: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Decode a split. File errors go in the trailer row; storage errors fail the task for retry."""

    def build_batch(
        sheet: str | None, values: Sequence[pa.Array], fault: str | None = None
    ):
        metadata = (*(piece[name] for name in _PROVENANCE_FIELDS), fault, sheet)
        scalars = map(pa.scalar, metadata, _RECORD_SCHEMA.types)
        columns = [*(pa.repeat(scalar, len(values[0])) for scalar in scalars), *values]
        return pa.record_batch(columns, schema=_RECORD_SCHEMA)

    fault, read_split = None, (
        _read_csv_split
        if piece["path"].lower().endswith(".csv")
        else _read_workbook_split
    )
    try:
        for sheet, values in read_split(piece, headers):
            yield build_batch(sheet, values)
    except UnicodeDecodeError:
        fault = "the text is not valid UTF-8"
    except ValueError as error:
        fault = str(error)
    except (FileNotFoundError, PermissionError) as error:
        fault = f"the file cannot be opened: {error}"
    yield build_batch(None, [pa.nulls(1, pa.string())] * len(BUSINESS_COLUMNS), fault)


def _read_csv_split(piece: Mapping, headers: Mapping[str, str]) -> Sheets:
    with open_file(piece["path"]) as stream:
        names = read_header(stream)
        start = stream.seek(max(piece["start"], stream.tell()))
        records = stream.read(max(piece["end"] - start, 0))
    # Header mapping is all-or-nothing for a CSV file; the invoice column determines if it applies.
    if any(headers.get(name) == "invoice" for name in names):
        names = [headers.get(name, name) for name in names]
    yield CSV_SHEET, parse_columns(
        records, len(names), _find_column_positions(enumerate(names))
    )


def _read_workbook_split(piece: Mapping, headers: Mapping[str, str]) -> Sheets:
    # Read the file into memory first so storage errors are not mistaken for a corrupt workbook.
    with open_file(piece["path"]) as stream:
        content = io.BytesIO(stream.read())
    split_fractions = piece["start"] / piece["length"], piece["end"] / piece["length"]
    try:
        for sheet, rows in Workbook(content).sheets(*split_fractions):
            names = {
                column: headers.get(name, name)
                for column, name in next(rows, {}).items()
            }
            while batch := list(islice(rows, _ROWS_PER_BATCH)):
                columns = (
                    [cells.get(position) for cells in batch]
                    for position in _find_column_positions(names.items())
                )
                yield sheet, [pa.array(column, pa.string()) for column in columns]
    except CORRUPT_WORKBOOK_ERRORS as error:
        raise ValueError(f"the workbook is unreadable: {error}") from error


def _find_column_positions(header: Iterable[tuple[int, str]]) -> Sequence[int]:
    """Return each business column's position, using the first occurrence of a duplicate name."""
    positions = {name: position for position, name in reversed(list(header))}
    missing = [name for name in BUSINESS_COLUMNS if name not in positions]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return [positions[name] for name in BUSINESS_COLUMNS]
