"""Cast decoded text rows to typed columns and determine each source file's load status."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import PARSERS, nullify_missing_markers
from shelfcast.schemas import BUSINESS_COLUMNS, PROVENANCE_COLUMNS

LOADED = "loaded"
REFUSED = "refused"
UNSUPPORTED = "unsupported"


def is_bad_value(column: str) -> Column:
    """Return whether a value is present but cannot be parsed as its column's type."""
    text = nullify_missing_markers(column)
    return text.isNotNull() & PARSERS[column](text).isNull()


def has_invalid_value() -> Column:
    """Return whether any value in a text row fails to parse."""
    return reduce(operator.or_, map(is_bad_value, PARSERS))


def cast_business_columns(text_rows: DataFrame) -> DataFrame:
    """Cast the business columns and add ``bad_value``: the row's first parse error, or null.

    Missing-value markers become null in every business column. Other text is left unchanged.
    """
    cleaned = text_rows.withColumns(
        {name: nullify_missing_markers(name) for name in BUSINESS_COLUMNS}
    )
    parsed = cleaned.withColumns(
        {f"_{name}": parse(F.col(name)) for name, parse in PARSERS.items()}
    )
    parse_errors = (
        F.when(
            F.expr(f"{name} IS NOT NULL AND _{name} IS NULL"),
            F.format_string(f"bad value in {name}: '%s'", name),
        )
        for name in PARSERS
    )
    exprs = (
        f"_{name} AS {name}" if name in PARSERS else f"`{name}`"
        for name in cleaned.columns
    )
    return parsed.withColumn("bad_value", F.coalesce(*parse_errors)).selectExpr(
        *exprs, "bad_value"
    )


def summarize_file_status(
    typed_rows: DataFrame, file_column: str, error: Column
) -> DataFrame:
    """Return each file's ``status``, ``sheets_loaded``, ``rows_loaded`` and rejection ``reason``.

    A file is rejected if any of its rows has a non-null ``error``. Rows without a sheet are not
    counted as records and only contribute their error.
    """
    per_sheet = typed_rows.groupBy(
        file_column, "source_sheet", error.alias("problem")
    ).agg(F.count("source_sheet").alias("records"))
    return (
        per_sheet.groupBy(file_column)
        .agg(
            F.min("problem").alias("reason"),
            F.count("source_sheet").alias("sheets"),
            F.sum("records").alias("records"),
        )
        .selectExpr(
            file_column,
            f"if(reason IS NULL, '{LOADED}', '{REFUSED}') AS status",
            "if(reason IS NULL, cast(sheets AS int), 0) AS sheets_loaded",
            "if(reason IS NULL, records, 0) AS rows_loaded",
            "reason",
        )
    )


def find_invalid_values(text_rows: DataFrame) -> DataFrame:
    """Return one row per invalid value, with its source ``row_id`` and provenance columns."""
    invalid_cells = (
        F.when(
            is_bad_value(name),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_text")),
        )
        for name in PARSERS
    )
    return text_rows.select(
        "row_id",
        *PROVENANCE_COLUMNS,
        F.inline(F.array_compact(F.array(*invalid_cells))),
    )
