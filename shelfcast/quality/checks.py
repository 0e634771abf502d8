"""Data quality check types, and a runner that evaluates them in as few scans as possible.

A check only declares what to count. ``run_checks`` combines the counts of all checks on a table
into one aggregation, so additional checks need no extra scans. Checks only report results: they
never remove rows, and a failed check does not stop the others.
"""

import string
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """Base class for checks. Messages may use the ``{rows}`` and ``{violations}`` placeholders.

    Subclasses are defined in Spark SQL: ``tallies`` returns the required aggregate expressions,
    and ``violations`` and ``failure_message`` receive the names of the aggregated columns.
    """

    name: str
    _: KW_ONLY
    on_pass: str = "ok"
    on_fail: str = "{violations} violations"

    @property
    def key(self) -> tuple[str, ...]:
        """The grouping columns for the partial aggregates, which are then summed."""
        return ()

    def tallies(self) -> list[str]:
        """Return SQL aggregate expressions that can be summed across groups."""
        return []

    def violations(self, total_columns: Sequence[str]) -> str:
        """Return a SQL expression for the violation count."""
        return " + ".join(total_columns)

    def failure_message(self, total_columns: Sequence[str]) -> str:
        """Return a SQL expression for the failure message."""
        return _build_message_sql(self.on_fail, self.violations(total_columns))


@dataclass(frozen=True)
class NotEmpty(Check):
    """Check that the table has at least one row."""

    def violations(self, total_columns: Sequence[str]) -> str:
        return "if(row_count = 0, 1, 0)"


@dataclass(frozen=True)
class NoNulls(Check):
    """Check that ``columns`` contain no nulls. Each null value is one violation."""

    columns: tuple[str, ...]

    def tallies(self) -> list[str]:
        return [f"count_if(`{column}` IS NULL)" for column in self.columns]

    def failure_message(self, total_columns: Sequence[str]) -> str:
        parts = (
            f"if({total} > 0, concat({_quote(column)}, ': ', string({total}), ' NULLs'), NULL)"
            for column, total in zip(self.columns, total_columns, strict=True)
        )
        return f"concat_ws('; ', {', '.join(parts)})"


@dataclass(frozen=True)
class NoRowsWhere(Check):
    """Check that no row matches the SQL ``condition``. Rows where it evaluates to null pass."""

    condition: str

    def tallies(self) -> list[str]:
        return [f"count_if({self.condition})"]


@dataclass(frozen=True)
class Unique(Check):
    """Check uniqueness on ``columns``, treating nulls as equal. Each extra row is one violation."""

    columns: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(self.columns)

    def tallies(self) -> list[str]:
        return ["count(*) - 1"]


@dataclass(frozen=True)
class PrimaryKey(Unique):
    """Like ``Unique``, but every row with a null in the key is a violation as well."""

    def tallies(self) -> list[str]:
        key_not_null = " AND ".join(
            f"`{column}` IS NOT NULL" for column in self.columns
        )
        return [f"count(*) - if({key_not_null}, 1, 0)"]


@dataclass(frozen=True)
class NoDuplicateKeys(Unique):
    """Like ``Unique``, but each duplicate key is one violation regardless of its row count."""

    def tallies(self) -> list[str]:
        return ["if(count(*) > 1, 1, 0)"]


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run ``checks`` and return one row per check, or per check and ``by`` group.

    Columns: ``by``, ``check_no`` (1-based, in the order given), ``check_name``, ``row_count``,
    ``violations``, ``passed`` and ``message``. The table is scanned once per distinct uniqueness
    key; the checks without a key share the first of those scans.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    keys = list(dict.fromkeys(check.key for check in checks if check.key)) or [()]
    checks_by_key = {key: {} for key in keys}
    for check_no, check in enumerate(checks, start=1):
        checks_by_key[check.key or keys[0]][check_no] = check
    results = (
        _run_scan(df, scan_checks, by, key)
        for key, scan_checks in checks_by_key.items()
    )
    return reduce(DataFrame.unionByName, results)


def _run_scan(
    df: DataFrame, checks: dict[int, Check], by: Sequence[str], key: Sequence[str]
) -> DataFrame:
    aggregates, result_exprs = {"row_count": "count(*)"}, []
    for check_no, check in checks.items():
        check_aggregates = {
            f"_tally_{check_no}_{i}": sql for i, sql in enumerate(check.tallies())
        }
        aggregates |= check_aggregates
        result_exprs.append(_build_result_sql(check_no, check, list(check_aggregates)))
    if key:
        df = _aggregate(df, dict.fromkeys([*by, *key]), aggregates)
        aggregates = {name: f"coalesce(sum({name}), 0)" for name in aggregates}
    return _aggregate(df, by, aggregates).selectExpr(
        *by, f"inline(array({', '.join(result_exprs)}))"
    )


def _aggregate(
    df: DataFrame, by: Sequence[str], aggregates: dict[str, str]
) -> DataFrame:
    return df.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def _build_result_sql(check_no: int, check: Check, total_columns: Sequence[str]) -> str:
    violations = f"bigint({check.violations(total_columns)})"
    on_pass = _build_message_sql(check.on_pass, violations)
    on_fail = check.failure_message(total_columns)
    return f"""struct(
        {check_no} AS check_no,
        {_quote(check.name)} AS check_name,
        row_count,
        {violations} AS violations,
        {violations} = 0 AS passed,
        if({violations} = 0, {on_pass}, {on_fail}) AS message
    )"""


def _build_message_sql(template: str, violations: str) -> str:
    placeholders = {
        "rows": "string(row_count)",
        "violations": f"string({violations})",
        None: "''",
    }
    parts = (
        f"{_quote(text)}, {placeholders[field_name]}"
        for text, field_name, _, _ in string.Formatter().parse(template)
    )
    return f"concat({', '.join(parts)})"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
