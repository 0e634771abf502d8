"""Exceptions for expected job failures. Each leaves the published tables unchanged."""

from collections.abc import Sequence
from typing import NamedTuple


class ShelfcastError(RuntimeError):
    """Base class for expected failures, which the CLI maps to exit status 1."""


class EmptyInputError(ShelfcastError):
    """Raised when a stage's input has no rows."""


class TableNotEmptyError(ShelfcastError):
    """Raised when a safe-mode load targets a non-empty table."""


class LoadRejectedError(ShelfcastError):
    """Raised when an all-or-nothing load contains an invalid file or value."""


class ConcurrentWriteError(ShelfcastError):
    """Raised when another writer commits a version of the same table first."""


class NotConvergedError(ShelfcastError):
    """Raised when an iterative job reaches its iteration limit without converging."""


class Violation(NamedTuple):
    """Violation count for one rule on one column in a write."""

    column_name: str
    rule: str
    violations: int


class ConstraintError(ShelfcastError):
    """Raised when a write violates the table's not-null, range or key constraints."""

    def __init__(self, table_name: str, violations: Sequence[Violation]):
        self.table_name = table_name
        self.violations = list(violations)
        details = ", ".join(
            f"{rule} on {column} ({count})" for column, rule, count in violations
        )
        super().__init__(f"write to {table_name} refused: {details}")


class ContractViolationError(ShelfcastError):
    """Raised when a blocking data quality contract fails, so the next layer is not built."""

    def __init__(self, blocking_failures: Sequence[int], warnings: Sequence[int]):
        self.blocking_failures = list(blocking_failures)
        self.warnings = list(warnings)
        super().__init__(
            f"features not built: contracts {self.blocking_failures} failed"
        )
