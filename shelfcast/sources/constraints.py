"""Not-null, range and unique key constraints, which Parquet does not enforce natively."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.errors import ConstraintError, Violation
from shelfcast.schemas import NULL_MONTH_PARTITION, STORED_DAY, STORED_MONTH, TableSpec
from shelfcast.session import bounded_tasks


def write_validated(df: DataFrame, spec: TableSpec, path: str) -> int:
    """Cast ``df`` to the table schema, write it to the new folder ``path`` and return the row count.

    Nulls and out-of-range values are counted during the write, so the input is computed only once.
    If enabled, the uniqueness check runs afterwards and reads back only the key columns.

    Raises:
        ConstraintError: listing every violated constraint. The output must not be published.
    """
    input_columns = set(df.columns)
    missing_fields = [
        field for field in spec.working_fields if field.name not in input_columns
    ]
    if missing_fields:
        df = df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )

    conditions = _build_violation_conditions(df, spec)
    count_exprs = ", ".join(
        f"count_if({condition})" for condition in conditions.values()
    )
    observation = Observation()
    observed_df = df.observe(
        observation, F.expr("count(*) AS rows"), F.expr(f"array({count_exprs}) AS bad")
    )
    casts = [
        f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in spec.schema
    ]
    with bounded_tasks(df.sparkSession):
        _write(observed_df.selectExpr(*casts), spec, path)

    metrics = observation.get
    checks = [
        Violation(*rule, count) for rule, count in zip(conditions, metrics["bad"])
    ]
    if spec.check_key:
        written_df = df.sparkSession.read.schema(spec.schema).parquet(path)
        checks.append(
            Violation(
                ", ".join(spec.key), "unique", _count_duplicate_keys(written_df, spec)
            )
        )
    failed_checks = [check for check in checks if check.violations]
    if failed_checks:
        raise ConstraintError(spec.name, failed_checks)
    return metrics["rows"]


def _write(df: DataFrame, spec: TableSpec, path: str) -> None:
    if not spec.dated_by:
        df.write.parquet(path)
        return
    month = F.trunc(STORED_DAY, "month")
    # A date yields the same partition path as its string form and avoids per-row formatting.
    if spec.schema[spec.dated_by].nullable:
        month = F.coalesce(month.cast("string"), F.lit(NULL_MONTH_PARTITION))
    sorted_df = df.withColumn(STORED_MONTH, month).sortWithinPartitions(
        STORED_MONTH, STORED_DAY
    )
    sorted_df.write.partitionBy(STORED_MONTH).parquet(path)


def _build_violation_conditions(
    df: DataFrame, spec: TableSpec
) -> dict[tuple[str, str], str]:
    """Map each (column, rule) pair to a SQL predicate that matches violating rows."""
    input_types = dict(df.dtypes)
    conditions = {}
    for field in spec.schema:
        name = field.name
        target_type = field.dataType.simpleString()
        if not field.nullable:
            conditions[name, "not_null"] = f"{name} IS NULL"
        if input_types.get(name) != target_type:
            cast_failed = f"try_cast({name} AS {target_type}) IS NULL"
            conditions[name, "range"] = f"{name} IS NOT NULL AND {cast_failed}"
    return conditions


def _count_duplicate_keys(df: DataFrame, spec: TableSpec) -> int:
    keys_df = df.select(*spec.key).dropna()
    return keys_df.agg(F.count("*") - F.count_distinct(*spec.key)).first()[0]
