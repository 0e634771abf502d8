"""Change detection between two snapshots of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import TableSpec
from shelfcast.session import overridden
from shelfcast.sources.scratch import materialize_bounded

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"

_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def compare_states(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows of ``after`` with their ``action`` and ``changed_columns`` in schema order.

    Value comparisons are null-safe. Inserted rows have no changed columns.
    """
    value_columns = [name for name in spec.columns if name not in spec.key]
    diff_sql = ", ".join(
        f"if(_old IS NULL OR {name} <=> _old.{name}, NULL, '{name}')"
        for name in value_columns
    )
    action = (
        F.when(F.col("_old").isNull(), INSERTED)
        .when(F.col("_old").eqNullSafe(F.struct(*value_columns)), UNCHANGED)
        .otherwise(UPDATED)
    )
    old_values = before.select(*spec.key, F.struct(*value_columns).alias("_old"))
    return after.join(old_values, list(spec.key), "left").select(
        *spec.columns,
        action.alias("action"),
        F.expr(f"array_compact(array({diff_sql})) AS changed_columns"),
    )


def materialize_comparison(comparison: DataFrame) -> DataFrame:
    """Materialize a comparison of two snapshots co-partitioned by a subset of their key.

    This avoids another shuffle on the full key. Rows clustered by product also compress better
    than unordered rows.
    """
    with overridden(comparison.sparkSession, _CO_PARTITION_CONF):
        return materialize_bounded(comparison)


def classify_existing_keys(
    before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each key in ``before`` with its ``action`` and ``after`` values (null if deleted)."""
    values = F.struct(*(name for name in spec.columns if name not in spec.key))
    action = (
        F.when(F.col("_new").isNull(), DELETED)
        .when(F.col("_new").eqNullSafe(F.col("_old")), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        before.select(*spec.key, values.alias("_old"))
        .join(after.select(*spec.key, values.alias("_new")), list(spec.key), "left")
        .select(*spec.key, "_new.*", action.alias("action"))
    )
