"""The feature registry: manually maintained documentation, validated against the feature table.

Each entry is a row with ``entry_id``, ``revision`` and the documentation fields. The highest
revision is the current one.
"""

import json
import tomllib
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ShelfcastError
from shelfcast.schemas import (
    BIGINT,
    FEATURES,
    GRAIN,
    INT,
    TEXT,
    TableSpec,
    optional,
    required,
)
from shelfcast.session import create_small_df
from shelfcast.sources.filesystem import Location

REQUIRED_FIELDS = (
    "name",
    "description",
    "source_table",
    "grain",
    "transform",
    "leakage_risk",
)
FIELDS = (*REQUIRED_FIELDS, "downstream_use")
LEAKAGE_RISKS = ("none", "low", "medium", "high")

REGISTRY = TableSpec(
    "features.registry",
    (
        required("entry_id", BIGINT),
        required("revision", INT),
        *(optional(field, TEXT) for field in FIELDS),
    ),
)


def load_registry(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the ``features`` list of a TOML, JSON or YAML file as revision 1.

    Defaults to the registry bundled with the package. A path ending in ``.parquet`` is read as a
    table of entries, which may contain multiple revisions.
    """
    if path and path.endswith(".parquet"):
        return spark.read.schema(REGISTRY.schema).parquet(path)
    if path is None:
        document = tomllib.loads(
            resources.files(__package__).joinpath("registry.toml").read_text()
        )
    else:
        document = _parse(Location(spark, path).read_text(), path.lower())
    rows = (
        (
            entry_id,
            1,
            *(None if entry.get(name) is None else str(entry[name]) for name in FIELDS),
        )
        for entry_id, entry in enumerate(document["features"], start=1)
    )
    return create_small_df(spark, rows, REGISTRY.schema.simpleString())


def current_revision(entries: DataFrame) -> DataFrame:
    """Return the entries of the latest revision."""
    return entries.filter(
        F.col("revision") == entries.select(F.max("revision")).scalar()
    )


def validate_revisions(entries: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """Report entries with no matching table column, per revision. Unregistered columns pass."""
    is_missing = ~_name_is_in(table_columns)
    missing_entries = F.collect_list(F.when(is_missing, F.struct("entry_id", "name")))
    return entries.groupBy("revision").agg(
        F.count("*").alias("registry_features"),
        F.lit(len(table_columns)).alias("table_columns"),
        F.count_if(is_missing).alias("missing_count"),
        F.array_compact(F.sort_array(missing_entries)["name"]).alias("missing_names"),
        (F.count_if(is_missing) == 0).alias("passed"),
    )


def lint_entries(entries: DataFrame) -> DataFrame:
    """Return one row per missing field, duplicate name within a revision, or unknown risk level."""
    name_counts = entries.groupBy("revision", "name").agg(F.count("*").alias("uses"))
    rules = {
        **{("missing_field", field): f"{field} IS NULL" for field in REQUIRED_FIELDS},
        ("duplicate_name", "name"): "uses > 1",
        ("unknown_risk", "leakage_risk"): f"leakage_risk NOT IN {LEAKAGE_RISKS}",
    }
    findings = ", ".join(
        f"if({condition}, struct('{rule}' AS rule, '{field}' AS field_name), NULL)"
        for (rule, field), condition in rules.items()
    )
    return entries.join(name_counts, ["revision", "name"], "left").selectExpr(
        "entry_id", f"inline(array_compact(array({findings})))", "revision"
    )


def profile_entries(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Join each entry to its column statistics, computed in a single scan of ``features``."""
    measures = [name for name in FEATURES.columns if name not in GRAIN]
    stats_sql = ", ".join(f"""struct(
            '{name}' AS name,
            count({name}) AS value_count,
            count(*) - count({name}) AS null_count,
            double(min({name})) AS min_value,
            double(max({name})) AS max_value,
            avg(double({name})) AS mean_value,
            stddev_pop({name}) AS stddev_value
        )""" for name in measures)
    column_stats = features.selectExpr(f"array({stats_sql}) AS columns").select(
        F.inline("columns")
    )
    return entries.join(column_stats, "name", "left").select(
        "entry_id",
        "name",
        "description",
        "source_table",
        "leakage_risk",
        _name_is_in(measures).alias("is_feature"),
        *column_stats.columns[1:],
    )


def compare_risks(entries: DataFrame, leakage: DataFrame) -> DataFrame:
    """Compare the output of ``measure_feature_leakage`` with the risks declared in ``entries``.

    A feature ``is_understated`` if it uses future data but its declared risk is missing or
    ``none``. If several entries share a name, the one with the highest ``entry_id`` is used.
    """
    declared_risks = entries.groupBy(F.col("name").alias("feature")).agg(
        F.max_by("leakage_risk", "entry_id").alias("declared_risk")
    )
    return leakage.join(declared_risks, "feature", "left").withColumn(
        "is_understated",
        F.expr("changed_rows > 0 AND coalesce(declared_risk, 'none') = 'none'"),
    )


def _name_is_in(names: Sequence[str]) -> Column:
    return F.coalesce(F.col("name").isin(list(names)), F.lit(False))


def _parse(text: str, path: str) -> dict:
    if path.endswith(".toml"):
        return tomllib.loads(text)
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ShelfcastError("reading a YAML registry needs PyYAML") from error
    return yaml.safe_load(text)
