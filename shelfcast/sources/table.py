"""A versioned Parquet table with atomic commits.

Spark's ``overwrite`` deletes the old files before the new ones exist, and a job that fails during
an ``append`` can leave partial output behind. Here every write goes to its own folder, and a small
numbered manifest then lists the folders that make up the table. Readers use the latest manifest,
so they never see a failed or in-progress write. Files are never deleted.

    <layer>/<table>/data/<id>/[stored_month=<first day>/]part-*.parquet
    <layer>/<table>/versions/<number>.json

Concurrent writers are not supported.
"""

import dataclasses
import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.errors import ConcurrentWriteError
from shelfcast.functions.bloom import (
    build_bloom_filter,
    fingerprint,
    split_by_bloom_filter,
)
from shelfcast.functions.calendar import day_of, month_of
from shelfcast.schemas import NULL_MONTH_PARTITION, STORED_DAY, STORED_MONTH, TableSpec
from shelfcast.session import create_small_df
from shelfcast.sources.constraints import write_validated
from shelfcast.sources.filesystem import Location

# Upsert folders are merged once a read would have to combine more than this many.
MAX_UPSERT_FOLDERS = 16

# Sparse dates are read as a few date ranges. A short gap costs more to skip than to read.
_MAX_DATE_RANGES = 32
_SHORT_GAP = timedelta(days=7)

Progress = Mapping[str, int]
# The first day of each month; None selects the rows with a null date.
Months = Collection[date | None]


class PendingWrite(NamedTuple):
    """Rows that have been written and validated but not yet committed."""

    folders: list[str]
    row_count: int


@dataclasses.dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 means that the table does not exist.

    Attributes:
        folders: base data folders, in append order.
        upserts: folders of rows that replace earlier rows with the same key, oldest first.
        progress: the last processed offset of each input. It is committed atomically with the
            rows, so a restarted job can resume without losing or duplicating any.
        column_notes: documentation exposed to readers as column metadata.
        compacted: whether this version only rewrites the previous version's rows to new folders.
    """

    number: int = 0
    folders: list[str] = dataclasses.field(default_factory=list)
    upserts: list[str] = dataclasses.field(default_factory=list)
    progress: dict[str, int] = dataclasses.field(default_factory=dict)
    column_notes: dict[str, dict[str, str]] = dataclasses.field(default_factory=dict)
    compacted: bool = False


class Table:
    """The table defined by ``spec``, stored under the warehouse folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.name = spec.name
        self.path = f"{root}/{spec.name.replace('.', '/')}"

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        return Version(**json.loads(self._version_file(number).read_text()))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version_file(1).exists()

    def read(
        self, version: Version | None = None, *, working_columns: bool = False
    ) -> DataFrame:
        """Read a version, defaulting to the latest. A missing table reads as empty."""
        version = version or self.version()
        df = self._scan(version.folders)
        if version.upserts:
            key = list(self.spec.key)
            upserts_df = self._scan(version.upserts)
            candidates_df, unmatched_df = split_by_bloom_filter(
                df, key, build_bloom_filter(upserts_df.select(fingerprint(key)))
            )
            unchanged_df = unmatched_df.unionByName(
                candidates_df.join(upserts_df, key, "left_anti")
            )
            df = unchanged_df.unionByName(self._newest(version.upserts))
        for column, metadata in version.column_notes.items():
            df = df.withMetadata(column, metadata)
        return df.selectExpr(
            *(self.spec.schema.names if working_columns else self.spec.columns)
        )

    def read_around(
        self, days: Collection[date], version: Version | None = None
    ) -> DataFrame:
        """Read all rows for ``days``, possibly with some days in between. Requires ``dated_by``.

        Only the matching month partitions are scanned, and predicate pushdown skips the longer
        gaps within them. External files have no stored day column and are read in full.
        """
        version = _prune_partitions(
            version or self.version(), {day.replace(day=1) for day in days}
        )
        range_predicates = (
            f"{STORED_DAY} >= DATE '{start}' AND {STORED_DAY} <= DATE '{end}'"
            for start, end in _date_ranges(days)
        )
        return (
            self.read(version, working_columns=True)
            .filter(" OR ".join([f"{STORED_DAY} IS NULL", *range_predicates]))
            .selectExpr(*self.spec.columns)
        )

    def read_months(
        self, months: Months, *, working_columns: bool = False
    ) -> DataFrame:
        """Read exactly the rows in ``months``. Requires ``dated_by``."""
        df = self.read(
            _prune_partitions(self.version(), months), working_columns=working_columns
        )
        return df.filter(self._is_in(months))

    def as_sql(self) -> str:
        """Return SQL that selects the current rows from the data files, for a catalog view."""
        version = self.version()
        columns = ", ".join(self.spec.columns)
        sequenced_folders = [
            *((0, folder) for folder in version.folders),
            *enumerate(version.upserts, 1),
        ]
        if not sequenced_folders:
            null_columns = (
                f"NULL::{f.dataType.simpleString()} AS {f.name}"
                for f in self.spec.fields
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        query = " UNION ALL ".join(
            f"SELECT {columns}, {sequence} AS _turn FROM parquet.`{self._resolve(folder)}`"
            for sequence, folder in sequenced_folders
        )
        if version.upserts:
            max_sequence = f"max(_turn) OVER (PARTITION BY {', '.join(self.spec.key)})"
            query = f"SELECT * FROM (SELECT *, {max_sequence} AS _last FROM ({query})) WHERE _turn = _last"
        return f"SELECT {columns} FROM ({query})"

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        version = self.version()
        return not (version.folders or version.upserts) or self.read(version).isEmpty()

    def appended_between(
        self, from_version: Version, to_version: Version
    ) -> DataFrame | None:
        """Read the rows appended between two versions; None if ``split_since`` returns None."""
        parts = self.split_since(from_version, to_version)
        return None if parts is None else self.read(parts[1])

    def split_since(
        self, from_version: Version, to_version: Version
    ) -> tuple[Version, Version] | None:
        """Split ``to_version`` into the rows already in ``from_version`` and those appended since.

        Return None after a non-append change, or if compaction merged appended rows with others.
        """
        history = [
            from_version,
            *map(self.version, range(from_version.number + 1, to_version.number + 1)),
        ]
        appended = []
        for before, after in pairwise(history):
            prefix_length = len(before.folders)
            if after.compacted:
                continue
            if (
                after.folders[:prefix_length] != before.folders
                or after.upserts != before.upserts
            ):
                return None
            appended += after.folders[prefix_length:]
        if not set(appended) <= set(to_version.folders):
            return None
        existing = [folder for folder in to_version.folders if folder not in appended]
        return dataclasses.replace(to_version, folders=existing), Version(
            folders=appended
        )

    def stored_fields(self) -> list[StructField]:
        """Return the non-hidden fields of the stored schema; empty if the table is missing."""
        version = self.version()
        folders = [*version.folders, *version.upserts]
        if not folders:
            return list(self.spec.fields) if version.number else []
        hidden_columns = {field.name for field in self.spec.hidden_fields}
        stored_schema: StructType = self.spark.read.parquet(
            self._resolve(folders[-1])
        ).schema
        return [field for field in stored_schema if field.name not in hidden_columns]

    def unused_folders(self) -> list[str]:
        """List data folders of failed writes and older versions, for a retention job to delete."""
        version = self.version()
        used = {*version.folders, *version.upserts}
        unused = []
        for write_id in Location(self.spark, f"{self.path}/data").children():
            folders = [write_id] if write_id in used else self._folders_of(write_id)
            unused += (
                [f for f in folders if f not in used]
                if used & set(folders)
                else [write_id]
            )
        return list(map(self._resolve, unused))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Version())

    def adopt(self, path: str) -> None:
        """Append external Parquet files with this schema in place, without validating them."""
        current = self.version()
        self._publish(
            current, folders=[*current.folders, Location(self.spark, path).qualified]
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by month, splitting skewed months, if the table is partitioned.

        Useful when rows are not ordered by time, as every task would otherwise write a file per
        month.
        """
        if not self.spec.dated_by:
            return rows
        with_month_df = rows.withColumn(STORED_MONTH, month_of(self.spec.dated_by))
        return with_month_df.hint("rebalance", STORED_MONTH)

    def draft(self, rows: DataFrame) -> PendingWrite:
        """Write ``rows``, enforcing the table's constraints, without committing them."""
        if self.spec.dated_by:
            rows = rows.withColumn(STORED_DAY, day_of(self.spec.dated_by))
        write_id = uuid.uuid4().hex
        row_count = write_validated(rows, self.spec, self._resolve(write_id))
        return PendingWrite(self._folders_of(write_id), row_count)

    def replace(
        self, rows: DataFrame | PendingWrite, progress: Progress | None = None
    ) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        current = self.version()
        pending = rows if isinstance(rows, PendingWrite) else self.draft(rows)
        self._publish(
            current, folders=pending.folders, upserts=[], progress=dict(progress or {})
        )
        return pending.row_count

    def replace_months(
        self, months: Months, rows: DataFrame, progress: Progress | None = None
    ) -> None:
        """Overwrite the partitions for ``months`` with ``rows``, without rewriting the others."""
        current = self.version()
        affected_folders = _prune_partitions(current, months).folders
        external = Version(
            folders=[
                folder
                for folder in affected_folders
                if _get_partition_month(folder) is None
            ]
        )
        retained_df = self.read(external, working_columns=True).filter(
            ~self._is_in(months)
        )
        pending = self.draft(rows.unionByName(retained_df, allowMissingColumns=True))
        folders = [
            *(folder for folder in current.folders if folder not in affected_folders),
            *pending.folders,
        ]
        self._publish(
            current, folders=folders, progress={**current.progress, **(progress or {})}
        )

    def append(
        self, rows: DataFrame | PendingWrite, progress: Progress | None = None
    ) -> int:
        """Append ``rows`` without rewriting existing data and return the number of rows written."""
        current = self.version()
        pending = rows if isinstance(rows, PendingWrite) else self.draft(rows)
        folders = (
            current.folders + pending.folders if pending.row_count else current.folders
        )
        self._publish(
            current, folders=folders, progress={**current.progress, **(progress or {})}
        )
        return pending.row_count

    def upsert(self, rows: DataFrame, progress: Progress | None = None) -> int:
        """Upsert ``rows``, which must be unique by key, and return the number of rows written.

        Only these rows are written, regardless of table size. They are merged on read until
        ``compact`` or ``replace`` rewrites the table.
        """
        if not self.spec.key:
            raise ValueError(f"{self.name} has no key to upsert on")
        current = self.version()
        pending = self.draft(rows)
        upserts = (
            current.upserts + pending.folders if pending.row_count else current.upserts
        )
        if len(upserts) > MAX_UPSERT_FOLDERS:
            upserts = self.draft(self._newest(upserts)).folders
        self._publish(
            current, upserts=upserts, progress={**current.progress, **(progress or {})}
        )
        return pending.row_count

    def compact(self) -> None:
        """Compact upserts and appends so that a read is a plain scan of one folder per month.

        If there are no upserts, months with a single folder are not rewritten. External files are
        copied into the table only when there are upserts to merge.
        """
        current = self.version()
        managed_folders = [folder for folder in current.folders if ":" not in folder]
        folders_per_month = Counter(map(_get_partition_month, managed_folders))
        to_rewrite = (
            current.folders
            if current.upserts
            else [
                f
                for f in managed_folders
                if folders_per_month[_get_partition_month(f)] > 1
            ]
        )
        if to_rewrite or current.upserts:
            df = self.read(
                dataclasses.replace(current, folders=to_rewrite), working_columns=True
            )
            folders = [folder for folder in current.folders if folder not in to_rewrite]
            folders += self.draft(self.gathered(df)).folders
            self._publish(current, compacted=True, folders=folders, upserts=[])

    def annotate(self, column_notes: Mapping[str, dict[str, str]]) -> None:
        """Set column documentation in a metadata-only commit. It persists across rebuilds."""
        self._publish(self.version(), column_notes=dict(column_notes))

    def _publish(self, base: Version, compacted: bool = False, **changes) -> None:
        version = dataclasses.replace(
            base, number=base.number + 1, compacted=compacted, **changes
        )
        try:
            self._version_file(version.number).create_text(
                json.dumps(dataclasses.asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.name} changed while it was written"
            ) from error

    def _latest_number(self) -> int:
        """Find the latest version. Numbers are consecutive; exponential search avoids a listing."""
        latest, step = 0, 1
        while step:
            if self._version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{number:010d}.json")

    def _resolve(self, folder: str) -> str:
        """Return the absolute path of a data folder.

        Managed folders are recorded as relative paths so that the warehouse can be moved. External
        folders are recorded as fully qualified paths.
        """
        return folder if ":" in folder else f"{self.path}/data/{folder}"

    def _folders_of(self, write_id: str) -> list[str]:
        """List a write's month partition folders, or its root folder if it is unpartitioned."""
        if not self.spec.dated_by:
            return [write_id]
        names = Location(self.spark, self._resolve(write_id)).children()
        return [f"{write_id}/{name}" for name in names if name.startswith(STORED_MONTH)]

    def _is_in(self, months: Months) -> Column:
        month = F.coalesce(
            month_of(self.spec.dated_by).cast("string"), F.lit(NULL_MONTH_PARTITION)
        )
        return month.isin(_month_partition_values(months))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self.spec.schema.simpleString())
        return self.spark.read.schema(self.spec.schema).parquet(
            *map(self._resolve, folders)
        )

    def _newest(self, upserts: Sequence[str]) -> DataFrame:
        """Return the latest upserted row for each key."""
        if len(upserts) == 1:
            return self._scan(upserts)
        upsert_dfs = (
            self._scan([f]).withColumn("_turn", F.lit(i)) for i, f in enumerate(upserts)
        )
        latest_first = Window.partitionBy(*self.spec.key).orderBy(F.desc("_turn"))
        return (
            reduce(DataFrame.unionByName, upsert_dfs)
            .withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_turn", "_age")
        )


def _get_partition_month(folder: str) -> str | None:
    """Return a folder's month partition value, or None if it is unpartitioned or external."""
    return None if ":" in folder else folder.partition(f"/{STORED_MONTH}=")[2] or None


def _month_partition_values(months: Months) -> set[str]:
    return {month.isoformat() if month else NULL_MONTH_PARTITION for month in months}


def _prune_partitions(version: Version, months: Months) -> Version:
    """Return ``version`` with only the folders that may contain rows for ``months``."""
    partition_values = {None, *_month_partition_values(months)}
    folders = [
        folder
        for folder in version.folders
        if _get_partition_month(folder) in partition_values
    ]
    return dataclasses.replace(version, folders=folders)


def _date_ranges(days: Collection[date]) -> Iterable[tuple[date, date]]:
    """Return inclusive date ranges that cover ``days`` and skip the widest gaps between them."""
    sorted_days = sorted(days)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_days)
        if after - before > _SHORT_GAP
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    )
    start_dates = [*sorted_days[:1], *(after for _, after in widest_gaps)]
    end_dates = [*(before for before, _ in widest_gaps), *sorted_days[-1:]]
    return zip(start_dates, end_dates, strict=True)
