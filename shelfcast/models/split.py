"""Split feature rows into training and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import EmptyInputError
from shelfcast.schemas import GRAIN

TRAIN, TEST = "train", "test"
TIME_BASED, RANDOM = "time-based", "random"
TRAIN_SHARE = Fraction(4, 5)
SEED = 42

_BITS_PER_PASS = 12
_MAX_SORTED_ROWS = 4096


@dataclass(frozen=True)
class Split:
    """``rows`` labelled with a ``split`` column, and the first test date (None if random)."""

    rows: DataFrame
    cutoff: date | None

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self._side(TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self._side(TEST)

    def _side(self, name: str) -> DataFrame:
        """Return one subset, filtering by date where possible for Parquet predicate pushdown."""
        if self.cutoff is None:
            return self.rows.filter(F.col("split") == name)
        before_cutoff = F.col("sale_date") < self.cutoff
        return self.rows.filter(before_cutoff if name == TRAIN else ~before_cutoff)


def collect_sale_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted distinct sale dates. The size is bounded by date range, not row count."""
    return sorted(
        row.sale_date for row in rows.select("sale_date").distinct().collect()
    )


def cutoff_date(
    dates: Sequence[date], train_share: Fraction = TRAIN_SHARE
) -> date | None:
    """Return the first test date, leaving ``train_share`` of the dates (at least one) before it."""
    return dates[max(1, int(len(dates) * train_share))] if len(dates) > 1 else None


def get_holdout_cutoff(rows: DataFrame) -> date:
    """Return the cutoff for jobs with no random fallback. A single date is held out entirely."""
    dates = collect_sale_dates(rows)
    if not dates:
        raise EmptyInputError("there are no sale dates to hold out")
    return cutoff_date(dates) or dates[0]


def split_by_time(
    rows: DataFrame,
    train_share: Fraction = TRAIN_SHARE,
    dates: Sequence[date] | None = None,
) -> Split:
    """Hold out the latest dates, falling back to a random split if there is only one date.

    Pass an existing ``collect_sale_dates`` result as ``dates`` to avoid another scan of ``rows``.
    """
    cutoff = cutoff_date(
        collect_sale_dates(rows) if dates is None else dates, train_share
    )
    if cutoff is None:
        return split_at_random(rows, train_share)
    return Split(_with_split_label(rows, F.col("sale_date") < cutoff), cutoff)


def split_at_random(
    rows: DataFrame,
    train_share: Fraction = TRAIN_SHARE,
    seed: int = SEED,
    key: Sequence[str] = GRAIN,
) -> Split:
    """Assign exactly ``train_share`` of the rows, rounded down, to training by hashing their key.

    The split depends only on the keys and the seed, so it is deterministic across retries and
    repartitioning. To avoid a full sort or shuffle, the last training row in hash order is found
    from histogram counts and all other rows are compared with it. ``key`` must be unique.
    """
    key_hash = F.xxhash64(F.lit(seed), *key)
    boundary = _find_train_boundary(
        rows.select(key_hash.alias("_draw"), *key), train_share
    )
    if boundary is None:
        return Split(_with_split_label(rows, F.lit(False)), None)
    return Split(_with_split_label(rows, F.struct(key_hash, *key) <= boundary), None)


def _find_train_boundary(
    hashed_keys: DataFrame, train_share: Fraction
) -> Column | None:
    """Find the last training row by radix selection on the hash, sorting once few rows remain."""
    rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        leading_bits = F.shiftright("_draw", shift)
        histogram = sorted(hashed_keys.groupBy(leading_bits).count().collect())
        if rank is None:
            rank = int(sum(count for _, count in histogram) * train_share)
        if rank == 0:
            return None
        for bits, count in histogram:
            if rank <= count:
                hashed_keys = hashed_keys.filter(leading_bits == bits)
                break
            rank -= count
        if rank <= _MAX_SORTED_ROWS:
            break
    boundary = hashed_keys.orderBy(*hashed_keys.columns).take(rank)[-1]
    return F.struct(
        *(F.lit(boundary[f.name]).cast(f.dataType) for f in hashed_keys.schema)
    )


def _with_split_label(rows: DataFrame, is_train: Column) -> DataFrame:
    return rows.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))
