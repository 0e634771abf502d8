"""A fixed-capacity Bloom filter that avoids shuffling rows that cannot match a join.

The filter is a table of at most ``2 ** 20`` 256-bit words, so it can be broadcast regardless of the
number of keys. It has no false negatives. The false positive rate is about 0.1% at ten million keys
and a third at a hundred million, which increases shuffle volume but does not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20
_BITS_PER_KEY = 4

# A fingerprint is a word index followed by a 6-bit position for each bit it sets in that word.
_WORD_INDEX_SQL = f"shiftright(_fingerprint, {6 * _BITS_PER_KEY})"
# Each position gets its own 64-bit column. In a shared column, a dozen keys would set half the bits.
_MASKS = {
    f"_bits{n}": f"shiftleft(1L, int(shiftright(_fingerprint, {6 * n}) & 63))"
    for n in range(_BITS_PER_KEY)
}


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a short non-null hash of ``columns``. Equal values of the same type hash equally."""
    unused_bits = 64 - _WORD_BITS - 6 * _BITS_PER_KEY
    return F.shiftrightunsigned(F.xxhash64(*columns), unused_bits).alias("_fingerprint")


def build_bloom_filter(fingerprints: DataFrame) -> DataFrame:
    """Build a Bloom filter from a DataFrame of ``fingerprint`` values."""
    by_word = fingerprints.groupBy(F.expr(f"{_WORD_INDEX_SQL} AS _word"))
    return by_word.agg(
        *(F.expr(f"bit_or({mask}) AS {bits}") for bits, mask in _MASKS.items())
    )


def split_by_bloom_filter(
    rows: DataFrame, columns: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``columns``."""
    probed = (
        rows.select("*", fingerprint(columns))
        .withColumn("_word", F.expr(_WORD_INDEX_SQL))
        .join(F.broadcast(bloom_filter), "_word", "left")
    )
    bit_checks = (
        f"(coalesce({bits}, 0) & {mask}) != 0" for bits, mask in _MASKS.items()
    )
    is_hit = F.expr(" AND ".join(bit_checks))
    return probed.filter(is_hit).select(*rows.columns), probed.filter(~is_hit).select(
        *rows.columns
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, allowing false positives."""
    return split_by_bloom_filter(
        rows, keys.columns, build_bloom_filter(keys.select(fingerprint(keys.columns)))
    )[0]
