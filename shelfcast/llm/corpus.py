"""Shared DataFrame helpers for operator inputs, row keys and training samples."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import overridden
from shelfcast.sources.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
SMALL_BATCH_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null join key that distinguishes texts even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``key`` and ``text`` of each document."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_by_hash(rows: DataFrame, size: int, *columns: Column | str) -> DataFrame:
    """Sample up to ``size`` rows by a hash of ``columns``, keeping all rows if they fit."""
    sample_key = hash_to_uniform(*columns)
    return (
        rows.filter(sample_key < 2 * size / max(rows.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` documents labelled 0 or 1, as ``doc_id``, ``text`` and ``label``.

    Deduplicates by ID, keeping the maximum label and the minimum text. The label sample is small
    enough to broadcast, so only the sampled texts are shuffled.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    sampled = sample_by_hash(
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)"), size, "doc_id"
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
    )


def limit_batch_size(
    spark: SparkSession, rows: int = 64, size: int = SMALL_BATCH_BYTES
) -> AbstractContextManager[None]:
    """Temporarily cap Parquet batches at ``rows`` rows and Arrow batches at about ``size`` bytes.

    Spark's defaults would hold thousands of large rows on heap, off heap and in the Python worker.
    """
    settings = {
        "spark.sql.parquet.columnarReaderBatchSize": str(rows),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(size),
    }
    return overridden(spark, settings)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and immediately clean up upstream shuffle files.

    With several corpus-sized shuffles, peak disk usage is then the largest one rather than the sum.
    """
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)
