"""Five-stage pipeline that turns raw documents into token ids for a training data mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Null text is treated as an
empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import pieces, queries
from shelfcast.llm.corpus import materialize_and_release
from shelfcast.llm.credentials import redact_secrets
from shelfcast.llm.jaccard import SimilarityConfig, deduplicate_by_similarity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. No-op if there are no labels."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return queries.train_toxicity_model(docs, labels).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster and texts with no words."""
    return deduplicate_by_similarity(docs, SimilarityConfig(width=5, threshold=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample languages to their target weights. Upsampling duplicates ids."""
    return queries.fit_language_mixture(docs).resample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``."""
    return pieces.encode(docs, pieces.load_model(spark, queries.PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("mixing", mix_languages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs
