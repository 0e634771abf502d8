"""Predefined corpus jobs, each a function of ``(spark, data_dir)`` that processes whole tables.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) for a subset of the documents, and
``embeddings.parquet`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import pieces
from shelfcast.llm.credentials import scan_secrets
from shelfcast.llm.domains import fit_domains
from shelfcast.llm.jaccard import SimilarityConfig, jaccard_join
from shelfcast.llm.language_model import fit_class_model
from shelfcast.llm.licenses import (
    NOTICE,
    Signature,
    scan_licenses,
    load_default_signatures,
)
from shelfcast.llm.mixing import Mixture, fit_mixture
from shelfcast.llm.neighbours import build_index
from shelfcast.llm.quality import apply_quality_rules, learn_quality_rules
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity
from shelfcast.sources.dataset import table_path

# License phrases and secret kinds that the reports always count, regardless of other detections.
BASE_LICENSES = [
    Signature("mit", NOTICE, ["mit"], "under the mit license", pinned=True),
    Signature("apache-2", NOTICE, ["apache"], "apache license version 2", pinned=True),
    Signature("cc-by-nc", NOTICE, ["nc"], "cc by nc", pinned=True),
]
BASE_SECRETS = ("assign", "access", "hex")

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and the positions of the three base phrases."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(docs, BASE_LICENSES + load_default_signatures())
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["pinned"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ),
        F.sha2(format_spans(filter_spans(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("credentials").cast("long").alias("n_credentials"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return scores.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out one third of the labels for evaluation."""
    return fit_toxicity(docs, labels.filter(~_in_fold(1, of=3)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join(docs, SimilarityConfig(width=4, threshold=0.85))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = pieces.load_model(spark, PIECE_MODEL)
    return pieces.encode(read_table(spark, data_dir, "documents"), model)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the fixed and learned quality rules, and if not, why."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "rejected_by"]
    return apply_quality_rules(docs, rules).select("doc_id", *count_cols, *result_cols)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under a class trigram model fit on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = fit_class_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), width=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates so that language token shares match ``LANGUAGE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    rates = fit_language_mixture(docs).rates(docs)
    posterior_cols = (
        F.col("posterior")[lang].alias(f"p_{lang}") for lang in LANGUAGE_WEIGHTS
    )
    return rates.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def fit_language_mixture(docs: DataFrame) -> Mixture:
    """Fit sampling rates for ``LANGUAGE_WEIGHTS`` that preserve the total token count.

    The language classifier is trained on the ``lang`` column.
    """
    labels = docs.select("doc_id", F.col("lang").alias("domain"))
    classifier = fit_domains(docs, labels, list(LANGUAGE_WEIGHTS))
    return fit_mixture(docs, classifier, LANGUAGE_WEIGHTS)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
