"""A naive Bayes classifier that predicts domain posteriors from hashed word features."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import sample_by_hash, text_or_empty
from shelfcast.llm.words import TokenizedTexts

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# Dirichlet smoothing: each domain gets this many pseudocounts from the overall word distribution.
_PRIOR_WORDS = 1000.0


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes log probabilities, with one row per domain and a final row for "other"."""

    domains: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Broadcast the model and return a function computing each text's word count and posterior.

        Words are highly correlated, so the log likelihood of n words is divided by sqrt(n). This
        spreads short and mixed texts over several domains. An empty text gets the priors.
        """
        broadcast = spark.sparkContext.broadcast(self.log_likelihoods)
        log_priors = self.log_priors

        def classify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = TokenizedTexts(texts, lower=True)
            features = _features(words)
            scores = np.column_stack(
                [words.sum_by_text(row[features]) for row in broadcast.value]
            )
            logits = log_priors + scores / np.sqrt(np.maximum(words.counts, 1))[:, None]
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return words.counts, exp_logits / exp_logits.sum(axis=1, keepdims=True)

        return classify


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    sample_size: int = 30_000,
) -> DomainClassifier:
    """Fit a classifier on up to ``sample_size`` rows of ``labels`` (``doc_id``, ``domain``).

    Rows with a null ID or domain are dropped, and unlisted domains are grouped as "other". A domain
    with no examples is never predicted. With no examples at all, every text is classed as "other".
    """
    valid_labels = labels.select("doc_id", F.col("domain").cast("string")).dropna()
    position = F.array_position(
        F.lit(list(domains)).cast("array<string>"), F.col("domain")
    )
    sampled_labels = sample_by_hash(valid_labels, sample_size, "doc_id").select(
        "doc_id", F.pmod(position - 1, F.lit(len(domains) + 1)).alias("domain")
    )

    # The count matrix has a row per domain, a column per feature and a final document count column.
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(domains) + 1, _NUM_FEATURES + 1), np.int64)
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"]):
                words = TokenizedTexts(batch["text"][chunk], lower=True)
                domain_ids = batch["domain"][chunk].to_numpy()
                np.add.at(counts, (domain_ids[words.rows], _features(words)), 1)
                np.add.at(counts[:, -1], domain_ids, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": counts.flat[nonzero_cells]}
        )

    cell_counts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels.distinct()), "doc_id")
        .mapInArrow(count_features, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    count_matrix = np.zeros((len(domains) + 1, _NUM_FEATURES + 1))
    count_matrix.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    feature_counts = count_matrix[:, :-1]
    doc_counts = count_matrix[:, -1]
    if not doc_counts.any():
        doc_counts[-1] = 1

    totals = feature_counts.sum(axis=0)
    smoothed = feature_counts + _PRIOR_WORDS * (totals + 1) / (
        totals.sum() + _NUM_FEATURES
    )
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) * (
        totals > 0
    )
    log_priors = np.log(
        doc_counts, where=doc_counts > 0, out=np.full(len(doc_counts), -np.inf)
    )
    return DomainClassifier(tuple(domains), log_priors, log_likelihoods)


def _features(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes() >> (64 - _FEATURE_BITS)).view(np.int64)
