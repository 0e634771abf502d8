"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Each coordinate has its own learning rate, so rare insults are learned from a few
examples, and the L1 penalty leaves all but a few hundred weights at exactly zero. Only the non-zero
weights are broadcast, and scoring is a single scan without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import sample_labelled_docs, text_or_empty
from shelfcast.llm.words import WHITESPACE_AND_PUNCTUATION, TokenizedTexts

THRESHOLD = 0.7

# Word offsets for unigrams, bigrams, and bigrams that skip one or two words.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes are also features, so that the inflections of an insult share a weight.
_STEM_BYTES = (4, 5)
# Bigrams far outnumber unigrams, so their values are scaled down.
_SCALES = np.array(
    [len(offsets) ** -2 for offsets in _NGRAM_OFFSETS] + [1] * len(_STEM_BYTES)
)
# Each kind of feature hashes into its own index range. The intercept takes the last index.
_KIND_BITS = 20
_INTERCEPT_INDEX = len(_SCALES) << _KIND_BITS


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        sample_rows: maximum number of labelled documents to train on. Updates are sequential, so
            a single task streams through this sample.
        epochs: maximum number of passes over the sample.
        good_loss: early stopping threshold on an epoch's mean log loss.
        alpha, beta: a coordinate's learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1, l2: regularisation strengths.
    """

    sample_rows: int = 20_000
    epochs: int = 4
    good_loss: float = 0.001
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero ``weights`` and their indices in ``features``, bounded in size by the hash space."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

        Returns one row per input row, including duplicates and rows with a null id. The score
        depends only on the text; null or empty text is scored by the intercept alone.
        """
        scored = docs.select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
        return docs.filter(self._probability(docs.sparkSession) < threshold)

    def _probability(self, spark: SparkSession) -> Column:
        model_broadcast = spark.sparkContext.broadcast((self.features, self.weights))

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
            np.put(weights, *model_broadcast.value)
            is_nonzero = weights != 0
            for texts in batches:
                margins = np.full(len(texts), float(weights[_INTERCEPT_INDEX]))
                for chunk in arrays.chunk_texts(texts):
                    row_idx, features, values = extract_hashed_features(
                        texts[chunk], is_nonzero
                    )
                    np.add.at(margins[chunk], row_idx, weights[features] * values)
                yield pa.array(_sigmoid(margins))

        return toxicity(text_or_empty())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in the ``label_col`` column of ``labels``.

    Null labels and ids are skipped. With no labelled documents, every text scores 0.5.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = _FtrlOptimizer(config)
        epoch = 0
        losses = []
        for next_epoch, *example in _iter_examples(batches):
            if next_epoch != epoch:
                if np.mean(losses) < config.good_loss:
                    break
                epoch, losses = next_epoch, []
            losses.append(optimizer.update(*example))
        features = np.flatnonzero(np.abs(optimizer.pull) > config.l1)
        yield pa.record_batch(
            {"feature": features, "weight": optimizer.weights(features)}
        )

    coefficients = (
        sample_labelled_docs(docs, labels, label_col, config.sample_rows)
        .repartition(1)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(config.epochs - 1))))
        .sortWithinPartitions("epoch", F.xxhash64("epoch", "doc_id"))
        .mapInArrow(train, "feature long, weight float")
        .toArrow()
    )
    return ToxicityModel(
        coefficients["feature"].to_numpy(), coefficients["weight"].to_numpy()
    )


def extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of each feature in ``texts``, sorted by row.

    If ``feature_mask`` is given, only the features it selects are returned. Values use the square
    root of the feature's rate per hundred words, so they are comparable across text lengths.
    """
    words = TokenizedTexts(texts, lower=True, separators=WHITESPACE_AND_PUNCTUATION)
    keys_by_kind = []
    for kind, (word_idx, hashes) in enumerate(_hashes_by_kind(words)):
        features = (hashes >> (64 - _KIND_BITS)).view(np.int64) | (kind << _KIND_BITS)
        selected = slice(None) if feature_mask is None else feature_mask[features]
        keys_by_kind.append((words.rows[word_idx[selected]] << 32) | features[selected])
    keys, counts = np.unique(np.concatenate(keys_by_kind), return_counts=True)
    row_idx, features = keys >> 32, keys & 0xFFFFFFFF
    rates = 100 * counts / (words.counts[row_idx] + 50)
    return (
        row_idx,
        features,
        (_SCALES[features >> _KIND_BITS] * np.sqrt(rates)).astype(np.float32),
    )


def _hashes_by_kind(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starting word indices and hashes for each kind of feature."""
    hashes = words.hashes()
    for offsets in _NGRAM_OFFSETS:
        word_idx = words.window_starts(offsets[-1] + 1)
        yield word_idx, arrays.combine_hashes(
            *(hashes[word_idx + offset] for offset in offsets)
        )
    for length in _STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts >= length)
        yield word_idx, arrays.hash_spans(
            words.data, words.starts[word_idx], words.starts[word_idx] + length
        )


def _iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(epoch, features, values, label)`` for each row."""
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"]):
            sub_batch = batch[chunk]
            row_idx, features, values = extract_hashed_features(sub_batch["text"])
            bounds = pairwise(np.searchsorted(row_idx, np.arange(len(sub_batch) + 1)))
            for (start, stop), row in zip(
                bounds, sub_batch.select(["epoch", "label"]).to_pylist()
            ):
                sparse_vector = np.append(
                    features[start:stop], _INTERCEPT_INDEX
                ), np.append(values[start:stop], np.float32(1))
                yield row["epoch"], *sparse_vector, row["label"]


class _FtrlOptimizer:
    """FTRL-proximal optimizer; ``pull`` and ``squares`` are the per-coordinate accumulators z and n."""

    def __init__(self, config: TrainingConfig):
        self.settings = config
        self.pull = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        self.squares = np.zeros(_INTERCEPT_INDEX + 1, np.float32)

    def weights(self, features: np.ndarray) -> np.ndarray:
        config, z = self.settings, self.pull[features]
        denominator = (
            config.beta + np.sqrt(self.squares[features])
        ) / config.alpha + config.l2
        return (z.clip(-config.l1, config.l1) - z) / denominator

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> float:
        """Train on one example and return its log loss before the update."""
        weights = self.weights(features)
        n_old = self.squares[features]
        margin = float((weights * values).sum())
        gradient = float(_sigmoid(margin) - label) * values
        n_new = n_old + gradient * gradient
        sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.settings.alpha
        self.pull[features] += gradient - sigma * weights
        self.squares[features] = n_new
        return np.logaddexp(0, -margin if label else margin)


def _sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
