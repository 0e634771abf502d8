"""Text scoring with a class-based n-gram language model (Brown et al., 1992).

P(word | history) = P(class | preceding classes) * P(word | class). Transitions use Witten-Bell
interpolation, and emissions use additive smoothing.

All counts cover the full training corpus. Classes are learned over "units". Every word frequent
enough to be clustered gets its own unit, with no cap on their number. All other words, seen or
unseen, map to a suffix bucket, so rare words determine the classes of out-of-vocabulary words.
Words that have their own unit or meet a relative frequency threshold are broadcast, and the
remaining counts are looked up with a join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import (
    materialize_and_release,
    limit_batch_size,
    text_or_empty,
)
from shelfcast.llm.word_classes import Batches, fit_word_classes
from shelfcast.llm.words import TokenizedTexts
from shelfcast.sources.scratch import materialize

_SUFFIX_BYTES = 3
_SHARD_TOKENS = 1 << 19


@dataclass(frozen=True)
class ClassModelConfig:
    """Hyperparameters of a class-based n-gram model.

    Attributes:
        order: N-gram order. The transition table has ``classes ** order`` entries.
        classes: Number of word classes, including the end-of-text class.
        word_units: Number of most frequent words that get their own unit. Defaults to all words
            that occur at least ``min_count`` times.
        ending_units: Number of suffix buckets for all other words.
        passes: Number of exchange clustering passes.
        smoothing: Pseudocount added to every word and to one unknown word per suffix bucket.
        broadcast_words: Words with a relative frequency of at least ``1 / broadcast_words`` are
            broadcast even without their own unit. For those words, this only determines whether
            the count comes from the broadcast or a join.
        min_count: Minimum frequency for a word to be clustered by its own context.
    """

    order: int = 3
    classes: int = 32
    word_units: int | None = None
    ending_units: int = 1024
    passes: int = 10
    smoothing: float = 0.1
    broadcast_words: int = 1 << 22
    min_count: int = 5


class _Lexicon(NamedTuple):
    """Broadcast lookup table of sorted word hashes, with each word's count and unit id."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray


class _Tokens:
    """Dictionary-encoded lowercase tokens: ``which`` holds each one's index into ``distinct``."""

    def __init__(self, texts: pa.Array, shape: ClassModelConfig):
        self.words = TokenizedTexts(texts, lower=True)
        self._shape = shape
        encoded = self.words.strings().dictionary_encode()
        self.distinct = encoded.dictionary
        self.which = encoded.indices.to_numpy()

    def ending_units(self) -> np.ndarray:
        """Return the unit id of each distinct word's suffix bucket."""
        data, offsets = arrays.get_text_buffers(self.distinct)
        starts = np.maximum(offsets[:-1], offsets[1:] - _SUFFIX_BYTES)
        buckets = (
            arrays.hash_spans(data, starts, offsets[1:]) % self._shape.ending_units
        )
        return (1 + self._shape.word_units + buckets).astype(np.int32)

    def look_up(self, lexicon: _Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit id and training count (0 if it is not in the lexicon)."""
        indices = arrays.look_up(_hash_words(self.distinct), lexicon.hashes)
        matched = np.flatnonzero(indices >= 0)
        indices = indices[indices >= 0]
        units = self.ending_units()
        counts = np.zeros(len(self.distinct), np.int64)
        units[matched], counts[matched] = (
            lexicon.units[indices],
            lexicon.counts[indices],
        )
        return units[self.which], counts[self.which]

    def grams(self, symbols: np.ndarray, base: int, order: int) -> np.ndarray:
        """Encode the n-gram ending at each word and end-of-text token as an integer in ``base``.

        Text boundaries are padded with 0.
        """
        words = self.words
        padded = np.zeros(len(symbols) + order * len(words.counts), np.int64)
        padded[np.arange(len(symbols)) + order * words.rows + order - 1] = symbols
        starts = words.offsets[:-1] + order * np.arange(len(words.counts))
        positions = arrays.concat_ranges(starts, words.counts + 1)
        return sum(
            padded[positions + i] * base ** (order - 1 - i) for i in range(order)
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram model.

    Attributes:
        vocabulary: Each training ``word`` and its ``count``.
        lexicon: The broadcast subset of the vocabulary.
        classes: The class of each unit.
        transitions: log10 P(class | history), with one axis per n-gram position.
        class_sizes: Smoothed token count of each class, used to normalize emissions.
        texts, tokens, types: Number of training texts, tokens (including end-of-text) and
            distinct tokens.
    """

    shape: ClassModelConfig
    vocabulary: DataFrame
    lexicon: Broadcast
    classes: np.ndarray
    transitions: np.ndarray
    class_sizes: np.ndarray
    texts: int
    tokens: int
    types: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each text, including its end-of-text token.

        Returns one row per input row, including duplicates and rows with a null id: ``doc_id``,
        ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` (smoothed unigram
        log10 probability), ``score`` (log10 probability under this model) and ``perplexity``. A
        null or empty text has only the end-of-text token. Other input columns are ignored.
        """
        scores = self._score_without_rare_words()(text_or_empty())
        with limit_batch_size(docs.sparkSession):
            scored = materialize(
                docs.select("doc_id", scores.alias("scored"))
                .select("doc_id", "scored.*")
                .withColumn("row", F.monotonically_increasing_id())
            )
        rare_word_stats = (
            scored.select("row", F.explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") / self.shape.smoothing + 1)).alias(
                    "rare_lift"
                ),
            )
        )
        correction = F.zeroifnull("rare_lift")
        return (
            scored.join(rare_word_stats, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
                (F.col("unigram_score") + correction).alias("unigram_score"),
                (F.col("score") + correction).alias("score"),
            )
            .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
        )

    def _score_without_rare_words(self):
        """Build a scoring UDF that treats non-broadcast words as unknown, listing them in ``rare``."""
        shape = self.shape
        lexicon = self.lexicon
        classes = self.classes
        class_sizes = self.class_sizes
        transitions = self.vocabulary.sparkSession.sparkContext.broadcast(
            self.transitions.ravel()
        )
        eos_known = int(self.texts > 0)
        eos_log_count = np.log10(self.texts + shape.smoothing)
        log_total = np.log10(self.tokens + shape.smoothing * (self.types + 1))

        def score_chunk(texts: pa.Array) -> pa.Array:
            tokens = _Tokens(texts, shape)
            words = tokens.words
            n_tokens = tokens.words.counts + 1
            units, counts = tokens.look_up(_Lexicon(*lexicon.value))
            log_count_sums = words.sum_by_text(np.log10(counts + shape.smoothing))
            log_emissions = log_count_sums - words.sum_by_text(
                np.log10(class_sizes)[classes[units]]
            )
            log_transitions = transitions.value[
                tokens.grams(classes[units], shape.classes, shape.order)
            ]
            rare_indices = np.flatnonzero(counts == 0)
            columns = {
                "n_tokens": n_tokens,
                "n_known": words.sum_by_text(counts > 0).astype(np.int64) + eos_known,
                "unigram_score": log_count_sums + eos_log_count - n_tokens * log_total,
                "score": log_emissions
                + np.bincount(arrays.lengths_to_segment_ids(n_tokens), log_transitions),
                "rare": arrays.to_list_array(
                    tokens.distinct.take(tokens.which[rare_indices]),
                    np.searchsorted(rare_indices, words.offsets),
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        @F.arrow_udf(
            "n_tokens long, n_known long, unigram_score double, score double, rare array<binary>"
        )
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_chunk(texts[chunk]) for chunk in arrays.chunk_texts(texts)]
            )

        return score_texts


def fit_class_model(
    docs: DataFrame, shape: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Fit a model on the ``text`` column of ``docs``, without deduplicating rows.

    Words are split on ASCII whitespace, and A-Z is lowercased. Frequency ties are broken in
    lexicographic order. An empty corpus gives uniform transition probabilities.
    """
    texts = docs.select(text_or_empty().alias("text"))
    # The word units are not known yet, so number the suffix buckets as if there were none.
    with limit_batch_size(docs.sparkSession, size=arrays.CHUNK_BYTES):
        vocabulary = materialize_and_release(
            _count_words(texts, replace(shape, word_units=0))
        )
    unit_totals = vocabulary.groupBy("unit").agg(F.sum("count"), F.count("*"))
    token_counts, type_counts = _collect_dense_arrays(
        unit_totals, 1 + shape.ending_units
    )

    min_broadcast_count = int(token_counts.sum()) / shape.broadcast_words
    if shape.word_units is None:
        min_broadcast_count = min(min_broadcast_count, shape.min_count)
    frequent_words = (
        vocabulary.filter(F.col("count") >= min_broadcast_count)
        .filter("unit > 0")
        .toArrow()
    )
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    word_counts = frequent_words["count"].to_numpy()
    if shape.word_units is None:
        shape = replace(shape, word_units=int((word_counts >= shape.min_count).sum()))

    n_units = 1 + shape.word_units + shape.ending_units
    units = frequent_words["unit"].to_numpy() + shape.word_units
    token_counts, type_counts = (
        np.insert(sums, 1, np.zeros(shape.word_units))
        for sums in (token_counts, type_counts)
    )
    top_indices = np.arange(min(shape.word_units, len(frequent_words)))
    for totals, delta in ((token_counts, word_counts[top_indices]), (type_counts, 1)):
        np.subtract.at(totals, units[top_indices], delta)
        totals[top_indices + 1] = delta
    units[top_indices] = top_indices + 1
    hashes = _hash_words(frequent_words["word"].combine_chunks())
    hash_order = np.argsort(hashes)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        (hashes[hash_order], word_counts[hash_order], units[hash_order])
    )

    count_encoded_bigrams = _make_ngram_counter(
        shape, lexicon, np.arange(n_units), n_units, 2
    )

    def count_bigrams(batches: Batches) -> Batches:
        for bigrams in count_encoded_bigrams(batches):
            left, right = np.divmod(bigrams["gram"].to_numpy(), n_units)
            yield pa.record_batch(
                {"left": left, "right": right, "count": bigrams["count"]}
            )

    n_shards = 1 + int(token_counts.sum()) // _SHARD_TOKENS
    classes = fit_word_classes(
        texts, n_units, shape.classes, shape.passes, n_shards, count_bigrams
    )
    count_ngrams = _make_ngram_counter(
        shape, lexicon, classes, shape.classes, shape.order
    )
    class_ngrams = texts.mapInArrow(count_ngrams, "gram long, count long")
    with limit_batch_size(docs.sparkSession):
        [ngram_counts] = _collect_dense_arrays(
            class_ngrams.groupBy("gram").sum("count"), shape.classes**shape.order
        )

    is_suffix_unit = np.arange(n_units) > shape.word_units
    class_sizes = np.bincount(
        classes,
        token_counts + shape.smoothing * (type_counts + is_suffix_unit),
        shape.classes,
    )
    return ClassModel(
        shape=shape,
        vocabulary=vocabulary.select("word", "count"),
        lexicon=lexicon,
        classes=classes,
        transitions=np.log10(
            smooth_witten_bell(ngram_counts.reshape((shape.classes,) * shape.order))
        ),
        class_sizes=np.maximum(class_sizes, shape.smoothing),
        texts=int(token_counts[0]),
        tokens=int(token_counts.sum()),
        types=int(type_counts.sum()),
    )


def smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last axis | other axes) with Witten-Bell interpolation.

    The lower-order model is weighted by each history's number of distinct continuations.
    """
    backoff_probs = (
        smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_continuations = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_continuations * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_continuations
    )


def _count_words(texts: DataFrame, shape: ClassModelConfig) -> DataFrame:
    """Return each ``word`` with its suffix ``unit`` and ``count``. End-of-text is the empty word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches, shape):
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([tokens.distinct, pa.array([b""])]),
                    "unit": np.append(tokens.ending_units(), np.int32(0)),
                    "count": np.append(
                        np.bincount(tokens.which), len(tokens.words.counts)
                    ),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word binary, unit int, count long"
    )
    return partial_counts.groupBy("word", "unit").agg(F.sum("count").alias("count"))


def _make_ngram_counter(
    shape: ClassModelConfig,
    lexicon: Broadcast,
    symbols: np.ndarray,
    base: int,
    order: int,
) -> Callable[[Batches], Batches]:
    """Build a function that counts n-grams per text chunk, mapping words to ``symbols[unit]``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches, shape):
            units, _ = tokens.look_up(_Lexicon(*lexicon.value))
            ngrams, counts = np.unique(
                tokens.grams(symbols[units], base, order), return_counts=True
            )
            yield pa.record_batch({"gram": ngrams, "count": counts})

    return count_ngrams


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shape: ClassModelConfig
) -> Iterator[_Tokens]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"]):
            yield _Tokens(batch["text"][chunk], shape)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.get_text_buffers(words)
    return arrays.hash_spans(data, offsets[:-1], offsets[1:])


def _collect_dense_arrays(df: DataFrame, size: int) -> Sequence[np.ndarray]:
    """Collect each value column into a dense array of ``size``, indexed by the first column."""
    index, *columns = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros((len(columns), size), np.int64)
    dense[:, index] = columns
    return dense
