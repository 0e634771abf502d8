"""Exact substring deduplication by super-k-mer partitioning.

A window's minimiser is its smallest word n-gram under a fixed ordering, so identical windows have
the same minimiser. Consecutive windows usually share one and are shuffled to its bucket as a single
compressed string, a super-k-mer (Li et al., "Memory Efficient Minimum Substring Partitioning",
2013). Each word is therefore shuffled about three times instead of once per window, and compression
halves that volume. Each bucket finds duplicates by sorting its windows by their words, not by
hashes, and comparing adjacent windows.

Bucket skew is handled in three ways. Frequent n-grams are ordered last, so common phrases do not
become hot keys. A task emits a frequent super-k-mer at most twice, since later copies are known
duplicates. A bucket that still exceeds a task's memory budget falls back to a Spark aggregation.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import select_keyed_texts, materialize_and_release
from shelfcast.llm.packing import DictionaryCodec, train_compression_dictionary
from shelfcast.llm.words import TokenizedTexts, hash_ngrams
from shelfcast.operators.joins import join_lookup

_MINIMISER_WORDS = 4
_MAX_WINDOWS = 1024
# Frequencies are estimated from every 61st n-gram. They only affect partitioning, never results.
_SAMPLE_STEP = 61
_LEAST_SAMPLES = 16
_MOST_FREQUENT = 1 << 21
_TABLE_BITS = 24
_MAX_CACHE_BYTES = 32 << 20

_LOCATION_SCHEMA = "doc_id long, text_hash long, first int, windows int"


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every sequence of ``width`` words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within a single document, so duplicate rows lose all their windows.
    Null text is treated as empty, and text with fewer than ``width`` words is left unchanged.
    ``bucket_bytes`` limits how much of a bucket a task sorts in memory and does not affect results.

    Returns one row per input row, including rows with a null id: ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` spans (zero-based word offsets ``start`` and exclusive ``end``)
    and the remaining ``text`` with its original whitespace. Other input columns are ignored.
    """
    if width < 1:
        raise ValueError("width must be positive")
    texts = select_keyed_texts(docs)
    dictionary = train_compression_dictionary(texts)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _decompress_passages(
            batches, DictionaryCodec(dictionary), min(arrays.CHUNK_BYTES, bucket_bytes)
        )
        return _count_buckets(chunks, width, bucket_bytes)

    locations = materialize_and_release(
        _build_super_kmers(texts, width, dictionary)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(count_windows, f"{_LOCATION_SCHEMA}, open binary")
    )
    unresolved = locations.filter("open IS NOT NULL")
    duplicate_windows = unresolved.groupBy("open").count().filter("count > 1")
    repeats = (
        locations.filter("open IS NULL")
        .unionByName(join_lookup(unresolved, duplicate_windows, ["open"], "left_semi"))
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(F.collect_set(F.struct("first", "windows")).alias("repeats"))
    )

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"]):
                yield _remove_repeated_words(batch[chunk], width)

    return join_lookup(texts, repeats, ["key"], "left").mapInArrow(
        remove_repeats,
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string",
    )


def _find_frequent_ngrams(texts: DataFrame, ngram_size: int) -> np.ndarray:
    """Return hashes of frequent n-grams, using a threshold that admits at most ``_MOST_FREQUENT``."""

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"]):
                words = TokenizedTexts(batch["text"][chunk])
                word_idx = (
                    words.window_starts(ngram_size)[::_SAMPLE_STEP]
                    + np.arange(ngram_size)[:, None]
                )
                hashes = (
                    arrays.hash_spans(words.data, words.starts[i], words.ends[i])
                    for i in word_idx
                )
                yield pa.record_batch(
                    {"gram": arrays.combine_hashes(*hashes).view(np.int64)}
                )

    ngrams = (
        texts.select("text")
        .mapInArrow(sample_ngrams, "gram long")
        .groupBy("gram")
        .count()
    )
    counts = materialize_and_release(ngrams.filter(F.col("count") >= _LEAST_SAMPLES))
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.filter(F.col("count") >= total / _MOST_FREQUENT).select("gram")
    return frequent.toArrow()["gram"].to_numpy().view(np.uint64)


def _build_super_kmers(texts: DataFrame, width: int, dictionary: bytes) -> DataFrame:
    """Return one row per run of windows sharing a minimiser; ``packed`` is null for known duplicates."""
    ngram_size = min(_MINIMISER_WORDS, width)
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_ngrams(texts, ngram_size)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_frequent = np.zeros(1 << _TABLE_BITS, bool)
        is_frequent[frequent_broadcast.value >> (64 - _TABLE_BITS)] = True
        seen = _SuperKmerCounter()
        codec = DictionaryCodec(dictionary)
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"]):
                words = TokenizedTexts(batch["text"][chunk])
                starts, window_counts, minimisers = _find_minimiser_runs(
                    words, width, ngram_size, is_frequent
                )
                passages = _join_word_runs(
                    words.strings(), starts, window_counts + width - 1
                )
                is_duplicate = seen.twice_before(
                    passages, among=(minimisers >> 63) == 1
                )

                row_idx = words.rows[starts]
                doc_id, text_hash = batch["key"][chunk].take(row_idx).flatten()
                salted_buckets = arrays.mix64(
                    (text_hash.to_numpy() + starts).view(np.uint64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_id,
                        "text_hash": text_hash,
                        "first": (starts - words.offsets[row_idx]).astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "bucket": np.where(
                            is_duplicate, salted_buckets, minimisers
                        ).astype(np.int32),
                        "packed": codec.pack(pc.if_else(is_duplicate, None, passages)),
                    }
                )

    return texts.mapInArrow(
        assign_buckets, f"{_LOCATION_SCHEMA}, bucket int, packed binary"
    )


class _SuperKmerCounter:
    """Per-task occurrence counts of frequent super-k-mers, reset when the cache is full."""

    def __init__(self):
        self._counts, self._bytes = Counter(), 0

    def twice_before(self, passages: pa.Array, among: np.ndarray) -> np.ndarray:
        if self._bytes > _MAX_CACHE_BYTES:
            self._counts, self._bytes = Counter(), 0
        is_duplicate = np.zeros(len(passages), bool)
        for i, passage in zip(
            np.flatnonzero(among), passages.filter(among).to_pylist()
        ):
            prev_count = self._counts[passage]
            self._counts[passage] += 1
            self._bytes += 0 if prev_count else len(passage)
            is_duplicate[i] = prev_count >= 2
        return is_duplicate


def _find_minimiser_runs(
    words: TokenizedTexts, width: int, ngram_size: int, is_frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start index, window count and minimiser (top bit set if frequent)."""
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    frequent_mask = is_frequent[(ngram_hashes >> (64 - _TABLE_BITS)).view(np.int64)]
    rolling_min = (ngram_hashes >> 1) | (frequent_mask.astype(np.uint64) << 63)
    span = 1
    ngrams_per_window = width - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step

    window_starts = words.window_starts(width)
    row_idx = words.rows[window_starts]
    minimisers = rolling_min[window_starts]
    block_ids = (window_starts - words.offsets[row_idx]) // _MAX_WINDOWS
    run_starts = np.flatnonzero(arrays.run_start_mask(minimisers, row_idx, block_ids))
    return (
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
        minimisers[run_starts],
    )


def _join_word_runs(
    tokens: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each run of ``tokens`` with single spaces."""
    run_tokens = tokens.take(arrays.concat_ranges(starts, lengths))
    return pc.binary_join(
        arrays.to_list_array(run_tokens, arrays.lengths_to_offsets(lengths)), b" "
    )


def _decompress_passages(
    batches: Iterator[pa.RecordBatch], codec: DictionaryCodec, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decompress super-k-mers into a ``passage`` column, about ``chunk_bytes`` at a time."""
    for batch in batches:
        for chunk, passages in codec.unpack(batch["packed"], chunk_bytes):
            yield batch[chunk].drop_columns("packed").append_column("passage", passages)


def _count_buckets(
    chunks: Iterator[pa.RecordBatch], width: int, bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, plus each partial bucket's distinct windows in ``open``."""
    for batch, is_complete in _iter_bucket_runs(chunks, bucket_bytes):
        window_counts = batch["windows"].to_numpy()
        row_idx = arrays.lengths_to_segment_ids(window_counts)
        positions = arrays.concat_ranges(batch["first"].to_numpy(), window_counts)
        valid_idx = np.flatnonzero(
            np.repeat(batch["passage"].is_valid().to_numpy(False), window_counts)
        )

        words = TokenizedTexts(batch["passage"])
        tokens = words.strings()
        window_starts = words.window_starts(width)
        is_duplicate = np.ones(len(row_idx), bool)
        is_duplicate[valid_idx], distinct_idx = _find_duplicate_windows(
            tokens, window_starts, width
        )

        run_starts = np.flatnonzero(arrays.run_start_mask(is_duplicate, row_idx))
        lengths = np.diff(run_starts, append=len(row_idx))[is_duplicate[run_starts]]
        run_starts = run_starts[is_duplicate[run_starts]]
        yield _build_location_batch(
            batch,
            row_idx[run_starts],
            positions[run_starts],
            lengths,
            pa.nulls(len(run_starts), pa.binary()),
        )
        if not is_complete:
            window_idx = valid_idx[distinct_idx]
            ones = np.ones(len(distinct_idx), int)
            texts = _join_word_runs(tokens, window_starts[distinct_idx], width * ones)
            yield _build_location_batch(
                batch, row_idx[window_idx], positions[window_idx], ones, texts
            )


def _iter_bucket_runs(
    chunks: Iterator[pa.RecordBatch], bucket_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Rebatch bucket-sorted rows into complete buckets (True) or parts of an oversized one (False)."""
    buffer, oversized_bucket = [], None
    for chunk in chunks:
        batch = pa.concat_batches([*buffer, chunk])
        buckets = batch["bucket"].to_numpy()
        start = (
            0
            if oversized_bucket is None
            else np.searchsorted(buckets, oversized_bucket, "right")
        )
        stop = max(start, np.searchsorted(buckets, buckets[-1]))
        buffer, runs = [batch[stop:]], [
            (batch[:start], False),
            (batch[start:stop], True),
        ]
        if buffer[0].nbytes > bucket_bytes:
            oversized_bucket = buckets[-1]
            runs.append((buffer.pop(), False))
        yield from (run for run in runs if len(run[0]))
    yield from ((batch, True) for batch in buffer if len(batch))


def _find_duplicate_windows(
    tokens: pa.Array, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a duplicate mask for the windows at ``starts``, and one index per distinct window."""
    if not len(starts):
        return np.zeros(0, bool), starts
    token_ids = tokens.dictionary_encode().indices.to_numpy()
    windows = (
        sliding_window_view(token_ids, width)[starts]
        .view(f"S{width * token_ids.itemsize}")
        .ravel()
    )
    order = np.argsort(windows)
    group_starts = np.flatnonzero(arrays.run_start_mask(windows[order]))
    counts = np.diff(group_starts, append=len(order))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_duplicate, order[group_starts]


def _build_location_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "text_hash": batch["text_hash"].take(row_idx),
            "first": starts.astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "open": texts,
        }
    )


def _remove_repeated_words(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Remove every word covered by a duplicate window, along with its trailing whitespace."""
    words = TokenizedTexts(batch["text"])
    repeats = batch["repeats"].flatten()
    repeat_rows = arrays.lengths_to_segment_ids(
        batch["repeats"].value_lengths().fill_null(0).to_numpy()
    )
    is_covered = np.zeros(len(words.rows), bool)
    repeat_starts = words.offsets[repeat_rows] + repeats.field("first").to_numpy()
    is_covered[
        arrays.concat_ranges(
            repeat_starts, repeats.field("windows").to_numpy() + width - 1
        )
    ] = True

    run_starts = np.flatnonzero(arrays.run_start_mask(is_covered, words.rows))
    starts = run_starts[is_covered[run_starts]]
    ends = np.append(run_starts, len(is_covered))[1:][is_covered[run_starts]]
    row_idx = words.rows[starts]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[row_idx], ends - words.offsets[row_idx]],
        ["start", "end"],
    )

    # Word byte offsets include a newline appended to each text, so subtract the row index.
    data, text_offsets = arrays.get_text_buffers(batch["text"])
    byte_starts = words.starts[starts] - row_idx
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends] - row_idx,
        text_offsets[row_idx + 1],
    )
    remaining_data = np.delete(
        data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    bytes_removed = np.bincount(row_idx, byte_ends - byte_starts, len(batch)).astype(
        np.int64
    )
    return pa.record_batch(
        {
            "doc_id": batch["key"].field("doc_id"),
            "n_words": words.counts,
            "n_removed": np.bincount(row_idx, ends - starts, len(batch)).astype(
                np.int64
            ),
            "removed": arrays.to_list_array(
                spans, np.searchsorted(row_idx, np.arange(len(batch) + 1))
            ),
            "text": arrays.to_binary_array(
                remaining_data, text_offsets - arrays.lengths_to_offsets(bytes_removed)
            ).view(pa.string()),
        }
    )
