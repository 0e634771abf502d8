"""Exchange clustering of words into classes that maximise a corpus's class bigram likelihood.

Based on Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering" (1998). Each
pass reassigns a subset of the words to their best class; updating only a subset avoids oscillation
(Uszkoreit and Brants, 2008). Bigrams are sharded so that each shard holds all neighbours of its
words. Tasks compute the reassignments, and only those and the class bigram counts are collected.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm import arrays
from shelfcast.llm.corpus import materialize_and_release, limit_batch_size

# Number of bigrams a task buffers before flushing them to shards.
_PACKED_ROWS = 1 << 18
_SIDES = ("after", "before")
_SIDE_TYPE = (
    "struct<words: binary, lengths: binary, neighbours: binary, counts: binary>"
)

Batches = Iterator[pa.RecordBatch]


class ContextCounts(NamedTuple):
    """Per-word counts of successor classes, predecessor classes and self-transitions."""

    after: np.ndarray
    before: np.ndarray
    itself: np.ndarray


def fit_word_classes(
    bigrams: DataFrame,
    n_words: int,
    n_classes: int,
    passes: int,
    n_shards: int = 1,
    extract_bigrams: Callable[[Batches], Batches] = iter,
) -> np.ndarray:
    """Return each word's class, given the ``count`` of each ``left`` and ``right`` word id pair.

    Counts of duplicate pairs are summed. ``n_shards`` sets parallelism and does not affect results.
    Word ids are in descending order of frequency. Word 0 marks text boundaries and is the only
    member of class 0. A pass that lowers the likelihood is rolled back, and later passes reassign
    fewer words at a time.

    ``extract_bigrams`` derives those three columns from batches with any other schema. It runs in
    the Python worker that shards the pairs, as a separate step would need a second worker per core.
    """
    with limit_batch_size(bigrams.sparkSession):
        shards = materialize_and_release(
            _shard_bigrams(bigrams, n_shards, extract_bigrams)
        )
    with limit_batch_size(bigrams.sparkSession, rows=1):
        return _run_exchange_passes(shards, n_words, n_classes, passes)


def _run_exchange_passes(
    shards: DataFrame, n_words: int, n_classes: int, passes: int
) -> np.ndarray:
    classes = np.minimum(np.arange(n_words), n_classes - 1).astype(
        np.min_scalar_type(n_classes)
    )
    counts = _count_class_bigrams(shards, classes, n_classes)
    stride = 2
    for pass_idx in range(passes):
        new_classes = _reassign_classes(shards, classes, counts, pass_idx, stride)
        if (new_classes == classes).all():
            continue
        new_counts = _count_class_bigrams(shards, new_classes, n_classes)
        if compute_log_likelihood(new_counts) > compute_log_likelihood(counts):
            classes, counts = new_classes, new_counts
        else:
            stride += 2
    return classes.astype(np.int64)


def compute_log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def _shard_bigrams(
    bigrams: DataFrame, n_shards: int, extract_bigrams: Callable[[Batches], Batches]
) -> DataFrame:
    """Return one row per shard, with the packed neighbours ``after`` and ``before`` each word."""

    # Each key packs the side (1 bit), the word id (31 bits) and the neighbour id (31 bits).
    def pack_by_shard(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shard_ids = ((keys >> 31 & 0x7FFFFFFF) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids)
        offsets = arrays.lengths_to_offsets(sizes[sizes > 0])
        return pa.record_batch(
            {
                "shard": np.flatnonzero(sizes),
                "keys": arrays.to_binary_array(keys[order], offsets),
                "counts": arrays.to_binary_array(counts[order], offsets),
            }
        )

    def pack_both_sides(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        pairs, counts = _sum_by_key(*map(np.concatenate, zip(*buffer)))
        yield pack_by_shard(pairs, counts)
        yield pack_by_shard(1 << 62 | (pairs & 0x7FFFFFFF) << 31 | pairs >> 31, counts)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in extract_bigrams(batches):
            columns = batch.select(["left", "right", "count"]).columns
            left, right, counts = (np.asarray(column, np.int64) for column in columns)
            buffer.append((left << 31 | right, counts))
            if sum(len(pairs) for pairs, _ in buffer) >= _PACKED_ROWS:
                yield from pack_both_sides(buffer)
                buffer = []
        if buffer:
            yield from pack_both_sides(buffer)

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.append(
                keys, arrays.get_text_buffers(batch["keys"])[0].view(np.int64)
            )
            counts = np.append(
                counts, arrays.get_text_buffers(batch["counts"])[0].view(np.int64)
            )
            keys, counts = _sum_by_key(keys, counts)
        side_bounds = pairwise([0, np.searchsorted(keys, 1 << 62), len(keys)])
        sides = [
            _pack_side(keys[start:stop], counts[start:stop])
            for start, stop in side_bounds
        ]
        yield pa.record_batch(sides, names=_SIDES)

    return (
        bigrams.mapInArrow(assign_shards, "shard long, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(merge_shard, ", ".join(f"{side} {_SIDE_TYPE}" for side in _SIDES))
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the total count for each."""
    order = np.argsort(keys)
    starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _pack_side(keys: np.ndarray, counts: np.ndarray) -> pa.StructArray:
    words = (keys >> 31 & 0x7FFFFFFF).astype(np.int32)
    starts = np.flatnonzero(arrays.run_start_mask(words))
    fields = {
        "words": words[starts],
        "lengths": np.diff(starts, append=len(words)).astype(np.int32),
        "neighbours": (keys & 0x7FFFFFFF).astype(np.int32),
        "counts": counts.astype(np.min_scalar_type(counts.max(initial=0))),
    }
    packed = {name: [values.tobytes()] for name, values in fields.items()}
    return pa.record_batch(packed).to_struct_array()


def _unpack_side(side: pa.StructScalar) -> tuple[np.ndarray, ...]:
    """Return the sorted word ids, number of neighbours per word, neighbour ids and bigram counts."""
    *int32_buffers, counts = (field.as_buffer() for field in side.values())
    words, lengths, neighbours = (
        np.frombuffer(field, np.int32) for field in int32_buffers
    )
    itemsize = len(counts) // len(neighbours) if len(neighbours) else 1
    return words, lengths, neighbours, np.frombuffer(counts, f"u{itemsize}")


def _count_class_bigrams(
    shards: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the matrix of class-to-class bigram counts."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_classes**2)
        for batch in batches:
            for words, lengths, neighbours, counts in map(_unpack_side, batch["after"]):
                row_offsets = np.repeat(
                    classes[words].astype(np.int64) * n_classes, lengths
                )
                sums += np.bincount(
                    row_offsets + classes[neighbours], counts, len(sums)
                )
        yield pa.record_batch({"cell": np.arange(len(sums)), "count": sums})

    partial_sums = shards.select("after").mapInArrow(
        aggregate_partition, "cell long, count double"
    )
    cells, counts = partial_sums.groupBy("cell").sum("count").toArrow().columns
    class_bigrams = np.zeros((n_classes, n_classes))
    class_bigrams.flat[cells.to_numpy()] = counts.to_numpy()
    return class_bigrams


def _reassign_classes(
    shards: DataFrame,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    pass_idx: int,
    stride: int,
) -> np.ndarray:
    """Return ``classes`` with each word in this pass moved to its best class, holding others fixed."""
    n_cols = len(class_bigrams) + 1

    # The last column counts self-transitions, where a word is its own neighbour.
    def count_by_class(
        side: tuple[np.ndarray, ...], candidates: np.ndarray
    ) -> np.ndarray:
        words, lengths, neighbours, counts = side
        positions = arrays.look_up(words, candidates)
        is_candidate = positions >= 0
        row_idx = np.repeat(positions[is_candidate], lengths[is_candidate])
        neighbour_mask = np.repeat(is_candidate, lengths)
        neighbour_ids = neighbours[neighbour_mask]
        cells = row_idx * n_cols + np.where(
            neighbour_ids == candidates[row_idx], n_cols - 1, classes[neighbour_ids]
        )
        return np.bincount(
            cells, counts[neighbour_mask], len(candidates) * n_cols
        ).reshape(-1, n_cols)

    def find_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(*(map(_unpack_side, batch[side]) for side in _SIDES)):
                words = sides[0][0]
                candidates = words[
                    (words > 0) & ((words - 1) % stride == pass_idx % stride)
                ]
                after, before = (count_by_class(side, candidates) for side in sides)
                contexts = ContextCounts(
                    after[:, :-1], before[:, :-1], itself=after[:, -1]
                )
                gains = _compute_likelihood_gains(
                    class_bigrams, contexts, classes[candidates]
                )
                row_idx = np.arange(len(candidates))
                best_classes = 1 + gains[:, 1:].argmax(axis=1)
                is_improved = (
                    gains[row_idx, best_classes]
                    > gains[row_idx, classes[candidates]] + 1e-6
                )
                yield pa.record_batch(
                    {"word": candidates[is_improved], "best": best_classes[is_improved]}
                )

    moves = shards.mapInArrow(find_moves, "word int, best long").toArrow()
    new_classes = classes.copy()
    new_classes[moves["word"].to_numpy()] = moves["best"].to_numpy()
    return new_classes


def _compute_likelihood_gains(
    class_bigrams: np.ndarray, words: ContextCounts, current_classes: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood gain per class, after removing it from its current class."""
    after = words.after
    before = words.before
    self_counts = words.itself[:, None]

    def compute_row_gains(
        matrix: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray
    ) -> np.ndarray:
        gains = np.zeros(outgoing.shape)
        for context_class in range(len(matrix)):
            word_idx = np.flatnonzero(outgoing[:, context_class])
            added = outgoing[word_idx, context_class]
            is_member = current_classes[word_idx] == context_class
            base_counts = (
                matrix[:, context_class] - incoming[word_idx] * is_member[:, None]
            )
            base_counts[np.arange(len(word_idx)), current_classes[word_idx]] -= (
                added + words.itself[word_idx] * is_member
            )
            gains[word_idx] += _n_log_n(base_counts + added[:, None]) - _n_log_n(
                base_counts
            )
        return gains

    is_current_class = current_classes[:, None] == np.arange(len(class_bigrams))
    word_counts = after.sum(axis=1, keepdims=True) + self_counts
    diagonal = class_bigrams.diagonal() - is_current_class * (
        after + before + self_counts
    )
    class_totals = class_bigrams.sum(axis=1) - is_current_class * word_counts

    row_gains = compute_row_gains(class_bigrams, after, before)
    col_gains = compute_row_gains(class_bigrams.T, before, after)
    # A diagonal cell is in both the class's row and its column, so apply its updates jointly.
    joint_term = _n_log_n(diagonal + after + before + self_counts) + _n_log_n(diagonal)
    separate_term = _n_log_n(diagonal + after) + _n_log_n(diagonal + before)
    marginal_delta = _n_log_n(class_totals + word_counts) - _n_log_n(class_totals)
    return row_gains + col_gains + joint_term - separate_term - 2 * marginal_delta


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
