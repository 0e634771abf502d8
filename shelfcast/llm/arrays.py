"""NumPy and Arrow steps that the operators' tasks share."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on this much text at a time, which bounds its memory and suits the CPU's caches.
CHUNK_BYTES = 2 << 20


def chunk_texts(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut ``texts`` into runs of whole texts of about ``size`` bytes; at least one run."""
    return chunk_by_length(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def chunk_by_length(lengths: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut items of these ``lengths`` into runs that add up to about ``size``; at least one run."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // size)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(lengths)]):
        yield slice(start, stop)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, none null, end to end, and the offsets between the texts."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One byte string for each run of ``values`` between two ``offsets``, without a copy."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each run of ``values`` between two ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it in any of the ``keys``."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def look_up(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """The place of each of ``keys`` in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    places = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[places] == keys, places, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, by the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each sequence of hashes, whose order matters."""
    total = hashes[0]
    for following in hashes[1:]:
        total = total * 0x9E3779B97F4A7C15 + following
    return mix64(total)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of the bytes ``data``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=(1,))
    reads = (ends - starts + 7) >> 3
    first_read = lengths_to_offsets(reads)
    span = lengths_to_segment_ids(reads)
    at = (starts - 8 * first_read[:-1])[span] + np.arange(0, 8 * first_read[-1], 8)
    remaining = (ends[span] - at).view(np.uint64)
    values = eight_bytes_at[at] << (64 - 8 * np.minimum(remaining, 8))
    sums = np.cumsum(mix64(mix64(values) + remaining))[first_read[1:] - 1]
    return np.diff(sums, prepend=np.uint64(0))
