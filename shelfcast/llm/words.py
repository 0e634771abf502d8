"""Vectorized tokenization of text batches into NumPy arrays, avoiding per-word loops in tasks."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import arrays

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()


class TokenizedTexts:
    """A batch of texts split into words on ``separators``. A null text has no words.

    Attributes:
        data: UTF-8 bytes of all texts, each followed by a newline.
        text_starts: byte offset of each text.
        starts, ends: start and exclusive end byte offsets of each word.
        offsets: index of each text's first word, followed by the total word count.
        counts: number of words in each text.
        rows: index of the text that each word belongs to.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, separators: bytes = WHITESPACE
    ):
        texts = pc.ascii_lower(texts) if lower else texts
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, text_offsets = arrays.get_text_buffers(terminated_texts)
        self.text_starts = text_offsets[:-1]

        translation_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(translation_table), bool)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = arrays.lengths_to_segment_ids(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        words_and_gaps = arrays.to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(float)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word n-gram starting at each word; only valid at ``window_starts``."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    return arrays.combine_hashes(
        *(padded[shift:][: len(hashes)] for shift in range(width))
    )
