"""Dictionary compression of short passages to reduce shuffle size.

Spark's shuffle codec only exploits repeated sequences, which are rare among adjacent unrelated
passages. A Zstandard dictionary is pretrained on the corpus's common words and characters, so it
can also compress a single passage. Compression is lossless: the dictionary affects only the
compressed size, never the results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import sample_by_hash

_DICTIONARY_BYTES = 64 << 10
_EXCERPT_CHARACTERS = 400


def train_compression_dictionary(texts: DataFrame, sample_rows: int = 8_000) -> bytes:
    """Train a Zstandard dictionary on excerpts from at most ``sample_rows`` texts.

    Returns empty bytes if there are too few samples.
    """
    excerpt_start = F.greatest(
        (F.length("text") - _EXCERPT_CHARACTERS) / 2, F.lit(1)
    ).cast("int")
    excerpt = F.substring("text", excerpt_start, _EXCERPT_CHARACTERS).cast("binary")
    excerpts = texts.select("key", excerpt.alias("excerpt"))
    sample = (
        sample_by_hash(excerpts, sample_rows, "key").toArrow()["excerpt"].to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, sample, k=64, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


class DictionaryCodec:
    """Compresses and decompresses individual byte strings within a task, preserving nulls."""

    def __init__(self, dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._compressor = zstandard.ZstdCompressor(
            level=1, dict_data=zstd_dict, write_dict_id=False
        )
        self._decompressor = zstandard.ZstdDecompressor(dict_data=zstd_dict)

    def pack(self, strings: pa.Array) -> pa.Array:
        """Compress each of ``strings`` into its own Zstandard frame."""
        compress = self._compressor.compress
        values = strings.to_numpy(zero_copy_only=False)
        return pa.array(
            [None if value is None else compress(value) for value in values],
            pa.binary(),
        )

    def unpack(
        self, frames: pa.Array, chunk_bytes: int
    ) -> Iterator[tuple[slice, pa.Array]]:
        """Decompress ``frames`` in chunks of about ``chunk_bytes`` uncompressed bytes.

        Yields each chunk's slice into ``frames`` and its decompressed strings.
        """
        decompress = self._decompressor.decompress
        values = frames.to_numpy(zero_copy_only=False)
        sizes = np.array(
            [zstandard.frame_content_size(frame) if frame else 0 for frame in values],
            int,
        )
        for chunk in arrays.chunk_by_length(sizes, chunk_bytes):
            yield chunk, pa.array(
                [frame and decompress(frame) for frame in values[chunk]], pa.binary()
            )
