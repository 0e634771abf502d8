"""SentencePiece encoding and decoding, each in a single scan without a shuffle.

Each task splits its texts at boundaries that no piece can span, tokenizes each distinct segment
once with ``viterbi.ViterbiSegmenter``, and concatenates the segments' token ids for each text.
"""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfcast.llm import arrays
from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.viterbi import ViterbiSegmenter
from shelfcast.sources.filesystem import Location

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Limits of the per-task token id cache: number of segments, and bytes per segment.
_REMEMBERED_SEGMENTS = 1 << 18
_REMEMBERED_BYTES = 64


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary, with whitespace markers replaced by plain spaces.

    Attributes:
        ids, scores: the token id and score of each normal piece.
        byte_ids: the byte-fallback token id for each of the 256 byte values.
        surfaces: the bytes that each token id decodes to.
        unknown_id: substituted for out-of-vocabulary ids when decoding.
        is_bpe: whether scores are merge ranks rather than log probabilities.
        adds_space: whether a space (the dummy prefix) is prepended to each text.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    is_bpe: bool
    adds_space: bool


def load_model(
    spark: SparkSession, name: str, model_dir: str | None = None
) -> PieceModel:
    """Load a unigram or BPE ``.model`` file from ``model_dir`` (default: the local TOKENIZER_DIR).

    Raises:
        ValueError: unless the model is lossless, with byte fallback and no text normalization.
    """
    model_dir = model_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    proto = ModelProto.FromString(Location(spark, f"{model_dir}/{name}").read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(piece.type == piece_types.USER_DEFINED for piece in proto.pieces)
    ):
        raise ValueError(
            f"{name} is not a lossless unigram or BPE model of ordinary pieces"
        )

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = [b""] * len(proto.pieces)
    for token_id, piece in enumerate(proto.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(_SPACE_MARK, " ")
            ids[text], scores[text], surfaces[token_id] = (
                token_id,
                piece.score,
                text.encode(),
            )
        elif piece.type == piece_types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte], surfaces[token_id] = token_id, bytes([byte])
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return PieceModel(
        ids,
        scores,
        byte_ids,
        surfaces,
        trainer.unk_id,
        is_bpe,
        normalizer.add_dummy_prefix,
    )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. Every input row produces
    one output row, including duplicates and rows with a null id. Null or empty text has no tokens.
    Other input columns are ignored. The ids match the SentencePiece library's, except that a
    literal whitespace marker (U+2581) is preserved as byte tokens instead of becoming a space.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(*broadcast_model.value)
        encoder = None
        decoder = _make_decoder(model)
        for batch in batches:
            encoder = encoder or _make_encoder(model)
            for chunk in arrays.chunk_texts(batch["text"]):
                texts = batch["text"][chunk].cast(pa.binary())
                ids = encoder(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "ids": ids,
                        "round_trip": pc.equal(decoder(ids), texts),
                    }
                )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        encode_texts, "doc_id long, n_tokens long, ids array<int>, round_trip boolean"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    A null list decodes to the empty string. Control ids are skipped, null and unknown ids become
    the model's unknown-token text, and invalid UTF-8 bytes become the replacement character.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_make_decoder(PieceModel(*broadcast_model.value)), batches)

    text = F.make_valid_utf8(decode_ids(F.col("ids").cast("array<int>")).cast("string"))
    return encoded.select("doc_id", text.alias("text"))


def _make_encoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    segmenter = ViterbiSegmenter(model.scores, model.is_bpe)
    can_split = _find_safe_boundaries(model)

    def encode_segment(segment: bytes) -> tuple[int, ...]:
        ids = []
        for piece in segmenter.split(segment.decode(errors="surrogateescape")):
            if piece in model.ids:
                ids.append(model.ids[piece])
            else:
                ids += [
                    model.byte_ids[byte]
                    for byte in piece.encode(errors="surrogateescape")
                ]
        return tuple(ids)

    encode_cached = lru_cache(_REMEMBERED_SEGMENTS)(encode_segment)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        if model.adds_space:
            prefixed = pc.binary_join_element_wise(b"", texts, b" ")
            texts = pc.if_else(pc.equal(texts, b""), texts, prefixed)
        data, text_offsets = arrays.get_text_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = can_split[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = arrays.to_binary_array(data, boundaries).dictionary_encode()
        ids_by_segment = [
            (encode_cached if len(segment) <= _REMEMBERED_BYTES else encode_segment)(
                segment
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(ids_by_segment, pa.list_(pa.int32())).take(segments.indices)
        offsets = arrays.lengths_to_offsets(ids.value_lengths().to_numpy())
        return arrays.to_list_array(
            ids.flatten(), offsets[np.searchsorted(boundaries, text_offsets)]
        )

    return encode_chunk


def _find_safe_boundaries(model: PieceModel) -> np.ndarray:
    """Build a 256x256 mask of byte pairs that never occur inside a UTF-8 character or a piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(model.surfaces, pa.binary())

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
        data, byte_offsets = arrays.get_text_buffers(surfaces.take(ids))
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = arrays.to_binary_array(
            data, byte_offsets[arrays.lengths_to_offsets(token_counts)]
        )
        if not model.adds_space:
            return texts
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)

    return decode_chunk
