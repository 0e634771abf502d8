"""Tests that token IDs match the SentencePiece library and decode to the original text."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfcast.llm import pieces, queries
from shelfcast.session import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows

_RNG = random.Random(7)
TEXTS = [
    "Hello,  world!\r\n\tIndented();\r\n",
    " leading and trailing ",
    "日本語のテキスト、русский текст, 𝔘𝔫𝔦𝔠𝔬𝔡𝔢 <s> <0x41>",
    *(" " * n + "=" * n + "a" * n for n in range(1, 40)),
    *("".join(_RNG.choices("aeinrst  .é", k=200)) for _ in range(100)),
    "".join(_RNG.choices("aeinrst", k=50_000)),
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS]


@pytest.fixture
def proto():
    path = Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    return ModelProto.FromString(path.read_bytes())


def save_and_load_model(spark, proto, model_dir):
    (model_dir / "changed.model").write_bytes(proto.SerializeToString())
    return pieces.load_model(spark, "changed.model", str(model_dir))


def expected_sentencepiece_rows(proto, rows) -> list[tuple]:
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    return [
        (doc_id, len(ids := processor.encode(text or "")), ids, True)
        for doc_id, text in rows
    ]


def test_bpe_ids_match_sentencepiece(spark, proto):
    encoded_df = pieces.encode(
        documents(spark, ROWS), pieces.load_model(spark, queries.PIECE_MODEL)
    )
    assert_same_rows(encoded_df, expected_sentencepiece_rows(proto, ROWS))


def test_corpus_token_ids_match_sentencepiece(spark, corpus, proto):
    encoded_df = queries.token_ids(spark, corpus.path)
    assert_same_rows(
        encoded_df, expected_sentencepiece_rows(proto, corpus.texts.items())
    )


def test_unigram_ids_match_sentencepiece(spark, proto, tmp_path):
    # Reuse the vocabulary with synthetic scores whose sums are exact in single precision.
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -4 - piece_id * 7919 % 1024 / 128
    rows = [row for row in ROWS if len(row[1] or "") < 1000]
    encoded_df = pieces.encode(
        documents(spark, rows), save_and_load_model(spark, proto, tmp_path)
    )
    assert_same_rows(encoded_df, expected_sentencepiece_rows(proto, rows))


def test_texts_round_trip_including_literal_whitespace_markers(spark):
    rows = [*ROWS, (800, "▁a ▁▁ b▁")]
    model = pieces.load_model(spark, queries.PIECE_MODEL)
    decoded_df = pieces.decode(pieces.encode(documents(spark, rows), model), model)
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert (
        pieces.decode(pieces.encode(documents(spark, []), model), model).collect() == []
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    model = pieces.load_model(spark, queries.PIECE_MODEL)
    token_id = model.ids[" the"]
    rows = [
        (1, None),
        (2, [1, token_id, 2]),
        (3, [token_id, None, -1, 10**6]),
        (4, [model.byte_ids[0xFF]]),
    ]
    decoded_df = pieces.decode(
        create_small_df(spark, rows, "doc_id long, ids array<int>"), model
    )
    assert_same_rows(
        decoded_df, [(1, ""), (2, "the"), (3, "the" + " ⁇ " * 3), (4, "�")]
    )


def test_lossy_model_is_rejected(spark, proto, tmp_path):
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="lossless"):
        save_and_load_model(spark, proto, tmp_path)
