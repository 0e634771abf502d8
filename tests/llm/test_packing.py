"""Tests that short passages are compressed losslessly and decompressed in bounded batches."""

import pyarrow as pa
import pytest

from shelfcast.llm.corpus import select_keyed_texts
from shelfcast.llm.packing import DictionaryCodec, train_compression_dictionary
from tests.llm.support import EDGE_CASE_ROWS, documents, prose

PROSE_ROWS = [(n, prose(n, 90)) for n in range(300)]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS, PROSE_ROWS], ids=["empty", "odd", "prose"]
)
def test_bytes_round_trip_regardless_of_dictionary_training_data(spark, rows):
    codec = DictionaryCodec(
        train_compression_dictionary(select_keyed_texts(documents(spark, rows)))
    )
    payloads = [
        None,
        b"",
        bytes(range(256)),
        *(text.encode() for _, text in EDGE_CASE_ROWS if text),
    ]
    batches = codec.unpack(codec.pack(pa.array(payloads, pa.binary())), 500)
    assert [
        payload for _, batch in batches for payload in batch.to_pylist()
    ] == payloads


def test_dictionary_improves_compression_of_unseen_passages(spark):
    dictionary = train_compression_dictionary(
        select_keyed_texts(documents(spark, PROSE_ROWS))
    )
    passages = pa.array([prose(n, 50).encode() for n in range(1000, 1100)])
    size_with_dict, size_without_dict = (
        DictionaryCodec(dict_data).pack(passages).nbytes
        for dict_data in (dictionary, b"")
    )
    assert size_with_dict < size_without_dict < passages.nbytes


def test_batches_are_bounded_by_decompressed_size():
    codec = DictionaryCodec(b"")
    frames = codec.pack(pa.array([b"a" * 100_000] * 40))
    assert frames.nbytes < 2_000
    assert [len(batch) for _, batch in codec.unpack(frames, 200_000)] == [2] * 20
