"""Tests for vectorised tokenization against a regex reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import arrays
from shelfcast.llm.words import TokenizedTexts
from tests.llm.support import ascii_lower, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("abAÉé😀\x00\x85 \t\n\r\v\f", max_size=60), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_reference_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], lower=True
    )
    expected = [split_on_whitespace(ascii_lower(text)) for text in texts]
    actual = [word.decode() for word in tokenized.strings().to_pylist()]
    assert actual == [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    hashes = tokenized.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@given(TEXTS, st.integers(1, 80))
@settings(deadline=None)
def test_chunks_cover_each_text_exactly_once(texts, chunk_size):
    chunks = arrays.chunk_texts(pa.array(texts, pa.string()), chunk_size)
    assert [text for chunk in chunks for text in texts[chunk]] == texts
