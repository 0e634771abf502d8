"""Tests that the class-based language model has exact counts, is normalized and outperforms unigrams."""

import math
import random
import zlib
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from shelfcast.llm import queries, word_classes
from shelfcast.llm.language_model import ClassModelConfig, fit_class_model
from shelfcast.llm.word_classes import fit_word_classes, compute_log_likelihood
from shelfcast.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows

SMALL_MODEL_SHAPE = ClassModelConfig(
    classes=4, word_units=8, ending_units=4, passes=2, broadcast_words=500
)


def tokenize_text(text) -> list:
    return [*split_on_whitespace(ascii_lower(text)), None]


def expected_unigram_rows(train_texts, rows) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens := tokenize_text(text)),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, text in rows
    ]


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, corpus
):
    held_out_ids = {n for n in corpus.texts if zlib.crc32(str(n).encode()) % 10 == 0}
    train_texts = [
        text for doc_id, text in corpus.texts.items() if doc_id not in held_out_ids
    ]
    rows = queries.language_model_scores(spark, corpus.path).collect()
    baseline_rows = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ]
    assert_same_rows(
        baseline_rows, expected_unigram_rows(train_texts, corpus.texts.items())
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize_text(text)) for text in train_texts)
    }

    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert 10**gain > 1.5


@pytest.mark.parametrize("trained", [True, False])
def test_scores_edge_case_rows_and_non_broadcast_words(spark, trained):
    rows = [*((n, prose(n, 200, "ab")) for n in range(60)), *EDGE_CASE_ROWS]
    train_rows = rows[5:] if trained else []
    model = fit_class_model(documents(spark, train_rows), SMALL_MODEL_SHAPE)
    scored_rows = model.score(documents(spark, rows)).collect()
    actual = [row[:4] for row in scored_rows]
    expected = expected_unigram_rows([t for _, t in train_rows], rows)
    # Two texts have the same ID and length, so sort by score to align the rows.
    assert_same_rows(
        sorted(actual, key=itemgetter(3)), sorted(expected, key=itemgetter(3))
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored_rows)


def test_score_combines_normalized_transition_and_emission_probabilities(spark):
    docs = documents(spark, [(1, "a b a c a b"), (2, "b a"), (3, "")])
    model = fit_class_model(
        docs, ClassModelConfig(classes=3, word_units=3, ending_units=1, passes=2)
    )
    counts = {"a": 4, "b": 3, "c": 1, "unknown": 0}
    classes = dict(zip(counts, model.classes[1:]))
    assert np.allclose((10**model.transitions).sum(axis=-1), 1)

    history, expected = (0, 0), 0.0
    for word in ["c", "unknown", "a"]:
        class_total = sum(
            counts[other] + 0.1 for other in counts if classes[other] == classes[word]
        )
        expected += model.transitions[*history, classes[word]]
        expected += math.log10((counts[word] + 0.1) / class_total)
        history = (history[1], classes[word])
    [row] = model.score(documents(spark, [(1, "C unknown a")])).collect()
    assert row.score == pytest.approx(expected + model.transitions[*history, 0])
    assert model.score(documents(spark, [])).collect() == []


def test_exchange_algorithm_recovers_classes_of_synthetic_grammar(spark):
    rng, bigrams = random.Random(0), Counter()
    groups = [range(start, 31, 3) for start in (1, 2, 3)]
    for _ in range(2000):
        word_ids = [0, *(rng.choice(group) for group in groups * 2), 0]
        bigrams.update(zip(word_ids, word_ids[1:]))
    rows = [(*pair, count) for pair, count in bigrams.items()]
    bigrams_df = create_small_df(spark, rows, "left int, right int, count long")
    classes = fit_word_classes(bigrams_df, n_words=31, n_classes=4, passes=8)
    assert sorted(sorted(set(classes[list(group)])) for group in groups) == [
        [1],
        [2],
        [3],
    ]


def test_many_words_with_same_suffix_are_clustered_by_their_own_context(spark):
    texts = [f"{'the' if n % 3 else 'we'} {n:04}ing" for n in range(2400)]
    model = fit_class_model(
        documents(spark, enumerate(texts * 5)), ClassModelConfig(classes=5, passes=4)
    )
    eval_texts = ["the 2399ing", "we 2397ing", "we 2399ing", "the 2397ing"]
    scored_rows = model.score(documents(spark, enumerate(eval_texts))).collect()
    scores = [row.score for row in sorted(scored_rows)]
    assert min(scores[:2]) > max(scores[2:]) + 1
    assert model.shape.word_units == 2402


@pytest.mark.parametrize("n_shards", [1, 6])
def test_exchange_pass_maximizes_likelihood_of_each_move_independently(spark, n_shards):
    rng = random.Random(3)
    word_ids = np.array([0, *rng.choices(range(20), k=300), 0])
    initial_classes = np.minimum(np.arange(20), 4)

    def score_move(word, target_class) -> float:
        classes = np.where(word_ids == word, target_class, initial_classes[word_ids])
        counts = np.zeros((5, 5))
        np.add.at(counts, (classes[:-1], classes[1:]), 1)
        return compute_log_likelihood(counts)

    expected = initial_classes.copy()
    for word in range(1, 20, 2):
        expected[word] = 1 + np.argmax(
            [score_move(word, target_class) for target_class in range(1, 5)]
        )
    rows = [(int(left), int(right), 1) for left, right in zip(word_ids, word_ids[1:])]
    bigrams_df = create_small_df(spark, rows, "left int, right int, count long")
    assert list(
        fit_word_classes(bigrams_df, 20, 5, passes=1, n_shards=n_shards)
    ) == list(expected)


def test_bigram_counting_and_sharding_share_one_python_worker(
    spark, monkeypatch, capsys
):
    original_materialize = word_classes.materialize_and_release
    monkeypatch.setattr(
        word_classes,
        "materialize_and_release",
        lambda df: df.explain() or original_materialize(df),
    )
    fit_class_model(
        documents(spark, [(1, "a b a c a b"), (2, "b a")]), SMALL_MODEL_SHAPE
    )
    assert capsys.readouterr().out.count("MapInArrow") == 1
