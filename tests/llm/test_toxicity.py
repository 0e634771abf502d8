"""Tests for toxicity scoring: held-out accuracy, sparsity, edge cases and label leakage."""

import zlib

import pytest

from shelfcast.llm import queries
from shelfcast.llm.corpus import sample_labelled_docs
from shelfcast.llm.toxicity import fit_toxicity
from shelfcast.session import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, documents, prose


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def order_model(spark):
    """Fit a model on classes that differ only in the order of two tokens around a random word."""
    templates = ("zork {} blip", "blip {} zork")
    rows = [
        (n, f"{prose(n, 6)} {templates[n % 2].format(prose(-n, 1, 'xyz'))}")
        for n in range(600)
    ]
    labels = [(n, n % 2) for n in range(600)]
    labels += [(900, 0), (904, None), (905, 0), (905, 0), (None, 1)]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), create_labels_df(spark, labels)
    )


def test_held_out_recall_meets_threshold_for_each_class(spark, large_corpus):
    labels = large_corpus.column("labels", "toxic")
    rows = queries.toxicity_scores(spark, large_corpus.path).collect()
    assert len(rows) == len(large_corpus.texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label, min_recall in ((1, 0.85), (0, 0.99)):
        test_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in test_rows) >= min_recall * len(
            test_rows
        )


def test_skip_grams_capture_word_order_with_sparse_weights(spark, order_model):
    docs = documents(spark, [(0, "so zork new blip"), (1, "so BLIP, new zork!")])
    assert dict(order_model.score(docs).select("doc_id", "predicted").collect()) == {
        0: 0,
        1: 1,
    }
    assert [row.doc_id for row in order_model.drop_toxic(docs).collect()] == [0]
    assert len(order_model.weights) < 30


def test_scores_all_edge_case_rows(spark, order_model):
    rows = order_model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (900, 901, 902)}) == 1
    assert order_model.score(documents(spark, [])).collect() == []


def test_held_out_labels_are_excluded_from_training(spark):
    held_out = [n for n in range(90) if zlib.crc32(str(n).encode()) % 3 == 1]
    docs = documents(spark, [(n, "zork") for n in range(90)])
    model = queries.train_toxicity_model(
        docs, create_labels_df(spark, [(n, 1) for n in held_out])
    )
    assert {row.score for row in model.score(docs).collect()} == {0.5}


def test_sample_respects_size_limit(spark):
    docs = documents(spark, [(n % 500, "text") for n in range(1000)])
    labels = create_labels_df(spark, [(n, 0) for n in range(500)])
    assert sample_labelled_docs(docs, labels, "toxic", 50).count() == 50
