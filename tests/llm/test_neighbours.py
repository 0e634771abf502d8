"""Tests that multi-index hashing gives exact radius search and high nearest-neighbour recall."""

import math

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.binary_codes import MultiIndex
from shelfcast.llm.neighbours import VectorIndex, build_index
from shelfcast.session import create_small_df
from tests.support.compare import assert_same_rows


def create_vectors_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'extra' AS code", "'extra' AS score", "'extra' AS shard")


def compute_recall(results, vectors: dict, k: int) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected_pairs = set()
    for query_id in ids[ids % 20 == 0]:
        ranked_ids = ids[np.lexsort((ids, -matrix @ vectors[query_id]))]
        expected_pairs |= {
            (query_id, neighbour_id)
            for neighbour_id in ranked_ids[ranked_ids != query_id][:k]
        }
    assert len(results) == len(expected_pairs)
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        expected_pairs
    )


@pytest.mark.parametrize("size", [0, 200, 5000])
def test_probing_retrieves_exactly_the_codes_within_hamming_radius(size):
    rng = np.random.default_rng(size)
    flipped_bits = rng.random((size, 64)) < rng.random((size, 1))
    query_code = np.uint64(0xF0F0_1234_ABCD_8001)
    codes = np.packbits(flipped_bits, axis=1).view(np.uint64).ravel() ^ query_code
    index = MultiIndex(codes)
    for radius in range(65):
        assert (
            index.within(query_code, radius).tolist()
            == np.flatnonzero(flipped_bits.sum(1) <= radius).tolist()
        )


def test_corpus_search_has_high_recall_and_exact_scores(spark, large_corpus):
    vectors = large_corpus.column("embeddings", "embedding")
    rows = sorted(queries.nearest_embeddings(spark, large_corpus.path).collect())
    assert compute_recall(rows, vectors, 20) >= 0.93
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for row in rows:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_sharded_search_maintains_recall_for_high_dimensional_unnormalized_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    assigned_centroids = rng.normal(size=(20, 100))[rng.integers(20, size=1500)]
    matrix = (assigned_centroids + rng.normal(size=(1500, 100)) + 1) * rng.lognormal(
        size=(1500, 1)
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, sample_rows=500)
    sharded_index = VectorIndex(
        index.rows, index.size, index.rotation, shard_rows=400, block_rows=30
    )
    results = sharded_index.search(vectors_df.filter("vec_id % 20 = 0"), 10).collect()
    assert compute_recall(results, vectors, 10) >= 0.9


def test_search_handles_invalid_vectors_ties_and_insufficient_radius(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 5.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    )
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 20, radius=0
    )
    assert_same_rows(
        result_df.drop("hamming"), [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert build_index(vectors_df).search(vectors_df, 5).collect() == []
