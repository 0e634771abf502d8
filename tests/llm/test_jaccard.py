"""Tests that the Jaccard similarity join has no false negatives or false positives."""

import random
from fractions import Fraction

import numpy as np
import pytest

from shelfcast.llm import queries, statements
from shelfcast.llm.jaccard import (
    SimilarityConfig,
    jaccard_join,
    deduplicate_by_similarity,
)
from shelfcast.llm.tiles import count_overlaps
from shelfcast.session import overridden
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_DATA_SETTINGS


def all_pairs_join(rows, similarity) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words, width = split_on_whitespace(ascii_lower(text)), similarity.width
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    threshold = Fraction(str(similarity.threshold))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j
            and (overlap := len(a & b))
            and overlap >= threshold * (len(a) + len(b) - overlap)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        component, stack = {i}, [i]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - component
            component |= unvisited
            stack += unvisited
        min_doc_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        result.append((doc_id, len(shingle_sets[i]), min_doc_id, len(adjacency[i])))
    return result


def near_duplicate_rows() -> list[tuple]:
    """Generate borderline and exact duplicates, a transitive chain, boilerplate and short texts."""
    rng, texts = random.Random(3), []
    for _ in range(90):
        words = prose(1, 120).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = rng.choice("xyz")
        texts.append(" ".join(words[: rng.randint(105, 120)]))
    texts += [prose(2, 40).upper(), *[prose(2, 40)] * 60]
    texts += [
        " ".join(prose(3, 400).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    texts += [f"{prose(4, 60)} {prose(100 + n, n)}" for n in range(30)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, prose(2, 40))]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(block_rows=7), SimilarityConfig(2, 0.5, block_entries=900)],
    ids=str,
)
def test_join_with_small_blocks_matches_brute_force(spark, similarity):
    rows = near_duplicate_rows()
    with overridden(spark, LARGE_DATA_SETTINGS):
        joined_df = jaccard_join(documents(spark, rows), similarity)
        assert_same_rows(joined_df, all_pairs_join(rows, similarity))


def test_near_duplicate_groups_match_reference_sql(spark, corpus):
    groups_df = queries.near_duplicate_groups(spark, corpus.path)
    assert_same_rows(groups_df, corpus.sql(statements.NEAR_DUPLICATE_GROUPS_SQL))


def test_deduplication_keeps_one_row_per_group_and_threshold_is_inclusive(spark):
    rows = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (1, "a b c"),
        (2, "A b c d"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    deduplicated_df = deduplicate_by_similarity(
        docs, SimilarityConfig(width=1, threshold=0.8)
    )
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1,), (2,), *((doc_id,) for doc_id, _ in set(EDGE_CASE_ROWS))]
    assert_same_rows(deduplicated_df.select("doc_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_count_overlaps_sums_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((200, 9000)) < rng.choice([0.01, 0.6], 9000)
    left_mask, right_mask = rng.random((2, 200)) < 0.7
    counts = count_overlaps(
        np.nonzero(matrix)[1], matrix.sum(axis=1), left_mask, right_mask
    )
    assert (counts == matrix[left_mask].astype(float) @ matrix[right_mask].T).all()
