"""Tests that substring deduplication removes exactly the repeated word n-grams."""

import random
from collections import Counter

import pytest

from shelfcast.llm import queries, statements
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.session import overridden
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, split_on_whitespace
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_DATA_SETTINGS


def brute_force_window_counts(rows, width) -> list[tuple]:
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_on_whitespace(text))
    )
    result = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining = [word for i, word in enumerate(words) if i not in removed_indices]
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                sorted(removed_indices),
                remaining,
            )
        )
    return result


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(1, 1 << 20), (12, 1 << 20), (12, 2000)]
)
def test_matches_brute_force_with_skew_and_oversized_buckets(
    spark, width, bucket_bytes
):
    rng = random.Random(5)
    texts = [
        f"{prose(n, n % 7)} {prose(-1, 16)} {prose(n + 5000, n % 5)}"
        for n in range(3000)
    ]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(150)]
    texts += [f"{prose(-2, 11)} {n}" for n in range(300)]
    texts += ["la " * 5000, f"{prose(-3, 12)} | {prose(-3, 12)}", prose(-3, 12).upper()]
    rows = [*enumerate(texts, start=1000), *EDGE_CASE_ROWS]
    with overridden(spark, LARGE_DATA_SETTINGS):
        result = remove_repeated_passages(
            documents(spark, rows), width, bucket_bytes
        ).collect()
    actual = [
        (
            *row[:3],
            [i for span in row.removed for i in range(*span)],
            split_on_whitespace(row.text),
        )
        for row in result
    ]
    assert_same_rows(actual, brute_force_window_counts(rows, width))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, " é\n\nx y\tz  b\nc\n"), (2, "d x y z"), (3, "x y")])
    deduplicated_df = remove_repeated_passages(docs, 3).select("doc_id", "text")
    assert_same_rows(deduplicated_df, [(1, " é\n\nb\nc\n"), (2, "d "), (3, "x y")])


def test_repeated_passage_report_matches_reference_sql(spark, corpus):
    report = queries.repeated_passage_report(spark, corpus.path)
    assert_same_rows(report, corpus.sql(statements.REPEATED_PASSAGES_SQL))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
