"""Tests that domain mixing meets its targets in expectation with non-negative sampling rates."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.domains import fit_domains
from shelfcast.llm.mixing import fit_mixture
from shelfcast.session import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, documents, prose

LETTERS = {"hot": "ab", "mild": "cd", "rare": "ef"}
DOMAINS = ["hot"] * 160 + ["mild"] * 30 + ["rare"] * 10


@pytest.fixture(scope="module")
def docs(spark):
    single_domain_rows = [
        (n, prose(n, 40 + n % 30, LETTERS[domain])) for n, domain in enumerate(DOMAINS)
    ]
    return documents(
        spark,
        [
            *single_domain_rows,
            *((300 + n, "ab cd") for n in range(20)),
            *EDGE_CASE_ROWS[:-1],
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [*enumerate(DOMAINS), (None, "hot"), (904, None)]
    labels = create_small_df(spark, labels, "doc_id long, domain string")
    return fit_domains(docs, labels, [*LETTERS, "absent"])


def expected_tokens(rows, domain) -> float:
    return sum(row.rate * row.n_tokens * row.posterior[domain] for row in rows)


@pytest.mark.parametrize("weights", [(1, 1, 2), (1, 20, 20)])
def test_expected_tokens_match_targets(docs, classifier, weights):
    mixture = fit_mixture(
        docs, classifier, dict(zip(LETTERS, weights), absent=5), scale=2
    )
    rows = mixture.rates(docs).collect()
    total_tokens = 2 * sum(row.n_tokens for row in rows)
    for domain, weight in zip(LETTERS, weights):
        share = expected_tokens(rows, domain) / total_tokens
        assert share == pytest.approx(weight / sum(weights), abs=2e-4)
    assert len(rows) == docs.count()
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(0.05 < row.posterior["hot"] < 0.95 for row in rows if row.doc_id == 300)


def test_zero_weight_domain_remains_only_in_mixed_domain_documents(docs, classifier):
    rows = (
        fit_mixture(docs, classifier, {"hot": 0, "mild": 1, "rare": 1})
        .rates(docs)
        .collect()
    )
    total_tokens = sum(row.n_tokens for row in rows)
    assert {row.rate for row in rows if row.posterior["hot"] > 0.99} == {0}
    assert 0 < expected_tokens(rows, "hot") / total_tokens < 2e-3
    for domain in ("mild", "rare"):
        assert expected_tokens(rows, domain) / total_tokens == pytest.approx(
            0.5, abs=2e-4
        )


def test_infeasible_targets_are_resampled_at_capped_rates(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, dict.fromkeys(LETTERS, 1), max_rate=3, max_steps=4
    )
    assert mixture.expected_tokens["rare"] < 0.7 * mixture.target_tokens["rare"]
    rates = mixture.rates(docs).collect()
    resampled_df = mixture.resample(docs.repartition(5))
    assert max(row.rate for row in rates) == 3 and resampled_df.dtypes == docs.dtypes
    expected_copies = Counter(row.doc_id for row in rates for _ in range(row.copies))
    assert Counter(row.doc_id for row in resampled_df.collect()) == expected_copies


def test_rare_language_is_oversampled_to_target_share(spark):
    alphabets = {"en": "ab", "de": "cd", "fr": "ef", "es": "gh"}
    languages = ["en"] * 60 + ["de"] * 20 + ["fr"] * 19 + ["es"]
    rows = [
        (n, prose(n, 400, alphabets[language]), language)
        for n, language in enumerate(languages)
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, lang string")
    mixture = queries.fit_language_mixture(docs)
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, rel=1e-3)
    assert mixture.resample(docs).filter("lang = 'es'").count() == pytest.approx(
        14, abs=1
    )


def test_fit_converges_with_low_confidence_posteriors(spark):
    def classify(texts):
        posterior_a = np.where(np.array(texts.to_pylist()) == "a", 0.57, 0.43)
        return np.ones(len(texts), np.int64), np.column_stack(
            [posterior_a, 1 - posterior_a, 0 * posterior_a]
        )

    weak_classifier = SimpleNamespace(
        domains="ab", log_priors=np.zeros(3), for_tasks=lambda _: classify
    )
    docs = documents(spark, enumerate("ab")).coalesce(1)
    mixture = fit_mixture(docs, weak_classifier, {"a": 0.53, "b": 0.47})
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, abs=2e-4)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_sampling_rates_default_to_one_without_labels(spark, rows):
    docs = documents(spark, rows)
    rates = queries.fit_language_mixture(docs).rates(docs).collect()
    assert [(row.rate, row.copies) for row in rates] == [(1, 1)] * len(rows)


def test_resampled_corpus_matches_target_shares_by_true_language(spark, large_corpus):
    language_by_id = large_corpus.column("documents", "lang")
    token_counts = Counter()
    for row in queries.mixing_rates(spark, large_corpus.path).collect():
        token_counts[language_by_id[row.doc_id]] += row.copies * row.n_tokens
    shares = {
        language: count / token_counts.total()
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.015)
