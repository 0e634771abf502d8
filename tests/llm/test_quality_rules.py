"""Tests for text quality statistics and the accuracy and size of the learned rule set."""

from collections import Counter

import numpy as np
import pandas as pd

from shelfcast.llm import queries
from shelfcast.llm.decision_lists import first_matching_rule, learn_rules
from shelfcast.llm.quality import apply_quality_rules, learn_quality_rules
from shelfcast.session import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, split_on_whitespace
from tests.support.compare import assert_same_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_statistics(doc_id, text) -> tuple:
    text, words = text or "", split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)}
    )
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    symbols, dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines))
    return doc_id, len(words), sum(map(len, words)), symbols, dup_lines, repeats, failed


def test_edge_case_statistics_and_no_rules_without_labels(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = ["a\n\n \n \na\na\r\na \na", "x x x x", "a b c A b c <#>"]
    texts += [half_repeated, f"{half_repeated} {prose(2, 3)}"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    labels = create_small_df(spark, [(3, None)], "doc_id long, quality int")
    assert learn_quality_rules(docs, labels) == []
    expected = [
        (*row, not row[-1]) for row in (expected_statistics(*row) for row in rows)
    ]
    assert_same_rows(
        apply_quality_rules(docs, []).select(*BASE_COLUMNS, "kept"), expected
    )
    assert apply_quality_rules(documents(spark, []), []).collect() == []


def test_quality_verdicts_match_expected_statistics(spark, corpus):
    rows = queries.quality_verdicts(spark, corpus.path).collect()
    assert_same_rows(
        [r[:7] for r in rows], [expected_statistics(*r) for r in corpus.texts.items()]
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )


def test_rules_reject_low_quality_and_keep_clean_held_out_documents(
    spark, large_corpus
):
    docs = queries.read_table(spark, large_corpus.path, "documents")
    labels = queries.read_table(spark, large_corpus.path, "labels")
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    evaluated = (
        apply_quality_rules(docs, rules).where("NOT base_failed").join(labels, "doc_id")
    )
    held_out = evaluated.where("doc_id % 2 = 1").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(held_out.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1 and len(rules) <= 12


def test_learn_rules_recovers_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((3000, 4)), columns=list("abcd"))
    true_labels = (
        (examples.a > 0.6) & (examples.b <= 0.4) | (examples.c > 0.9)
    ).to_numpy()
    rules = learn_rules(examples, true_labels ^ (rng.random(3000) < 0.02))
    eval_df = spark.createDataFrame(examples.assign(truth=true_labels))
    assert (
        eval_df.where(first_matching_rule(rules).isNotNull() != eval_df.truth).count()
        < 45
    )
    assert len(rules) <= 6
