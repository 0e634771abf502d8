"""Tests for license detection rules, overlap resolution and the license report."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.licenses import (
    MENTION,
    NAME,
    NOTICE,
    WORD_PATTERN,
    Signature,
    scan_licenses,
    load_default_signatures,
)
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, documents
from tests.support.compare import assert_same_rows

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clear"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "GPLv2 or, at your option, Apache License 2.0": ["apache-2", "gpl-2"],
    "It is not licensed under the GPL, but is GPL-compatible.": [],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Zug; submit licenses; egpl": [],
}


def labels_by_id(result_df) -> dict:
    return {row.doc_id: row.labels for row in result_df.collect()}


def expected_base_report(doc_id, text) -> tuple:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    matches = [
        (start, rule.label)
        for rule in queries.BASE_LICENSES
        for start in range(len(words))
        if words[start : start + len(rule.pattern.split())] == rule.pattern.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_assigns_most_specific_license_label(spark):
    actual = labels_by_id(
        scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS)))
    )
    assert actual == dict(enumerate(LICENSE_STATEMENTS.values()))


def test_every_rule_is_triggered_by_its_keywords(spark):
    rules, examples = load_default_signatures(), []
    assert len(rules) > 250
    for rule_index, rule in enumerate(rules):

        @given(st.from_regex(rule.pattern.replace("[^ ]+", "xy"), fullmatch=True))
        @settings(
            max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
        )
        def collect_examples(text):
            examples.append((rule_index, text))

        collect_examples()
    pinned_rules = [rule._replace(pinned=True) for rule in rules]
    for row in scan_licenses(documents(spark, examples), pinned_rules).collect():
        assert row.doc_id in {detection.rule for detection in row.detections}, rules[
            row.doc_id
        ]


def test_overlaps_are_resolved_by_containment_then_priority_then_rule_order(spark):
    rules = [
        Signature("inner", NOTICE, ["b"], "b"),
        Signature("outer", MENTION, ["a"], "a b c"),
        Signature("stronger", NAME, ["d"], "c d"),
        Signature("tied-later", NAME, ["d"], "c d"),
        Signature("equal", NAME, ["e"], "d e"),
    ]
    docs = documents(spark, enumerate(["a b c", "a b c d", "c d e", "b b"]))
    expected = {0: ["outer"], 1: ["stronger"], 2: ["equal", "stronger"], 3: ["inner"]}
    assert labels_by_id(scan_licenses(docs, rules)) == expected


def test_license_report_matches_brute_force_search(spark, corpus, tmp_path):
    rows = [
        *corpus.texts.items(),
        *EDGE_CASE_ROWS,
        (
            1001,
            "cc_by_NC cc by nc sa; not licensed UNDER the\nMIT license. écc by nc, cc by ncé",
        ),
        (1002, "Apache License, Version 2.0 apache license version 20"),
        (1003, "😀 cc by nc " * 20_000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.license_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in report], [expected_base_report(*row) for row in rows]
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
