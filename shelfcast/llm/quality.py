"""Quality filtering using text statistics, two fixed rules, and a learned decision list.

The decision list is trained on a bounded sample of labelled documents and applied as one CASE
expression, so classifying a corpus takes a single scan without a shuffle, and each rejection
records the rule that caused it.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import sample_labelled_docs, text_or_empty
from shelfcast.llm.decision_lists import Rule, first_matching_rule, learn_rules
from shelfcast.llm.words import WHITESPACE, TokenizedTexts, hash_ngrams

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# The byte values included in each character count. A code point is counted by its leading byte.
_CHARACTER_COUNTS = {
    "word_chars": bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(WHITESPACE)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_sentence_ends",
)
# Features available to the rules, as (numerator, denominator) count columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 30_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that reject documents labelled 0, training on those that pass the fixed rules.

    Statistics for at most ``sample_rows`` labelled documents are collected to the driver. Rows with
    a null label or id are ignored. No rules are returned unless both classes are present.
    """
    examples = (
        compute_text_statistics(
            sample_labelled_docs(docs, labels, label_col, sample_rows),
            ["doc_id", "label"],
        )
        .where(~_fails_fixed_rules())
        .select(F.xxhash64("doc_id").alias("draw"), "label", *RATIOS)
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    return learn_rules(
        examples[list(RATIOS)], examples["label"].to_numpy() == 0, min_precision
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute each document's text statistics and flag whether it is ``kept``.

    ``base_failed`` is true if the text has fewer than 50 words (including null or empty text) or
    more than half of its words are in repeated trigrams. ``rejected_by`` is the first matching rule
    in ``rules``. A document is kept if it passes both checks. Every input row produces one output
    row, including duplicates and rows with a null id.
    """
    return (
        compute_text_statistics(docs)
        .withColumns(
            {
                "base_failed": _fails_fixed_rules(),
                "rejected_by": first_matching_rule(rules),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & F.isnull("rejected_by"))
    )


def compute_text_statistics(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``RATIOS``, retaining only ``keep_cols`` from the input.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once in the text. All statistics are 0 for null or empty text.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_counts(texts[chunk]) for chunk in arrays.chunk_texts(texts)]
        )

    ratios = {
        name: F.zeroifnull(F.try_divide(*operands)) for name, operands in RATIOS.items()
    }
    counts_df = docs.select(*keep_cols, compute_counts(text_or_empty()).alias("counts"))
    return counts_df.select(*keep_cols, "counts.*").withColumns(ratios)


def _fails_fixed_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _counts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    content = words.data.tobytes()
    counts = {"n_words": words.counts}
    for name, byte_set in _CHARACTER_COUNTS.items():
        mask = np.frombuffer(
            content.translate(bytes(b in byte_set for b in range(256))), np.uint8
        )
        counts[name] = np.add.reduceat(mask, words.text_starts, dtype=np.int32)

    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_starts = np.append(0, line_ends + 1)[:-1]
    first_words = np.searchsorted(words.starts, line_starts)
    has_words = np.searchsorted(words.starts, line_ends) > first_words
    line_rows = words.rows[first_words[has_words]]
    line_hashes = arrays.hash_spans(
        words.data, line_starts[has_words], line_ends[has_words]
    )
    counts["n_lines"] = np.bincount(line_rows, minlength=len(texts))
    counts["n_dup_lines"] = np.bincount(
        line_rows[_find_duplicate_hashes(line_hashes, line_rows)[1]], None, len(texts)
    )

    trigram_starts = words.window_starts(3)
    repeat_starts = trigram_starts[
        np.concatenate(
            _find_duplicate_hashes(
                hash_ngrams(hashes, 3)[trigram_starts], words.rows[trigram_starts]
            )
        )
    ]
    in_repeat = np.zeros(len(hashes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    counts["n_repeat_words"] = words.sum_by_text(in_repeat)

    dup_word_rows = words.rows[_find_duplicate_hashes(hashes, words.rows)[1]]
    counts["n_distinct_words"] = words.counts - np.bincount(
        dup_word_rows, minlength=len(texts)
    )
    counts["n_sentence_ends"] = words.sum_by_text(
        np.isin(words.data[words.ends - 1], [*b".!?"])
    )
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _find_duplicate_hashes(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two aligned index arrays that pair up equal hashes within the same row.

    For each group of duplicates in sorted order, the first array omits the last member and the
    second omits the first.
    """
    keys = hashes + rows.view(np.uint64)
    order = np.argsort(keys)
    dup_positions = np.flatnonzero(~arrays.run_start_mask(keys[order]))
    return order[dup_positions - 1], order[dup_positions]
